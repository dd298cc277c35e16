"""Block and allow rules for web addresses, carried over to their aliases.

A rule is a host and the beginning of a path; it fits the host and all its
subdomains.  Of several rules that fit, the longest one decides.  An address that
no rule fits takes over what was decided for its aliases: addresses that lead to
each other by redirects or canonical links are one page under several names, and
distributed connected components over these links find them.  If one of the names
is explicitly allowed, the page is; if not, one blocked name blocks the others.
Addresses without rules and without decided aliases are allowed.

Only column functions and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written

_LARGE, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host between `://` and the next `/`, `?` or `#`, with A-Z made small, and the path up to `?` or `#`.

    Both are empty for a null address and for one without `://`.
    """
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _LARGE, _SMALL),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def address(url: Column) -> Column:
    """What names the page on the web: host, path and query, but neither scheme nor fragment; null for no address."""
    host, path = host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path), query))


def page_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """url, target: the canonical links and immediate redirects that pages state in their head.

    Targets without a scheme are completed from the page's own address.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    tags = F.concat(F.regexp_extract_all(html, F.lit(r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""), F.lit(0)),
                    F.regexp_extract_all(html, F.lit(r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""), F.lit(0)))
    stated = F.regexp_extract("tag", r"""(?i)(?:\bhref\s*=\s*|;\s*url\s*=\s*)["']?([^"'\s>]+)""", 1)
    site = F.regexp_extract("url", "^([^:/?#]*:)//[^/?#]*", 0)
    return (pages.select("url", F.explode(tags).alias("tag")).select("url", F.replace(stated, F.lit("&amp;"), F.lit("&")).alias("to"))
            .select("url", F.when(F.col("to").startswith("//"), F.concat(F.regexp_extract("url", "^[^:/?#]*:", 0), "to"))
                    .when(F.col("to").startswith("/"), F.concat(site, "to")).otherwise(F.col("to")).alias("target"))
            .where(F.col("url").isNotNull() & F.col("target").contains("://")))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """host, path, rule, verdict: the longest fitting rule of each distinct place (host, path) that has one.

    `rules` has host, path and verdict (block or allow).  Of equal rules, the one that allows is taken.
    A place meets rules by equal hosts and equal beginnings of the path, so long lists of rules are joined, not searched.
    """
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("of"), F.col("path").alias("begins"), "verdict")
    sizes = rules.select("of", F.length("begins").alias("size")).distinct()
    tried = (places.select("host", "path").distinct().withColumn("of", F.explode(F.array_distinct(hosts)))
             .join(sizes, "of").where(F.length("path") >= F.col("size"))
             .withColumn("begins", F.expr("left(path, size)")).drop("size"))
    rule = F.concat("of", "begins")
    return (tried.join(rules, ["of", "begins"]).groupBy("host", "path")
            .agg(F.min(F.struct(-F.length(rule), "verdict", rule.alias("rule"))).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))


def alias_groups(links: DataFrame) -> DataFrame:
    """node, group: the connected components of the links (a, b); a group is named by one of its nodes.

    In every round each node joins the neighbour with the most links (equal ones: the
    largest hash) or stays, and nodes that joined the same one become one node.  A hub
    takes all its neighbours at once and chains shrink by a constant share, so the
    links left, and with them the work, shrink geometrically.
    """
    links = written(links.union(links.select("b", "a")).where("a <> b").distinct(), "alias-links")
    steps = []
    while not links.isEmpty():
        nodes = links.groupBy("a").agg(F.struct(F.count(F.lit(1)).alias("links"), F.xxhash64(F.lit(len(steps)), "a").alias("hash"),
                                                F.col("a").alias("node")).alias("rank"))
        near = links.join(nodes.select(F.col("a").alias("b"), "rank"), "b").groupBy("a").agg(F.max("rank").alias("near"))
        joined = written(nodes.join(near, "a").select(F.col("a").alias("node"), F.greatest("rank", "near")["node"].alias("group")), "alias-step")
        steps.append(joined)
        for end in ("a", "b"):
            links = links.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("group", end)
        links = written(links.where("a <> b").select("a", "b").distinct(), "alias-links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    groups = steps.pop()
    while steps:
        later = groups.select(F.col("node").alias("group"), F.col("group").alias("later"))
        groups = steps.pop().join(later, "group", "left").select("node", F.coalesce("later", "group").alias("group"))
    return groups


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """Add host, path, rule (the one that fits, else null) and verdict (allow or block) to every row.

    `links` has url and target; linked addresses count even if they are not among the
    pages.  Columns of these names in `pages` are replaced.  Null addresses and
    addresses without a host are allowed.  Repeated rows stay repeated.
    """
    def placed(df: DataFrame, url: str) -> DataFrame:
        """With host, path and `_node`, a short name of the address."""
        host, path = host_and_path(F.col(url))
        return df.withColumns({"host": host, "path": path, "_node": F.unhex(F.md5(address(F.col(url))))})

    pages = placed(pages.drop("rule", "verdict"), url_col)
    ends = written(links.where(address(F.col("url")) != address(F.col("target"))).select("url", "target"), "stated-links")
    known = placed(ends.select("url").union(ends.select("target")).distinct(), "url").select("_node", "host", "path").distinct()
    fitting = written(fitting_rules(pages.select("host", "path").union(known.select("host", "path")), rules), "fitting-rules")
    node = {end: F.unhex(F.md5(address(F.col(end)))) for end in ("url", "target")}
    groups = written(alias_groups(ends.select(node["url"].alias("a"), node["target"].alias("b"))).withColumnRenamed("node", "_node"), "aliases")
    # "allow" comes before "block".
    decided = (groups.join(known.join(fitting, ["host", "path"]).select("_node", "verdict"), "_node")
               .groupBy("group").agg(F.min("verdict").alias("alias_verdict")))
    inherited = groups.join(decided, "group").select("_node", "alias_verdict")
    judged = pages.join(fitting, ["host", "path"], "left").join(inherited, "_node", "left")
    return (judged.withColumn("verdict", F.coalesce("verdict", "alias_verdict", F.lit("allow")))
            .drop("_node", "alias_verdict"))
