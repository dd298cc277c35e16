"""Personal data in texts: format rules plus boosted trees over further candidates.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; matches that fail their check (octets, Luhn digit, digit count) are
dropped.  Loose patterns propose more spans, such as numbers without a country
code or addresses written with "[at]".  Boosted trees, trained on the strict
matches that passed or failed their check, judge the proposals by their shape
and the text before them.  Each kind has its own threshold, set on held-out
matches so that accepted ones reach the wanted precision.

Only column functions run on the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.spans import match_spans
from ledgerlens.llm.tables import hash_share, written
from ledgerlens.llm.trees import boosted_trees

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and the guards in front find the same matches as the
# plain patterns, but in one pass over runs of any length.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?[\[(]at[\])]\x20?[a-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[a-z0-9-]++)++",
    "ip": r"(?i)(?<![0-9a-f:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:])",
    "card": r"(?<![0-9.])[0-9]{4}(?:[._/]\x20?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
FEATURES = ["kind", "length", "digits", "letters", "groups", "digits_before", "cue_before", "letter_before"]
_CUES = r"(?i)(mail|contact|write|phone|call|tel|fax|mobile|card|visa|account|address|host|server|login|ip)\W*\w*\W*$"
_BEFORE = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.ascii(F.substring(digits, i, F.lit(1))) - 48
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return total + F.when((n - i) % 2 == 1, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        # Without leading zeros, numbers of three digits compare like their texts.
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _described(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """The matches of one pattern with their features and, for strict ones, whether they pass."""

    def describe(m: Column) -> Column:
        value, before = m["value"], m["before"]
        number = {
            "kind": F.lit(KINDS.index(kind)), "length": F.length(value), "digits": F.length(_digits(value)),
            "letters": F.length(F.regexp_replace(value, r"[^\p{L}]", "")),
            "groups": F.length(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[^0]", "")),
            "digits_before": F.length(_digits(before)), "cue_before": before.rlike(_CUES).cast("int"),
            "letter_before": before.rlike(r"\p{L}$").cast("int"),
        }
        return F.struct(*[number[f].alias(f) for f in FEATURES], m["start"].alias("start"), m["end"].alias("end"),
                        (_passes(kind, value) if strict else F.lit(False)).alias("passes"), F.lit(strict).alias("strict"))

    found = match_spans(text, pattern, _BEFORE)
    # A proposed card number must be one by its check digit; no context makes up for that.
    return F.transform(F.filter(found, lambda m: _passes(kind, m["value"])) if kind == "card" and not strict else found, describe)


def candidates(df: DataFrame, text_col: str = "text") -> Column:
    """All strict and loose matches of every kind, in that order."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.concat(*[_described(text, k, STRICT[k], True) for k in KINDS], *[_described(text, k, LOOSE[k], False) for k in KINDS])


def _thresholds(held_out: DataFrame, precision: float) -> Column:
    """Per kind the least probability from which on held-out matches have the wanted precision; above 1 if none."""
    steps = [i / 20 for i in range(10, 20)]
    grid = held_out.groupBy("kind").agg(*[
        F.try_divide(F.sum(F.when(F.col("p") >= t, F.col("label") * F.col("weight"))), F.sum(F.when(F.col("p") >= t, F.col("weight"))))
        .alias(f"t{i}") for i, t in enumerate(steps)]).collect()
    least = {r.kind: next((t for i, t in enumerate(steps) if (r[f"t{i}"] or 0) >= precision), 2.0) for r in grid}
    return F.array(*[F.lit(float(least.get(k, 2.0))) for k in range(len(KINDS))])


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.95) -> DataFrame:
    """Per row: the id, `base` spans (strict, checked) and `added` spans (accepted proposals).

    Spans hold kind (position in KINDS), start and end in code points, sorted by
    kind and start.  An added span overlaps no base span and no other added one
    that is likelier.  A null or empty text has no spans.  Every
    strict match counts: seven in ten train the trees, the others set the
    thresholds.  Matches with equal features are counted first and weigh as
    many, so the table to learn from stays small.
    """
    found = written(df.select(id_col, candidates(df, text_col).alias("found")), "personal-data")
    decided = found.select(id_col, F.explode(F.filter("found", lambda m: m["strict"])).alias("m")).select(id_col, "m.*")
    in_fit = hash_share(F.lit("fit"), id_col, "kind", "start") < 0.7
    matches = written(decided.groupBy(*FEATURES, F.col("passes").cast("double").alias("label"), in_fit.alias("fit"))
                      .agg(F.count(F.lit(1)).cast("double").alias("weight")), "personal-data-matches")
    probability = boosted_trees(matches.where("fit"), FEATURES, "weight")
    least = _thresholds(matches.where("not fit").withColumn("p", probability(F.col)), precision)

    plain = F.expr("transform(filter(found, m -> m.passes), m -> struct(m.kind as kind, m.start as start, m.end as end))")
    judged = F.transform(F.filter("found", lambda m: ~m["strict"]), lambda m: F.struct(
        m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), probability(lambda f: m[f]).alias("p")))

    def apart(a: Column, b: Column) -> Column:
        return (a["end"] <= b["start"]) | (b["end"] <= a["start"])

    likely = F.filter(judged, lambda m: m["p"] >= F.get(least, m["kind"]))
    free = F.filter("likely", lambda m: F.forall("base", lambda b: apart(m, b)))
    best = F.filter("free", lambda m: F.forall("free", lambda o: apart(m, o) | (o["p"] < m["p"]) | (
        (o["p"] == m["p"]) & (F.struct(o["start"], o["kind"]) >= F.struct(m["start"], m["kind"])))))
    return (found.withColumn("base", plain).withColumn("likely", likely).withColumn("free", free)
            .select(id_col, "base", F.array_sort(F.transform(best, lambda m: F.struct(
                m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))).alias("added")))


def span_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of base spans per kind, a digest of them, and all spans as kind:start:end."""

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def of(kind: int):
        return lambda s: s["kind"] == kind

    counts = [F.size(F.filter("base", of(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select(id_col, *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
