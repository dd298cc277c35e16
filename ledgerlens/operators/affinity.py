"""Products bought on the same invoices.

A pair can only reach the support limit if both products do.  So products below
the limit are dropped first; what is left is a bounded list, because at most
1 / limit products per average invoice can stand on a `limit` share of invoices.
Pairs are then made inside each invoice and counted with a partial sum per task.

The products of an invoice are handled in blocks.  An invoice longer than one
block is dealt over the cluster as pairs of blocks, so one very long invoice is
neither cut short nor left to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_LINES_CTES

_BLOCK = 200  # products


def _pairs(left: Column, right: Column) -> Column:
    """All pairs (a, b) with a from `left`, b from `right` and a before b."""
    pair = "struct<a: string, b: string>"
    return F.flatten(F.transform(left, lambda a: F.transform(
        F.filter(right, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")).cast(pair))))


def product_affinity(tx: DataFrame, one_in: int = 1_000, block: int = _BLOCK) -> DataFrame:
    """Pairs of products that share at least one in `one_in` invoices, with support, confidences and lift.

    An invoice counts once per product, however many lines it has.  Lines without
    an invoice number take no part.
    """
    items = tx.where("invoice is not null").select("invoice", "stock_code").distinct().checkpoint(eager=True)
    n = items.select("invoice").distinct().count()
    products = (items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("invoices"))
                .where(F.col("invoices") * one_in >= n).checkpoint(eager=True))
    baskets = (items.join(products.select("stock_code"), "stock_code")
               .groupBy("invoice").agg(F.array_sort(F.collect_set("stock_code")).alias("codes"))
               .where(F.size("codes") > 1))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size("codes") - 1) / block)),
                         lambda i: F.slice("codes", (i * block + 1).cast("int"), block))
    short = baskets.where(F.size("codes") <= block).select(F.explode(_pairs(F.col("codes"), F.col("codes"))).alias("p"))
    long = (baskets.where(F.size("codes") > block).select("invoice", blocks.alias("blocks"))
            .select("invoice", "blocks", F.posexplode("blocks").alias("i", "left"))
            .select("invoice", "i", "left", F.posexplode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("j", "right"))
            .repartition("invoice", "i", "j").select(F.explode(_pairs(F.col("left"), F.col("right"))).alias("p")))
    both = (short.union(long).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("invoices_both"))
            .where(F.col("invoices_both") * one_in >= n))
    share = F.col("invoices_both").cast("double")
    for end in ("a", "b"):
        both = both.join(products.select(F.col("stock_code").alias(end), F.col("invoices").alias(f"invoices_{end}")), end)
    return both.select(
        F.col("a").alias("stock_code_a"), F.col("b").alias("stock_code_b"), "invoices_a", "invoices_b", "invoices_both",
        (share / n).alias("support"), (share / F.col("invoices_a")).alias("confidence_ab"), (share / F.col("invoices_b")).alias("confidence_ba"),
        (share * n / (F.col("invoices_a").cast("double") * F.col("invoices_b"))).alias("lift"))


PRODUCT_AFFINITY_SQL = f"""
WITH {CLEAN_LINES_CTES},
items AS (SELECT DISTINCT invoice, stock_code FROM tx WHERE invoice IS NOT NULL),
n AS (SELECT count(DISTINCT invoice) AS n FROM items),
per AS (SELECT stock_code, count(*) AS k FROM items GROUP BY 1),
pairs AS (SELECT a.stock_code AS a, b.stock_code AS b, count(*) AS k
         FROM items a JOIN items b ON a.invoice = b.invoice AND a.stock_code < b.stock_code GROUP BY 1, 2)
SELECT a AS stock_code_a, b AS stock_code_b, p.k AS invoices_a, q.k AS invoices_b, pairs.k AS invoices_both,
       pairs.k / n.n::DOUBLE AS support, pairs.k / p.k::DOUBLE AS confidence_ab, pairs.k / q.k::DOUBLE AS confidence_ba,
       pairs.k * n.n::DOUBLE / (p.k::DOUBLE * q.k) AS lift
FROM pairs, n, per p, per q WHERE p.stock_code = a AND q.stock_code = b AND pairs.k * 1000 >= n.n
"""
