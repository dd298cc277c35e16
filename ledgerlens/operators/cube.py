"""Exact figures for every choice of month, country and segment.

Distinct customers and orders cannot be added up, so the cells table keeps them as
bitmaps: each customer and each invoice has a number, and a cell has one bit per
number, in buckets of 32,768.  Bitmaps of any cells can be merged, and their bits
counted, without going back to the lines.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import id_order, money
from ledgerlens.functions.ranking import with_global_rank
from ledgerlens.operators.cleaning import CLEAN_LINES_CTES
from ledgerlens.operators.rfm import RFM_TABLE_NTILE_SQL

AXES = ["order_month", "country", "segment"]


def cube_cells(tx: DataFrame, segments: DataFrame) -> DataFrame:
    """The finest cells: month, country, segment, kind (customers, orders or sums), bucket, bits, units and revenue.

    `segments` has customer_id and segment.  Rows of kind `sums` hold units and revenue, the others bitmaps.
    """
    numbered = with_global_rank(segments.select("customer_id", "segment"), id_order(), "customer")
    invoices = with_global_rank(tx.where("invoice is not null").select("invoice").distinct(), [F.col("invoice").asc()], "order")
    # Each invoice and customer once per cell before their bits are set.
    lines = tx.join(numbered, "customer_id").select(*AXES, "customer", "invoice", "quantity", "revenue")
    sums = lines.groupBy(*AXES).agg(F.sum("quantity").alias("units"), money(F.sum("revenue")).alias("revenue"))

    def bits(rows: DataFrame, kind: str, number: str) -> DataFrame:
        return (rows.groupBy(*AXES, F.bitmap_bucket_number(number).alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
                .select(*AXES, F.lit(kind).alias("kind"), "bucket", "bits", F.lit(0).cast("long").alias("units"), money(F.lit(0)).alias("revenue")))

    orders = lines.select(*AXES, "invoice").distinct().join(invoices, "invoice")
    return (bits(lines.select(*AXES, "customer").distinct(), "customers", "customer").union(bits(orders, "orders", "order"))
            .union(sums.select(*AXES, F.lit("sums"), F.lit(0).cast("long"), F.lit(None).cast("binary"), "units", "revenue")))


def merged_cells(cells: DataFrame, by: list[str]) -> DataFrame:
    """customers, orders, units and revenue of any set of cells, per value of the columns in `by` (none: one row)."""
    merged = (cells.groupBy(*by, "kind", "bucket")
              .agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))

    def count(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).alias(kind)

    return merged.groupBy(*by).agg(count("customers"), count("orders"), F.sum("units").alias("units"), money(F.sum("revenue")).alias("revenue"))


def dashboard_cube(cells: DataFrame) -> DataFrame:
    """All cells and all totals over one, two or three axes; an axis that is summed over is null."""
    levels = [list(by) for n in range(len(AXES) + 1) for by in combinations(AXES, n)]
    out = None
    for by in levels:
        level = merged_cells(cells, by).where("units is not null").select(
            *[F.col(a) if a in by else F.lit(None).cast("string").alias(a) for a in AXES], "customers", "orders", "units", "revenue")
        out = level if out is None else out.union(level)
    return out


DASHBOARD_CUBE_SQL = f"""
WITH seg AS (SELECT customer_id, segment FROM ({RFM_TABLE_NTILE_SQL})),
lines AS (WITH {CLEAN_LINES_CTES} SELECT * FROM tx)
SELECT order_month, country, segment, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice) AS orders,
       sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(28,4) AS revenue
FROM lines JOIN seg USING (customer_id) GROUP BY CUBE (order_month, country, segment) HAVING count(*) > 0
"""
