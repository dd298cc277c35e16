"""Profiling of raw invoice lines before cleaning: shape, gaps, repeats, signs, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import elapsed_days
from ledgerlens.functions.ranking import histogram
from ledgerlens.operators.cleaning import is_cancellation
from ledgerlens.sources.tables import SOURCE_COLUMNS

TEXT_COLUMNS = ["invoice", "stock_code", "description", "customer_id", "country"]
NUMERIC_COLUMNS = ["quantity", "price"]


def dataset_overview(raw: DataFrame) -> DataFrame:
    """One row: rows, columns, first and last invoice_date and the span in whole days."""
    return (raw.agg(F.count(F.lit(1)).alias("rows"),
                    F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
            .select("rows", F.lit(len(raw.columns)).alias("columns"), "first_date", "last_date",
                    elapsed_days("first_date", "last_date").alias("span_days")))


def preview_lines(raw: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest rows ordered by every column, ascending, nulls first (distributed top-k)."""
    order = [F.col(c).asc_nulls_first() for c in raw.columns]
    return raw.orderBy(*order).limit(n)


def missing_report(raw: DataFrame) -> DataFrame:
    """Null count, share (2 decimals, half to even) and type of every column, most missing first."""
    row = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(raw.columns)])
    dtypes = dict(raw.dtypes)
    out = row.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"),
                 F.col(f"_m{i}").alias("missing_count"), F.lit(dtypes[c]).alias("dtype"))
        for i, c in enumerate(raw.columns)])))
    return (out.select("column_name", "missing_count",
                       F.bround(F.try_divide(F.col("missing_count").cast("decimal(38,10)") * 100,
                                             F.col("_rows").cast("decimal(38,10)")), 2)
                       .cast("double").alias("missing_pct"),
                       "dtype", "_pos")
            .orderBy(F.col("missing_count").desc(), "_pos").drop("_pos"))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Rows repeating an earlier row in the eight source columns (nulls equal), count and share."""
    distinct = raw.select(*SOURCE_COLUMNS).distinct().agg(F.count(F.lit(1))).scalar()
    row = raw.agg(F.count(F.lit(1)).alias("rows"))
    return row.select("rows", (F.col("rows") - distinct).alias("duplicate_rows")).select(
        "rows", "duplicate_rows",
        F.bround(F.try_divide(F.col("duplicate_rows").cast("decimal(38,10)") * 100,
                              F.col("rows").cast("decimal(38,10)")), 2).cast("double").alias("duplicate_pct"))


def cancellation_report(raw: DataFrame) -> DataFrame:
    """Lines whose invoice starts with an upper-case 'C': count, share and signed value."""
    c = is_cancellation()
    row = raw.agg(F.count(F.lit(1)).alias("_rows"), F.count_if(c).alias("cancel_lines"),
                  F.coalesce(F.sum(F.when(c, F.col("quantity") * F.col("price"))), F.lit(0))
                  .cast("decimal(28,4)").alias("cancel_value"))
    return row.select("cancel_lines",
                      F.bround(F.try_divide(F.col("cancel_lines").cast("decimal(38,10)") * 100,
                                            F.col("_rows").cast("decimal(38,10)")), 2)
                      .cast("double").alias("cancel_pct"),
                      "cancel_value")


def nonpositive_report(raw: DataFrame) -> DataFrame:
    """Rows with quantity <= 0 and rows with price <= 0, counted independently."""
    return raw.agg(F.count_if(F.col("quantity") <= 0).alias("nonpositive_quantity"),
                   F.count_if(F.col("price") <= 0).alias("nonpositive_price"))


def _positive(raw: DataFrame) -> DataFrame:
    return raw.where((F.col("quantity") > 0) & (F.col("price") > 0))


def _measures(df: DataFrame) -> DataFrame:
    """Long form (measure, x) of quantity and price as doubles."""
    return df.select(F.inline(F.array(
        F.struct(F.lit("quantity").alias("measure"), F.col("quantity").cast("double").alias("x")),
        F.struct(F.lit("price").alias("measure"), F.col("price").cast("double").alias("x")))))


def log_histograms(raw: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width histograms of ln(1 + quantity) and ln(1 + price) over rows where both are positive."""
    logs = _measures(_positive(raw)).withColumn("x", F.log1p("x"))
    return histogram(logs, "x", bins, group_cols=["measure"]).orderBy(F.col("measure").desc(), "bin")


def _numeric_summary(long: DataFrame) -> DataFrame:
    """Per measure: count, mean, sample std, min, quartiles (exact, interpolated) and max.

    Quantity and price take few distinct values (whole units, whole cents),
    which bounds the memory of the exact `percentile` aggregate.
    """
    return long.groupBy("measure").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.percentile("x", 0.25).alias("p25"),
        F.percentile("x", 0.5).alias("p50"), F.percentile("x", 0.75).alias("p75"),
        F.max("x").alias("max"))


def positive_stats(raw: DataFrame) -> DataFrame:
    """Summary statistics of quantity and price over rows where both are positive."""
    return _numeric_summary(_measures(_positive(raw))).orderBy(F.col("measure").desc())


def describe_raw_lines(raw: DataFrame) -> DataFrame:
    """Per column: non-null count; for text distinct count and most frequent value (smallest on
    a tie); for quantity and price mean, std, min, quartiles and max; timestamps count only."""
    text = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_COLUMNS])))
    freq = (text.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq")))
    text_stats = (freq.groupBy("column_name")
                  .agg(F.count(F.lit(1)).alias("distinct_count"),
                       F.sum("freq").alias("non_null"),
                       F.min(F.struct((-F.col("freq")).alias("negfreq"), F.col("value"))).alias("_top"))
                  .select("column_name", "non_null", "distinct_count",
                          F.col("_top.value").alias("top"), (-F.col("_top.negfreq")).alias("top_freq")))
    num = (_numeric_summary(_measures(raw))
           .withColumnRenamed("measure", "column_name").withColumnRenamed("count", "non_null"))
    counts = raw.agg(*[F.count(c).alias(c) for c in raw.columns])
    all_cols = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(c).alias("non_null"))
        for i, c in enumerate(raw.columns)])))
    out = (all_cols.join(text_stats.drop("non_null"), "column_name", "left")
           .join(num.drop("non_null"), "column_name", "left"))
    return out.select("column_name", "non_null", "distinct_count", "top", "top_freq", "mean", "std",
                      "min", "p25", "p50", "p75", "max", "_pos").orderBy("_pos").drop("_pos")


def schema_report(clean: DataFrame) -> DataFrame:
    """Per column of the clean table: position, type, non-null count and the value in the
    smallest row (all columns ascending, nulls first), as text."""
    cols = clean.columns
    row = clean.agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_first"),
                    *[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)])
    dtypes = dict(clean.dtypes)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(dtypes[c]).alias("dtype"), F.col(f"_n{i}").alias("non_null"),
                 F.col(f"_first.{c}").cast("string").alias("sample"))
        for i, c in enumerate(cols)])))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Rows per arrival delay in whole days (invoice_date to ingested_at) and the cumulative share.

    The grouped table has one row per observed delay, so the running-sum
    window over it is small.
    """
    g = (raw.select(elapsed_days("invoice_date", "ingested_at").alias("delay_days"))
         .groupBy("delay_days").agg(F.count(F.lit(1)).alias("rows")))
    running = F.sum("rows").over(Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("rows").over(Window.partitionBy())
    return g.select("delay_days", "rows", (running * 100.0 / total).alias("cumulative_pct")).orderBy("delay_days")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DATASET_OVERVIEW_SQL = """
SELECT count(*) AS rows, 9 AS columns, min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       floor((epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) / 86400000000)::INT AS span_days
FROM invoice_lines
"""

PREVIEW_LINES_SQL = """
SELECT * FROM invoice_lines
ORDER BY invoice NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST,
         invoice_date NULLS FIRST, price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST,
         ingested_at NULLS FIRST
LIMIT 5
"""

DUPLICATE_REPORT_SQL = """
SELECT count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date,
                                                 price, customer_id, country FROM invoice_lines)) AS duplicate_rows,
       round_even((count(*) - (SELECT count(*) FROM (SELECT DISTINCT invoice, stock_code, description, quantity,
                   invoice_date, price, customer_id, country FROM invoice_lines)))::DECIMAL(38,10) * 100
                  / count(*), 2)::DOUBLE AS duplicate_pct
FROM invoice_lines
"""

CANCELLATION_REPORT_SQL = """
SELECT count(*) FILTER (WHERE starts_with(invoice, 'C')) AS cancel_lines,
       round_even((count(*) FILTER (WHERE starts_with(invoice, 'C')))::DECIMAL(38,10) * 100 / count(*), 2)::DOUBLE
         AS cancel_pct,
       CAST(coalesce(sum(quantity * price) FILTER (WHERE starts_with(invoice, 'C')), 0) AS DECIMAL(28,4))
         AS cancel_value
FROM invoice_lines
"""

NONPOSITIVE_REPORT_SQL = """
SELECT count(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity,
       count(*) FILTER (WHERE price <= 0) AS nonpositive_price
FROM invoice_lines
"""

POSITIVE_STATS_SQL = """
WITH p AS (SELECT quantity::DOUBLE AS q, price::DOUBLE AS pr FROM invoice_lines WHERE quantity > 0 AND price > 0),
l AS (SELECT 'quantity' AS measure, q AS x FROM p UNION ALL SELECT 'price', pr FROM p)
SELECT measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM l GROUP BY measure
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT floor((epoch_us(ingested_at) - epoch_us(invoice_date)) / 86400000000)::INT AS delay_days
           FROM invoice_lines),
g AS (SELECT delay_days, count(*) AS rows FROM d GROUP BY 1)
SELECT delay_days, rows,
       sum(rows) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100.0
         / sum(rows) OVER () AS cumulative_pct
FROM g
"""

MISSING_REPORT_SQL = """
WITH n AS (SELECT count(*) AS rows,
                  count(*) FILTER (WHERE invoice IS NULL) AS invoice,
                  count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
                  count(*) FILTER (WHERE description IS NULL) AS description,
                  count(*) FILTER (WHERE quantity IS NULL) AS quantity,
                  count(*) FILTER (WHERE invoice_date IS NULL) AS invoice_date,
                  count(*) FILTER (WHERE price IS NULL) AS price,
                  count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
                  count(*) FILTER (WHERE country IS NULL) AS country,
                  count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at FROM invoice_lines),
l AS (SELECT rows, column_name, missing_count FROM n
      UNPIVOT (missing_count FOR column_name IN (invoice, stock_code, description, quantity, invoice_date, price,
                                                 customer_id, country, ingested_at)))
SELECT column_name, missing_count,
       round_even(missing_count::DECIMAL(38,10) * 100 / rows, 2)::DOUBLE AS missing_pct,
       CASE column_name WHEN 'quantity' THEN 'int' WHEN 'price' THEN 'decimal(12,4)'
            WHEN 'invoice_date' THEN 'timestamp_ntz' WHEN 'ingested_at' THEN 'timestamp_ntz'
            ELSE 'string' END AS dtype FROM l
"""
