"""Cleaning of raw invoice lines: seven rules, then normalisation and derived columns.

The rules run in a fixed order, and the order matters: it decides the audit
counts and the population behind the outlier caps.

1. duplicates: rows equal in the eight source columns (nulls equal, text as
   stored, `ingested_at` ignored) are kept once;
2. missing_customer: drop a null customer_id;
3. missing_description: drop a null description (blank text survives);
4. cancellations: drop invoices starting with an upper-case `C`
   (a null invoice and a lower-case `c` stay);
5. nonpositive_quantity: keep quantity > 0;
6. nonpositive_price: keep price > 0;
7. outliers: keep rows with quantity and price at or below their 99.9th
   percentiles (linearly interpolated) over the rows left by rule 6.

The rules compare text as delivered; only afterwards are customer_id,
stock_code, country and description stripped of surrounding white space and
the description upper-cased.  The invoice is never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import day_name, elapsed_days, month_label, pct, strip_ws
from ledgerlens.functions.copies import split_copies
from ledgerlens.functions.selection import percentile_subqueries
from ledgerlens.sources.sinks import write_parquet
from ledgerlens.sources.tables import SOURCE_COLUMNS

RULE_NAMES = ["duplicates", "missing_customer", "missing_description", "cancellations",
              "nonpositive_quantity", "nonpositive_price", "outliers"]

OUTLIER_PERCENTILE = 0.999

CLEAN_COLUMNS = ["invoice", "stock_code", "description", "quantity", "price", "invoice_date",
                 "customer_id", "country", "revenue", "order_total", "days_since_purchase",
                 "order_month", "order_year", "order_quarter", "order_day_of_week", "order_hour"]

# Header of the clean table's CSV form, in the same order.
CLEAN_CSV_HEADER = ["Invoice", "StockCode", "Description", "Quantity", "Price", "InvoiceDate", "CustomerID", "Country",
                    "Revenue", "OrderTotal", "DaysSincePurchase", "OrderMonth", "OrderYear", "OrderQuarter",
                    "OrderDayOfWeek", "OrderHour"]

# Columns of `clean_lines`, the input of every analysis: the eight source
# columns, revenue and the calendar columns.
LINE_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                "customer_id", "country", "revenue", "order_month", "order_year", "order_quarter",
                "order_day_of_week", "order_hour"]

CLEAN_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(12, 4)),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("revenue", T.DecimalType(18, 4)),
    T.StructField("order_total", T.DecimalType(28, 4)),
    T.StructField("days_since_purchase", T.IntegerType()),
    T.StructField("order_month", T.StringType()),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_quarter", T.IntegerType()),
    T.StructField("order_day_of_week", T.StringType()),
    T.StructField("order_hour", T.IntegerType()),
])

CLEAN_LINES_SCHEMA = T.StructType([CLEAN_SCHEMA[c] for c in LINE_COLUMNS])

# ---------------------------------------------------------------- rule predicates

def is_cancellation(invoice: str | Column = "invoice") -> Column:
    """True for invoices starting with an upper-case 'C'; false for null."""
    c = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(c.startswith("C"), F.lit(False))


def _passes(rule: int) -> Column:
    """Row-level predicate of rules 2-6 (true when the row survives the rule)."""
    return {
        2: F.col("customer_id").isNotNull(),
        3: F.col("description").isNotNull(),
        4: ~is_cancellation(),
        5: F.coalesce(F.col("quantity") > 0, F.lit(False)),
        6: F.coalesce(F.col("price") > 0, F.lit(False)),
    }[rule]


def first_failed_row_rule(caps: tuple[Column, Column] | None = None) -> Column:
    """Number (2-7) of the first row-level rule a distinct row fails, or null.

    With `caps` = (quantity cap, price cap) rule 7 is included.
    """
    expr = F.when(~_passes(2), 2)
    for rule in (3, 4, 5, 6):
        expr = expr.when(~_passes(rule), rule)
    if caps is not None:
        cap_q, cap_p = caps
        expr = expr.when(~((F.col("quantity") <= cap_q) & (F.col("price") <= cap_p)), 7)
    return expr.cast("int")


# ---------------------------------------------------------------- rules as steps

def drop_duplicate_lines(df: DataFrame) -> DataFrame:
    """Rule 1: keep one of each group of lines equal in the eight source columns.

    Copies are combined before the shuffle, so a line repeated very often
    reaches it as one row per scan task.
    """
    return df.select(*SOURCE_COLUMNS).dropDuplicates()


def drop_missing_customer(df: DataFrame) -> DataFrame:
    return df.where(_passes(2))


def drop_missing_description(df: DataFrame) -> DataFrame:
    return df.where(_passes(3))


def drop_cancellations(df: DataFrame) -> DataFrame:
    return df.where(_passes(4))


def keep_positive_quantity(df: DataFrame) -> DataFrame:
    return df.where(_passes(5))


def keep_positive_price(df: DataFrame) -> DataFrame:
    return df.where(_passes(6))


def outlier_caps(df: DataFrame, p: float = OUTLIER_PERCENTILE) -> tuple[Column, Column]:
    """Scalar-subquery columns for the p-th percentiles of quantity and price.

    The lines must have passed rules 5 and 6.
    """
    return tuple(percentile_subqueries(df, {"quantity": F.col("quantity"), "price": F.col("price")}, p))


def drop_outliers(df: DataFrame, p: float = OUTLIER_PERCENTILE) -> DataFrame:
    """Rule 7: keep rows at or below both caps (the caps remove rows, they do not clip)."""
    cap_q, cap_p = outlier_caps(df, p)
    return df.where((F.col("quantity") <= cap_q) & (F.col("price").cast("double") <= cap_p))


def valid_distinct_lines(raw: DataFrame) -> DataFrame:
    """Rules 1-6: one row per group of equal lines that passes the row-level rules.

    Rules 2-6 look only at a row's own values, so filtering before or after
    the de-duplication keeps the same rows; the filters run first, on the
    scan side.  Only lines that may have a copy are grouped; the others stay in
    the order of the extract, where the lines of an invoice are neighbours.
    Quantity and price also leave as columns of their own (`_q`, `_p`): a
    filter on those cannot be pushed below the grouping, which keeps this
    subtree identical in the outlier caps and in the kept rows, so Spark
    computes its shuffle once and reuses it.
    """
    rows = raw.select(*SOURCE_COLUMNS).where(first_failed_row_rule().isNull())
    single, repeated = split_copies(rows, SOURCE_COLUMNS)
    quantity, price = F.col("quantity"), F.col("price").cast("double")
    return (single.select(*SOURCE_COLUMNS, quantity.alias("_q"), price.alias("_p"))
            .union(repeated.groupBy(*SOURCE_COLUMNS).agg(F.max(quantity).alias("_q"), F.max(price).alias("_p"))))


def apply_cleaning_rules(raw: DataFrame, p: float = OUTLIER_PERCENTILE) -> DataFrame:
    """Rules 1-7 in order; returns the eight source columns as delivered.

    Same result as chaining `drop_duplicate_lines`, the four row filters and
    `drop_outliers`, planned so that the de-duplication runs once.
    """
    valid = valid_distinct_lines(raw)
    cap_q, cap_p = percentile_subqueries(valid, {"quantity": F.col("_q"), "price": F.col("_p")}, p)
    return valid.where((F.col("_q") <= cap_q) & (F.col("_p") <= cap_p)).select(*SOURCE_COLUMNS)


# ---------------------------------------------------------------- features

def normalize_values(df: DataFrame) -> DataFrame:
    """Strip customer_id, stock_code and country; strip and upper-case description."""
    return df.withColumns({
        "customer_id": strip_ws("customer_id"),
        "stock_code": strip_ws("stock_code"),
        "country": strip_ws("country"),
        "description": F.upper(strip_ws("description")),
    })


def add_revenue(df: DataFrame) -> DataFrame:
    """revenue = quantity x price, exactly, as decimal(18,4)."""
    return df.withColumn("revenue", (F.col("quantity") * F.col("price")).cast("decimal(18,4)"))


def add_calendar_features(df: DataFrame) -> DataFrame:
    ts = F.col("invoice_date")
    return df.withColumns({
        "order_month": month_label(ts),
        "order_year": F.year(ts),
        "order_quarter": F.quarter(ts),
        "order_day_of_week": day_name(ts),
        "order_hour": F.hour(ts),
    })


def reference_time(tx: DataFrame) -> Column:
    """Latest invoice_date of the lines, as a scalar-subquery column."""
    return tx.agg(F.max("invoice_date")).scalar()


def add_days_since_purchase(tx: DataFrame) -> DataFrame:
    """Whole 24-hour periods from each line's invoice_date to the latest invoice_date."""
    return tx.withColumn("days_since_purchase", elapsed_days("invoice_date", reference_time(tx)))


def add_order_total(tx: DataFrame) -> DataFrame:
    """Invoice revenue put on each of its lines; null for a null invoice.

    The totals are aggregated per invoice (partial aggregation first, so a
    huge invoice does not pile up in one task) and joined back; null invoices
    never match, and a skewed invoice is split by AQE's skew-join handling.
    """
    totals = (tx.where(F.col("invoice").isNotNull())
              .groupBy("invoice")
              .agg(F.sum("revenue").cast("decimal(28,4)").alias("order_total")))
    return tx.join(totals, "invoice", "left")


def clean_lines(raw: DataFrame, p: float = OUTLIER_PERCENTILE) -> DataFrame:
    """Rules 1-7, normalisation, revenue and calendar columns.

    This is the input of every analysis.  It leaves out order_total and
    days_since_purchase, which cost an extra shuffle or pass and which only
    the published clean table needs.
    """
    return (apply_cleaning_rules(raw, p)
            .transform(normalize_values)
            .transform(add_revenue)
            .transform(add_calendar_features))


def full_clean_table(lines: DataFrame) -> DataFrame:
    """The 16-column clean table: the clean lines plus order_total and days_since_purchase."""
    return lines.transform(add_order_total).transform(add_days_since_purchase).select(*CLEAN_COLUMNS)


def clean_invoice_lines(raw: DataFrame, p: float = OUTLIER_PERCENTILE) -> DataFrame:
    """The full clean table: 16 columns in published order."""
    return full_clean_table(clean_lines(raw, p))


def write_clean_table(clean: DataFrame, path: str) -> str:
    """Write the clean table partitioned by order_month, replacing any earlier version."""
    return write_parquet(clean, path, partition_by=["order_month"])


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean table back with its declared types, columns in published order."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- audits

def cleaning_log(raw: DataFrame, p: float = OUTLIER_PERCENTILE) -> DataFrame:
    """Rows before and after each of the seven rules, applied in order to all raw rows.

    Each distinct row gets its number of copies, the first row-level rule it
    fails and its quantity and price as columns of their own; only rows that
    may have a copy are grouped for it.  The outlier caps filter on those
    columns, which keeps the filter above the grouping, so the caps and the
    counts share its shuffle.  The seven step rows are then formed from a
    single row of counts.
    """
    single, repeated = split_copies(raw.select(*SOURCE_COLUMNS), SOURCE_COLUMNS)
    rule, quantity, price = first_failed_row_rule(), F.col("quantity").cast("double"), F.col("price").cast("double")
    groups = (single.select(F.lit(1).cast("long").alias("_n"), rule.alias("_rule"), quantity.alias("_q"), price.alias("_p"))
              .union(repeated.groupBy(*SOURCE_COLUMNS)
                     .agg(F.count(F.lit(1)).alias("_n"), F.max(rule).alias("_rule"), F.max(quantity).alias("_q"), F.max(price).alias("_p"))
                     .select("_n", "_rule", "_q", "_p")))
    valid = groups.where(F.col("_rule").isNull())
    cap_q, cap_p = percentile_subqueries(valid, {"quantity": F.col("_q"), "price": F.col("_p")}, p)
    over_cap = F.col("_rule").isNull() & ~((F.col("_q") <= cap_q) & (F.col("_p") <= cap_p))
    counts = groups.agg(
        F.sum("_n").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.count_if(F.col("_rule") == r).alias(f"removed_{r}") for r in range(2, 7)],
        F.count_if(over_cap).alias("removed_7"))
    raw_rows = F.coalesce(F.col("raw_rows"), F.lit(0))
    removed = [raw_rows - F.col("distinct_rows")] + [F.col(f"removed_{r}") for r in range(2, 8)]
    steps = []
    before = raw_rows
    for i, (name, rem) in enumerate(zip(RULE_NAMES, removed), start=1):
        after = before - rem
        steps.append(F.struct(
            F.lit(i).alias("step"), F.lit(name).alias("step_name"),
            before.cast("long").alias("rows_before"), after.cast("long").alias("rows_after"),
            rem.cast("long").alias("removed"), raw_rows.alias("_raw_rows")))
        before = after
    return (counts.select(F.inline(F.array(*steps)))
            .withColumn("removed_pct", pct("removed", "_raw_rows", 2, half_even=True))
            .drop("_raw_rows"))


def quarantine_invalid_lines(raw: DataFrame, p: float = OUTLIER_PERCENTILE) -> DataFrame:
    """Every raw row with `failed_rule`: the first rule (1-7) that removes it, or null.

    Of the rows equal in the eight source columns, rule 1 keeps one with the
    earliest ingested_at.  Only rows that may have a copy are compared.  Rows
    equal in every column are interchangeable, so they are counted once, tagged
    as a group and repeated again at the end.  The copies of a line repeated
    very often are dealt out in blocks before they are repeated.
    """
    single, repeated = split_copies(raw, SOURCE_COLUMNS)
    arrivals = Window.partitionBy(*SOURCE_COLUMNS).orderBy("ingested_at")
    groups = (repeated.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_first", F.row_number().over(arrivals) == 1)
              .checkpoint(eager=True))
    firsts = single.union(groups.where("_first").select(*raw.columns))
    caps = outlier_caps(firsts.where(first_failed_row_rule().isNull()), p)
    block = 10_000
    copies = (groups.withColumn("_n", F.col("_n") - F.col("_first").cast("int")).where("_n > 0")
              .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / block).cast("int"))))
              .hint("rebalance")
              .withColumn("_copy", F.explode(F.sequence(
                  F.lit(1), F.least(F.lit(block), F.col("_n") - F.col("_block") * block).cast("int")))))
    return (firsts.select(*raw.columns, first_failed_row_rule(caps).alias("failed_rule"))
            .union(copies.select(*raw.columns, F.lit(1).alias("failed_rule"))))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Common table expressions that rebuild the clean lines in DuckDB from a view
# named invoice_lines: `tx` holds the clean lines, `ref` the latest and earliest
# clean invoice_date.  Query reference SQL below and in the other operator
# modules starts with "WITH" + these.

SQL_WHITESPACE = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"

CLEAN_LINES_CTES = f"""
raw8 AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
         FROM invoice_lines),
s1 AS (SELECT DISTINCT * FROM raw8),
s6 AS (SELECT * FROM s1
       WHERE customer_id IS NOT NULL AND description IS NOT NULL
         AND NOT coalesce(starts_with(invoice, 'C'), false) AND quantity > 0 AND price > 0),
caps AS (SELECT quantile_cont(quantity::DOUBLE, 0.999) AS cq, quantile_cont(price::DOUBLE, 0.999) AS cp
         FROM s6),
s7 AS (SELECT s6.* FROM s6, caps WHERE quantity::DOUBLE <= cq AND price::DOUBLE <= cp),
tx AS (SELECT invoice, trim(stock_code, {SQL_WHITESPACE}) AS stock_code,
              upper(trim(description, {SQL_WHITESPACE})) AS description, quantity, price, invoice_date,
              trim(customer_id, {SQL_WHITESPACE}) AS customer_id, trim(country, {SQL_WHITESPACE}) AS country,
              CAST(quantity * price AS DECIMAL(18,4)) AS revenue,
              strftime(invoice_date, '%Y-%m') AS order_month, year(invoice_date) AS order_year,
              quarter(invoice_date) AS order_quarter, dayname(invoice_date) AS order_day_of_week,
              hour(invoice_date) AS order_hour
       FROM s7),
ref AS (SELECT max(invoice_date) AS r, min(invoice_date) AS r_first FROM tx)
"""

CLEANING_LOG_SQL = f"""
WITH {CLEAN_LINES_CTES},
n AS (SELECT (SELECT count(*) FROM invoice_lines) AS n0, (SELECT count(*) FROM s1) AS n1,
             (SELECT count(*) FROM s1 WHERE customer_id IS NOT NULL) AS n2,
             (SELECT count(*) FROM s1 WHERE customer_id IS NOT NULL AND description IS NOT NULL) AS n3,
             (SELECT count(*) FROM s1 WHERE customer_id IS NOT NULL AND description IS NOT NULL
                AND NOT coalesce(starts_with(invoice, 'C'), false)) AS n4,
             (SELECT count(*) FROM s1 WHERE customer_id IS NOT NULL AND description IS NOT NULL
                AND NOT coalesce(starts_with(invoice, 'C'), false) AND quantity > 0) AS n5,
             (SELECT count(*) FROM s6) AS n6, (SELECT count(*) FROM s7) AS n7),
steps AS (
  SELECT 1 AS step, 'duplicates' AS step_name, n0 AS b, n1 AS a, n0 FROM n UNION ALL
  SELECT 2, 'missing_customer', n1, n2, n0 FROM n UNION ALL
  SELECT 3, 'missing_description', n2, n3, n0 FROM n UNION ALL
  SELECT 4, 'cancellations', n3, n4, n0 FROM n UNION ALL
  SELECT 5, 'nonpositive_quantity', n4, n5, n0 FROM n UNION ALL
  SELECT 6, 'nonpositive_price', n5, n6, n0 FROM n UNION ALL
  SELECT 7, 'outliers', n6, n7, n0 FROM n)
SELECT step::INT AS step, step_name, b::BIGINT AS rows_before, a::BIGINT AS rows_after,
       (b - a)::BIGINT AS removed,
       round_even(((b - a) * 100)::DECIMAL(38,10) / n0, 2)::DOUBLE AS removed_pct
FROM steps ORDER BY step
"""

CLEAN_INVOICE_LINES_SQL = f"""
WITH {CLEAN_LINES_CTES},
totals AS (SELECT invoice, CAST(sum(revenue) AS DECIMAL(28,4)) AS order_total FROM tx
           WHERE invoice IS NOT NULL GROUP BY invoice)
SELECT tx.invoice, stock_code, description, quantity, price, invoice_date, customer_id, country, revenue,
       totals.order_total,
       floor((epoch_us(ref.r) - epoch_us(invoice_date)) / 86400000000)::INT AS days_since_purchase,
       order_month, order_year, order_quarter, order_day_of_week, order_hour
FROM tx LEFT JOIN totals ON tx.invoice = totals.invoice, ref
"""
