"""Star schema: customer, product and date dimensions, the sales fact, and dimension upkeep.

Surrogate keys are unique within one build and are taken from
`monotonically_increasing_id` (no sort, no single-task numbering).  Because
that id depends on partitioning, a dimension is written once and the fact is
joined to the *written* dimension, never to a re-evaluation of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import day_name, month_label
from ledgerlens.sources.sinks import write_parquet

FACT_COLUMNS = ["invoice", "customer_key", "product_key", "country_key", "date_key", "invoice_date",
                "order_month", "quantity", "price", "line_revenue"]


def _first_country(tx: DataFrame) -> DataFrame:
    """customer_id and the country of its earliest line (ties by invoice, then country)."""
    return (tx.groupBy("customer_id")
            .agg(F.min(F.struct("invoice_date", "invoice", "country")).alias("_f"),
                 F.min("invoice_date").alias("first_purchase"))
            .select("customer_id", F.col("_f.country").alias("country"), "first_purchase"))


def build_dim_customer(tx: DataFrame) -> DataFrame:
    """One row per customer_id: surrogate key, home country and an empty segment."""
    return (_first_country(tx)
            .select(F.monotonically_increasing_id().alias("customer_key"), "customer_id", "country",
                    F.lit(None).cast("string").alias("rfm_segment")))


def build_dim_product(tx: DataFrame) -> DataFrame:
    """One row per stock_code: surrogate key and the description on most of its lines
    (smallest text on a tie)."""
    counts = tx.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    usual = (counts.groupBy("stock_code")
             .agg(F.min(F.struct((-F.col("n")).alias("negn"), F.col("description"))).alias("_u"))
             .select("stock_code", F.col("_u.description").alias("description")))
    return usual.select(F.monotonically_increasing_id().alias("product_key"), "stock_code", "description")


def date_key(ts) -> F.Column:
    return F.date_format(ts, "yyyyMMdd").cast("int")


def build_dim_date(tx: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last sale, with or without sales."""
    span = tx.agg(F.to_date(F.min("invoice_date")).alias("lo"), F.to_date(F.max("invoice_date")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))
    return days.select(date_key(F.col("date")).alias("date_key"), "date",
                       F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                       month_label(F.col("date")).alias("order_month"),
                       day_name(F.col("date")).alias("day_of_week"))


def build_fact_sales(tx: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                     country_list: DataFrame) -> DataFrame:
    """One row per clean line with its dimension keys and measures.

    The customer and product dimensions grow with the data, so they are
    joined by shuffle (AQE turns a join into a broadcast only when the
    runtime size is under the broadcast threshold, and splits a customer with
    a huge share of lines as a skewed partition).  The country list has a
    fixed size and is broadcast.  Left joins keep every line.
    """
    return (tx.join(dim_customer.select("customer_id", "customer_key"), "customer_id", "left")
            .join(dim_product.select("stock_code", "product_key"), "stock_code", "left")
            .join(F.broadcast(country_list.select(F.col("country_name").alias("country"), "country_key")),
                  "country", "left")
            .select("invoice", "customer_key", "product_key", "country_key",
                    date_key(F.col("invoice_date")).alias("date_key"), "invoice_date", "order_month",
                    "quantity", "price", F.col("revenue").alias("line_revenue")))


@dataclass
class StarPaths:
    dim_customer: str
    dim_product: str
    dim_date: str
    dim_country: str
    fact_sales: str


def star_paths(base: str) -> StarPaths:
    b = base.rstrip("/")
    return StarPaths(f"{b}/dim_customer", f"{b}/dim_product", f"{b}/dim_date", f"{b}/dim_country",
                     f"{b}/fact_sales")


def load_star(spark: SparkSession, tx: DataFrame, country_list: DataFrame, base: str) -> StarPaths:
    """Write the dimensions, then the fact (partitioned by order_month) joined to the written
    dimensions; check that the fact keeps the row count and revenue of the clean lines."""
    paths = star_paths(base)
    write_parquet(build_dim_customer(tx), paths.dim_customer)
    write_parquet(build_dim_product(tx), paths.dim_product)
    write_parquet(build_dim_date(tx), paths.dim_date)
    write_parquet(country_list, paths.dim_country)
    fact = build_fact_sales(tx, spark.read.parquet(paths.dim_customer),
                            spark.read.parquet(paths.dim_product), spark.read.parquet(paths.dim_country))
    write_parquet(fact, paths.fact_sales, partition_by=["order_month"])
    written = spark.read.parquet(paths.fact_sales).agg(F.count(F.lit(1)), F.sum("line_revenue")).first()
    expected = tx.agg(F.count(F.lit(1)), F.sum("revenue")).first()
    if written[0] != expected[0] or written[1] != expected[1]:
        raise ValueError(f"fact_sales check failed: wrote {written[0]} rows / {written[1]} revenue, "
                         f"clean lines have {expected[0]} / {expected[1]}")
    return paths


def read_fact(spark: SparkSession, paths: StarPaths) -> DataFrame:
    return spark.read.parquet(paths.fact_sales).select(*FACT_COLUMNS)


def warehouse_lines(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                    dim_country: DataFrame) -> DataFrame:
    """The fact joined back to its dimensions (inner joins), as sales lines."""
    return (fact.join(dim_customer.select("customer_key", "customer_id"), "customer_key")
            .join(dim_product.select("product_key", "stock_code", "description"), "product_key")
            .join(F.broadcast(dim_country.select("country_key", "country_name")), "country_key")
            .select("invoice", "customer_id", "stock_code", "description", "country_name",
                    "invoice_date", "order_month", "quantity", "price", "line_revenue"))


def upsert_customer_accounts(accounts: DataFrame, tx: DataFrame, country_list: DataFrame) -> DataFrame:
    """New snapshot of the customer accounts: all existing rows unchanged plus one row per clean
    customer_id without an account.  New keys lie above every existing key; rerunning on the
    result adds nothing."""
    max_key = accounts.agg(F.coalesce(F.max("customer_key"), F.lit(0))).scalar()
    new = (_first_country(tx)
           .join(accounts.select("customer_id"), "customer_id", "left_anti")
           .join(F.broadcast(country_list.select(F.col("country_name").alias("country"), "country_key")),
                 "country", "left"))
    added = new.select(
        (max_key + 1 + F.monotonically_increasing_id()).cast("long").alias("customer_key"),
        "customer_id", "country_key", F.lit(None).cast("string").alias("rfm_segment"),
        F.lit(None).cast("timestamp_ntz").alias("segment_updated_at"),
        F.col("first_purchase").alias("created_at"))
    return accounts.unionByName(added)
