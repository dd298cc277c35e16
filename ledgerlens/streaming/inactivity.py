"""Alerts about customers who stay silent, raised and corrected while sales arrive.

Each micro-batch goes through the staging table first, so a sale counts once
however often it is delivered.  Its new lines are added up per customer and day
and appended to a table of purchase days.  That table is the state of the stream:
a customer has at most one entry per day and batch, however many lines they buy.

The newest invoice date is the clock.  A batch can change the alerts of two kinds
of customers: those with new lines, and those whose last purchase falls more than
90 days behind because the clock moved on.  Only their alerts are worked out
again, before and after the batch, and the differences are appended to the alert
log: `raised`, `corrected` (more revenue, a return) or `withdrawn`.

Every batch writes folders of its own and reads only those of earlier batches.
If it is repeated after a stop, it writes the same again, so alerts are neither
lost nor repeated, and the current alerts do not depend on the order of arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ledgerlens.sources.sinks import write_parquet
from ledgerlens.streaming.staging import STREAM_CLEAN_STAGING_SQL, merge_batch, newly_staged, start_batches

SILENT_DAYS = 90
ALERT_COLUMNS = ["customer_id", "last_purchase", "lapsed_on", "revenue_so_far", "returned_at"]
DAYS_SCHEMA = "customer_id string, day date, first_at timestamp_ntz, last_at timestamp_ntz, revenue decimal(28,4), batch_id long"
LOG_SCHEMA = ("customer_id string, last_purchase timestamp_ntz, lapsed_on date, revenue_so_far decimal(28,4), returned_at timestamp_ntz, "
              "change string, batch_id long")


def purchase_days(lines: DataFrame) -> DataFrame:
    """Per customer and day with purchases: first and last purchase time and revenue."""
    return (lines.groupBy("customer_id", F.to_date("invoice_date").alias("day"))
            .agg(F.min("invoice_date").alias("first_at"), F.max("invoice_date").alias("last_at"),
                 F.sum(F.col("quantity") * F.col("price")).cast("decimal(28,4)").alias("revenue")))


def lapses(days: DataFrame, today: dt.date | None, silent_days: int = SILENT_DAYS) -> DataFrame:
    """One row per time that a customer was silent for more than `silent_days`, up to `today`.

    `days` may hold several rows for a customer's day.
    """
    days = days.groupBy("customer_id", "day").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                                                  F.sum("revenue").alias("revenue"))
    # A customer has at most one row per day, so these windows stay small.
    in_order = Window.partitionBy("customer_id").orderBy("day")
    return (days.withColumns({"next_day": F.lead("day").over(in_order), "returned_at": F.lead("first_at").over(in_order),
                              "revenue_so_far": F.sum("revenue").over(in_order).cast("decimal(28,4)")})
            .where(F.datediff(F.coalesce("next_day", F.lit(today).cast("date")), "day") > silent_days)
            .select("customer_id", F.col("last_at").alias("last_purchase"), F.date_add("day", silent_days + 1).alias("lapsed_on"),
                    "revenue_so_far", "returned_at"))


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of batch folders; empty while none is written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def update_alerts(spark: SparkSession, rows: DataFrame, batch_id: int, base: str, silent_days: int = SILENT_DAYS) -> None:
    """Apply one batch of raw lines to the tables under `base` and log what changes in the alerts."""
    merge_batch(spark, rows, batch_id, f"{base}/staging", f"{base}/quarantine")
    new = newly_staged(spark, f"{base}/staging", batch_id)
    write_parquet(purchase_days(new), f"{base}/purchase_days/batch_id={batch_id}")
    days = _table(spark, f"{base}/purchase_days", DAYS_SCHEMA).where(F.col("batch_id") <= batch_id)
    earlier = F.col("batch_id") < batch_id
    before, now = days.agg(F.max(F.when(earlier, F.col("day"))), F.max("day")).first()
    latest = F.max(F.when(earlier, F.col("day")))
    fell_behind = (F.datediff(F.lit(now).cast("date"), latest) > silent_days) & (F.datediff(F.lit(before).cast("date"), latest) <= silent_days)
    touched = days.groupBy("customer_id").agg(F.max(~earlier).alias("bought"), fell_behind.alias("fell_behind")).where("bought or fell_behind")
    concerned = days.join(touched.select("customer_id"), "customer_id", "left_semi")
    key = ["customer_id", "last_purchase"]
    old = lapses(concerned.where(earlier), before, silent_days).select(*key, F.struct(*ALERT_COLUMNS[2:]).alias("old"))
    new = lapses(concerned, now, silent_days).select(*key, F.struct(*ALERT_COLUMNS[2:]).alias("new"))
    change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("corrected")
    log = (old.join(new, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
           .select(*key, F.coalesce("new", "old").alias("alert"), change.alias("change")).select(*key, "alert.*", "change"))
    write_parquet(log, f"{base}/alert_log/batch_id={batch_id}")


def start_alert_stream(spark: SparkSession, source_path: str, base: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream from a folder (or file glob) of raw line files; all tables lie under `base`."""
    return start_batches(spark, source_path, lambda df, batch_id: update_alerts(spark, df, batch_id, base),
                         f"{base}/_stream_checkpoint", max_files_per_trigger, available_now)


def read_alert_log(spark: SparkSession, base: str) -> DataFrame:
    """Every change to the alerts with the batch that made it."""
    return _table(spark, f"{base}/alert_log", LOG_SCHEMA)


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alerts that stand now: the last change of each, unless it was withdrawn."""
    return (read_alert_log(spark, base).groupBy("customer_id", "last_purchase")
            .agg(F.max_by(F.struct(*ALERT_COLUMNS[2:], "change"), "batch_id").alias("last"))
            .where("last.change <> 'withdrawn'").select("customer_id", "last_purchase", "last.*").select(*ALERT_COLUMNS))


# Reference SQL (DuckDB) for the alerts once every row has arrived.
STREAM_INACTIVITY_ALERTS_SQL = f"""
WITH staged AS ({STREAM_CLEAN_STAGING_SQL}),
p AS (SELECT customer_id, invoice_date, sum(quantity * price) AS revenue FROM staged GROUP BY ALL),
w AS (SELECT customer_id, invoice_date, lead(invoice_date) OVER o AS returned_at, sum(revenue) OVER o AS revenue_so_far
      FROM p WINDOW o AS (PARTITION BY customer_id ORDER BY invoice_date))
SELECT customer_id, invoice_date AS last_purchase, invoice_date::DATE + 91 AS lapsed_on,
       revenue_so_far::DECIMAL(28,4) AS revenue_so_far, returned_at
FROM w WHERE coalesce(returned_at, (SELECT max(invoice_date) FROM staged))::DATE - invoice_date::DATE > {SILENT_DAYS}
"""
