"""Chance that a customer buys nothing in the next 90 days.

History is cut into periods of 90 days, counted back from the latest sale.  At
the end of each period every customer so far is described by how recently, how
often and for how much they bought; whether they buy in the period after it is
the outcome.  A logistic regression learns from the outcomes of the year before
a date and is applied to the customers as of that date.  It is applied twice:
to today, and to 90 days ago, where the outcome is known and shows how well the
prediction works.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import MICROS_PER_DAY, elapsed_days
from ledgerlens.operators.cleaning import reference_time
from ledgerlens.session import checkpoint_root

PERIOD_DAYS = 90
LEARNING_PERIODS = 4  # a year, so that every season counts once
FEATURES = ["recency_log", "tenure_log", "orders_log", "revenue_log", "overdue_log"]


def customers_by_period(tx: DataFrame, periods: int) -> DataFrame:
    """One row per customer and period end 0 (latest sale) to `periods` - 1, with features and outcome.

    Only lines up to the period's end count, except for `churned`: whether the
    customer buys nothing in the 90 days after it (null for period 0).
    """
    end = reference_time(tx)
    age = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), end)
    # A customer has at most one row per period and order: large accounts are combined before the shuffle.
    orders = (tx.withColumn("period", F.floor(age / F.lit(PERIOD_DAYS * MICROS_PER_DAY)).cast("int"))
              .groupBy("customer_id", "invoice", "period")
              .agg(F.sum("revenue").alias("revenue"), F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")))
    bought = (orders.groupBy("customer_id", "period")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.min("first").alias("first"),
                   F.max("last").alias("last")).checkpoint(eager=True))
    known = (bought.withColumn("as_of_period", F.explode(F.sequence(F.lit(0), F.least("period", F.lit(periods - 1)))))
             .groupBy("customer_id", "as_of_period")
             .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("double").alias("revenue"), F.min("first").alias("first"),
                  F.max("last").alias("last")))
    again = bought.select("customer_id", (F.col("period") + 1).alias("as_of_period"), F.lit(True).alias("again"))
    as_of = end - F.make_dt_interval(F.col("as_of_period") * PERIOD_DAYS)
    tenure = elapsed_days("first", "last")
    return (known.join(again, ["customer_id", "as_of_period"], "left")
            .withColumn("as_of", as_of.cast("timestamp_ntz")).withColumn("recency", elapsed_days("last", "as_of"))
            .select("as_of_period", "as_of", "customer_id", "recency",
                    F.when(F.col("as_of_period") > 0, F.col("again").isNull()).alias("churned"),
                    F.log1p(F.col("recency").cast("double")).alias("recency_log"), F.log1p(tenure.cast("double")).alias("tenure_log"),
                    F.log1p(F.col("orders").cast("double")).alias("orders_log"), F.log1p("revenue").alias("revenue_log"),
                    # The current silence against the customer's usual time between orders.
                    F.log1p(F.col("recency") * F.col("orders") / (tenure + PERIOD_DAYS)).alias("overdue_log")))


def _learned_chance(outcomes: DataFrame) -> Column:
    """P(churned) as an expression over FEATURES, fitted on known outcomes; null if there are none."""
    if outcomes.isEmpty():
        return F.lit(None).cast("double")
    rows = (VectorAssembler(inputCols=FEATURES, outputCol="features")
            .transform(outcomes.withColumn("label", F.col("churned").cast("double"))).select("label", "features"))
    model = LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)
    score = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        score += F.lit(float(weight)) * F.col(name)
    return 1 / (1 + F.exp(-score))


def predict_churn(tx: DataFrame) -> DataFrame:
    """Per customer, today and 90 days ago: days of silence, outcome where known, and the predicted chance of churn."""
    checkpoint_root(tx.sparkSession)
    known = customers_by_period(tx, LEARNING_PERIODS + 2).checkpoint(eager=True)
    found = None
    for period in (0, 1):
        chance = _learned_chance(known.where(F.col("as_of_period").between(period + 1, period + LEARNING_PERIODS)))
        scored = known.where(F.col("as_of_period") == period).select(
            "as_of", "customer_id", "recency", "churned", chance.alias("churn_probability"))
        found = scored if found is None else found.unionByName(scored)
    return found
