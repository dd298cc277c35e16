"""How long customers take to order again, counting those who have not come back yet.

Every order starts a wait that the customer's next order ends.  Waits without a next
order are open: so far the customer has been away that long.  The mean of ended waits
ignores them and looks too short; the product-limit estimate used here does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import elapsed_days
from ledgerlens.operators.churn import PURCHASE_GAPS_SQL, purchase_gaps
from ledgerlens.operators.cleaning import CLEAN_LINES_CTES

_LATER = 5  # this order and all later ones are one group


def time_to_next_order(tx: DataFrame) -> DataFrame:
    """Per order number (1 to 4, 5 for all later ones) and day on which waits ended.

    waiting = waits that lasted to this day or longer, returned = those that ended
    on it, still_away = estimated share of customers not back after it.
    """
    orders = purchase_gaps(tx).select("customer_id", "invoice", "order_date", "gap_days").checkpoint(eager=True)
    # Each task passes on a customer's first few orders only, so a very large customer is no burden.
    in_order = Window.partitionBy("customer_id").orderBy("order_date", "invoice")
    first = orders.select("customer_id", "invoice", F.row_number().over(in_order).alias("number")).where(F.col("number") <= _LATER)
    ended = (orders.where("gap_days is not null").join(first, ["customer_id", "invoice"], "left")
             .select((F.coalesce("number", F.lit(_LATER + 1)) - 1).alias("order_number"), F.col("gap_days").alias("day"), F.lit(1).alias("back")))
    open_waits = (orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last"))
                  .select(F.least("orders", F.lit(_LATER)).cast("int").alias("order_number"),
                          elapsed_days("last", tx.agg(F.max("invoice_date")).scalar()).alias("day"), F.lit(0).alias("back")))
    # From here on, at most one row per order number and day of history.
    days = ended.union(open_waits).groupBy("order_number", "day").agg(F.count(F.lit(1)).alias("waits"), F.sum("back").alias("returned"))
    by_day = Window.partitionBy("order_number").orderBy("day")
    return (days.withColumn("waiting", F.sum("waits").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
            .withColumn("still_away", F.product(1 - F.col("returned") / F.col("waiting")).over(by_day))
            .where("returned > 0").select("order_number", "day", "waiting", "returned", "still_away"))


def return_limits(curve: DataFrame, shares: tuple[float, ...] = (0.5, 0.75, 0.9)) -> DataFrame:
    """Per order number, the first day by which each share of customers is back; null if it is never reached."""
    return curve.groupBy("order_number").agg(
        *[F.min(F.when(F.round("still_away", 12) <= round(1 - s, 12), F.col("day"))).alias(f"day_{round(100 * s)}") for s in shares])


TIME_TO_NEXT_ORDER_SQL = f"""
WITH gaps AS ({PURCHASE_GAPS_SQL}),
latest AS (WITH {CLEAN_LINES_CTES} SELECT r FROM ref),
o AS (SELECT least(row_number() OVER w, {_LATER}) AS order_number, order_date, lead(gap_days) OVER w AS gap
      FROM gaps WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, invoice)),
waits AS (SELECT order_number, coalesce(gap, floor(date_diff('microsecond', order_date, r) / 86400000000)) AS day, gap IS NOT NULL AS back
          FROM o, latest),
days AS (SELECT order_number, day, count(*) AS n, count(*) FILTER (back) AS returned FROM waits GROUP BY 1, 2),
w AS (SELECT *, sum(n) OVER (PARTITION BY order_number ORDER BY day DESC) AS waiting FROM days)
SELECT order_number::INT AS order_number, day::INT AS day, waiting::BIGINT AS waiting, returned,
       (SELECT product(1 - e.returned / e.waiting) FROM w e WHERE e.order_number = w.order_number AND e.day <= w.day) AS still_away
FROM w WHERE returned > 0
"""
