"""Products to offer to customers who are about to be lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import calendar_days
from ledgerlens.operators.affinity import PRODUCT_AFFINITY_SQL
from ledgerlens.operators.cleaning import CLEAN_LINES_CTES, reference_time

# Codes without a digit stand for services such as postage.
_IS_PRODUCT = "stock_code rlike '[0-9]'"


def _weakness() -> list[Column]:
    """Sort keys of a pair, strongest lift first, exact where doubles would make different lifts equal.

    Lift grows with invoices_both / (invoices_a x invoices_b).  The keys are the
    first 36 decimals of that fraction, negated, which tell all fractions of
    up to a billion invoices per product apart.
    """
    size = F.col("invoices_a").cast("decimal(19,0)") * F.col("invoices_b").cast("decimal(19,0)")
    scaled = F.col("invoices_both").cast("decimal(19,0)") * F.lit(10**18)
    rest = (scaled % size).cast("decimal(19,0)") * F.lit(10**18)
    return [-F.call_function("div", scaled, size), -F.call_function("div", rest, size)]


def reengagement_offers(tx: DataFrame, pairs: DataFrame, n: int = 5, silent_days: tuple[int, int] = (90, 365)) -> DataFrame:
    """Per at-risk customer the n best products they never bought, each with the purchase that suggests it.

    `pairs` are products bought together (`affinity.product_affinity`), a list
    that does not grow with the lines.  Each product gets its suggestions best
    first.  With m products bought, everything behind the first n + m places of
    such a list has n better offers before it, so it is left out.  The rest is
    reduced by comparing numbers, beside the customer's purchases: only the
    purchases are shuffled, never the candidates.
    """
    silence = calendar_days(F.max("invoice_date"), reference_time(tx))
    at_risk = tx.groupBy("customer_id").agg(silence.alias("days")).where(F.col("days").between(*silent_days)).select("customer_id")
    bought = tx.where(_IS_PRODUCT).select("customer_id", "stock_code").distinct().join(at_risk, "customer_id")

    strong = pairs.where("lift > 1").select("stock_code_a", "stock_code_b", "lift", F.struct(*_weakness()).alias("weakness"))
    either_way = [strong.select(F.col(f"stock_code_{a}").alias("because_of"), F.col(f"stock_code_{b}").alias("stock_code"), "lift", "weakness")
                  for a, b in ("ab", "ba")]
    suggestions = (either_way[0].union(either_way[1]).where(_IS_PRODUCT)
                   .withColumn("number", F.row_number().over(Window.orderBy("weakness", "because_of", "stock_code")))
                   .withColumn("place", F.dense_rank().over(Window.orderBy("weakness"))))
    lists = suggestions.groupBy("because_of").agg(F.sort_array(F.collect_list(F.struct("number", "stock_code"))).alias("list"))

    # A number of partitions keeps small purchases with many candidates from being put into one task.
    tasks = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = (bought.withColumnRenamed("stock_code", "because_of").repartition(tasks, "customer_id")
            .withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("customer_id")).cast("int")))
    # A product bought already meets its own number 0, which no suggestion has.
    own = F.array(F.struct(F.lit(0).alias("number"), F.col("because_of").alias("stock_code")))
    best = (held.join(F.broadcast(lists), "because_of")
            .select("customer_id", F.inline(F.concat(own, F.slice("list", 1, F.col("held") + n))))
            .groupBy("customer_id", "stock_code").agg(F.min("number").alias("number")).where("number > 0")
            .join(F.broadcast(suggestions.select("number", "place", "because_of", "lift")), "number"))
    order = Window.partitionBy("customer_id").orderBy("place", "stock_code")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("customer_id", "rank", "stock_code", "because_of", "lift"))


REENGAGEMENT_OFFERS_SQL = f"""
WITH affinity AS ({PRODUCT_AFFINITY_SQL}),
{CLEAN_LINES_CTES},
risk AS (SELECT customer_id FROM tx, ref GROUP BY customer_id, r
         HAVING date_diff('day', max(invoice_date)::DATE, r::DATE) BETWEEN 90 AND 365),
bought AS (SELECT DISTINCT customer_id, stock_code FROM tx JOIN risk USING (customer_id) WHERE regexp_matches(stock_code, '[0-9]')),
ways AS (SELECT stock_code_a AS because_of, stock_code_b AS stock_code, lift FROM affinity WHERE lift > 1
         UNION ALL SELECT stock_code_b, stock_code_a, lift FROM affinity WHERE lift > 1),
found AS (SELECT b.customer_id, w.stock_code, w.because_of, w.lift,
                 row_number() OVER (PARTITION BY b.customer_id, w.stock_code ORDER BY w.lift DESC, w.because_of) AS nth
          FROM bought b JOIN ways w ON b.stock_code = w.because_of
          WHERE regexp_matches(w.stock_code, '[0-9]')
            AND NOT EXISTS (SELECT 1 FROM bought o WHERE o.customer_id = b.customer_id AND o.stock_code = w.stock_code)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lift DESC, stock_code) AS rank FROM found WHERE nth = 1)
SELECT customer_id, rank::INT AS rank, stock_code, because_of, lift FROM ranked WHERE rank <= 5
"""
