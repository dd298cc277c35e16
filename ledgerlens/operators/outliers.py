"""Outliers judged within each product, against the caps that the cleaning takes over all sales.

One global price cap removes every sale of an expensive product and keeps odd
prices of cheap ones.  This report shows where that happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money, strip_ws
from ledgerlens.functions.selection import percentiles
from ledgerlens.operators.cleaning import CLEAN_LINES_CTES, OUTLIER_PERCENTILE, SQL_WHITESPACE, valid_distinct_lines
from ledgerlens.session import checkpoint_root


def product_outlier_caps(raw: DataFrame, one_in: int = 100, p: float = OUTLIER_PERCENTILE) -> DataFrame:
    """Per product: its own quantity and price caps, normal sales the cleaning removes, and odd ones it keeps.

    A product's cap is the smallest of its values that at most one in `one_in`
    of its lines exceeds.  The caps are exact: lines are first counted per
    product, quantity and price, and everything else reads these counts, so a
    product with a large share of all lines is as small as any other.
    """
    checkpoint_root(raw.sparkSession)
    sales = (valid_distinct_lines(raw).groupBy(strip_ws("stock_code").alias("stock_code"), "quantity", "price")
             .agg(F.count(F.lit(1)).alias("lines")).checkpoint(eager=True))

    def own_caps(measure: str) -> DataFrame:
        product = Window.partitionBy("stock_code")
        up_to = F.sum("n").over(product.orderBy(measure).rowsBetween(Window.unboundedPreceding, 0))
        return (sales.groupBy("stock_code", measure).agg(F.sum("lines").alias("n"))
                .select("stock_code", measure, (up_to * one_in >= F.sum("n").over(product) * (one_in - 1)).alias("enough"))
                .where("enough").groupBy("stock_code").agg(F.min(measure).alias(f"{measure}_cap")))

    normal, kept = F.lit(True), F.lit(True)
    for measure in ("quantity", "price"):
        overall = percentiles(sales, F.col(measure), [p], F.col("lines"))[0]
        normal = normal & (F.col(measure) <= F.col(f"{measure}_cap"))
        kept = kept & (F.col(measure).cast("double") <= F.lit(overall).cast("double"))
    lines, revenue = F.col("lines"), F.col("lines") * F.col("quantity") * F.col("price")
    return (sales.join(own_caps("quantity"), "stock_code").join(own_caps("price"), "stock_code")
            .groupBy("stock_code", "quantity_cap", "price_cap")
            .agg(F.sum(lines).alias("lines"),
                 F.sum(F.when(normal & ~kept, lines).otherwise(0)).alias("global_only"),
                 money(F.coalesce(F.sum(F.when(normal & ~kept, revenue)), F.lit(0))).alias("global_only_revenue"),
                 F.sum(F.when(~normal & kept, lines).otherwise(0)).alias("product_only"))
            .select("stock_code", "lines", "quantity_cap", "price_cap", "global_only", "global_only_revenue", "product_only"))


PRODUCT_OUTLIER_CAPS_SQL = f"""
WITH {CLEAN_LINES_CTES},
v AS (SELECT trim(stock_code, {SQL_WHITESPACE}) AS stock_code, quantity, price,
             quantity::DOUBLE <= cq AND price::DOUBLE <= cp AS kept FROM s6, caps),
r AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n,
             row_number() OVER (PARTITION BY stock_code ORDER BY quantity) AS rq,
             row_number() OVER (PARTITION BY stock_code ORDER BY price) AS rp FROM v),
own AS (SELECT stock_code, min(quantity) FILTER (WHERE rq * 100 >= n * 99) AS quantity_cap,
               min(price) FILTER (WHERE rp * 100 >= n * 99) AS price_cap FROM r GROUP BY 1),
j AS (SELECT v.*, quantity_cap, price_cap, quantity <= quantity_cap AND price <= price_cap AS normal
      FROM v JOIN own USING (stock_code))
SELECT stock_code, count(*) AS lines, any_value(quantity_cap) AS quantity_cap, any_value(price_cap) AS price_cap,
       count(*) FILTER (WHERE normal AND NOT kept) AS global_only,
       coalesce(sum(quantity * price) FILTER (WHERE normal AND NOT kept), 0)::DECIMAL(28,4) AS global_only_revenue,
       count(*) FILTER (WHERE NOT normal AND kept) AS product_only
FROM j GROUP BY stock_code
"""
