"""Revenue lost by selling below the catalogue's list price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money
from ledgerlens.operators.cleaning import CLEAN_LINES_CTES


def list_price_leakage(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product: units, revenue, list price, and what was sold below and above it.

    Today's list price is applied to all sales; of several catalogue prices the
    lowest counts.  Products missing from the catalogue keep null in its columns.
    """
    # Few prices per product: the sales shrink before they meet the catalogue.
    sold = tx.groupBy("stock_code", "price").agg(F.sum("quantity").alias("units"))
    listed = catalog.groupBy("stock_code").agg(F.min("list_price").alias("list_price"))

    def total(difference: Column) -> Column:
        return money(F.sum(F.col("units") * F.greatest(difference, F.lit(0).cast("decimal(13,4)"))))

    below, above = F.col("list_price") - F.col("price"), F.col("price") - F.col("list_price")
    known = F.col("list_price").isNotNull()
    return (sold.join(listed, "stock_code", "left").groupBy("stock_code", "list_price")
            .agg(F.sum("units").alias("units"), money(F.sum(F.col("units") * F.col("price"))).alias("revenue"),
                 total(below).alias("below_list"), total(above).alias("above_list"))
            .select("stock_code", "units", "revenue", "list_price", F.when(known, F.col("below_list")).alias("below_list"),
                    F.when(known, F.col("above_list")).alias("above_list")))


LIST_PRICE_LEAKAGE_SQL = f"""
WITH {CLEAN_LINES_CTES},
listed AS (SELECT stock_code, min(list_price) AS list_price FROM product_catalog GROUP BY 1)
SELECT stock_code, sum(quantity)::BIGINT AS units, sum(revenue)::DECIMAL(28,4) AS revenue, any_value(list_price) AS list_price,
       sum(quantity * CASE WHEN price < list_price THEN list_price - price WHEN list_price IS NOT NULL THEN 0 END)::DECIMAL(28,4) AS below_list,
       sum(quantity * CASE WHEN price > list_price THEN price - list_price WHEN list_price IS NOT NULL THEN 0 END)::DECIMAL(28,4) AS above_list
FROM tx LEFT JOIN listed USING (stock_code) GROUP BY stock_code
"""
