"""Star schema round trip and dimension upkeep on the hand-made lines."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from fixtures import micro_raw
from ledgerlens.operators import cleaning, rfm, warehouse
from ledgerlens.sources.tables import COUNTRY_LIST_SCHEMA, CUSTOMER_ACCOUNTS_SCHEMA


def countries(spark):
    names = ["Belgium", "France", "Germany", "Spain", "United Kingdom"]
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], COUNTRY_LIST_SCHEMA)


def test_star_round_trip(spark):
    tx = cleaning.clean_lines(micro_raw(spark))
    base = tempfile.mkdtemp(prefix="run-star-", dir="/tmp")
    paths = warehouse.load_star(spark, tx, countries(spark), os.path.join(base, "star"))
    fact = warehouse.read_fact(spark, paths)
    assert fact.count() == 11
    assert fact.agg(F.sum("line_revenue")).first()[0] == Decimal("475.0000")
    dc = spark.read.parquet(paths.dim_customer)
    assert dc.count() == dc.select("customer_key").distinct().count() == 6
    assert {r.customer_id: r.country for r in dc.collect()}["102"] == "France"
    dp = {r.stock_code: r.description for r in spark.read.parquet(paths.dim_product).collect()}
    assert dp["A1"] == "RED MUG"
    dd = spark.read.parquet(paths.dim_date)
    days = (dt.date(2011, 12, 9) - dt.date(2010, 1, 15)).days + 1
    assert dd.count() == days == dd.select("date_key").distinct().count()
    lines = warehouse.warehouse_lines(fact, dc, spark.read.parquet(paths.dim_product),
                                      spark.read.parquet(paths.dim_country))
    got = sorted((r.invoice, r.customer_id, r.stock_code, r.line_revenue) for r in lines.collect())
    want = sorted((r.invoice, r.customer_id, r.stock_code, r.revenue) for r in tx.collect())
    assert got == want


def test_upsert_accounts_is_idempotent(spark):
    tx = cleaning.clean_lines(micro_raw(spark))
    # made-up existing accounts: 101 twice (under two keys) and one account that never bought
    accounts = spark.createDataFrame([
        (10, "101", 5, "Loyal", dt.datetime(2009, 1, 1), dt.datetime(2008, 1, 1)),
        (11, "101", 5, None, None, dt.datetime(2008, 1, 1)),
        (12, "999", 2, "Lost", dt.datetime(2009, 1, 1), dt.datetime(2008, 1, 1))], CUSTOMER_ACCOUNTS_SCHEMA)
    once = warehouse.upsert_customer_accounts(accounts, tx, countries(spark)).checkpoint(eager=True)
    assert once.count() == 3 + 5
    assert once.select("customer_key").distinct().count() == 8
    new = {r.customer_id: r for r in once.where(F.col("customer_key") > 12).collect()}
    assert new["102"].country_key == 2 and new["102"].created_at == dt.datetime(2010, 1, 15, 10, 0)
    twice = warehouse.upsert_customer_accounts(once, tx, countries(spark))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))

    stamp = F.lit(dt.datetime(2012, 1, 1))
    refreshed = {r.customer_key: r for r in
                 rfm.refresh_rfm_segments(accounts, rfm.rfm_table_ntile(tx), stamp).collect()}
    assert refreshed[10].rfm_segment == refreshed[11].rfm_segment == "Champions"
    assert refreshed[11].segment_updated_at == dt.datetime(2012, 1, 1)
    assert refreshed[12].rfm_segment == "Lost" and refreshed[12].segment_updated_at == dt.datetime(2009, 1, 1)
