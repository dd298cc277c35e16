"""The whole nightly run over the hand-made lines."""

import threading

from fixtures import micro_raw
from ledgerlens.plans import suite
from ledgerlens.sources import tables


def test_analyses_run_side_by_side(spark, tmp_path, monkeypatch):
    micro_raw(spark).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    for name in ("customer_accounts", "country_list"):
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    both = threading.Barrier(2, timeout=60)

    def plan(rows):
        both.wait()  # passes only when two analyses are under way
        return spark.range(rows)

    monkeypatch.setattr(suite, "_analyses", lambda *_: {"one": lambda: plan(1), "two": lambda: plan(2)})
    rows = {r.output: r.rows for r in suite.run_analysis_suite(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert (rows["one"], rows["two"]) == (1, 2)
    assert rows["clean_invoice_lines"] == rows["fact_sales"] > 0
