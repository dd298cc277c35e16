"""CSV folders that can be read by many tasks."""

from ledgerlens.sources import sinks


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "LINES_PER_CSV_FILE", 10)
    rows = spark.range(95).selectExpr("id", "concat('two\nlines ', id) as text").coalesce(1)
    path = sinks.write_csv(rows, str(tmp_path / "lines"))
    assert len(list((tmp_path / "lines").glob("part-*"))) == 10
    assert spark.read.option("header", True).option("multiLine", True).csv(path).count() == 95
