"""The clean-lines table written once per version of the extract."""

import os
import shutil
import tempfile

import pytest

from fixtures import micro_raw
from ledgerlens.operators import cleaning
from ledgerlens.plans import jobs
from ledgerlens.plans.snapshots import CLEAN_TABLE_SETTING, clean_lines_snapshot, source_fingerprint
from ledgerlens.sources.tables import read_invoice_lines


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_snapshot_equals_fresh_cleaning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    snap = clean_lines_snapshot(spark, data_dir)
    fresh = cleaning.clean_lines(read_invoice_lines(spark, data_dir))
    assert snap.columns == fresh.columns
    assert snap.schema == fresh.schema
    assert _rows(snap) == _rows(fresh)


def test_snapshot_is_reused_for_an_unchanged_extract(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    first = clean_lines_snapshot(spark, data_dir).inputFiles()
    second = clean_lines_snapshot(spark, data_dir).inputFiles()
    assert sorted(first) == sorted(second)


def test_new_file_changes_fingerprint_and_table(spark, data_root):
    work = tempfile.mkdtemp(prefix="run-snap-", dir="/tmp")
    table = os.path.join(work, "invoice_lines.parquet")
    os.makedirs(table)
    shutil.copy(os.path.join(data_root, "sf0.001", "invoice_lines.parquet"), os.path.join(table, "part-0.parquet"))
    before = source_fingerprint(spark, table)
    first = clean_lines_snapshot(spark, work)
    n_before = first.count()

    # A second night's file arrives in the same folder.
    shutil.copy(os.path.join(data_root, "odd", "invoice_lines.parquet"), os.path.join(table, "part-1.parquet"))
    after = source_fingerprint(spark, table)
    assert before != after
    second = clean_lines_snapshot(spark, work)
    assert sorted(second.inputFiles()) != sorted(first.inputFiles())
    fresh = cleaning.clean_lines(read_invoice_lines(spark, work))
    assert _rows(second) == _rows(fresh)
    assert n_before < second.count()


def test_configured_table_of_another_extract_is_refused(spark, tmp_path):
    extract = f"{tmp_path}/invoice_lines.parquet"
    micro_raw(spark).write.parquet(extract)
    jobs.clean_invoice_lines(spark, str(tmp_path), f"{tmp_path}/out")
    spark.conf.set(CLEAN_TABLE_SETTING, f"{tmp_path}/out/clean_invoice_lines")
    try:
        assert clean_lines_snapshot(spark, str(tmp_path)).count() == 11
        micro_raw(spark).write.mode("append").parquet(extract)
        with pytest.raises(ValueError, match="not made from the present invoice lines"):
            clean_lines_snapshot(spark, str(tmp_path))
    finally:
        spark.conf.unset(CLEAN_TABLE_SETTING)
