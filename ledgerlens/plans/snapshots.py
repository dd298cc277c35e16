"""Clean lines written once and shared by every analysis.

Every analysis starts from the clean lines.  Re-running the seven cleaning
rules (a shuffle over all raw lines and the outlier percentiles) inside each
report would repeat the most expensive part of the night in every job.

* The nightly run writes the clean table (`jobs.clean_invoice_lines`), and the
  session names its folder in `spark.ledgerlens.cleanTable`.  Reports then read
  that table, in this application and in later ones.  The run notes beside the
  table which files it cleaned; a report over other files stops with an error.
* Without that setting, the first report of an application writes the clean
  lines under the shared checkpoint folder and the others read them.  The table
  is remembered only once it is complete, so a failed write is simply done
  again.  Changed source files give a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerlens.operators import cleaning
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_invoice_lines, table_path

CLEAN_TABLE_SETTING = "spark.ledgerlens.cleanTable"

# Complete tables of this application: (application id, fingerprint of the source, percentile) -> folder.
_complete: dict[tuple[str, str, float], str] = {}


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of the files under `path`: count, total length and a hash of (path, length, mtime).

    A distributed listing job with a one-row result; no file is opened.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime"))
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("length").alias("bytes"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
    ).first()
    h = (row["h"] or 0) & 0xFFFFFFFFFFFFFFFF
    return f"{row['n']}-{row['bytes'] or 0}-{h:016x}"


def read_clean_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written clean table, with declared types and columns in their usual order."""
    return spark.read.schema(cleaning.CLEAN_LINES_SCHEMA).parquet(path).select(*cleaning.LINE_COLUMNS)


def note_source(spark: SparkSession, table: str, fingerprint: str) -> None:
    """Note beside a clean table the fingerprint of the extract it was made from."""
    spark.range(1).select(F.lit(fingerprint).alias("fingerprint")).write.mode("overwrite").parquet(f"{table.rstrip('/')}.source")


def _check_source(spark: SparkSession, table: str, data_dir: str) -> None:
    """Stop if the table was made from other files than those in `data_dir`; tables without a note are taken as they are."""
    try:
        noted = spark.read.schema("fingerprint string").parquet(f"{table.rstrip('/')}.source").first()
    except AnalysisException:
        return
    if noted and noted[0] != source_fingerprint(spark, table_path(data_dir, "invoice_lines")):
        raise ValueError(f"{table} was not made from the present invoice lines in {data_dir}: run clean_invoice_lines again "
                         f"or unset {CLEAN_TABLE_SETTING}")


def clean_lines_snapshot(spark: SparkSession, data_dir: str,
                         p: float = cleaning.OUTLIER_PERCENTILE) -> DataFrame:
    """The clean lines of `data_dir`'s invoice_lines, from the configured clean table if there is one."""
    configured = spark.conf.get(CLEAN_TABLE_SETTING, None)
    if configured:
        _check_source(spark, configured, data_dir)
        return read_clean_lines(spark, configured)
    key = (spark.sparkContext.applicationId, source_fingerprint(spark, table_path(data_dir, "invoice_lines")), p)
    if key not in _complete:
        target = scratch_path(spark, "clean_lines")
        cleaning.clean_lines(read_invoice_lines(spark, data_dir), p).write.parquet(target)
        _complete[key] = target
    return read_clean_lines(spark, _complete[key])
