"""Readers and shared-folder tables used by the corpus operators."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame as a Parquet table in the shared checkpoint folder, read back.

    Later steps then depend on files that every executor can read, not on the
    lineage or on shuffle files of an executor that may be lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_share(*cols: Column | str) -> Column:
    """A number from 0 to below 1 by the values alone: samples chosen by it do not depend on partitions or retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(1_000_000)) / 1_000_000


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m"):
    """Inside, Spark hands rows to Python in batches of at most `size`.

    Rows with whole texts or sets are large, and a worker holds several forms of a batch at once.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)
