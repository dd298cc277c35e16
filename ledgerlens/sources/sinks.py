"""Writers for published tables.  Every write replaces its target; nothing appends by accident."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINES_PER_CSV_FILE = 1_000_000


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite") -> str:
    """Write a table; a partitioned one is rebalanced first, so its files follow the data, not the tasks."""
    if partition_by:
        df.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> str:
    """Write a headed CSV folder (no coalesce to a single writer), as plain text or compressed, for instance by gzip.

    Quotes in a field are doubled, white space and line breaks kept; times keep
    their microseconds.  Fields may hold line breaks, so a reader cannot start
    inside a file; a file therefore holds at most LINES_PER_CSV_FILE rows.
    """
    text = df.select(*[F.col(f"`{name}`").cast("string").alias(name) if kind.startswith("timestamp") else F.col(f"`{name}`")
                       for name, kind in df.dtypes])
    (text.write.mode(mode).option("header", True).option("maxRecordsPerFile", LINES_PER_CSV_FILE).option("escape", '"').option("quoteAll", True)
     .option("compression", compression).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
