"""Identify scanned rows that are already clustered by day and can be written without a shuffle."""

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, unix_date

# Minimum rows for a (source file, day) group to get its own output file.
MIN_BULK_ROWS = 1_000
# The group must also be large relative to its day or in absolute terms. This bounds files per day.
_MAX_FILES_PER_DAY = 16
_SUFFICIENT_ROWS = 100_000

# Splits above this row count are better sorted and written by multiple tasks.
_MAX_ROWS_PER_SPLIT = 1_000_000


def find_bulk_files(df: DataFrame, day: Column) -> list[tuple[str, int]]:
    """Return (path, epoch day) for each bulk group, or an empty list if `df` is not file-based."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return []
    split_cols = metadata["file_path"].alias("path"), metadata[
        "file_block_start"
    ].alias("start")
    row_count = col("count")
    day_total = F.sum(row_count).over(Window.partitionBy("day"))
    split_total = F.sum(row_count).over(Window.partitionBy("path", "start"))
    is_large_enough = (row_count * _MAX_FILES_PER_DAY >= day_total) | (
        row_count >= _SUFFICIENT_ROWS
    )
    is_bulk = (
        (row_count >= MIN_BULK_ROWS)
        & is_large_enough
        & (split_total <= _MAX_ROWS_PER_SPLIT)
    )
    group_counts = df.groupBy(*split_cols, unix_date(day).alias("day")).count()
    bulk_groups = group_counts.withColumn("is_large", is_bulk).filter(
        "is_large AND day IS NOT NULL"
    )
    return sorted(
        {
            (path, epoch_day)
            for path, epoch_day in bulk_groups.select("path", "day").collect()
        }
    )


def split_bulk_rows(df: DataFrame, day: Column) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows in bulk (file, day) groups and the remaining rows."""
    if not (bulk_groups := find_bulk_files(df, day)):
        return df.limit(0), df
    key_table = pa.table(list(map(list, zip(*bulk_groups))), names=["_path", "_day"])
    bulk_keys = broadcast(df.sparkSession.createDataFrame(key_table))
    path = df.metadataColumn("_metadata")["file_path"]
    keyed = df.withColumns({"_path": path, "_day": unix_date(day)})
    bulk, remaining = (
        keyed.join(bulk_keys, bulk_keys.columns, how)
        for how in ("left_semi", "left_anti")
    )
    return bulk.select(df.columns), remaining.select(df.columns)
