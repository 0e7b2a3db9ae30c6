"""Deduplication and top-N selection by key.

Each task reduces its rows per key before the shuffle, so even a hot key with a third of all rows
shuffles one row per task, like any other key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    row_number,
    struct,
)


def top_n_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, ranked by `order_by`."""
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter(col("_place") <= n).drop("_place")


def latest_by(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the largest `order_by` values per key. Nulls rank lowest."""
    return top_n_by(df, keys, [desc_nulls_last(name) for name in order_by], 1)


def earliest_by(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the smallest `order_by` values per key. Nulls sort first."""
    return top_n_by(df, keys, [asc_nulls_first(name) for name in order_by], 1)


def deduplicate_lookup(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a left-join lookup table, keeping the max row per key. See also `mark_unique`."""
    values = struct(*df.drop(key).columns)
    return df.groupBy(key).agg(F.max(values).alias("row")).select(key, "row.*")


def mark_unique(df: DataFrame, key: str) -> DataFrame:
    """Make it visible to the optimiser that `df` is already unique by `key`.

    The optimiser can then eliminate a left join to `df` when none of its columns are used. This
    adds no shuffle if `df` was just aggregated or deduplicated by the same key.
    """
    return df.dropDuplicates([key])
