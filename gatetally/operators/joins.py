"""Join operators for cases where both tables can grow large."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEY_HASH = "_key_hash"

# Maximum size of the broadcast Bloom filter in 64-bit words, regardless of the key count.
_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4


def join_many_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `left`, whose join keys may be skewed or null, to `right`, which has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
    directly from a shuffle. A side that was just deduplicated or aggregated by the join key keeps
    its partitioning instead, so the hot key lands in a single task. Adding the key's hash to the
    join keys forces a new shuffle on that side, so skew join optimisation still applies.

    No broadcast hint is used. Spark broadcasts `right` automatically if it is small enough.
    """
    key_hash = xxhash64(*keys).alias(_KEY_HASH)
    joined = left.select("*", key_hash).join(
        right.select("*", key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all of its columns. Nulls never match."""
    return join_many_to_one(rows, keys.distinct(), keys.columns, "left_semi").select(
        rows.columns
    )


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`, the complement of `semi_join`."""
    return join_many_to_one(rows, keys.distinct(), keys.columns, "left_anti").select(
        rows.columns
    )


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Run a selective `semi_join`, pruning rows with a Bloom filter before the shuffle.

    `keys` is read twice, so it should be cached or materialised.
    """
    return semi_join(bloom_filter_candidates(rows, keys), keys)


def bloom_filter_candidates(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all `semi_join` matches plus some false positives, without shuffling `rows`."""
    return _apply_bloom_filter(rows, keys, "left_semi")


def bloom_filter_misses(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows excluded by `bloom_filter_candidates`."""
    return _apply_bloom_filter(rows, keys, "left_anti")


def _apply_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a blocked Bloom filter in which each key sets a few bits of a single word.

    Tens of millions of keys saturate the filter, at which point all rows pass.
    """
    key_hash = xxhash64(*keys.columns)
    word_idx = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_filter = keys.groupBy(word_idx.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_idx == col("_word")) & (
        key_mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def broadcast_if_small(rows: DataFrame, most: int = 100_000) -> DataFrame:
    """Add a broadcast hint if the row count is <= `most`; otherwise return `rows` unchanged.

    Eagerly collects up to `most + 1` rows to the driver, so the rows should be narrow.
    """
    head = rows.limit(most + 1).toArrow()
    return (
        broadcast(rows.sparkSession.createDataFrame(head))
        if len(head) <= most
        else rows
    )


def filter_by_key_range(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` to the min/max range of each string column in `keys`.

    No matching row is dropped. The bounds are computed eagerly because only literals are pushed
    down to the Parquet reader. If ids increase over time, a lookup of recent ids then skips all
    older row groups.
    """
    for name in (name for name, dtype in keys.dtypes if dtype == "string"):
        min_key, max_key = keys.agg(F.min(name), F.max(name)).first()
        rows = rows.filter(col(name).between(lit(min_key), lit(max_key)))
    return rows


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
