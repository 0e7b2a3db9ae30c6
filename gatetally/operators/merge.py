"""Row-level logic for merging a source into a target, independent of the storage layer."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, xxhash64

from gatetally.operators.joins import semi_join, bloom_filter_candidates, anti_join

# A row's ingestion time and position. Null for rows in the initial dataset.
ARRIVAL = "arrival"

# Maps (stored rows matching the source keys, source, key) to rows to upsert, at most one per key.
Resolver = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def replace_matching(
    target: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Remove the target rows that match `keys` and append `replacements`."""
    return anti_join(target, keys).unionByName(replacements)


def last_arrival_wins(
    stored: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return source rows that are new or arrived after the stored ones, skipping stale replays."""
    return _filter_by_arrival(
        stored, source, key, f"_stored IS NULL OR {ARRIVAL} > _stored"
    )


def last_arrival_wins_with_ties(
    stored: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Resolve like `last_arrival_wins`, but let source rows win some arrival ties.

    The source wins a tie if the stored row is `provisional` or its key has multiple versions.
    """
    key_stats = stored.groupBy(*key).agg(
        F.max(ARRIVAL).alias("_stored"),
        ((count("*") > 1) | F.max("provisional")).alias("_open"),
    )
    condition = (
        f"_stored IS NULL OR {ARRIVAL} > _stored OR {ARRIVAL} = _stored AND _open"
    )
    return (
        source.join(key_stats, list(key), "left")
        .filter(condition)
        .select(source.columns)
    )


def first_arrival_wins(
    stored: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return source rows that are new or arrived earlier. Initial rows are never replaced."""
    return _filter_by_arrival(
        stored, source, key, f"_versions IS NULL OR {ARRIVAL} < _stored"
    )


def _filter_by_arrival(
    stored: DataFrame, source: DataFrame, key: Sequence[str], condition: str
) -> DataFrame:
    key_stats = stored.groupBy(*key).agg(
        F.max(ARRIVAL).alias("_stored"), count("*").alias("_versions")
    )
    return (
        source.join(key_stats, list(key), "left")
        .filter(condition)
        .select(source.columns)
    )


def changed_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return source rows that are missing from the target or differ from it in any column.

    Only the target's keys and 64-bit row hashes are shuffled, not its full rows.
    """
    row_hash = _row_hash(source.drop(*key).columns)
    target_hashes = target.select(*key, row_hash)
    changed = source.select("*", row_hash).join(
        target_hashes, target_hashes.columns, "left_anti"
    )
    return changed.select(source.columns)


def find_change_candidates(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all `changed_rows` plus any Bloom filter false positives.

    Reads the source twice but avoids shuffling full rows.
    """
    row_hash = _row_hash(source.drop(*key).columns)
    target_hashes = target.select(*key, row_hash)
    changed = source.select(*key, row_hash).join(
        target_hashes, target_hashes.columns, "left_anti"
    )
    return bloom_filter_candidates(source.select("*", row_hash), changed).select(
        source.columns
    )


def find_differing_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between the two tables, in values or in row counts."""
    row_hash = _row_hash(left.drop(*key).columns)
    signed = left.select(*key, row_hash, lit(1).alias("_sign"))
    signed = signed.union(right.select(*key, row_hash, lit(-1)))
    count_diffs = signed.groupBy(*key, "_fingerprint").agg(
        F.sum("_sign").alias("_surplus")
    )
    return count_diffs.filter("_surplus != 0").select(*key).distinct()


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns along with their null flags, since xxhash64 skips nulls."""
    return xxhash64(*columns, *map(isnull, columns)).alias("_fingerprint")


def classify_merge_actions(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the merge `action` for each source key: 'inserted' or 'updated'."""
    source_keys = source.select(*key)
    matched_keys = semi_join(target.select(*key), source_keys).distinct()
    updated = matched_keys.withColumn("action", lit("updated"))
    return source_keys.join(updated, list(key), "left").fillna({"action": "inserted"})


def with_merge_actions(merged: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the merge `action` to each row, using 'kept' for rows absent from the source."""
    key = actions.drop("action").columns
    action = coalesce("action", lit("kept")).alias("action")
    return merged.join(actions, key, "left").select(*merged.columns, action)
