"""Audit the integrity of web archive replicas using Merkle trees.

The leaves of a file's tree are its record hashes. Each parent hashes, in order, the child nodes
that start within its byte range. Nodes are grouped by offset rather than record index, so a
corrupted record affects only one branch. Replicas are compared top-down from the roots, descending
only into nodes that differ.

The trees are tables of hashes, so they can be built where each replica is stored and persisted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    map_from_entries,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from gatetally.llm.columns import let, make_struct
from gatetally.llm.warc import read_warc
from gatetally.operators.joins import semi_join
from gatetally.session import staged

# Size of a node's byte range at each level between the leaves and the root.
RANGE_BYTES = (1 << 16, 1 << 23)

_WHOLE_FILE_RANGE_BYTES = 1 << 62


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: Sequence[int] = RANGE_BYTES,
) -> DataFrame:
    """Locate corruption in `replicas`, a mapping of name to directory. See `locate_corruption`."""
    replica_dfs = [
        read_warc(spark, path, with_blocks=False).withColumn("replica", lit(name))
        for name, path in replicas.items()
    ]
    trees = build_merkle_trees(reduce(DataFrame.union, replica_dfs), range_bytes)
    return locate_corruption(trees, list(replicas))


def build_merkle_trees(
    records: DataFrame, range_bytes: Sequence[int] = RANGE_BYTES
) -> list[DataFrame]:
    """Build a Merkle tree per `replica` and `file`, returning the levels from leaves to roots.

    Each node has the start `offset` of its range, its `sha256`, and the offset of its `parent`.
    """
    levels, nodes = [], records.drop("block")
    for size in (*range_bytes, _WHOLE_FILE_RANGE_BYTES):
        levels.append(
            staged(nodes.withColumn("parent", col("offset") - col("offset") % size))
        )
        children = sort_array(collect_list(struct("offset", "sha256")))
        serialized = transform(
            children, lambda c: concat_ws(":", c["offset"], F.hex(c["sha256"]))
        )
        digest = unhex(sha2(concat_ws(",", lit(f"range {size}"), serialized), 256))
        parents = (
            levels[-1].groupBy("replica", "file", "parent").agg(digest.alias("sha256"))
        )
        nodes = parents.withColumnRenamed("parent", "offset")
    return [*levels, nodes]


def find_suspect_records(levels: Sequence[DataFrame], num_replicas: int) -> DataFrame:
    """Traverse the trees top-down and return records under branches that differ across replicas."""
    suspects = levels[-1]
    for level in reversed(levels[:-1]):
        mismatch = (count("*") < num_replicas) | (F.min("sha256") != F.max("sha256"))
        nodes = (
            suspects.groupBy("file", "offset")
            .agg(mismatch.alias("differ"))
            .filter("differ")
        )
        suspects = semi_join(level, nodes.select("file", col("offset").alias("parent")))
    return suspects


def locate_corruption(
    levels: Sequence[DataFrame], replicas: Sequence[str]
) -> DataFrame:
    """Return one row per `replica`, `file` and `offset` where a replica differs from the others.

    The expected record at each offset is chosen by majority vote, excluding unreadable copies. Ties
    prefer a present record over a missing one, then the replica listed first. `problem` is
    `unreadable`, `altered`, `missing` or `extra`. `length`, `record_id` and `url` come from the
    expected record if there is one, and `repair_from` names a replica that has it.

    Identical replicas, including empty ones, produce no rows. Inserted or deleted bytes shift all
    later records in the file, so those are reported too.
    """
    copy = struct("replica", "sha256", "readable", "length", "record_id", "url")
    by_offset = find_suspect_records(levels, len(replicas)).groupBy("file", "offset")
    copies_df = by_offset.agg(
        map_from_entries(collect_list(struct("replica", copy))).alias("held")
    )
    copies = transform(lit(list(replicas)), lambda name: try_element_at("held", name))
    consensus_df = copies_df.withColumn("right", let(copies, _majority_copy))
    per_replica_df = consensus_df.withColumn("replica", explode(lit(list(replicas))))
    actual = try_element_at("held", "replica")
    expected = col("right")
    problem = (
        when(~actual["readable"], "unreadable")
        .when(actual.isNull() & expected.isNotNull(), "missing")
        .when(actual.isNotNull() & expected.isNull(), "extra")
        .when(actual["sha256"] != expected["sha256"], "altered")
    )
    metadata_cols = [
        coalesce(expected, actual)[name].alias(name)
        for name in ("length", "record_id", "url")
    ]
    return per_replica_df.select(
        "replica",
        "file",
        "offset",
        problem.alias("problem"),
        *metadata_cols,
        expected["replica"].alias("repair_from"),
    ).dropna(subset="problem")


def _majority_copy(copies: Column) -> Column:
    """Return the readable copy with the most votes, or null if missing copies win the vote."""

    def score_copy(copy: Column, index: Column) -> Column:
        votes = F.size(
            F.filter(copies, lambda other: other["sha256"].eqNullSafe(copy["sha256"]))
        )
        entry = make_struct(
            votes=votes, present=copy.isNotNull(), precedence=-index, copy=copy
        )
        return when(copy.isNull() | copy["readable"], entry)

    return array_max(transform(copies, score_copy))["copy"]
