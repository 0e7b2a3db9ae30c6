"""Flatten reply trees into conversations using only joins and built-in functions.

Paths are traversed from all leaves at once by pointer doubling, so a depth of d takes log2(d)
self-joins, which shuffle only ids. Texts are re-read at the end and never staged. A small tree's
texts are grouped in a single shuffle. A large tree's texts are joined per message, so it may have
any number of branches. Each path must fit in a single row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    desc_nulls_last,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from gatetally.llm.columns import empty_if_null, make_struct
from gatetally.operators.dedup import latest_by
from gatetally.operators.joins import (
    join_many_to_one,
    semi_join,
    anti_join,
    union_by_name,
)
from gatetally.session import staged

# Maximum size of a small tree. The per-row overhead limits a small tree to 128 rows.
SMALL_TREE_BYTES = 1 << 18
_MESSAGE_OVERHEAD_BYTES = 1 << 11

# Up to this rank threshold, Spark applies the top-k limit in each partition before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"

_PATH_COLUMNS = ("tree", "rank", "leaf_id", "score")


def select_best_paths(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the top-ranked root-to-leaf paths of each tree, or all paths if `per_tree=None`.

    `messages` has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns
    are not read. It must be deterministic across reads. The result has `tree_id`, a 1-based `rank`,
    `leaf_id`, `score` and `turns` (`role`, `text`) in root-to-leaf order. A path's score is the
    mean of its non-null message scores, and paths without a score rank last. Ties are broken by
    longest path, then by smallest leaf id.

    A null role or text is treated as empty, and null is a valid tree or message id. A message with
    a null or missing parent is a root. Rows sharing an id are deduplicated by highest score.
    Messages in a cycle, and their descendants, are excluded from all paths.
    """
    # Decimal sums are order-independent, so ties are stable across task retries.
    score = col("score").try_cast("decimal(28, 9)").alias("score")
    key = make_struct(id=col("message_id"), wording=xxhash64(_turn()))
    keyed = messages.select(
        *_keyed_turn("tree_id", key), "message_id", "parent_id", score
    )
    metadata = _numbered(keyed.withColumn("bytes", _estimate_turn_bytes()).drop("turn"))
    # Break ties between duplicates on `node`, so both sides of a self-join keep the same row.
    deduped = latest_by(
        metadata, ["tree", "message_id"], "score", "parent_id", "key", "node"
    )
    paths = _top_paths_per_tree(_score_paths(deduped), per_tree)
    return _with_turns(
        paths, keyed.select("tree", "key", "turn"), metadata, keep_repeats=False
    )


def build_flat_paths(conversations: DataFrame) -> DataFrame:
    """Convert linear chats (`conv_id`, `turn`, `role`, `text`) to the `select_best_paths` schema.

    All rows are kept, including duplicates. Rows with the same turn are ordered by role and text,
    and null turns sort last. Rows with a null `conv_id` form a single conversation.
    """
    key = make_struct(missing=isnull("turn"), turn=col("turn"))
    keyed = conversations.select(*_keyed_turn("conv_id", key))
    turn_number = row_number().over(Window.partitionBy("tree").orderBy("key"))
    turns = keyed.groupBy("tree", "key").agg(
        F.sum(_estimate_turn_bytes()).alias("bytes")
    )
    messages = turns.withColumn("message_id", turn_number).withColumns(
        {
            "parent_id": nullif(col("message_id") - 1, lit(0)),
            "score": lit(None).cast("double"),
        }
    )
    metadata = _numbered(messages)
    return _with_turns(
        _top_paths_per_tree(_score_paths(metadata), 1),
        keyed,
        metadata,
        keep_repeats=True,
    )


def _turn() -> Column:
    return make_struct(role=empty_if_null("role"), text=empty_if_null("text"))


def _keyed_turn(tree_id_col: str, key: Column) -> list[Column]:
    """Return the join keys `tree` and `key`, plus `turn`. Struct keys make joins null-safe."""
    return [
        make_struct(id=col(tree_id_col)).alias("tree"),
        key.alias("key"),
        _turn().alias("turn"),
    ]


def _estimate_turn_bytes() -> Column:
    return (
        octet_length("turn.text").cast("long")
        + octet_length("turn.role")
        + _MESSAGE_OVERHEAD_BYTES
    )


def _numbered(messages: DataFrame) -> DataFrame:
    """Add a surrogate key `node`, materialized so that it stays stable downstream."""
    return staged(messages.withColumn("node", monotonically_increasing_id()))


def _with_turns(
    paths: DataFrame, texts: DataFrame, metadata: DataFrame, keep_repeats: bool
) -> DataFrame:
    """Replace each path's `keys` with the corresponding `turns`."""
    tree_sizes = metadata.groupBy("tree").agg(F.sum("bytes").alias("bytes"))
    large_trees = staged(
        tree_sizes.filter(col("bytes") > SMALL_TREE_BYTES).select("tree")
    )
    paths = staged(paths)
    joined = union_by_name(
        _join_turns_by_tree(paths, anti_join(texts, large_trees), keep_repeats),
        _join_turns_by_message(
            semi_join(paths, large_trees), semi_join(texts, large_trees), keep_repeats
        ),
    )
    return joined.select(
        col("tree.id").alias("tree_id"), "rank", "leaf_id", "score", "turns"
    )


def _join_turns_by_tree(
    paths: DataFrame, texts: DataFrame, keep_repeats: bool
) -> DataFrame:
    def lookup_turns(key: Column) -> Column:
        matches = F.filter("texts", lambda text: text["key"] == key)["turn"]
        return sort_array(matches) if keep_repeats else F.slice(matches, 1, 1)

    trees = texts.groupBy("tree").agg(
        collect_list(struct("key", "turn")).alias("texts")
    )
    turns = flatten(transform("keys", lookup_turns))
    return paths.join(trees.hint("merge"), "tree").select(
        *_PATH_COLUMNS, turns.alias("turns")
    )


def _join_turns_by_message(
    paths: DataFrame, texts: DataFrame, keep_repeats: bool
) -> DataFrame:
    if not keep_repeats:
        texts = latest_by(texts, ["tree", "key"], "turn")
    exploded = paths.select(*_PATH_COLUMNS, posexplode("keys").alias("depth", "key"))
    joined = join_many_to_one(exploded, texts, ["tree", "key"], "inner")
    turns = sort_array(collect_list(struct("depth", "turn")))["turn"]
    return joined.groupBy(*_PATH_COLUMNS).agg(turns.alias("turns"))


def _with_parent_node(messages: DataFrame) -> DataFrame:
    """Add `parent`, the node id of each message's parent, or null if it has none."""

    def make_join_key(id_col: str) -> Column:
        return make_struct(tree=col("tree.id"), id=col(id_col))

    parents = messages.select(
        make_join_key("message_id").alias("address"), col("node").alias("parent")
    )
    children = messages.withColumn(
        "address", when(isnotnull("parent_id"), make_join_key("parent_id"))
    )
    return join_many_to_one(children, parents, ["address"]).drop(
        "address", "parent_id", "bytes"
    )


def _score_paths(messages: DataFrame) -> DataFrame:
    """Return each root-to-leaf path with its score and the `keys` of its messages."""
    nodes = staged(_with_parent_node(messages))
    paths = join_many_to_one(
        _expand_ancestors(nodes), nodes, ["node"], "inner"
    ).groupBy("tree", "leaf")
    return paths.agg(
        min_by("message_id", "height").alias("leaf_id"),
        avg("score").cast("double").alias("score"),
        sort_array(collect_list(struct("height", "key")), asc=False)["key"].alias(
            "keys"
        ),
    ).drop("leaf")


def _top_paths_per_tree(paths: DataFrame, per_tree: int | None) -> DataFrame:
    """Return each tree's top paths with their `rank`, without sending a large tree to one task."""
    sort_cols = desc_nulls_last("score"), size("keys").desc(), asc("leaf_id")
    if per_tree is not None and per_tree <= int(
        paths.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)
    ):
        rank = row_number().over(Window.partitionBy("tree").orderBy(*sort_cols))
        ranked = paths.withColumn("rank", rank)
    else:
        ranked = _rank_across_partitions(paths.orderBy("tree", *sort_cols))
    return ranked if per_tree is None else ranked.filter(col("rank") <= per_tree)


def _rank_across_partitions(sorted_paths: DataFrame) -> DataFrame:
    """Number paths in each partition, then offset by the tree's row count in earlier partitions."""
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    numbered = staged(sorted_paths.withColumns(position_cols))
    n_preceding = F.sum(F.count("*")).over(
        Window.partitionBy("tree").orderBy("range")
    ) - F.count("*")
    offsets = numbered.groupBy("tree", "range").agg(
        (n_preceding + 1 - F.min("place")).alias("shift")
    )
    joined = join_many_to_one(numbered, offsets, ["tree", "range"], "inner")
    return joined.withColumn("rank", expr("int(place + shift)")).drop(
        *position_cols, "shift"
    )


def _expand_ancestors(nodes: DataFrame) -> DataFrame:
    """Return every `node` on the path from each `leaf` to its root, with its `height` above it.

    After k iterations, the paths extend 2 ** k - 1 levels above each leaf, and each deep enough
    node points 2 ** k levels up. Following one more pointer doubles both. In a forest the pointer
    count falls on every iteration, so any pointers left once it stops falling lead into a cycle.
    """
    pointers = nodes.filter("parent IS NOT NULL").selectExpr(
        "node AS origin", "parent AS node"
    )
    leaves = anti_join(nodes.select("node"), pointers.select("node"))
    path_dfs = [staged(leaves.selectExpr("node AS origin", "node", "0 AS height"))]
    stride = 1
    prev_count = None
    count = pointers.count()
    while count and count != prev_count:
        # Pointers have a null height, which distinguishes them from path rows after the shared join.
        next_hops = pointers.selectExpr("origin AS node", "node AS ancestor")
        joined = join_many_to_one(
            union_by_name(pointers, *path_dfs), next_hops, ["node"], "inner"
        )
        advanced = staged(
            joined.selectExpr("origin", "ancestor AS node", f"height + {stride} height")
        )
        path_dfs.append(advanced.filter("height IS NOT NULL"))
        pointers = advanced.filter("height IS NULL").drop("height")
        stride = 2 * stride
        prev_count = count
        count = pointers.count()
    acyclic = (
        anti_join(union_by_name(*path_dfs), pointers.select("origin"))
        if count
        else union_by_name(*path_dfs)
    )
    return acyclic.withColumnRenamed("origin", "leaf")
