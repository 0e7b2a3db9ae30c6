"""Temperature-based data mixing: weight sources by token share and sample them in shuffled blocks.

A source's weight is its token share raised to an exponent: 1 keeps the original distribution and 0
makes it uniform. Each source is hash-partitioned into blocks. The blocks are reshuffled for every
epoch and sampled until the source's token quota is reached.

The sampling plan is built from block totals, so a source of any size is distributed across all
tasks. The result is deterministic for the same rows and seed, regardless of partitioning.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    xxhash64,
)

from gatetally.llm.columns import WORD_PATTERN, empty_if_null, pack_rows
from gatetally.operators.joins import join_many_to_one
from gatetally.session import staged

DRAW_COLUMNS = ("n_tokens", "weight", "epoch", "block", "progress")

# Split each epoch's blocks into 2 ** _RANGE_BITS sort key ranges to compute prefix sums in parallel.
_RANGE_BITS = 10


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the data mix.

    `target_entropy` is the desired entropy of the source weights, in bits. By default it lies a
    fraction `gap_closed` of the way from the corpus's entropy to that of uniform weights. The target
    is relaxed as needed so that no source exceeds `max_epochs` epochs. `budget_tokens` defaults to
    the corpus size.
    """

    budget_tokens: int | None = None
    target_entropy: float | None = None
    gap_closed: float = 0.75
    max_epochs: float = 4.0
    block_tokens: int = 1 << 18
    seed: int = 0


@dataclass(frozen=True)
class SourceSizeHistogram:
    """Distinct per-source token totals and the number of sources with each total.

    A corpus of n tokens has fewer than sqrt(2 n) distinct totals, regardless of the source count.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        weights = self.tokens**exponent / self.normaliser(exponent)
        return float(-self.sources @ (weights * np.log2(weights)))

    def most_epochs(self, exponent: float, budget: float) -> float:
        return budget * self.tokens.min() ** (exponent - 1) / self.normaliser(exponent)

    def exponent(self, config: MixConfig, budget: float) -> float:
        """Return the largest exponent meeting the entropy target, raised if `max_epochs` requires."""
        epoch_limit = config.max_epochs * (1 + 1e-12)
        if self.most_epochs(1, budget) > epoch_limit:
            raise ValueError(
                f"the budget takes over {config.max_epochs} passes of the corpus"
            )
        target = config.target_entropy
        if target is None:
            target = self.entropy(1) + config.gap_closed * (
                self.entropy(0) - self.entropy(1)
            )
        return max(
            _bisect(lambda exponent: self.entropy(exponent) < target),
            _bisect(lambda exponent: self.most_epochs(exponent, budget) <= epoch_limit),
        )


def mix(
    docs: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Sample documents and return one row per draw, adding or overwriting `DRAW_COLUMNS`.

    `tokens` is the document size and defaults to the word count. `weight` is the source's weight,
    `epoch` is zero-based, and `progress` is the fraction of the source's quota used before the block.
    Ordering by `progress` interleaves the sources in proportion to their weights. A source never
    exceeds its quota, and falls short by less than the size of the next document. Rows with the same
    id and text are sampled together.

    A null source is treated as a separate source. A null text or size counts as zero tokens, and
    sources with no tokens are not sampled. Empty input produces empty output.
    """
    size = (
        regexp_count(empty_if_null("text"), lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    rows = pack_rows(
        docs,
        origin=xxhash64("source"),
        lot=xxhash64(lit(config.seed), "doc_id", "text"),
        n_tokens=coalesce(size.cast("long"), lit(0)),
    )
    doc_sizes = staged(rows.drop("row"))
    quotas = staged(_compute_quotas(doc_sizes, config))
    plan = staged(_build_sampling_plan(_assign_blocks(doc_sizes, quotas), config.seed))
    sampled_df = (
        _assign_blocks(rows, quotas)
        .join(plan, ["origin", "block"])
        .filter("lot <= last_lot")
    )
    doc_cols = [
        col("row")[name].alias(name) for name in docs.drop(*DRAW_COLUMNS).columns
    ]
    return sampled_df.select(*doc_cols, *DRAW_COLUMNS)


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the point in [0, 1] where a monotonic predicate becomes true, or 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(52):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the token total, weight, quota and block count for each source that has tokens."""
    totals = doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("total"))
    totals = staged(totals.filter("total > 0"))
    size_counts = totals.groupBy("total").count().toArrow().sort_by("total")
    histogram = SourceSizeHistogram(
        *(column.to_numpy().astype(float) for column in size_counts.columns)
    )
    budget = (
        histogram.normaliser(1)
        if config.budget_tokens is None
        else config.budget_tokens
    )
    exponent = histogram.exponent(config, budget) if len(size_counts) else 1.0
    weight = F.pow("total", lit(exponent)) / histogram.normaliser(exponent)
    return totals.withColumns(
        {
            "weight": weight,
            "quota": F.round(weight * budget).cast("long"),
            "blocks": ceil(col("total") / config.block_tokens),
        }
    )


def _assign_blocks(df: DataFrame, quotas: DataFrame) -> DataFrame:
    return df.join(quotas, "origin").withColumn("block", pmod("lot", "blocks"))


def _build_sampling_plan(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return each epoch's sampled blocks with their `progress` and inclusive hash cutoff `last_lot`."""
    blocks = doc_sizes.groupBy("origin", "block", "total", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = sequence(lit(0), expr("(quota - 1) div total").cast("int"))
    epoch_blocks = blocks.filter("quota > 0").withColumn("epoch", explode(epochs))
    epoch_blocks = epoch_blocks.withColumn(
        "place", xxhash64(lit(seed), "origin", "epoch", "block")
    )
    tokens_used = col("epoch") * col("total") + col("before")
    selected = (
        _with_token_offsets(epoch_blocks)
        .withColumns(
            {"room": col("quota") - tokens_used, "progress": tokens_used / col("quota")}
        )
        .filter("room >= 0")
    )
    selected = staged(
        selected.select("origin", "block", "epoch", "progress", "size", "room")
    )
    full_blocks = selected.filter("size <= room").withColumn(
        "last_lot", lit(np.iinfo(np.int64).max)
    )
    return full_blocks.drop("size", "room").unionByName(
        _find_quota_cutoffs(selected.filter("size > room"), doc_sizes)
    )


def _with_token_offsets(epoch_blocks: DataFrame) -> DataFrame:
    """Add `before`, each block's token offset within its epoch, using a two-level prefix sum."""
    keys = ["origin", "epoch", "range"]
    epoch_blocks = epoch_blocks.withColumn(
        "range", shiftright("place", 64 - _RANGE_BITS)
    )
    epoch_window = Window.partitionBy("origin", "epoch").orderBy("range")
    range_offset = F.sum(F.sum("size")).over(epoch_window) - F.sum("size")
    offsets = epoch_blocks.groupBy(*keys).agg(range_offset.alias("earlier"))
    running_total = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("place", "block")
    )
    block_offset = col("earlier") + running_total - col("size")
    return epoch_blocks.join(offsets, keys).withColumn("before", block_offset)


def _find_quota_cutoffs(last_blocks: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Find the largest document hash (`lot`) that fits the quota in each source's last block."""
    keys = ["origin", "block", "epoch", "progress"]
    candidates = join_many_to_one(doc_sizes, last_blocks, ["origin", "block"], "inner")
    candidates = candidates.groupBy(*keys, "room", "lot").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy(*keys).orderBy("lot"))
    within_quota = candidates.withColumn("used", running_total).filter("used <= room")
    return within_quota.groupBy(*keys).agg(F.max("lot").alias("last_lot"))
