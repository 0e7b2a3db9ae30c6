"""Benchmark decontamination: detect exact and near-duplicate benchmark items in documents.

Item-sized windows of each text are hashed (see `cgk`). Items that share a hash key with a window are
candidates, and are verified against the surrounding words by exact edit distance. There are therefore
no false positives, exact matches are always found, and fuzzy matches are found with the configured
recall. Items with too few words for fuzzy matching use exact phrase matching (see `phrases`).

Words are case-insensitive runs of letters and digits. Items are broadcast in size-bounded blocks, one
at a time. The first block is searched inline. Each additional block requires a separate scan of the
texts that materializes only its matches, which are then joined back to the texts.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    sha2,
    size,
    sort_array,
    unhex,
)

from gatetally.llm.batches import normalize_texts, concat_ranges, make_text_udf
from gatetally.llm.cgk import SearchScheme, Sequences, allowed_edits, calibrated_scheme
from gatetally.llm.columns import let, pack_rows
from gatetally.llm.phrases import PhraseIndex, normalize_phrases, display_width
from gatetally.operators.joins import join_many_to_one, union_by_name
from gatetally.session import staged

log = logging.getLogger(__name__)

_LEAKS_SCHEMA = "array<struct<item_id: long, edits: long>>"

# An odd multiplier for hashing words, and its inverse modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)

_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and tuning parameters for the leak search.

    Attributes:
        edit_share: Maximum word insertions, deletions and substitutions in a match, as a fraction
            of the item's word count.
        recall: Probability of finding a match that has the maximum number of edits.
        least_words: Minimum word count for fuzzy matching. Shorter items must match exactly,
            ignoring case and punctuation.
        samples: Samples per hash key. Higher values give fewer false candidates but need more
            CGK walks.
        block_chars: Characters per broadcast block, exceeded by at most one item.
        seed: Random seed for the search scheme.
        least_chars: Minimum length for items below `least_words`, counting wide characters such as
            Chinese twice. Shorter items also occur in uncontaminated texts, so they are skipped
            and their count is logged as a warning.
    """

    edit_share: float = 0.15
    recall: float = 0.95
    least_words: int = 5
    samples: int = 4
    block_chars: int = 1 << 21
    seed: int = 0
    least_chars: int = 16


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `leaks`: every matched `item_id` with its minimum `edits`.

    `benchmark` must have `item_id` and `text` columns. Null or empty texts never match on either
    side. Matches are deduplicated by item id. Duplicate documents are searched independently, null
    ids are passed through, and other columns are not read.
    """
    leaks_df = _with_leaks(docs.select("doc_id", "text"), benchmark, search)
    return leaks_df.select(
        "row.doc_id", _min_edits_per_item(col("leaks")).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows that contain no benchmark items, with all columns unchanged."""
    return (
        _with_leaks(docs, benchmark, search).filter(size("leaks") == 0).select("row.*")
    )


def hash_words(texts: pa.Array) -> Sequences:
    """Compute a 64-bit polynomial hash of each word, mixed to distribute the bits uniformly."""
    characters, text_starts = normalize_texts(texts)
    starts = np.flatnonzero((characters[:-1] == 0) & (characters[1:] > 0)) + 1
    powers = np.full(len(characters), _HASH_BASE, np.uint64).cumprod()
    sums = np.add.reduceat(characters * powers, starts)
    hashes = (
        sums
        * powers[::-1][starts]
        * np.uint64(pow(_HASH_BASE_INVERSE, len(characters), 1 << 64))
    )
    hashes = (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE)
    return Sequences(
        hashes, np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    )


class ItemIndex:
    """Index of window hash keys for benchmark items of similar length."""

    def __init__(
        self,
        item_indices: np.ndarray,
        items: Sequences,
        scheme: SearchScheme,
        edit_share: float,
    ):
        self.numbers = item_indices
        self.items = items
        self.scheme = scheme
        self.allowed = allowed_edits(items.lengths, edit_share)
        entries = [
            keys.astype(np.int64) << 31 | pos
            for keys, pos, _ in scheme.item_keys(items)
        ]
        entries = _distinct(np.concatenate(entries))
        self.keys = (entries >> 31).astype(np.uint32)
        self.positions = (entries & 0x7FFFFFFF).astype(np.int32)

    def search(self, texts: Sequences) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edits) for each match, possibly with duplicates."""
        max_span = self.items.lengths.max() + 2 * self.allowed.max()
        for text_idx, item_idx, start in self._candidates(
            texts, max(_MAX_CELLS_PER_BATCH // max_span, 1)
        ):
            edits = self._edit_distances(texts, text_idx, item_idx, start)
            is_match = edits <= self.allowed[item_idx]
            yield from zip(
                text_idx[is_match], self.numbers[item_idx[is_match]], edits[is_match]
            )

    @cached_property
    def _occupied(self) -> tuple[np.ndarray, int]:
        """Bitmap of key prefixes and its bit shift, used to cheaply filter out most windows."""
        shift = 32 - min(len(self.keys).bit_length() + 5, 26)
        bitmap = np.zeros(1 << 32 - shift, bool)
        bitmap[self.keys >> shift] = True
        return bitmap, shift

    def _candidates(
        self, texts: Sequences, batch_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate matches as (text index, item index, implied start position)."""
        (bitmap, shift), item_starts, hits = self._occupied, self.items.starts, []
        for keys, positions, text_indices in self.scheme.text_keys(texts):
            prefix_hits = np.flatnonzero(bitmap.take(keys >> shift))
            first = np.searchsorted(self.keys, keys[prefix_hits])
            is_hit = self.keys.take(first, mode="clip") == keys[prefix_hits]
            hits.append(
                [
                    first[is_hit],
                    positions[prefix_hits[is_hit]],
                    text_indices[prefix_hits[is_hit]],
                ]
            )
        first, position, text_idx = np.concatenate(hits, axis=1)
        counts = np.searchsorted(self.keys, self.keys[first], "right") - first
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _MAX_CELLS_PER_BATCH)) + 1
        )
        for chunk in np.split(np.arange(len(first)), split_points):
            entry_idx, hit_idx = concat_ranges(first[chunk], counts[chunk])
            item_idx = (
                np.searchsorted(item_starts, self.positions[entry_idx], "right") - 1
            )
            start = position[chunk][hit_idx] - (
                self.positions[entry_idx] - item_starts[item_idx]
            )
            candidates = _distinct_columns(
                np.stack([text_idx[chunk][hit_idx], item_idx, start])
            )
            for i in range(0, candidates.shape[1], batch_size):
                yield candidates[:, i : i + batch_size]

    def _edit_distances(
        self,
        texts: Sequences,
        text_idx: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum edit distance from each item to a span of its text near `start`.

        Fills the standard dynamic programming table row by row, vectorized across candidates. Once
        an entire row exceeds a candidate's edit limit, it is pruned with a result above that limit.
        """
        max_edits = self.allowed[item_idx]
        length = self.items.lengths[item_idx]
        span_start = np.maximum(start - max_edits, texts.starts[text_idx])
        columns = np.arange((length + 2 * max_edits).max() + 1, dtype=np.int32)
        spans = texts.symbols.take(span_start[:, None] + columns[:-1], mode="clip")
        past_end = (
            columns[:-1]
            >= (texts.starts[text_idx] + texts.lengths[text_idx] - span_start)[:, None]
        )
        edits = max_edits + 1
        active = np.arange(len(item_idx))
        item_start = self.items.starts[item_idx]
        row = np.zeros((len(item_idx), len(columns)), np.int32)
        row_idx = 0
        while len(active):
            mismatch = (
                spans != self.items.symbols[item_start[active] + row_idx][:, None]
            ) | past_end
            row_idx += 1
            row[:, 1:] = np.minimum(row[:, :-1] + mismatch, row[:, 1:] + 1)
            row[:, 0] = row_idx
            row = np.minimum.accumulate(row - columns, axis=1) + columns
            row_min = row.min(axis=1)
            finished = length[active] == row_idx
            edits[active[finished]] = row_min[finished]
            if not (keep := ~finished & (row_min <= max_edits[active])).all():
                active = active[keep]
                row = row[keep]
                spans = spans[keep]
                past_end = past_end[keep]
        return edits


class BenchmarkBlock:
    """Benchmark items that are broadcast together, with one index per length bucket [n, 2n).

    Items with too few words are indexed in `phrases` instead. `skipped` counts those that are too
    short even for phrase matching.
    """

    def __init__(self, rows: list[Row], search: SearchConfig):
        self.item_ids = [row.item_id for row in rows]
        self.indexes: list[ItemIndex] = []
        texts = pa.array([row.text for row in rows], pa.string())
        items = hash_words(texts)
        pending = items.lengths >= max(search.least_words, 1)
        short_items = dict(
            zip(
                np.flatnonzero(~pending).tolist(),
                normalize_phrases(texts.filter(~pending)),
            )
        )
        searchable = {
            i: p
            for i, p in short_items.items()
            if display_width(p) >= max(search.least_chars, 1)
        }
        self.phrases = PhraseIndex(searchable)
        self.skipped = len(short_items) - len(searchable)
        while pending.any():
            min_length = int(items.lengths[pending].min())
            item_indices = np.flatnonzero(pending & (items.lengths < 2 * min_length))
            positions, _ = concat_ranges(
                items.starts[item_indices], items.lengths[item_indices]
            )
            bucket = Sequences(items.symbols[positions], items.lengths[item_indices])
            scheme = calibrated_scheme(
                min_length,
                search.edit_share,
                search.recall,
                search.samples,
                search.seed,
            )
            self.indexes.append(
                ItemIndex(item_indices, bucket, scheme, search.edit_share)
            )
            pending[item_indices] = False

    def leaks(self, texts: pa.Array) -> pa.Array:
        sequences = hash_words(texts)
        matches = [{} for _ in range(len(texts))]
        for index in self.indexes:
            for text_idx, item_idx, edits in index.search(sequences):
                item_id = self.item_ids[item_idx]
                matches[text_idx][item_id] = min(
                    edits, matches[text_idx].get(item_id, edits)
                )
        for text_idx, item_idx in self.phrases.search(texts):
            matches[text_idx][self.item_ids[item_idx]] = 0
        leak_type = pa.struct({"item_id": pa.int64(), "edits": pa.int64()})
        return pa.array(
            [list(min_edits.items()) for min_edits in matches], pa.list_(leak_type)
        )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return each document as a `row` struct, with its `leaks` from all benchmark blocks."""
    spark = docs.sparkSession
    digest = unhex(sha2("text", 256))
    skipped_counts = []

    def broadcast_block(items: list[Row]) -> Broadcast:
        block = BenchmarkBlock(items, search)
        skipped_counts.append(block.skipped)
        return spark.sparkContext.broadcast(block)

    def search_block(block: Broadcast) -> Column:
        return make_text_udf(
            spark, lambda texts: block.value.leaks(texts), _LEAKS_SCHEMA
        )("text")

    def stage_matches(items: list[Row]) -> DataFrame:
        block = broadcast_block(items)
        matches = docs.select(
            digest.alias("digest"), explode(search_block(block)).alias("leak")
        )
        matches = staged(matches.distinct())
        block.destroy()
        return matches

    blocks = _iter_item_blocks(benchmark, search.block_chars)
    first_block = next(blocks, [])
    match_dfs = [stage_matches(items) for items in blocks]
    rows = pack_rows(
        docs, digest=digest, leaks=search_block(broadcast_block(first_block))
    )
    if any(skipped_counts):
        log.warning(
            "%d benchmark items are too short to be looked for", sum(skipped_counts)
        )
    if match_dfs:
        by_digest = (
            union_by_name(*match_dfs)
            .groupBy("digest")
            .agg(collect_list("leak").alias("further"))
        )
        rows = join_many_to_one(rows, staged(by_digest), ["digest"])
        rows = rows.withColumn("leaks", coalesce(concat("leaks", "further"), "leaks"))
    return rows.select("row", "leaks")


def _min_edits_per_item(leaks: Column) -> Column:
    def deduplicate(sorted_leaks: Column) -> Column:
        def is_first(leak: Column, i: Column) -> Column:
            return (i == 0) | ~leak["item_id"].eqNullSafe(
                get(sorted_leaks, i - 1)["item_id"]
            )

        return F.filter(sorted_leaks, is_first)

    return let(sort_array(leaks), deduplicate)


def _iter_item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    rows, num_chars = [], 0
    for row in items.orderBy(F.length("text"), "item_id", "text").toLocalIterator():
        rows.append(row)
        num_chars += len(row.text) + 1
        if num_chars >= block_chars:
            yield rows
            rows, num_chars = [], 0
    if rows:
        yield rows


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def _distinct_columns(matrix: np.ndarray) -> np.ndarray:
    sorted_matrix = matrix[:, np.lexsort(matrix)]
    return sorted_matrix[:, np.diff(sorted_matrix, prepend=-1).any(axis=0)]
