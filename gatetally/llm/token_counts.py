"""Exact, map-side token counting using cached token counts per pre-token.

The first cache tier is a broadcast hash table of the corpus's most frequent pre-tokens. Misses fall
back to a per-worker LRU cache, and only pre-tokens that miss both are encoded. Neither tier affects
the result, so a counter fitted on one corpus can be used on another.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from xxhash import xxh3_64_intdigest

from gatetally.llm.batches import (
    merge_counts,
    iter_chunks,
    map_batches,
    partial_value_counts,
    make_text_udf,
)
from gatetally.llm.columns import empty_if_null
from gatetally.llm.pretokens import ByteLevelBpe
from gatetally.session import staged

# Longer pre-tokens rarely repeat. Excluding them from both cache tiers bounds the entry size.
MAX_CACHED_PRETOKEN_BYTES = 64

_CHUNK_BYTES = 1 << 21
_SUMMARIES_PER_TASK = 64

_tokenizer = lru_cache(maxsize=2)(ByteLevelBpe)


class TokenCountTable:
    """Token counts by 64-bit pre-token hash (linear probing, 9 bytes/slot, load factor <= 0.5)."""

    def __init__(self, pretokens: list[bytes], lengths: list[int]):
        capacity = 2 << max(len(pretokens) - 1, 0).bit_length()
        self.keys = np.zeros(capacity, np.uint64)
        self.lengths = np.zeros(capacity, np.uint8)
        keys = _hash_pretokens(pretokens)
        values = np.array(lengths, np.uint8)
        while len(keys):
            free_slots, first_idx = np.unique(self._slots(keys), return_index=True)
            self.keys[free_slots], self.lengths[free_slots] = (
                keys[first_idx],
                values[first_idx],
            )
            keys = np.delete(keys, first_idx)
            values = np.delete(values, first_idx)

    def get(self, pretokens: list[bytes]) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        return self.lengths[self._slots(_hash_pretokens(pretokens))].astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or the empty slot where it would be inserted."""
        mask = len(self.keys) - 1
        slots = (keys & np.uint64(mask)).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            probed = slots[pending]
            pending = pending[
                (self.lengths[probed] > 0) & (self.keys[probed] != keys[pending])
            ]
            slots[pending] = slots[pending] + 1 & mask
        return slots


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer definition and both cache tiers. Each worker reuses its copy across tasks."""

    definition: str
    table: TokenCountTable
    cache_entries: int

    def counts(self, texts: pa.Array) -> np.ndarray:
        tokenizer = _tokenizer(self.definition)
        pretokens, text_idx, special_counts = tokenizer.split(texts)
        pretokens = pretokens.dictionary_encode()
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
        lengths = self.table.get(distinct)
        misses = np.flatnonzero(lengths == 0)
        cached_length = self._cached_length
        lengths[misses] = [
            (
                cached_length(pretoken)
                if len(pretoken) <= MAX_CACHED_PRETOKEN_BYTES
                else tokenizer.length(pretoken)
            )
            for pretoken in distinct[misses]
        ]
        totals = np.bincount(
            text_idx, lengths[pretokens.indices.to_numpy()], len(texts)
        )
        return special_counts + totals.astype(np.int64)

    @cached_property
    def _cached_length(self):
        return lru_cache(self.cache_entries)(_tokenizer(self.definition).length)


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row.

    No BOS or EOS token is added, and a special token within a text counts as one token. Null text
    is treated as empty. Duplicate rows are counted separately, null ids are preserved, and other
    columns are not read.
    """
    spark = docs.sparkSession
    counter_bc = spark.sparkContext.broadcast(counter)
    count_udf = make_text_udf(
        spark,
        lambda texts: pa.array(counter_bc.value.counts(texts)),
        "long",
        _CHUNK_BYTES,
    )
    n_bytes = octet_length(empty_if_null("text")).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), count_udf("text").alias("n_tokens")
    )


def fit_counter(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = 1 << 17,
    cache_entries: int = 1 << 18,
) -> TokenCounter:
    """Build a counter whose table holds the approximate top `table_entries` pre-tokens.

    Each task writes a summary of its most frequent pre-tokens, and these are tree-merged without a
    shuffle. `tokenizer_file` is a byte-level BPE in JSON, and is only read on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = _tokenizer(definition)

    def summarise_partition(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return _most_common(
            partial_value_counts(_iter_pretokens(batches, definition)), table_entries
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return _most_common(batches, table_entries)

    schema = "value binary, n long"
    summaries = map_batches(docs.select("text"), summarise_partition, schema)
    num_tasks = math.inf
    while num_tasks > 1:
        summaries = staged(summaries)
        num_tasks = max(math.ceil(len(summaries.inputFiles()) / _SUMMARIES_PER_TASK), 1)
        summaries = map_batches(summaries.coalesce(num_tasks), merge_summaries, schema)
    top_pretokens = summaries.toArrow()["value"].to_pylist()
    table = TokenCountTable(
        top_pretokens, [tokenizer.length(pretoken) for pretoken in top_pretokens]
    )
    return TokenCounter(definition, table, cache_entries)


def _hash_pretokens(pretokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, pretokens), np.uint64, len(pretokens))


def _iter_pretokens(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.Array]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            pretokens, _, _ = _tokenizer(definition).split(texts)
            is_cacheable = pc.less_equal(
                pc.binary_length(pretokens), MAX_CACHED_PRETOKEN_BYTES
            )
            yield pretokens.filter(is_cacheable).cast(pa.binary())


def _most_common(counts: Iterable[pa.RecordBatch], top_k: int) -> list[pa.RecordBatch]:
    """Return the approximate top-k values by count, pruning rare ones when the buffer fills."""

    def prune(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = merge_counts(batches)
        order = np.argsort(-totals["n"].to_numpy(), kind="stable")
        return totals.take(order[:top_k]).to_batches()

    buffer: list[pa.RecordBatch] = []
    for batch in counts:
        buffer.append(batch)
        if sum(map(len, buffer)) > 8 * top_k:
            buffer = prune(buffer)
    return prune(buffer) if buffer else []
