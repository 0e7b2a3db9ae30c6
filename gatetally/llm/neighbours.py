"""Distributed bigram counts, stored as one row per block of units.

Unit `u` is at offset `u // blocks` in block `u % blocks`, which distributes frequent units evenly.
Each bigram is stored in `after` for its left unit and in `before` for its right unit, so blocks can
be processed independently. There are nearly as many bigrams as tokens, so they are packed into a
compressed binary format and shuffled only once.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gatetally.llm.batches import map_batches
from gatetally.session import staged

SIDES = ("after", "before")

_SCHEMA = "block long, after binary, before binary"
_UNITS_PER_BLOCK = 1 << 12
_TOKENS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class BigramCounts:
    """Bigram counts in a `table` of `block`, `after` and `before`. Blocks with no tokens are omitted."""

    table: DataFrame
    units: int
    blocks: int


def count(
    texts: DataFrame,
    to_sequences: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    num_units: int,
    num_tokens: int,
) -> BigramCounts:
    """Count the bigrams in the unit sequences from `to_sequences`, treating each as circular."""
    num_blocks = min(
        max(num_units // _UNITS_PER_BLOCK, num_tokens // _TOKENS_PER_BATCH) + 1,
        num_units,
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in _iter_bigram_batches(to_sequences(batches)):
            after = _pack_by_block(left, right, num_blocks)
            before = _pack_by_block(right, left, num_blocks)
            for block in sorted(after.keys() | before.keys()):
                yield _to_record_batch(block, after[block], before[block])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_rows in groupby(rows(batches), itemgetter("block")):
            buffers = {side: [] for side in SIDES}
            for row in block_rows:
                for side, chunks in buffers.items():
                    chunks.append(_unpack_counts(row[side]))
                    if sum(chunk.shape[1] for chunk in chunks[1:]) > _TOKENS_PER_BATCH:
                        chunks[:] = [_added(chunks)]
            yield _to_record_batch(
                block, *(_pack_counts(*_added(chunks)) for chunks in buffers.values())
            )

    partial_df = map_batches(texts, count_partition, _SCHEMA)
    shuffled_df = partial_df.repartition("block").sortWithinPartitions("block")
    return BigramCounts(
        staged(map_batches(shuffled_df, merge_counts, _SCHEMA)), num_units, num_blocks
    )


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def decode_bigrams(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one side of a block into arrays of unit offsets, neighbour ids and bigram counts."""
    keys, counts = _unpack_counts(packed)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _iter_bigram_batches(sequences: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for sequence in sequences:
        buffer.append(np.stack([np.roll(sequence, 1), sequence]))
        size += len(sequence)
        if size >= _TOKENS_PER_BATCH:
            yield np.concatenate(buffer, axis=1)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer, axis=1)


def _pack_by_block(
    unit: np.ndarray, neighbour: np.ndarray, num_blocks: int
) -> dict[int, bytes]:
    stride = _UNITS_PER_BLOCK << 32
    keys = (unit % num_blocks * _UNITS_PER_BLOCK + unit // num_blocks).astype(
        np.int64
    ) << 32 | neighbour
    keys, counts = np.unique(keys, return_counts=True)
    boundaries = np.searchsorted(keys, np.arange(num_blocks + 1) * stride)
    return {
        block: _pack_counts(keys[start:end] - block * stride, counts[start:end])
        for block, (start, end) in enumerate(pairwise(boundaries))
        if start < end
    }


def _added(chunks: list[np.ndarray]) -> np.ndarray:
    keys, counts = np.concatenate(chunks, axis=1)
    order = keys.argsort(kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return np.stack([keys[group_starts], np.add.reduceat(counts[order], group_starts)])


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the sorted keys, then byte-shuffle and compress them together with the counts.

    The deltas and most counts are small, so their high bytes compress well.
    """
    values = np.concatenate([np.diff(keys, prepend=0), counts]).astype(
        "<i8", copy=False
    )
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.copy()
    return byte_planes.size.to_bytes(8) + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def _unpack_counts(packed: bytes) -> np.ndarray:
    decompressed = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
    byte_planes = np.frombuffer(decompressed, np.uint8).reshape(8, -1)
    values = np.stack(byte_planes, axis=1).view("<i8").reshape(2, -1)
    np.cumsum(values[0], out=values[0])
    return values


def _to_record_batch(block: int, after: bytes, before: bytes) -> pa.RecordBatch:
    return pa.record_batch({"block": [block], "after": [after], "before": [before]})
