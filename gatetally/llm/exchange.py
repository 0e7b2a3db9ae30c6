"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Each unit is reassigned to the class with the largest likelihood gain (Kneser and Ney, 1993).
As in Uszkoreit and Brants (2008), the classes of its neighbours stay fixed during a sweep. This
lets tasks process blocks of units in parallel, each with a local copy of the class totals. Context
counts stay on the executors; only the totals and class assignments are transferred.

Unit ids start at 0 in descending frequency order. Class 0 is reserved for unit 0, the text boundary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from gatetally.llm.batches import map_batches
from gatetally.llm.neighbours import SIDES, BigramCounts, decode_bigrams, rows

# Convergence threshold: stop once a sweep improves the per-token log-likelihood by less than this.
_MIN_GAIN = 2e-3

# Frequent units are reassigned one at a time. Rarer units barely affect the totals, so the batch
# size grows as this fraction of the units already processed.
_BATCH_FRACTION = 1 / 16
_MAX_BATCH_SIZE = 64


def cluster(
    bigrams: BigramCounts, num_classes: int, max_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram counts."""
    sc = bigrams.table.sparkSession.sparkContext
    labels = np.minimum(np.arange(bigrams.units), num_classes - 1).astype(
        np.min_scalar_type(num_classes)
    )
    best, best_likelihood = None, -np.inf
    for sweep in range(max_sweeps + 1):
        labels_bc = sc.broadcast(labels)
        try:
            transitions = _count_transitions(bigrams, labels_bc, num_classes)
            likelihood = log_likelihood(transitions) / max(transitions.sum(), 1)
            if likelihood > best_likelihood:
                best = labels, transitions
            if sweep == max_sweeps or likelihood < best_likelihood + _MIN_GAIN:
                break
            labels, best_likelihood = (
                _run_sweep(bigrams, labels_bc, transitions),
                likelihood,
            )
        finally:
            labels_bc.destroy()
    return best


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the training log-likelihood, omitting terms that do not depend on the classes."""
    return float(
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    )


def _count_transitions(
    bigrams: BigramCounts, labels_bc: Broadcast, num_classes: int
) -> np.ndarray:
    num_blocks = bigrams.blocks

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_classes * num_classes)
        for row in rows(batches):
            labels = labels_bc.value[row["block"] :: num_blocks].astype(np.int64)
            offset, neighbour, n = decode_bigrams(row["after"])
            counts += np.bincount(
                labels[offset] * num_classes + labels_bc.value[neighbour],
                n,
                len(counts),
            )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_df = map_batches(
        bigrams.table.select("block", "after"), count_partition, "cell long, n double"
    )
    cell, n = (
        column.to_numpy()
        for column in partial_df.groupBy("cell").sum("n").toArrow().columns
    )
    return np.bincount(cell, n, num_classes * num_classes).reshape(
        num_classes, num_classes
    )


def _run_sweep(
    bigrams: BigramCounts, labels_bc: Broadcast, transitions: np.ndarray
) -> np.ndarray:
    num_blocks = bigrams.blocks
    num_classes = len(transitions)
    totals = _append_totals(np.hstack([transitions, transitions.T]))

    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            block = row["block"]
            labels = labels_bc.value[block::num_blocks]
            contexts = [
                _count_contexts(row[side], len(labels), labels_bc.value, num_classes)
                for side in SIDES
            ]
            new_labels = _find_best_classes(
                _append_totals(np.hstack(contexts)), labels, totals
            )
            yield pa.record_batch({"block": [block], "classes": [new_labels.tobytes()]})

    result = labels_bc.value.copy()
    for block, label_bytes in map_batches(
        bigrams.table, reassign, "block long, classes binary"
    ).collect():
        result[block::num_blocks] = np.frombuffer(label_bytes, result.dtype)
    return result


def _count_contexts(
    packed: bytes, num_units: int, labels: np.ndarray, num_classes: int
) -> np.ndarray:
    """Count the neighbouring classes on one side of each unit in a block."""
    offset, neighbour, n = decode_bigrams(packed)
    return np.bincount(
        offset * num_classes + labels[neighbour], n, num_units * num_classes
    ).reshape(num_units, -1)


def _append_totals(contexts: np.ndarray) -> np.ndarray:
    """Append a column of token totals, which is used to penalize large classes."""
    return np.column_stack([contexts, contexts.sum(axis=1) / 2])


def _find_best_classes(
    counts: np.ndarray, labels: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the class with the largest likelihood gain for each unit in a block."""
    weights = np.append(np.ones(counts.shape[1] - 1), -2)
    totals, labels = totals.T.copy(), labels.copy()
    movable = np.flatnonzero((counts[:, -1] > 0) & (labels > 0))
    processed = 0
    while processed < len(movable):
        units = movable[
            processed : processed
            + min(int(processed * _BATCH_FRACTION) + 1, _MAX_BATCH_SIZE)
        ]
        unit_idx, ctx_idx = np.nonzero(counts[units])
        n = counts[units[unit_idx], ctx_idx]
        old = labels[units[unit_idx]]
        baseline = _x_log_x(totals)
        gains = _x_log_x(totals[ctx_idx] + n[:, None]) - baseline[ctx_idx]
        gains[np.arange(len(n)), old] = baseline[ctx_idx, old] - _x_log_x(
            totals[ctx_idx, old] - n
        )
        gains *= weights[ctx_idx, None]
        unit_gains = np.add.reduceat(
            gains, np.flatnonzero(np.diff(unit_idx, prepend=-1))
        )
        labels[units] = 1 + unit_gains[:, 1:].argmax(axis=1)
        np.subtract.at(totals, (ctx_idx, old), n)
        np.add.at(totals, (ctx_idx, labels[units[unit_idx]]), n)
        processed += len(units)
    return labels


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
