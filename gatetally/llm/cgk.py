"""Locality-sensitive hashing (LSH) for the edit distance between word sequences.

A CGK walk emits the word at its pointer, then advances or stays according to a random bit derived
from the step and the word. Two walks misaligned by an edit tend to realign, so a small edit
distance maps to a small Hamming distance (Chakraborty, Goldenberg and Koucky, 2016). Sampling
embedding positions gives a key that often collides for similar sequences and almost never for
unrelated ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from gatetally.llm.batches import concat_ranges

KEYS_PER_WALK = 4

_NUM_TRIALS = 600
_MAX_WALKS = 256


@dataclass(frozen=True)
class Sequences:
    """A batch of sequences of 64-bit word hashes, concatenated in `symbols`."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, sequences: list[np.ndarray]) -> "Sequences":
        return cls(np.concatenate(sequences), np.array([len(seq) for seq in sequences]))

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


@dataclass(frozen=True)
class Walk:
    """A random CGK embedding of windows, with the positions sampled for each hash key."""

    coins: np.ndarray
    places: np.ndarray
    mixers: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator, window: int, samples: int) -> "Walk":
        """Draw a random walk, stratifying each key's positions to avoid resampling one word."""
        num_steps = max(window * 7 // 4, samples)
        boundaries = np.arange(samples + 1) * num_steps // samples
        positions = rng.integers(
            boundaries[:-1], boundaries[1:], (KEYS_PER_WALK, samples)
        )
        coins = rng.integers(1 << 32, size=positions.max() + 1, dtype=np.uint32) | 1
        return cls(
            coins,
            positions,
            rng.integers(1 << 32, size=positions.shape, dtype=np.uint32) | 1,
        )

    def keys(
        self, symbols: np.ndarray, starts: np.ndarray, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hash keys for the windows at `starts`, with the first sampled word's position."""
        pointer = starts
        ends = starts + window
        embedding = {}
        sampled_steps = set(self.places.flat)
        for step, coin in enumerate(self.coins):
            emitted = symbols.take(pointer, mode="clip")
            if step in sampled_steps:
                embedding[step] = (
                    emitted if step < window else emitted * (pointer < ends)
                ), pointer
            pointer = pointer + (emitted * coin >> 31)
        for positions, mixers in zip(self.places, self.mixers):
            key = sum(
                embedding[pos][0] * mixer for pos, mixer in zip(positions, mixers)
            )
            yield key, embedding[positions[0]][1]


@dataclass(frozen=True)
class SearchScheme:
    """LSH scheme for finding items of `shortest` to `2 * shortest` words.

    Text windows start every `stride` words and item windows at every word. Windows are sized so
    that any copy of an item contains a full text window, so exact copies are always found.
    """

    shortest: int
    walks: tuple[Walk, ...] = ()

    @property
    def stride(self) -> int:
        return max(self.shortest // 4, 1)

    @property
    def window(self) -> int:
        return self.shortest - self.stride + 1

    def item_keys(
        self, items: Sequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of hash keys with their positions and sequence indices."""
        return self._keys(
            items, *concat_ranges(items.starts, items.lengths - self.window + 1)
        )

    def text_keys(
        self, texts: Sequences
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        window_counts = -(-texts.lengths // self.stride)
        return self._keys(
            texts, *concat_ranges(texts.starts, window_counts, self.stride)
        )

    def _keys(
        self, sequences: Sequences, starts: np.ndarray, sequence_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        symbols = (sequences.symbols >> 32).astype(np.uint32)
        for walk in self.walks:
            for keys, positions in walk.keys(symbols, starts, self.window):
                yield keys, positions, sequence_ids


def allowed_edits(lengths: np.ndarray | int, edit_share: float) -> np.ndarray:
    return np.floor(np.multiply(lengths, edit_share) + 1e-9).astype(np.int64)


@cache
def calibrated_scheme(
    shortest: int, edit_share: float, recall: float, samples: int, seed: int
) -> SearchScheme:
    """Add walks until the scheme reaches `recall` on random items with the maximum allowed edits.

    The worst cases are the shortest items and the shortest that allow one more edit. Both must
    exceed the target recall by one standard error of the trials.
    """
    rng = np.random.default_rng([seed, shortest])
    scheme = SearchScheme(shortest)
    lengths = np.arange(shortest, 2 * shortest)
    edits, first_indices = np.unique(
        allowed_edits(lengths, edit_share), return_index=True
    )
    trials = [
        _generate_edited_copies(rng, lengths[i], n)
        for i, n in zip(first_indices[:2], edits[:2])
    ]
    matched = np.zeros((len(trials), _NUM_TRIALS), bool)
    target_recall = min(recall + math.sqrt(recall * (1 - recall) / _NUM_TRIALS), 1)
    while not scheme.walks or matched.mean(axis=1).min() < target_recall:
        if len(scheme.walks) == _MAX_WALKS:
            raise ValueError(
                f"a recall of {recall} is out of reach at an edit share of {edit_share}"
            )
        extension = SearchScheme(shortest, (Walk.draw(rng, scheme.window, samples),))
        for hits, (items, texts) in zip(matched, trials):
            for (item_keys, _, _), (text_keys, _, text_ids) in zip(
                extension.item_keys(items), extension.text_keys(texts)
            ):
                hits[text_ids[np.isin(text_keys, item_keys)]] = True
        scheme = SearchScheme(shortest, scheme.walks + extension.walks)
    return scheme


def _generate_edited_copies(
    rng: np.random.Generator, length: int, num_edits: int
) -> tuple[Sequences, Sequences]:
    """Generate random items and texts containing them with insertions, deletions or substitutions."""

    def random_hashes(*shape: int) -> np.ndarray:
        return rng.integers(1 << 64, size=shape, dtype=np.uint64)

    items = random_hashes(_NUM_TRIALS, length)
    texts = []
    for item in items:
        positions = rng.choice(length, num_edits, replace=False)
        ops = rng.integers(3, size=num_edits)
        keep_mask = np.tile([False, True], (length, 1))
        keep_mask[positions] = np.array([[True, True], [False, False], [True, False]])[
            ops
        ]
        edited = np.column_stack([random_hashes(length), item])[keep_mask]
        texts.append(
            np.concatenate(
                [random_hashes(rng.integers(length)), edited, random_hashes(num_edits)]
            )
        )
    return Sequences.of(list(items)), Sequences.of(texts)
