"""Exact multi-pattern phrase matching.

Phrases are normalized to lowercase runs of letters and digits separated by single spaces. A match
may start or end inside a run, because some scripts do not put spaces between words. Each sliding
window of a text is hashed (Karp and Rabin, 1987), and characters are compared only where the hash
matches that of a phrase prefix.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gatetally.llm.batches import to_code_points, normalize_texts

_HASH_BASE = np.uint32(0x9E3779B1)
_MAX_WINDOW_LENGTH = 16
_SLOT_BITS = 22


def normalize_phrases(texts: pa.Array) -> list[str]:
    characters, starts = normalize_texts(texts)
    decoded = (
        np.maximum(characters, ord(" ")).astype("<u4").tobytes().decode("utf-32-le")
    )
    return [
        " ".join(decoded[start:end].split())
        for start, end in pairwise([*starts, len(decoded)])
    ]


def display_width(phrase: str) -> int:
    """Return the phrase length, counting East Asian wide characters twice."""
    return sum(
        1 + (unicodedata.east_asian_width(character) == "W") for character in phrase
    )


class PhraseIndex:
    """Prefix hash index over phrases with integer ids. Phrases must be non-empty."""

    def __init__(self, phrases: Mapping[int, str]):
        self.window = min([_MAX_WINDOW_LENGTH, *map(len, phrases.values())])
        self.numbers = defaultdict(list)
        self.lengths = defaultdict(set)
        prefixes = "".join(phrase[: self.window] for phrase in phrases.values())
        keys = self._window_keys(prefixes)[:: self.window].tolist()
        for key, (phrase_id, phrase) in zip(keys, phrases.items()):
            self.numbers[phrase].append(phrase_id)
            self.lengths[key].add(len(phrase))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield (text index, phrase id) for every match."""
        if not self.numbers:
            return
        bitmap = np.zeros(1 << _SLOT_BITS, bool)
        shift = 32 - _SLOT_BITS
        bitmap[np.fromiter(self.lengths, np.uint32) >> shift] = True
        lines = normalize_phrases(texts)
        joined = "\n".join(lines)
        ends = np.cumsum([len(line) + 1 for line in lines])
        keys = self._window_keys(joined)
        starts = np.flatnonzero(bitmap[keys >> shift])
        text_indices = np.searchsorted(ends, starts, "right")
        for text_idx, start, key in zip(
            text_indices.tolist(), starts.tolist(), keys[starts].tolist()
        ):
            for length in self.lengths.get(key, ()):
                for phrase_id in self.numbers.get(joined[start : start + length], ()):
                    yield text_idx, phrase_id

    def _window_keys(self, text: str) -> np.ndarray:
        code_points = to_code_points(text)
        keys = np.zeros(max(len(code_points) - self.window + 1, 0), np.uint32)
        for offset in range(self.window):
            keys += code_points[offset : offset + len(keys)]
            keys *= _HASH_BASE
        return keys
