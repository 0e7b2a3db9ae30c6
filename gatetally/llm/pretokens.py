"""Vectorized pre-tokenization for byte-level BPE tokenizers.

Merges never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens.
Split points are computed for a whole batch of texts at once. Character classes (letter, number,
whitespace) are inferred from the tokenizer itself to avoid Unicode version mismatches.
"""

import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gatetally.llm.batches import to_code_points, decode_utf8

# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}

# The vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
_UNPRINTABLE_TO_CODE_POINT = {
    byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)
}
_BYTE_CHARACTERS = "".join(
    chr(_UNPRINTABLE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)
)


class ByteLevelBpe:
    """A byte-level BPE tokenizer loaded from a JSON string."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._kinds = np.zeros(0x110000, np.uint8)
        added_tokens = _validate_and_get_added_tokens(json.loads(tokenizer_json))
        self._added = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )

    def length(self, pretoken: bytes) -> int:
        """Return the number of BPE tokens in a pre-token."""
        byte_chars = pretoken.decode("latin-1").translate(_BYTE_CHARACTERS)
        return len(self._tokenizer.model.tokenize(byte_chars))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the pre-tokens as bytes, their text indices, and special token counts per text."""
        strings = decode_utf8(texts)
        segments_by_text = [
            re.split(self._added, text) if self._added else [text] for text in strings
        ]
        counts = np.array([len(parts) for parts in segments_by_text], np.int64)
        segments = [part for parts in segments_by_text for part in parts]
        boundaries = np.cumsum([0, *map(len, segments)])
        joined = "".join(segments)
        splits = self._cuts(to_code_points(joined), boundaries)

        encoded = joined.encode()
        is_lead_byte = np.append(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80, True)
        offsets = pa.py_buffer(np.flatnonzero(is_lead_byte)[splits])
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, [None, offsets, pa.py_buffer(encoded)]
        )
        text_indices = np.repeat(np.arange(len(strings)), counts)
        return (
            pretokens,
            np.repeat(text_indices, np.diff(np.searchsorted(splits, boundaries))),
            counts - 1,
        )

    def _cuts(self, code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return pre-token start offsets and the final end offset, always splitting at `boundaries`."""
        classes = self._kinds_of(code_points)
        size = len(code_points)
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[boundaries] = True
        # Each run of one character class is a pre-token. The last whitespace character before
        # non-whitespace is split from its run, and joins the next pre-token if it is a plain space.
        last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:size]
        )
        is_split = is_boundary.copy()
        is_split[1:size] |= (classes[1:] != classes[:-1]) & ~(
            last_space & (code_points[:-1] == ord(" "))
        )
        is_split[: len(last_space)] |= last_space

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_split[:size])
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_split)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNSEEN]
        ):
            matches = (
                kind
                for kind, char in _CHAR_CLASS_EXAMPLES.items()
                if len(split(char + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matches, _SPACE)
        return self._kinds.take(code_points)


def _validate_and_get_added_tokens(config: dict) -> list[str]:
    """Validate that the tokenizer config is supported and return its added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "this needs a byte-level BPE with the standard split and no normalizer"
        )
    return [token["content"] for token in added_tokens]
