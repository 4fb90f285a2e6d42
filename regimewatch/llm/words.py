"""Word tokenization and shingle hashing for batches of texts, vectorized with NumPy.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import re
import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from regimewatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else _SPACE
    for byte in bytes(range(256)).lower()
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_words(text: Column) -> Column:
    """Split text into an array column of words, using the same rules as ``TokenizedTexts``."""
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text ``i`` covers words ``first[i]:first[i + 1]``."""

    def __init__(self, texts: list[bytes]):
        # Pad with trailing spaces so that an 8-byte read from the start of any word stays in bounds.
        self._folded = b" ".join([b"", *texts, b" " * 8]).translate(
            _NORMALIZATION_TABLE
        )
        in_word = np.frombuffer(self._folded, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)
        self._hashes = self._word_hashes()

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Hash every ``width``-word shingle, including those that cross text boundaries. Collisions are possible."""
        count = max(len(self._hashes) - width + 1, 0)
        hashes = np.full(count, width, np.uint64)
        for offset in range(width):
            hashes *= _HASH_MULTIPLIER
            hashes += self._hashes[offset : offset + count]
        return _mix_hash(hashes)

    def within_texts(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start index of each given shingle that lies within a single text."""
        text_indices = np.searchsorted(self.first, starts, "right") - 1
        is_within_text = starts + width <= self.first[text_indices + 1]
        return text_indices[is_within_text], starts[is_within_text]

    def between(self, start: int, stop: int) -> list[bytes]:
        """Return the words in the index range ``start:stop``."""
        return self._folded[self._starts[start] : self._ends[stop - 1]].split()

    def byte_span(self, text_index: int, start: int, stop: int) -> tuple[int, int]:
        """Return the start and end byte offsets of words ``start:stop``, relative to their text."""
        text_offset = self._text_starts[text_index]
        return int(self._starts[start] - text_offset), int(
            self._ends[stop - 1] - text_offset
        )

    def _word_hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        byte_windows = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )
        lengths = self._ends - self._starts
        word_masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head = byte_windows[self._starts] & word_masks
        tail = byte_windows[np.maximum(self._ends - 8, self._starts)] & word_masks
        return _mix_hash(_mix_hash(head) + tail + lengths.astype(np.uint64))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
