"""Vectorized operations on flattened text batches, avoiding per-word Python loops in tasks."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

# Code points at or above this limit are unassigned, private-use or invisible tags.
CLASSIFIED_CODE_POINTS = 0x34000
# The 64-bit golden ratio constant. It is odd, so it has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

_ASCII_SPACE = re.compile(rb"\s")


class CharClass(IntEnum):
    """Character class. Letters in caseless scripts are classified as lowercase."""

    SPACE = 0
    SYMBOL = 1
    DIGIT = 2
    MARK = 3
    LOWER = 4
    UPPER = 5


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def get_segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position in its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def flatten_binary_array(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets that delimit each value."""
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int32, len(values) + 1, 4 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap `data` as an Arrow binary array delimited by `offsets`, without copying the bytes."""
    buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, buffer, pa.py_buffer(data)]
    )


def iter_word_aligned_spans(
    data: bytes | np.ndarray, size: int
) -> Iterator[tuple[int, int]]:
    """Yield spans covering `data`, each ending at the first ASCII whitespace after `size` bytes."""
    start = 0
    while match := _ASCII_SPACE.search(data, start + size):
        yield start, match.start()
        start = match.start()
    yield start, len(data)


def iter_text_chunks(
    texts: pa.BinaryArray, size: int
) -> Iterator[tuple[slice, pa.BinaryArray]]:
    """Yield zero-copy, word-aligned chunks of about `size` bytes from the concatenated texts.

    Each chunk is a slice of the rows it overlaps and its fragment of each row, which may be empty.
    A chunk's first row is the last row of the previous chunk.
    """
    data, offsets = flatten_binary_array(texts.cast(pa.binary()))
    first = 0
    for start, end in iter_word_aligned_spans(data, size):
        stop = int(np.searchsorted(offsets[:-1], end, "right"))
        yield slice(first, stop), to_binary_array(
            data, offsets[first : stop + 1].clip(start, end)
        )
        first = stop - 1


def mixed(hashes: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Mix `hashes` with `salt` element-wise. The result's high bits are the best distributed."""
    hashes = (hashes * np.uint64(HASH_BASE) + np.uint64(salt)) * np.uint64(HASH_BASE)
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(HASH_BASE)


def hash_to_slots(hashes: np.ndarray, feature_family: int, num_bits: int) -> np.ndarray:
    """Map a feature family's hashes to indices in a table of `2**num_bits` weights."""
    return (mixed(hashes, feature_family) >> np.uint64(64 - num_bits)).view(np.int64)


class CodePoints:
    """Code points of UTF-8 texts, with a space around each text. Invalid bytes decode to U+FFFD."""

    def __init__(self, texts: pa.BinaryArray, lower_case: bool = False):
        strings = [text.decode(errors="replace") for text in texts.to_numpy(False)]
        if lower_case:
            strings = [string.lower() for string in strings]
        self._bounds = lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
        self.codes = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), "<u4")
        self.kinds = _build_char_class_table().take(self.codes, mode="clip")

        # Precompute polynomial hash prefix sums so any span can be hashed in constant time.
        count = len(self.codes)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            self.codes * np.full(count, HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverses = np.full(count, pow(HASH_BASE, -1, 2**64), np.uint64).cumprod()

    def runs(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each run of a nonzero group. Spaces must be in group 0."""
        boundaries = np.flatnonzero(groups[1:] != groups[:-1]) + 1
        is_nonzero = groups[boundaries[:-1]] != 0
        return boundaries[:-1][is_nonzero], boundaries[1:][is_nonzero]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of the characters in each span."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text at each position. `positions` must be sorted ascending."""
        return get_segment_ids(np.diff(np.searchsorted(positions, self._bounds)))


@cache
def _build_char_class_table() -> np.ndarray:
    classes = {"L": CharClass.LOWER, "M": CharClass.MARK, "N": CharClass.DIGIT}

    def classify(character: str) -> CharClass:
        category = unicodedata.category(character)
        if character.isspace():
            return CharClass.SPACE
        return (
            CharClass.UPPER
            if category in ("Lu", "Lt")
            else classes.get(category[0], CharClass.SYMBOL)
        )

    return np.array(
        [classify(chr(code)) for code in range(CLASSIFIED_CODE_POINTS)], np.uint8
    )
