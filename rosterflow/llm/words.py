"""Words, lines and hashes of whole texts: column expressions and their numpy counterpart.

A word is a run of characters other than space and the controls tab to
carriage return.  All of these are single bytes in UTF-8, so that the numpy
part finds the same words in the bytes of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES.encode())] = True
# The same, with all ASCII characters but letters as gaps: words without their punctuation.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BLOCK = 1 << 20


def whole_text(text: Column) -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(text, F.lit(""))


def word_list(text: Column) -> Column:
    """The words of a text in order; none for null."""
    inner = F.btrim(whole_text(text), F.lit(SPACES))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_CODES = np.arange(256, dtype=np.uint64)
_CODES[65:91] += np.uint64(32)
_CODES = mix(_CODES + np.uint64(1))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, _BLOCK + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 4 * _BLOCK:
            _POWERS[base] = known
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts end to end, and where each text starts and the last ends."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def hashed_words(column: pa.Array, gaps: np.ndarray = _IS_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the first text's index, the word hashes, and where each text's words start.

    The last number of the third item is the end of the last text's words.
    Equal words have equal 64-bit hashes, and A-Z equal a-z.  ``gaps`` tells
    of each byte whether it separates words.
    """
    data, offsets = text_bytes(column)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK, side="right")) - 1)
        part, bounds = data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        word = ~gaps[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[bounds] = True
        starts, ends = word.copy(), word.copy()
        starts[1:] &= ~word[:-1] | edge[1:-1]
        ends[:-1] &= ~word[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODES[part] * _powers(_FACTOR, len(part)), out=total[1:])
        hashes = mix((total[ends] - total[starts]) * _powers(_INVERSE, len(part) + 1)[starts])
        yield first, hashes, np.searchsorted(starts, bounds)
        first = last


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of ``width`` word hashes, sorted; a shorter text counts as one run, an empty one has none."""
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    runs = np.full(n, min(len(words), width), dtype=np.uint64)
    for i in range(min(width, len(words))):
        runs = mix(runs + words[i: i + n])
    return np.unique(runs)
