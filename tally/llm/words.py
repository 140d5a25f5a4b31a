"""Words of many texts at once, found and hashed with numpy.

Spark hands a task its rows as Arrow batches, whose texts lie end to end in
one UTF-8 buffer.  The functions here find every word of such a buffer and
give it a 64-bit hash without making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds the
# memory of the arrays made per byte.
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FOLD = np.arange(1, 257, dtype=np.uint64)
_FOLD[65:91] = _FOLD[97:123]  # A-Z count as a-z
_EXACT = np.arange(1, 257, dtype=np.uint64)

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows -> first row, bytes, row offsets.

    A null text is an empty one.  A run holds about ``slice_bytes`` bytes, or
    one row when that row alone is longer.
    """
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, chars = column.buffers()
    offsets = np.frombuffer(ends, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(chars, dtype=np.uint8) if chars is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def find_words(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``word_bytes`` -> starts, ends (exclusive), first word of each row.

    The third array has one more entry than there are rows; row ``r`` owns
    words ``first[r]`` to ``first[r + 1]``.  A word never spans two rows.
    """
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    stops[before] = inside[before]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES + 4096), _powers(_BASE_INVERSE, SLICE_BYTES + 4096)


def hash_spans(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray, fold: bool = True) -> list[np.ndarray]:
    """64-bit hashes of ``data[start:end]``, one array per array of ends; ``fold`` counts A-Z as a-z.

    Equal strings have equal hashes wherever they lie.  Starts must ascend.
    """
    found, values = [np.empty(len(starts), np.uint64) for _ in ends], _FOLD if fold else _EXACT
    last = np.maximum.reduce(ends) if len(starts) else starts
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + SLICE_BYTES)))
        while j > i + 1 and last[j - 1] - starts[i] > SLICE_BYTES + 4000:
            j -= 1
        lo, hi = int(starts[i]), int(last[i:j].max())
        up, down = (_UP, _DOWN) if hi - lo < len(_UP) else (_powers(_BASE, hi - lo + 1), _powers(_BASE_INVERSE, hi - lo + 1))
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * up[: hi - lo], out=total[1:])
        first = starts[i:j] - lo
        for out, end in zip(found, ends):
            out[i:j] = (total[end[i:j] - lo] - total[first]) * down[first]
        i = j
    return [mix(x) for x in found]


def hash_runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` words in a row; entry i covers words i to i + width."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total *= _BASE
        total += words[k : k + n]
    return mix(total)
