"""Word hashes of whole Arrow text columns, computed with numpy over the UTF-8 bytes.

The hash of a word is a polynomial in a fixed odd base over random 64-bit
byte values, taken from one running sum over the buffer, so the cost per byte
is a few vector operations whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Byte classes: white space, letters and digits (with all of non-ASCII), other signs.
SPACE, LETTER, SIGN = 0, 1, 2
_CLASS = np.full(256, SIGN, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = SPACE
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for ``n`` bytes at least."""
    held = next(iter(_powers.values()), None)
    if held is None or len(held[0]) < n:
        size = max(n, SLICE_BYTES)
        tables = []
        for base in (_BASE, _INVERSE):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        held = (tables[0], tables[1])
        if n <= SLICE_BYTES * 8:
            _powers.clear()
            _powers[0] = held
    return held


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes (a longer text is a run of its own).

    Yields first row, end row, the bytes, and each row's offset into them with
    the end as last item. NULL counts as empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def words(data: np.ndarray, offsets: np.ndarray, lower: bool, split_signs: bool = False, split_stops: bool = False):
    """The words of each text: hashes, each text's offset into them, and the words' first and end bytes.

    Words are runs without ASCII white space. With ``split_signs`` runs of
    signs and runs of letters or digits are words of their own; with
    ``split_stops`` only a single full stop or comma at the end of an ASCII
    word is.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none
    kinds = _CLASS[data]
    if not split_signs:
        whole = np.minimum(kinds, 1)
        if split_stops and n > 2:
            ends = ((data[1:-1] == 46) | (data[1:-1] == 44)) & (kinds[2:] == SPACE) & (kinds[:-2] == LETTER) & (data[:-2] < 128)
            whole[1:-1][ends] = SIGN
        kinds = whole
    cut = np.ones(n + 1, bool)
    cut[1:n] = kinds[1:] != kinds[:-1]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts, ends = edges[:-1], edges[1:]
    real = kinds[starts] != SPACE
    starts, ends = starts[real], ends[real]
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[_LOWER[data] if lower else data] * power[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, offsets), starts, ends
