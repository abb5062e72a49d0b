"""Words of whole text columns as 64-bit hashes, found with numpy on Arrow buffers.

A word is a maximal run of bytes other than space and the control characters
0x09-0x0D, compared after lower-casing A-Z only. Working on the column's byte
buffer avoids one Python object per word, which matters when a corpus has
trillions of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
#: Texts are hashed in slices of whole documents of about this many bytes.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    lowered = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    values = mix((lowered + 1).astype(np.uint64) * np.uint64(_MULTIPLIER))
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return values, space


_VALUES, _SPACE = _byte_values()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the multiplier and of its inverse, kept between calls."""
    if len(_powers["up"]) < length:
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(max(length, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:length], _powers["down"][:length]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's start in them (one more start than rows); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def _hash_slice(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    inner = starts[(starts > 0) & (starts < len(data))]
    first[inner] = ~space[inner]  # a word never runs on into the next text
    last = ~space
    last[:-1] &= space[1:]
    last[inner - 1] = ~space[inner - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, starts)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, and each text's start among them (one more than texts)."""
    data, starts = text_bytes(column)
    hashes, firsts, row, done = [], [np.zeros(1, np.int64)], 0, 0
    while row < len(starts) - 1:
        to = max(row + 1, int(np.searchsorted(starts, starts[row] + SLICE_BYTES, "right")) - 1)
        part, begins = _hash_slice(data[starts[row]:starts[to]], starts[row:to + 1] - starts[row])
        hashes.append(part)
        firsts.append(begins[1:] + done)
        row, done = to, done + len(part)
    return np.concatenate(hashes or [np.empty(0, np.uint64)]), np.concatenate(firsts)
