"""Terms and words of whole text columns as Arrow arrays, found with numpy on the column's buffer.

A term is a maximal run of ASCII letters, ASCII digits and characters beyond
ASCII; a word is one of bytes other than ASCII white space. A-Z is lower-cased.
They stay in one contiguous buffer, so Arrow can look them up without a Python
object for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martstar.llm.words import SLICE_BYTES, text_bytes

_CODES = np.arange(256, dtype=np.uint8)
_CAPITAL = (_CODES >= 65) & (_CODES <= 90)
_LOWERED = np.where(_CAPITAL, _CODES + 32, _CODES).astype(np.uint8)
_TERM = (_CODES >= 128) | _CAPITAL | ((_CODES >= 97) & (_CODES <= 122)) | ((_CODES >= 48) & (_CODES <= 57))
_WORD = (_CODES != 32) & ((_CODES < 9) | (_CODES > 13))


def row_slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES, text: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``size`` bytes of text; a longer text gets a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, row = np.cumsum(sizes, dtype=np.int64), 0
        while row < batch.num_rows:
            done = int(ends[row - 1]) if row else 0
            to = max(row + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(row, to - row)
            row = to


def terms(column: pa.Array, held: np.ndarray = _TERM) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts, and each text's start among them (one more than texts); null is empty."""
    data, starts = text_bytes(column)
    held = held[data]
    first = held.copy()
    first[1:] &= ~held[:-1]
    inner = starts[starts < len(data)]
    first[inner] = held[inner]  # a term never runs on into the next text
    begin = np.flatnonzero(first)
    offsets = np.append(np.cumsum(held)[begin] - 1, held.sum()).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(_LOWERED[data[held]])])
    return found, np.searchsorted(begin, starts)


def words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts, and each text's start among them."""
    return terms(column, _WORD)


def counts_of(found: pa.Array, starts: np.ndarray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each text holds each term of a vocabulary: text, term's place in it and count, in order of text and term."""
    places = pc.index_in(found, value_set=vocabulary)
    known = np.flatnonzero(pc.is_valid(places).to_numpy(zero_copy_only=False))
    texts = np.searchsorted(starts, known, "right") - 1
    keys, counts = np.unique(texts * max(1, len(vocabulary)) + places.drop_null().to_numpy(), return_counts=True)
    return keys // max(1, len(vocabulary)), keys % max(1, len(vocabulary)), counts
