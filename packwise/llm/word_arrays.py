"""The words of many texts as arrays, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
_CAPITALS = slice(ord("A"), ord("Z") + 1)


@dataclass
class Words:
    """Words in the order of the texts they come from."""

    text: pa.StringArray
    # The text each word is in, and the stretch between breaks: both only rise.
    row: np.ndarray
    piece: np.ndarray

    def ids(self) -> tuple[np.ndarray, pa.StringArray]:
        """A number for each word, equal for equal words only, and the words by number."""
        coded = self.text.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary

    def rest(self) -> np.ndarray:
        """Where the text of each word ends, counted in words."""
        return np.searchsorted(self.row, self.row, "right")


def contents(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins, with
    the end of the last one.  A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, places, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(places, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, spaces: bytes = WHITE_SPACE, breaks: bytes = b"", lower: bool = False) -> Words:
    """Words are runs of characters outside ``spaces`` and ``breaks``, both of
    them ASCII; ``lower`` turns A-Z into small letters."""
    data, offsets = contents(texts)
    inside = np.ones(256, bool)
    inside[list(spaces + breaks)] = False
    inside = inside[data]
    first, last = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0] - 1
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[first] = inside[first]
    ends[:-1] &= ~inside[1:]
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    places = np.append(0, np.cumsum(np.flatnonzero(ends) + 1 - starts)).astype(np.int32)
    letters = data[inside]
    if lower:
        small = np.arange(256, dtype=np.uint8)
        small[_CAPITALS] += 32
        letters = small[letters]
    row = np.searchsorted(offsets, starts, "right") - 1
    stops = np.zeros(256, bool)
    stops[list(breaks)] = True
    return Words(
        pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(letters))),
        row,
        row + np.cumsum(stops[data])[starts] if breaks else row,
    )


def portions(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``size`` bytes of text, or one longer text.

    Whole batches are cut up, so memory depends on the longest text alone.
    """
    _, offsets = contents(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def lists(values: pa.Array, row: np.ndarray, rows: int) -> pa.ListArray:
    """The values, which come by ascending row, as one list for each row."""
    places = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(places), values)
