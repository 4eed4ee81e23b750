"""Cut batches of texts into short pieces and keep only the distinct ones.

A corpus repeats its words, so tokenizers and counters work on the distinct
pieces of a batch and map the results back by position. Pieces are views on
the batch's own bytes: numpy finds where they begin, Arrow finds equal ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Classes of the 256 byte values. Bytes above 127 belong to longer characters.
OTHER, SPACE, LETTER, DIGIT, PUNCT, APOSTROPHE = range(6)
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[[9, 10, 11, 12, 13, 32]] = SPACE
BYTE_CLASS[33:127] = PUNCT
BYTE_CLASS[48:58] = DIGIT
BYTE_CLASS[65:91] = BYTE_CLASS[97:123] = LETTER
BYTE_CLASS[39] = APOSTROPHE


class Pieces(NamedTuple):
    """``distinct[codes[first[i]:first[i + 1]]]`` are the pieces of text ``i``."""

    distinct: pa.StringArray
    codes: np.ndarray
    first: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 16 << 20) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Batches re-cut so that one slice holds about ``max_bytes`` of text.

    A text longer than that stays whole in a slice of its own. NULL texts
    come out as empty ones.
    """
    for batch in batches:
        text = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        start = 0
        while start < len(text):
            stop = int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
            stop = min(max(stop, start + 1), len(text))
            yield batch.slice(start, stop - start), text.slice(start, stop - start).cast(pa.string())
            start = stop


def raw_bytes(text: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset at which each begins."""
    offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1]
    data = text.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def cut(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> Pieces:
    """Pieces that start where ``begins`` is true and at the start of each text."""
    starts = offsets[:-1]
    begins[starts[starts < len(data)]] = True
    at = np.flatnonzero(begins)
    ends = np.append(at, len(data)).astype(np.int32)
    array = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(data))
    encoded = array.dictionary_encode()
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(at, offsets))


class Words(NamedTuple):
    """``hashes[codes[first[i]:first[i + 1]]]`` are the hashed words of text ``i``."""

    hashes: np.ndarray
    codes: np.ndarray
    first: np.ndarray


def lower_words(text: pa.StringArray) -> Words:
    """64-bit hashes, never 0, of the lower-cased (A-Z) words between ASCII white space."""
    data, offsets = raw_bytes(text)
    space = BYTE_CLASS[data] == SPACE
    begins = space != np.concatenate([[True], space[:-1]])
    data = np.where(space, np.uint8(32), data)
    data[(data >= 65) & (data <= 90)] += 32
    found = cut(data, offsets, begins)
    hashes = np.fromiter((0 if w[0] == " " else xxhash.xxh64_intdigest(w) or 1 for w in found.distinct.to_pylist()),
                         np.uint64, len(found.distinct))
    word = hashes[found.codes] != 0
    upto = np.concatenate([[0], np.cumsum(word)])
    return Words(hashes, found.codes[word], upto[found.first])


def before(kind: np.ndarray) -> np.ndarray:
    """The class of the byte before each byte; white space before the first."""
    return np.concatenate([np.array([SPACE], np.uint8), kind[:-1]])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` for all ``i``, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PieceCache:
    """Token ids of pieces seen so far by this worker, in compact arrays.

    ``encode`` turns a list of pieces into (all ids in a row, ids per piece).
    When more than ``limit`` pieces are held the cache starts afresh, which
    bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 1_500_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.starts, self.lengths = (np.empty(0, t) for t in (np.uint32, np.int64, np.int32))

    def slots(self, distinct: pa.StringArray) -> np.ndarray:
        """Positions of the pieces in ``starts`` and ``lengths``; new pieces are encoded."""
        if len(self.known) > self.limit:
            self._clear()
        at = pc.index_in(distinct, value_set=self.known)
        new = at.is_null()
        missing = distinct.filter(new)
        slots = at.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        if len(missing):
            ids, lengths = self.encode(missing.to_pylist())
            slots[new.to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(missing))
            starts = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
            self.known = pa.concat_arrays([self.known, missing])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.starts = np.concatenate([self.starts, starts])
            self.lengths = np.concatenate([self.lengths, lengths.astype(np.int32)])
        return slots

    def ids_of(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the offset at which each text begins."""
        slots = self.slots(pieces.distinct)[pieces.codes]
        lengths = self.lengths[slots]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return self.ids[ragged(self.starts[slots], lengths)], ends[pieces.first]
