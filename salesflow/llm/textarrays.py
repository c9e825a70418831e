"""Whole Arrow text columns as byte arrays: words, hashes and windows without a Python loop per row.

A text column arrives from Spark as one UTF-8 buffer with offsets.  White space and ASCII letters are single bytes
in UTF-8, so splitting into words, lower-casing A-Z and hashing word windows work on the bytes of a whole batch at
once.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is one slice of its own.
SLICE_BYTES = 1_000_000

WHITE_SPACE = b" \t\n\v\f\r"


def byte_set(members: bytes, inverted: bool = False) -> np.ndarray:
    """A table over all byte values: whether a byte belongs to the set."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return ~table if inverted else table


#: Bytes of words that end at white space only.
SPACED_WORD = byte_set(WHITE_SPACE, inverted=True)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``SLICE_BYTES`` of text, and at least one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins (one more offset than texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Where words start and end in the bytes, the row of each, and each row's first word (one more than rows)."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = SPACED_WORD) -> Words:
    """The longest runs of member bytes within each row."""
    inside = members[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    begin = offsets[:-1][offsets[:-1] < offsets[1:]]  # rows that hold bytes
    opens[begin] = inside[begin]
    closes[begin[1:] - 1] = inside[begin[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, offsets)
    return Words(starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(n: int) -> np.ndarray:
    steps = np.full(max(n, 1), _STEP)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def hash_words(data: np.ndarray, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z taken as a-z if asked."""
    lengths = words.ends - words.starts
    if not len(lengths):
        return np.zeros(0, np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    at = place + np.repeat(words.starts, lengths)
    values = (_BYTE_VALUES[LOWER] if lower else _BYTE_VALUES)[data[at]]
    values *= _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive word hashes, in order; rows are not told apart."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(_powers(size)):
        total += hashes[k:k + n] * factor
    return mix(total + np.uint64(size))


def whole_windows(rows: np.ndarray, size: int) -> np.ndarray:
    """Whether each window of ``size`` consecutive words lies within one row."""
    n = len(rows) - size + 1
    return rows[:n] == rows[size - 1:] if n > 0 else np.zeros(0, bool)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a window of ``size`` places that begins at one of ``starts`` (distinct)."""
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    np.subtract.at(change, starts + size, 1)
    return np.cumsum(change[:n]) > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each row's values; row i holds the values from first[i] to first[i + 1]."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def hashed_texts(table: pa.Table, column: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts of a table in one array, and each text's first word (one more than texts)."""
    hashes, number = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in slices(table.to_batches(), column):
        data, offsets = text_bytes(part.column(column))
        words = find_words(data, offsets)
        hashes.append(hash_words(data, words))
        number.append(np.diff(words.first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(number))


def join_words(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """Each row's kept words with one space between them."""
    kept = np.flatnonzero(keep)
    lengths = words.ends[kept] - words.starts[kept]
    ends = np.cumsum(lengths + 1)
    joined = np.full(int(ends[-1]) if len(ends) else 0, ord(" "), np.uint8)
    place = np.arange(int(lengths.sum()))
    move = np.cumsum(lengths) - lengths
    joined[place + np.repeat(np.arange(len(kept)), lengths)] = data[place + np.repeat(words.starts[kept] - move, lengths)]
    offsets = np.concatenate([[0], ends])[np.searchsorted(kept, words.first)]
    filled = np.diff(offsets) > 0
    joined = np.delete(joined, offsets[1:][filled] - 1)  # no space after the last word of a row
    offsets = offsets - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(len(filled), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(joined))
