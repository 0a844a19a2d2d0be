"""Words of texts as arrays inside tasks, and filters that keep unneeded keys out of shuffles."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a key filter: 8 MB, whatever the number of keys.
FILTER_BITS = 26
#: Words hashed at a time, so that the arrays with eight bytes for each byte of text stay small.
WORDS_AT_ONCE = 1 << 18
#: Text that a task works on at a time, so that its arrays stay small beside the batch that it was given.
SLICE_BYTES = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_POWERS = np.cumprod(np.full(1024, 0x9E3779B97F4A7C15, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers scattered evenly over their range, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


#: Everything in ASCII but letters and digits.
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUES = mixed(_FOLD.astype(np.uint64) + np.uint64(1))


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores at its end as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACE[data]


def slices(batches: Iterator[pa.RecordBatch], column: int | str, bytes_each: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts with about ``bytes_each`` of text in a column, or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + bytes_each)))
            yield batch.slice(at, end - at)
            at = end


class Words(NamedTuple):
    """The words of a column of texts, in order.

    ``data`` holds all texts' UTF-8 bytes with A-Z in lower case, ``starts``
    the place in it where each word begins, ``hashes`` a 64-bit hash of each
    word, and ``bounds`` for text i the range of its words: ``bounds[i]`` to
    ``bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the places where texts begin, then the end; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def words_of(column: pa.Array, marks: bool = True) -> Words:
    """Cut texts into words: runs of characters other than ASCII white space, A-Z taken as lower case.

    Without ``marks``, ASCII punctuation separates words as white space does.
    """
    apart = _SPACE if marks else _MARK
    data, texts = text_bytes(column)
    data = _FOLD[data]
    first = ~apart[data]
    inside = first[:-1].copy()
    inside[texts[1:-1][(texts[1:-1] > 0) & (texts[1:-1] < len(data))] - 1] = False
    first[1:] &= ~inside
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    own_values = np.where(apart, np.uint64(0), _BYTE_VALUES)
    ends = np.append(starts, len(data))
    for a in range(0, len(starts), WORDS_AT_ONCE):
        b = min(a + WORDS_AT_ONCE, len(starts))
        own = starts[a:b] - starts[a]
        place = np.arange(ends[b] - starts[a]) - np.repeat(own, np.diff(ends[a : b + 1]))
        values = own_values[data[starts[a] : ends[b]]] * _POWERS[place & 1023]
        hashes[a:b] = np.add.reduceat(values, own)
    return Words(data, starts, mixed(hashes), np.searchsorted(starts, texts))


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` words, in order; none if there are fewer words."""
    count = max(0, len(words) - n + 1)
    out = words[:count].copy()
    for k in range(1, n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k : count + k]
    return mixed(out)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit table marking the values of a 64-bit column, for ``may_contain``.

    It always takes 2 ** FILTER_BITS bits. It lets every marked key through,
    and with more keys only more of the others.
    """
    bit = F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("bit")
    words = keys.select(bit).selectExpr("shiftright(bit, 6) AS word", "shiftleft(1L, int(bit & 63)) AS mask")
    found = words.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[found["word"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit keys may be in the table of ``key_filter``."""
    bit = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
