"""Texts rearranged for fill-in-the-middle training: a model sees both ends and writes the middle.

A text is cut twice, between lines or between characters, and its three parts
change places behind marks. Lines end at byte positions, while spans are
counted in characters, so a cut has to be known both ways. For that only the
characters of several bytes are indexed: their positions and the excess bytes
up to each. Everything between two of them is plain arithmetic, and a text in
ASCII has an empty index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.text import slices, text_bytes


class Marks(NamedTuple):
    """The marks before the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Raise unless every mark can be found again: none begins with how another, or itself, ends."""
        for i, a in enumerate(self):
            for j, b in enumerate(self):
                shared = range(1, min(len(a), len(b)) + (i != j))
                if not a or (i != j and a in b) or any(a.endswith(b[:k]) for k in shared):
                    raise ValueError(f"marks {a!r} and {b!r} could be mistaken for each other")


class CharacterIndex:
    """Translates between character and byte positions of a UTF-8 text through its multi-byte characters."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes_at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.chars_at = self.bytes_at - self.excess[:-1]
        self.length = len(data) - int(self.excess[-1])

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        return chars + self.excess[np.searchsorted(self.chars_at, chars)]

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        return places - self.excess[np.searchsorted(self.bytes_at, places)]


def _line_ends(data: np.ndarray) -> np.ndarray:
    """The place after each line's last byte; a last line may lack its line feed."""
    ends = np.flatnonzero(data == 10) + 1
    return ends if not len(data) or (len(ends) and ends[-1] == len(data)) else np.append(ends, len(data))


def rearrange(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "line",
    seed: int = 7,
    rate: int = 100,
    suffix_first: int = 50,
    marks: Marks = Marks(),
) -> DataFrame:
    """``(key, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs``.

    ``n`` counts the text's units: lines, or characters with ``unit="char"``.
    Both cuts, and the form, follow from a SHA-256 of seed and key, so a text
    is always cut alike; rows of equal key draw the same numbers. ``rate``
    percent of texts are rearranged, ``suffix_first`` percent of these in form
    ``spm`` (suffix, prefix, middle), the others in form ``psm``. The rest stay
    as they are in form ``plain`` with null spans, and so do empty texts, null
    ones (taken as empty) and those that hold a mark. Other columns are left out.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unit must be 'line' or 'char', got {unit!r}")
    marks.check()
    coded = [m.encode() for m in marks]

    def one(data: np.ndarray, raw: bytes, drawn: list[int]) -> tuple:
        index = CharacterIndex(data)
        ends = _line_ends(data) if unit == "line" else None
        n = index.length if ends is None else len(ends)
        if not raw or drawn[2] % 100 >= rate or any(m in raw for m in coded):
            return n, "plain", None, None, raw
        units = np.sort(np.array([drawn[0] % (n + 1), drawn[1] % (n + 1)]))
        if ends is None:
            chars, cuts = units, index.to_bytes(units)
        else:
            cuts = np.where(units > 0, ends[units - 1], 0)
            chars = index.to_chars(cuts)
        a, b = cuts.tolist()
        prefix, middle, suffix = coded[0] + raw[:a], coded[2] + raw[a:b], coded[1] + raw[b:]
        last = drawn[3] % 100 < suffix_first
        parts = (suffix, prefix, middle) if last else (prefix, suffix, middle)
        return n, "spm" if last else "psm", int(chars[0]), int(chars[1] - chars[0]), b"".join(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, 1):
            data, ends = text_bytes(rows.column(1))
            found = []
            for drawn, a, b in zip(rows.column(2).to_pylist(), ends, ends[1:]):
                found.append(one(data[a:b], data[a:b].tobytes(), [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*found), kinds)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns], ["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema[key].dataType.simpleString()
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), name), 256)
    out = f"key {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text"), drawn.alias("drawn")).mapInArrow(run, out).withColumnRenamed("key", key)


def restored(output: Column | str = "output", form: Column | str = "form", marks: Marks = Marks()) -> Column:
    """The text that ``rearrange`` was given, from its output and form alone."""
    marks.check()
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    between = lambda a, b: F.substring_index(F.substring_index(output, b, 1), a, -1)
    middle = F.substring_index(output, marks.middle, -1)
    psm = F.concat(between(marks.prefix, marks.suffix), middle, between(marks.suffix, marks.middle))
    spm = F.concat(between(marks.prefix, marks.middle), middle, between(marks.suffix, marks.prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
