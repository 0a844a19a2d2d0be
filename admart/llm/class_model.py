"""Log probabilities of texts under a class-based bigram model, and under word frequencies alone.

A word's probability is that of its class after the class of the word before,
times that of the word within its class. Classes are found by exchange: words
take turns in moving to the class whose neighbours suit theirs best. Words that
make up more than ``SHARE`` of all tokens move on their own, so by arithmetic
fewer than 1 / SHARE do; all others move in families of equal endings, which
also gives unseen words a class.

Texts are cut into words once and stored as numbers, in blocks of some
megabytes. What grows with the vocabulary, the count of every word, stays in
tables and reaches each block by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.text import Words, is_space, mixed, slices, words_of
from admart.sources.tables import ensure_checkpoint_dir, warehouse_dir

CLASSES = 32
#: Share of all tokens above which a word has a place of its own in the exchange.
SHARE = 1 / 20_000
#: Families of all other words, by their last three bytes.
FAMILIES = 4096
#: Times that every word gets to move.
ROUNDS = 3
#: Text in one block of numbered texts.
BLOCK_BYTES = 1 << 22
#: Stands for the end of a text, which also comes before its first word.
END = 0x5851F42D4C957F2D


def _packed(numbers: np.ndarray, kind: str) -> bytes:
    return pa.compress(numbers.astype(kind).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def _families(words: Words, at: np.ndarray) -> np.ndarray:
    """The family of the words with these numbers, by the bytes that they end in."""
    length = np.add.reduceat(~is_space(words.data), words.starts, dtype=np.int64)[at]
    ends, value = words.starts[at] + length, np.zeros(len(at), np.uint64)
    for k in range(1, 4):
        value = value * np.uint64(256) + np.where(length >= k, words.data[np.maximum(ends - k, 0)], 0).astype(np.uint64)
    return (mixed(value + np.uint64(1)) % np.uint64(FAMILIES)).astype(np.int64)


def _blocks(docs: DataFrame, trained: str, key: str, text: str) -> DataFrame:
    """The texts as numbers: one row for each block of them.

    ``words`` holds the hash of every distinct word, ``counts`` how often
    training texts have it, ``families`` its family. ``ids`` are the places in
    ``words`` of all tokens, ``lengths`` the number of tokens of each text.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows in slices(batches, 1, BLOCK_BYTES):
            words = words_of(rows.column(1))
            ids, distinct = pd.factorize(words.hashes)
            first = np.zeros(len(distinct), np.int64)
            first[ids[::-1]] = np.arange(len(ids))[::-1]
            families = _families(words, first) if len(first) else first
            lengths, used = np.diff(words.bounds) + 1, rows.column(2).to_numpy(zero_copy_only=False).astype(bool)
            ids = np.insert(ids, words.bounds[1:], len(distinct))
            counts = np.bincount(ids[np.repeat(used, lengths)], minlength=len(distinct) + 1)
            lists = {
                "keys": rows.column(0),
                "used": pa.array(used),
                "lengths": pa.array(lengths, pa.int32()),
                "words": pa.array(np.append(distinct, np.uint64(END)).view(np.int64)),
                "counts": pa.array(counts, pa.int32()),
                "families": pa.array(np.append(families, 0), pa.int16()),
            }
            columns = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in lists.values()]
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([_packed(ids, "<u4")]), *columns], ["block", "ids", *lists])
            block += 1
            del rows, words, ids, distinct, first, families, counts, lists, columns  # a worker waits here while Spark writes
            pa.default_memory_pool().release_unused()

    schema = f"block bigint, ids binary, keys array<{kind}>, used array<boolean>, lengths array<int>, words array<bigint>, counts array<int>, families array<smallint>"
    return docs.select(key, text, F.coalesce(trained, F.lit(False))).mapInArrow(run, schema)


class Classes:
    """The class of every word: ``own`` lists the hashes of words that move alone, ``of`` the class of these, then of the families."""

    def __init__(self, own: np.ndarray):
        self.own = np.sort(own)
        self.of = np.arange(len(own) + FAMILIES) % CLASSES

    def units(self, words: np.ndarray, families: np.ndarray) -> np.ndarray:
        """The place in ``of`` of every word."""
        units = len(self.own) + families.astype(np.int64)
        if len(self.own):
            at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
            units = np.where(self.own[at] == words, at, units)
        return units

    def neighbours(self, blocks: DataFrame) -> np.ndarray:
        """How often each class comes before, and after, each unit in the training texts: (units, 2 * CLASSES)."""
        shared, names = blocks.sparkSession.sparkContext.broadcast(self), [f"n{i}" for i in range(2 * CLASSES)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            classes = shared.value
            size = len(classes.of)
            found = np.zeros((2, size * CLASSES), np.int64)
            for lengths, used, ids, words, families in _rows(batches):
                tokens = _unpacked(ids, int(lengths.sum()), "<u4")[np.repeat(used, lengths)]
                units = classes.units(words, families)
                of, cell = classes.of[units][tokens], units[tokens] * CLASSES
                for side, shift in enumerate((1, -1)):
                    found[side] += np.bincount(cell + np.roll(of, shift), minlength=size * CLASSES)
            table = np.concatenate(found.reshape(2, size, CLASSES), axis=1)
            seen = np.flatnonzero(table.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c) for c in table[seen].T)], ["unit", *names])

        rows = blocks.select("lengths", "used", "ids", "words", "families").mapInArrow(run, "unit bigint, " + ", ".join(f"{n} bigint" for n in names))
        total = rows.groupBy("unit").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        out = np.zeros((len(self.of), 2 * CLASSES), np.int64)
        out[total["unit"].to_numpy()] = np.stack([total[n].to_numpy() for n in names], 1)
        return out

    def pairs(self, near: np.ndarray) -> np.ndarray:
        """How often class h follows class g: (g, h)."""
        out = np.zeros((CLASSES, CLASSES))
        np.add.at(out.T, self.of, near[:, :CLASSES])
        return out

    def exchange(self, near: np.ndarray, movers: np.ndarray) -> None:
        """Move each of the units ``movers`` to the class that its neighbours suit best.

        A class suits by how much more often than by chance its members have
        such neighbours; a unit's own tokens do not count for its present class.
        """
        pairs, near, own = self.pairs(near), near[movers].astype(float), self.of[movers]
        total, size = pairs.sum(), near[:, :CLASSES].sum(1)
        fit = np.zeros((len(movers), CLASSES))
        for table, beside in ((pairs, near[:, :CLASSES]), (pairs.T, near[:, CLASSES:])):
            chance = (table.sum(1) + 1) / (total + CLASSES)
            suits = lambda joint, members: np.log((joint + chance) / (members + 1) / chance)
            members = table.sum(0)
            fit += beside @ suits(table.T, members[:, None]).T
            fit[np.arange(len(own)), own] += (beside * (suits(table.T[own] - beside, (members[own] - size)[:, None]) - suits(table.T, members[:, None])[own])).sum(1)
        self.of[movers] = np.where(size > 0, fit.argmax(1), own)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each row's values, lists as arrays; the keys of texts keep their Arrow type."""
    for batch in batches:
        for i in range(len(batch)):
            values = []
            for name, column in zip(batch.schema.names, batch.columns):
                value = column[i].values if pa.types.is_list(column.type) else column[i].as_py()
                values.append(value if name == "keys" or not isinstance(value, pa.Array) else value.to_numpy(zero_copy_only=False))
            yield tuple(values)


def score_texts(docs: DataFrame, trained: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, trained, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    Both models learn from the rows where column ``trained`` is true. Tokens
    are words without white space in them, A-Z taken as lower case, and the end
    of each text. ``n_known`` counts tokens that training texts hold.
    ``base_score`` is the text's log10 probability by word frequencies with one
    added to each, ``score`` that under the class model. Null and empty texts
    consist of their end. Without training texts both scores are 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    folder = warehouse_dir(docs.sparkSession, "numbered_texts")
    _blocks(docs, trained, key, text).write.parquet(folder)
    blocks = docs.sparkSession.read.parquet(folder)
    entry = blocks.select(F.explode(F.arrays_zip("words", "counts", "families")).alias("e")).where("e.counts > 0")
    vocabulary = entry.groupBy(F.col("e.words").alias("word")).agg(F.sum("e.counts").alias("n"), F.min("e.families").alias("family")).checkpoint()
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    alone = vocabulary.where(F.col("n") > tokens * SHARE).toArrow()  # fewer than 1 / SHARE rows
    classes = Classes(alone["word"].to_numpy())
    places = np.arange(len(classes.of))
    for turn in range(2 * ROUNDS if tokens else 0):
        classes.exchange(classes.neighbours(blocks), places[turn % 2 :: 2])
    once = np.zeros(len(classes.of))
    rare = vocabulary.where(F.col("n") == 1).groupBy("family").count().toArrow()  # at most FAMILIES rows
    once[len(classes.own) + rare["family"].to_numpy()] = rare["count"].to_numpy()
    return _scored(blocks, vocabulary, classes, once, tokens, distinct, docs.schema[key].dataType.simpleString()).withColumnsRenamed({"key": key, "used": trained})


def _scored(blocks: DataFrame, vocabulary: DataFrame, classes: Classes, once: np.ndarray, tokens: int, distinct: int, kind: str) -> DataFrame:
    """Scores of all texts of the blocks.

    Of the tokens of a class, as many are taken to be unseen words as it has
    words seen once. Transitions that are rarer than chance lean towards it.
    """
    pairs = classes.pairs(classes.neighbours(blocks))
    members = pairs.sum(0)
    chance = (members + 1) / (tokens + CLASSES)
    follow = np.log10((pairs + CLASSES * chance) / (pairs.sum(1) + CLASSES)[:, None]) if tokens else 0 * pairs
    unseen = (np.bincount(classes.of, once, CLASSES) + 0.5) / (members + 1) if tokens else np.ones(CLASSES)
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = [pa.array([classes.of[classes.units(w, f)].astype(np.uint8).tobytes()]) for w, f in _rows([batch.select(["words", "families"])])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.concat_arrays(of)], [*batch.schema.names[:-2], "of"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, used, lengths, ids, of, places, counts in _rows(batches):
            of = np.frombuffer(of, np.uint8)
            n = np.zeros(len(of), np.int64)
            if places is not None:
                n[places] = counts
            within = np.where(n > 0, (1 - unseen[of]) * n / np.maximum(members[of], 1), unseen[of])
            ids = _unpacked(ids, int(lengths.sum()), "<u4")
            after, starts = of[ids], np.cumsum(lengths) - lengths
            base = np.log10((n + 1) / (tokens + distinct + 1))
            sums = [np.add.reduceat(x, starts) for x in ((n > 0).astype(np.int64)[ids], base[ids], follow[np.roll(after, 1), after] + np.log10(within)[ids])]
            columns = [keys, pa.array(used), pa.array(lengths, pa.int64()), pa.array(sums[0]), pa.array(np.full(len(used), tokens)), *map(pa.array, sums[1:])]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["key", "used", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    asked = blocks.select("block", F.posexplode("words").alias("place", "word"))
    known = asked.join(vocabulary.select("word", "n"), "word").groupBy("block").agg(F.collect_list(F.struct("place", "n")).alias("found"))
    text = blocks.select("block", "keys", "used", "lengths", "ids", "words", "families")
    text = text.mapInArrow(coded, f"block bigint, keys array<{kind}>, used array<boolean>, lengths array<int>, ids binary, of binary")
    rows = text.join(known, "block", "left").select("keys", "used", "lengths", "ids", "of", "found.place", "found.n")
    return rows.mapInArrow(run, f"key {kind}, used boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
