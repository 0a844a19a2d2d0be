"""Benchmark items that training documents hold, word for word or edited.

Runs of three words tie documents to items. Every run of an item is a seed, so
an edited copy is compared as long as three words in a row are left of it.
Around each seed in a document, a local alignment of the words against those of
the item finds the leaked passage, with words changed, left out or added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.llm.text import grams, key_filter, may_contain, slices, words_of
from admart.operators.common import skewed_join
from admart.sources.tables import ensure_checkpoint_dir

#: Words in a run.
RUN = 3
#: What a wrong, missing or additional word costs, where a right one counts 1.
COST = 0.5
#: Cells of the alignment tables held at a time.
CELLS = 1 << 20


def _runs_by_text(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = words_of(column, marks=False)
    for a, b in zip(words.bounds, words.bounds[1:]):
        yield words.hashes[a:b], grams(words.hashes[a:b], RUN)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _benchmark_words(benchmark: DataFrame, key: str, text: str) -> DataFrame:
    """``(item, words, runs)`` of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_signed(w), _signed(r)) for w, r in _runs_by_text(batch.column(1))]
            words, runs = ([x[i] for x in found] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.list_(pa.int64())), pa.array(runs, pa.list_(pa.int64()))], ["item", "words", "runs"]
            )

    kind = benchmark.schema[key].dataType.simpleString()
    return benchmark.select(key, text).mapInArrow(run, f"item {kind}, words array<bigint>, runs array<bigint>")


def _passages(docs: DataFrame, key: str, text: str, seeds: DataFrame, reach: int) -> DataFrame:
    """``(doc, at, words, runs)``: stretches of text with seeds in their middle third, from word ``at`` on."""
    table = docs.sparkSession.sparkContext.broadcast(key_filter(seeds, "run"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            doc, at, words, runs = [], [], [], []
            for i, (w, r) in enumerate(_runs_by_text(batch.column(1))):
                hits = np.flatnonzero(may_contain(table.value, r))
                cells, first = np.unique(hits // reach, return_index=True)
                for cell, own in zip(cells.tolist(), np.split(hits, first[1:])):
                    start = max(0, (cell - 1) * reach)
                    doc.append(i)
                    at.append(start)
                    words.append(_signed(w[start : (cell + 2) * reach]))
                    runs.append(_signed(np.unique(r[own])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc, pa.int64())), pa.array(at, pa.int64()), pa.array(words, pa.list_(pa.int64())), pa.array(runs, pa.list_(pa.int64()))],
                ["doc", "at", "words", "runs"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"doc {kind}, at bigint, words array<bigint>, runs array<bigint>")


def _padded(lists: list[np.ndarray], filler: int) -> np.ndarray:
    out = np.full((len(lists), max(map(len, lists))), filler, np.int64)
    for row, x in zip(out, lists):
        row[: len(x)] = x
    return out


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each passage with its item: score, and the passage's words up to where it ends."""
    a, b = _padded(passages, 0), _padded(items, 1)
    slide = COST * np.arange(a.shape[1] + 1, dtype=np.float32)
    row = np.zeros((len(a), a.shape[1] + 1), np.float32)
    best, end = np.zeros(len(a), np.float32), np.zeros(len(a), np.int64)
    for k in range(b.shape[1]):
        new = np.maximum(row - np.float32(COST), 0)
        np.maximum(new[:, 1:], row[:, :-1] + np.where(a == b[:, k : k + 1], np.float32(1), np.float32(-COST)), out=new[:, 1:])
        row = np.maximum.accumulate(new + slide, 1) - slide
        top = row.argmax(1)
        score = row[np.arange(len(a)), top]
        end, best = np.where(score > best, top, end), np.maximum(best, score)
    return best, end


def _aligned(pairs: DataFrame, least: float) -> DataFrame:
    """Scores of ``pairs`` (passage, words, item, item_words), and the passage's words between which the match lies."""
    kinds = {f.name: f.dataType.simpleString() for f in pairs.schema.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages, items = (
                [x.values.to_numpy(zero_copy_only=False) for x in batch.column(name)] for name in ("words", "item_words")
            )
            size = np.array([len(x) for x in items], float)
            score, start, end = np.zeros(len(size)), np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            order = np.lexsort(([len(x) for x in passages], size))
            step = max(1, CELLS // max([1, *map(len, passages)]))
            for at in range(0, len(order), step):
                part = order[at : at + step]
                own = [passages[i] for i in part], [items[i] for i in part]
                score[part], end[part] = align(*own)
                _, back = align(*([x[::-1] for x in side] for side in own))
                start[part] = [len(x) for x in own[0]] - back
            score /= np.maximum(size, 1)
            keep = pa.array(score >= least)
            yield pa.RecordBatch.from_arrays(
                [x.filter(keep) for x in (batch.column("passage"), batch.column("item"), pa.array(score), pa.array(start), pa.array(end))],
                ["passage", "item", "score", "start", "end"],
            )

    return pairs.mapInArrow(run, f"passage bigint, item {kinds['item']}, score double, start bigint, end bigint")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id", text: str = "text", least: float = 0.6
) -> DataFrame:
    """``(key, item_key, score, first_word, last_word)`` for every document and benchmark item that it holds.

    ``score`` is the alignment's score over the item's number of words: 1 for
    the whole item word for word, ``least`` at least. Words are runs of letters
    and digits without regard to case, counted from 0 in the document. Items of
    fewer than three words, empty or null ones are never found, nor is anything
    in an empty document. Where an item occurs several times in a document, the
    best match is given.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = _benchmark_words(benchmark, item_key, text).checkpoint()
    reach = int(items.agg(F.max(F.size("words"))).first()[0] or 1) * 5 // 4 + RUN
    seeds = items.select("item", F.explode("runs").alias("run")).distinct().checkpoint()
    passages = _passages(docs, key, text, seeds, reach)
    passages = passages.withColumn("passage", F.xxhash64("words")).checkpoint()
    texts = passages.groupBy("passage").agg(F.first("words").alias("words"))
    pairs = passages.select("passage", F.explode("runs").alias("run")).distinct().join(seeds, "run").select("passage", "item").distinct()
    item_words = items.select("item", F.col("words").alias("item_words")).distinct()
    found = _aligned(pairs.join(texts, "passage").join(item_words, "item"), least).checkpoint()
    best = found.groupBy("passage").agg(F.collect_list(F.struct("score", "item", "start", "end")).alias("found"))
    return (
        skewed_join(passages.select("doc", "at", "passage"), best, "passage")
        .select("doc", "at", F.explode("found").alias("f"))
        .groupBy(F.col("doc").alias(key), F.col("f.item").alias(item_key))
        .agg(F.max(F.struct("f.score", (F.col("at") + F.col("f.start")).alias("first_word"), (F.col("at") + F.col("f.end") - 1).alias("last_word"))).alias("best"))
        .select(key, item_key, "best.*")
    )
