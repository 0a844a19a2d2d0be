"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import time
from pathlib import Path

import pytest

from admart.llm import jaccard_join
from admart.llm.jaccard_join import near_duplicates


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [_shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (k, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(k)
    return sorted((k, len(s), min(groups[find(i)])) for i, ((k, _), s) in enumerate(zip(rows, sets)))


def made_up_texts(seed):
    """Made-up texts: edited copies by the dozen, some far from each other, a passage that many share, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(30))
    texts = [None, "", " \n", "one", "One", "one two three", "one two\tthree", "a b c d e", "ç É ç é x"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([6, 20, 80, 200]))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    for _ in range(40):
        texts.append(passage + " " + " ".join(word() for _ in range(rng.randint(2, 60))))
    texts += rng.sample(texts, 20)
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_those_of_all_pairs(spark, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == brute_force(rows)


def test_empty_table_and_missing_keys(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    # Clashing column names and a row without a key.
    docs = spark.createDataFrame([(None, "a b", 1, 2), (5, "a b", 1, 2), (7, None, 1, 2)], "k long, t string, id int, n int")
    assert {tuple(r) for r in near_duplicates(docs, "k", "t").collect()} == {(None, 1, 5), (5, 1, 5), (7, 0, 7)}


def test_texts_that_only_share_a_passage_are_never_paired(spark, monkeypatch):
    # Made-up texts: two thirds of each are the same in all, and two of them are alike.
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(40))
    texts = [" ".join(f"p{k}" for k in range(80)) + " " + own(i) for i in range(60)]
    rows = list(enumerate([*texts, texts[7] + " end"]))
    found, candidates = [], jaccard_join._candidates
    monkeypatch.setattr(jaccard_join, "_candidates", lambda *args: found.append(candidates(*args)) or found[0])
    assert sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == brute_force(rows)
    assert sorted(r["n"] for r in found[0].collect()) == [116, 117]


def test_shingles_of_several_sets_are_found_across_batches(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(-5, 40), rng.randrange(12), 9) for _ in range(90)]
    holders = {s: {i for t, i, _ in rows if t == s} for s, _, _ in rows}
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for size in ("1", "2", "7"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            got = jaccard_join._held_by_several(spark.createDataFrame(rows, "shingle long, id long, n int")).collect()
        finally:
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
        assert sorted(map(tuple, got)) == sorted({r for r in rows if r[0] < 0 or len(holders[r[0]]) > 1})


def test_shuffle_files_go_as_soon_as_they_are_used(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    files = lambda: {str(p) for d in folders for p in Path(d.getPath()).glob("*/shuffle_*.data")}
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, value = files(), spark.conf.get(setting)
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('one two three four five six ', id % 50) AS text")
    groups = near_duplicates(docs)
    until = time.time() + 10
    while files() - before and time.time() < until:  # Spark deletes them in the background
        time.sleep(0.2)
    assert not files() - before
    assert spark.conf.get(setting) == value
    assert groups.count() == groups.count() == 200
