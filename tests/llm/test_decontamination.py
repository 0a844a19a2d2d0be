"""Leaked benchmark items in small texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np

from admart.llm.decontamination import align, find_leaks


def _brute_score(passage, item):
    """The textbook table of a local alignment, cell by cell."""
    h = [[0.0] * (len(item) + 1) for _ in range(len(passage) + 1)]
    for i, a in enumerate(passage, 1):
        for j, b in enumerate(item, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (1 if a == b else -0.5), h[i - 1][j] - 0.5, h[i][j - 1] - 0.5)
    return max(map(max, h))


def test_alignment_equals_the_textbook_table():
    rng = np.random.default_rng(1)
    passages = [rng.integers(2, 6, n) for n in (0, 1, 5, 20, 33, 40)]
    items = [rng.integers(2, 6, n) for n in (3, 1, 9, 0, 12, 25)]
    got, _ = align(passages, items)
    assert got.tolist() == [_brute_score(p, i) for p, i in zip(passages, items)]


def test_copies_and_edited_copies_are_found_and_others_are_not(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    text = lambda n: [word() for _ in range(n)]
    items = [text(n) for n in (20, 40, 12)]
    edited = list(items[1])
    edited[5], edited[17], edited[30] = "other", "words", "here"
    del edited[22]
    docs = [
        (1, " ".join(text(300) + items[0] + text(100))),
        (2, " ".join(text(30)) + " " + " ".join(edited).upper().replace(" ", ", ")),
        (3, " ".join(text(500))),
        (4, None), (5, ""), (6, "two words"),
        (7, " ".join(text(3) + items[1][:8] + text(30))),  # a short quotation
        (8, " ".join(items[2] + text(90) + items[2])), (8, " ".join(items[2])), (None, " ".join(items[2])),
    ]
    benchmark = [(i, " ".join(x)) for i, x in enumerate(items)] + [(7, None), (8, ""), (9, "one two"), (0, " ".join(items[0]))]
    leaks = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item", "2 AS words"),
        spark.createDataFrame(benchmark, "item_id long, text string"),
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(1, 0), (2, 1), (8, 2), (None, 2)}
    assert len(leaks) == 4
    first = next(r for r in leaks if r["doc_id"] == 1)
    assert (first["score"], first["first_word"], first["last_word"]) == (1.0, 300, 319)


def test_a_copy_with_every_fifth_word_changed_is_found(spark):
    item = [f"w{i}" for i in range(20)]
    copy = [f"x{i}" if i % 5 == 2 else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(copy)), (2, "nothing of it here")], "doc_id long, text string")
    leaks = find_leaks(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"], round(r["score"], 3)) for r in leaks] == [(1, 5, 0.7)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert find_leaks(docs.where("false"), items).count() == 0
    assert find_leaks(docs, items.where("false")).count() == 0
    assert find_leaks(docs, items).count() == 1
