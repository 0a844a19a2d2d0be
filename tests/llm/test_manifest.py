"""Hash trees against a plain build level by level."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from admart.llm.manifest import folded, row_hash, siblings, with_proofs


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str], width: int) -> tuple[str, list[str]]:
    """The root, and the siblings of every leaf as one text."""
    beside, under = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), width)
        for i, leaves in enumerate(under):
            first = i - i % width
            for leaf in leaves:
                beside[leaf] += "".join(nodes[first:i] + nodes[i + 1 : first + width])
        under = [sum(under[i : i + width], []) for i in runs]
        nodes = [_hash(*nodes[i : i + width]) for i in runs]
    return nodes[0], beside


@pytest.mark.parametrize(("width", "levels"), [(2, 3), (3, 2), (2, 8)])
def test_roots_and_proofs_match_a_plain_build(spark, width, levels):
    sizes = {None: 1, "": 2, "de": 37, "en": 130, "-": 9, "é": 5, "zz": 8}
    rows = [(i * 7 % 131, lang, None if i % 5 == 0 else f"text {i}") for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, root string").withColumn("leaf", row_hash("doc_id", "lang", "root"))
    found = with_proofs(docs.repartition(5), width=width, levels=levels)
    assert found.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_lang = defaultdict(list)
    for i, lang, text in rows:
        by_lang[lang].append((i, _hash(part(i), part(lang), part(text))))
    order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([h for _, h in sorted(by_lang[lang])], width) for lang in order}
    root, tops = _tree([trees[lang][0] for lang in order], width)
    want = set()
    for lang, top in zip(order, tops):
        for (i, leaf), own in zip(sorted(by_lang[lang]), trees[lang][1]):
            want.add((i, lang, leaf, trees[lang][0], root, own + top, root))
    columns = ["doc_id", "lang", "leaf", "subroot", "root", siblings(), folded("leaf")]
    got = [tuple(r) for r in found.select(*columns).collect()]
    assert len(got) == len(rows) and set(got) == want


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang")).withColumn("leaf", row_hash("doc_id", "lang"))
    changed = with_proofs(docs).withColumn("other", folded(row_hash(F.col("doc_id") + 1, "lang")))
    assert changed.where("other = root").count() == 0


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(1, None), (1, None), (None, None), (None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string").withColumn("leaf", row_hash("doc_id", "lang"))
    found = with_proofs(docs)
    assert found.where(folded("leaf") == F.col("root")).count() == 4
    assert with_proofs(docs.limit(0)).count() == 0
