"""Fill-in-the-middle texts against a plain rebuild over code points."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from admart.llm.fill_in_middle import CharacterIndex, Marks, rearrange, restored

TEXTS = ["", None, "\n", "a", "a\nb", "é\n\nñandú\r\n€uro 😀\nlast", "\n\n\n", "x" * 50_000 + "\n" + "ü" * 50_000, "has <S> in it\nand more", "<P", "日本\n語\n" * 400]


def _expected(key, text, unit):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    h = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    one, two, _, order = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if order % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["line", "char"])
def test_texts_match_a_rebuild_over_code_points(spark, unit):
    rows = [(i, t, i) for i, t in enumerate(TEXTS * 6)] + [(3, "same\nkey", 0), (3, "same\nkey", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int")
    found = rearrange(docs, unit=unit).withColumn("back", restored()).collect()
    got = sorted(([*r] for r in found), key=str)
    want = sorted(([k, *_expected(k, t, unit), t or ""] for k, t, _ in rows), key=str)
    assert got == want
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_rate_and_order_are_parameters(spark):
    docs = spark.createDataFrame([(i, f"line {i}\nend") for i in range(400)] + [(None, "no key")], "doc_id long, text string")
    assert {r["form"] for r in rearrange(docs, rate=0).collect()} == {"plain"}
    assert {r["form"] for r in rearrange(docs, suffix_first=0).collect()} == {"psm"}
    half = [r["form"] for r in rearrange(docs, rate=50).collect()].count("plain")
    assert 140 < half < 260
    assert rearrange(docs.limit(0)).count() == 0


def test_positions_translate_both_ways():
    text = "aé€😀b" * 30
    data = np.frombuffer(text.encode(), np.uint8)
    chars = np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in chars])
    index = CharacterIndex(data)
    assert index.length == len(text)
    assert (index.to_bytes(chars) == places).all() and (index.to_chars(places) == chars).all()


@pytest.mark.parametrize("marks", [("<a>", "<a>", "<b>"), ("", "<S>", "<M>"), ("aba", "<S>", "<M>"), ("<S>x", "<S>", "<M>")])
def test_marks_that_cannot_be_told_apart_are_refused(marks):
    with pytest.raises(ValueError):
        Marks(*marks).check()
    Marks().check()
