"""Token files: equal ids to encoding whole texts, exact keyed access, and odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from admart.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def test_hash_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    index = token_files.HashIndex(token_files._levels(keys))
    assert sorted(index.places(keys)) == list(range(5000))


def test_common_words_are_remembered_when_rare_ones_are_dropped(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 100)
    encoder, plain = token_files.Encoder(tokenizer), Tokenizer.from_str(tokenizer)
    for k in range(12):
        texts = [f"x of the {' '.join(f'w{k}q{i}' for i in range(30))}", None, "", f"in the\n of é {k}", "last"]
        ids, starts = encoder.encode(pa.array(texts))
        found = [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoder.encode(pa.array([" ".join(f"new{i}" for i in range(120))]))
    encoder.encode(pa.array(["other"]))
    assert " the" in encoder.known and " of" in encoder.known and " w0q1" not in encoder.known
    assert len(encoder.encode(pa.array([], pa.string()))[0]) == 0


def test_documents_are_found_by_key(spark, scratch_dir, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "BUCKET", 7)
    texts = [
        "plain words here", None, "", " ", "a  b", "a \n b", "tab\t x", " lead", "trail ", "it's we'll 12 3", "x  y", "a\x1c b", "\x1c c", "<|endoftext|> #", "é 漢 字 🙂", "d  e",
        "word " * 4000,
    ]
    rows = [(i * 7 % 23, t) for i, t in enumerate(texts)] + [(3, "again"), (3, "again"), (None, "no key"), (None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS turn").repartition(4)
    places = token_files.write(docs, scratch_dir, tokenizer, 2).cache()
    index = token_files.build_index(places, scratch_dir)
    keys = places.select("doc_id", "turn").union(spark.createDataFrame([(99, 0), (3, 5)], "doc_id long, turn long"))
    found = token_files.look_up(keys, index, scratch_dir, 2).collect()
    plain = Tokenizer.from_str(tokenizer)
    want = sorted((-1 if k is None else k, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for k, t in rows)
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], np.frombuffer(r["ids"], "<u2").tolist()) for r in found)
    assert got == want
    sums = token_files.look_up(keys, index, scratch_dir, 2, checksums=True).collect()
    four_bytes = {r["start"]: np.frombuffer(r["ids"], "<u2").astype("<u4") for r in found}
    assert {r["start"]: (r["n_tokens"], r["ids_crc32"]) for r in sums} == {at: (len(x), zlib.crc32(x.tobytes())) for at, x in four_bytes.items()}
    at = 0
    for r in sorted(found, key=lambda r: r["start"]):
        assert r["start"] == at
        at += len(r["ids"]) // 2
    in_order = [-1 if r["doc_id"] is None else r["doc_id"] for r in sorted(found, key=lambda r: r["start"])]
    assert in_order == sorted(in_order)
    empty = token_files.write(docs.where("false"), scratch_dir, tokenizer, 2)
    assert empty.count() == 0 and token_files.look_up(empty, token_files.build_index(empty, scratch_dir), scratch_dir, 2).count() == 0
