"""Segmentations against all that there are, and exact round trips."""

from __future__ import annotations

from itertools import product

import pytest
from sentencepiece import sentencepiece_model_pb2 as spm

from admart.llm import pieces


def _all(model, text):
    """Scores of every segmentation of a text, best first."""
    p = pieces.Pieces(model)

    def split(word):
        if not word:
            yield 0.0
        for end in range(1, len(word) + 1):
            piece = p.found.get(word[:end]) or (end == 1 and (0, p.least))
            if piece:
                yield from (piece[1] + rest for rest in split(word[end:]))

    words = [pieces._whole(x) for x in text.encode().replace(b"\n", b" \n").split(b" ")]
    return sorted((sum(x) for x in product(*map(list, map(split, words)))), reverse=True)


@pytest.fixture(scope="module")
def unigram():
    """A small made-up unigram model."""
    proto = spm.ModelProto()
    proto.trainer_spec.model_type = spm.TrainerSpec.UNIGRAM
    for i in range(256):
        proto.pieces.add(piece=f"<0x{i:02X}>", score=0, type=spm.ModelProto.SentencePiece.BYTE)
    for i, piece in enumerate(["▁", "a", "b", "ab", "ba", "▁a", "▁ab", "aba", "bb", "é", "▁b", "abab"]):
        proto.pieces.add(piece=piece, score=-1.0 - 0.37 * i)
    return proto.SerializeToString()


def test_best_segmentations_equal_the_best_of_all(unigram):
    encoder = pieces.Encoder(unigram)
    for text in ("a", "abab ba", "ab\nabé b", " a  bb", "zab", "abababababababababab"):
        [(ids, score, others)] = encoder.encode([text.encode()], 5)
        assert [score, *(s for s, _ in others)] == pytest.approx(_all(unigram, text)[:5])
        found = {tuple(ids)}
        for _, changes in others:
            own = ids.tolist()
            for c in reversed(changes):
                own[c["at"] : c["at"] + c["length"]] = c["ids"]
            assert b"".join(encoder.pieces.text[i] for i in own)[1:].decode() == text
            found.add(tuple(own))
        assert len(found) == 1 + len(others)


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", " ", "\n", "a", " a  b ", "x\n\n y\t", "▁ ü ß 漢字 🙂", "é" * 5000, "<s> </s> <0x41>", "word " * 5000, "\x00\x01", "Straße. " * 3]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    model = pieces.default_model()
    rows = pieces.decode(pieces.encode(docs, model), model).collect()
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r["score"] >= max([o["score"] for o in r["others"]], default=r["score"]) for r in rows)
    assert pieces.encode(docs.where("false"), model).count() == 0
