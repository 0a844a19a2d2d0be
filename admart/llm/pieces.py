"""Subword pieces of texts by a SentencePiece model: the best segmentations, not only the best one.

A text is segmented word by word, since no piece used here crosses from one
word into the next. A forward pass over the lattice of a word's pieces gives
the best score up to every byte, and the second best at its end. Most words of
a text keep their best segmentation in all of the text's best ones. For the
few whose second best is nearest, a search backwards from the word's end takes
up partial segmentations in the order of their score plus the forward score,
which is exactly the best they can still reach, and so meets whole
segmentations best first. The best ones of the text combine these.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as spm

from admart.llm.text import slices

#: Words that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Words of up to this many bytes go through the forward pass together, longer ones one by one.
TOGETHER = 24
#: How much less likely than the rarest piece a byte outside all pieces is, as a logarithm.
BYTE_COST = 5.0

CHANGE = "struct<at: int, length: int, ids: array<int>>"
ENCODED = f"ids array<int>, score double, others array<struct<score: double, changes: array<{CHANGE}>>>"


def default_model() -> bytes:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _hashes(x: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return (x + byte + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A model's pieces and scores, and the segmentation of single words.

    Unigram models hold the logarithm of each piece's probability. Models of
    merged pairs only rank their pieces; a piece's probability is then taken to
    fall with its rank, by Zipf's law. A byte that no piece covers has its own.
    """

    def __init__(self, model: bytes):
        proto = spm.ModelProto.FromString(model)
        kinds = spm.ModelProto.SentencePiece
        ranked = proto.trainer_spec.model_type == spm.TrainerSpec.BPE
        self.text, self.found, self.byte = [b""] * len(proto.pieces), {}, np.zeros(256, np.int32)
        for i, p in enumerate(proto.pieces):
            text = p.piece.replace("▁", " ").encode()
            if p.type == kinds.BYTE:
                self.text[i] = bytes([int(p.piece[1:-1], 16)])
                self.byte[self.text[i][0]] = i
            elif p.type in (kinds.NORMAL, kinds.USER_DEFINED) and b" " not in text[1:]:
                self.text[i] = text
                self.found.setdefault(text, (i, -float(np.log(3 - p.score)) - 2.5 if ranked else p.score))
        self.longest = max(map(len, self.found))
        self.least = min(s for _, s in self.found.values()) - BYTE_COST
        keys = np.zeros(len(self.found), np.uint64)
        for k, text in enumerate(self.found):
            for byte in text:
                keys[k : k + 1] = _hashes(keys[k : k + 1], np.uint64(byte))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids, self.scores = (np.array([v[j] for v in self.found.values()])[order] for j in (0, 1))
        self.best = lru_cache(100_000)(self._best)

    def _best(self, word: bytes, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a word as (score, ids), best first; fewer if there are fewer."""
        size = len(word)
        edges: list[list[tuple[int, int, float]]] = [[] for _ in range(size + 1)]
        forward = [0.0] + [-np.inf] * size
        for start in range(size):
            for end in range(start + 1, min(size, start + self.longest) + 1):
                piece = self.found.get(word[start:end]) or (end == start + 1 and (int(self.byte[word[start]]), self.least))
                if piece:
                    edges[end].append((start, *piece))
                    forward[end] = max(forward[end], forward[start] + piece[1])
        # Rounded, equally good ways count as equal, and the search goes on with the one nearest to the start.
        out, made, heap = [], 0, [(0.0, size, 0, None, 0.0)]
        while heap and len(out) < n:
            _, at, _, chosen, behind = heapq.heappop(heap)
            if not at:
                ids = []
                while chosen:
                    ids.append(chosen[0])
                    chosen = chosen[1]
                out.append((behind, tuple(ids)))
            for start, i, score in edges[at]:
                made += 1
                heapq.heappush(heap, (-round(forward[start] + score + behind, 6), start, made, (i, chosen), score + behind))
        return out

    def forward(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For words of one length (rows of bytes): ids of the best segmentations end to end, their numbers, scores and leads over the second best."""
        k, size = words.shape
        first, second = np.full((2, size + 1, k), -np.inf)
        first[0] = 0
        start_of, id_of = np.zeros((2, size + 1, k), np.int32)
        for start in range(size):
            key = np.zeros(k, np.uint64)
            for end in range(start + 1, min(size, start + self.longest) + 1):
                key = _hashes(key, words[:, end - 1].astype(np.uint64))
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                known = self.keys[at] == key
                if end == start + 1:
                    score, piece = np.where(known, self.scores[at], self.least), np.where(known, self.ids[at], self.byte[words[:, start]])
                    row = slice(None)
                else:
                    row = np.flatnonzero(known)
                    score, piece = self.scores[at[row]], self.ids[at[row]]
                one, two = first[start, row] + score, second[start, row] + score
                old = first[end, row]
                better = one > old
                second[end, row] = np.maximum(np.maximum(second[end, row], two), np.minimum(old, one))
                first[end, row] = np.maximum(old, one)
                start_of[end, row] = np.where(better, start, start_of[end, row])
                id_of[end, row] = np.where(better, piece, id_of[end, row])
        rows, at = np.arange(k), np.full(k, size)
        used, ids = np.zeros((k, size), bool), np.zeros((k, size), np.int32)
        while at.any():
            on = at > 0
            ids[rows[on], at[on] - 1], used[rows[on], at[on] - 1] = id_of[at[on], rows[on]], True
            at = np.where(on, start_of[at, rows], 0)
        return ids[used], used.sum(1), first[size], first[size] - second[size]


def _whole(part: bytes) -> bytes:
    """The word that a part of a text stands for: with the space before it, if it does not begin a line."""
    return part if part[:1] == b"\n" else b" " + part


class Encoder(dict):
    """Numbers the parts of texts as they are met and keeps their best segmentations."""

    def __init__(self, model: bytes):
        self.pieces = Pieces(model)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.ids, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.score, self.lead = np.zeros((2, 0))

    def __missing__(self, part: bytes) -> int:
        self[part] = number = len(self)
        self.new.append(part)
        return number

    def learn(self) -> None:
        words = [_whole(p) for p in self.new]
        size = np.array([len(w) for w in words])
        count, score, lead = np.zeros(len(words), np.int64), *np.zeros((2, len(words)))
        ids: list = [None] * len(words)
        for n in np.unique(size).tolist():
            own = np.flatnonzero(size == n)
            if n <= TOGETHER:
                flat, count[own], score[own], lead[own] = self.pieces.forward(np.frombuffer(b"".join([words[i] for i in own]), np.uint8).reshape(-1, n))
                for i, x in zip(own, np.split(flat, np.cumsum(count[own])[:-1])):
                    ids[i] = x
            else:
                for i in own:
                    best, *rest = self.pieces.best(words[i], 2)
                    ids[i], count[i], score[i], lead[i] = best[1], len(best[1]), best[0], best[0] - rest[0][0] if rest else np.inf
        self.ids = np.concatenate([self.ids, *ids]).astype(np.int32)
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(count)])
        self.score, self.lead = np.append(self.score, score), np.append(self.lead, lead)
        self.new = []

    def encode(self, texts: list[bytes], n: int) -> Iterator[tuple[np.ndarray, float, list]]:
        """For each text: ids of the best segmentation, its score, and the next ``n - 1`` as (score, changes to the ids)."""
        if len(self) > REMEMBERED:
            self.forget()
        texts_parts = [t.replace(b"\n", b" \n").split(b" ") if t else [] for t in texts]
        numbers = [np.fromiter(map(self.__getitem__, parts), np.int64, len(parts)) for parts in texts_parts]
        if self.new:
            self.learn()
        for parts, number in zip(texts_parts, numbers):
            count = self.at[number + 1] - self.at[number]
            first = np.cumsum(count) - count
            ids = self.ids[np.arange(count.sum()) + np.repeat(self.at[number] - first, count)]
            yield ids, float(self.score[number].sum()), self._others(parts, number, first, count, n)

    def _others(self, parts: list[bytes], number: np.ndarray, first: np.ndarray, count: np.ndarray, n: int) -> list:
        """The segmentations after the best one: they differ from it only in the ``n - 1`` words with the smallest leads."""
        lead, total = self.lead[number], float(self.score[number].sum())
        near = np.argpartition(lead, n - 1)[: n - 1] if len(lead) >= n else np.arange(len(lead))
        best: list[tuple[float, tuple]] = [(0.0, ())]
        for i in sorted(near.tolist()):
            top, *others = self.pieces.best(_whole(parts[i]), n)
            change = [(0.0, ())] + [(s - top[0], ((int(first[i]), int(count[i]), x),)) for s, x in others]
            best = heapq.nlargest(n, ((a + b, x + y) for a, x in best for b, y in change), key=lambda c: c[0])
        return [(total + s, [dict(zip(("at", "length", "ids"), c)) for c in changes]) for s, changes in best[1:]]


def encode(docs: DataFrame, model: bytes, n: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with the ids of each text's best segmentation, its score, and the next ``n - 1`` as ``others``.

    An entry of ``others`` has its score and its changes to ``ids``: from place
    ``at``, ``length`` ids give way to others. A text has fewer entries if it
    has fewer segmentations; an empty or null one has no ids and score 0.
    Columns named ids, score or others are replaced.
    """
    docs = docs.drop("ids", "score", "others")
    added = T.StructType.fromDDL(ENCODED)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in slices(batches, text):
            ids, scores, others = zip(*encoder.encode([t or b"" for t in part.column(text).cast(pa.binary()).to_pylist()], n))
            bounds = np.append(0, np.cumsum([len(x) for x in ids])).astype(np.int32)
            change = pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
            kind = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))
            others = pa.array([[{"score": s, "changes": c} for s, c in x] for x in others], kind)
            columns = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))), pa.array(scores, pa.float64()), others]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added.names])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added.fields]))


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that ``ids`` stand for; empty for none or null, and for ids of no piece."""
    encoded = encoded.drop(text)
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = np.array([*Pieces(shared.value).text, b""], object)
        for batch in batches:
            lists = (x.values for x in batch.column(ids))
            found = [b"".join(pieces[x.to_numpy(zero_copy_only=False)])[1:].decode(errors="replace") if x is not None else "" for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, text])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))
