"""Token ids of documents in raw binary files, with an index that finds a document by its key.

Files hold nothing but ids, as little-endian unsigned integers of two or four
bytes, in ascending order of the keys. The index is a minimal perfect hash
table: each key has its own place in a table without gaps, found through a few
bits per key. A stored fingerprint tells keys that were never indexed. Each
bucket of the index is built and read on its own.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from admart.llm.text import mixed, slices, text_bytes
from admart.sources.tables import ensure_checkpoint_dir

#: Text parts that a worker remembers before it drops those that it seldom met, and characters in them.
REMEMBERED, REMEMBERED_CHARS = 600_000, 1 << 23
#: Text encoded at a time.
ENCODED_BYTES = 1 << 22
#: Parts encoded in one call, which bounds the result objects held at once.
PARTS_AT_ONCE = 200
#: Keys in one bucket of the index, on average.
BUCKET = 20_000

# First bytes of the multi-byte characters among which Unicode has white space.
_MAYBE_SPACE = (0xC2, 0xE1, 0xE2, 0xE3)
# A part whose only space comes first and that does not end in white space.
_one_word = re.compile(r" [^ ]*\S").fullmatch


def _parts(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before single spaces between two characters other than white space, and the range of each text's parts.

    Where a neighbour might be white space outside ASCII, nothing is cut.
    """
    data, texts = text_bytes(column)
    back = lambda k: np.concatenate([np.zeros(k, np.uint8), data])[: len(data)]
    one, two, three = back(1), back(2), back(3)
    letter_before = ((one > 32) & (one < 127)) | ((one > 127) & ((two > 0xC2) | ((two > 127) & (two < 0xC0) & (three > 0xE3))))
    after = np.append(data[1:], np.uint8(0)) if len(data) else data
    first = (data == 32) & letter_before & (after > 32) & (after != 127) & ~np.isin(after, _MAYBE_SPACE)
    first[texts[1:][texts[1:] > 0] - 1] = False
    first[texts[:-1][texts[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))), np.searchsorted(starts, texts)


def _picked(ids: np.ndarray, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ids with the given numbers end to end, and where each begins, then the end; run i is ``ids[at[i] : at[i + 1]]``."""
    if not len(which):
        return ids[:0], np.zeros(1, np.int64)
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at * ids.itemsize), pa.py_buffer(ids)])
    _, ends, found = runs.take(pa.array(which)).buffers()
    ends = np.frombuffer(ends, np.int64, len(which) + 1) // ids.itemsize
    return np.frombuffer(found or b"", ids.dtype, ends[-1]), ends


class Encoder:
    """Encodes texts part by part and remembers the ids of each part.

    Only byte-level tokenizers that split at spaces by themselves encode parts
    as they would the whole; with any other, a text is one part.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer, rules = Tokenizer.from_str(tokenizer), {k: v for k, v in json.loads(tokenizer).items() if k != "model"}
        splits = rules.get("pre_tokenizer") or {}
        plain = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space") and not rules.get("normalizer")
        self.in_parts = plain and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules.get("added_tokens", []))
        names = self.tokenizer.get_vocab(with_added_tokens=True) if self.in_parts else {}
        self.spaced = np.zeros(max(names.values(), default=0) + 1, bool)
        self.spaced[[i for name, i in names.items() if name.startswith("\u0120")]] = True  # how byte-level vocabularies write a space
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.size, self.ids, self.at, self.met = 0, np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the parts met most often, at most half of what may be remembered."""
        parts, ids, at, met = list(self.known), self.ids, self.at, self.met
        self.forget()
        often = np.flatnonzero(met > max(1, np.sort(met)[-min(len(met), REMEMBERED // 2)]))
        kept = [parts[i] for i in often.tolist()]
        if sum(map(len, kept)) <= REMEMBERED_CHARS // 2:
            self._add(kept, *_picked(ids, at, often))
            self.met = met[often] // 2

    def _add(self, parts: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.ids, self.at = np.concatenate([self.ids, ids]), np.append(self.at, self.at[-1] + ends[1:])
        self.met = np.append(self.met, np.zeros(len(parts), np.int64))
        self.size += sum(map(len, parts))

    def _encoded(self, parts: list[str], words: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts end to end, and how many each has.

        Parts that are single words are encoded as one text, which is faster:
        the ids that begin with a space tell where each part begins.
        """
        if words:
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(parts)], add_special_tokens=False)[0].ids, np.uint32)
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) == len(parts):
                return ids, np.diff(np.append(starts, len(ids)))
        found = [x.ids for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    def _learn(self, parts: list[str]) -> None:
        words, others = [], []
        for part in parts:
            (words if self.in_parts and _one_word(part) else others).append(part)
        for own in (words, others):
            found = [self._encoded(own[i : i + PARTS_AT_ONCE], own is words) for i in range(0, len(own), PARTS_AT_ONCE)]
            if found:
                ids, counts = map(np.concatenate, zip(*found))
                self._add(own, ids, np.append(0, np.cumsum(counts)))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the place where each text's ids begin, then the end."""
        if len(self.known) > REMEMBERED or self.size > REMEMBERED_CHARS:
            self._forget_rare()
        parts, bounds = _parts(column) if self.in_parts else (column.fill_null(""), np.arange(len(column) + 1))
        parts = parts.dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([name for name in names if name not in self.known])
        number = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        self.met[number] += 1
        ids, ends = _picked(self.ids, self.at, number[parts.indices.to_numpy()])
        return ids, ends[bounds]


@lru_cache(1)
def _encoder(tokenizer: str) -> Encoder:
    """A worker's encoder, which the next task finds with all that it remembers."""
    return Encoder(tokenizer)


def id_bytes(tokenizer: str) -> int:
    """Bytes that each id takes in the files."""
    return 2 if Tokenizer.from_str(tokenizer).get_vocab_size(with_added_tokens=True) <= 1 << 16 else 4


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, path


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of all texts, each followed by ``end_id``; ``(key, turn, file, at, n, start)`` per document.

    ``folder`` is a path or URI that all executors reach. ``turn`` numbers
    documents of equal key from 0, ``at`` is the document's place in its file
    and ``start`` its place among all ids. Null and empty texts have the end id
    alone; documents without a key come first. A repeated task writes a new
    file, and only files named in the result count.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared, size = docs.sparkSession.sparkContext.broadcast(tokenizer), id_bytes(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, at, last, turn = _encoder(shared.value), 0, (), 0
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.ids"
        system, path = _open(folder)
        with system.open_output_stream(posixpath.join(path, name)) as out:
            for rows in slices(batches, 1, ENCODED_BYTES):
                turns, (ids, starts) = [], encoder.encode(rows.column(1))
                for k in rows.column(0).to_pylist():
                    turn = turn + 1 if (k,) == last else 0
                    last = (k,)
                    turns.append(turn)
                out.write(np.insert(ids, starts[1:], end_id).astype(f"<u{size}").tobytes())
                counts = np.diff(starts) + 1
                places = at + np.cumsum(counts) - counts
                at += int(counts.sum())
                columns = [rows.column(0), *(pa.array(x, pa.int64()) for x in (turns, places, counts)), pa.array([part] * len(rows)), pa.array([name] * len(rows))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "turn", "at", "n", "part", "file"])

    kind = docs.schema[key].dataType.simpleString()
    ordered = docs.select(key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key, F.xxhash64(text))
    places = ordered.mapInArrow(run, f"key {kind}, turn bigint, at bigint, n bigint, part bigint, file string").checkpoint()
    files = places.groupBy("part").agg(F.sum("n").alias("ids"))  # a row for each file, so at most one per partition
    files = files.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    return places.join(F.broadcast(files), "part").select(F.col("key").alias(key), "turn", "file", "at", "n", (F.col("before") + F.col("at")).alias("start"))


def _levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit tables of a minimal perfect hash: a key's place is the first level where it is alone in its slot."""
    levels, left = [], keys
    while len(left):
        slots = _slots(left, len(levels), 2 * len(left))
        alone = np.bincount(slots, minlength=2 * len(left)) == 1
        levels.append(alone)
        left = left[~alone[slots]]
    return levels


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)


class HashIndex:
    """Finds the place of each of a set of distinct 64-bit keys in a table without gaps."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.rank, before = levels, [], 0
        for level in levels:
            self.rank.append(before + np.cumsum(level) - level)
            before += int(level.sum())

    def places(self, keys: np.ndarray) -> np.ndarray:
        """A place for every key; for keys outside the set any place, or -1."""
        out = np.full(len(keys), -1)
        for i, (level, rank) in enumerate(zip(self.levels, self.rank)):
            slots = _slots(keys, i, len(level))
            out = np.where((out < 0) & level[slots], rank[slots], out)
        return out


def _hashed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    rows = rows.withColumn("_hash", F.xxhash64(key, F.col("turn").cast("long")))
    return rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(11), "_hash"), F.lit(buckets)).cast("int"))


def build_index(places: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Index the result of ``write``; ``(bucket, buckets, index)`` names the file of each bucket."""
    ensure_checkpoint_dir(places.sparkSession)
    buckets = max(1, -(-places.count() // BUCKET))

    def run(table: pa.Table) -> pa.Table:
        keys = table["_hash"].to_numpy().view(np.uint64)
        levels = _levels(keys)
        order = np.empty(len(keys), np.int64)
        order[HashIndex(levels).places(keys)] = np.arange(len(keys))
        files = table["file"].combine_chunks().dictionary_encode()
        head = json.dumps({"files": files.dictionary.to_pylist(), "levels": [len(x) for x in levels], "keys": len(keys)}).encode()
        prints = (mixed(keys) >> np.uint64(32)).astype("<u4")
        columns = [files.indices.to_numpy().astype("<u4"), *(table[c].to_numpy().astype("<i8") for c in ("at", "n", "start"))]
        name = f"{uuid.uuid4().hex}.index"
        system, path = _open(folder)
        with system.open_output_stream(posixpath.join(path, name)) as out:
            out.write(len(head).to_bytes(8, "little") + head)
            for level in levels:
                out.write(np.packbits(level).tobytes())
            for column in (prints, *columns):
                out.write(column[order].tobytes())
        return pa.table({"bucket": table["_bucket"][:1], "buckets": pa.array([buckets], pa.int32()), "index": [name]})

    rows = _hashed(places, key, buckets).select("_bucket", "_hash", "file", "at", "n", "start")
    return rows.groupBy("_bucket").applyInArrow(run, "bucket int, buckets int, index string").checkpoint()


@lru_cache(4)
def _load(folder: str, name: str) -> tuple[list[str], HashIndex, list[np.ndarray]]:
    system, path = fs.FileSystem.from_uri(folder)
    with system.open_input_file(posixpath.join(path, name)) as file:
        data = file.read()
    size = 8 + int.from_bytes(data[:8], "little")
    head, at, levels, columns = json.loads(data[8:size]), size, [], []
    for n in head["levels"]:
        levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-n // 8), at), count=n).astype(bool))
        at += -(-n // 8)
    for kind in ("<u4", "<u4", "<i8", "<i8", "<i8"):
        columns.append(np.frombuffer(data, kind, head["keys"], at))
        at += columns[-1].nbytes
    return head["files"], HashIndex(levels), columns


def look_up(keys: DataFrame, index: DataFrame, folder: str, size: int, key: str = "doc_id", checksums: bool = False) -> DataFrame:
    """``(key, turn, start, ids)`` for each row of ``keys`` (key, turn) that the index holds.

    ``size`` is that of ``id_bytes``. ``ids`` are read from the files as they
    are, little-endian bytes with the end id last. With ``checksums`` their
    number ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as four-byte
    integers, take their place, so no ids leave the task.
    """
    first = index.select("buckets").first()
    buckets = first[0] if first else 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        opened: dict[str, pa.NativeFile] = {}
        for batch in batches:
            names = batch.column("index").to_pylist()
            hashes = batch.column("_hash").to_numpy().view(np.uint64)
            cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                files, table, (prints, file, at, n, start) = _load(folder, names[a])
                place = table.places(hashes[a:b])
                known = np.flatnonzero((place >= 0) & (prints[place] == (mixed(hashes[a:b]) >> np.uint64(32))))
                known = known[np.lexsort((at[place[known]], file[place[known]]))]
                for part in np.array_split(known, -(-len(known) // 1000) or 1):
                    ids = []
                    for p in place[part].tolist():
                        name = files[file[p]]
                        if name not in opened:
                            if len(opened) > 50:
                                opened.clear()
                            opened[name] = system.open_input_file(posixpath.join(path, name))
                        ids.append(opened[name].read_at(int(n[p]) * size, int(at[p]) * size))
                    if checksums:
                        wide = [np.frombuffer(x, f"<u{size}").astype("<u4") for x in ids]
                        found = [pa.array([f(x) for x in wide], pa.int64()) for f in (len, zlib.crc32)]
                    else:
                        found = [pa.array(ids, pa.binary())]
                    rows = batch.take(pa.array(part + a))
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(start[place[part]], pa.int64()), *found], names_out)

    names_out = ["key", "turn", "start", *(["n_tokens", "ids_crc32"] if checksums else ["ids"])]
    kind = keys.schema[key].dataType.simpleString()
    asked = _hashed(keys.select(key, F.col("turn").cast("long")), key, buckets).repartition(buckets, "_bucket")  # a bucket's file is read by one task
    asked = asked.join(index.withColumnRenamed("bucket", "_bucket"), "_bucket")
    asked = asked.sortWithinPartitions("_bucket").select(key, "turn", "_hash", "index")
    out = "n_tokens bigint, ids_crc32 bigint" if checksums else "ids binary"
    return asked.mapInArrow(run, f"key {kind}, turn bigint, start bigint, {out}").withColumnRenamed("key", key)
