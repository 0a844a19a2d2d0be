"""Web archives of pages (WARC files) with a two-level index of captures.

Captures are listed by URL with the host reversed, so that a site's pages lie
together. The sorted list is cut into compressed blocks; a directory holds only
each block's first URL and place. A search finds the block by bisection of the
directory, reads that range of the list, and then the record's range of the
archive.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import json
import posixpath
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart.operators.common import skewed_join
from admart.sources.tables import ensure_checkpoint_dir

#: Lines of the capture list in one compressed block.
BLOCK_LINES = 1000
#: Files kept open for reading by one task.
OPEN_FILES = 50
LEVEL = 4
SAFE = "%/:=&?~#+!$,;'@()*[]"


def url_key(url: str | None) -> str:
    """``http://www.a.com/x`` as ``com,a,www)/x``: scheme dropped, host lower-cased and reversed; empty for null."""
    rest = (url or "").split("://", 1)[-1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    return urllib.parse.quote(",".join(reversed(rest[:end].lower().split("."))) + ")" + rest[end:], safe=SAFE)


def _record(page, url, payload: bytes | None, digest: str, size: int, refers_to, date: str) -> bytes:
    """One compressed record. A revisit has the response's headers without its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}", f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Target-URI: {urllib.parse.quote(url or 'about:blank', safe=SAFE)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", LEVEL, mtime=0)


def _parsed(record: bytes) -> dict[str, str | bytes]:
    """A record's headers, those of its HTTP response as ``http-...``, and its payload."""
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    out: dict = {k: v for k, v in (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])}
    return out | {f"http-{k}": v for k, v in (line.split(": ", 1) for line in http.decode().split("\r\n")[1:])} | {"payload": payload}


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive one record per row; ``(url_key, file, at, length)`` for each.

    Of rows with equal payloads, those with the largest key hold it and the
    others are revisits that refer to it. A null payload is an empty one, a
    null key is smaller than any other. ``folder`` is a path or URI that all
    executors reach. A repeated task writes a new file; only those named in the
    result count.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    kept = rows.groupBy("digest").agg(F.max("page").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept")
    rows = skewed_join(rows, kept, "digest", "left").withColumn("refers_to", F.expr("if(kept IS NULL OR page <=> kept, NULL, kept)"))
    rows = rows.select("page", "url", "digest", F.octet_length("html").alias("size"), F.expr("if(refers_to IS NULL, html, NULL)").alias("html"), "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(posixpath.join(path, name), compression=None) as out:
            for batch in batches:
                keys, places, lengths = [], [], []
                for page, own_url, digest, size, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = payload.encode() if payload is not None else None
                    record = _record(page, own_url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), size, refers_to, date)
                    out.write(record)
                    keys.append(url_key(own_url))
                    places.append(at)
                    lengths.append(len(record))
                    at += len(record)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array([name] * len(keys), pa.string()), pa.array(places, pa.int64()), pa.array(lengths, pa.int64())], ["url_key", "file", "at", "length"])

    return rows.mapInArrow(run, "url_key string, file string, at bigint, length bigint").checkpoint()


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted capture list; ``(list, first, last)`` names each of its files with its first and last URL key.

    Beside each file lies its directory: the first URL key, place and length of each block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name, at, lines, blocks, last = f"{uuid.uuid4().hex}.captures.gz", 0, [], [], None
        with system.open_output_stream(posixpath.join(path, name), compression=None) as out:

            def flush() -> None:
                nonlocal at
                block = gzip.compress("\n".join(lines).encode(), LEVEL, mtime=0)
                out.write(block)
                blocks.append({"first": lines[0].split("\t")[0], "at": at, "length": len(block)})
                at += len(block)
                lines.clear()

            for batch in batches:
                for capture in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append("\t".join(map(str, capture)))
                    last = capture[0]
                    if len(lines) == BLOCK_LINES:
                        flush()
            if lines:
                flush()
        if blocks:
            with system.open_output_stream(posixpath.join(path, f"{name}.directory"), compression=None) as out:
                out.write(json.dumps(blocks).encode())
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([blocks[0]["first"]]), pa.array([last])], ["list", "first", "last"])

    ordered = captures.repartitionByRange("url_key").sortWithinPartitions("url_key", "file", "at")
    return ordered.mapInArrow(run, "list string, first string, last string").checkpoint()


def captures_of(directory: list[dict], read, key: str) -> Iterator[tuple[str, int, int]]:
    """File, place and length of every capture of a URL key; ``read`` gives the lines of a block."""
    block = max(0, bisect.bisect_left(directory, key, key=lambda b: b["first"]) - 1)
    while block < len(directory) and directory[block]["first"] <= key:
        lines = read(directory[block]["at"], directory[block]["length"])
        at = bisect.bisect_left(lines, key, key=lambda line: line[0])
        while at < len(lines) and lines[at][0] == key:
            yield lines[at][1], int(lines[at][2]), int(lines[at][3])
            at += 1
        block += 1


def look_up(urls: DataFrame, index: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """The archived records of all given URLs, each once.

    Gives record_id, refers_to (null for responses), record_type, target_uri,
    payload_digest, payload_bytes (of the full payload, for revisits too) and
    payload (null for revisits).
    """
    # One row for each file of the list, so at most one per partition that wrote it.
    lists = sorted((r["first"], r["last"], r["list"]) for r in index.select("first", "last", "list").collect())
    shared = urls.sparkSession.sparkContext.broadcast(lists)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [x[0] for x in shared.value]
        for batch in batches:
            keys = [url_key(u) for u in batch.column(0).to_pylist()]
            found = [bisect.bisect_right(firsts, k) - 1 for k in keys]
            held = [(k, shared.value[i][2]) for k, i in zip(keys, found) if i >= 0 and k <= shared.value[i][1]]
            yield pa.RecordBatch.from_arrays([pa.array([h[j] for h in held], pa.string()) for j in (0, 1)], ["url_key", "list"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        opened: dict[str, pa.NativeFile] = {}
        blocks: dict[tuple, list] = {}

        def span(name: str, at: int, length: int) -> bytes:
            if name not in opened:
                if len(opened) >= OPEN_FILES:
                    opened.clear()
                opened[name] = system.open_input_file(posixpath.join(path, name))
            return opened[name].read_at(length, at)

        def lines(name: str, at: int, length: int) -> list:
            if (name, at) not in blocks:
                if len(blocks) > 4:
                    blocks.clear()
                blocks[name, at] = [x.split("\t") for x in gzip.decompress(span(name, at, length)).decode().split("\n")]
            return blocks[name, at]

        names = ["record_id", "refers_to", "record_type", "target_uri", "payload_digest", "payload_bytes", "payload"]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        last, directory = None, []
        for batch in batches:
            rows = []
            for key, name in zip(*(c.to_pylist() for c in batch.columns)):
                if name != last:
                    with system.open_input_file(posixpath.join(path, f"{name}.directory")) as file:
                        last, directory = name, json.loads(file.read())
                for capture in captures_of(directory, lambda at, n: lines(last, at, n), key):
                    r = _parsed(span(*capture))
                    revisit = r["WARC-Type"] == "revisit"
                    rows.append((
                        r["WARC-Record-ID"], r.get("WARC-Refers-To"), r["WARC-Type"], r["WARC-Target-URI"], r["WARC-Payload-Digest"].removeprefix("sha1:"),
                        int(r["http-Content-Length"]), None if revisit else r["payload"],
                    ))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    asked = urls.select(url).mapInArrow(place, "url_key string, list string").distinct().sortWithinPartitions("list", "url_key")
    return asked.mapInArrow(read, "record_id string, refers_to string, record_type string, target_uri string, payload_digest string, payload_bytes bigint, payload binary")
