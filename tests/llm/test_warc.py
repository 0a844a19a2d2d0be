"""Archives: exact round trips of small pages, found through the index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from admart.llm import warc


def test_round_trip_through_the_index(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 3)
    html = ["<p>one</p>", None, "", "ü\r\n\r\nx", "same", "same", "same", "WARC/1.1\r\n\r\n"] * 3
    urls = [f"http://www.Example{i % 5}.com/a?b={i}" for i in range(20)] + [None, "", "http://x.com/a\r\nb c", "http://www.example1.com/a?b=1"]
    pages = spark.createDataFrame(list(zip(range(24), urls, html)), "page_id long, url string, html string").selectExpr("*", "1 AS digest").repartition(5)
    index = warc.build_index(warc.write(pages, scratch_dir), scratch_dir)
    rows = {int(r["record_id"][10:-1]): r for r in warc.look_up(pages, index, scratch_dir).collect()}
    assert len(rows) == 24 == warc.look_up(pages, index, scratch_dir).count()
    for i, text in enumerate(html):
        payload = (text or "").encode()
        last = max(j for j, t in enumerate(html) if (t or "") == (text or ""))
        r = rows[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if i == last else ("revisit", f"<urn:page:{last}>"))
        assert r["payload"] == (payload if i == last else None)
    one = spark.createDataFrame([("http://www.example2.com/a?b=2",), ("http://nowhere.org/",)], "url string")
    assert [r["record_id"] for r in warc.look_up(one, index, scratch_dir).collect()] == ["<urn:page:2>"]
    # Every archive is also one plain gzip stream of records.
    archives = [f for f in os.listdir(scratch_dir) if f.endswith(".warc.gz")]
    records = b"".join(gzip.open(os.path.join(scratch_dir, f)).read() for f in archives)
    assert records.count(b"WARC-Record-ID") == 24
    nothing = warc.write(pages.where("false"), scratch_dir)
    assert warc.look_up(pages, warc.build_index(nothing, scratch_dir), scratch_dir).count() == 0
