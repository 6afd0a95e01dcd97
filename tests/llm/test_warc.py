"""The web archive: exact round trips, one copy of each payload, and valid WARC files."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from collocate.llm import warc

PAGES = [
    (5, "http://a.example/", "<p>same</p>"), (3, "http://b.example/", "<p>same</p>"), (9, None, "<p>same</p>"),
    (1, "http://c.example/x\r\nWARC-Type: warcinfo", "ünï 漢字 😀\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"),
    (2, "", None), (7, "http://d.example/", ""), (8, "http://e.example/", "z" * 300_000),
    (4, "http://f.example/", "twice"), (4, "http://f.example/", "twice"), (None, "http://g.example/", "<p>same</p>"), (None, None, "alone"),
]


def archived(spark, out_dir, pages, hot=None):
    rows = spark.createDataFrame(pages, "record_id long, uri string, payload string").selectExpr(
        "*", "timestamp'2026-03-01 12:00:00' AS captured_at", "'mine' AS digest", "'mine' AS header", "1 AS rows")
    warc.write_archive(rows.repartition(3), out_dir)
    return warc.read_archive(spark, out_dir)


def test_records_come_back_whole(spark, out_dir):
    assert_whole(spark, out_dir)


def test_payloads_of_many_records_come_back_whole(spark, out_dir, monkeypatch):
    monkeypatch.setattr(warc, "HOT_RECORDS", 1)
    assert_whole(spark, out_dir)


def assert_whole(spark, out_dir):
    rows = archived(spark, out_dir, PAGES).select(
        "record_id", "payload", warc.header_field("WARC-Type").alias("kind"), warc.refers_to().alias("of"), warc.header_field("WARC-Payload-Digest").alias("sha1")).collect()
    payloads = [(i, (p or "").encode()) for i, _, p in PAGES]
    assert Counter((r.record_id, bytes(r.payload)) for r in rows) == Counter(payloads)
    for r in rows:
        first = min((i for i, p in payloads if p == r.payload and i is not None), default=None)
        assert (r.kind, r.of) == (("response", None) if r.record_id == first else ("revisit", str(first)))
        assert r.sha1 == "sha1:" + base64.b32encode(hashlib.sha1(r.payload).digest()).decode()
    stored = spark.read.parquet(f"{out_dir}/payloads")
    assert stored.count() == stored.select("digest").distinct().count() == len({p for _, p in payloads})


def test_no_pages(spark, out_dir):
    assert archived(spark, out_dir, []).count() == 0


def test_damaged_payloads_are_noticed(spark, out_dir):
    archived(spark, f"{out_dir}/a", [(1, "", "one")])
    archived(spark, f"{out_dir}/b", [(1, "", "two")])
    good, other = (spark.read.parquet(f"{out_dir}/{f}/payloads") for f in "ab")
    good.select("digest").crossJoin(other.select("payload", "rows")).write.parquet(f"{out_dir}/c/payloads")
    spark.read.parquet(f"{out_dir}/a/records").write.parquet(f"{out_dir}/c/records")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{out_dir}/c").collect()


def parse_warc(data):
    """Records of a WARC file as header fields and block, by their stated length only."""
    records, at = [], 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        size = int(fields["Content-Length"])
        records.append((fields, data[end + 4:end + 4 + size]))
        at = end + 8 + size
        assert data[at - 4:at] == b"\r\n\r\n"
    return records


def test_warc_files_are_valid(spark, out_dir):
    warc.write_warc_files(archived(spark, f"{out_dir}/archive", PAGES), f"{out_dir}/files")
    records = [r for f in Path(out_dir, "files").glob("*.gz") for r in parse_warc(gzip.decompress(f.read_bytes()))]
    assert len(records) == len(PAGES)
    assert {f["WARC-Date"] for f, _ in records} == {"2026-03-01T12:00:00Z"}
    responses = Counter(block.split(b"\r\n\r\n", 1)[1] for f, block in records if f["WARC-Type"] == "response")
    assert set(responses) == {(p or "").encode() for _, _, p in PAGES}
    assert all(block.endswith(b"\r\n\r\n") for f, block in records if f["WARC-Type"] == "revisit")
