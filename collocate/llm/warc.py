"""A web archive that stores each payload once.

The archive is a folder with two tables. ``payloads`` holds the bytes of every distinct payload
under their SHA-256 digest; ``records`` holds the exact header of every WARC record and the digest
of its payload. Joined, they give the original records back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.llm.texts import row_slices
from collocate.operators.joins import join_group_totals

# Records of one payload that one task joins; more are split over several tasks.
HOT_RECORDS = 100_000
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: str) -> Column:
    """The SHA-1 digest as upper-case base32, the form that WARC headers use."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _map_payloads(rows: DataFrame, make: Callable[[], Callable[[bytes], bytes]]) -> DataFrame:
    """The same columns with other bytes in ``payload``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = make()
        for batch in row_slices(batches):
            at = batch.schema.get_field_index("payload")
            yield batch.set_column(at, "payload", pa.array(map(change, batch.column(at).to_pylist()), pa.binary()))

    return rows.mapInArrow(run, rows.schema)


def record_headers(records: DataFrame) -> DataFrame:
    """``record_id, digest, header`` from ``record_id, uri, captured_at, digest, sha1, size``.

    Of records with equal payloads the one with the smallest id is a response, the others revisit
    it. Records without an id count as larger than all others.
    """
    same = records.groupBy("digest").agg(F.min("record_id").alias("first_id"), F.count("*").alias("rows"))
    rows = join_group_totals(records, same, ["digest"], hot_rows=HOT_RECORDS)
    first = F.col("record_id").eqNullSafe(F.col("first_id"))
    urn = lambda record_id: F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("none")), F.lit(">"))
    # Line ends in an address would start a header line of their own.
    uri = F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    length = F.lit(len(_HTTP_HEADER)) + F.when(first, F.col("size")).otherwise(0)
    fields = {
        "WARC-Type": F.when(first, "response").otherwise("revisit"),
        "WARC-Record-ID": urn(F.col("record_id")),
        "WARC-Date": F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Refers-To": F.when(~first, urn(F.col("first_id"))),
        "WARC-Profile": F.when(~first, _SAME_PAYLOAD),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": length.cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null without a value, and skipped
    return rows.select("record_id", "digest", F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n" + _HTTP_HEADER)).alias("header"))


def write_archive(pages: DataFrame, folder: str) -> None:
    """Archives ``record_id, uri, captured_at, payload`` in a new folder.

    ``payload`` is text or bytes; null is an empty payload. Rows that repeat an id and a payload
    are records of their own with equal headers. Other columns are left out.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    pages = pages.select("record_id", "uri", "captured_at", payload.alias("payload")).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    facts = pages.select("record_id", "uri", "captured_at", "digest", base32_sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    record_headers(facts).write.parquet(f"{folder}/records")
    packed = _map_payloads(pages.select("digest", "payload"), lambda: zstandard.ZstdCompressor(level=3).compress)
    # Copies are dropped within each task before payloads move.
    packed.groupBy("digest").agg(F.first("payload").alias("payload"), F.count("*").alias("rows")).write.option("compression", "none").parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id``, ``header`` and the full ``payload`` of every archived record, revisits included.

    Raises if the bytes of a payload do not have the digest under which they are stored.
    """
    records, payloads = spark.read.parquet(f"{folder}/records"), spark.read.parquet(f"{folder}/payloads")
    joined = join_group_totals(records, payloads, ["digest"], hot_rows=HOT_RECORDS).select("record_id", "header", "digest", "payload")
    full = _map_payloads(joined, lambda: zstandard.ZstdDecompressor().decompress)
    damaged = F.unhex(F.sha2("payload", 256)) != F.col("digest")
    return full.select("record_id", "header", F.when(damaged, F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")).otherwise(F.col("payload")).alias("payload"))


def header_field(name: str) -> Column:
    """The value of a named field of ``header``; null if the record has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def refers_to() -> Column:
    """The id of the record that a revisit record refers to."""
    return F.regexp_extract(header_field("WARC-Refers-To"), "<urn:record:(.*)>", 1)


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Writes ``header``, ``payload`` as gzipped WARC files, one for each task.

    Revisit records carry no payload, as the format has it.
    """
    block = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    # Every record ends with two line ends, which the text writer adds; it passes all bytes on as they are.
    whole = F.concat(F.col("header").cast("binary"), block).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
