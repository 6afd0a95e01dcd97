"""Hadoop SequenceFile corpora of ``(LongWritable, Text)`` records.

Spark has no DataFrame source for SequenceFiles. Reading goes through the RDD reader, which
splits files like any Hadoop input format; only the text values are kept and given a declared
schema. Writing encodes the records itself, since PySpark's converter would store keys below
2^31 as 32-bit numbers. A large corpus is best converted once (``plans.convert``) and read as
Parquet after.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collocate.sources.tables import LINES_SCHEMA

LONG = "org.apache.hadoop.io.LongWritable"
TEXT = "org.apache.hadoop.io.Text"

# Marks places between records at which a reader may start; 16 bytes, the same in all files.
_SYNC = b"collocate-corpus"
_ROWS = 1_000  # records between two such marks


def read_sequencefile(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """The text values of a SequenceFile corpus as ``line``, with a null ``rec_key``: keys are dropped."""
    rdd = spark.sparkContext.sequenceFile(path, LONG, TEXT, minSplits=min_partitions)
    return spark.createDataFrame(rdd.map(lambda kv: (None, kv[1])), LINES_SCHEMA, verifySchema=False)


def _text(value: bytes) -> bytes:
    """A string with its length before it: one byte up to 127, else a byte that says how many follow."""
    size = len(value)
    if size <= 127:
        return bytes([size]) + value
    digits = size.to_bytes((size.bit_length() + 7) // 8, "big")
    return bytes([0x90 - len(digits)]) + digits + value


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The file header, then blocks of records."""
    plain = b"\0\0" + pack(">i", 0)  # neither values nor blocks compressed, no metadata
    yield _block(b"SEQ\x06" + _text(LONG.encode()) + _text(TEXT.encode()) + plain + _SYNC)
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            records = []
            for key, line in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                value = _text(line or b"")
                records.append(pack(">iiq", 8 + len(value), 8, key or 0) + value)
            yield _block(b"".join(records))


def _block(data: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["block"])


def write_sequencefile(lines: DataFrame, path: str) -> None:
    """Write ``(rec_key, line)`` rows as SequenceFile records with 64-bit long keys and text values.

    Any key is stored as a ``LongWritable``, whatever its size; a null key as 0 and a null line as
    an empty one. Each task writes one file. The path must not exist.
    """
    rows = lines.select(F.col("rec_key").cast("bigint"), F.col("line").cast("binary"))
    blocks = rows.mapInArrow(_encode, "block binary").select(F.col("block").cast("string").alias("value"))
    # The text writer passes bytes on as they are and ends each block with a mark: the length -1 and the sync bytes.
    mark = (b"\xff\xff\xff\xff" + _SYNC).decode("latin-1")
    blocks.write.option("lineSep", mark).option("encoding", "ISO-8859-1").option("compression", "none").text(path)
