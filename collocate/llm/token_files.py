"""Training sequences in Arrow files: equal-length token lists and masks, for random access.

Documents are encoded, each closed by an end id, and strung together in order of ``doc_id``.
The stream of each file is cut into sequences of one length; the mask marks where its last one
ends. Both columns are fixed-size lists, so a reader maps the file into memory and takes any
sequence, or any document through the index, without decoding or copying.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collocate.llm.texts import WordEncoder, row_slices, tokenizer
from collocate.sources.paths import qualified

SEQUENCE = 2_048
END_ID = 0
_BATCH = 512  # sequences in one record batch
_JOINED = 100  # words encoded as one string

INDEX = "part int, file string, doc_id long, at long, n_tokens long"


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """An encoder whose ids have the smallest unsigned type that holds them."""
    known = tokenizer(tokenizer_file)
    kind = "H" if known.get_vocab_size() <= 1 << 16 else "I"
    after_space = np.array([(known.id_to_token(i) or "").startswith("Ġ") for i in range(known.get_vocab_size())])

    def encode_each(texts: list[str]) -> list[bytes]:
        return [array(kind, e.ids).tobytes() for e in known.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_later(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many words are encoded as one string and cut where a token begins with a space."""
        found = [(np.zeros(0, kind), np.zeros(0, np.int64))]
        for some in (words[i:i + _JOINED] for i in range(0, len(words), _JOINED)):
            joined = " " + " ".join(some)
            (encoded,) = known.encode_batch_fast([joined], add_special_tokens=False)
            ids = np.array(encoded.ids, dtype=kind)
            cuts = np.flatnonzero(after_space[ids])
            if joined.count(" ") == len(some) == len(cuts):
                found.append((ids, np.diff(cuts, append=len(ids))))
            else:  # a word holds spaces, or the tokenizer has its own rule for one
                found.append(encoder.encode_each([f" {word}" for word in some]))
        ids, sizes = zip(*found)
        return np.concatenate(ids), np.concatenate(sizes)

    encoder = WordEncoder(encode_each, kind, encode_later, limit=8_000_000)
    return encoder


def arrow_uri(path: str) -> str:
    """A path with a scheme, as Spark names it, in the form that Arrow's file systems take."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return "file:///" + rest.lstrip("/")
    return f"s3:{rest}" if scheme in ("s3a", "s3n") else path


class _SequenceWriter:
    """Writes a stream of ids as batches of fixed-size lists."""

    def __init__(self, path: str, length: int, dtype: np.dtype) -> None:
        files, self.path = fs.FileSystem.from_uri(path)
        files.create_dir(self.path.rpartition("/")[0])
        self.length, self.dtype, self.held, self.size = length, dtype, [], 0
        kinds = pa.from_numpy_dtype(dtype), pa.bool_()
        self.schema = pa.schema([(n, pa.list_(k, length)) for n, k in zip(("ids", "mask"), kinds)])
        self.sink = files.open_output_stream(self.path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= _BATCH * self.length:
            self._write(self.size // self.length * self.length)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.held)
        rest, ids = ids[count:], ids[:count]
        padding = -len(ids) % self.length
        mask = np.arange(len(ids) + padding) < len(ids)
        values = np.concatenate([ids, np.zeros(padding, dtype=self.dtype)])
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(v), self.length) for v in (values, mask)]
        for batch in pa.Table.from_arrays(columns, schema=self.schema).to_batches(max_chunksize=_BATCH):
            self.file.write_batch(batch)
        self.held, self.size = [rest.copy()], len(rest)

    def close(self) -> None:
        if self.size:
            self._write(self.size)
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids of one file, by position in its stream."""

    def __init__(self, path: str) -> None:
        files, inner = fs.FileSystem.from_uri(path)
        local = isinstance(files, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(inner) if local else files.open_input_file(inner))
        self.length = self.file.schema.field("ids").type.list_size
        self.starts = [0]
        self.batch, self.ids = -1, np.zeros(0)

    def _ids_of(self, batch: int) -> np.ndarray:
        if batch != self.batch:
            self.batch, self.ids = batch, self.file.get_batch(batch).column("ids").flatten().to_numpy()
        return self.ids

    def read(self, at: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``at`` on, in pieces, each a view of the file."""
        while count:
            while self.starts[-1] <= at:
                self.starts.append(self.starts[-1] + len(self._ids_of(len(self.starts) - 1)))
            batch = int(np.searchsorted(self.starts, at, side="right")) - 1
            begin = at - self.starts[batch]
            piece = self._ids_of(batch)[begin:begin + count]
            yield piece
            at, count = at + len(piece), count - len(piece)


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str, length: int = SEQUENCE,
                    end_id: int = END_ID) -> DataFrame:
    """Encode every whole text into Arrow files below ``folder``; returns the documents' index.

    The index (``part``, ``file``, ``doc_id``, ``at``, ``n_tokens``) is written as Parquet to
    ``folder/index`` and names the file and position of each document; parts follow each other
    in order of ``doc_id``, null first, and repeated ids are ordered by a hash of their text.
    Null and empty texts have only the end id. An empty table gives an empty index.

    ``folder`` is a new path on storage that all executors reach; without a scheme it lies on
    Spark's default file system. A task that runs again writes
    a new file; the index names only files of tasks that succeeded.
    """
    spark = docs.sparkSession
    files = arrow_uri(qualified(spark, folder))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
        path = f"{files}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        writer, at = None, 0
        for batch in row_slices(batches):
            ids, n = encoder.encode(batch.column("text").to_pylist()), batch.num_rows
            ends = ids.offsets.to_numpy().astype(np.int64)
            writer = writer or _SequenceWriter(path, length, encoder.dtype)
            writer.add(np.insert(ids.values.to_numpy(), ends[1:], end_id))
            starts = at + ends + np.arange(n + 1)  # each document before has an end id
            at = int(starts[-1])
            yield pa.RecordBatch.from_arrays([pa.array([part] * n, pa.int32()), pa.array([path] * n, pa.string()), batch.column("doc_id"),
                                              pa.array(starts[:-1]), pa.array(np.diff(starts))], names=["part", "file", "doc_id", "at", "n_tokens"])
        if writer:
            writer.close()

    order = ["doc_id", F.xxhash64("text")]
    index = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order)
             .sortWithinPartitions(*order).mapInArrow(run, INDEX))
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, from the files.

    ``start`` is how many ids come before the document in all files. The checksum covers its
    ids with the end id, as little-endian unsigned 32-bit integers.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            sums = []
            for file, at, count in zip(*(batch.column(c).to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(file)
                crc = 0
                for piece in reader.read(at, count):
                    crc = zlib.crc32(piece.astype("<u4").tobytes(), crc)
                sums.append(crc)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("part", "doc_id", "at", "n_tokens")), pa.array(sums, pa.int64())],
                                             names=["part", "doc_id", "at", "n_tokens", "ids_crc32"])

    found = index.mapInArrow(run, "part int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(parts, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
