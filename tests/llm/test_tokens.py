"""Token counts, byte-level BPE and sequence files against the tokenizer libraries themselves."""

import base64
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from collocate.llm import byte_bpe, token_counts, token_files
from tests.llm.rows import TEXTS, documents, odd_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def file(name):
    return os.path.join(FOLDER, name)


def random_texts(count, length):
    """Invented text from a small alphabet of awkward pieces."""
    pick = random.Random(7)
    parts = [" ", "  ", "\n", " \n ", "'s", "'", "word", "Ünï", "漢字", "12", "!", "́", " ", "\t", "<|endoftext|>", "ab", "a" * 30]
    return ["".join(pick.choices(parts, k=pick.randrange(length))) for _ in range(count)]


def test_counts_equal_the_library(spark):
    whole = Tokenizer.from_file(file("word_bpe_49k.json"))
    rows = token_counts.count_tokens(odd_documents(spark), file("word_bpe_49k.json"), chunk=200, overlap=20).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(whole.encode(text, add_special_tokens=False).ids))


@pytest.mark.parametrize("chunk, overlap", [(64, 4), (50, 1), (300, 64)])
def test_spliced_counts_equal_whole_texts(chunk, overlap):
    whole = Tokenizer.from_file(file("word_bpe_49k.json"))
    for text in random_texts(60, 400):
        assert token_counts.count_spliced(whole, text, chunk, overlap) == len(whole.encode(text, add_special_tokens=False).ids)


class CountingEncoder:
    """Encodes like the library and counts the characters that it is given."""

    def __init__(self, whole):
        self.whole, self.characters = whole, 0

    def encode(self, text, **options):
        self.characters += len(text)
        return self.whole.encode(text, **options)


@pytest.mark.parametrize("parts", [["word", "\n"], ["漢字", "仮名", "。", "、"], ["ab", "'s", "'", "!", "é", "İ", "7"],
                                   ["x", "<|endoftext|>", "|", ">", "<", "e", "\u0301", "\u0323"]])
def test_texts_without_spaces_are_spliced_in_linear_time(parts):
    """Invented texts of 40,000 pieces: every character is encoded about once."""
    whole = Tokenizer.from_file(file("word_bpe_49k.json"))
    text, encoder = "".join(random.Random(3).choices(parts, k=40_000)), CountingEncoder(whole)
    assert token_counts.count_spliced(encoder, text, 2_000, 200) == len(whole.encode(text, add_special_tokens=False).ids)
    assert encoder.characters < 1.3 * len(text)


def test_file_paths_as_arrow_takes_them():
    assert token_files.arrow_uri("file:/data/run") == token_files.arrow_uri("file:///data/run") == "file:///data/run"
    assert token_files.arrow_uri("s3a://bucket/run") == "s3://bucket/run"
    assert token_files.arrow_uri("hdfs://host:8020/run") == "hdfs://host:8020/run"


def test_ids_equal_those_of_the_rank_file(spark):
    path = file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = TEXTS + random_texts(200, 60)
    rows = byte_bpe.encode_documents(documents(spark, texts), path, decoded=True).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == known.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_sequence_files_hold_every_document_in_order(spark, out_dir):
    library = Tokenizer.from_file(file("byte_bpe_50k.json"))
    texts = TEXTS + random_texts(200, 60)
    token_files.write_sequences(documents(spark, texts).repartition(5), out_dir, file("byte_bpe_50k.json"), length=64)
    start, rows = 0, token_files.read_documents(spark, out_dir).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_sequences_have_one_length_and_a_mask(spark, out_dir):
    index = token_files.write_sequences(odd_documents(spark).coalesce(1), f"file://{out_dir}", file("byte_bpe_50k.json"), length=32)
    total = 0
    for (path,) in index.select("file").distinct().collect():
        table = pa.ipc.open_file(pa.memory_map(path.removeprefix("file://"))).read_all()
        assert table.schema.field("ids").type.list_size == table.schema.field("mask").type.list_size == 32
        total += sum(map(sum, table.column("mask").to_pylist()))
    assert total == index.agg({"n_tokens": "sum"}).first()[0]


def test_empty_tables(spark, out_dir):
    none = documents(spark, TEXTS).where("false")
    assert token_counts.count_tokens(none, file("word_bpe_49k.json")).count() == 0
    assert byte_bpe.encode_documents(none, file("byte_bpe_50k.tiktoken")).count() == 0
    token_files.write_sequences(none, f"file://{out_dir}", file("byte_bpe_50k.json"))
    assert token_files.read_documents(spark, f"file://{out_dir}").count() == 0
