"""Byte-level BPE encoding and decoding through a sentencepiece model built from merge ranks.

A rank file lists the byte strings of a vocabulary; the lower the rank, the earlier two parts
merge. Sentencepiece merges the pair whose result scores highest, so a model whose pieces are
those byte strings, scored by negative rank, gives the same ids. Each byte is written as one
letter (U+0100 and up), which keeps white space and controls out of the library's way.
"""

from __future__ import annotations

import base64
import struct
from array import array
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from collocate.llm.texts import WordEncoder, map_text_batches

# The parts that byte-level tokenizers encode apart: contractions, then words, numbers and
# punctuation with the space before them, then other white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LETTER_OF_BYTE = {b: 0x100 + b for b in range(256)}


def as_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(_LETTER_OF_BYTE)


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: a length-delimited value, a small integer or a float."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialise_model(vocabulary: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the positions in ``vocabulary``.

    The unknown piece, which the format demands and no text needs, comes last.
    """
    pieces = [_field(1, as_letters(p).encode()) + _field(2, -float(rank)) for rank, p in enumerate(vocabulary)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(vocabulary))  # BPE, size, unknown id
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, no white-space rules
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBPE:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: list[bytes], pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary = pa.array(vocabulary, pa.binary())
        model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(vocabulary))

        split = regex.compile(pattern).findall

        def encode(texts: list[str]) -> list[bytes]:
            parts = [[as_letters(p.encode()) for p in split(t)] for t in texts]
            ids = iter(model.encode(list(chain.from_iterable(parts)), num_threads=1))
            return [array("i", chain.from_iterable(islice(ids, len(p)))).tobytes() for p in parts]

        self.encode = WordEncoder(encode, "i").encode

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids."""
        tokens = self.vocabulary.take(ids.values)
        _, ends, data = tokens.buffers()
        starts = np.frombuffer(ends, np.int32, len(tokens) + 1)[ids.offsets.to_numpy()]
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts), data])


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBPE:
    """The encoder of a tiktoken rank file (base64 token and rank on each line)."""
    with open(path, "rb") as file:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, file))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks of {path} are not 0 to {len(ranked) - 1}")
    return ByteBPE([token for _, token in ranked])


def encode_documents(docs: DataFrame, ranks_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text; with ``decoded``, also their bytes.

    ``ranks_file`` must be readable on every executor. Null and empty texts have no ids.
    Strings that look like special tokens are ordinary text. Repeated rows stay.
    """
    def make():
        bpe = load_ranks(ranks_file)

        def run(texts: list[str | None]) -> list[pa.Array]:
            ids = bpe.encode(texts)
            return [ids, bpe.decode(ids)] if decoded else [ids]

        return run

    return map_text_batches(docs, make, "ids array<int>" + ", decoded binary" * decoded)
