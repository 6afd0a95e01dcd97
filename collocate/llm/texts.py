"""Helpers shared by the text operators: word splitting, a memo of words, row-wise Arrow maps."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Digits, letters of any case and every byte of a non-ASCII character belong to words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

# Rows whose texts and results a task holds as Python objects at a time.
_ROWS = 1_000

# A single space between two visible characters. Byte-level tokenizers start a new word there,
# so what follows is encoded the same way on its own.
_WORD_START = re.compile(r" (?=\S)(?<=\S )")

def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, A-Z in lower case; none for null."""
    return text.encode().translate(_WORD_BYTES).split() if text else []


class WordMemo(dict):
    """Results of a function of one word, each computed when it is first looked up.

    Memory stays bounded: ``trim`` forgets everything once ``limit`` characters are held, with 8
    more for each word. The default holds about 1,400,000 words; a Python process keeps its memo
    from task to task.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int = 24_000_000) -> None:
        super().__init__()
        self.compute, self.limit, self.size = compute, limit, 0

    def __missing__(self, word: Any) -> Any:
        self[word] = result = self.compute(word)
        self.size += len(word) + 8
        return result

    def trim(self) -> None:
        if self.size > self.limit:
            self.clear()
            self.size = 0

    def of_all(self, words: Iterable[Any]) -> Iterator[Any]:
        self.trim()
        return map(self.__getitem__, words)


class WordNumbers(dict):
    """Numbers words from 0 in the order in which they are first looked up; ``new`` lists the latest."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Encodes texts with the encoder of a byte-level tokenizer, each distinct word once.

    ``encode_all`` returns the ids of each string as bytes of ``dtype``. Words keep the space
    before them; ``encode_later``, if given, returns the ids of many words, without it, as one
    array, and how many each has. The ids of known words lie in one array, from which a batch of texts is put
    together; once the words hold more than ``limit`` characters, with 8 more for each word, the
    next batch starts afresh. The default holds about a million words.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], dtype: str,
                 encode_later: Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None = None, limit: int = 16_000_000) -> None:
        self.encode_later = encode_later or (lambda words: self.encode_each([f" {word}" for word in words]))
        self.encode_all, self.dtype, self.limit = encode_all, np.dtype(dtype), limit
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.sizes, self.held = WordNumbers(), np.zeros(0, self.dtype), np.zeros(0, np.int64), 0

    def encode_each(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings in one array, and how many each has."""
        ids = self.encode_all(strings)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        return np.frombuffer(b"".join(ids), self.dtype), sizes

    def encode(self, texts: Sequence[str | None]) -> pa.ListArray:
        """The ids of each text; none for null."""
        if self.held > self.limit:
            self._forget()
        parts = [_WORD_START.split(text or "") for text in texts]
        n_words = np.fromiter(map(len, parts), np.int64, len(parts))
        later = chain.from_iterable(islice(p, 1, None) for p in parts)
        numbers = np.fromiter(map(self.numbers.__getitem__, later), np.int64, int(n_words.sum()) - len(parts))

        ids, sizes = self.encode_later(self.numbers.new)
        self.held += sum(map(len, self.numbers.new)) + 8 * len(self.numbers.new)
        self.numbers.new.clear()
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        ids, sizes = self.encode_each([p[0] for p in parts])  # first words follow no space
        known = pa.ListArray.from_arrays(_offsets(np.concatenate([self.sizes, sizes])), np.concatenate([self.ids, ids]))
        places = np.insert(numbers, _offsets(n_words - 1)[:-1], np.arange(len(parts)) + len(self.sizes))
        found = known.take(pa.array(places))
        return pa.ListArray.from_arrays(found.offsets.take(_offsets(n_words)), found.values)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


@lru_cache(maxsize=4)
def tokenizer(path: str):
    """A tokenizer of the tokenizers library, loaded once in each Python process.

    It uses one thread, as a task has one core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def packed(docs: DataFrame) -> DataFrame:
    """Whole rows as one column ``document``, beside ``text``: new columns cannot clash with theirs."""
    return docs.select(F.struct("*").alias("document"), "text")


def map_text_batches(docs: DataFrame, make: Callable[[], Callable[[list], Sequence]], fields: str | T.StructType,
                     text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and those that one function makes of each batch of texts.

    ``make`` is called once in each task and returns that function, so that it can hold
    tables. Only the named columns are read; a narrow step, without a shuffle.
    """
    new = fields if isinstance(fields, T.StructType) else T.StructType.fromDDL(fields)
    schema = T.StructType([docs.schema[c] for c in keep] + new.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_of, arrow = make(), to_arrow_schema(schema)
        for batch in row_slices(batches):
            results = zip(columns_of(batch.column(text).to_pylist()), list(arrow)[len(keep):])
            columns = [batch.column(c) for c in keep]
            columns += [r.cast(f.type) if isinstance(r, pa.Array) else pa.array(r, f.type) for r, f in results]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def row_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to hold as Python objects."""
    return (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS))


def map_texts(docs: DataFrame, make: Callable[[], Callable[[str | None], tuple]], fields: str | T.StructType,
              text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Like ``map_text_batches``, with a function of one text that returns its row of results."""
    def make_columns():
        one = make()
        return lambda texts: list(zip(*map(one, texts)))

    return map_text_batches(docs, make_columns, fields, text, keep)
