"""Token counts of whole documents, huge ones included, in bounded memory.

A huge document is encoded in overlapping chunks. Where two neighbours overlap, both must
begin a word of the tokenizer at the same place. The tokenizer splits a text into words from
left to right and encodes each on its own, so from there on both encodings are the one of the
whole text. The counts are spliced at that place. If there is none, the overlap is widened.
Spaces are not needed: a line end, a digit or a punctuation mark begins a word as well.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from collocate.llm.texts import WordMemo, map_texts, tokenizer

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024

# Words that begin this close to the end of a chunk may be cut: longer than any special token.
_CUT_CHARS = 32


@lru_cache(maxsize=2)
def _word_counts(tokenizer_file: str) -> WordMemo:
    """Tokens of single words."""
    encoder = tokenizer(tokenizer_file)
    return WordMemo(lambda word: len(encoder.encode(word, add_special_tokens=False)))


def _starts(encoder, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of ``text[begin:end]`` begin, and where its words do, in characters of the whole text."""
    coded = encoder.encode(text[begin:end], add_special_tokens=False)
    tokens = np.array([at for at, _ in coded.offsets], dtype=np.int64) + begin
    return tokens, tokens[np.diff(np.array(coded.word_ids, dtype=np.int64), prepend=-1) != 0]


def _stands_alone(char: str) -> bool:
    """Whether normalization neither joins the character to the one before it nor makes several of it."""
    return unicodedata.category(char)[0] != "M" and len(unicodedata.normalize("NFC", char).lower()) == 1


def _splice_at(text: str, left: np.ndarray, right: np.ndarray, begin: int, end: int) -> int | None:
    """The first place between ``begin`` and ``end`` where both encodings begin a word."""
    shared = np.intersect1d(left[(left > begin) & (left < end)], right)
    return next((at for at in shared.tolist() if _stands_alone(text[at])), None)


def count_spliced(encoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of the text, from overlapping chunks; equal to encoding it whole."""
    counted, cut, begin, end = 0, 0, 0, chunk
    left, left_words = _starts(encoder, text, begin, end)
    while end < len(text):
        width, at = overlap, None
        while at is None:
            start = max(end - width, begin)
            right, right_words = _starts(encoder, text, start, end + chunk)
            if start == begin:  # the overlap is the whole left chunk, which the right one replaces
                at = cut
            else:
                at = _splice_at(text, left_words, right_words, max(start, cut), end - _CUT_CHARS)
                width *= 2
        counted += int(np.sum((left >= cut) & (left < at)))
        left, left_words, cut, begin, end = right, right_words, at, start, end + chunk
    return counted + int(np.sum(left >= cut))


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``tokenizer_file`` is a tokenizers JSON file that every executor can open, of a tokenizer
    that drops white space between words. No special tokens are added; those written in a text
    count as the library counts them. A null or empty text has no bytes and no tokens. Texts
    longer than ``chunk`` characters are counted by chunks, the others word by word, each
    distinct word encoded once.
    """
    def make():
        encoder, memo = tokenizer(tokenizer_file), _word_counts(tokenizer_file)

        def count(text: str | None) -> tuple[int, int]:
            text = text or ""
            n = count_spliced(encoder, text, chunk, overlap) if len(text) > chunk else sum(memo.of_all(text.split(" ")))
            return len(text.encode()), n

        return count

    return map_texts(docs, make, "n_bytes long, n_tokens long")
