"""Collocations of two to five words, counted over a dictionary of repeated passages.

Texts are parsed into chunks. A chunk ends where the hash of two neighbouring words says so, hence
equal passages fall into equal chunks wherever they stand. A chunk also holds the few words after
it, so that every phrase lies within the chunk in which it begins, and counts there only. Each
distinct chunk is stored once with its frequency, and phrases are counted in these, weighted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm.texts import WordMemo, WordNumbers, row_slices
from collocate.operators.joins import checked_broadcast
from collocate.operators.ordering import top_k
from collocate.sources.paths import new_run_folder
from collocate.sources.staging import stage

CHUNK_WORDS = 24  # words, about, between two ends of chunks

# Phrases do not cross these; in a chunk each is a word "." of its own.
_BREAK = b"."
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_TOKEN_BYTES = bytes(_BREAK[0] if b in _BREAKS else 0x20 if b == 0x09 else b for b in range(256)).lower()

# Bits of the filter of frequent pairs, which every task holds (8 MB).
_FILTER_BITS = 26
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, with breaks between its pieces."""
    return (text or "").encode().translate(_TOKEN_BYTES).replace(_BREAK, b" . ").split()


def _parse(longest: int):
    """Rows ``lang, text`` to chunks ``lang, own, chunk``: phrases begin in the first ``own`` words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordMemo(crc32)
        for batch in row_slices(batches):
            row, owns, chunks = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                tokens = _tokens(text)
                if not tokens:
                    continue
                h = np.fromiter(hashes.of_all(tokens), np.int64, len(tokens))
                ends = [*(np.flatnonzero((3 * h[:-1] + h[1:]) % CHUNK_WORDS == 0) + 1).tolist(), len(tokens)]
                start = 0
                for end in ends:
                    after = tokens[end:end + longest - 1]
                    if _BREAK in after:
                        after = after[:after.index(_BREAK)]
                    row.append(i)
                    owns.append(end - start)
                    chunks.append(b" ".join(tokens[start:end] + after))
                    start = end
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row, pa.int32())), pa.array(owns, pa.int32()),
                                              pa.array(chunks, pa.binary()).cast(pa.string())], names=["lang", "own", "chunk"])

    return run


def parse_chunks(docs: DataFrame, longest: int) -> DataFrame:
    """The dictionary of chunks ``lang, own, chunk`` and their frequency ``n``."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_parse(longest), "lang string, own int, chunk string")
    return chunks.groupBy("lang", "own", "chunk").agg(F.count("*").alias("n"))


def _token_rows(chunks: DataFrame, count, schema: str) -> DataFrame:
    """Applies ``count(lang, tokens, hashes, weights)`` to the chunks of one language in each batch.

    The token list holds a break after each chunk. Weights are zero where no phrase may begin.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordMemo(crc32)
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                mine = batch.filter(pa.array(codes == code))
                texts = mine.column("chunk").cast(pa.binary()).to_pylist()
                tokens = b" . ".join([*texts, b""]).split()
                own, n = mine.column("own").to_numpy(), mine.column("n").to_numpy()
                sizes = np.fromiter((t.count(b" ") + 2 for t in texts), np.int64, len(texts))
                place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                h = np.fromiter(hashes.of_all(tokens), np.uint64, len(tokens))
                weights = np.repeat(n, sizes) * (place < np.repeat(own, sizes)) * (h != crc32(_BREAK))
                yield from count(lang, tokens, h, weights)

    return chunks.mapInArrow(run, schema)


def _pair_keys(lang: str, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with the one after it."""
    return ((hashes[:-1] << np.uint64(32) | hashes[1:]) ^ np.uint64(crc32(lang.encode()))) * _MIX


def _frequent_pairs(chunks: DataFrame, min_count: int) -> np.ndarray:
    """A filter that every pair of words with ``min_count`` occurrences passes, and few others do.

    Its size is fixed. The more pairs it has to let through, the more others pass, which costs
    time but changes nothing, as all that pass are counted exactly.
    """
    def count(lang, tokens, hashes, weights):
        last_word = np.append(hashes[1:] == crc32(_BREAK), True)
        at = np.flatnonzero((weights > 0) & ~last_word)
        keys, which = np.unique(_pair_keys(lang, hashes)[at], return_inverse=True)
        n = np.bincount(which, weights[at], len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["pair", "n"])

    frequent = _token_rows(chunks, count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    bit = F.shiftrightunsigned("pair", 64 - _FILTER_BITS)
    found = (frequent.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {64 - _FILTER_BITS}) & 63 as int))")).alias("bits"))
             .toArrow())  # 2 ** 20 rows at most
    bits = np.zeros(1 << _FILTER_BITS - 6, np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def phrase_counts(chunks: DataFrame, longest: int, min_count: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to ``longest`` words that occur ``min_count`` times.

    The phrase without words occurs at every word.
    """
    frequent = _frequent_pairs(chunks, min_count)

    def count(lang, tokens, hashes, weights):
        bit = _pair_keys(lang, hashes) >> np.uint64(64 - _FILTER_BITS)
        passes = np.append(frequent[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1), 0).astype(bool) & (hashes != crc32(_BREAK))
        passes[:-1] &= hashes[1:] != crc32(_BREAK)
        numbers = WordNumbers()
        words = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
        phrases, counts = [b""], [np.array([weights.sum()])]
        at, ids = np.flatnonzero(weights), np.zeros(len(tokens), np.int64)
        for size in range(1, longest + 1):
            # Equal phrases of the size before have equal ids, so one more word tells the longer ones apart.
            found, first, which = np.unique(ids[at] * len(numbers) + words[at + size - 1], return_index=True, return_inverse=True)
            phrases += [b" ".join(tokens[i:i + size]) for i in at[first].tolist()]
            counts.append(np.bincount(which, weights[at], len(found)).astype(np.int64))
            ids[at] = which
            at = at[passes[at + size - 1]]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                          pa.array(np.concatenate(counts))], names=["lang", "phrase", "n"])

    counted = _token_rows(chunks, count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _part(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def mine_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, best: int = 2000, covered_percent: int = 100) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words occurs ``a`` times, at least ``min_count``. Cut in two, its
    parts occur ``l`` and ``r`` times; its score is ``1000 * a * n / (l * r)``, rounded down, ``n``
    being all words of the language, for the cut with the lowest score (the first of several). A
    phrase goes if a longer one, of which it is a part, has ``covered_percent`` of its occurrences.
    Ranks are by score, then by ``a``, then in code-point order.

    Words lie between spaces and tabs, A-Z are lower-cased, and phrases do not cross ``.,;:!?`` or
    line ends. Null texts have no words, null languages count as ``und``, and repeated rows count
    again. Results are exact; scores hold while ``n`` is below 10 to the 15.
    """
    spark = docs.sparkSession
    chunks = stage(parse_chunks(docs, longest), new_run_folder(spark, "phrase-chunks"))
    counts = phrase_counts(chunks, longest, min_count).checkpoint()
    totals, _ = checked_broadcast(counts.where("phrase = ''").select("lang", F.col("n").alias("total")))
    words = F.when(F.col("phrase") != "", F.split("phrase", " ")).otherwise(F.array())
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") >= 2)

    size = F.size("words")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    scored = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr("cast(a * 1000 as decimal(19, 0)) * cast(total as decimal(18, 0)) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")))
    lowest = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: _part(i, k))))
    longer = (phrases.where(size > 2).select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered_percent} * a"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return (top_k(kept.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score"), "lang", order, best, pos="rank", bucket_by=("phrase",))
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
