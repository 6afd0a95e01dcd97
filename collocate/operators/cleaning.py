"""Record cleaning: from raw corpus lines to kept, dated word pairs.

Every operator here is narrow (no shuffle): each line is judged on its own, so the work splits
with the input files and the filters run in the same code-generated stage as the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions import records as R
from collocate.functions.vocab import SYMBOLS

PARSED_COLUMNS = ["rec_key", "line", "n_fields", "ngram", "year", "match_count"]


def computed_once(df: DataFrame, **columns) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row.

    The optimizer substitutes a projected expression into every filter that refers to it, so a
    ``split`` tested by five rules would run five times. Generating the values (``inline`` of a
    one-element array of structs) makes them the output of a generator, which filters cannot be
    pushed beneath; generation stays inside whole-stage code generation.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split each line into its fields; year and match_count are NULL when they do not parse."""
    parts = R.line_fields("line")
    texts = computed_once(lines.select("rec_key", "line"), n_fields=F.size(parts), ngram=F.get(parts, 0),
                          year_text=F.get(parts, 1), count_text=F.get(parts, 2))
    return texts.select("rec_key", "line", "n_fields", "ngram",
                        R.int_field(F.col("year_text"), "int").alias("year"),
                        R.int_field(F.col("count_text"), "bigint").alias("match_count"))


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Keep lines with three or more fields, a valid year and a valid positive count.

    A bad line is skipped on its own; it never takes good records of the same pair with it.
    """
    return parsed.where(R.is_well_formed(F.col("n_fields"), F.col("year"), F.col("match_count")))


def ingest_ngrams(lines: DataFrame) -> DataFrame:
    """Typed n-gram records ``(rec_key, ngram, year, match_count)`` of the lines that parse."""
    return drop_malformed(parse_lines(lines)).select("rec_key", "ngram", "year", "match_count")


def split_bigrams(ngrams: DataFrame) -> DataFrame:
    """Add ``w1`` and ``w2``; keep records whose ngram has exactly two tokens.

    Trailing spaces are removed first; leading or doubled spaces make an extra, empty token.
    """
    toks = R.ngram_tokens("ngram")
    split = computed_once(ngrams, _n_tokens=F.size(toks), w1=F.get(toks, 0), w2=F.get(toks, 1))
    return split.where(F.col("_n_tokens") == 2).drop("_n_tokens")


def min_length_filter(bigrams: DataFrame) -> DataFrame:
    """Both words longer than one UTF-16 code unit (a lone emoji outside the BMP passes)."""
    return bigrams.where(R.long_enough(F.col("w1")) & R.long_enough(F.col("w2")))


def symbol_filter(bigrams: DataFrame, symbols: Iterable[str] = SYMBOLS) -> DataFrame:
    """Neither word contains a banned symbol."""
    symbols = list(symbols)
    return bigrams.where(~(R.has_symbol(F.col("w1"), symbols) | R.has_symbol(F.col("w2"), symbols)))


def stopword_filter(bigrams: DataFrame, stop_list: str | Iterable[str]) -> DataFrame:
    """Neither word, lower-cased, equals a stop word. ``stop_list`` is 'eng', 'heb' or words."""
    words = R.stop_list_words(stop_list)
    return bigrams.where(~(R.is_stop_word(F.col("w1"), words) | R.is_stop_word(F.col("w2"), words)))


def decade_bucket(df: DataFrame, year: str = "year") -> DataFrame:
    """Add ``decade = year - year % 10``."""
    return df.withColumn("decade", R.decade_of(year))


def word_rules(ngrams: DataFrame, stop_list: str | Iterable[str],
               symbols: Iterable[str] = SYMBOLS) -> DataFrame:
    """Token, length, symbol and stop-word rules applied to typed records with an ``ngram``."""
    return stopword_filter(symbol_filter(min_length_filter(split_bigrams(ngrams)), symbols), stop_list)


def kept_records(lines: DataFrame, stop_list: str | Iterable[str]) -> DataFrame:
    """Lines passing every record rule: ``rec_key, w1, w2, year, match_count, decade``."""
    kept = word_rules(ingest_ngrams(lines), stop_list)
    return decade_bucket(kept.select("rec_key", "w1", "w2", "year", "match_count"))


def kept_bigrams(lines: DataFrame, stop_list: str | Iterable[str]) -> DataFrame:
    """The counting input of the job: ``decade, w1, w2, match_count`` of every kept line."""
    return kept_records(lines, stop_list).select("decade", "w1", "w2", "match_count")


def record_verdicts(lines: DataFrame, stop_list: str | Iterable[str]) -> DataFrame:
    """Every line with the first record rule it fails, or 'keep'.

    Columns: ``rec_key, year, match_count, w1, w2, verdict``; year and count are NULL when they
    do not parse, and the words are NULL when the ngram does not have two tokens.
    """
    toks = R.ngram_tokens("ngram")
    parsed = computed_once(parse_lines(lines), _n_tokens=F.coalesce(F.size(toks), F.lit(0)),
                           _w1=F.get(toks, 0), _w2=F.get(toks, 1))
    two = F.col("_n_tokens") == 2
    w1 = F.when(two, F.col("_w1"))
    w2 = F.when(two, F.col("_w2"))
    n_tokens = F.col("_n_tokens")
    verdict = R.verdict(F.col("n_fields"), F.col("year"), F.col("match_count"), w1, w2, n_tokens,
                        stop_list)
    return parsed.select("rec_key", "year", "match_count", w1.alias("w1"), w2.alias("w2"),
                         verdict.alias("verdict"))


def malformed_reasons(lines: DataFrame) -> DataFrame:
    """Lines that cannot become a two-word record, with the first reason found.

    Reasons, in check order: 'fields' (fewer than three fields), 'year' (not an ASCII integer
    within 32 bits), 'count' (not an ASCII integer within 64 bits, or not above 0), 'tokens' (not
    exactly two tokens). Columns: ``rec_key, line, reason``.
    """
    p = parse_lines(lines)
    reason = (F.when(F.col("n_fields") < 3, F.lit("fields"))
              .when(F.col("year").isNull(), F.lit("year"))
              .when(F.col("match_count").isNull() | (F.col("match_count") <= 0), F.lit("count"))
              .when(F.size(R.ngram_tokens("ngram")) != 2, F.lit("tokens")))
    return p.select("rec_key", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
