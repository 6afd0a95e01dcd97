"""Column expressions for the record rules of a dated 2-gram corpus.

A corpus line is ``ngram TAB year TAB match_count [TAB more fields]``. These helpers only build
Catalyst expressions (no Python UDF), so every rule runs inside whole-stage code generation.

The rules, in the order they are checked:

* ``malformed`` -- fewer than three tab-separated fields, a year that is not an ASCII integer
  fitting 32 bits, or a count that is not an ASCII integer fitting 64 bits and above 0;
* ``tokens`` -- the ngram, trailing spaces removed, does not split on single spaces into exactly
  two tokens (an empty token still counts as a token);
* ``length`` -- a token is not longer than one UTF-16 code unit;
* ``symbol`` -- a token contains a banned symbol;
* ``stopword`` -- a token, lower-cased, equals an entry of the stop list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from collocate.functions.vocab import SYMBOLS, stop_words, symbol_class

# A whole-string ASCII integer. \A and \z anchor at the true ends: '$' would also accept a
# value followed by a final line terminator such as a carriage return.
INT_TEXT = r"\A[+-]?[0-9]+\z"

VERDICTS = ("malformed", "tokens", "length", "symbol", "stopword", "keep")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_fields(line: Column | str) -> Column:
    """The tab-separated fields of a line; trailing empty fields are kept."""
    return F.split(_col(line), "\t", -1)


def int_field(text: Column, type_name: str) -> Column:
    """``text`` as an integer of ``type_name`` when it is a plain ASCII integer that fits, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast(type_name))


def is_well_formed(n_fields: Column, year: Column, match_count: Column) -> Column:
    """Three or more fields, a valid year and a valid positive count."""
    return (n_fields >= 3) & year.isNotNull() & match_count.isNotNull() & (match_count > 0)


def ngram_tokens(ngram: Column | str) -> Column:
    """Tokens of an ngram: trailing spaces removed, split on single spaces, empty tokens kept."""
    return F.split(F.rtrim(_col(ngram)), " ", -1)


def long_enough(word: Column) -> Column:
    """Longer than one UTF-16 code unit: two or more code points, or one outside the BMP."""
    return (F.length(word) > 1) | (F.octet_length(word) == 4)


def has_symbol(word: Column, symbols: Iterable[str] = SYMBOLS) -> Column:
    """True when ``word`` contains any banned symbol anywhere."""
    return word.rlike(symbol_class(list(symbols)))


def is_stop_word(word: Column, words: Iterable[str]) -> Column:
    """True when ``word``, lower-cased, equals an entry of ``words`` (whole-word match)."""
    return F.lower(word).isin(list(words))


def stop_list_words(stop_list: str | Iterable[str]) -> tuple[str, ...]:
    """Accept either a shipped list name ('eng', 'heb') or the words themselves."""
    if isinstance(stop_list, str):
        return stop_words(stop_list)
    return tuple(stop_list)


def decade_of(year: Column | str) -> Column:
    """``year - year % 10``; the remainder takes the sign of the year (-15 gives -10)."""
    y = _col(year)
    return y - y % 10


def verdict(n_fields: Column, year: Column, match_count: Column, w1: Column, w2: Column,
            n_tokens: Column, stop_list: str | Iterable[str]) -> Column:
    """The first rule a record fails, or 'keep'."""
    words = stop_list_words(stop_list)
    return (F.when(~is_well_formed(n_fields, year, match_count), F.lit("malformed"))
            .when(n_tokens != 2, F.lit("tokens"))
            .when(~(long_enough(w1) & long_enough(w2)), F.lit("length"))
            .when(has_symbol(w1) | has_symbol(w2), F.lit("symbol"))
            .when(is_stop_word(w1, words) | is_stop_word(w2, words), F.lit("stopword"))
            .otherwise(F.lit("keep")))
