"""Record rules, one line per reason to keep or drop a record, in both languages."""

from __future__ import annotations

import hashlib

import pytest

from collocate.functions.vocab import SYMBOLS, stop_words
from collocate.operators import cleaning
from tests.conftest import lines_df
from tests.fixtures import RECORD_RULES


def _digest(values):
    return hashlib.sha256("\n".join(sorted(set(values))).encode("utf-8")).hexdigest()[:16]


def test_vocabularies_are_the_published_lists():
    assert len(stop_words("eng")) == 319 and _digest(stop_words("eng")) == "fa0ebb6e3c290a69"
    assert len(stop_words("heb")) == 149 and _digest(stop_words("heb")) == "6c972c455aedc4ca"
    assert len(SYMBOLS) == 33 and _digest(SYMBOLS) == "2ad2d3f3b304df84"


@pytest.mark.parametrize("lang,column", [("eng", 1), ("heb", 2)])
def test_verdicts(spark, lang, column):
    df = lines_df(spark, [r[0] for r in RECORD_RULES])
    got = {r.rec_key: r.verdict for r in cleaning.record_verdicts(df, lang).collect()}
    expected = {i + 1: r[column] for i, r in enumerate(RECORD_RULES)}
    assert got == expected


def test_kept_records_follow_verdicts(spark):
    df = lines_df(spark, [r[0] for r in RECORD_RULES])
    kept = {r.rec_key for r in cleaning.kept_records(df, "eng").collect()}
    assert kept == {i + 1 for i, r in enumerate(RECORD_RULES) if r[1] == "keep"}


def test_malformed_reasons(spark):
    lines = ["aa bb\t1963", "aa bb\tx\t3", "aa bb\t1963\t0", " aa bb\t1963\t3", "aa bb\t1963\t3", ""]
    got = {r.rec_key: r.reason for r in cleaning.malformed_reasons(lines_df(spark, lines)).collect()}
    assert got == {1: "fields", 2: "year", 3: "count", 4: "tokens", 6: "fields"}


def test_decades_take_the_sign_of_the_year(spark):
    lines = ["aa bb\t1963\t1", "aa bb\t-5\t1", "aa bb\t-15\t1", "aa bb\t+2019\t1"]
    got = sorted(r.decade for r in cleaning.kept_records(lines_df(spark, lines), "eng").collect())
    assert got == [-10, 0, 1960, 2010]
