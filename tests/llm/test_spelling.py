"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from collocate.llm import spelling
from tests.llm.rows import TEXTS, documents


def edits_apart(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if edits_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= 2 * n else None
        rows[word] = (form, n, len(near), counts.get(form))
    out = {}
    for word, row in rows.items():
        root = word
        while rows[root][0] is not None:
            root = rows[root][0]
        out[word] = (row[0], root, *row[1:])
    return out


def found_variants(counts):
    rows = spelling.group_variants(counts).collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("letters", ["ab", "aà😀b"])
def test_variants_equal_a_plain_comparison(spark, letters):
    pick = random.Random(5)
    counts = {"".join(pick.choices(letters, k=pick.randrange(1, 8))): pick.choice([3, 3, 7, 15, 40, 90]) for _ in range(150)}
    counts["a" * 5000] = 4  # longer than any real word
    counts["a" * 4999] = 9
    assert found_variants(spark.createDataFrame(list(counts.items()), "word string, n long")) == plain_variants(counts)


def test_repeated_null_and_missing_words(spark):
    rows = [("there", 4), ("there", 5), ("thre", 3), (None, 7), ("", 2), ("x", 8)]
    found = found_variants(spark.createDataFrame(rows, "word string, n long"))
    assert found == plain_variants({"there": 9, "thre": 3, "": 2, "x": 8})
    assert found_variants(spark.createDataFrame([], "word string, n long")) == {}


def test_trie_numbers_are_shared_by_equal_beginnings_only(spark):
    words = sorted({"".join(w) for w in zip(*[random.Random(i).choices("abc", k=300) for i in range(4)])} | {"a", "ab", "abcabc"})
    nodes = {r.word: r.nodes for r in spelling.trie_nodes(spark.createDataFrame([(w,) for w in words], "word string").repartition(7)).collect()}
    numbers = {}
    for word, path in nodes.items():
        for i, node in enumerate(path, 1):
            assert numbers.setdefault(node, word[:i]) == word[:i]
    assert len(numbers) == len({w[:i] for w in words for i in range(1, len(w) + 1)})
    assert [nodes[w][-1] for w in words] == sorted(nodes[w][-1] for w in words)


def test_words_are_counted_over_all_texts(spark):
    texts = TEXTS + ["Ärger ärger ÀÉÿöß àéÿöß ſtraße K-elvin naïveté×÷ œuvres", None, ""] * 2
    lower = re.compile("[A-Z]")
    expected = Counter(lower.sub(lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    rows = spelling.word_counts(documents(spark, texts).withColumn("n", F.lit(1)), min_length=4, min_count=2).collect()
    assert {r.word: r.n for r in rows} == {w: n for w, n in expected.items() if len(w) >= 4 and n >= 2}
