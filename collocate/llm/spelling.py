"""Spelling variants: words that differ by one character, grouped under their most frequent form.

Every word is cut at each place into a beginning and an end. Beginnings are nodes of the trie of
all words, ends are nodes of the trie of all reversed words, and both tries are numbered, so that
a cut word is a pair of integers however long it is. Two words are one inserted, deleted or
replaced character apart exactly if such pairs agree when one character is skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm.texts import row_slices

# A-Z, a-z and the letters of Latin-1, one byte each; all else separates words.
_LETTERS = bytes(b if b >= 0xC0 or (b < 0x80 and chr(b).isalpha()) else 0x20 for b in range(256)).lower()
_HELD_WORDS = 500_000  # words whose counts a task holds before it passes them on


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words long and frequent enough.

    Words are runs of ``A-Z a-z`` and U+00C0 to U+00FF; only A-Z are lower-cased. Null texts have none.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def summed() -> pa.RecordBatch:
            long = {w.decode("latin-1"): n for w, n in counts.items() if len(w) >= min_length}
            return pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], names=["word", "n"])

        for batch in row_slices(batches):
            for text in batch.column(0).to_pylist():
                counts.update((text or "").encode("latin-1", "replace").translate(_LETTERS).split())
            if len(counts) > _HELD_WORDS:
                yield summed()
                counts.clear()
        yield summed()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _number_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the trie nodes of the sorted words of one part from 0, as if no part came before."""
    before, nodes, count = "", [], 0
    for batch in row_slices(batches):
        found = []
        for word in batch.column("word").to_pylist():
            same = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
            nodes = nodes[:same] + list(range(count, count + len(word) - same))
            before, count = word, count + len(word) - same
            found.append(nodes)
        yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("word"), pa.array(found, pa.list_(pa.int64()))], names=["part", "word", "nodes"])


def trie_nodes(words: DataFrame) -> DataFrame:
    """``word`` and ``nodes``, the numbers of its trie nodes from the first character to the last.

    ``words`` has a column ``word`` of distinct strings. Equal beginnings have equal numbers, and
    others differ. The numbers of whole words, the last ones, ascend in code-point order.

    Words are sorted over many tasks, and each task numbers its part. What the first word of a
    part shares with the word before it is already numbered there; the driver passes these
    numbers on, one word for each task.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (words.select("word").repartitionByRange(parts, "word").sortWithinPartitions("word")
                .select(F.spark_partition_id().alias("part"), "word")
                .mapInArrow(_number_part, "part int, word string, nodes array<long>").checkpoint())
    ends = numbered.groupBy("part").agg(F.min("word").alias("first"), F.max("word").alias("last"), F.max_by("nodes", "word").alias("nodes"),
                                        F.coalesce(F.max(F.try_element_at("nodes", F.lit(-1))), F.lit(-1)).alias("highest")).orderBy("part").collect()
    rows, before, path, start = [], "", [], 0
    for r in ends:
        same = next((i for i, (a, b) in enumerate(zip(before, r.first)) if a != b), min(len(before), len(r.first)))
        known = path[:same]
        rows.append((r.part, start, known))
        before, path = r.last, [known[i] if i < same else start + i for i in r.nodes]
        start += r.highest + 1
    shifts = F.broadcast(words.sparkSession.createDataFrame(rows, "part int, start long, known array<long>"))  # a row for each task
    return numbered.join(shifts, "part").select("word", F.transform("nodes", lambda i: F.when(i < F.size("known"), F.get("known", i.cast("int"))).otherwise(F.col("start") + i)).alias("nodes"))


def _cuts(counts: DataFrame) -> DataFrame:
    """``head, tail, word_id, n, kind``: every word cut at each place, whole or without a character.

    ``kind`` is 0 for a whole word and 1 for one that skips a character; 2 if that character also
    equals the one before it, where skipping either gives the same string.
    """
    backward = trie_nodes(counts.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.reverse("nodes").alias("tails"))
    rows = counts.join(backward, "word").select(
        "word_id", "n", F.length("word").alias("length"), F.concat(F.array(F.lit(-1)), "heads").alias("heads"),
        F.concat("tails", F.array(F.lit(-1))).alias("tails"), F.split("word", "").alias("letters"))

    def cut(at: Column, skipped: int, kind: Column) -> Column:
        return F.struct(F.get("heads", at).alias("head"), F.get("tails", at + skipped).alias("tail"), kind.alias("kind"))

    whole = F.transform(F.sequence(F.lit(0), F.col("length")), lambda i: cut(i, 0, F.lit(0)))
    # For the empty word the sequence is null.
    places = F.when(F.col("length") > 0, F.sequence(F.lit(0), F.col("length") - 1))
    skips = F.transform(places, lambda i: cut(i, 1, F.when(F.get("letters", i) == F.get("letters", i - 1), 2).otherwise(1)))
    return rows.select("word_id", "n", F.explode(F.concat(whole, F.coalesce(skips, F.array()))).alias("cut")).select("cut.*", "word_id", "n")


def near_words(counts: DataFrame) -> DataFrame:
    """``word_id, n_near, best``: for every word with a near word their number and the best of them.

    ``counts`` has ``word_id``, ``word``, ``n`` and ``heads``, the nodes of the word. Near words
    differ by exactly one inserted, deleted or replaced character. The best, a struct ``less, word_id``
    with ``less = -n``, is the most frequent, then the smallest.

    Words with the same cut form a group: at most one whole word and those that put one character
    there, so no group has more members than there are characters.
    """
    member = F.struct((-F.col("n")).alias("less"), "word_id", "kind")
    groups = _cuts(counts).groupBy("head", "tail").agg(F.array_sort(F.collect_list(member)).alias("members")).where(F.size("members") > 1)
    # Beside the whole word stand all that insert a character, beside those each other (replaced) and the whole word (deleted).
    found = groups.select(F.explode("members").alias("word"), "members").select("word.word_id", F.filter("members", lambda m: (
        (m["word_id"] != F.col("word.word_id")) & F.when(m["kind"] == 0, F.col("word.kind") == 1).when(F.col("word.kind") == 0, m["kind"] == 1).otherwise(True))).alias("near"))
    best = F.struct(F.get("near", F.lit(0))["less"].alias("less"), F.get("near", F.lit(0))["word_id"].alias("word_id"))
    return (found.where(F.size("near") > 0).groupBy("word_id")
            .agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word_id`` and ``root_id``, where the chain of forms ends, for every word with a form.

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so
    there are fewer than 64 steps, and 7 rounds at most.
    """
    chains = forms.select("word_id", F.col("form_id").alias("root_id")).checkpoint()
    while True:
        further = chains.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("next"))
        joined = chains.join(further, "root_id", "left").select("word_id", F.coalesce("next", "root_id").alias("root_id"), F.isnotnull("next").alias("moved")).checkpoint()
        chains = joined.select("word_id", "root_id")
        if joined.where("moved").isEmpty():
            return chains


def group_variants(counts: DataFrame, times: float = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``counts`` (``word``, ``n``).

    ``n_near`` is the number of words that differ by one character. ``form`` is the most frequent
    of them, ties to the smallest in code-point order, if it is at least ``times`` (2 or more) as
    frequent as the word, else null; ``root`` is where following forms ends, the word itself if it has none.
    Null words take no part, and rows that repeat a word add up. An empty word is near every word of one character.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    counts = counts.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    nodes = trie_nodes(counts).select("word", F.coalesce(F.try_element_at("nodes", F.lit(-1)), F.lit(-1)).alias("word_id"), F.col("nodes").alias("heads"))
    words = counts.join(nodes, "word").checkpoint()
    near = near_words(words).select("word_id", "n_near", F.col("best.word_id").alias("form_id"), (-F.col("best.less")).alias("form_n"))
    found = words.select("word_id", "word", "n").join(near, "word_id", "left").checkpoint()
    has_form = F.col("form_n") >= times * F.col("n")
    roots = _roots(found.where(has_form))
    names = words.select("word_id", "word")
    return (found.withColumn("form_id", F.when(has_form, F.col("form_id"))).join(roots, "word_id", "left")
            .join(names.toDF("form_id", "form"), "form_id", "left").join(names.toDF("root_id", "root_word"), "root_id", "left")
            .select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    F.when(has_form, F.col("form_n")).alias("form_n")))
