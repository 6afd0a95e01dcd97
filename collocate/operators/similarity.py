"""Words with alike collocates: the exact ``k`` nearest profiles of every word, by cosine.

Listing all pairs of words that share a collocate would make rows in the square of its words. The
profiles of a decade are therefore dealt into blocks of bounded size, and a task compares the words
of one block with those of another: as a product of two sparse matrices, of which it keeps the ``k``
best of each word. Only profiles and these neighbours are shuffled, never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collocate.operators.joins import checked_broadcast, join_group_totals
from collocate.operators.profiles import profile_entries

# A collocate of more words than this is a hub.
HUB_WORDS = 100

# Words of a block, and entries of their profiles, about.
BLOCK_WORDS = 10_000
BLOCK_ENTRIES = 250_000

COLLOCATE = ["decade", "side", "collocate"]


def unit_profiles(collocations: DataFrame) -> DataFrame:
    """``decade, word, side, collocate, weight, size``: profiles of length 1 and their number of entries."""
    entries = profile_entries(collocations)
    norms = entries.groupBy("decade", "word").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"),
                                                  F.count(F.lit(1)).alias("rows"), F.count(F.lit(1)).alias("size"))
    return join_group_totals(entries, norms, ["decade", "word"]) \
        .select("decade", "word", "side", "collocate", (F.col("value") / F.col("norm")).alias("weight"), "size")


def _collocate_words(profiles: DataFrame, k: int, hub_words: int) -> DataFrame:
    """Per collocate: ``words`` (``word, size``), ``hub`` and ``rows``, its number of words.

    A hub lists the ``k + 1`` words in which it weighs most, any other collocate all its words.
    """
    heaviest = Window.partitionBy(*COLLOCATE).orderBy(F.round("weight", 9).desc(), "word")
    listed = profiles.withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= max(hub_words, k + 1))
    lists = listed.groupBy(*COLLOCATE).agg(F.array_sort(F.collect_list(F.struct("place", "word", "size"))).alias("words"))
    hub = F.col("rows") > hub_words
    return lists.join(profiles.groupBy(*COLLOCATE).agg(F.count(F.lit(1)).alias("rows")), COLLOCATE) \
        .select(*COLLOCATE, F.when(hub, F.slice("words", 1, k + 1)).otherwise(F.col("words")).alias("words"), hub.alias("hub"), "rows")


def _unordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of two different words, the one with the smaller profile first.

    ``pairs`` has ``decade`` and the structs ``a`` and ``b`` of ``size, word``.
    """
    return pairs.where(F.col("a.word") != F.col("b.word")) \
        .select("decade", F.least("a", "b")["word"].alias("word"), F.greatest("a", "b")["word"].alias("other")).distinct()


def candidate_pairs(profiles: DataFrame, words: DataFrame) -> DataFrame:
    """Pairs that share a collocate listing one of them: at most ``HUB_WORDS`` for each entry."""
    shared = join_group_totals(profiles, words.drop("hub"), COLLOCATE)
    return _unordered(shared.select("decade", F.struct("size", "word").alias("a"), F.explode("words").alias("b"))
                      .select("decade", "a", F.struct("b.size", "b.word").alias("b")))


def in_blocks(profiles: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``decade, one, two, asks, word, entry, weight``: the profiles that each pair of blocks compares.

    Words of block ``one`` ask for neighbours in block ``two``. The blocks of a decade follow from its
    numbers of words and entries, and a profile is copied twice for each of them.
    """
    sizes = profiles.groupBy("decade", "word").agg(F.count(F.lit(1)).alias("entries")) \
        .groupBy("decade").agg(F.count(F.lit(1)).alias("words"), F.sum("entries").alias("entries"))
    blocks = F.ceil(F.greatest(F.col("words") / block_words, F.col("entries") / BLOCK_ENTRIES)).cast("int")
    small, _ = checked_broadcast(sizes.select("decade", blocks.alias("blocks")))
    dealt = profiles.join(small, "decade") \
        .select("decade", "word", F.concat("side", F.lit(" "), "collocate").alias("entry"), "weight",
                F.pmod(F.xxhash64("word"), "blocks").cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("facing"))
    sides = F.explode(F.array(F.struct(F.col("own").alias("one"), F.col("facing").alias("two"), F.lit(True).alias("asks")),
                              F.struct(F.col("facing").alias("one"), F.col("own").alias("two"), F.lit(False).alias("asks"))))
    return dealt.select("decade", sides.alias("s"), "word", "entry", "weight").select("decade", "s.*", "word", "entry", "weight")


def _nearest_in_block(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """``decade, word, other, similarity``: the ``k`` best neighbours in one block for each word that asks."""
    # Entries are numbered in order, so a similarity is summed alike in both directions.
    entry, entries = pd.factorize(rows["entry"], sort=True)
    asks, weight = rows["asks"].to_numpy(), rows["weight"].to_numpy()
    other, others = pd.factorize(rows["word"][~asks], sort=True)
    by_entry = np.argsort(entry[~asks], kind="stable")
    other, their_weight = other[by_entry], weight[~asks][by_entry]
    starts = np.searchsorted(entry[~asks][by_entry], np.arange(len(entries) + 1))

    word, words = pd.factorize(rows["word"][asks], sort=True)
    by_word = np.lexsort((entry[asks], word))
    mine, my_weight = entry[asks][by_word], weight[asks][by_word]
    bounds = np.searchsorted(word[by_word], np.arange(len(words) + 1))
    selves = others.get_indexer(words)
    found = []
    for i in range(len(words)):
        part = slice(bounds[i], bounds[i + 1])
        first, sizes = starts[mine[part]], starts[mine[part] + 1] - starts[mine[part]]
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        similar = np.bincount(other[at], their_weight[at] * np.repeat(my_weight[part], sizes), len(others))
        if selves[i] >= 0:
            similar[selves[i]] = 0
        near = np.flatnonzero(similar)
        rounded = np.round(similar[near], 9)
        if len(near) > k:
            best = rounded >= np.partition(rounded, -k)[-k]
            near, rounded = near[best], rounded[best]
        near = near[np.argsort(-rounded, kind="stable")[:k]]
        found.append((np.full(len(near), i), near, np.minimum(similar[near], 1.0)))
    asking, near, similarity = (np.concatenate(c) for c in zip(*found)) if found else (np.array([], int), np.array([], int), np.array([], float))
    return pd.DataFrame({"decade": rows["decade"].iloc[0], "word": words.take(asking), "other": others.take(near), "similarity": similarity})


def similar_words(collocations: DataFrame, k: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``decade, word, neighbour, pos, similarity``: the ``k`` words with the most alike profiles.

    Similarities are cosines above 0, ranked after rounding to 9 places, then in code-point order.
    A word without a common collocate with any other has no row. The result is exact, but words
    whose similarities differ by less than 1e-9 may change places where one of them is the last.
    """
    profiles = unit_profiles(collocations).checkpoint()
    found = in_blocks(profiles, block_words).groupBy("decade", "one", "two") \
        .applyInPandas(lambda rows: _nearest_in_block(rows, k), "decade int, word string, other string, similarity double")
    order = Window.partitionBy("decade", "word").orderBy(F.round("similarity", 9).desc(), "other")
    return found.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k) \
        .select("decade", "word", F.col("other").alias("neighbour"), F.col("pos").cast("bigint").alias("pos"), "similarity")
