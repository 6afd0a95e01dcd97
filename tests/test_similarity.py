"""Similar words against a comparison of all pairs, with hubs, ties and few candidates."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from collocate.operators import similarity

SCHEMA = "decade INT, w1 STRING, w2 STRING, npmi DOUBLE"


def all_pairs(rows, k):
    profiles = defaultdict(dict)
    for decade, w1, w2, npmi in rows:
        if npmi > 1e-9:
            profiles[decade, w1]["after", w2] = npmi
            profiles[decade, w2]["before", w1] = npmi
    norm = {w: math.sqrt(sum(v * v for v in p.values())) for w, p in profiles.items()}
    out = {}
    for (decade, word), mine in profiles.items():
        near = []
        for (d, other), theirs in profiles.items():
            dot = sum(v * theirs.get(e, 0) for e, v in mine.items())
            if d == decade and other != word and dot:
                near.append((-round(dot / norm[d, word] / norm[d, other], 9), other))
        out |= {(decade, word, other, pos): -s for pos, (s, other) in enumerate(sorted(near)[:k], 1)}
    return out


def found(spark, rows, k, hub_words):
    result = similarity.similar_words(spark.createDataFrame(rows, SCHEMA), k, hub_words).collect()
    return {(r.decade, r.word, r.neighbour, r.pos): round(r.similarity, 9) for r in result}


def hubs_and_others(seed):
    """Collocations in which a few words stand beside most others."""
    pick = random.Random(seed)
    pairs = {(d, pick.choice("ABCD"), f"w{pick.randrange(60)}") for d in (1900, 1910) for _ in range(110)}
    pairs |= {(1900, f"w{pick.randrange(60)}", f"v{pick.randrange(25)}") for _ in range(60)} | {(1900, "A", "A")}
    return [(*p, pick.choice([0.5, 0.5, round(pick.uniform(0.1, 1), 3)])) for p in sorted(pairs)] + [(1900, "A", "none", 0.0), (1900, "B", "less", -0.4)]


def test_neighbours_equal_all_pairs(spark):
    for seed, k, hub_words in ((1, 3, 4), (2, 2, 6), (3, 10, 1000)):
        rows = hubs_and_others(seed)
        assert found(spark, rows, k, hub_words) == all_pairs(rows, k)


def test_no_collocations(spark):
    assert found(spark, [], 3, 5) == {}


def test_candidates_do_not_grow_with_the_square_of_a_hub(spark):
    counts = []
    for size in (500, 2000):
        rows = [(1900, "hub", f"w{i}", 0.5 + i % 7 / 20) for i in range(size)] + [(1900, f"w{i}", f"x{i // 2}", 0.6) for i in range(0, size, 3)]
        profiles = similarity.unit_profiles(spark.createDataFrame(rows, SCHEMA))
        counts.append(similarity.candidate_pairs(profiles, similarity._collocate_words(profiles, 10, 100)).count())
    assert 10 * 500 < counts[0] < 13 * 500 and counts[1] < 4.5 * counts[0]


def test_compared_rows_follow_the_profiles_and_not_the_pairs(spark):
    # 80 words that all share 40 collocates: 3160 pairs with 40 common entries each.
    rows = [(1900, f"w{i}", f"c{j}", 0.5 + (i * j) % 7 / 20) for i in range(80) for j in range(40)]
    profiles = similarity.unit_profiles(spark.createDataFrame(rows, SCHEMA))
    assert similarity.in_blocks(profiles, 60).count() == 2 * 2 * profiles.count()
    assert found(spark, rows, 5, 60) == all_pairs(rows, 5)
