"""Phrase mining against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from collocate.llm import phrases
from tests.llm.rows import TEXTS


def plain_phrases(rows, min_count, longest, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        n, scored = totals[lang], []
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        for p, a in frequent.items():
            if any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def mined(spark, rows, **kwargs):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    docs = docs.withColumns({c: F.lit("mine") for c in ("n", "chunk", "own", "phrase")})
    return sorted(map(tuple, phrases.mine_phrases(docs, **kwargs).collect()))


def test_phrases_equal_a_plain_count(spark):
    pick = random.Random(9)
    words = "ab cd ef gh Ij ü é.x a.b, kl\tmn op; qr 漢字 \x1c \x85y".split(" ")
    passage = " ".join(pick.choices(words, k=60))
    rows = [(pick.choice(["en", "de", None, "und"]), " ".join(pick.choices(words, k=pick.randrange(80)))) for _ in range(60)]
    rows += [("en", f"{pick.choice(words)} {passage} {pick.choice(words)}") for _ in range(20)]
    rows += [("en", t) for t in TEXTS] + [("fr", "same " * 3000), ("de", None), ("de", "")]
    expected = plain_phrases(rows, 6, 5, 40)
    assert len(expected) > 80
    assert mined(spark, rows, min_count=6, best=40) == expected


def test_no_texts(spark):
    assert mined(spark, [("en", None)]) == []


def test_copies_share_their_chunks(spark):
    pick = random.Random(2)
    passage = " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(2000))
    docs = spark.createDataFrame([("en", f"{'x ' * i}{passage}") for i in range(8)], "lang string, text string")
    rows = phrases.parse_chunks(docs, 5).collect()
    assert sum(r.n for r in rows) > 300 and len(rows) < sum(r.n for r in rows) / 4
