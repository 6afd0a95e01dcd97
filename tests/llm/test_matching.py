"""Passage search, SimHash, licence scan and top-k search against plain versions."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from collocate.llm import components, decontamination, exact_topk, id_filter, license_scan, license_templates, simhash
from collocate.llm.texts import words
from tests.llm.rows import TEXTS, documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_follow_their_pattern():
    for text in TEXTS:
        assert [w.decode() for w in words(text)] == plain_words(text)


def prose(pick, length, vocabulary="ab cd ef gh ij".split()):
    """Invented text of few words, so that windows repeat and overlap."""
    return " ".join(pick.choices(vocabulary, k=length))


@pytest.mark.parametrize("item_bytes", [10**6, 60])
def test_passages_equal_a_plain_search(spark, item_bytes):
    pick = random.Random(3)
    items = [(1, prose(pick, 9)), (2, "Ab, cd"), (3, prose(pick, 3)), (4, None), (5, "..."), (None, prose(pick, 6)), (7, prose(pick, 5)), (7, prose(pick, 4)), (8, "zz")]
    texts = [prose(pick, pick.randrange(60)) for _ in range(40)] + [items[0][1] * 2, None, "", "zz", "ab"]
    rows = decontamination.find_passages(documents(spark, texts + [texts[0]]), spark.createDataFrame(items, "item_id long, text string"), window=5, item_bytes=item_bytes).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        found, hit, ids = plain_words((texts + [texts[0]])[r.doc_id]), set(), set()
        for item_id, item in items:
            item = plain_words(item)
            n = min(5, len(item))
            for s in range(len(item) - n + 1 if n else 0):
                for at in range(len(found) - n + 1):
                    if found[at:at + n] == item[s:s + n]:
                        hit |= set(range(at, at + n))
                        ids |= {item_id} - {None}
        assert r.n_words == len(found) and set(r["items"]) == ids
        assert [i for s in r.spans for i in range(s.start, s.end)] == sorted(hit)


@pytest.mark.parametrize("item_bytes", [10**6, 5])
def test_texts_that_share_an_id_keep_their_own_passages(spark, item_bytes):
    docs = spark.createDataFrame([(1, "ab cd ef"), (1, "gh ij kl")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ab cd"), (2, "ij kl")], "item_id long, text string")
    rows = decontamination.find_passages(docs, items, item_bytes=item_bytes).collect()
    assert sorted((r["items"], [tuple(s) for s in r.spans]) for r in rows) == [([1], [(0, 2)]), ([2], [(1, 3)])]


@pytest.mark.parametrize("item_bytes", [10**6, 30])
def test_contaminated_documents_go_and_others_stay(spark, item_bytes):
    item = "a test question of some length that nobody should have seen before the exam was set"
    docs = odd_documents(spark)
    dirty = docs.limit(1).withColumns({"doc_id": F.lit(99).cast("long"), "text": F.lit(f"so: {item.upper()}!")})
    kept = decontamination.remove_contaminated(docs.unionAll(dirty), spark.createDataFrame([("q", item)], "item_id string, text string"), item_bytes)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))


def plain_fingerprint(text, size=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_plain_ones():
    for text in TEXTS:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def plain_components(ids, linked):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if low[b] < low[a] and linked(a, b):
                    low[a], changed = low[b], True
    return low


@pytest.mark.parametrize("trie_size", [simhash.TRIE_SIZE, 20])
def test_close_fingerprints_are_connected(spark, trie_size):
    pick = random.Random(5)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for _ in range(160):  # chains and dense groups of near values
        prints.add(pick.choice(sorted(prints)) ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) * pick.randrange(2))
    nodes = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(n, p - (1 << 64) if p >> 63 else p) for n, p in nodes.items()], "node long, fingerprint long")
    found = components.connected_components(simhash.close_links(table, 2, trie_size))
    low = plain_components(list(nodes), lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 2)
    linked = {n for n in nodes if sum(m == low[n] for m in low.values()) > 1}
    assert {r.node: r.component for r in found.collect()} == {n: low[n] for n in linked}


def test_near_duplicates_of_odd_documents(spark):
    rows = simhash.near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == len(TEXTS) + 1
    prints = {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    low = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in rows} == {(i, prints[i], low[i]) for i in prints}


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 6} <= set(ids) and not {1, 2} & set(ids)


def test_different_texts_with_one_id_are_kept_apart(spark):
    """Row 5 repeats row 1 once and says something else once; row 7 stands twice."""
    rows = [(1, "ab cd ef gh"), (5, "ab cd ef gh"), (5, "quite another text"), (7, "and a third one"), (7, "and a third one"), (None, "ab cd ef gh")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_of_each(docs).collect()), key=str) == sorted({rows[0], rows[2], rows[3], rows[5]}, key=str)
    assert sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()) == [(1, 1), (5, 1), (5, 5), (7, 7), (7, 7)]


def test_ids_are_marked_where_they_lie(spark):
    rows = spark.range(3000).selectExpr("nullif(id, 5) AS doc_id", "'mine' AS likely")
    ids = spark.range(0, 3000, 3).selectExpr("nullif(id, 9) AS doc_id")
    marked = {r.row.doc_id: r.likely for r in id_filter.mark_likely(rows, ids).collect()}
    assert len(marked) == 3000 and not marked[None]
    wanted = {i for i in range(0, 3000, 3)} - {9}
    assert all(marked[i] for i in wanted) and sum(marked.values()) < len(wanted) + 5


def test_long_chains_settle(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 500), (None, 3), (7, 7), (900, 901)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_template_regions(spark):
    scan = license_scan.LicenseScanner({"t": "Use <<optional>>and copy<<end>> of <<any 2>> is <<optional>>not <<any 1>><<end>> free", "p": "mit license"})
    cases = {"use of this is free": 1, "USE and copy of it all is free!": 1, "use of is free": 1, "use and of it is free": 0, "use of a b c is free": 0,
             "use of x is not so free": 1, "use of x is so free": 0, "the MIT\nLicense; mit license": 2, "mit licenses": 0, "": 0}
    assert {text: len(list(scan.find(words(text)))) for text in cases} == cases
    with pytest.raises(ValueError):
        license_scan.TokenAutomaton("<<any 3>> license")


def test_licence_texts_count_to_their_end():
    """Every whole text fits its own template only, and none once its ending or its conditions change."""
    scan = license_scan.LicenseScanner(license_templates.TEMPLATES)
    endings = {"mit-text": "dealings in the software", "isc-text": "performance of this software", "apache-2.0-header": "limitations under the license",
               **{f"bsd-{n}-clause-text": "possibility of such damage" for n in (2, 3, 4)}}
    for label, ending in endings.items():
        text = re.sub("<<any.*?>>", "someone", re.sub("<<(optional|end)>>", "", license_templates.TEMPLATES[label]))
        found = words(text)
        assert b" ".join(found).decode().endswith(ending)
        whole = {m[0] for m in scan.find(found) if m[1:] == (0, len(found))}
        assert whole == {label}
        for changed in (found[:-1] + [b"changed"], found[:len(found) // 2] + b"no use in weapons of any kind".split() + found[len(found) // 2:]):
            assert label not in {m[0] for m in scan.find(changed)}


@pytest.mark.parametrize("name", ["gpl-2", "gpl-3", "lgpl-2.1", "lgpl-3", "apache-2.0", "mpl-2.0"])
def test_published_licences_match_with_and_without_their_appendix(name):
    label = f"{name}-text"
    text = license_templates.published_text(name)
    scan = license_scan.LicenseScanner({label: license_templates.TEMPLATES[label]})
    whole = words(f"Our licence: {text}")
    assert list(scan.find(whole)) == [(label, 2, len(whole))]
    for other in ("Street 5, Springfield", ""):  # other addresses, http instead of https
        moved = re.sub(r"51 Franklin Street.*?USA|https?://(fsf.org/|www.apache.org/licenses/)", other, text, count=1, flags=re.S)
        assert len(list(scan.find(words(moved)))) == 1
    end = "END OF TERMS AND CONDITIONS"
    if end in text:
        terms = words(text[:text.index(end)] + end)
        assert list(scan.find(terms)) == [(label, 0, len(terms))]
        assert not list(scan.find(terms[:-1]))
    for changed in (whole[:900] + [b"never"] + whole[900:], whole[:900] + whole[901:]):
        assert not list(scan.find(changed))


def test_creative_commons_notices():
    scan = license_scan.LicenseScanner({k: v for k, v in license_templates.TEMPLATES.items() if k.startswith("cc-")})
    cases = {"a taxi driver licensed under by-law 7": [], "licensed under CC BY-SA 4.0": ["cc-notice"],
             "licensed under the Creative Commons Attribution 4.0 License": ["cc-license"],
             "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 International Public License": ["cc-license"],
             "the Creative Commons Attribution of a driving License": []}
    assert {text: [m[0] for m in scan.find(words(text))] for text in cases} == cases


def test_license_places(spark):
    texts = ["Released under the MIT License. mit license", "GNU general public license, version 3", None, "", "nothing"]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert [tuple(m) for m in rows[0].matches] == [("mit-notice", 0, 5), ("mit", 3, 5), ("mit", 5, 7)]
    assert (rows[0].n_words, rows[0].covered) == (7, 7)
    assert [tuple(m) for m in rows[1].matches] == [("gpl", 1, 4)]
    assert [rows[i].matches for i in (2, 3, 4)] == [[], [], []]
    assert license_scan.scan_licenses(odd_documents(spark)).count() == len(TEXTS) + 1


@pytest.mark.parametrize("queries_per_pass", [10**6, 5])
def test_topk_equals_all_scores(spark, queries_per_pass):
    pick = np.random.default_rng(1)
    vectors = {i: [float(x) for x in pick.integers(-3, 4, 6) / 64 * (pick.random(6) < 0.4)] for i in range(120)}
    rows = [*vectors.items(), (200, None), (205, [None] * 6), (210, [float("nan")] * 6), (215, [float("inf")] * 6), (None, [0.1] * 6), (220, []), (225, [0.5])]
    vectors |= {220: [], 225: [0.5]}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(7)
    found = {}
    for r in exact_topk.search(table, F.col("vec_id") % 5 == 0, k=8, queries_per_pass=queries_per_pass).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors.items()}
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:8]
        assert found.pop(q) == [(i, -s) for s, i in scores]
    assert not found


def test_empty_tables(spark):
    none = documents(spark, TEXTS).where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(none, items).count() == 0
    assert simhash.near_duplicates(none).count() == simhash.keep_one_of_each(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert exact_topk.search(vectors, F.lit(True)).count() == 0
