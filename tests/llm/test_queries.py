"""Every column of the ready-made corpus queries against plain computations over whole tables."""

import hashlib
import os
import re
import struct
import zlib
from base64 import b32encode, b64decode
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from collocate.llm import queries, site_quality
from collocate.llm.byte_bpe import SPLIT_PATTERN

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in queries.read(spark, tables, "documents").select("doc_id", "text").collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows_of(frame, key="doc_id"):
    rows = frame.collect()
    found = {r[key]: tuple(r) for r in rows}
    assert len(found) == len(rows)
    return found


def sha256(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_benchmark_contamination(spark, tables, texts):
    windows = defaultdict(set)
    for r in queries.read(spark, tables, "benchmark").collect():
        item = WORD.findall(lower(r.text))
        n = min(13, len(item))
        for at in range(len(item) - n + 1 if n else 0):
            windows[tuple(item[at:at + n])].add(r.item_id)
    expected = {}
    for doc_id, text in texts.items():
        found, hit, items = WORD.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for at in range(len(found) - n + 1):
                if ids := windows.get(tuple(found[at:at + n])):
                    hit.update(range(at, at + n))
                    items |= ids
        expected[doc_id] = (doc_id, len(found), len(hit), len(items), sha256(",".join(sorted(map(str, items)))), len(hit) > 0 and 20 * len(hit) >= len(found))
    assert rows_of(queries.benchmark_contamination(spark, tables)) == expected
    assert any(r[5] for r in expected.values())


@needs_tokenizers
def test_token_sequence_files(spark, tables, texts):
    whole, start, expected = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json")), 0, {}
    for doc_id in sorted(texts):
        ids = whole.encode(texts[doc_id], add_special_tokens=False).ids + [0]
        expected[doc_id] = doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    found = queries.token_sequence_files(spark, tables).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert rows_of(found) == expected


def test_near_duplicate_components(spark, tables, texts):
    prints = {}
    for doc_id, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64)
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    ids = np.array(sorted(prints))
    values = np.array([prints[i] for i in ids], dtype=np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    component = ids.copy()
    while (component != (lowest := np.where(near, component[None, :], ids.max()).min(axis=1))).any():
        component = lowest
    expected = {int(i): (int(i), f"{prints[int(i)]:016x}", int(c)) for i, c in zip(ids, component)}
    assert rows_of(queries.near_duplicate_components(spark, tables)) == expected


@needs_tokenizers
def test_byte_bpe_roundtrip(spark, tables, texts):
    with open(queries.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    whole = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for doc_id, text in texts.items():
        ids = whole.encode_ordinary(text)
        expected[doc_id] = doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text)
    assert rows_of(queries.byte_bpe_roundtrip(spark, tables)) == expected


def test_toxicity_scores(spark, tables, texts):
    toxic = {r.doc_id: r.toxic for r in queries.read(spark, tables, "labels").collect()}
    found = rows_of(queries.toxicity_scores(spark, tables))
    assert found.keys() == texts.keys()
    for doc_id, held_out, score, predicted in found.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)
    judged = [(bool(toxic[i]), bool(r[3])) for i, r in found.items() if r[1] and toxic.get(i) is not None]
    assert sum(a == b for a, b in judged) >= 0.9 * len(judged)


def test_exact_neighbours(spark, tables):
    vectors = {r.vec_id: np.floor(64 * np.array(r.embedding, dtype=float)).astype(int) for r in queries.read(spark, tables, "embeddings").collect()
               if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()}
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids])
    expected = set()
    for q in (i for i in ids if i % 20 == 0):
        best = sorted((-int(s), i) for s, i in zip(matrix @ vectors[q], ids) if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    rows = queries.exact_neighbours(spark, tables).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_license_wordings(spark, tables, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = rows_of(queries.license_wordings(spark, tables))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        said = WORD.findall(lower(text))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(said)) if said[at:at + len(phrase.split())] == phrase.split()]
        starts, labels = [at for at, _ in places], {label for _, label in places}
        row = found[doc_id]
        assert row[1:6] == (len(said), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        every = row[6].split(",") if row[6] else []
        assert labels <= set(every) and every == sorted(set(every)) and 0 <= row[7] <= 1


@needs_tokenizers
def test_token_lengths(spark, tables, texts):
    whole = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    counts = {i: len(whole.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    found = queries.token_lengths(spark, tables).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert rows_of(found) == {i: (i, len(t.encode()), counts[i], counts[i] > 2048) for i, t in texts.items()}


def test_archived_pages(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in queries.read(spark, tables, "pages").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    expected = {i: (i, len(p), b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[p] == i else "revisit", None if first[p] == i else first[p])
                for i, p in pages.items()}
    assert rows_of(queries.archived_pages(spark, tables), "page_id") == expected


def test_quality_of_unseen_documents(spark, data_dir):
    """Labels of a fifth of the documents are kept from the model and only compared with its scores."""
    docs, labels = (queries.read(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    unseen = "crc32(cast(doc_id AS string)) % 5 = 0"
    found = rows_of(site_quality.score_sites(docs, labels.where(f"NOT {unseen}")).select("doc_id", "score", "keep"))
    assert len(found) == docs.count() and all(0 <= score <= 1 and keep == (score >= 0.5) for _, score, keep in found.values())
    judged = [r.quality == found[r.doc_id][2] for r in labels.where(unseen).where("quality IS NOT NULL").collect()]
    assert len(judged) > 50 and sum(judged) >= 0.9 * len(judged)


def test_surrogates_leave_no_addresses(spark, tables, texts, monkeypatch):
    monkeypatch.setenv("SURROGATE_KEY", "made up for the test")
    found = rows_of(queries.personal_data_surrogates(spark, tables))
    assert found.keys() == texts.keys()
    mail = re.compile(r"[a-z0-9.]+@[a-z0-9.-]+\.[a-z]{2,}")
    originals = {m for t in texts.values() for m in mail.findall(t)}
    assert originals and not originals & {m for r in found.values() for m in mail.findall(r[1] or "")}
    for doc_id, text, n_replaced, kinds in found.values():
        assert n_replaced == sum(kinds.values()) and (n_replaced > 0 or (text or "") == texts[doc_id])


@needs_tokenizers
def test_pipeline_encodes_what_its_stages_keep(spark, tables, texts):
    kept = corpus_pipeline.run(spark, tables).collect()
    assert 0 < len(kept) < len(texts) and {r.doc_id for r in kept} <= texts.keys()
    assert len({r.doc_id for r in kept}) == len(kept)
