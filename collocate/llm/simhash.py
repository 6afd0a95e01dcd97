"""Near-duplicate documents by SimHash fingerprints and a self-join of binary tries.

Two fingerprints that differ in at most ``k`` of 64 bits agree in at least one of ``k + 1``
blocks of bits. For each block, fingerprints with an equal block form one trie over their other
bits. The join descends a trie in pairs of nodes, adds up the bits in which they differ, and
drops a pair as soon as it exceeds ``k``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.llm.components import connected_components
from collocate.llm.id_filter import mark_likely
from collocate.llm.texts import map_texts

SHINGLE_WORDS = 3
MAX_BITS = 2

# Fingerprints with one equal block that one trie may hold; a larger group is cut into pairs of
# subtries, which together hold every close pair.
TRIE_SIZE = 1_000_000
_SPLIT_BITS = 8

_CHUNK = 1 << 16   # shingles whose bits are counted together
_PAIRS = 1 << 20   # node pairs that are expanded together
_SIGN = np.uint64(1 << 63)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, unsigned.

    Words lie between ASCII white space; A-Z are lower-cased. Each run of ``shingle_words``
    words is hashed (XXH64, seed 42), repeats included; a bit is set if it is set in more than
    half of the hashes. A shorter text is one shingle; one without words has fingerprint zero.
    """
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = (ends - [len(w) + 1 for w in found]).tolist()
    stops = (ends[min(shingle_words, len(found)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(stops), _CHUNK):
        hashes = [digest(joined[i:j], 42) for i, j in zip(starts[at:at + _CHUNK], stops[at:at + _CHUNK])]
        octets = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the ``fingerprint`` of each text, as a signed 64-bit number."""
    def make():
        def one(text: str | None) -> tuple[int]:
            bits = fingerprint(text, shingle_words)
            return (bits - (1 << 64) if bits >> 63 else bits,)

        return one

    return map_texts(docs, make, "fingerprint long", keep=keep)


def close_pairs(values: np.ndarray, groups: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of a group that differ in at most ``max_bits`` bits.

    ``values`` are distinct unsigned fingerprints, ascending in each group; ``groups`` gives the
    first position of each group and the end. A trie node is a range of positions with a common
    prefix. Pairs of nodes descend together, bit by bit; those of one group start at its root.
    """
    first, end = groups[:-1], groups[1:]
    several = end - first > 1
    roots = np.stack([first, end, first, end, np.zeros_like(first)])[:, several]
    waiting = [(63, roots)]
    while waiting:
        bit, nodes = waiting.pop()
        if nodes.shape[1] > _PAIRS:
            half = nodes.shape[1] // 2
            waiting += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        a, a_end, b, b_end, differing = nodes
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            i, j = a[leaves], b[leaves]
            near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
            yield i[near], j[near]
            a, a_end, b, b_end, differing = nodes[:, ~leaves]
        if not len(a):
            continue
        ones = np.concatenate([[0], np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        a_one, b_one = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        children = np.concatenate([
            [a, a_one, b, b_one, differing],
            [a_one, a_end, b_one, b_end, differing],
            [a, a_one, b_one, b_end, differing + 1],
            np.stack([a_one, a_end, b, b_one, differing + 1])[:, ~same],
        ], axis=1)
        filled = (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= max_bits)
        waiting.append((bit - 1, children[:, filled]))


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give all positions that the pairs connect one label, the smallest."""
    while len(i):
        a, b = label[i], label[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def _trie_links(max_bits: int):
    """Links of sorted rows ``(trie, part, value, node)``, as few as connect the same nodes."""
    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        trie, part, value, node = (table.column(i).to_numpy() for i in range(4))
        change = np.flatnonzero((trie[1:] != trie[:-1]) | (part[1:] != part[:-1])) + 1
        label = np.arange(len(value))
        for i, j in close_pairs(value.view(np.uint64) ^ _SIGN, np.concatenate([[0], change, [len(value)]]), max_bits):
            _merge(label, i, j)
        linked = label != np.arange(len(value))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], names=["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if size >= _PAIRS:  # the last trie may go on in this batch: whole tries only
                last, trie, part = held[-1], batch.column(0)[0], batch.column(1)[0]
                if (last.column(0)[-1], last.column(1)[-1]) != (trie, part):
                    yield links(held)
                    held, size = [], 0
                else:
                    other = np.flatnonzero((batch.column(0).to_numpy() != trie.as_py()) | (batch.column(1).to_numpy() != part.as_py()))
                    if len(other):
                        yield links([*held, batch.slice(0, int(other[0]))])
                        held, size, batch = [], 0, batch.slice(int(other[0]))
            held.append(batch)
            size += batch.num_rows
        if held:
            yield links(held)

    return run


def close_links(nodes: DataFrame, max_bits: int = MAX_BITS, trie_size: int = TRIE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes whose fingerprints differ in few bits.

    ``nodes`` has distinct ``fingerprint`` values, each with an id ``node``. Of a dense group not
    every pair is returned, but enough of them to connect it; no connection is lost.
    """
    width, tries = 64 // (max_bits + 1), []
    for block in range(max_bits + 1):
        turned = F.expr(f"shiftleft(fingerprint, {block * width}) | shiftrightunsigned(fingerprint, {64 - block * width})") if block else F.col("fingerprint")
        tries.append(F.struct((F.shiftrightunsigned(turned, 64 - width) + (block << width)).alias("trie"), turned.alias("turned")))
    rows = nodes.select("node", F.explode(F.array(*tries)).alias("t")).select("t.*", "node").withColumn("part", F.lit(0))
    large = rows.groupBy("trie").count().where(F.col("count") > trie_size).select("trie").withColumn("split", F.lit(True))
    if not large.isEmpty():
        # Fewer than (max_bits + 1) * nodes / trie_size rows, so this table is small at any size.
        masks = [m for m in range(1 << _SPLIT_BITS) if m.bit_count() <= max_bits]
        prefix = F.shiftrightunsigned("turned", 64 - width - _SPLIT_BITS).bitwiseAND((1 << _SPLIT_BITS) - 1).cast("int")
        pairs = F.transform(F.lit(masks), lambda m: (m * (1 << _SPLIT_BITS) + F.least(prefix, prefix.bitwiseXOR(m)) + 1).cast("int"))
        rows = (rows.join(F.broadcast(large), "trie", "left")
                .withColumn("part", F.explode(F.when(F.col("split"), pairs).otherwise(F.array(F.lit(0))))))
    # Spark sorts signed numbers; with the sign bit turned their order is that of the bits.
    value = F.col("turned").bitwiseXOR(F.lit(-(1 << 63))).alias("value")
    return (rows.select("trie", "part", value, "node").repartition("trie", "part")
            .sortWithinPartitions("trie", "part", "value").mapInArrow(_trie_links(max_bits), "a long, b long"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, fingerprint, root`` of rows with an id; ``root`` is the smallest fingerprint of the component."""
    prints = fingerprints(docs.where("doc_id IS NOT NULL"), shingle_words).checkpoint()
    nodes = prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct().checkpoint()
    roots = connected_components(close_links(nodes, max_bits)).toDF("fingerprint", "root")
    # Only fingerprints with a link have a root of their own.
    return prints.join(roots, "fingerprint", "left").select("doc_id", "fingerprint", F.coalesce("root", "fingerprint").alias("root")).checkpoint()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; the
    component is the smallest ``doc_id`` reachable over such links, the document itself
    included. Exact copies share a fingerprint and enter the join once. Null and empty texts
    have fingerprint zero and are linked like any other. Rows without a ``doc_id`` take no part;
    repeated rows stay, and different texts with one ``doc_id`` are not linked by it.
    """
    grouped = _grouped(docs, shingle_words, max_bits)
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "root").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near-duplicates: of each component the smallest ``doc_id``.

    Columns stay as they are. Of repeated rows one stays; different texts that share a ``doc_id``
    are judged each on its own. Rows without an id are all kept, as nothing tells them apart.

    Only documents that may have to go are moved; the others are kept where they lie.
    """
    grouped = _grouped(docs, SHINGLE_WORDS, MAX_BITS)
    chosen = grouped.groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first")).select("first.*").checkpoint()
    repeated = grouped.groupBy("doc_id").count().where("count > 1").select("doc_id")
    doubtful = grouped.join(chosen, ["doc_id", "fingerprint"], "left_anti").select("doc_id").unionAll(repeated)
    marked = mark_likely(docs, doubtful)
    judged = fingerprints(marked.where("likely").select(F.col("row").alias("document"), "row.doc_id", "row.text"), keep=("document", "doc_id"))
    kept = judged.join(chosen, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return marked.where("NOT likely").select("row.*").unionAll(kept.select("document.*"))
