"""Benchmark decontamination: which documents repeat passages of held-out test items.

A multi-pattern search by Wu and Manber, over words instead of letters. Every run of 13 words
of an item is a pattern; a shorter item is one pattern. A table of two-word blocks says how far
the search may jump, so that most of a clean document is never compared. Where a block ends a
pattern, its bucket holds the candidates, and the whole wording is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collocate.llm.id_filter import mark_likely
from collocate.llm.texts import map_texts, packed, words

WINDOW = 13

# Most bytes of item texts whose tables one task holds (about 50 bytes of table for each).
# More items are searched in several passes over the documents.
ITEM_BYTES = 4_000_000


class ShiftTable:
    """Patterns of similar length: jumps by block, and the patterns by their ``reach``-th word."""

    def __init__(self, reach: int) -> None:
        self.reach = reach  # words of each pattern that the jumps are based on
        self.lag = min(reach, 2) - 1
        self.shifts: dict[int, int] = {}
        self.buckets: dict[int, dict[bytes, set]] = {}
        self.lengths: set[int] = set()

    def add(self, item: list[bytes], length: int, item_id: object) -> None:
        """All runs of ``length`` words of the item."""
        last = self.reach - 1
        self.lengths.add(length)
        for end in range(self.lag, len(item) - length + self.reach):
            block = hash((item[end - self.lag], item[end]))
            self.shifts[block] = min(self.shifts.get(block, last), max(0, last - end))
            if end >= last:
                wording = b" ".join(item[end - last:end - last + length])
                self.buckets.setdefault(block, {}).setdefault(wording, set()).add(item_id)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, int, set]]:
        """Start, end and item ids of each occurrence."""
        far, lag, end = self.reach - self.lag, self.lag, self.reach - 1
        shift = self.shifts.get
        while end < len(text):
            block = hash((text[end - lag], text[end]))
            if jump := shift(block, far):
                end += jump
                continue
            start = end - self.reach + 1
            for length in self.lengths:
                if items := self.buckets[block].get(b" ".join(text[start:start + length])):
                    if start + length <= len(text):
                        yield start, start + length, items
            end += 1


def shift_tables(items: list[tuple[object, str | None]], window: int) -> list[ShiftTable]:
    """One table for full windows, and one for short items of each power of two of words."""
    by_reach: dict[int, ShiftTable] = {}
    for item_id, text in items:
        if item := words(text):
            length = min(window, len(item))
            reach = length if length == window else 1 << length.bit_length() - 1
            by_reach.setdefault(reach, ShiftTable(reach)).add(item, length, item_id)
    return list(by_reach.values())


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                  window: int = WINDOW, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """For every document: ``n_words``, the word ``spans`` that repeat items, and the ``items``.

    ``benchmark`` has ``item_id`` and ``text``. ``keep`` names document columns to carry along.
    Spans are disjoint, end exclusive, in words from 0. A null or empty text has no words and
    no spans; an item without words matches nothing, and a null item id is not listed although
    its words count. Repeated documents give repeated rows, repeated items one id.

    Items go to the tasks in blocks of at most about ``item_bytes`` each, and every block needs a
    pass over the documents. With several, each saves what it found before the items of the next
    are fetched; documents without passages are not moved when the results are put together.
    """
    benchmark = benchmark.select("item_id", "text")
    fields = T.StructType.fromDDL("n_words long, spans array<struct<start:int,end:int>>")
    fields = fields.add("items", T.ArrayType(benchmark.schema["item_id"].dataType))
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // item_bytes + 1

    def search(block: int, keep: tuple[str, ...]) -> DataFrame:
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [tuple(r) for r in mine.distinct().collect()]  # bounded by item_bytes

        def make():
            tables = shift_tables(items, window)

            def find(text: str | None) -> tuple:
                found = words(text)
                hits = [hit for table in tables for hit in table.find(found)]
                ids = set().union(*(h[2] for h in hits)) - {None}
                return len(found), _merged([h[:2] for h in hits]), sorted(ids)

            return find

        return map_texts(docs, make, fields, keep=keep)

    if blocks == 1:
        return search(0, keep)
    digest = F.sha2("text", 256).alias("text_digest")
    kept = docs.select(F.struct(*keep).alias("kept"), digest, "text")
    hits = reduce(DataFrame.unionAll, (search(b, ("text",)).where(F.size("spans") > 0).select(digest, "spans", "items").checkpoint()
                                       for b in range(blocks)))
    # A text has the same result in a pass wherever it stands, so a set holds one for each pass.
    hits = hits.groupBy("text_digest").agg(F.flatten(F.collect_set("spans")).alias("spans"),
                                           F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    counted = map_texts(kept, lambda: lambda text: (len(words(text)),), "n_words long", keep=("kept", "text_digest"))
    marked = mark_likely(counted, hits, "text_digest")
    none = [F.array().cast(fields[c].dataType).alias(c) for c in ("spans", "items")]
    clean = marked.where("NOT likely").select("row.kept.*", "row.n_words", *none)
    likely = marked.where("likely").select("row.*").join(hits, "text_digest", "left")
    return clean.unionAll(likely.select("kept.*", "n_words", F.coalesce(_disjoint(F.col("spans")), none[0]).alias("spans"),
                                        F.coalesce("items", none[1]).alias("items")))


def _disjoint(spans: Column) -> Column:
    """The union of overlapping spans."""
    merge = F.udf(lambda s: s and _merged([tuple(x) for x in s]), "array<struct<start:int,end:int>>", useArrow=True)
    return merge(spans)


def words_hit() -> Column:
    """How many words of a document lie in the ``spans`` of ``find_passages``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated() -> Column:
    """Whether repeated passages make up at least a twentieth of a document's words."""
    return (words_hit() > 0) & (20 * words_hit() >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The documents that are not contaminated, with all their columns and unchanged."""
    found = find_passages(packed(docs), benchmark, keep=("document",), item_bytes=item_bytes)
    return found.where(~is_contaminated()).select("document.*")
