"""Toxicity by weak supervision: many weak voters, a label model, and a linear classifier.

Voters are groups of words and word stems that toxic texts use far more than others, and
patterns such as shouting. How often each pair of them fires is counted over all documents.
From that a generative model estimates how accurate each voter is and which of them repeat each
other, and gives every combination of votes a probability of being toxic. A linear classifier
then learns these probabilities from the words themselves.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collocate.llm import logistic
from collocate.llm.id_filter import mark_likely
from collocate.llm.texts import WordMemo, map_texts, packed, row_slices, words

# Documents, about, that the classifier is fitted on, and how many more for each rare form.
FIT_ROWS = 20_000
FORM_ROWS = 20
LEXICON_VOTERS = 12

# How much more frequent a form must be in toxic texts, and the evidence for it in natural logarithms.
ODDS = 10
GAIN = 9

# Words and stems, about, whose counts a task holds before it passes them on.
HELD_FORMS = 150_000

# Slots of the table that tells which forms are worth counting in all texts.
FORM_SLOTS = 1 << 22

# Common insults, beside which the lexicon is drawn from labelled texts.
INSULTS = """
    bastard clown coward creep disgusting dumb filth fool garbage idiot imbecile jerk loser moron parasite pathetic
    pig retard scum stupid trash ugly vermin worthless
    abschaum arschloch blödmann dumm dummkopf idiotisch versager widerlich
    abruti connard crétin débile imbécile minable ordure raté
    asqueroso basura escoria estúpido imbécil patético tonto
""".split()

PATTERNS = [
    re.compile(r"\b(?:you|you're|du|ihr|tu|vous|eres|sois)\s+(?:are\s+|bist\s+|seid\s+|es\s+|êtes\s+)?(?:an?|so|such|ein|une?|tan)\b", re.I),
    re.compile(r"[!?]{2,}"),
    re.compile(r"\w[*@#$%]{2,}\w"),
    re.compile(r"\b[^\W\d_a-zß-öø-ÿ]{4,}(?:\W+[^\W\d_a-zß-öø-ÿ]{4,}){3}"),
]


def _forms(word: bytes) -> set[bytes]:
    """A word and its stems, as initial bytes."""
    return {word} | {word[:n] + b"*" for n in (4, 5, 6) if len(word) >= n}


def _count_forms(texts: DataFrame, slots: bytes | None = None) -> DataFrame:
    """``form`` and ``n``, the number of texts that have it, for all words and stems.

    With ``slots``, forms whose slot is 0 are left out.
    """
    def counted(word: bytes) -> set[bytes]:
        return {f for f in _forms(word) if slots is None or slots[zlib.crc32(f) % FORM_SLOTS]}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms_of = WordMemo(counted, limit=2_000_000)
        counts: Counter[bytes] = Counter()

        def summed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["form", "n"])

        for batch in row_slices(batches):
            for text in batch.column(0).to_pylist():
                counts.update(set().union(*forms_of.of_all(set(words(text)))))
            if len(counts) > HELD_FORMS:
                yield summed()
                counts.clear()
        yield summed()

    return texts.select("text").mapInArrow(count, "form binary, n long").groupBy("form").agg(F.sum("n").alias("n"))


def candidate_forms(docs: DataFrame, toxic_ids: DataFrame, toxic: int, clean: int) -> list[bytes]:
    """Forms that may mark toxic texts, and common insults, from texts alone.

    ``toxic_ids`` are the documents labelled as toxic; ``toxic`` and ``clean`` say how many labels there are of
    either kind. A form that is ``ODDS`` times as frequent in toxic texts as in clean ones is also more frequent
    there than in all texts, by an amount that follows from their share. Only forms that come
    near it are candidates, so clean texts need no label here and stay where they are.
    """
    likely = mark_likely(docs, toxic_ids).where("likely").select("row.doc_id", "row.text")
    in_toxic = _count_forms(likely.join(toxic_ids, "doc_id", "left_semi")).withColumnRenamed("n", "toxic")
    share = toxic / (toxic + clean)
    excess = 0.7 / (share + (1 - share) / ODDS)
    # Without any clean text, a form gains this much by each toxic one.
    in_toxic = in_toxic.where(F.col("toxic") * float(-np.log(min(share, 0.999))) >= GAIN).checkpoint()
    slots = bytearray(FORM_SLOTS)
    for r in in_toxic.select((F.crc32("form") % FORM_SLOTS).cast("int").alias("slot")).distinct().toLocalIterator():
        slots[r.slot] = 1
    often = F.col("toxic") / toxic >= excess * F.col("n") / docs.count()
    found = in_toxic.join(_count_forms(docs, bytes(slots)), "form").where(often).select("form").collect()
    return sorted({*(bytes(r.form) for r in found), *(w.encode() for w in INSULTS)})


def draw_lexicon(forms: list[bytes], toxic_with: np.ndarray, clean_with: np.ndarray, toxic: int, clean: int) -> list[int]:
    """Positions of the forms that mark toxic texts, the best first, common insults last if no text shows them to be better.

    ``toxic_with`` and ``clean_with`` count the labelled texts that have each form. It must be ``ODDS`` times as frequent
    in toxic texts as in others, and so by more than chance: its log-likelihood gain over the
    share of toxic texts must be ``GAIN`` or more.
    """
    both, share = np.maximum(toxic_with + clean_with, 1), toxic / (toxic + clean)
    odds = (toxic_with + 0.1) / (toxic + 1) / ((clean_with + 0.1) / (clean + 1))
    gain = toxic_with * np.log(np.maximum(toxic_with, 1e-9) / both / share) + clean_with * np.log(np.maximum(clean_with, 1e-9) / both / max(1 - share, 1e-9))
    marks = np.flatnonzero((toxic_with > 0) & (odds >= ODDS) & (gain >= GAIN)).tolist()
    insults = [forms.index(w.encode()) for w in INSULTS]
    return list(dict.fromkeys([*sorted(marks, key=lambda i: (-gain[i], forms[i])), *insults]))


def _form_reader(lexicon: list[bytes]):
    """For a text: the positions of the lexicon's forms in it, in order."""
    position = {form: i for i, form in enumerate(lexicon)}
    memo = WordMemo(lambda word: [position[f] for f in _forms(word) if f in position], limit=8_000_000)
    return lambda text: sorted({i for forms in memo.of_all(set(words(text))) for i in forms})


def _voters(lexicon: list[bytes]) -> list[int]:
    """The voter of each form, as a bit.

    A word votes with its stems: insults as one voter, the others with those that mark toxic texts about as well.
    """
    ranks = {start: rank for rank, start in enumerate(dict.fromkeys(form[:4] for form in lexicon), 1)}
    ranks |= {word.encode()[:4]: 0 for word in INSULTS}
    return [1 << min(ranks[form[:4]].bit_length(), LEXICON_VOTERS - 1) for form in lexicon]


def label_model(votes: np.ndarray, rows: np.ndarray, toxic: np.ndarray, clean: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that a text is toxic, for each distinct combination of votes.

    ``votes`` has a row of zeros and ones for each combination, ``rows`` how many documents show
    it, ``toxic`` and ``clean`` how many labelled ones. Expectation and maximisation alternate:
    rates of each voter in either class, then class probabilities. A voter that does not fire
    abstains, since toxic texts of one language lack the words of the others. It counts for less
    the more it correlates with others within the classes. Last, the summed evidence is brought
    to the scale of the labels.
    """
    known = np.stack([toxic, clean]) + 0.0
    known *= rows.sum() / max(known.sum(), 1)  # the labels keep their say however many documents there are
    chance = np.where(toxic + clean > 0, (toxic + 0.1) / (toxic + clean + 1), 0.1)
    for _ in range(rounds):
        weight = np.stack([rows * chance, rows * (1 - chance)]) + known
        mass = weight.sum(axis=1) + 1e-9
        rate = (weight @ votes + 0.5) / (mass[:, None] + 1)
        repeats = np.zeros(votes.shape[1])
        for k in range(2):
            spread = votes - rate[k]
            covariance = (spread * weight[k][:, None]).T @ spread / mass[k]
            deviation = np.sqrt(np.diag(covariance)) + 1e-9
            repeats += (np.clip(covariance / np.outer(deviation, deviation), 0, 1).sum(axis=1) - 1) / 2
        trust = 1 / (1 + np.maximum(repeats, 0))
        evidence = votes * np.log(rate[0] / rate[1])
        evidence = evidence @ trust
        new = 1 / (1 + np.exp(-np.clip(evidence + np.log(mass[0] / mass[1]), -30, 30)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    seen = toxic + clean
    slope, start = logistic.fit(evidence[:, None], toxic / np.maximum(seen, 1), penalty=0.1, counts=seen)
    return 1 / (1 + np.exp(-np.clip(slope * evidence + start, -30, 30)))


@dataclass
class ToxicityModel:
    """Lexicon forms and their weights."""

    lexicon: list[bytes]
    weights: list[float]
    intercept: float

    def score(self, docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """The ``keep`` columns and ``toxicity`` from 0 to 1 of each whole text.

        Null, empty and unfamiliar texts get the score of a text without any sign. Repeated
        rows stay.
        """
        lexicon, weights, intercept = self.lexicon, np.array(self.weights), self.intercept

        def make():
            read = _form_reader(lexicon)
            return lambda text: (float(1 / (1 + np.exp(-np.clip(intercept + weights[read(text)].sum(), -30, 30)))),)

        return map_texts(docs, make, "toxicity double", keep=keep)


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels no model may see."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """A model from all documents, and from the labels of those that are not held out.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are ignored). The lexicon
    is drawn from all labelled documents, and the votes are counted over all. The classifier is
    fitted on about ``fit_rows`` documents and more with rare forms, each weighted by how many it
    stands for. Without toxic examples, the model knows no words and finds nothing toxic.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")

    seen = docs.select("doc_id").join(labels, "doc_id").groupBy("toxic").count().collect()
    toxic, clean = (sum(r["count"] for r in seen if r.toxic == t) for t in (1, 0))
    if not toxic:
        return ToxicityModel([], [], -10.0)
    candidates = candidate_forms(docs, labels.where("toxic = 1").select("doc_id").distinct(), toxic, clean)

    def make():
        forms_of = _form_reader(candidates)
        return lambda text: (forms_of(text), sum(1 << LEXICON_VOTERS + i for i, p in enumerate(PATTERNS) if text and p.search(text)))

    read = map_texts(docs, make, "found array<int>, patterns long").join(labels, "doc_id", "left").checkpoint()
    counts = np.zeros((2, len(candidates)))
    for r in read.where("toxic IS NOT NULL").select("toxic", F.explode("found").alias("form")).groupBy("toxic", "form").count().collect():
        counts[r.toxic, r.form] = r["count"]
    chosen = draw_lexicon(candidates, counts[1], counts[0], toxic, clean)
    lexicon = [candidates[i] for i in chosen]
    position = np.full(len(candidates), -1, np.int32)
    position[chosen] = np.arange(len(chosen))
    forms = F.array_sort(F.filter(F.transform("found", lambda i: F.get(F.lit(position), i)), lambda i: i >= 0))
    votes = F.aggregate("forms", F.col("patterns"), lambda bits, i: bits.bitwiseOR(F.get(F.lit(np.array(_voters(lexicon), np.int64)), i)))
    read = read.withColumn("forms", forms).withColumn("votes", votes).select("doc_id", "toxic", "forms", "votes")
    # At most 2 ** 16 combinations of votes.
    counted = read.groupBy("votes").agg(F.count("*").alias("rows"), F.expr("count_if(toxic = 1)").alias("toxic"), F.expr("count_if(toxic = 0)").alias("clean")).collect()
    combinations = np.array([r.votes for r in counted])
    votes = (combinations[:, None] >> np.arange(LEXICON_VOTERS + len(PATTERNS)) & 1).astype(float)
    chance = dict(zip(combinations.tolist(), label_model(votes, *(np.array([r[c] for r in counted], dtype=float) for c in ("rows", "toxic", "clean")))))
    # Every form is in FORM_ROWS sampled documents or more, if as many have it.
    having = {r.form: r["count"] for r in read.select(F.explode("forms").alias("form")).groupBy("form").count().collect()}
    shares = F.lit(np.array([min(1.0, FORM_ROWS / having.get(i, 1)) for i in range(len(lexicon))]))
    share = F.greatest(F.lit(min(1.0, fit_rows / max(sum(r.rows for r in counted), 1))), F.array_max(F.transform("forms", lambda i: F.get(shares, i))))
    rows = (read.withColumn("share", share).where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * F.col("share"))
            .groupBy("forms", "votes").agg(F.sum(1 / F.col("share")).alias("documents")).collect())
    weights = logistic.fit_sets([r.forms for r in rows], len(lexicon), np.array([chance[r.votes] for r in rows]), 0.05, np.array([r.documents for r in rows]))
    return ToxicityModel(lexicon, weights[:-1].tolist(), float(weights[-1]))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected as toxic, with all their columns and unchanged."""
    return fit_toxicity(docs, labels).score(packed(docs), ("document",)).where("toxicity < 0.5").select("document.*")
