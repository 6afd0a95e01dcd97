"""The collocation job: kept bigrams to the ordered collocations of each decade.

Four steps, each ending with a written table under the job's output folder:

1. ``counts`` -- ``c12`` per ordered pair and decade (the only pass over the input);
   ``first_words``, ``second_words`` -- each word's total in that position and its number of pairs;
   ``totals`` -- ``n`` (and the number of pairs) per decade, from the first-word totals;
2. ``stats``  -- ``c1``, the second word's total ``c2`` and the decade total ``n`` attached;
3. ``scores`` -- PMI, NPMI, the decade NPMI sum and the relative NPMI;
4. ``collocations`` -- pairs meeting either threshold, numbered in report order (``pos``);
   ``report`` -- text lines ``decade w1 w2 npmi``, one folder per decade, in order.
   Both lie in a folder named after the thresholds.

Every step reads the previous step's table, so a stopped job restarted with ``resume=True``
reuses each complete table and recomputes only what is missing; an interrupted (incomplete)
table is never read. Resumed with other thresholds, only step 4 runs; another period is refused.
Without ``resume`` an existing output folder is refused.

Shuffles: the pair count, the two word totals (each a partial aggregate), and one join per word
total, which splits hot words over several tasks. Per-decade values are broadcast after the
decade count is checked; if there are too many decades they are joined by shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions.scores import order_key
from collocate.operators import counts, ordering, scoring
from collocate.operators.joins import BROADCAST_MAX_ROWS, HOT_ROWS, checked_broadcast, join_group_totals
from collocate.sources import paths, report, staging

DEFAULT_MIN_NPMI = 0.5
DEFAULT_MIN_REL_NPMI = 0.2

# Steps whose result depends on the thresholds.
SELECTION_STEPS = ("collocations", "report")


class CollocationJob:
    """One run of the job over ``bigrams`` (``decade, w1, w2, match_count``).

    ``period`` names the time column (``decade``; ``year`` for the per-year variant). Step
    results are computed on first use and memoized; ``run()`` performs all four steps.
    """

    def __init__(self, bigrams: DataFrame, out_dir: str, *, min_npmi: float = DEFAULT_MIN_NPMI,
                 min_rel_npmi: float = DEFAULT_MIN_REL_NPMI, period: str = "decade",
                 resume: bool = False, hot_rows: int = HOT_ROWS,
                 broadcast_max_rows: int = BROADCAST_MAX_ROWS):
        self.spark = bigrams.sparkSession
        self.out_dir = out_dir.rstrip("/")
        if not resume and paths.exists(self.spark, self.out_dir):
            raise FileExistsError(f"output path exists: {self.out_dir}")
        self.bigrams = bigrams
        self.min_npmi = min_npmi
        self.min_rel_npmi = min_rel_npmi
        self.period = period
        self.resume = resume
        self.hot_rows = hot_rows
        self.broadcast_max_rows = broadcast_max_rows
        self._tables: dict[str, DataFrame] = {}
        self._small_periods: bool | None = None
        self._written: dict[str, str] = {}
        self._numbered: DataFrame | None = None

    # -- helpers ---------------------------------------------------------------------------
    def path(self, table: str) -> str:
        if table in SELECTION_STEPS:
            return f"{self.out_dir}/npmi-{float(self.min_npmi)}-rel-{float(self.min_rel_npmi)}/{table}"
        return f"{self.out_dir}/{table}"

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            base = self.path(name)
            if self.resume:
                done = staging.complete_attempt(self.spark, base)
                if done is not None:
                    table = self.spark.read.parquet(done)
                    if self.period not in table.columns:
                        raise ValueError(f"{done} was not made for each {self.period}")
                    self._tables[name] = table
                    return table
            self._tables[name] = staging.stage(build(), base, resume=self.resume)
        return self._tables[name]

    def per_period(self, table: DataFrame) -> DataFrame:
        """Broadcast a per-period table when the period count is within the checked bound."""
        if self._small_periods is None:
            _, self._small_periods = checked_broadcast(self.totals().select(self.period),
                                                       self.broadcast_max_rows)
        return F.broadcast(table) if self._small_periods else table

    # -- step 1 ----------------------------------------------------------------------------
    def counts(self) -> DataFrame:
        """``period, w1, w2, c12``: the only step that reads the input; everything after reads this."""
        return self._stage("counts", lambda: counts.pair_counts(self.bigrams, self.period))

    def first_word_totals(self) -> DataFrame:
        """``period, w1, c1, rows``: first-word totals and how many pairs each word begins."""
        return self._stage("first_words",
                           lambda: counts.first_word_counts(self.counts(), self.period, with_rows=True))

    def second_word_totals(self) -> DataFrame:
        """``period, w2, c2, rows``: second-word totals and how many pairs each word ends."""
        return self._stage("second_words",
                           lambda: counts.second_word_counts(self.counts(), self.period, with_rows=True))

    def totals(self) -> DataFrame:
        """``period, n, pairs``: kept bigram occurrences and distinct pairs per period."""
        def build():
            return self.first_word_totals().groupBy(self.period).agg(
                F.sum("c1").alias("n"), F.sum("rows").alias("pairs"))
        return self._stage("totals", build)

    def pairs(self) -> DataFrame:
        """``period, w1, w2, c12, c1`` (a view over the step-1 tables, not saved on its own)."""
        return join_group_totals(self.counts(), self.first_word_totals(), [self.period, "w1"],
                                 hot_rows=self.hot_rows).select(self.period, "w1", "w2", "c12", "c1")

    # -- step 2 ----------------------------------------------------------------------------
    def stats(self) -> DataFrame:
        """``period, w1, w2, c12, c1, c2, n``."""
        def build():
            with_c2 = join_group_totals(self.pairs(), self.second_word_totals(), [self.period, "w2"],
                                        hot_rows=self.hot_rows)
            n = self.per_period(self.totals().select(self.period, "n"))
            return with_c2.join(n, self.period) \
                .select(self.period, "w1", "w2", "c12", "c1", "c2", "n")
        return self._stage("stats", build)

    # -- step 3 ----------------------------------------------------------------------------
    def scores(self) -> DataFrame:
        """``stats`` columns plus ``pmi, npmi, npmi_sum, rel_npmi``."""
        def build():
            scored = scoring.npmi_scores(scoring.pmi_scores(self.stats()))
            sums = self.per_period(scoring.decade_npmi_sum(scored, self.period))
            return scoring.relative_npmi(scoring.attach_npmi_sum(scored, sums, self.period)) \
                .select(self.period, "w1", "w2", "c12", "c1", "c2", "n", "pmi", "npmi",
                        "npmi_sum", "rel_npmi")
        return self._stage("scores", build)

    def collocation_set(self) -> DataFrame:
        """Unordered collocations ``period, w1, w2, npmi`` (no step table of its own)."""
        return scoring.collocation_filter(self.scores(), self.min_npmi, self.min_rel_npmi) \
            .select(self.period, "w1", "w2", "npmi")

    # -- step 4 ----------------------------------------------------------------------------
    def collocations(self) -> DataFrame:
        """``period, w1, w2, npmi, pos``, with ``pos`` numbered from 1 per period in report order."""
        def build():
            # Make sure the period bound is checked before numbering broadcasts per-task offsets.
            self.per_period(self.totals())
            scored = self.collocation_set().withColumn("_score", order_key())
            self._numbered = ordering.number_rows(scored, self.period,
                                                  ordering.report_order("_score", rounded=True)) \
                .select(self.period, "w1", "w2", "npmi", F.col("pos").cast("bigint"))
            return self._numbered
        return self._stage("collocations", build)

    def write_report(self) -> str:
        """Write the text report (step 4) unless a complete one exists; returns its path."""
        if "report" in self._written:
            return self._written["report"]
        base = self.path("report")
        done = staging.complete_attempt(self.spark, base) if self.resume else None
        if done is None:
            done = staging.free_attempt(self.spark, base) if self.resume else base
            table = self.collocations()
            if self._numbered is not None:
                # Numbered in this run: rows are still range-partitioned in report order.
                report.write_report(self._numbered, done, self.period, range_partitioned=True)
            else:
                report.write_report(table, done, self.period)
        self._written["report"] = done
        return done

    def run(self) -> DataFrame:
        """All four steps; returns the ranked collocations ordered by period and ``pos``."""
        self.write_report()
        return self.collocations().orderBy(self.period, "pos")

