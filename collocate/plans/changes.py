"""Change feed of the report: the pairs that become or stop being collocations with each day's loads.

A day's report covers every record loaded up to that day. New records change the totals of their
decade and with them all its scores, while other decades keep their report. The feed therefore
scores, for each day, the decades that the day added to. One pass does so for many days: a pair meets
the totals of its words on all of them at once, and each score is compared with the one before. The
feed stores what a day adds and what it changes, never a day's whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collocate.functions import scores as S
from collocate.operators import scoring
from collocate.operators.joins import checked_broadcast, join_group_totals
from collocate.sources import paths, staging

PAIR = ("decade", "w1", "w2")
# Days scored in one pass, which bounds how wide the rows of words and pairs become.
PASS_DAYS = 32
COUNTS_SCHEMA = T.StructType([
    T.StructField("day", T.LongType()), T.StructField("decade", T.IntegerType()),
    T.StructField("w1", T.StringType()), T.StructField("w2", T.StringType()),
    T.StructField("match_count", T.LongType()),
])
CHANGES_SCHEMA = T.StructType([
    T.StructField("load_day", T.DateType()), T.StructField("decade", T.IntegerType()),
    T.StructField("w1", T.StringType()), T.StructField("w2", T.StringType()),
    T.StructField("change", T.StringType()), T.StructField("npmi", T.DoubleType()),
])


class ReportFeed:
    """A stored change feed under ``root``, extended by ``load`` and then ``update``.

    ``counts`` holds the pair counts that each day added, one folder for each call of ``load``;
    ``changes`` has one folder for each day. Folders count once their write has committed, so an
    ``update`` that was stopped goes on with the first day it has not finished.
    """

    def __init__(self, spark: SparkSession, root: str, min_npmi: float = 0.5, min_rel_npmi: float = 0.2):
        self.spark, self.root = spark, root.rstrip("/")
        self.min_npmi, self.min_rel_npmi = min_npmi, min_rel_npmi

    def _complete(self, part: str) -> list[str]:
        folders = [f"{self.root}/{part}/{n}" for n in paths.list_names(self.spark, f"{self.root}/{part}")]
        return [f for f in folders if paths.is_complete(self.spark, f)]

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        found = self._complete(part)
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def changes(self) -> DataFrame:
        """``load_day, decade, w1, w2, change, npmi`` of all days so far.

        ``change`` is 'added' for a pair that is in the day's report but not in the one before, and
        'removed' for the reverse; ``npmi`` is its score that day.
        """
        return self._read("changes", CHANGES_SCHEMA)

    def load(self, records: DataFrame) -> None:
        """Add kept records ``day, decade, w1, w2, match_count`` of days after all those loaded before."""
        daily = records.groupBy("day", *PAIR).agg(F.sum("match_count").alias("match_count"))
        last = self._read("counts", COUNTS_SCHEMA).agg(F.max("day")).first()[0]
        if last is not None and not records.where(F.col("day") <= last).isEmpty():
            raise ValueError(f"days up to {last} are in the feed already")
        # In order of days, so that a reader can skip the row groups of later ones.
        daily = daily.select(*COUNTS_SCHEMA.names).repartitionByRange("day", F.xxhash64("w1", "w2")).sortWithinPartitions("day")
        staging.save_table(daily, staging.free_attempt(self.spark, f"{self.root}/counts/part"))

    def update(self) -> None:
        """Work out the changes of every loaded day that has none yet; each day is stored on its own, in order."""
        done = {f.rsplit("/", 1)[1].split(".")[0] for f in self._complete("changes")}
        added = self._read("counts", COUNTS_SCHEMA)
        days = [d for (d,) in added.select("day").distinct().orderBy("day").collect() if str(d) not in done]  # one number for each day
        for at in range(0, len(days), PASS_DAYS):
            part = days[at:at + PASS_DAYS]
            found = self._changes_of(added.where(F.col("day") <= part[-1]), part[0]).persist()
            for day in part:
                self._update_day(found, day)
            found.unpersist()

    def _update_day(self, found: DataFrame, day: int) -> None:
        load_day = F.date_from_unix_date(F.lit(day).cast("int"))
        rows = found.where(F.col("day") == day).select(load_day.alias("load_day"), *PAIR, "change", "npmi").coalesce(1)
        staging.save_table(rows, staging.free_attempt(self.spark, f"{self.root}/changes/{day}"))

    def _changes_of(self, added: DataFrame, first: int) -> DataFrame:
        """``day, decade, w1, w2, change, npmi`` of the days from ``first`` on, given all records up to the last of them."""
        # What was there before the first day counts as one day more.
        steps = added.withColumn("day", F.greatest("day", F.lit(first - 1)))
        days, few = checked_broadcast(steps.where(F.col("day") >= first).groupBy("decade").agg(F.array_sort(F.collect_set("day")).alias("days")))

        def per_decade(table: DataFrame) -> DataFrame:
            return F.broadcast(table) if few else table

        def by_day(keys: list[str], name: str) -> DataFrame:
            """The occurrences of each key up to each of its decade's days, as an array, and its number of rows."""
            daily = steps.groupBy(*keys, "day").agg(F.sum("match_count").alias("n"), F.count(F.lit(1)).alias("rows"))
            listed = daily.groupBy(*keys).agg(F.collect_list(F.struct("day", "n")).alias("steps"), F.sum("rows").alias("rows"))
            upto = F.transform("days", lambda d: F.aggregate("steps", F.lit(0).cast("bigint"), lambda n, s: n + F.when(s.day <= d, s.n).otherwise(0)))
            return listed.join(per_decade(days), "decade").select(*keys, upto.alias(name), "rows")

        pairs = by_day(list(PAIR), "c12").drop("rows")
        stats = join_group_totals(pairs, by_day(["decade", "w1"], "c1"), ["decade", "w1"])
        stats = join_group_totals(stats, by_day(["decade", "w2"], "c2"), ["decade", "w2"])
        stats = stats.join(per_decade(by_day(["decade"], "n").drop("rows").join(per_decade(days), "decade")), "decade").persist()

        each = stats.select("decade", F.explode(F.arrays_zip("days", "c12", "c1", "c2", "n")).alias("at")) \
            .select("decade", F.col("at.days").alias("day"), "at.c12", "at.c1", "at.c2", "at.n").where("c12 > 0")
        sums = scoring.npmi_scores(each).groupBy("decade", "day").agg(F.sum("npmi").alias("npmi_sum")).checkpoint()
        in_order = F.array_sort(F.collect_list(F.struct("day", "npmi_sum")))["npmi_sum"].alias("npmi_sum")
        stats = stats.join(per_decade(sums.groupBy("decade").agg(in_order)), "decade")

        if self._complete("changes"):
            before = self.changes().groupBy(*PAIR).agg(F.max_by("change", "load_day").alias("last")).where("last = 'added'")
            stats = stats.join(before, list(PAIR), "left").withColumn("last", F.col("last").isNotNull())
        else:
            stats = stats.withColumn("last", F.lit(False))
        at = stats.select(*PAIR, "last", F.arrays_zip("days", "c12", "c1", "c2", "n", "npmi_sum").alias("at"))
        steps_of_pair = F.transform("at", lambda now, i: F.struct(now.alias("now"), F.when(i > 0, F.get("at", i - 1)).alias("past")))
        rows = at.select(*PAIR, "last", F.explode(steps_of_pair).alias("step")).select(*PAIR, "last", "step.*").where("now.c12 > 0")
        rows = self._listed(self._listed(rows, "past"), "now")
        was = F.when(F.col("past").isNull(), F.col("last")).otherwise(F.col("past_listed"))
        return rows.where(F.col("now_listed") != was) \
            .select(F.col("now.days").alias("day"), *PAIR, F.when(F.col("now_listed"), "added").otherwise("removed").alias("change"), "npmi")

    def _listed(self, rows: DataFrame, at: str) -> DataFrame:
        """Add ``npmi`` of the pair's counts ``at`` a day, and whether they put it in that day's report."""
        scored = scoring.relative_npmi(scoring.npmi_scores(rows.withColumns({c: F.col(f"{at}.{c}") for c in ("c12", "c1", "c2", "n", "npmi_sum")})))
        listed = (F.col("c12") > 0) & S.is_collocation(self.min_npmi, self.min_rel_npmi)
        return scored.withColumn(f"{at}_listed", F.coalesce(listed, F.lit(False)))


def report_changes(records: DataFrame, out_dir: str) -> DataFrame:
    """The feed of all days of ``records``, stored under ``out_dir``; see ``ReportFeed``."""
    feed = ReportFeed(records.sparkSession, out_dir)
    feed.load(records)
    feed.update()
    return feed.changes()
