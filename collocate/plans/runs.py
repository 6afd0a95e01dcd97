"""Submitted run requests: argument validation, and the job run once per valid request.

A request names a language and two thresholds. Thresholds only matter in the job's last step,
so the corpus of each language is counted and scored once. Within a decade both thresholds are
bounds on the NPMI, as the relative score is the NPMI divided by the decade's sum. A request is
then answered by how many scores lie below its bounds, which one sort of scores and bounds tells
for all requests at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.functions.scores import MIN_ABS_NPMI_SUM
from collocate.operators.ordering import number_rows


def validate_requests(requests: DataFrame) -> DataFrame:
    """``run_id, stop_list, valid`` plus the arguments.

    The stop list is 'heb' when ``lang`` equals 'heb' ignoring case (no trimming), 'eng' for any
    other language, NULL without one. A request is valid when language and both thresholds are
    present and no threshold is NaN; out-of-range thresholds and the time argument are accepted.
    """
    stop_list = F.when(F.col("lang").isNull(), F.lit(None).cast("string")) \
        .when(F.lower("lang") == "heb", F.lit("heb")).otherwise(F.lit("eng"))
    valid = (F.col("lang").isNotNull() & F.col("min_npmi").isNotNull() & F.col("min_rel_npmi").isNotNull()
             & ~F.isnan("min_npmi") & ~F.isnan("min_rel_npmi"))
    return requests.select("run_id", stop_list.alias("stop_list"), F.coalesce(valid, F.lit(False)).alias("valid"),
                           "min_npmi", "min_rel_npmi")


def values_below(values: DataFrame, bounds: DataFrame, group: str) -> DataFrame:
    """The ``bounds`` with ``below``, the number of values of their group that are smaller.

    ``values`` has the columns ``group`` and ``value``, and ``bounds`` also ``or_equal``: whether
    values equal to the bound count too. Nulls are in neither. Values and bounds are sorted
    together over many tasks, so any number of bounds costs one sort.
    """
    side = F.when(F.col("or_equal"), 2).otherwise(0)
    names = [c for c in bounds.columns if c not in (group, "value")]
    rows = values.select(group, "value", F.lit(1).alias("side"), F.lit(None).alias("bound")) \
        .unionByName(bounds.select(group, "value", side.alias("side"), F.struct(*names).alias("bound")))
    order = [F.col("value").asc(), F.col("side").asc()]
    placed = number_rows(rows, group, order, pos="place").where(F.col("bound").isNotNull())
    counted = number_rows(placed, group, [F.col("place").asc()], pos="bounds_before")
    return counted.select(group, "value", "bound.*", (F.col("place") - F.col("bounds_before")).alias("below"))


def collocations_per_request(requests: DataFrame, scores: Mapping[str, DataFrame]) -> DataFrame:
    """``run_id, decade, collocations`` for each valid request and each decade with scored pairs.

    ``scores[lang]`` holds ``decade, npmi, npmi_sum``. A pair is a collocation if its NPMI is at
    least ``min_npmi`` or its share of the decade's sum at least ``min_rel_npmi``. For a positive
    sum the lower of both bounds decides; for a negative one a share is large when the NPMI is
    small, so scores count at either end. With a sum of 0 there are no shares.
    """
    tagged = [s.select(F.struct(F.lit(lang).alias("stop_list"), "decade").alias("series"), F.col("npmi").alias("value"), "npmi_sum")
              for lang, s in scores.items()]
    values = reduce(DataFrame.unionByName, tagged)
    series = values.groupBy("series").agg(F.count("value").alias("scored"), F.max("npmi_sum").alias("npmi_sum"))
    runs = validate_requests(requests).where("valid").join(series.select("series.stop_list", "series", "scored", "npmi_sum"), "stop_list")

    share_bound = F.when(F.abs("npmi_sum") >= MIN_ABS_NPMI_SUM, F.col("min_rel_npmi") * F.col("npmi_sum"))
    at_least = F.when(F.col("npmi_sum") > 0, F.least("min_npmi", share_bound)).otherwise(F.col("min_npmi"))
    at_most = F.when(F.col("npmi_sum") < 0, share_bound)
    # Where the two ends meet, every score counts once: the upper end begins at the lower.
    low = F.struct(at_least.alias("value"), F.lit(False).alias("or_equal"), F.lit(-1).alias("sign"))
    high = F.struct(F.when(at_most < at_least, at_most).alias("value"), F.lit(True).alias("or_equal"), F.lit(1).alias("sign"))
    ends = runs.select("run_id", "series", "scored", (at_most >= at_least).alias("all"), F.explode(F.array(low, high)).alias("end")) \
        .select("run_id", "series", "scored", "all", "end.*").where(F.col("value").isNotNull())
    counted = values_below(values.where(F.col("value").isNotNull()).select("series", "value"), ends, "series")
    added = F.when(F.coalesce("all", F.lit(False)), 0).otherwise(F.col("sign") * F.col("below"))
    return counted.groupBy("run_id", "series", "scored").agg(F.sum(added).alias("added")) \
        .select("run_id", "series.decade", (F.col("scored") + F.col("added")).cast("bigint").alias("collocations"))
