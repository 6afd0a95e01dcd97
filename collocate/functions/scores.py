"""Association-score expressions: PMI, normalized PMI and the relative share of a decade's sum.

All logarithms are natural. Undefined values are NULL rather than NaN or infinity, so a NULL
score fails every threshold test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decade NPMI sum closer to zero than this has no meaningful share; rel_npmi is then NULL.
MIN_ABS_NPMI_SUM = 1e-12

# Scores are compared and ordered after rounding to this many decimals, so that mathematically
# equal scores that differ in their last bits tie.
ORDER_DECIMALS = 9


def _c(name: Column | str) -> Column:
    return F.col(name) if isinstance(name, str) else name


def pmi(c12="c12", c1="c1", c2="c2", n="n") -> Column:
    """``ln c12 + ln n - ln c1 - ln c2``."""
    return F.log(_c(c12)) + F.log(_c(n)) - F.log(_c(c1)) - F.log(_c(c2))


def npmi(c12="c12", c1="c1", c2="c2", n="n") -> Column:
    """PMI divided by ``ln n - ln c12``; NULL when ``c12 = n`` (the ratio would be 0/0)."""
    return F.when(_c(c12) != _c(n), pmi(c12, c1, c2, n) / (F.log(_c(n)) - F.log(_c(c12))))


def relative_npmi(score="npmi", score_sum="npmi_sum") -> Column:
    """``npmi / npmi_sum``; NULL when either is NULL or the sum is within 1e-12 of zero."""
    s = _c(score_sum)
    return F.when(_c(score).isNotNull() & (F.abs(s) >= MIN_ABS_NPMI_SUM), _c(score) / s)


def is_collocation(min_npmi: float, min_rel_npmi: float, score="npmi", rel="rel_npmi") -> Column:
    """Either threshold met, both inclusive, as a filter condition.

    A NULL score or share makes its comparison NULL, which a filter treats as false, so NULL
    fails its test. The plain comparisons let Parquet skip row groups by their statistics.
    """
    return (_c(score) >= F.lit(min_npmi)) | (_c(rel) >= F.lit(min_rel_npmi))


def order_key(score="npmi") -> Column:
    """The score rounded for ordering and tie detection."""
    return F.round(_c(score), ORDER_DECIMALS)
