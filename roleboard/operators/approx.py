"""One-pass sketch versions of the salary and skill reports for very large inputs.

Exact medians and distinct counts keep every distinct value of a group in
memory; these variants keep a fixed-size sketch per group instead, and the
sketches merge on the map side like any partial aggregate:

* distinct postings: a HyperLogLog sketch (``hll_sketch_agg``); at
  ``lg_k = 16`` the relative standard error is about 0.4%, and small groups
  stay in the sketch's exact list mode;
* medians: ``percentile_approx`` with rank error ``1 / accuracy``;
* top skills: a frequent-items sketch (``approx_top_k``) whose count error is
  at most about ``3.5 / tracked`` of the role's skill items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roleboard import params
from roleboard.operators import periods

HLL_LG_K = 16
MEDIAN_ACCURACY = 10_000
TRACKED_ITEMS = 10_000


def approx_distinct(c: Column, lg_k: int = HLL_LG_K) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def _approx_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.avg("salary_midpoint").alias("avg_salary"),
        F.percentile_approx("salary_midpoint", 0.5, MEDIAN_ACCURACY).cast("double").alias("median_salary"),
        approx_distinct(F.col("uuid")).alias("job_count"),
    )


def approx_timeframe_stats(clean: DataFrame, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Timeframe statistics with an approximate median and posting count."""
    return _approx_stats(periods.timeframe_month_rows(clean, as_of), ["timeframe", "role"])


def approx_monthly_postings(month_rows: DataFrame) -> DataFrame:
    """Approximate distinct postings per active month and role."""
    return month_rows.groupBy("active_month", "role").agg(approx_distinct(F.col("uuid")).alias("postings"))


def approx_top_skills(clean: DataFrame, k: int = params.TOP_SKILLS, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Each role's ``k`` most listed skills from one frequent-items sketch per role."""
    items = clean.select("role", F.explode("skills").alias("skill")).where(F.col("skill").isNotNull())
    top = items.groupBy("role").agg(F.expr(f"approx_top_k(skill, {k}, {tracked})").alias("t"))
    return top.select("role", F.transform("t", lambda x: x["item"]).alias("skills"))
