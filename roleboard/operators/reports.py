"""Gold reports and the analyses built on clean rows.

Joins with per-role tables carry no broadcast hint: role names are free text
and their number is not bounded, so adaptive execution picks a broadcast only
when the measured size is below the configured threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roleboard import params
from roleboard.functions.numbers import round_half_even


def _gold(stats: DataFrame, top: DataFrame, period: str, min_jobs: int) -> DataFrame:
    return (
        stats.where(F.col("job_count") >= min_jobs)
        .join(top, "role", "left")
        .select(
            "role",
            round_half_even(F.col("avg_salary")).alias("avg_salary"),
            round_half_even(F.col("median_salary")).alias("median_salary"),
            "top_5_skills",
            "job_count",
            period,
        )
    )


def combined_output(tf_stats: DataFrame, top: DataFrame, min_jobs: int = params.MIN_JOBS) -> DataFrame:
    """Timeframe report for well-supported roles, with rounded salaries and top skills."""
    return _gold(tf_stats, top, "timeframe", min_jobs)


def monthly_output(m_stats: DataFrame, top: DataFrame, min_jobs: int = params.MIN_JOBS) -> DataFrame:
    """Monthly report for well-supported roles; aggregated before the join."""
    return _gold(m_stats, top, "active_month", min_jobs)


def _labels(df: DataFrame, as_of) -> DataFrame:
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return df.withColumn("jobs_label", F.concat(F.col("job_count").cast("string"), F.lit(" jobs"))).withColumn(
        "timeframe_label",
        F.when(F.col("timeframe") == "YTD", F.lit(f"YTD {as_of.year}")).otherwise(F.col("timeframe")),
    )


def top_roles_all(combined: DataFrame, as_of=params.DEFAULT_AS_OF, k: int = params.TOP_ROLES) -> DataFrame:
    """The ``k`` best-paid roles of every timeframe, with chart labels."""
    w = Window.partitionBy("timeframe").orderBy(F.desc("avg_salary"), F.asc("role"))
    ranked = combined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return _labels(ranked, as_of).select(
        "timeframe",
        F.col("rank").cast("int").alias("rank"),
        "role",
        "avg_salary",
        "median_salary",
        "job_count",
        "jobs_label",
        "timeframe_label",
    )


def top_roles(
    combined: DataFrame,
    timeframe: str = params.DEFAULT_TIMEFRAME,
    as_of=params.DEFAULT_AS_OF,
    k: int = params.TOP_ROLES,
) -> DataFrame:
    """The ``k`` best-paid roles of one timeframe, with chart labels."""
    return top_roles_all(combined.where(F.col("timeframe") == timeframe), as_of, k).drop("timeframe")


def role_timeframe_pivot(combined: DataFrame) -> DataFrame:
    """One row per role with its rounded mean in each timeframe side by side."""
    names = {"YTD": "ytd", "Last Month": "last_month", "Last 6 Months": "last_6_months", "Last Year": "last_year"}
    p = combined.groupBy("role").pivot("timeframe", list(params.TIMEFRAMES)).agg(F.first("avg_salary"))
    return p.select("role", *[F.col(f"`{tf}`").cast("int").alias(names[tf]) for tf in params.TIMEFRAMES])


def monthly_role_trend(m_stats: DataFrame) -> DataFrame:
    """Month-over-month change of each role's mean salary.

    The window runs over one row per (role, month), so a popular role adds
    months, not postings, to its group.
    """
    month = F.to_date(F.concat(F.col("active_month"), F.lit("-01")))
    w = Window.partitionBy("role").orderBy("_m")
    t = m_stats.withColumn("_m", month)
    prev = F.when(F.lag("_m").over(w) == F.add_months(F.col("_m"), -1), F.lag("avg_salary").over(w))
    t = t.withColumn("prev_avg_salary", prev)
    return t.select(
        "role",
        "active_month",
        "avg_salary",
        "prev_avg_salary",
        (F.lit(100.0) * (F.col("avg_salary") - F.col("prev_avg_salary")) / F.col("prev_avg_salary")).alias(
            "change_pct"
        ),
    )


def skill_demand_by_month(month_rows: DataFrame) -> DataFrame:
    """Distinct postings per active month asking for each skill."""
    return (
        month_rows.select("active_month", "uuid", F.explode("skills").alias("skill"))
        .groupBy("active_month", "skill")
        .agg(F.countDistinct("uuid").alias("postings"))
    )


def active_postings(clean: DataFrame, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Distinct postings per role that were live on the ``as_of`` day."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    day = F.lit(as_of)
    return (
        clean.where((F.col("newPostingDate") <= day) & (day <= F.col("scrape_date")))
        .groupBy("role")
        .agg(F.countDistinct("uuid").alias("live_postings"))
    )


def posting_lifetime(clean: DataFrame) -> DataFrame:
    """Days from posting to last sighting, summarised per role."""
    d = clean.select("uuid", "role", "newPostingDate", "scrape_date").distinct()
    d = d.withColumn("days", F.datediff("scrape_date", "newPostingDate"))
    return d.groupBy("role").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("days").alias("avg_days"),
        F.median("days").cast("double").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def salary_by_category(clean: DataFrame) -> DataFrame:
    """Distinct postings and their mean and median midpoint per job category."""
    d = clean.select("uuid", "categories", "salary_midpoint").distinct()
    return d.groupBy("categories").agg(
        F.countDistinct("uuid").alias("postings"),
        F.avg("salary_midpoint").alias("avg_salary"),
        F.median("salary_midpoint").cast("double").alias("median_salary"),
    )


def category_role_share(clean: DataFrame) -> DataFrame:
    """Each role's share of the distinct postings of its job category."""
    d = clean.select("uuid", "categories", "role").distinct()
    per_role = d.groupBy("categories", "role").agg(F.countDistinct("uuid").alias("postings"))
    per_cat = d.groupBy("categories").agg(F.countDistinct("uuid").alias("_total"))
    return per_role.join(per_cat, per_role["categories"].eqNullSafe(per_cat["categories"])).select(
        per_role["categories"], "role", "postings", (F.col("postings") / F.col("_total")).alias("share")
    )


def employment_type_mix(clean: DataFrame) -> DataFrame:
    """Distinct postings per role and employment type."""
    return (
        clean.select("role", "uuid", F.explode("employmentType").alias("employment_type"))
        .groupBy("role", "employment_type")
        .agg(F.countDistinct("uuid").alias("postings"))
    )


def salary_outliers(clean: DataFrame, factor: float = 3.0) -> DataFrame:
    """Postings whose midpoint is more than ``factor`` times above or below the role median."""
    d = clean.select("uuid", "role", "salary_midpoint").distinct()
    med = d.groupBy("role").agg(F.median("salary_midpoint").cast("double").alias("role_median"))
    j = d.join(med, "role")
    return j.where(
        (F.col("salary_midpoint") > F.lit(factor) * F.col("role_median"))
        | (F.col("salary_midpoint") < F.col("role_median") / F.lit(factor))
    ).select(
        "uuid", "role", "salary_midpoint", "role_median", (F.col("salary_midpoint") / F.col("role_median")).alias("ratio")
    )


def repost_groups(master_titled: DataFrame) -> DataFrame:
    """Groups of two or more postings with the same clean title, salary,
    category and skill set: the same job posted again under new ids."""
    keys = ["title_clean", "salary_minimum", "salary_maximum", "categories", "skill_set"]
    m = master_titled.withColumn("skill_set", F.array_sort(F.array_distinct("skills")))
    return (
        m.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("postings"), F.array_sort(F.collect_list("uuid")).alias("uuids"))
        .where(F.col("postings") >= 2)
    )


def skill_salary_premium(clean: DataFrame, min_postings: int = params.MIN_JOBS) -> DataFrame:
    """Per role and skill: the median midpoint of the role's postings that
    list the skill against the role's median over all its postings.

    Each posting counts once per role (a title can name a role twice) and a
    skill once per posting. Only skills listed by at least ``min_postings`` of
    the role's postings are reported, so a premium rests on enough postings.
    ``premium_pct`` is the percentage by which the skill's median exceeds the
    role's (negative when it pays less). Both medians are exact percentile
    aggregates, merged map-side, so a role with many postings only grows the
    per-value counts of its group.
    """
    p = clean.select("role", "uuid", F.col("salary_midpoint").cast("double").alias("salary_midpoint"), "skills")
    p = p.dropDuplicates(["role", "uuid"])
    per_role = p.groupBy("role").agg(
        F.count(F.lit(1)).alias("role_postings"), F.median("salary_midpoint").cast("double").alias("role_median")
    )
    per_skill = (
        p.select("role", "salary_midpoint", F.explode(F.array_distinct("skills")).alias("skill"))
        .where(F.col("skill").isNotNull())
        .groupBy("role", "skill")
        .agg(F.count(F.lit(1)).alias("postings"), F.median("salary_midpoint").cast("double").alias("median_salary"))
        .where(F.col("postings") >= min_postings)
    )
    return per_skill.join(per_role, "role").select(
        "role",
        "skill",
        "postings",
        "median_salary",
        "role_postings",
        "role_median",
        (F.lit(100.0) * (F.col("median_salary") - F.col("role_median")) / F.col("role_median")).alias("premium_pct"),
    )
