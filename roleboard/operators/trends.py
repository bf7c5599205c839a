"""How skill demand, hiring and pay move over time.

Reports by month count a posting in every month it was active (see
:mod:`roleboard.operators.periods`), so they line up with the monthly report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roleboard import params
from roleboard.functions.dates import month_text
from roleboard.functions.numbers import salary_midpoint
from roleboard.operators.periods import with_month


def skill_trend_by_role(clean: DataFrame) -> DataFrame:
    """Month-over-month change of the share of a role's postings that ask for each skill.

    ``share`` is the fraction of the role's distinct postings in the month
    that list the skill. ``prev_share`` is the same fraction in the month
    before; it is 0 when the role had postings then but none asked for the
    skill, and null when the role had no postings that month. A skill asked
    for last month but not this month shows up with ``share`` 0, so drops are
    reported as well as rises. Null skill names are left out.

    Every step is an aggregate: the previous month is matched by emitting
    each count once for its own month and once for the next, then summing,
    so no window runs over a role's postings and a hot role only adds rows
    to hash-partitioned aggregates.
    """
    rows = with_month(clean.select("role", "uuid", "skills", "newPostingDate", "scrape_date"))
    totals = rows.groupBy("role", "_month").agg(F.countDistinct("uuid").alias("n"))
    counts = (
        rows.select("role", "_month", "uuid", F.explode(F.array_distinct("skills")).alias("skill"))
        .where(F.col("skill").isNotNull())
        .groupBy("role", "_month", "skill")
        .agg(F.countDistinct("uuid").alias("n"))
    )

    def this_and_next(df: DataFrame, keys: list[str]) -> DataFrame:
        # (month, n, null) and (month + 1, null, n), summed per key and month.
        none = F.lit(None).cast("long")
        both = F.explode(
            F.array(
                F.struct(F.col("_month").alias("m"), F.col("n").alias("cur"), none.alias("prev")),
                F.struct(F.add_months("_month", 1).alias("m"), none.alias("cur"), F.col("n").alias("prev")),
            )
        )
        return (
            df.select(*keys, both.alias("e"))
            .groupBy(*keys, F.col("e.m").alias("_month"))
            .agg(F.sum("e.cur").alias("cur"), F.sum("e.prev").alias("prev"))
        )

    t = this_and_next(totals, ["role"]).where(F.col("cur").isNotNull())
    s = this_and_next(counts, ["role", "skill"])
    t = t.select("role", "_month", F.col("cur").alias("role_postings"), F.col("prev").alias("prev_role_postings"))
    j = s.join(t, ["role", "_month"])
    postings = F.coalesce(F.col("cur"), F.lit(0).cast("long"))
    share = postings / F.col("role_postings")
    prev_share = F.when(
        F.col("prev_role_postings").isNotNull(),
        F.coalesce(F.col("prev"), F.lit(0).cast("long")) / F.col("prev_role_postings"),
    )
    return j.select(
        "role",
        month_text(F.col("_month")).alias("active_month"),
        "skill",
        postings.alias("postings"),
        "role_postings",
        share.alias("share"),
        prev_share.alias("prev_share"),
        (share - prev_share).alias("share_change"),
    )


def level_salary_bands(clean: DataFrame) -> DataFrame:
    """Salary midpoint quartiles per position level and active month.

    Clean rows repeat a posting once per role; the bands count each posting
    once. Quartiles are exact and interpolated between neighbouring values,
    computed with Spark's ``percentile`` aggregate, which keeps one count per
    distinct salary and so merges partial results map-side.
    """
    postings = clean.select("uuid", "position", "salary_midpoint", "newPostingDate", "scrape_date").distinct()
    rows = with_month(postings).select(
        "position", "_month", F.col("salary_midpoint").cast("double").alias("salary_midpoint")
    )
    q = F.percentile("salary_midpoint", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        rows.groupBy("position", "_month")
        .agg(F.count(F.lit(1)).alias("postings"), q.alias("q"))
        .select(
            "position",
            month_text(F.col("_month")).alias("active_month"),
            "postings",
            F.col("q")[0].alias("salary_p25"),
            F.col("q")[1].alias("salary_median"),
            F.col("q")[2].alias("salary_p75"),
        )
    )


def company_name(display: Column) -> Column:
    """A company's display name without differences of case and spacing; null when nothing is left."""
    name = F.trim(F.regexp_replace(F.lower(display), r"[\t-\r ]+", " "))
    return F.when(name != "", name)


def hiring_company_activity(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """Postings and exact median salary midpoint per hiring company and active month.

    A posting counts once a month, however many roles it has; one without a known
    company counts under a null company.
    """
    postings = clean.select("uuid", "salary_midpoint", "newPostingDate", "scrape_date").distinct()
    named = postings.join(companies.select("uuid", company_name(F.col("company")).alias("company")), "uuid", "left")
    return (
        with_month(named)
        .groupBy(month_text(F.col("_month")).alias("active_month"), "company")
        .agg(F.count(F.lit(1)).alias("postings"), F.percentile("salary_midpoint", F.lit(0.5)).alias("median_salary"))
    )


def pay_revisions(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """Per role, how many postings ended above or below the pay they first offered, and by how much.

    ``versions`` holds every accepted row of each posting. Only the first and the last
    monthly one count, so each posting is reduced to two numbers before it meets its roles.
    """
    arrival, offer = F.struct("batch_id", "seq"), salary_midpoint(F.col("salary_minimum"), F.col("salary_maximum"))
    ends = versions.where(F.col("type") == params.PAY_PERIOD).groupBy("uuid").agg(
        F.min_by(offer, arrival).alias("first"), F.max_by(offer, arrival).alias("last"))
    change = F.when((F.col("first") != F.col("last")) & (F.col("first") > 0), 100 * (F.col("last") - F.col("first")) / F.col("first"))
    return clean.select("uuid", "role").distinct().join(ends, "uuid").groupBy("role").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("last") > F.col("first")).alias("raised"),
        F.count_if(F.col("last") < F.col("first")).alias("lowered"),
        F.percentile(change, F.lit(0.5)).alias("median_change_pct"),
    )
