"""Activity months and calendar timeframes.

A posting is active from the month it was posted to the month it was last
seen, both included. Salary statistics are taken over posting x role x month
rows, so a posting active for three months weighs three times; only the
posting count is distinct.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roleboard import params
from roleboard.functions.dates import month_text



def _months(first: Column, last: Column) -> Column:
    """First days of the months from ``first`` to ``last``; null when reversed."""
    a = F.trunc(first, "MM")
    b = F.trunc(last, "MM")
    return F.when(a <= b, F.sequence(a, b, F.expr("INTERVAL 1 MONTH")))


def with_month(clean: DataFrame) -> DataFrame:
    """One row per clean row and active month, as ``_month`` (first day)."""
    return clean.withColumn("_month", F.explode(_months(F.col("newPostingDate"), F.col("scrape_date"))))


def job_months(clean: DataFrame) -> DataFrame:
    """Clean rows expanded to their active months (``active_month`` as yyyy-MM)."""
    order = [
        "uuid", "position", "title", "salary_minimum", "salary_maximum", "type", "employmentType",
        "categories", "updatedAt", "newPostingDate", "skills", "scrape_date", "title_clean",
    ]
    return with_month(clean).select(
        *[c for c in order if c in clean.columns],
        F.col("salary_midpoint").cast("double").alias("salary_midpoint"),
        "role",
        month_text(F.col("_month")).alias("active_month"),
    )


def calendar_bounds(as_of) -> dict:
    """Month of ``as_of`` (m0) and its January (y0) as date literals."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    m0 = as_of.replace(day=1)
    y0 = as_of.replace(month=1, day=1)
    return {"m0": F.lit(m0), "y0": F.lit(y0)}


def timeframe_labels(month: Column, as_of) -> Column:
    """The timeframes a first-of-month date falls in; they overlap."""
    b = calendar_bounds(as_of)
    m0, y0 = b["m0"], b["y0"]
    return F.array_compact(
        F.array(
            F.when(month.between(y0, m0), F.lit("YTD")),
            F.when(month == F.add_months(m0, -1), F.lit("Last Month")),
            F.when(month.between(F.add_months(m0, -5), m0), F.lit("Last 6 Months")),
            F.when((month >= F.add_months(y0, -12)) & (month < y0), F.lit("Last Year")),
        )
    )


def _stats(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.avg("salary_midpoint").alias("avg_salary"),
        F.median("salary_midpoint").cast("double").alias("median_salary"),
        F.countDistinct("uuid").alias("job_count"),
    )


def timeframe_month_rows(clean: DataFrame, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """(timeframe, role, uuid, salary_midpoint) month rows inside the four timeframes.

    The month range is clipped to the timeframes before it is expanded, so a
    long-lived posting does not fan out into months no timeframe uses.
    """
    b = calendar_bounds(as_of)
    m0, y0 = b["m0"], b["y0"]
    lo = F.least(F.add_months(y0, -12), F.add_months(m0, -5))
    first = F.greatest(F.trunc("newPostingDate", "MM"), lo)
    last = F.least(F.trunc("scrape_date", "MM"), m0)
    rows = clean.select(
        "role",
        "uuid",
        F.col("salary_midpoint").cast("double").alias("salary_midpoint"),
        F.explode(_months(first, last)).alias("_month"),
    )
    return rows.select(
        F.explode(timeframe_labels(F.col("_month"), as_of)).alias("timeframe"),
        "role",
        "uuid",
        "salary_midpoint",
    )


def timeframe_stats(clean: DataFrame, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """Mean, exact median and distinct postings per timeframe and role."""
    return _stats(timeframe_month_rows(clean, as_of), ["timeframe", "role"])


def timeframe_stats_from_months(month_rows: DataFrame, as_of=params.DEFAULT_AS_OF) -> DataFrame:
    """:func:`timeframe_stats` computed from stored month rows (``active_month``)."""
    month = F.to_date(F.concat(F.col("active_month"), F.lit("-01")))
    rows = month_rows.select(
        F.explode(timeframe_labels(month, as_of)).alias("timeframe"),
        "role",
        "uuid",
        F.col("salary_midpoint").cast("double").alias("salary_midpoint"),
    )
    return _stats(rows, ["timeframe", "role"])


def monthly_stats_from_months(month_rows: DataFrame) -> DataFrame:
    """:func:`monthly_stats` computed from stored month rows."""
    rows = month_rows.select(
        "active_month", "role", "uuid", F.col("salary_midpoint").cast("double").alias("salary_midpoint")
    )
    return _stats(rows, ["active_month", "role"])


def monthly_stats(clean: DataFrame) -> DataFrame:
    """Mean, exact median and distinct postings per active month and role."""
    rows = with_month(clean.select("role", "uuid", "salary_midpoint", "newPostingDate", "scrape_date"))
    rows = rows.select(
        month_text(F.col("_month")).alias("active_month"),
        "role",
        "uuid",
        F.col("salary_midpoint").cast("double").alias("salary_midpoint"),
    )
    return _stats(rows, ["active_month", "role"])
