"""From the master to clean rows: one row per entry-level posting and role.

The whole chain is row-local (no shuffle): cheap filters run first, so the
title regular expressions are evaluated only for rows that can survive, and
the role list is exploded last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roleboard import params
from roleboard.functions import dates, titles
from roleboard.functions.numbers import salary_midpoint

CLEAN_COLUMNS = (
    "uuid",
    "position",
    "title",
    "salary_minimum",
    "salary_maximum",
    "type",
    "employmentType",
    "categories",
    "updatedAt",
    "newPostingDate",
    "skills",
    "scrape_date",
    "title_clean",
    "salary_midpoint",
    "role",
)


def with_titles(master: DataFrame) -> DataFrame:
    """Fill missing titles with '' and add ``title_clean`` and ``roles``."""
    return (
        master.withColumn("title", titles.fill_title(F.col("title")))
        .withColumn("title_clean", titles.clean_title(F.col("title")))
        .withColumn("roles", titles.split_roles(F.col("title_clean")))
    )


def is_entry_level(levels=params.ENTRY_LEVELS) -> Column:
    return F.col("position").isin(*levels)


def _complete() -> Column:
    cond = F.lit(True)
    for c in params.POSTING_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_rows(
    master: DataFrame,
    levels=params.ENTRY_LEVELS,
    pay_period: str = params.PAY_PERIOD,
    salary_floor: int = params.SALARY_FLOOR,
) -> DataFrame:
    """Entry-level monthly postings, one row per normalised role.

    Keeps exact entry levels, the monthly pay period, a maximum salary of at
    least the floor, parseable posting date and scrape stamp, and no missing
    value among the posting columns (an empty list is not missing). Repeated
    roles of a posting are kept as repeated rows.
    """
    m = (
        master.where(is_entry_level(levels))
        .where(F.col("type") == F.lit(pay_period))
        .where(F.col("salary_maximum") >= F.lit(salary_floor))
        .withColumn("title", titles.fill_title(F.col("title")))
        .withColumn("newPostingDate", dates.parse_posting_date(F.col("newPostingDate")))
        .withColumn("scrape_date", dates.parse_scrape_day(F.col("scrape_date")))
        .where(_complete())
        .withColumn("title_clean", titles.clean_title(F.col("title")))
        .withColumn("salary_midpoint", salary_midpoint(F.col("salary_minimum"), F.col("salary_maximum")))
    )
    return m.select(
        *CLEAN_COLUMNS[:-1], F.explode(titles.split_roles(F.col("title_clean"))).alias("role")
    )


def drop_reasons(master: DataFrame) -> DataFrame:
    """Count master postings by the first cleaning rule that removes them."""
    t = with_titles(master)
    posting_day = dates.parse_posting_date(F.col("newPostingDate"))
    scrape_day = dates.parse_scrape_day(F.col("scrape_date"))
    reason = (
        F.when(~F.coalesce(is_entry_level(), F.lit(False)), F.lit("position"))
        .when(F.size("roles") == 0, F.lit("no_role"))
        .when(posting_day.isNull() | scrape_day.isNull(), F.lit("bad_date"))
        .when(~F.coalesce(F.col("type") == F.lit(params.PAY_PERIOD), F.lit(False)), F.lit("pay_period"))
        .when(
            ~F.coalesce(F.col("salary_maximum") >= F.lit(params.SALARY_FLOOR), F.lit(False)),
            F.lit("salary_floor"),
        )
        .when(~_complete(), F.lit("incomplete"))
        .otherwise(F.lit("kept"))
    )
    return t.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("postings"))


def title_dictionary(master: DataFrame) -> DataFrame:
    """Each distinct raw title with its clean title, roles and usage count.

    Titles are counted first, so each distinct title is cleaned once.
    """
    counted = master.groupBy(titles.fill_title(F.col("title")).alias("title")).agg(
        F.count(F.lit(1)).alias("postings")
    )
    cleaned = counted.withColumn("title_clean", titles.clean_title(F.col("title")))
    return cleaned.select(
        "title", "title_clean", titles.split_roles(F.col("title_clean")).alias("roles"), "postings"
    )


def role_counts_by_level(master: DataFrame) -> DataFrame:
    """Distinct postings per position level and role, before any level filter.

    Master ids are unique, so counting a posting's distinct roles counts
    distinct ids without a distinct aggregate.
    """
    t = with_titles(master)
    return (
        t.select("position", "uuid", F.explode(F.array_distinct("roles")).alias("role"))
        .groupBy("position", "role")
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def entry_level_midpoints(master: DataFrame, levels=params.ENTRY_LEVELS) -> DataFrame:
    """Entry-level master postings with their salary midpoint."""
    return master.where(is_entry_level(levels)).select(
        "uuid", salary_midpoint(F.col("salary_minimum"), F.col("salary_maximum")).alias("salary_midpoint")
    )


def parsed_dates(master: DataFrame) -> DataFrame:
    """Posting and scrape day of every master posting, with their months."""
    p = dates.parse_posting_date(F.col("newPostingDate"))
    s = dates.parse_scrape_day(F.col("scrape_date"))
    return master.select(
        "uuid",
        p.alias("posting_date"),
        s.alias("scrape_day"),
    ).select(
        "uuid",
        "posting_date",
        "scrape_day",
        dates.month_text(F.col("posting_date")).alias("posting_month"),
        dates.month_text(F.col("scrape_day")).alias("scrape_month"),
    )


#: Columns whose change makes a clean row count as changed.
COMPARED = ("position", "title", "salary_minimum", "salary_maximum", "employmentType", "categories", "newPostingDate", "skills")


def compare_clean(previous: DataFrame, current: DataFrame) -> DataFrame:
    """What became of each posting and role between two versions of the clean table.

    Returns (uuid, role, change, old_midpoint, new_midpoint) for pairs that were
    ``added``, ``removed`` or ``changed``; others are left out. Repeated rows count once.
    """

    def pairs(clean: DataFrame, side: str) -> DataFrame:
        row = F.struct("salary_midpoint", F.struct(*COMPARED).alias("content")).alias(side)
        return clean.select("uuid", "role", row).dropDuplicates(["uuid", "role"])

    both = pairs(previous, "old").join(pairs(current, "new"), ["uuid", "role"], "full")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old.content").eqNullSafe(F.col("new.content")), "changed")
    )
    return both.withColumn("change", change).where("change is not null").select(
        "uuid", "role", "change", F.col("old.salary_midpoint").alias("old_midpoint"),
        F.col("new.salary_midpoint").alias("new_midpoint"))
