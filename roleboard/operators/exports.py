"""Text renderings of reports and of the master for downstream users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roleboard import params
from roleboard.operators.ordering import global_row_number
from roleboard.sources.csv_text import csv_line, list_text

REPORT_COLUMNS = ("role", "avg_salary", "median_salary", "top_5_skills", "job_count")


def report_lines(report: DataFrame, stats: DataFrame, period: str = "timeframe") -> DataFrame:
    """(line_no, line) of a report by ``period`` and role as CSV text with a header.

    Rows are ordered by the unrounded mean salary (taken from the statistics
    that the report was made from) descending, then period and role.
    """
    spark, columns = report.sparkSession, [*REPORT_COLUMNS, period]
    raw = stats.select(period, "role", F.col("avg_salary").alias("_raw_avg"))
    rows = report.join(raw, [period, "role"], "left").select(
        csv_line([F.col(c) for c in columns]).alias("line"), "_raw_avg", period, "role"
    )
    numbered = global_row_number(
        rows, [F.desc_nulls_last("_raw_avg"), F.asc(period), F.asc("role")], "_pos"
    ).select((F.col("_pos") + 1).cast("int").alias("line_no"), "line")
    header = spark.createDataFrame([(1, ",".join(columns))], "line_no int, line string")
    return header.unionByName(numbered)


def master_as_text(master: DataFrame) -> DataFrame:
    """Master rows with every column as text and lists in the older list form."""
    cols = []
    for c in params.MASTER_COLUMNS:
        if c in ("employmentType", "skills"):
            cols.append(list_text(F.col(c)).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return master.select(*cols)
