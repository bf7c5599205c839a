"""Data-quality views over the scraped batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roleboard.functions.dates import parse_posting_date, parse_scrape_day
from roleboard.functions.numbers import valid_salary_range


def batch_quality_profile(batches: DataFrame) -> DataFrame:
    """Per batch: rows, missing ids, bad salary ranges, exact repeats,
    distinct ids and unreadable posting dates.

    Rows equal in (batch_id, seq) are copies, so distinct rows are distinct
    ``seq`` values of the batch.
    """
    return batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("uuid").isNull()).alias("null_uuid"),
        F.count_if(~valid_salary_range(F.col("salary_minimum"), F.col("salary_maximum"))).alias("bad_salary"),
        (F.count(F.lit(1)) - F.countDistinct("seq")).alias("repeated_rows"),
        F.countDistinct("uuid").alias("distinct_uuids"),
        F.count_if(parse_posting_date(F.col("newPostingDate")).isNull()).alias("bad_posting_date"),
    )


def prior_max(df: DataFrame, order: str, value: str, buckets: int = 64) -> DataFrame:
    """Add ``prior_<value>``: the greatest ``value`` over rows with a smaller ``order``.

    A distributed prefix maximum: rows are split into ``order`` ranges (bounds
    from ``approxQuantile``), each range takes a running maximum on its own,
    and one row per range carries the maximum of all earlier ranges. No window
    ever holds more than one range.
    """
    bounds = sorted(set(df.approxQuantile(order, [i / buckets for i in range(1, buckets)], 0.001)))
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + F.when(F.col(order) > F.lit(b), 1).otherwise(0)
    d = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(value).over(w_in))
    per = d.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    w_b = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("_bucket", F.max("_bmax").over(w_b).alias("_before"))
    out = d.join(F.broadcast(per), "_bucket", "left")
    before = F.col("_before")
    inside = F.col("_in")
    prior = F.when(before.isNull(), inside).when(inside.isNull(), before).otherwise(F.greatest(before, inside))
    return out.withColumn(f"prior_{value}", prior).drop("_bucket", "_in", "_before")


def late_batches(batches: DataFrame) -> DataFrame:
    """Batches that arrived after a batch stamped later, with days late."""
    per = batches.groupBy("batch_id").agg(F.min("scrape_date").alias("stamp"))
    per = prior_max(per, "batch_id", "stamp").withColumnRenamed("prior_stamp", "prior_max_stamp")
    late = F.coalesce(F.col("stamp") < F.col("prior_max_stamp"), F.lit(False))
    days = F.datediff(parse_scrape_day(F.col("prior_max_stamp")), parse_scrape_day(F.col("stamp")))
    return per.select(
        "batch_id",
        "stamp",
        "prior_max_stamp",
        late.alias("late"),
        F.when(late, days).otherwise(F.lit(0)).cast("int").alias("days_late"),
    )
