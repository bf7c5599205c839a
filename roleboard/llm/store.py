"""Intermediate tables of the corpus jobs, and groups of linked documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roleboard.session import fresh_run_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The copy is there for every executor, so losing one never repeats the work
    behind it, and each later reader reads only the columns it needs.
    """
    return keep_for_now(df, name)[0]


def keep_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """As ``keep``, with a function that removes the copy once all that reads it is written.

    What Spark shuffled to make the copy is removed with the end of the write. It would
    otherwise stay on the executors' disks until the driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path = fresh_run_dir(spark, name)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before or "false")

    def forget() -> None:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)

    return spark.read.schema(df.schema).parquet(path), forget


def look_up(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has one row per key.

    Fewer than a thousand keys can each hold over a thousandth of all rows. Those are
    broadcast, so that no task gets all rows of such a key.
    """
    often = rows.groupBy(*on).count().where(F.col("count") * 1000 > rows.count()).select(*on)
    hot = table.join(F.broadcast(often), on).withColumn("_hot", F.lit(True))
    known = rows.join(F.broadcast(hot), on, "left")
    return known.where("_hot").drop("_hot").unionByName(
        known.where("_hot is null").select(*rows.columns).join(table, on, "left"))


def components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id reachable from it.

    ``links`` has columns a and b. Returns (id, component). Each pass takes the
    smallest label among neighbours and then the label of that label, so long
    chains shorten quickly; passes go on until nothing changes.
    """
    both = keep(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links"
    )
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select(
        "id", F.least("id", "m").alias("component"))
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("m"))
        )
        stepped = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                                 F.least("component", "m").alias("c"))
        jump = labels.select(F.col("id").alias("c"), F.col("component").alias("further"))
        new = keep(stepped.join(jump, "c", "left").select(
            "id", "old", F.least("c", "further").alias("component")), "labels")
        labels = new.select("id", "component")
        if new.where("component < old").isEmpty():
            return labels
