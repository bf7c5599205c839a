"""Reading the input tables of a data folder.

Tables are Parquet files named ``<table>.parquet`` in one folder. Reads are
lazy and declare no projection, so Catalyst prunes columns and pushes filters
into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roleboard import params


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def posting_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_master").select(*params.MASTER_COLUMNS)


def posting_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posting_batches").select(*params.MASTER_COLUMNS)


def landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_pages")


def scrape_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scrape_runs")


def legacy_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_master")
