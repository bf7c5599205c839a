"""Explicit schemas at every boundary; nothing is inferred from data."""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
ARR = T.ArrayType(T.StringType(), True)

MASTER = T.StructType(
    [
        T.StructField("uuid", S),
        T.StructField("position", S),
        T.StructField("title", S),
        T.StructField("salary_minimum", L),
        T.StructField("salary_maximum", L),
        T.StructField("type", S),
        T.StructField("employmentType", ARR),
        T.StructField("categories", S),
        T.StructField("updatedAt", S),
        T.StructField("newPostingDate", S),
        T.StructField("skills", ARR),
        T.StructField("scrape_date", S),
        T.StructField("batch_id", L),
        T.StructField("seq", L),
    ]
)

#: Batch rows as archived: apart for each time that a run was loaded.
ARCHIVED_BATCH = T.StructType([*MASTER.fields, T.StructField("load", S)])

#: One row per run and source of its rows (``batch``, ``pages`` or ``legacy``).
RUN_LEDGER = T.StructType(
    [
        T.StructField("run_id", L),
        T.StructField("source", S),
        T.StructField("outcome", S),
        T.StructField("load", S),
        T.StructField("pages_hash", L),
    ]
)

LANDED_PAGE = T.StructType(
    [
        T.StructField("run_id", L),
        T.StructField("page", I),
        T.StructField("status", I),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", S),
    ]
)
