"""Comma-separated text in and out, exactly.

Spark's CSV defaults trim values and read quoted empty text as null. Every
read and write here sets the options that keep leading and trailing spaces,
embedded commas, quotes and line breaks, and keeps empty text apart from
null, so a value read back equals the value written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roleboard.operators.ordering import global_row_number
from roleboard.sources.storage import write_one_csv

EXACT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Stands for quoted empty text while reading, so it is not confused with null.
_EMPTY_MARK = "\u0000empty\u0000"


def list_text(arr: Column) -> Column:
    """A list as the older list text: ``['a', 'b']``, ``[]`` for empty.

    Items are wrapped in single quotes without escaping; a null item is
    written as ``None``.
    """
    items = F.transform(arr, lambda x: F.coalesce(F.concat(F.lit("'"), x, F.lit("'")), F.lit("None")))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def csv_field(c: Column) -> Column:
    """One CSV field: quoted (inner quotes doubled) when it holds a comma,
    quote, line break or leading or trailing space; null is empty."""
    s = c.cast("string")
    needs = s.rlike('[,"\\r\\n]') | s.startswith(" ") | s.endswith(" ")
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(s), F.lit(""))


def csv_line(cols: list[Column]) -> Column:
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def write_single_csv(df: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Write ``df`` as one CSV file with a header, in ``order`` if given.

    All rows are turned into text in parallel, as parts without a header. The
    file system then appends the parts' bytes to one file, so no task ever
    holds more than its part. An empty frame still gets its header.
    """
    write_one_csv(df.orderBy(*order) if order else df, f"{path.rstrip('/')}/part-00000.csv", EXACT_OPTIONS)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(file, at, record) of each CSV record but the headers, read in parallel however large a file is.

    A line break belongs to a value if an odd number of quotes stands before it in the
    file. So the quotes are counted within each block of a file and carried on from
    block to block, and the lines of each record are put together.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("n"), (quotes % 2).alias("odd"))
    earlier = (Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"), F.min_by("value", "n").alias("top"))
    by_block = Window.partitionBy("file").orderBy("block")
    blocks = blocks.select(
        "file", "block", F.coalesce(F.sum("odd").over(by_block.rowsBetween(*earlier)), F.lit(0)).alias("before"),
        F.first("top").over(by_block).endswith("\r").alias("crlf"))
    in_block = Window.partitionBy("file", "block").orderBy("n")
    placed = lines.withColumns({
        "seen": F.coalesce(F.sum("odd").over(in_block.rowsBetween(*earlier)), F.lit(0)),
        "header": (F.col("block") == 0) & F.lag("n").over(in_block).isNull(),
    }).join(F.broadcast(blocks), ["file", "block"]).where("not header")
    # Each record of several lines has two odd ones, its first and its last.
    seen = F.col("before") + F.col("seen")
    whole = (F.col("odd") == 0) & (seen % 2 == 0)
    at = F.struct("block", "n")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at.alias("at"), "value"))), lambda x: x["value"]), "\n")
    return placed.groupBy("file", "crlf", F.when(whole, F.col("n")).alias("line"), F.when(~whole, F.floor(seen / 2)).alias("lines")).agg(
        F.min(at).alias("at"), text.alias("text")).select(
        "file", "at", F.when(F.col("crlf"), F.regexp_replace("text", "\r$", "")).otherwise(F.col("text")).alias("record")).where("record <> ''")


def read_exact_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV written by :func:`write_single_csv` with every column as text, in the order of the file."""
    options = {**EXACT_OPTIONS, "header": "false", "multiLine": "true", "emptyValue": _EMPTY_MARK}
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = _records(spark, path).orderBy("file", "at").select(F.from_csv("record", schema, options).alias("r")).select("r.*")
    return df.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def write_single_text(lines: DataFrame, path: str, order_col: str) -> None:
    """Write the ``line`` column as one text file, in ``order_col`` order."""
    lines.repartition(1).sortWithinPartitions(order_col).select("line").write.mode("errorifexists").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a file written by :func:`write_single_text`."""
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    return global_row_number(lines, [F.asc("_at")], "_pos").select(F.col("_pos").cast("int").alias("line_no"), "line")
