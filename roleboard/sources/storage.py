"""Versioned table folders on any Hadoop-compatible file system.

A table is a folder of numbered versions, ``version=000001`` and so on. A job
writes a new version next to the old ones and the committer's ``_SUCCESS``
marker makes it visible; readers always take the newest version that has
one. The previous version therefore stays readable while the next one is
being written, a failed write is never seen, and the previous version doubles
as the snapshot of the table before the run. No version is ever deleted.

This assumes one writer per table at a time, which holds for a daily job.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine() or ""
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_one_csv(df: DataFrame, target: str, options: dict[str, str]) -> None:
    """Write ``df`` as the new CSV file ``target`` with a header, in the order of its partitions.

    The rows are written in parallel into a folder of this call's own. The bytes of
    its parts are then appended to the file one after the other, and the folder goes.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parts = f"{target}-parts-{uuid.uuid4().hex}"
    df.write.options(**{**options, "header": "false"}).mode("errorifexists").csv(parts)
    fs, p = _fs(spark, target)
    out = fs.create(p, False)
    try:
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        for name in sorted(n for n in list_children(spark, parts) if n.startswith("part-")):
            source = fs.open(jvm.org.apache.hadoop.fs.Path(f"{parts}/{name}"))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            finally:
                source.close()
    finally:
        out.close()
    fs.delete(jvm.org.apache.hadoop.fs.Path(parts), True)


class VersionedTable:
    """A Parquet table kept as immutable numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self, committed_only: bool) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            m = _VERSION_DIR.match(name)
            if not m:
                continue
            if committed_only and not path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                continue
            out.append(int(m.group(1)))
        return sorted(out)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return self._numbers(committed_only=True)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def read(self, version: int | None = None, schema=None) -> DataFrame | None:
        """The given or newest committed version, or None if there is none."""
        v = self.latest() if version is None else version
        if v is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(v))

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and return its number.

        Numbers are never reused, not even those of failed attempts, so a
        half-written folder can never be mistaken for a committed one.
        """
        v = max(self._numbers(committed_only=False), default=0) + 1
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(v))
        return v
