"""Epoch-tagged state versions for ``foreachBatch`` streams.

A stream that keeps tables current (the master and the reports derived from
it) commits all of them together after each micro-batch, as one folder
``version=N`` holding one sub-folder per table and an ``_EPOCH`` marker with
the micro-batch id, written last. Structured Streaming replays a micro-batch
with the same rows after a failure, so a replayed epoch ``e`` simply rebuilds
from the newest version committed *before* ``e`` and commits again: applying a
micro-batch twice can never double-count, and a half-written version (no
marker) is never read.

A version may also name the version it was built from in a ``_PARENT``
marker, for tables kept as a base plus changes (see
:mod:`roleboard.streaming.master_stream`); replays leave orphan versions
behind, so the chain is followed through these markers, not by number.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from roleboard.sources.storage import list_children, path_exists, read_text_file, write_text_file

_VERSION_DIR = re.compile(r"^version=(\d+)$")
SEED_EPOCH = -1


class StateVersions:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _all(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            m = _VERSION_DIR.match(name)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def committed(self) -> list[tuple[int, int]]:
        """(version, epoch) of committed versions, oldest first."""
        out = []
        for v in self._all():
            marker = f"{self.path(v)}/_EPOCH"
            if path_exists(self.spark, marker):
                out.append((v, int(read_text_file(self.spark, marker).strip())))
        return out

    def base_for(self, epoch: int) -> int | None:
        """The newest committed version made before ``epoch``."""
        before = [v for v, e in self.committed() if e < epoch]
        return before[-1] if before else None

    def latest(self) -> int | None:
        c = self.committed()
        return c[-1][0] if c else None

    def has(self, version: int, table: str) -> bool:
        return path_exists(self.spark, f"{self.path(version)}/{table}")

    def parent(self, version: int) -> int | None:
        """The version ``version`` was built from, if it recorded one."""
        marker = f"{self.path(version)}/_PARENT"
        if not path_exists(self.spark, marker):
            return None
        return int(read_text_file(self.spark, marker).strip())

    def chain(self, version: int, full_table: str) -> tuple[int, list[int]]:
        """The newest version at or before ``version``, following parents,
        that holds ``full_table`` in full, and the versions after it that hold
        only changes, oldest first."""
        changes = []
        v = version
        while not self.has(v, full_table):
            changes.append(v)
            v = self.parent(v)
        return v, changes[::-1]

    def read(self, version: int, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(version)}/{table}")

    def commit(
        self,
        tables: dict[str, DataFrame],
        epoch: int,
        partition_by: dict[str, list[str]] | None = None,
        parent: int | None = None,
    ) -> int:
        """Write every table into a fresh version, then mark it with ``epoch``.

        ``partition_by`` names partition columns per table (for example one
        folder per batch in an archive); ``parent`` is recorded before the
        epoch marker, so a committed version always has it.
        """
        v = max(self._all(), default=0) + 1
        for name, df in tables.items():
            w = df.write.mode("errorifexists")
            if partition_by and name in partition_by:
                w = w.partitionBy(*partition_by[name])
            w.parquet(f"{self.path(v)}/{name}")
        if parent is not None:
            write_text_file(self.spark, f"{self.path(v)}/_PARENT", str(parent))
        write_text_file(self.spark, f"{self.path(v)}/_EPOCH", str(epoch))
        return v
