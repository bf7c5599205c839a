"""Ingest landed API pages as they arrive in a stream.

Pages of a run may arrive in any order, split across micro-batches and
repeated. A run's outcome can therefore change as pages arrive: a missing
page number ends the walk until it lands, and a later error page can still
fail the run. The stream keeps, per state version:

* ``pages``: every distinct page seen so far, parsed once;
* ``gates``: the gate result of every run;
* ``run_rows``: the flattened rows of each run's accepted pages (the run's
  batch, archived per ``batch_id``);
* ``master``: the master over the starting master plus all runs. A
  micro-batch writes only the postings it re-decided (``master_delta``) and
  the ids it re-decided (``master_touched``; an id without a row was taken
  back out); the full master is written again every ``compact_every``
  micro-batches;
* ``counts``: the ingest counts of every run.

A micro-batch re-gates only the runs it touches, replaces their rows, and
re-decides only the postings whose rows changed (from the starting master
and all valid run rows of those postings), so a run that later fails is
taken back out exactly. Versions are epoch-tagged (see
:mod:`roleboard.streaming.state`), so restarts and replays change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard import params, schemas
from roleboard.operators import ingest, versions
from roleboard.session import shared_dir
from roleboard.sources import pages as pg
from roleboard.streaming.master_stream import file_stream
from roleboard.streaming.state import SEED_EPOCH, StateVersions

COMPACT_EVERY = 8


class PagesStream:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_master: DataFrame,
        runs: DataFrame,
        max_pages: int = params.MAX_PAGES,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.compact_every = compact_every
        self.root = root.rstrip("/")
        self.runs = runs
        self.max_pages = max_pages
        self.state = StateVersions(spark, f"{self.root}/state")
        if self.state.latest() is None:
            # The seed is written twice (as the fixed base and the first
            # master); checkpoint it so it is computed once.
            shared_dir(spark)
            seed = seed_master.select(*params.MASTER_COLUMNS).checkpoint(eager=True)
            empty_pages = pg.parse_pages(spark.createDataFrame([], schemas.LANDED_PAGE))
            empty_rows = spark.createDataFrame([], schemas.MASTER)
            gates = pg.gate_parsed(empty_pages, max_pages)
            self.state.commit(
                {
                    "base": seed,
                    "master": seed,
                    "pages": empty_pages,
                    "gates": gates,
                    "run_rows": empty_rows,
                    "counts": ingest.counts_from(gates, empty_rows, seed),
                },
                SEED_EPOCH,
            )
        self.seed_version = self.state.committed()[0][0]

    def apply(self, landed: DataFrame, epoch: int) -> None:
        b = self.state.base_for(epoch)

        def read(table: str) -> DataFrame:
            return self.state.read(b, table)

        base = self.state.read(self.seed_version, "base")
        # Every table below reads the parsed pages and the touched runs' rows;
        # checkpointing both to the shared folder parses each body once.
        shared_dir(self.spark)
        new_pages = pg.parse_pages(landed).checkpoint(eager=True)
        touched = new_pages.select("run_id").distinct()
        pages = read("pages").unionByName(new_pages).dropDuplicates(["run_id", "page"])
        tp = pages.join(touched, "run_id", "left_semi")
        gate_t = pg.gate_parsed(tp, self.max_pages)
        rows_t = ingest.batches_from_parsed(tp, gate_t, self.runs).checkpoint(eager=True)
        prev_rows = read("run_rows")
        touched_b = touched.withColumnRenamed("run_id", "batch_id")
        run_rows = prev_rows.join(touched_b, "batch_id", "left_anti").unionByName(rows_t)
        gates = read("gates").join(touched, "run_id", "left_anti").unionByName(gate_t)
        affected = (
            prev_rows.join(touched_b, "batch_id", "left_semi").select("uuid")
            .unionByName(rows_t.select("uuid"))
            .where(F.col("uuid").isNotNull())
            .distinct()
        )
        decided = versions.upsert(
            base.join(affected, "uuid", "left_semi"), run_rows.join(affected, "uuid", "left_semi")
        )
        if len(self.state.chain(b, "master")[1]) + 1 >= self.compact_every:
            master = {"master": self.master_at(b).join(affected, "uuid", "left_anti").unionByName(decided)}
        else:
            master = {"master_delta": decided, "master_touched": affected}
        self.state.commit(
            {
                **master,
                "pages": pages,
                "gates": gates,
                "run_rows": run_rows,
                "counts": ingest.counts_from(gates, run_rows, base),
            },
            epoch,
            partition_by={"run_rows": ["batch_id"]},
            parent=b,
        )

    def master_at(self, version: int) -> DataFrame:
        """The master of ``version``: its nearest full master, with every
        posting a later change version re-decided replaced by the newest such
        decision (which drops it when its only rows were taken back out)."""
        base, changes = self.state.chain(version, "master")
        full = self.state.read(base, "master")
        if not changes:
            return full
        touched = reduce(
            DataFrame.unionByName,
            [self.state.read(c, "master_touched").select("uuid", F.lit(i).alias("_gen")) for i, c in enumerate(changes)],
        )
        last = touched.groupBy("uuid").agg(F.max("_gen").alias("_gen"))
        decided = reduce(
            DataFrame.unionByName,
            [self.state.read(c, "master_delta").withColumn("_gen", F.lit(i)) for i, c in enumerate(changes)],
        )
        newest = decided.join(last, ["uuid", "_gen"], "left_semi").select(*params.MASTER_COLUMNS)
        return full.join(last, "uuid", "left_anti").select(*params.MASTER_COLUMNS).unionByName(newest)

    def current(self, table: str) -> DataFrame:
        if table == "master":
            return self.master_at(self.state.latest())
        df = self.state.read(self.state.latest(), table)
        return df.select(*params.MASTER_COLUMNS) if table == "run_rows" else df


def run_pages_stream(
    spark: SparkSession,
    source: str,
    root: str,
    seed_master: DataFrame,
    runs: DataFrame,
    max_files_per_trigger: int | None = None,
) -> PagesStream:
    """Consume every landed-page file now in ``source``; resumable from ``root``."""
    ps = PagesStream(spark, root, seed_master, runs)
    stream = file_stream(spark, source, schemas.LANDED_PAGE, max_files_per_trigger)
    q = (
        stream.writeStream.foreachBatch(lambda df, epoch: ps.apply(df, epoch))
        .option("checkpointLocation", f"{ps.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return ps
