"""The daily jobs: ingest, upsert, clean, build report layers, export.

Stages hand data to each other only through written tables, as a data team
would schedule them: each stage reads its inputs from storage, computes one
Spark plan and writes a new table version. A failed stage leaves every table
at its previous committed version, and later stages keep their previous
outputs.

Runs can be taken back. The workspace keeps the master it started from, the
valid rows of every batch, and a ledger of the runs whose rows count. A run that
lands again replaces its rows, a withdrawn one loses them, and each posting that
is touched returns to the newest version that another run gave it.

Folder layout of a workspace::

    <root>/master/version=N/        posting master, one row per uuid
    <root>/batches/batch_id=B/load=L/  valid rows of each run, apart for each time it was loaded
    <root>/runs/version=N/          ledger: each run, its outcome and the load that counts
    <root>/rejected/version=N/      invalid rows of an adopted older master, with reasons
    <root>/ingest_counts/version=N/ per-run counts of the latest ingest
    <root>/clean/version=N/         clean rows; version N-1 is the snapshot
    <root>/layers/<layer>/<table>/version=N/   bronze, silver and gold tables
    <root>/layers/commits/          one file for each layer version that is complete
    <root>/exports/...              CSV exports
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard import params, schemas
from roleboard.operators import cleaning, ingest, versions
from roleboard.sources import pages as pg
from roleboard.sources.storage import VersionedTable, path_exists, read_text_file, write_text_file


class PayloadError(ValueError):
    """A landed posting lacks a field that the ingest relies on."""


@dataclass
class Workspace:
    """Where one deployment keeps its tables (a folder shared by the cluster)."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    @property
    def master(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/master")

    @property
    def clean(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/clean")

    @property
    def ingest_counts(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/ingest_counts")

    @property
    def history(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/history")

    @property
    def rejected(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/rejected")

    @property
    def runs(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/runs")

    def ledger(self) -> DataFrame:
        """Each run with its outcome and the load that holds its rows; a run can have merged and landed rows."""
        kept = self.runs.read(schema=schemas.RUN_LEDGER)
        return self.spark.createDataFrame([], schemas.RUN_LEDGER) if kept is None else kept

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    @property
    def layers_root(self) -> str:
        return f"{self.root}/layers"

    @property
    def exports_root(self) -> str:
        return f"{self.root}/exports"

    def staged(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new staging version and return it read back.

        Staging cuts the lineage: later steps read the written rows instead
        of recomputing them, and a lost executor costs a re-read, not a
        re-parse.
        """
        t = VersionedTable(self.spark, f"{self.root}/staging/{name}")
        return t.read(t.write(df))

    def current_master(self, seed: DataFrame | None = None) -> DataFrame:
        """Newest committed master, or ``seed`` when none has been written."""
        m = self.master.read()
        if m is None:
            if seed is None:
                raise FileNotFoundError(f"no master version under {self.root}/master")
            return seed.select(*params.MASTER_COLUMNS)
        return m


def archive_batches(ws: Workspace, valid_rows: DataFrame) -> str:
    """Archive validated batch rows, one ``batch_id`` partition per run; returns the name of this load.

    Earlier loads of a run stay where they are, and only those that the ledger
    names are read: a failed job leaves nothing behind that counts, and a run
    that lands again without valid rows is empty from then on. A small batch
    becomes one file; a large one is dealt over several tasks and files.
    """
    load = uuid.uuid4().hex
    (
        valid_rows.select(*params.MASTER_COLUMNS, F.lit(load).alias("load"))
        .hint("rebalance", "batch_id")
        .write.mode("append")
        .partitionBy("batch_id", "load")
        .parquet(ws.batches_path)
    )
    return load


def _archived(ws: Workspace) -> DataFrame:
    return ws.spark.read.schema(schemas.ARCHIVED_BATCH).parquet(ws.batches_path)


def _first_version(ws: Workspace, seed_master: DataFrame | None) -> int:
    """The master version that the workspace's runs build on; the first call fixes it."""
    marker = f"{ws.root}/_FIRST_MASTER"
    if path_exists(ws.spark, marker):
        return int(read_text_file(ws.spark, marker))
    first = ws.master.latest() or ws.master.write(ws.current_master(seed_master))
    write_text_file(ws.spark, marker, str(first))
    return first


def _without_runs(ws: Workspace, first: int, lost: DataFrame, ledger: DataFrame) -> DataFrame:
    """The current master without the rows of the runs in ``lost`` (run_id); ``ledger`` names the loads that still count."""
    master, lost = ws.master.read(), lost.select(F.col("run_id").alias("batch_id")).distinct()
    if master.select("batch_id").join(lost, "batch_id", "left_semi").isEmpty():
        return master
    loads = ledger.where("load is not null").select(F.col("run_id").alias("batch_id"), "load")
    kept = ws.master.read(first)
    if path_exists(ws.spark, ws.batches_path):
        kept = kept.unionByName(_archived(ws).join(loads, ["batch_id", "load"], "left_semi").drop("load"))
    return versions.take_back(master, lost, kept)


def upsert_job(ws: Workspace, batches: DataFrame, seed_master: DataFrame | None = None, archive: bool = False) -> int:
    """Validate batch rows and fold them into the master as a new version.

    With ``archive`` the rows are also kept, so that their runs can be withdrawn later.
    Rows of runs that were withdrawn before are left out.
    """
    if not archive:
        return ws.master.write(versions.upsert(ws.current_master(seed_master), batches))
    _first_version(ws, seed_master)
    ledger = ws.ledger()
    withdrawn = ledger.where("source = 'batch' and outcome = 'withdrawn'").select(F.col("run_id").alias("batch_id"))
    load = archive_batches(ws, versions.validate(batches).join(withdrawn, "batch_id", "left_anti"))
    rows = _archived(ws).where(F.col("load") == load)
    version = ws.master.write(versions.upsert(ws.master.read(), rows))
    merged = rows.select(F.col("batch_id").alias("run_id")).distinct()
    ws.runs.write(ledger.unionByName(_entries(merged, "batch", F.lit("merged"), F.lit(load))))
    return version


def _entries(runs: DataFrame, source: str, outcome: Column, load: Column, pages_hash: Column | None = None) -> DataFrame:
    pages_hash = F.lit(None) if pages_hash is None else pages_hash
    return runs.select(
        "run_id", F.lit(source).alias("source"), outcome.alias("outcome"), load.cast("string").alias("load"),
        pages_hash.cast("long").alias("pages_hash"))


def unseen_pages(ws: Workspace, pages: DataFrame) -> DataFrame:
    """The pages of runs that were never ingested, or landed again with other pages since."""
    seen = ws.ledger().where("source = 'pages'").select("run_id", "pages_hash")
    new = pg.run_hashes(pages).join(seen, ["run_id", "pages_hash"], "left_anti")
    return pages.join(new.select("run_id"), "run_id", "left_semi")


def ingest_job(
    ws: Workspace,
    pages: DataFrame,
    runs: DataFrame,
    seed_master: DataFrame | None = None,
    max_pages: int = params.MAX_PAGES,
    strict: bool = False,
) -> int:
    """Gate and flatten landed runs, archive their valid batches, upsert the
    master as a new version and record per-run ingest counts.

    A failed run contributes no rows and shows up in the counts as failed.
    Runs are folded by arrival key, so applying them together equals applying
    them one after another in run id order. A run that landed before is
    replaced, also by fewer rows or none; one that was withdrawn stays out until
    it lands with other pages. A ``strict`` ingest raises :class:`PayloadError`
    at a posting that lacks a field, before anything changes.
    """
    first = _first_version(ws, seed_master)
    base, ledger = ws.master.read(), ws.ledger()
    hashes = ws.staged("run_hashes", pg.run_hashes(pages))
    withdrawn = ledger.where("source = 'pages' and outcome = 'withdrawn'").select("run_id", "pages_hash")
    out = hashes.join(withdrawn, ["run_id", "pages_hash"], "left_semi").select("run_id")
    # Parse every body once and keep the parsed pages and the run batches as
    # staged tables; the archive, the upsert and the counts all read those.
    parsed = ws.staged("pages", pg.parse_pages(pages.join(out, "run_id", "left_anti")))
    gate = pg.gate_parsed(parsed, max_pages)
    if strict:
        lacking = pg.violations(pg.accepted_parsed(parsed, gate)).first()
        if lacking:
            raise PayloadError(f"posting {lacking.pos} on page {lacking.page} of run {lacking.run_id} has no {lacking.missing_column}")
    batch = ws.staged("run_batches", ingest.batches_from_parsed(parsed, gate, runs))
    load = archive_batches(ws, versions.validate(batch))
    outcome = F.when(F.col("failed"), "failed").otherwise("ingested")
    landed = _entries(gate.join(hashes, "run_id"), "pages", outcome, F.lit(load), F.col("pages_hash"))
    others = ledger.join(landed.select("run_id", "source"), ["run_id", "source"], "left_anti").select(*ledger.columns)
    before = _without_runs(ws, first, landed, others)
    version = ws.master.write(versions.upsert(before, _archived(ws).where(F.col("load") == load)))
    ws.ingest_counts.write(ingest.counts_from(gate, batch, base))
    ws.runs.write(others.unionByName(landed))
    return version


def withdraw_job(ws: Workspace, lost: DataFrame) -> int:
    """Take the rows of runs (``run_id``) out of the master, as a new version.

    Each posting returns to the newest version that another run gave it; one that only
    these runs brought disappears. Rows of the master that the workspace started from
    stay. Later merges of the same rows leave them out.
    """
    first = _first_version(ws, None)
    ledger, lost = ws.ledger(), lost.select("run_id").where("run_id is not null").distinct()
    others = ledger.join(lost, "run_id", "left_anti").select(*ledger.columns)
    version = ws.master.write(_without_runs(ws, first, lost, others))
    pages = lost.join(ledger.where("source = 'pages'").select("run_id", "pages_hash"), "run_id", "left")
    gone = F.lit("withdrawn"), F.lit(None)
    ws.runs.write(others.unionByName(_entries(lost, "batch", *gone)).unionByName(
        _entries(pages, "pages", *gone, F.col("pages_hash"))))
    return version


def adopt_job(ws: Workspace, legacy: DataFrame) -> int:
    """Add the valid rows of an older job's master whose postings the master lacks, as a new version.

    They count as older than every other row, so any batch can replace them. The invalid
    rows are kept apart in the workspace's ``rejected`` table, each with its reason.
    """
    _first_version(ws, None)
    master, ledger = ws.master.read(), ws.ledger()
    ws.rejected.write(versions.reject(legacy))
    oldest = (master.agg(F.min("batch_id")).first()[0] or 0) - 1
    new = versions.validate(legacy).join(master.select("uuid"), "uuid", "left_anti")
    load = archive_batches(ws, new.withColumns({"batch_id": F.lit(oldest).cast("long"), "seq": F.lit(0).cast("long")}))
    version = ws.master.write(master.unionByName(_archived(ws).where(F.col("load") == load).drop("load")))
    adopted = ws.spark.createDataFrame([(oldest,)], "run_id long")
    ws.runs.write(ledger.unionByName(_entries(adopted, "legacy", F.lit("adopted"), F.lit(load))))
    return version


def history_job(ws: Workspace, batches: DataFrame, seed_master: DataFrame | None = None) -> int:
    """Extend the version history with new batch rows as a new table version.

    The first run starts the history from ``seed_master`` (every row of it a
    current version).
    """
    hist = ws.history.read()
    if hist is None:
        if seed_master is None:
            raise FileNotFoundError(f"no history version under {ws.root}/history")
        hist = versions.history_from_versions(
            seed_master.select(*params.MASTER_COLUMNS).dropDuplicates(["uuid", "batch_id", "seq"])
        )
    return ws.history.write(versions.extend_history(hist, batches))


def clean_job(ws: Workspace, master: DataFrame | None = None) -> tuple[int, int | None]:
    """Rewrite the clean table from the master.

    The previous clean version is left untouched and serves as the immutable
    snapshot of the table before this run; the first run has none. Returns
    (new version, snapshot version or None).
    """
    snapshot = ws.clean.latest()
    source = master if master is not None else ws.current_master()
    cleaned_from = ws.master.latest() if master is None else None
    v = ws.clean.write(cleaning.clean_rows(source))
    if cleaned_from is not None:
        write_text_file(ws.spark, f"{ws.clean.path(v)}/_MASTER", str(cleaned_from))
    return v, snapshot


def clean_is_current(ws: Workspace) -> bool:
    """Whether the clean table was made from the newest master version."""
    v = ws.clean.latest()
    marker = v and f"{ws.clean.path(v)}/_MASTER"
    return bool(marker) and path_exists(ws.spark, marker) and int(read_text_file(ws.spark, marker)) == ws.master.latest()
