"""Landed scrape runs to stamped batches, and the per-run ingest counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roleboard import params
from roleboard.functions.dates import scrape_stamp
from roleboard.operators.versions import is_valid
from roleboard.sources import pages as pg


def arrival_seq() -> F.Column:
    """Arrival order inside a run: page first, then position on the page."""
    return F.shiftleft(F.col("page").cast("long"), 32) + F.col("pos").cast("long")


def run_batches(pages: DataFrame, runs: DataFrame, max_pages: int = params.MAX_PAGES) -> DataFrame:
    """Batch rows of the landed runs (see :func:`batches_from_parsed`)."""
    parsed = pg.parse_pages(pages)
    return batches_from_parsed(parsed, pg.gate_parsed(parsed, max_pages), runs)


def batches_from_parsed(parsed: DataFrame, gate: DataFrame, runs: DataFrame) -> DataFrame:
    """Batch rows of the landed runs, before validation.

    ``batch_id`` is the run id, ``seq`` keeps (page, pos) order, and the
    scrape stamp is the run's start in local time (null when the run is not
    recorded). The run table has one row per run, so joining it adds no
    per-posting state.
    """
    flat = pg.flatten(pg.accepted_parsed(parsed, gate))
    stamps = runs.select("run_id", scrape_stamp(F.col("started_at")).alias("scrape_date"))
    return flat.join(stamps, "run_id", "left").select(
        *params.POSTING_COLUMNS[:-1],
        "scrape_date",
        F.col("run_id").alias("batch_id"),
        arrival_seq().alias("seq"),
    )


def ingest_counts(pages: DataFrame, runs: DataFrame, master_before: DataFrame, max_pages: int = params.MAX_PAGES) -> DataFrame:
    """Per landed run: failed, postings fetched and parsed, valid, and newly added.

    A posting is added by the first run (in run id order) that brings a valid
    row for it, unless the master already held it. Counting it once, at its
    first run, is what applying the runs in order does, and a replayed run
    adds nothing.
    """
    parsed = pg.parse_pages(pages)
    gate = pg.gate_parsed(parsed, max_pages)
    return counts_from(gate, batches_from_parsed(parsed, gate, runs), master_before)


def counts_from(gate: DataFrame, batch: DataFrame, master_before: DataFrame) -> DataFrame:
    """Ingest counts from the gate result and the (unvalidated) run batches."""
    per_run = batch.groupBy(F.col("batch_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(is_valid()).alias("valid"),
    )
    first_seen = batch.where(is_valid()).groupBy("uuid").agg(F.min("batch_id").alias("run_id"))
    new = first_seen.join(master_before.select("uuid"), "uuid", "left_anti")
    added = new.groupBy("run_id").agg(F.count(F.lit(1)).alias("added"))
    zero = F.lit(0).cast("long")
    return (
        gate.select("run_id", "failed")
        .join(per_run, "run_id", "left")
        .join(added, "run_id", "left")
        .select(
            "run_id",
            "failed",
            F.coalesce("fetched", zero).alias("fetched"),
            F.coalesce("fetched", zero).alias("parsed"),
            F.coalesce("valid", zero).alias("valid"),
            F.coalesce("added", zero).alias("added"),
        )
    )


def run_outcome_audit(runs: DataFrame, pages: DataFrame, max_pages: int = params.MAX_PAGES) -> DataFrame:
    """Every recorded run with its outcome, landed pages and gate result."""
    parsed = pg.parse_pages(pages)
    landed = parsed.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("pages_landed"))
    gate = pg.gate_parsed(parsed, max_pages)
    acc = pg.accepted_parsed(parsed, gate)
    postings = acc.select("run_id", F.size("results").alias("n")).groupBy("run_id").agg(
        F.sum("n").cast("long").alias("postings")
    )
    g = gate.join(postings, "run_id", "left").select(
        "run_id",
        "failed",
        F.size("accepted_pages").cast("int").alias("accepted"),
        F.coalesce("postings", F.lit(0).cast("long")).alias("postings"),
    )
    return (
        runs.select("run_id", "outcome")
        .join(landed, "run_id", "left")
        .join(g, "run_id", "left")
        .select(
            "run_id",
            "outcome",
            F.coalesce("pages_landed", F.lit(0)).alias("pages_landed"),
            "failed",
            "accepted",
            "postings",
        )
    )


def _seconds_after(later: F.Column, start: F.Column) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(start)) / F.lit(1e6)


def run_latency(runs: DataFrame, pages: DataFrame, current: DataFrame) -> DataFrame:
    """Per recorded run: how long it ran, when its pages landed and how many
    of its postings the master currently holds.

    ``current`` has one row per master posting with the ``batch_id`` its
    current row came from (the master itself, or its key and arrival columns).

    Times are seconds after the run's start. ``current_postings`` counts the
    postings whose current master row came from the run (``batch_id`` equals
    the run id); a run whose rows were all replaced by later runs shows 0.
    Pages stored twice count once. Both sides are aggregated per run before
    the joins, so the joins see one row per run.
    """
    landed = pages.groupBy("run_id").agg(
        F.count_distinct("page").alias("pages_landed"),
        F.min("fetched_at").alias("_first"),
        F.max("fetched_at").alias("_last"),
    )
    held = current.groupBy(F.col("batch_id").alias("run_id")).agg(F.count(F.lit(1)).alias("current_postings"))
    start = F.col("started_at")
    return (
        runs.select("run_id", "outcome", "started_at", "finished_at")
        .join(landed, "run_id", "left")
        .join(held, "run_id", "left")
        .select(
            "run_id",
            "outcome",
            "started_at",
            _seconds_after(F.col("finished_at"), start).alias("run_seconds"),
            F.coalesce("pages_landed", F.lit(0).cast("long")).alias("pages_landed"),
            _seconds_after(F.col("_first"), start).alias("first_page_seconds"),
            _seconds_after(F.col("_last"), start).alias("last_page_seconds"),
            F.coalesce("current_postings", F.lit(0).cast("long")).alias("current_postings"),
        )
    )
