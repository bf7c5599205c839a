"""Posting versions: validation, last-arrival upsert, history and change log.

A *version* of a posting is one accepted row of it: an old master row or a
valid batch row. Arrival order is ``(batch_id, seq)``: larger batch ids
arrived later and ``seq`` orders rows inside a batch. Nothing else (not
``updatedAt``, not ``scrape_date``) decides which version wins.

Skew: a single popular posting can own a large share of all rows. The
keep-last rule is therefore an aggregate (``max_by`` over the arrival key)
that Spark pre-aggregates on the map side, so the hot posting is reduced to
one row per input task before any shuffle. Neighbouring versions are found
in two levels (inside one block of a batch, then across per-block summaries),
so no task ever sorts all versions of a hot posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roleboard import params
from roleboard.functions.numbers import valid_salary_range

ARRIVAL = ("batch_id", "seq")


def is_valid(df: DataFrame | None = None) -> Column:
    """Ingest check: an id and a salary range whose maximum exceeds its minimum."""
    return F.col("uuid").isNotNull() & valid_salary_range(
        F.col("salary_minimum"), F.col("salary_maximum")
    )


def validate(batch: DataFrame) -> DataFrame:
    """Keep the batch rows that pass the ingest checks; repeats stay."""
    return batch.where(is_valid())


def rejection_reason() -> Column:
    """The first failed ingest check of a row, null for a valid row."""
    return (
        F.when(F.col("uuid").isNull(), F.lit("null_uuid"))
        .when(F.col("salary_minimum").isNull() | F.col("salary_maximum").isNull(), F.lit("null_salary"))
        .when(F.col("salary_maximum") <= F.col("salary_minimum"), F.lit("bad_range"))
    )


def reject(batch: DataFrame) -> DataFrame:
    """Batch rows that fail validation, each with the reason; repeats stay."""
    return batch.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def latest_per_key(df: DataFrame, key: str = "uuid", order=ARRIVAL) -> DataFrame:
    """The whole row with the greatest arrival key for each value of ``key``.

    Rows equal in the arrival key are copies, so the choice is unique. The
    aggregate is partial, so duplicates of a hot key collapse before the
    shuffle.
    """
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


def current_arrivals(master: DataFrame, *batches: DataFrame) -> DataFrame:
    """``(uuid, batch_id, seq)`` of each posting's current row after upserting
    ``batches`` into ``master``, computed from the key, arrival and salary
    columns only, so the scan skips titles, skills and the other wide columns.
    """
    keys = ["uuid", *ARRIVAL]
    both = master.select(*keys)
    for b in batches:
        both = both.unionByName(validate(b).select(*keys))
    return latest_per_key(both)


def dedup_keep_last(batch: DataFrame) -> DataFrame:
    """Last-arriving row per posting id over batch rows, without validation."""
    return latest_per_key(batch.where(F.col("uuid").isNotNull()))


def versions(master: DataFrame, batches: DataFrame) -> DataFrame:
    """All accepted versions: old master rows and valid batch rows, exact repeats once.

    Rows equal in ``(uuid, batch_id, seq)`` are copies, so deduplicating on
    those keys is exact and spreads a hot posting over many partitions.
    """
    cols = list(params.MASTER_COLUMNS)
    both = master.select(*cols).unionByName(validate(batches).select(*cols))
    return both.dropDuplicates(["uuid", *ARRIVAL])


def upsert(master: DataFrame, batches: DataFrame, columns=params.MASTER_COLUMNS, presence=()) -> DataFrame:
    """New master: per posting the valid version that arrived last.

    Idempotent (replaying batches changes nothing), independent of the order
    in which batches are merged, and no posting of the old master disappears.

    A report names the ``columns`` it uses, so that only those and the keys are
    read and shuffled. Those also in ``presence`` become true, or stay null.
    """
    used = {"uuid", *ARRIVAL, *columns}
    slim = [
        F.when(F.col(c).isNotNull(), F.lit(True)).alias(c) if c in presence else F.col(c)
        for c in params.MASTER_COLUMNS
        if c in used
    ]
    return latest_per_key(master.select(*slim).unionByName(validate(batches).select(*slim)))


def take_back(master: DataFrame, lost: DataFrame, kept: DataFrame) -> DataFrame:
    """The master without the batches in ``lost`` (``batch_id``).

    Only postings whose current row came from one of them change: each returns
    to its newest row in ``kept``, which holds the rows that still count, or
    disappears if it has none there.
    """
    touched = master.join(lost, "batch_id", "left_semi").select("uuid")
    # The rows of a popular posting become one before the join, which sends each posting to one task.
    older = latest_per_key(kept.select(*params.MASTER_COLUMNS)).join(touched, "uuid", "left_semi")
    return master.join(lost, "batch_id", "left_anti").unionByName(older).select(*params.MASTER_COLUMNS)


SEQ_BLOCK = 4096


def _neighbours(df: DataFrame, key: str, cols: list[str], direction: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Attach the arrival key and ``cols`` of the next or previous version of
    the same ``key`` as ``<direction>_<col>`` columns.

    Level one looks inside one (key, batch, seq block) group: versions are
    distinct in (batch_id, seq), so such a group holds at most ``block``
    rows however hot the key is. Level two reduces each group to its first
    (or last) row and walks those summaries per key, one row per batch and
    block the key appears in.
    """
    major, minor = ARRIVAL
    carry = [c for c in cols if c not in ARRIVAL]
    take = [major, minor, *carry]
    step = F.lead if direction == "next" else F.lag
    grp = [key, major, "_blk"]
    d = df.withColumn("_blk", F.floor(F.col(minor) / F.lit(block)))
    w_in = Window.partitionBy(*grp).orderBy(minor)
    local = d
    for c in [minor, *carry]:
        local = local.withColumn(f"_in_{c}", step(F.col(c)).over(w_in))

    edge = F.min_by if direction == "next" else F.max_by
    summary = d.groupBy(*grp).agg(edge(F.struct(*[F.col(c) for c in take]), F.col(minor)).alias("_edge"))
    w_key = Window.partitionBy(key).orderBy(major, "_blk")
    summary = summary.select(*grp, step(F.col("_edge")).over(w_key).alias("_other"))

    joined = local.join(summary, grp, "left")
    inside = F.col(f"_in_{minor}").isNotNull()
    out = joined
    out = out.withColumn(f"{direction}_{major}", F.when(inside, F.col(major)).otherwise(F.col("_other")[major]))
    out = out.withColumn(
        f"{direction}_{minor}", F.when(inside, F.col(f"_in_{minor}")).otherwise(F.col("_other")[minor])
    )
    for c in carry:
        out = out.withColumn(f"{direction}_{c}", F.when(inside, F.col(f"_in_{c}")).otherwise(F.col("_other")[c]))
    drop = [f"_in_{c}" for c in [minor, *carry]] + ["_other", "_blk"]
    return out.drop(*drop)


def history(master: DataFrame, batches: DataFrame) -> DataFrame:
    """Every accepted version with the arrival that superseded it.

    ``valid_to_batch_id``/``valid_to_seq`` name the next version of the same
    posting (null for the latest) and ``is_current`` marks the latest, so the
    current rows equal :func:`upsert`.
    """
    return history_from_versions(versions(master, batches))


def history_from_versions(version_rows: DataFrame) -> DataFrame:
    """History rows of distinct version rows (see :func:`history`)."""
    v = _neighbours(version_rows, "uuid", [], "next")
    return v.select(
        *params.MASTER_COLUMNS,
        F.col("next_batch_id").alias("valid_to_batch_id"),
        F.col("next_seq").alias("valid_to_seq"),
        F.col("next_batch_id").isNull().alias("is_current"),
    )


def extend_history(hist: DataFrame, batches: DataFrame) -> DataFrame:
    """The history table after new batch rows arrive.

    Only postings that the new valid rows touch are re-linked, from their
    stored versions plus the new ones; every other history row is carried over
    unchanged. Extending in several steps equals building in one.
    """
    cols = list(params.MASTER_COLUMNS)
    new = validate(batches).select(*cols)
    touched = new.select("uuid").distinct()
    stored = hist.join(touched, "uuid", "left_semi").select(*cols)
    redone = history_from_versions(stored.unionByName(new).dropDuplicates(["uuid", *ARRIVAL]))
    return hist.join(touched, "uuid", "left_anti").unionByName(redone)


def change_log(master: DataFrame, batches: DataFrame) -> DataFrame:
    """Arrivals that created a posting ('new') or changed its content ('updated').

    Content is compared column by column with nulls equal to nulls.
    """
    content = list(params.CHANGE_COLUMNS)
    v = versions(master, batches).withColumn("_content", F.struct(*[F.col(c) for c in content]))
    v = _neighbours(v, "uuid", ["_content"], "prev")
    change = (
        F.when(F.col("prev_batch_id").isNull(), F.lit("new"))
        .when(~F.col("_content").eqNullSafe(F.col("prev__content")), F.lit("updated"))
    )
    return (
        v.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("uuid", "batch_id", "seq", "change", "salary_minimum", "salary_maximum")
    )


def stale_overwrites(master: DataFrame, batches: DataFrame) -> DataFrame:
    """Postings whose current row was scraped earlier than another of its versions.

    Stamps are ``yyyy-MM-dd_HH-mm-ss`` text, which sorts in time order.
    """
    v = versions(master, batches)
    per = v.groupBy("uuid").agg(
        F.max_by(F.struct("batch_id", "scrape_date"), F.struct(*ARRIVAL)).alias("cur"),
        F.max("scrape_date").alias("newest_scrape_date"),
    )
    return per.where(F.col("cur.scrape_date") < F.col("newest_scrape_date")).select(
        "uuid",
        F.col("cur.batch_id").alias("master_batch_id"),
        F.col("cur.scrape_date").alias("master_scrape_date"),
        "newest_scrape_date",
    )
