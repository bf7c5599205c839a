"""Keep the master, skill counts and the monthly report current from a stream
of batch rows.

Batch rows arrive as files in any grouping and order; each micro-batch is
folded in by ``foreachBatch``:

1. its valid rows are reduced to the last arrival per posting (partial
   aggregate, so repeats of a hot posting collapse on the map side);
2. only the postings it touches are re-decided against the master, and only
   the buckets that hold them are read: the master and its changes are stored
   in buckets by posting id. Only those re-decided rows are written, as
   the version's ``master_delta``. The master of a version is its nearest
   full master plus the deltas after it, resolved by the same keep-last
   aggregate (the upsert is associative and idempotent, so the order of the
   pieces does not matter). Every ``compact_every`` micro-batches the full
   master is written again, so a read never unions more than that many
   deltas and a micro-batch writes its own rows, not the whole master;
3. the reports follow the master exactly: the clean rows of each touched
   posting's old version are subtracted and those of its new version added,
   so a replaced posting stops counting. Skill counts and the monthly report
   are kept as count tables (per role and skill; per month, role and salary;
   per month, role and posting), from which means, exact medians and
   distinct counts are read. Like the master, a micro-batch writes only
   its signed changes to each count table (``<table>_delta``); a count
   table is its last full version plus the changes after it, summed, and is
   written whole again when the master is.

Every micro-batch commits all tables as one epoch-tagged state version (see
:mod:`roleboard.streaming.state`), so a stop or replay at any point changes
nothing. No watermark applies: any posting can be updated at any time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roleboard import params, schemas
from roleboard.functions.dates import month_text
from roleboard.functions.numbers import round_half_even
from roleboard.operators import cleaning, periods, skills, versions
from roleboard.session import shared_dir
from roleboard.sources.storage import is_file, path_exists, read_text_file, write_text_file
from roleboard.streaming.state import SEED_EPOCH, StateVersions

TABLES = ("master", "skill_freq", "month_hist", "month_posts")
COMPACT_EVERY = 8


# ---- count tables derived from master rows ---------------------------------------------------


def _month_rows(clean: DataFrame) -> DataFrame:
    return periods.with_month(clean).select(
        month_text(F.col("_month")).alias("active_month"), "role", "uuid", "salary_midpoint"
    )


def contributions(master_rows: DataFrame, sign: int) -> dict[str, DataFrame]:
    """Signed count rows that ``master_rows`` add to each report table."""
    clean = cleaning.clean_rows(master_rows)
    s = F.lit(sign).cast("long")
    freq = clean.select("role", F.explode("skills").alias("skill")).groupBy("role", "skill").agg(
        (F.count(F.lit(1)) * s).alias("n")
    )
    months = _month_rows(clean)
    hist = months.groupBy("active_month", "role", "salary_midpoint").agg((F.count(F.lit(1)) * s).alias("n"))
    posts = months.groupBy("active_month", "role", "uuid").agg((F.count(F.lit(1)) * s).alias("n"))
    return {"skill_freq": freq, "month_hist": hist, "month_posts": posts}


_KEYS = {
    "skill_freq": ["role", "skill"],
    "month_hist": ["active_month", "role", "salary_midpoint"],
    "month_posts": ["active_month", "role", "uuid"],
}


def merge_counts(current: DataFrame, *deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Add signed count rows to a count table and drop rows that reach zero."""
    allrows = current
    for d in deltas:
        allrows = allrows.unionByName(d.select(*keys, "n"))
    return allrows.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0)


def full_counts(master: DataFrame) -> dict[str, DataFrame]:
    return contributions(master, 1)


# ---- reports read from the count tables ----------------------------------------------------------


def skill_freq_report(freq: DataFrame) -> DataFrame:
    return freq.select("role", "skill", F.col("n").alias("freq"))


def median_from_histogram(hist: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median per group from (value, count) rows, averaging the two
    middle values for an even count. The window runs over distinct values of
    a group, not over its rows."""
    w = Window.partitionBy(*keys).orderBy(value)
    h = hist.withColumn("_before", F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    h = h.withColumn("_total", F.sum("n").over(Window.partitionBy(*keys)))
    lo = F.floor((F.col("_total") - 1) / 2)
    hi = F.ceil((F.col("_total") - 1) / 2)

    def at(p):
        return (F.col("_before") <= p) & (p < F.col("_before") + F.col("n"))

    return h.groupBy(*keys).agg(
        ((F.max(F.when(at(lo), F.col(value))) + F.max(F.when(at(hi), F.col(value)))) / 2).alias("median")
    )


def monthly_output_from_counts(freq: DataFrame, hist: DataFrame, posts: DataFrame, min_jobs: int = params.MIN_JOBS) -> DataFrame:
    keys = ["active_month", "role"]
    sums = hist.groupBy(*keys).agg(
        (F.sum(F.col("salary_midpoint") * F.col("n")) / F.sum("n")).alias("avg_salary")
    )
    med = median_from_histogram(hist, keys, "salary_midpoint").withColumnRenamed("median", "median_salary")
    jobs = posts.groupBy(*keys).agg(F.count(F.lit(1)).alias("job_count"))
    stats = sums.join(med, keys).join(jobs, keys)
    top = skills.top_skills(skill_freq_report(freq))
    return (
        stats.where(F.col("job_count") >= min_jobs)
        .join(top, "role", "left")
        .select(
            "role",
            round_half_even(F.col("avg_salary")).alias("avg_salary"),
            round_half_even(F.col("median_salary")).alias("median_salary"),
            "top_5_skills",
            "job_count",
            "active_month",
        )
    )


# ---- the stream ----------------------------------------------------------------------------------


class MasterStream:
    """State and micro-batch logic of the streaming upsert."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_master: DataFrame,
        compact_every: int = COMPACT_EVERY,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        # A new stream has as many buckets as the session has shuffle partitions, which follow the size of the data.
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        marker = f"{self.root}/_BUCKETS"
        if not path_exists(spark, marker):
            write_text_file(spark, marker, str(buckets))
        self.buckets = int(read_text_file(spark, marker))
        self.compact_every = compact_every
        self.state = StateVersions(spark, f"{self.root}/state")
        if self.state.latest() is None:
            seed = seed_master.select(*params.MASTER_COLUMNS)
            self._commit({"master": seed, **full_counts(seed)}, SEED_EPOCH)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("uuid"), F.lit(self.buckets)).cast("int")

    def _commit(self, tables: dict[str, DataFrame], epoch: int, parent: int | None = None) -> None:
        """Write a state version, the master and its changes in buckets."""
        in_buckets = [name for name in ("master", "master_delta") if name in tables]
        for name in in_buckets:
            tables[name] = tables[name].withColumn("bucket", self._bucket()).repartition("bucket")
        self.state.commit(tables, epoch, {name: ["bucket"] for name in in_buckets}, parent)

    def chain(self, version: int) -> tuple[int, list[int]]:
        """The newest version at or before ``version`` (through parents) that
        holds full tables, and the change versions after it, oldest first."""
        return self.state.chain(version, "master")

    def _pieces(self, version: int, table: str) -> tuple[list[DataFrame], bool]:
        base, deltas = self.chain(version)
        pieces = [self.state.read(base, table)] + [self.state.read(d, f"{table}_delta") for d in deltas]
        return pieces, bool(deltas)

    def master_at(self, version: int, only: DataFrame | None = None) -> DataFrame:
        """The master of ``version``; with ``only`` (a ``uuid`` column), just
        those postings, read from their buckets alone."""
        pieces, changed = self._pieces(version, "master")
        if only is not None:
            held = [r.bucket for r in only.select(self._bucket().alias("bucket")).distinct().collect()]
            pieces = [p.where(F.col("bucket").isin(held)).join(only, "uuid", "left_semi") for p in pieces]
        pieces = [p.select(*params.MASTER_COLUMNS) for p in pieces]
        if not changed:
            return pieces[0]
        return versions.latest_per_key(reduce(DataFrame.unionByName, pieces))

    def counts_at(self, version: int, table: str) -> DataFrame:
        """A count table of ``version``: its full rows plus the signed changes after them."""
        pieces, changed = self._pieces(version, table)
        if not changed:
            return pieces[0]
        return merge_counts(*pieces, keys=_KEYS[table])

    def apply(self, batch: DataFrame, epoch: int) -> None:
        base = self.state.base_for(epoch)
        # The touched postings' rows feed the master change and all three
        # count tables; checkpointing them (they are bounded by the
        # micro-batch) scans the master once per micro-batch instead of once
        # per written table.
        shared_dir(self.spark)
        latest = versions.latest_per_key(versions.validate(batch.select(*params.MASTER_COLUMNS))).checkpoint(eager=True)
        touched = latest.select("uuid")
        old_rows = self.master_at(base, touched).checkpoint(eager=True)
        new_rows = versions.latest_per_key(old_rows.unionByName(latest)).checkpoint(eager=True)
        minus = contributions(old_rows, -1)
        plus = contributions(new_rows, 1)
        tables = {}
        if len(self.chain(base)[1]) + 1 >= self.compact_every:
            tables["master"] = versions.latest_per_key(self.master_at(base).unionByName(new_rows))
            for name, keys in _KEYS.items():
                tables[name] = merge_counts(self.counts_at(base, name), minus[name], plus[name], keys=keys)
        else:
            tables["master_delta"] = new_rows
            for name, keys in _KEYS.items():
                tables[f"{name}_delta"] = merge_counts(minus[name], plus[name], keys=keys)
        self._commit(tables, epoch, parent=base)

    def current(self, table: str) -> DataFrame:
        latest = self.state.latest()
        if table == "master":
            return self.master_at(latest)
        return self.counts_at(latest, table)


def file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder, or over one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, source):
        # A file stream over a single file: a one-character glob keeps the
        # source from treating the file itself as its base folder.
        head, name = source.rstrip("/").rsplit("/", 1)
        source = f"{head}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(source)


def run_master_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    seed_master: DataFrame,
    max_files_per_trigger: int | None = None,
) -> MasterStream:
    """Consume every batch file now in ``source_dir`` and return the stream state.

    Progress is kept in ``<root>/checkpoint``; calling this again with the
    same ``root`` resumes where the last run stopped.
    """
    ms = MasterStream(spark, root, seed_master)
    stream = file_stream(spark, source_dir, schemas.MASTER, max_files_per_trigger)
    q = (
        stream.writeStream.foreachBatch(lambda df, epoch: ms.apply(df, epoch))
        .option("checkpointLocation", f"{ms.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return ms
