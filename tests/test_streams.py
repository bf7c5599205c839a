"""Streams must end in the same tables as the batch jobs, across stops and replays."""

import os
import re
import shutil

from pyspark.sql import functions as F

from roleboard import params, queries
from roleboard.sources import tables
from roleboard.streaming import master_stream, pages_stream


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _land(df, folder, key, parts):
    """Write ``df`` into ``parts`` files under ``folder``, grouped by a hash of ``key``."""
    staging = folder + "-staging"
    df.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts))).write.partitionBy("_part").parquet(staging)
    files = []
    for p in sorted(os.listdir(staging), reverse=True):
        if p.startswith("_part="):
            for f in sorted(os.listdir(os.path.join(staging, p))):
                if f.endswith(".parquet"):
                    files.append(os.path.join(staging, p, f))
    return files


def _drop_in(files, folder, tag):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(folder, f"{tag}-{i:03d}.parquet"))


def test_master_stream_survives_stop_and_replay(spark, sf001, scratch):
    d = sf001
    batches = tables.posting_batches(spark, d).drop("_part")
    files = _land(batches, os.path.join(scratch, "src"), ["batch_id", "seq"], 6)
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "stream")
    seed = tables.posting_master(spark, d)
    _drop_in(files[:3], landing, "first")
    master_stream.run_master_stream(spark, landing, root, seed, max_files_per_trigger=1)
    # Later arrivals plus a repeat of files already consumed.
    _drop_in(files[3:] + files[:2], landing, "second")
    ms = master_stream.run_master_stream(spark, landing, root, seed, max_files_per_trigger=2)

    want_master = queries.current_master(spark, d)
    _same(ms.current("master").select(*params.MASTER_COLUMNS), want_master)
    _same(master_stream.skill_freq_report(ms.current("skill_freq")), queries.role_skill_freq(spark, d))
    got_monthly = master_stream.monthly_output_from_counts(
        ms.current("skill_freq"), ms.current("month_hist"), ms.current("month_posts")
    )
    _same(got_monthly, queries.monthly_output(spark, d))


def test_stream_queries_equal_batch_queries(spark, sf001):
    d = sf001
    _same(queries.incremental_upsert_stream(spark, d), queries.current_master(spark, d))
    _same(queries.streaming_role_skill_freq(spark, d), queries.role_skill_freq(spark, d))
    _same(queries.streaming_monthly_output(spark, d), queries.monthly_output(spark, d))


def test_pages_stream_with_split_runs_and_repeats(spark, sf001, scratch):
    d = sf001
    pages = tables.landed_pages(spark, d)
    files = _land(pages, os.path.join(scratch, "src"), ["run_id", "page"], 5)
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "stream")
    seed = queries.current_master(spark, d)
    runs = tables.scrape_runs(spark, d)
    _drop_in(files[:2], landing, "first")
    pages_stream.run_pages_stream(spark, landing, root, seed, runs, max_files_per_trigger=1)
    _drop_in(files[2:] + files[:1], landing, "second")
    ps = pages_stream.run_pages_stream(spark, landing, root, seed, runs, max_files_per_trigger=1)

    _same(ps.current("master").select(*params.MASTER_COLUMNS), queries.ingest_runs(spark, d))
    _same(ps.current("counts"), queries.ingest_counts(spark, d))


def test_pages_stream_queries(spark, sf001):
    d = sf001
    _same(queries.stream_ingest_pages(spark, d), queries.ingest_runs(spark, d))
    _same(queries.stream_ingest_counts(spark, d), queries.ingest_counts(spark, d))


def test_master_stream_deltas_compaction_and_replayed_epoch(spark, sf001, scratch):
    d = sf001
    batches = tables.posting_batches(spark, d)
    pieces = [
        batches.where(F.pmod(F.xxhash64("batch_id", "seq"), F.lit(5)) == i) for i in range(5)
    ]
    ms = master_stream.MasterStream(
        spark, os.path.join(scratch, "stream"), tables.posting_master(spark, d), compact_every=2
    )
    for epoch in range(4):
        ms.apply(pieces[epoch], epoch)
    # Epoch 3 is applied again, as after a failure before its progress was
    # recorded: it rebuilds from epoch 2's version and leaves an orphan.
    ms.apply(pieces[3], 3)
    ms.apply(pieces[4], 4)
    kinds = [ms.state.has(v, "master") for v, _ in ms.state.committed()]
    assert True in kinds[1:] and False in kinds[1:]
    base, deltas = ms.chain(ms.state.latest())
    assert len(deltas) < 2

    _same(ms.current("master").select(*params.MASTER_COLUMNS), queries.current_master(spark, d))
    _same(master_stream.skill_freq_report(ms.current("skill_freq")), queries.role_skill_freq(spark, d))
    got_monthly = master_stream.monthly_output_from_counts(
        ms.current("skill_freq"), ms.current("month_hist"), ms.current("month_posts")
    )
    _same(got_monthly, queries.monthly_output(spark, d))


def test_pages_stream_changes_compaction_and_replayed_epoch(spark, sf001, scratch):
    d = sf001
    pages = tables.landed_pages(spark, d)
    pieces = [pages.where(F.pmod(F.xxhash64("run_id", "page"), F.lit(5)) == i) for i in range(5)]
    ps = pages_stream.PagesStream(
        spark, os.path.join(scratch, "stream"), queries.current_master(spark, d), tables.scrape_runs(spark, d),
        compact_every=3,
    )
    for epoch in range(5):
        ps.apply(pieces[epoch], epoch)
    # Epoch 4 again, as after a failure before its progress was recorded,
    # then a repeat of pages already seen.
    ps.apply(pieces[4], 4)
    ps.apply(pieces[0], 5)
    kinds = [ps.state.has(v, "master") for v, _ in ps.state.committed()]
    assert True in kinds[1:] and False in kinds[1:]

    _same(ps.current("master").select(*params.MASTER_COLUMNS), queries.ingest_runs(spark, d))
    _same(ps.current("counts"), queries.ingest_counts(spark, d))


def test_master_stream_reads_only_the_buckets_it_touches(spark, sf001, scratch):
    seed = tables.posting_master(spark, sf001)
    ms = master_stream.MasterStream(spark, os.path.join(scratch, "stream"), seed, buckets=16)
    some = seed.limit(3).select("uuid").checkpoint()
    held = {r[0] for r in some.select(ms._bucket()).collect()}
    rows = ms.master_at(ms.state.latest(), some)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    filters = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)[1]
    assert {int(n) for n in re.findall(r"(?<![#\w])\d+", filters)} == held and len(held) < 16
    assert rows.count() == 3
    # A stream that goes on keeps its number of buckets.
    assert master_stream.MasterStream(spark, os.path.join(scratch, "stream"), seed, buckets=5).buckets == 16
