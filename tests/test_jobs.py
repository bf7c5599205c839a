"""Hand-built cases for ingest, upsert, reports, exports and the write jobs."""

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roleboard import params, schemas
from roleboard.functions import dates
from roleboard.functions.numbers import round_half_even, salary_midpoint
from roleboard.operators import exports, periods, reports, skills, versions
from roleboard.plans import jobs, layers
from roleboard.sources import csv_text, legacy, pages


# ---- page gating --------------------------------------------------------------------------------

# Page bodies made up for the test.
FULL = json.dumps({"results": [{"uuid": "x"}], "total": 1})
EMPTY = json.dumps({"results": [], "total": 0})


def _pages(spark, run_id, specs):
    rows = []
    for page, (status, body) in enumerate(specs):
        rows.append((run_id, page, status, dt.datetime(2024, 1, 1), body))
    return rows


@pytest.mark.parametrize(
    "specs, accepted, failed",
    [
        ([(200, FULL)] * 6, [0, 1, 2, 3, 4], False),
        ([(200, FULL), (429, "{}"), (200, FULL), (200, EMPTY), (200, FULL)], [0, 2], False),
        ([(200, FULL), (500, "<html>"), (200, FULL)], [], True),
        # A 200 page whose body is cut off mid-way (made up for the test).
        ([(200, FULL), (200, '{"results": [{"uuid": "x"')], [], True),
        ([(200, FULL), (200, EMPTY), (500, "<html>")], [0], False),
        ([(429, "{}")] * 5, [], False),
        ([(200, FULL), (200, json.dumps({"results": 5}))], [], True),
    ],
)
def test_gate_walk(spark, specs, accepted, failed):
    df = spark.createDataFrame(_pages(spark, 1, specs), schemas.LANDED_PAGE)
    row = pages.gate_pages(df).collect()[0]
    assert list(row.accepted_pages) == accepted
    assert row.failed is failed


def test_gate_missing_page_ends_walk_and_repeats_count_once(spark):
    rows = _pages(spark, 1, [(200, FULL), (200, FULL)]) + [(1, 3, 500, dt.datetime(2024, 1, 1), "<html>")]
    rows += rows[:1]
    row = pages.gate_pages(spark.createDataFrame(rows, schemas.LANDED_PAGE)).collect()[0]
    assert list(row.accepted_pages) == [0, 1] and row.failed is False


def test_flatten_types_and_missing_fields(spark):
    # Postings made up for the test: wrong JSON types, missing keys and empty lists.
    body = json.dumps(
        {
            "results": [
                {
                    "uuid": "a",
                    "title": "Café Crew",
                    "positionLevels": [{"position": "Executive"}],
                    "salary": {"minimum": 3500.0, "maximum": 4000, "type": {"salaryType": "Monthly"}},
                    "employmentTypes": [{"employmentType": "Full Time"}, {"id": 1}],
                    "categories": [],
                    "skills": [],
                    "metadata": {"updatedAt": "2024-01-01T00:00:00Z", "newPostingDate": "2024-01-01"},
                },
                {"uuid": 5, "salary": {"minimum": "3500", "maximum": 4000.5}, "positionLevels": "x"},
            ]
        },
        ensure_ascii=False,
    )
    df = spark.createDataFrame([(7, 0, 200, dt.datetime(2024, 1, 1), body)], schemas.LANDED_PAGE)
    a, b = sorted(pages.flatten_accepted(df).collect(), key=lambda r: r.pos)
    assert (a.uuid, a.title, a.position, a.salary_minimum, a.salary_maximum, a.type) == (
        "a", "Café Crew", "Executive", 3500, 4000, "Monthly"
    )
    assert list(a.employmentType) == ["Full Time", None] and list(a.skills) == [] and a.categories is None
    assert (b.uuid, b.salary_minimum, b.salary_maximum, b.position, b.skills) == (None, None, None, None, None)


# ---- upsert -------------------------------------------------------------------------------------


def _row(uuid, lo, hi, batch_id, seq, title="Clerk"):
    # A posting row made up for the test.
    return (uuid, "Executive", title, lo, hi, "Monthly", ["Full Time"], "Cat", "u", "2024-01-01", ["SQL"],
            "2024-01-02_09-00-00", batch_id, seq)


def test_upsert_keeps_last_valid_arrival(spark):
    old = spark.createDataFrame([_row("a", 2000, 3000, 1, 1), _row("b", 2500, 3500, 1, 2)], schemas.MASTER)
    batch = spark.createDataFrame(
        [
            _row("a", 2200, 3200, 2, 1),
            _row("b", 4000, 4000, 2, 2),
            _row("c", 1000, 2000, 2, 3),
            _row("c", 1500, 2500, 2, 4),
            _row(None, 2000, 3000, 2, 5),
        ],
        schemas.MASTER,
    )
    got = {r.uuid: (r.salary_minimum, r.salary_maximum) for r in versions.upsert(old, batch).collect()}
    assert got == {"a": (2200, 3200), "b": (2500, 3500), "c": (1500, 2500)}
    again = versions.upsert(versions.upsert(old, batch), batch)
    assert again.exceptAll(versions.upsert(old, batch)).count() == 0
    # Merging the same rows in another order gives the same master.
    b1, b2 = batch.where("seq <= 2"), batch.where("seq > 2")
    assert versions.upsert(versions.upsert(old, b2), b1).exceptAll(versions.upsert(old, batch)).count() == 0


def test_ingest_counts_added_once_per_posting(spark):
    # Page bodies made up for the test; run 11 lands twice.
    body1 = json.dumps({"results": [{"uuid": "n1", "salary": {"minimum": 1, "maximum": 2}},
                                    {"uuid": "old", "salary": {"minimum": 1, "maximum": 2}}]})
    body2 = json.dumps({"results": [{"uuid": "n1", "salary": {"minimum": 1, "maximum": 3}},
                                    {"uuid": "n2", "salary": {"minimum": 5, "maximum": 5}}]})
    t = dt.datetime(2024, 1, 1)
    landed = spark.createDataFrame([(10, 0, 200, t, body1), (11, 0, 200, t, body2), (11, 0, 200, t, body2)],
                                   schemas.LANDED_PAGE)
    runs = spark.createDataFrame([(10, t, None, "s", 5, "landed")],
                                 "run_id long, started_at timestamp, finished_at timestamp, source string, max_pages int, outcome string")
    master = spark.createDataFrame([_row("old", 1, 2, 1, 1)], schemas.MASTER)
    from roleboard.operators import ingest

    got = {r.run_id: tuple(r)[1:] for r in ingest.ingest_counts(landed, runs, master).collect()}
    assert got == {10: (False, 2, 2, 2, 1), 11: (False, 2, 2, 1, 0)}
    stamps = {r.batch_id: r.scrape_date for r in ingest.run_batches(landed, runs).collect()}
    assert stamps == {10: "2024-01-01_08-00-00", 11: None}


# ---- reports on a worked example ------------------------------------------------------------


def _clean(spark):
    # Six clean rows of one role, made up for the test.
    rows = [
        ("a", 3000, "2023-11-10", "2024-03-01", ["SQL", "Excel", "Python"]),
        ("b", 3001, "2024-02-05", "2024-02-20", ["SQL", "Excel"]),
        ("c", 4000, "2024-01-31", "2024-02-01", ["SQL", "Tableau"]),
        ("d", 5000, "2024-02-29", "2024-03-10", ["SQL", "R"]),
        ("e", 2500, "2024-02-01", "2024-02-01", ["Word"]),
        ("f", 9000, "2024-03-05", "2024-02-28", ["Python", "Zoom"]),
    ]
    return spark.createDataFrame(
        [(u, "Analyst", m, dt.date.fromisoformat(p), dt.date.fromisoformat(s), sk) for u, m, p, s, sk in rows],
        "uuid string, role string, salary_midpoint long, newPostingDate date, scrape_date date, skills array<string>",
    )


def test_timeframe_example(spark):
    clean = _clean(spark)
    stats = {r.timeframe: r for r in periods.timeframe_stats(clean, dt.date(2024, 3, 15)).collect()}
    assert round(stats["YTD"].avg_salary, 2) == 3611.22 and stats["YTD"].median_salary == 3001
    assert round(stats["Last Month"].avg_salary, 2) == 3500.20 and stats["Last Month"].job_count == 5
    assert round(stats["Last 6 Months"].avg_salary, 2) == 3500.09 and stats["Last 6 Months"].median_salary == 3000
    assert stats["Last Year"].job_count == 1
    top = skills.top_skills(skills.role_skill_freq(clean))
    assert top.collect()[0].top_5_skills == "SQL, Excel, Python, R, Tableau"
    combined = {r.timeframe: r for r in reports.combined_output(periods.timeframe_stats(clean, dt.date(2024, 3, 15)), top).collect()}
    assert set(combined) == {"YTD", "Last Month", "Last 6 Months"} and combined["YTD"].avg_salary == 3611
    monthly = reports.monthly_output(periods.monthly_stats(clean), top).collect()
    assert [(r.active_month, r.avg_salary, r.median_salary, r.job_count) for r in monthly] == [("2024-02", 3500, 3001, 5)]


@pytest.mark.parametrize(
    "as_of, label, months",
    [
        ("2024-01-31", "Last Month", ["2023-12"]),
        ("2024-03-31", "Last 6 Months", ["2023-10", "2023-11", "2023-12", "2024-01", "2024-02", "2024-03"]),
        ("2024-03-31", "Last Year", [f"2023-{m:02d}" for m in range(1, 13)]),
        ("2024-03-31", "YTD", ["2024-01", "2024-02", "2024-03"]),
    ],
)
def test_calendar_bounds(spark, as_of, label, months):
    all_months = [f"{y}-{m:02d}" for y in (2022, 2023, 2024) for m in range(1, 13)]
    df = spark.createDataFrame([(m,) for m in all_months], "m string")
    lab = periods.timeframe_labels(F.to_date(F.concat("m", F.lit("-01"))), as_of)
    got = sorted(r.m for r in df.where(F.array_contains(lab, label)).collect())
    assert got == months


def test_edge_values(spark):
    df = spark.createDataFrame([(2000, 3003, 2500.5), (1, 2, 2501.5), (-3, 0, 2500.6)], "lo long, hi long, x double")
    got = df.select(salary_midpoint(F.col("lo"), F.col("hi")).alias("m"), round_half_even(F.col("x")).alias("r")).collect()
    assert [(r.m, r.r) for r in got] == [(2501, 2500), (1, 2502), (-2, 2501)]
    d = spark.createDataFrame(
        [("2024-02-30",), ("junk",), ("2024-02-29",), ("2024-01-05T10:00:00",), ("05/01/2024",), ("",), (None,)], "t string"
    )
    got = [r.d for r in d.select(dates.parse_posting_date(F.col("t")).alias("d")).collect()]
    assert got == [None, None, dt.date(2024, 2, 29), dt.date(2024, 1, 5), None, None, None]


def test_legacy_list_and_number_text(spark):
    df = spark.createDataFrame(
        [("u1", "['SQL', 'Excel']", "3500.0"), ("u2", "[]", "NA"), ("u3", "['Health, Safety']", "3500.5"),
         ("u4", "[\"Driver's Licence\"]", "None"), ("u5", "nan", " 12")],
        "uuid string, skills string, salary_minimum string",
    )
    out = df.select(
        "uuid",
        legacy.parse_list_text(legacy.null_token(F.col("skills"))).alias("s"),
        legacy.whole_number_text(legacy.null_token(F.col("salary_minimum"))).alias("n"),
    ).collect()
    got = {r.uuid: (None if r.s is None else list(r.s), r.n) for r in out}
    assert got == {
        "u1": (["SQL", "Excel"], 3500),
        "u2": ([""], None),
        "u3": (["Health", "Safety"], None),
        "u4": (['"Drivers Licence"'], None),
        "u5": (None, None),
    }


# ---- writes -------------------------------------------------------------------------------------


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # A title made up for the test with a leading space, comma, quote and line break.
    title = ' Admin, "Clerk"\nNight '
    m = spark.createDataFrame([_row("a", 1, 2, 1, 1, title=title), _row("b", 1, 2, 1, 2, title="")], schemas.MASTER)
    m = m.union(spark.createDataFrame([_row("c", 1, 2, 1, 3, title=None)], schemas.MASTER))
    path = os.path.join(scratch, "m")
    csv_text.write_single_csv(exports.master_as_text(m), path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = {r.uuid: r for r in csv_text.read_exact_csv(spark, path, list(params.MASTER_COLUMNS)).collect()}
    assert back["a"].title == title and back["b"].title == "" and back["c"].title is None
    assert back["a"].skills == "['SQL']" and back["a"].salary_minimum == "1"


def test_a_large_batch_is_archived_by_several_tasks(spark, scratch):
    ws = jobs.Workspace(spark, scratch)
    small = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(small, "64k")
    try:
        rows = spark.range(0, 40000, 1, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("uuid"), "id")
        row = spark.createDataFrame([_row("a", 1, 2, 5, 1)], schemas.MASTER).drop("uuid", "seq")
        load = jobs.archive_batches(ws, rows.crossJoin(F.broadcast(row)).withColumnRenamed("id", "seq"))
    finally:
        spark.conf.unset(small)
    files = [f for f in os.listdir(f"{ws.batches_path}/batch_id=5/load={load}") if f.endswith(".parquet")]
    assert len(files) > 1 and spark.read.parquet(ws.batches_path).count() == 40000


def test_csv_of_many_parts_is_one_ordered_file(spark, scratch):
    path = os.path.join(scratch, "m")
    rows = spark.range(1000).select(F.col("id").cast("string").alias("id"), F.lit("a\nb").alias("text")).repartition(7)
    csv_text.write_single_csv(rows, path, [F.col("id").cast("int").desc()])
    assert [f for f in os.listdir(path) if not f.startswith(".")] == ["part-00000.csv"] and os.listdir(scratch) == ["m"]
    back = [r.id for r in csv_text.read_exact_csv(spark, path, ["id", "text"]).collect()]
    assert back == [str(i) for i in range(999, -1, -1)]
    csv_text.write_single_csv(rows.limit(0), os.path.join(scratch, "none"))
    assert open(os.path.join(scratch, "none", "part-00000.csv")).read() == "id,text\n"


def test_one_large_csv_is_read_by_several_tasks(spark, scratch):
    # Texts made up for the test: quotes and line breaks fall on all sides of the places where the file is split.
    odd = ["plain", 'a "b"\n\n', "\r\nx,y", "", None, '"', ' \n" "\n ']
    rows = [(str(i), odd[i % len(odd)], "z" * (i % 13)) for i in range(2000)]
    path = os.path.join(scratch, "m")
    csv_text.write_single_csv(spark.createDataFrame(rows, "id string, text string, more string"), path, [F.col("id").cast("int")])
    small = {"spark.sql.files.maxPartitionBytes": "997", "spark.sql.files.openCostInBytes": "0"}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        back = csv_text.read_exact_csv(spark, path, ["id", "text", "more"]).collect()
    finally:
        for k in small:
            spark.conf.unset(k)
    assert [tuple(r) for r in back] == rows
    with open(os.path.join(scratch, "crlf.csv"), "w", newline="") as f:
        f.write('id,text\r\n1,a\r\n2,"b\r\nc"\r\n')
    back = csv_text.read_exact_csv(spark, os.path.join(scratch, "crlf.csv"), ["id", "text"]).collect()
    assert [tuple(r) for r in back] == [("1", "a"), ("2", "b\r\nc")]


def test_report_csv_lines_and_empty_report(spark):
    combined = spark.createDataFrame(
        [("Admin, Clerk", 3000, 2900, 'SQL, "Excel"', 7, "YTD"), ("Nurse", 5000, 5000, None, 5, "YTD")],
        "role string, avg_salary int, median_salary int, top_5_skills string, job_count long, timeframe string",
    )
    tf = spark.createDataFrame([("YTD", "Admin, Clerk", 3000.4), ("YTD", "Nurse", 4999.6)],
                               "timeframe string, role string, avg_salary double")
    lines = [r.line for r in exports.report_lines(combined, tf).orderBy("line_no").collect()]
    assert lines == [
        "role,avg_salary,median_salary,top_5_skills,job_count,timeframe",
        "Nurse,5000,5000,,5,YTD",
        '"Admin, Clerk",3000,2900,"SQL, ""Excel""",7,YTD',
    ]
    empty = exports.report_lines(combined.limit(0), tf).collect()
    assert [r.line_no for r in empty] == [1]


def test_clean_job_keeps_previous_version_as_snapshot(spark, scratch, sf001):
    from roleboard.sources import tables

    ws = jobs.Workspace(spark, os.path.join(scratch, "ws"))
    jobs.upsert_job(ws, tables.posting_batches(spark, sf001), seed_master=tables.posting_master(spark, sf001))
    v1, snap1 = jobs.clean_job(ws)
    assert snap1 is None
    first = ws.clean.read(v1)
    v2, snap2 = jobs.clean_job(ws)
    assert snap2 == v1 and v2 > v1
    assert ws.clean.read(snap2).exceptAll(first).count() == 0


def test_layers_are_committed_together_and_match_queries(spark, scratch, sf001):
    from roleboard import queries

    ws = jobs.Workspace(spark, os.path.join(scratch, "ws"))
    clean = queries.clean_rows(spark, sf001)
    v = layers.build_layers_job(ws, clean)
    assert layers.layer_versions(ws) == [v]
    pairs = {
        ("silver", "role_skills"): queries.role_skill_freq(spark, sf001),
        ("silver", "top5_skills"): queries.top_skills(spark, sf001),
        ("silver", "job_months"): queries.job_months(spark, sf001),
        ("silver", "timeframe_table"): queries.timeframe_stats(spark, sf001),
        ("gold", "combined_output"): queries.combined_output(spark, sf001),
        ("gold", "monthly_output"): queries.monthly_output(spark, sf001),
    }
    for (layer, table), want in pairs.items():
        got = layers.read_layer(ws, layer, table)
        assert got.columns == want.columns, table
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, table
    assert spark.table("gold.combined_output").count() == pairs[("gold", "combined_output")].count()
    bronze = layers.read_layer(ws, "bronze", "clean_jobs")
    assert bronze.columns[-1] == "salary_midpoint" and dict(bronze.dtypes)["salary_midpoint"] == "double"


def test_history_extended_in_steps_equals_full_build(spark, scratch, sf001):
    from roleboard.sources import tables

    batches = tables.posting_batches(spark, sf001)
    seed = tables.posting_master(spark, sf001)
    full = versions.history(seed, batches)
    ws = jobs.Workspace(spark, os.path.join(scratch, "ws"))
    cut = batches.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    jobs.history_job(ws, batches.where(F.col("batch_id") <= cut), seed_master=seed)
    v = jobs.history_job(ws, batches.where(F.col("batch_id") > cut))
    got = ws.history.read(v)
    assert got.columns == full.columns

    def rows(df):
        return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())

    assert rows(got) == rows(full)
    current = got.where("is_current").drop("valid_to_batch_id", "valid_to_seq", "is_current")
    assert rows(current) == rows(versions.upsert(seed, batches))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drop_reasons_add_up(spark, data_root, folder):
    from roleboard import queries

    d = os.path.join(data_root, folder)
    reasons = {r.reason: r.postings for r in queries.clean_drop_reasons(spark, d).collect()}
    assert sum(reasons.values()) == queries.current_master(spark, d).count()
    assert reasons["kept"] == queries.clean_rows(spark, d).select("uuid").distinct().count()
    roles = queries.clean_rows(spark, d).select("role").distinct().collect()
    assert all("senior" not in r.role.lower() for r in roles)
    assert all(re.fullmatch(r"[A-Za-z &/+-]+", r.role) for r in roles)


def test_prior_max_matches_a_running_maximum(spark):
    import random

    from roleboard.operators.quality import prior_max

    rnd = random.Random(5)
    rows = [(i, f"s{rnd.randint(0, 999):03d}") for i in rnd.sample(range(10_000), 700)]
    rows.append((20_000, None))
    got = {r.k: r.prior_v for r in prior_max(spark.createDataFrame(rows, "k long, v string"), "k", "v", 16).collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        if v is not None and (best is None or v > best):
            best = v


def test_master_csv_reads_back_as_typed_rows(spark, scratch, sf001):
    from roleboard import queries

    master = queries.current_master(spark, sf001)
    path = os.path.join(scratch, "m")
    csv_text.write_single_csv(exports.master_as_text(master).drop("batch_id", "seq"), path)
    back = legacy.read_legacy_csv(spark, path)
    # Only rows the old text form can carry exactly: non-empty lists whose items hold no
    # brackets, quotes or ", ", and no text equal to a missing-value token.
    def plain_list(c):
        return (F.size(c) > 0) & F.forall(F.col(c), lambda x: ~x.contains(", ") & ~x.rlike("[\\[\\]']"))

    plain = plain_list("skills") & plain_list("employmentType")
    for c in ("position", "title", "type", "categories", "updatedAt", "newPostingDate", "scrape_date"):
        plain = plain & ~F.coalesce(F.col(c).isin(*params.NULL_TOKENS), F.lit(False))
    want = master.select(*params.POSTING_COLUMNS).where(plain)
    got = back.join(want.select("uuid"), "uuid", "left_semi")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_ingest_replay_adds_nothing_and_failed_runs_stay_out(spark, scratch, sf001):
    from roleboard import queries
    from roleboard.sources import tables

    pages_df, runs = tables.landed_pages(spark, sf001), tables.scrape_runs(spark, sf001)
    ws = jobs.Workspace(spark, os.path.join(scratch, "ws"))
    v1 = jobs.ingest_job(ws, pages_df, runs, seed_master=queries.current_master(spark, sf001))
    first = ws.master.read(v1)
    archived = sorted(os.listdir(ws.batches_path))
    v2 = jobs.ingest_job(ws, pages_df, runs)
    assert v2 > v1
    assert ws.master.read(v2).exceptAll(first).count() == 0 and first.exceptAll(ws.master.read(v2)).count() == 0
    assert sorted(os.listdir(ws.batches_path)) == archived
    failed = [r.run_id for r in ws.ingest_counts.read().where("failed").collect()]
    assert first.where(F.col("batch_id").isin(failed)).count() == 0
    assert all(r.added == 0 for r in ws.ingest_counts.read().collect())


def test_failed_layer_build_keeps_previous_version(spark, scratch, sf001):
    from roleboard import queries

    ws = jobs.Workspace(spark, os.path.join(scratch, "ws"))
    clean = queries.clean_rows(spark, sf001)
    v1 = layers.build_layers_job(ws, clean, register=False)
    with pytest.raises(Exception):
        # Clean rows without their skills column: bronze is written, then silver fails.
        layers.build_layers_job(ws, clean.drop("skills"), register=False)
    assert layers.layer_versions(ws) == [v1]
    assert layers.read_layer(ws, "gold", "combined_output").count() == queries.combined_output(spark, sf001).count()


def test_version_neighbours_across_seq_blocks(spark):
    # Versions made up for the test: one posting spread over several seq blocks and batches.
    rows = [_row("h", 1000, 2000 + i, b, s) for i, (b, s) in enumerate(
        [(1, 1), (1, 5), (1, 9000), (1, 9001), (2, 3), (2, 70000), (3, 4096), (3, 4095)])]
    rows.append(_row("q", 1000, 2000, 2, 8))
    hist = versions.history_from_versions(spark.createDataFrame(rows, schemas.MASTER))
    got = {(r.uuid, r.batch_id, r.seq): (r.valid_to_batch_id, r.valid_to_seq) for r in hist.collect()}
    order = sorted((b, s) for _, _, _, _, _, _, _, _, _, _, _, _, b, s in rows[:-1])
    for here, nxt in zip(order, order[1:] + [(None, None)]):
        assert got[("h",) + here] == nxt
    assert got[("q", 2, 8)] == (None, None)


def test_live_reposted_and_stale_postings(spark):
    # Postings made up for the test.
    live = {r.role: r.live_postings for r in reports.active_postings(_clean(spark), "2024-02-20").collect()}
    assert live == {"Analyst": 2}
    titled = spark.createDataFrame(
        [("a", "Clerk", 1, 2, "Cat", ["SQL", "Excel"]), ("b", "Clerk", 1, 2, "Cat", ["Excel", "SQL", "SQL"]),
         ("c", "Clerk", 1, 3, "Cat", ["SQL", "Excel"])],
        "uuid string, title_clean string, salary_minimum long, salary_maximum long, categories string, skills array<string>")
    assert [(r.postings, list(r.uuids)) for r in reports.repost_groups(titled).collect()] == [(2, ["a", "b"])]
    early, late = "2024-01-02_09-00-00", "2024-01-05_09-00-00"
    rows = [(*_row(u, 1, 2, b, 1)[:11], stamp, b, 1) for u, b, stamp in
            [("x", 1, late), ("x", 2, early), ("y", 1, early), ("y", 2, late)]]
    df = spark.createDataFrame(rows, schemas.MASTER)
    got = versions.stale_overwrites(df.where("batch_id = 1"), df.where("batch_id = 2")).collect()
    assert [tuple(r) for r in got] == [("x", 2, early, late)]


def test_reports_read_only_their_columns(spark, sf001):
    from roleboard import queries

    plan = queries.parse_dates(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "newPostingDate" in plan and "title" not in plan and "skills" not in plan


# ---- runs taken back, the daily job ------------------------------------------------------------------


def _landing(spark, *runs):
    """Landed pages made up for the test: (run, {posting: lowest salary}); None is an error page."""
    rows = []
    for run, postings in runs:
        full = [{"uuid": u, "salary": {"minimum": lo, "maximum": lo + 1000}} for u, lo in (postings or {}).items()]
        status, body = (500, "<html>") if postings is None else (200, json.dumps({"results": full}))
        rows.append((run, 0, status, dt.datetime(2024, 1, 1), body))
    return spark.createDataFrame(rows, schemas.LANDED_PAGE)


def _runs(spark, *started):
    return spark.createDataFrame(list(started), "run_id long, started_at timestamp")


def _salaries(ws, version=None):
    return {r.uuid: r.salary_minimum for r in ws.master.read(version).collect()}


@pytest.fixture()
def ingested(spark, scratch):
    """A workspace whose master has a, b and c; run 10 brought new versions of a and b, run 11 one of b, and d."""
    ws = jobs.Workspace(spark, os.path.join(scratch, "ws"))
    seed = spark.createDataFrame([_row("a", 1000, 3000, 1, 1), _row("b", 1000, 3000, 10, 0)], schemas.MASTER)
    jobs.upsert_job(ws, spark.createDataFrame([_row("a", 2000, 3000, 2, 1), _row("c", 2000, 3000, 2, 2)], schemas.MASTER), seed, archive=True)
    jobs.ingest_job(ws, _landing(spark, (10, {"a": 10000, "b": 10000}), (11, {"b": 11000, "d": 11000})), _runs(spark))
    assert _salaries(ws) == {"a": 10000, "b": 11000, "c": 2000, "d": 11000}
    return ws


@pytest.mark.parametrize(
    "again, want",
    [
        ({"a": 10001}, {"a": 10001, "b": 11000, "c": 2000, "d": 11000}),
        ({"b": 10001}, {"a": 2000, "b": 11000, "c": 2000, "d": 11000}),
        ({}, {"a": 2000, "b": 11000, "c": 2000, "d": 11000}),
        (None, {"a": 2000, "b": 11000, "c": 2000, "d": 11000}),
    ],
)
def test_run_that_lands_again_is_replaced(spark, ingested, again, want):
    ws = ingested
    jobs.ingest_job(ws, _landing(spark, (10, again)), _runs(spark))
    assert _salaries(ws) == want
    # A third landing gives the first result again, and postings return from the older versions.
    jobs.ingest_job(ws, _landing(spark, (10, {"a": 10000, "b": 10000})), _runs(spark))
    assert _salaries(ws) == {"a": 10000, "b": 11000, "c": 2000, "d": 11000}
    jobs.ingest_job(ws, _landing(spark, (11, {})), _runs(spark))
    assert _salaries(ws) == {"a": 10000, "b": 10000, "c": 2000}


def test_withdrawn_runs_stay_out_until_they_land_with_other_pages(spark, ingested):
    ws, lost = ingested, spark.createDataFrame([(10,), (2,)], "run_id long")
    before = ws.master.latest()
    v = jobs.withdraw_job(ws, lost)
    # b has a row of run 10 in the master that the workspace started from; that one stays.
    want = {"a": 1000, "b": 11000, "d": 11000}
    assert v > before and _salaries(ws) == want and _salaries(ws, before)["a"] == 10000
    jobs.withdraw_job(ws, lost)
    assert _salaries(ws) == want
    jobs.ingest_job(ws, _landing(spark, (10, {"a": 10000, "b": 10000})), _runs(spark))
    jobs.upsert_job(ws, spark.createDataFrame([_row("c", 2000, 3000, 2, 2)], schemas.MASTER), archive=True)
    assert _salaries(ws) == want
    jobs.ingest_job(ws, _landing(spark, (10, {"c": 10002})), _runs(spark))
    assert _salaries(ws) == {**want, "c": 10002}
    jobs.withdraw_job(ws, spark.createDataFrame([(11,)], "run_id long"))
    assert _salaries(ws) == {"a": 1000, "b": 1000, "c": 10002}


def test_strict_ingest_changes_nothing_at_a_violation(spark, ingested):
    ws = ingested
    master, archived = ws.master.latest(), os.listdir(ws.batches_path)
    with pytest.raises(jobs.PayloadError, match="run 12 has no"):
        jobs.ingest_job(ws, _landing(spark, (12, {"e": 5000})), _runs(spark), strict=True)
    assert ws.master.latest() == master and os.listdir(ws.batches_path) == archived


def test_payload_violations_by_path(spark):
    # Postings made up for the test: one complete, the others each with something missing on the way to a value.
    whole = {"uuid": "a", "title": None, "positionLevels": [{"position": 1}], "categories": [{"category": None}],
             "salary": {"minimum": 1, "maximum": 2, "type": {"salaryType": "M"}}, "employmentTypes": [],
             "skills": [{"skill": "x"}], "metadata": {"updatedAt": "u", "newPostingDate": "n"}}
    cases = [
        ({}, []),
        ({"salary": None}, ["salary_maximum", "salary_minimum", "type"]),
        ({"salary": {"minimum": None, "maximum": 1, "type": None}}, ["type"]),
        ({"skills": [{"skill": 1}, {}]}, ["skills"]),
        ({"skills": {"skill": 1}, "employmentTypes": [3]}, ["employmentType", "skills"]),
        ({"categories": [], "positionLevels": ["x"]}, ["categories", "position"]),
        ({"metadata": "x"}, ["newPostingDate", "updatedAt"]),
    ]
    body = json.dumps({"results": [{**whole, **change} for change, _ in cases] + [5]})
    df = spark.createDataFrame([(1, 0, 200, dt.datetime(2024, 1, 1), body)], schemas.LANDED_PAGE)
    got = {i: [] for i in range(len(cases) + 1)}
    for r in pages.payload_violations(df).collect():
        got[r.pos].append(r.missing_column)
    assert [sorted(got[i]) for i in range(len(cases))] == [want for _, want in cases]
    assert sorted(got[len(cases)]) == sorted(params.POSTING_COLUMNS[:-1])


def test_daily_job_takes_up_due_runs_once(spark, ingested):
    ws = ingested
    # Run 12 starts on the 2nd in UTC, and on the 3rd in local time.
    runs = _runs(spark, (12, dt.datetime(2024, 1, 2, 20)), (13, dt.datetime(2024, 1, 2, 10)))
    landed = _landing(spark, (12, {"e": 12000}), (13, {"f": 13000}))
    v1 = layers.refresh_job(ws, landed, runs, "2024-01-02", report="monthly")
    assert set(_salaries(ws)) == {"a", "b", "c", "d", "f"}
    lines = csv_text.read_text_lines(spark, layers.report_path(ws, v1)).collect()
    assert lines[0].line == "role,avg_salary,median_salary,top_5_skills,job_count,active_month"
    master, clean = ws.master.latest(), ws.clean.latest()
    v2 = layers.refresh_job(ws, landed, runs, "2024-01-02")
    assert v2 > v1 and (ws.master.latest(), ws.clean.latest()) == (master, clean)
    layers.refresh_job(ws, landed, runs, "2024-01-03")
    assert _salaries(ws)["e"] == 12000 and ws.clean.latest() > clean


def test_catalog_moves_to_a_new_version_at_once(spark, scratch, monkeypatch):
    ws = jobs.Workspace(spark, os.path.join(scratch, "ws"))
    names = [f"{layer}.{table}" for layer, table in layers.LAYER_TABLES]
    clean = spark.createDataFrame([_row(f"u{i}", 2000, 3000, 1, i) for i in range(6)], schemas.MASTER)

    def build(n):
        jobs.clean_job(ws, clean.limit(n))
        layers.build_layers_job(ws, ws.clean.read(), "2024-01-15")

    def counts():
        return [spark.table(name).count() for name in names]

    build(5)
    first = counts()
    assert first[0] == 5 and all(first[1:3])
    for layer, table in layers.LAYER_TABLES:
        read = layers.layer_path

        def broken(ws, version, at, name, here=(layer, table)):
            if (at, name) == here:
                raise OSError("disk full")
            return read(ws, version, at, name)

        with monkeypatch.context() as m:
            m.setattr(layers, "layer_path", broken)
            with pytest.raises(OSError):
                build(6)
        assert counts() == first
    build(6)
    assert counts()[0] == 6


def test_adopted_postings_are_the_oldest(spark, ingested):
    # An older master made up for the test: a is known, x is new and y has no salary.
    ws = ingested
    old = [_row("a", 500, 600, 0, 0), _row("x", 500, 600, 0, 0), _row("y", None, 600, 0, 0)]
    legacy_rows = spark.createDataFrame(old, schemas.MASTER).select(*params.POSTING_COLUMNS)
    before = _salaries(ws)
    for _ in range(2):
        jobs.adopt_job(ws, legacy_rows)
        assert _salaries(ws) == {**before, "x": 500}
        assert [(r.uuid, r.reason) for r in ws.rejected.read().collect()] == [("y", "null_salary")]
    jobs.ingest_job(ws, _landing(spark, (20, {"x": 20000})), _runs(spark))
    assert _salaries(ws)["x"] == 20000
    jobs.withdraw_job(ws, spark.createDataFrame([(20,)], "run_id long"))
    assert _salaries(ws)["x"] == 500
