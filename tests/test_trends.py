"""Hand-built rows for the skill and pay reports over clean rows."""

import datetime as dt

from pyspark.sql import types as T

from roleboard.operators import reports, trends

SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
        T.StructField("salary_midpoint", T.LongType()),
        T.StructField("newPostingDate", T.DateType()),
        T.StructField("scrape_date", T.DateType()),
    ]
)


def _d(s):
    return dt.date.fromisoformat(s)


def _clean(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_skill_trend_reports_rises_drops_and_gaps(spark):
    rows = [
        # Analyst: two postings in January, one in February.
        ("a1", "Analyst", "Executive", ["SQL", "Excel", "SQL"], 3000, _d("2024-01-03"), _d("2024-01-20")),
        ("a2", "Analyst", "Executive", ["SQL", None], 3200, _d("2024-01-05"), _d("2024-01-25")),
        ("a3", "Analyst", "Executive", ["Python"], 3400, _d("2024-02-02"), _d("2024-02-10")),
        # Same posting listed twice under the role counts once.
        ("a3", "Analyst", "Executive", ["Python"], 3400, _d("2024-02-02"), _d("2024-02-10")),
        # Clerk: postings in January and March only.
        ("c1", "Clerk", "Junior Executive", ["Typing"], 2000, _d("2024-01-10"), _d("2024-01-11")),
        ("c2", "Clerk", "Junior Executive", ["Typing"], 2100, _d("2024-03-10"), _d("2024-03-11")),
    ]
    got = {
        (r.role, r.active_month, r.skill): (r.postings, r.role_postings, r.share, r.prev_share, r.share_change)
        for r in trends.skill_trend_by_role(_clean(spark, rows)).collect()
    }
    assert got == {
        ("Analyst", "2024-01", "SQL"): (2, 2, 1.0, None, None),
        ("Analyst", "2024-01", "Excel"): (1, 2, 0.5, None, None),
        # Rises from 0 and drops to 0 in February.
        ("Analyst", "2024-02", "Python"): (1, 1, 1.0, 0.0, 1.0),
        ("Analyst", "2024-02", "SQL"): (0, 1, 0.0, 1.0, -1.0),
        ("Analyst", "2024-02", "Excel"): (0, 1, 0.0, 0.5, -0.5),
        ("Clerk", "2024-01", "Typing"): (1, 1, 1.0, None, None),
        # No Clerk postings in February: no February rows and no previous share in March.
        ("Clerk", "2024-03", "Typing"): (1, 1, 1.0, None, None),
    }


def test_level_salary_bands_count_each_posting_once(spark):
    rows = [
        ("p1", "Analyst", "Executive", [], 1000, _d("2024-01-01"), _d("2024-02-15")),
        ("p1", "Clerk", "Executive", [], 1000, _d("2024-01-01"), _d("2024-02-15")),
        ("p2", "Analyst", "Executive", [], 2000, _d("2024-01-05"), _d("2024-01-06")),
        ("p3", "Analyst", "Executive", [], 4000, _d("2024-01-05"), _d("2024-01-06")),
        ("p4", "Analyst", "Fresh/entry level", [], 1500, _d("2024-02-01"), _d("2024-02-02")),
    ]
    got = {
        (r.position, r.active_month): (r.postings, r.salary_p25, r.salary_median, r.salary_p75)
        for r in trends.level_salary_bands(_clean(spark, rows)).collect()
    }
    assert got == {
        ("Executive", "2024-01"): (3, 1500.0, 2000.0, 3000.0),
        ("Executive", "2024-02"): (1, 1000.0, 1000.0, 1000.0),
        ("Fresh/entry level", "2024-02"): (1, 1500.0, 1500.0, 1500.0),
    }


def test_skill_salary_premium_against_role_median(spark):
    rows = [
        (f"s{i}", "Analyst", "Executive", ["SQL", "SQL"] + (["Excel"] if i < 2 else []), 1000 * (i + 1),
         _d("2024-01-01"), _d("2024-01-02"))
        for i in range(5)
    ]
    rows += [
        ("x1", "Analyst", "Executive", [], 10000, _d("2024-01-01"), _d("2024-01-02")),
        # The same posting listed twice under the role counts once.
        ("x1", "Analyst", "Executive", [], 10000, _d("2024-01-01"), _d("2024-01-02")),
    ]
    got = [r.asDict() for r in reports.skill_salary_premium(_clean(spark, rows)).collect()]
    assert got == [
        {
            "role": "Analyst",
            "skill": "SQL",
            "postings": 5,
            "median_salary": 3000.0,
            "role_postings": 6,
            "role_median": 3500.0,
            "premium_pct": 100.0 * (3000.0 - 3500.0) / 3500.0,
        }
    ]


def test_run_latency_counts_each_page_once_and_keeps_runs_without_pages(spark):
    from roleboard.operators import ingest

    t0 = dt.datetime(2024, 5, 1, 1, 0, 0)
    runs = spark.createDataFrame(
        [
            (1, "landed", t0, t0 + dt.timedelta(seconds=30)),
            (2, "failed", t0, None),
            (3, "ok", t0, t0 + dt.timedelta(seconds=5)),
        ],
        "run_id long, outcome string, started_at timestamp, finished_at timestamp",
    )
    pages = spark.createDataFrame(
        [
            (1, 0, t0 + dt.timedelta(seconds=2.5)),
            # The same page stored twice.
            (1, 0, t0 + dt.timedelta(seconds=2.5)),
            (1, 1, t0 + dt.timedelta(seconds=7)),
        ],
        "run_id long, page int, fetched_at timestamp",
    )
    current = spark.createDataFrame([("u1", 1, 0), ("u2", 1, 1), ("u3", 4, 0)], "uuid string, batch_id long, seq long")
    got = {r.run_id: r.asDict() for r in ingest.run_latency(runs, pages, current).collect()}
    assert (got[1]["pages_landed"], got[1]["first_page_seconds"], got[1]["last_page_seconds"]) == (2, 2.5, 7.0)
    assert (got[1]["run_seconds"], got[1]["current_postings"]) == (30.0, 2)
    assert (got[2]["run_seconds"], got[2]["pages_landed"], got[2]["first_page_seconds"]) == (None, 0, None)
    # Run 3's rows were all replaced by later runs.
    assert (got[3]["run_seconds"], got[3]["current_postings"]) == (5.0, 0)
    assert set(got) == {1, 2, 3}
