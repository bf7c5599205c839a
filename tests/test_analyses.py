"""Queries without a SQL statement, checked against brute force or tolerances."""

import itertools
import math
import re
import os
from collections import Counter, defaultdict

import pytest

from roleboard import queries
from roleboard.sql import all_queries
from tests.compare import duck_rows

SQL = all_queries()


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def _clean_rows(d):
    cols, rows = duck_rows(d, SQL["clean_jobs"])
    return [dict(zip(cols, r)) for r in rows]


def test_skill_cooccurrence_threshold_boundary(spark, d):
    got = {(r.skill_a, r.skill_b): r.postings for r in queries.skill_cooccurrence(spark, d).collect()}
    assert all(v >= 20 for v in got.values())
    assert all(a < b for a, b in got)


def test_approx_timeframe_stats_within_tolerance(spark, d):
    exact = {(r.timeframe, r.role): r for r in queries.timeframe_stats(spark, d).collect()}
    approx = {(r.timeframe, r.role): r for r in queries.approx_timeframe_stats(spark, d).collect()}
    assert approx.keys() == exact.keys()
    cols, rows = duck_rows(
        d,
        SQL["timeframe_stats"].replace(
            "SELECT timeframe, role, avg_salary, median_salary, job_count FROM tf_stats",
            "SELECT timeframe, role, list_sort(list(salary_midpoint)) FROM tf_rows GROUP BY ALL",
        ),
    )
    values = {(t, r): v for t, r, v in rows}
    for k, e in exact.items():
        a = approx[k]
        assert math.isclose(a.avg_salary, e.avg_salary, rel_tol=1e-9)
        if e.job_count < 100:
            assert a.job_count == e.job_count
        else:
            assert abs(a.job_count - e.job_count) <= 0.02 * e.job_count
        vs = values[k]
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == a.median_salary]
        assert ranks, "the approximate median must be a value of the group"
        assert min(abs(rk - n / 2) for rk in ranks) <= 0.01 * n + 1


def test_approx_monthly_postings_within_tolerance(spark, d):
    cols, rows = duck_rows(
        d,
        SQL["monthly_stats"].replace(
            "SELECT active_month, role, avg_salary, median_salary, job_count FROM m_stats",
            "SELECT active_month, role, job_count FROM m_stats",
        ),
    )
    exact = {(m, r): n for m, r, n in rows}
    got = {(r.active_month, r.role): r.postings for r in queries.approx_monthly_postings(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.02 * n


def test_approx_top_skills_guarantee(spark, d):
    cols, rows = duck_rows(d, SQL["role_skill_freq"])
    freq = defaultdict(dict)
    for role, skill, f in rows:
        if skill is not None:
            freq[role][skill] = f
    got = {r.role: list(r.skills) for r in queries.approx_top_skills(spark, d).collect()}
    assert got.keys() == freq.keys()
    for role, fs in freq.items():
        n = sum(fs.values())
        counts = sorted(fs.values(), reverse=True)
        f5 = counts[4] if len(counts) >= 5 else 0
        listed = got[role]
        assert len(listed) == len(set(listed)) <= 5
        if len(fs) <= 5:
            assert set(listed) == set(fs)
        for s in listed:
            assert fs[s] >= f5 - 0.001 * n
        for s, f in fs.items():
            if f > f5 + 0.001 * n:
                assert s in listed


def _mae(rows, pred):
    return sum(abs(pred(r) - r.salary_midpoint) for r in rows) / len(rows)


def test_salary_prediction_learns_from_features(spark):
    import random

    from roleboard.operators import learning

    # Postings made up for the test, with salary driven by role, level and one skill.
    rnd = random.Random(3)
    base = {"Clerk": 2200, "Analyst": 4200, "Engineer": 6200}
    level = {"Fresh/entry level": 0, "Junior Executive": 300, "Executive": 700}
    rows = []
    for i in range(1200):
        role = rnd.choice(list(base))
        pos = rnd.choice(list(level))
        skills = rnd.sample(["SQL", "Excel", "Python", "Driving"], 2)
        pay = base[role] + level[pos] + (500 if "Python" in skills else 0) + rnd.randint(-150, 150)
        rows.append((f"u{i}", role, pos, "Cat" if i % 2 else None, skills, pay))
    # Odd rows: a posting listed under two roles, an empty skill list and an extreme salary.
    rows.append(("u-multi", "Clerk", "Executive", "Cat", [], 2900))
    rows.append(("u-multi", "Analyst", "Executive", "Cat", [], 2900))
    rows.append(("u-high", "Clerk", "Executive", "Cat", ["SQL"], 250000))
    df = spark.createDataFrame(
        rows, "uuid string, role string, position string, categories string, skills array<string>, salary_midpoint long"
    )
    out = learning.salary_prediction(df).collect()
    assert {(r.uuid, r.role) for r in out} == {(r[0], r[1]) for r in rows}
    test = [r for r in out if r.holdout and r.uuid.startswith("u") and r.salary_midpoint < 100000]
    train = sorted(r.salary_midpoint for r in out if not r.holdout)
    median = train[len(train) // 2]
    assert _mae(test, lambda r: r.predicted_midpoint) < 0.3 * _mae(test, lambda r: median)


def test_salary_prediction_no_worse_than_a_constant_on_real_rows(spark, d):
    rows = queries.salary_prediction(spark, d).collect()
    train = sorted(r.salary_midpoint for r in rows if not r.holdout)
    test = [r for r in rows if r.holdout]
    assert test and all(math.isfinite(r.predicted_midpoint) for r in rows)
    median = train[len(train) // 2]
    assert _mae(test, lambda r: r.predicted_midpoint) <= 1.15 * _mae(test, lambda r: median)


def test_title_classifier_beats_majority_on_held_out_titles(spark, d):
    rows = queries.title_role_classifier(spark, d).collect()
    train = Counter(r.roles[0] for r in rows if not r.rejected and not r.holdout)
    majority = train.most_common(1)[0][0]
    test = [r for r in rows if not r.rejected and r.holdout]
    assert test
    acc = sum(r.predicted_role == r.roles[0] for r in test) / len(test)
    base = sum(majority == r.roles[0] for r in test) / len(test)
    assert acc > base
    assert all(r.predicted_role for r in rows if r.rejected)


def test_role_skill_clusters_group_similar_roles(spark, d):
    rows = queries.role_skill_clusters(spark, d).collect()
    roles = {r.role for r in rows}
    cols, want = duck_rows(d, "WITH x AS (" + SQL["role_skill_freq"] + ") SELECT DISTINCT role FROM x WHERE skill IS NOT NULL")
    assert roles == {r[0] for r in want}
    assert len({r.cluster for r in rows}) > 1


def test_role_skill_clusters_separate_distinct_skill_mixes(spark):
    from roleboard.operators import learning

    # Skill counts made up for the test: two families of roles with different skill mixes.
    rows = []
    for i in range(5):
        rows += [(f"Data {i}", "SQL", 10 + i), (f"Data {i}", "Python", 8), (f"Data {i}", "Excel", 1)]
        rows += [(f"Driver {i}", "Driving", 20 * (i + 1)), (f"Driver {i}", "Forklift", 15 * (i + 1))]
    # Odd rows: a skill name that differs only in case, and a role with a single skill.
    rows += [("Data 0", "sql", 2), ("Driver 9", "Driving", 1)]
    freq = spark.createDataFrame(rows, "role string, skill string, freq long")
    got = {r.role: r.cluster for r in learning.role_skill_clusters(freq, k=2).collect()}
    data = {got[f"Data {i}"] for i in range(5)}
    drivers = {got[f"Driver {i}"] for i in range(5)} | {got["Driver 9"]}
    assert len(data) == 1 and len(drivers) == 1 and data != drivers


def test_title_classifier_in_blocks_equals_a_full_naive_bayes_table(spark, monkeypatch):
    from roleboard.operators import learning

    monkeypatch.setattr(learning, "ROLE_BLOCK", 2)
    monkeypatch.setattr(learning, "TITLE_BLOCK", 7)
    roles = ["Chef", "Senior Chef", "Data Analyst", "Driver", "Night Driver"]
    rows = [(f"{role} {tag} {i}", [role], 1) for role in roles for i, tag in enumerate(["urgent", "west", "urgent east", "#A1"])]
    rows += [("chef wanted", [], 1), ("???", [], 1), ("night chef west west", [], 1)]
    got = learning.title_role_classifier(spark.createDataFrame(rows, "title string, roles array<string>, postings long")).collect()
    assert len(got) == len(rows)
    bags = {r.title: Counter(w for w in re.split("[^a-z0-9+#&]+", r.title.lower()) if w) for r in got}
    train = [r for r in got if r.roles and not r.holdout]
    words = {w for r in train for w in bags[r.title]}
    idf = {w: math.log((len(train) + 1) / (sum(w in bags[r.title] for r in train) + 1)) for w in words}
    label = Counter(r.roles[0] for r in train)
    mass = {role: {w: 0.5 + sum(bags[r.title][w] * idf[w] for r in train if r.roles[0] == role) for w in words} for role in label}
    for r in got:
        score = {
            role: math.log(n + 0.5) + sum(k * idf[w] * math.log(mass[role][w] / sum(mass[role].values())) for w, k in bags[r.title].items() if w in words)
            for role, n in label.items()
        }
        best = min(score, key=lambda role: (-round(score[role], 9), -label[role], role))
        assert r.predicted_role == best
        assert math.isclose(r.confidence, math.exp(score[best]) / sum(map(math.exp, score.values())), rel_tol=1e-9)
