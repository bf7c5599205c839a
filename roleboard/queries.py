"""Named queries over a data folder: each takes ``(spark, data_dir)``.

A data folder holds the input tables as ``<table>.parquet``. Queries that
only compute return a lazy DataFrame; jobs that write (the ingest, clean and
layer jobs, exports and streams) write into a fresh folder under the shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard import params
from roleboard.operators import (
    approx,
    cleaning,
    exports,
    ingest,
    learning,
    periods,
    quality,
    reports,
    skills,
    trends,
    versions,
)
from roleboard.operators.ordering import global_row_number
from roleboard.plans import jobs, layers
from roleboard.session import fresh_run_dir, shared_dir
from roleboard.sources import csv_text, legacy, pages, tables
from roleboard.streaming import master_stream, pages_stream

AS_OF = params.DEFAULT_AS_OF


# ---- master -----------------------------------------------------------------


def current_master(spark: SparkSession, data_dir: str, columns=params.MASTER_COLUMNS, presence=()) -> DataFrame:
    """The master after folding all batches into the old master (not written)."""
    return versions.upsert(
        tables.posting_master(spark, data_dir), tables.posting_batches(spark, data_dir), columns, presence
    )


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows that pass the id and salary-range checks."""
    return versions.validate(tables.posting_batches(spark, data_dir))


def rejected_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows that fail validation, with the reason."""
    return versions.reject(tables.posting_batches(spark, data_dir))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-arriving batch row per posting id, without validation."""
    return versions.dedup_keep_last(tables.posting_batches(spark, data_dir))


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted version of each posting with the arrival that replaced it.

    Written as a history table started from the old master and extended by
    the batches; returns the table read back.
    """
    ws = _workspace(spark, "master_history")
    v = jobs.history_job(ws, tables.posting_batches(spark, data_dir), seed_master=tables.posting_master(spark, data_dir))
    return ws.history.read(v)


def master_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals that created or changed a posting."""
    return versions.change_log(tables.posting_master(spark, data_dir), tables.posting_batches(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose current row was scraped earlier than another version."""
    return versions.stale_overwrites(
        tables.posting_master(spark, data_dir), tables.posting_batches(spark, data_dir)
    )


def batch_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch counts of missing ids, bad ranges, repeats and bad dates."""
    return quality.batch_quality_profile(tables.posting_batches(spark, data_dir))


def late_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches that arrived after a batch stamped later."""
    return quality.late_batches(tables.posting_batches(spark, data_dir))


# ---- cleaning -----------------------------------------------------------------


# Columns of clean rows that only some reports use.
OPTIONAL = ("employmentType", "categories", "updatedAt", "skills")


def clean_rows(spark: SparkSession, data_dir: str, used=OPTIONAL) -> DataFrame:
    """Clean rows of the current master (not written), with the optional columns in ``used``.

    Of the other optional columns the upsert only carries whether they are missing.
    """
    unused = [c for c in OPTIONAL if c not in used]
    master = current_master(spark, data_dir, params.POSTING_COLUMNS, presence=unused)
    return cleaning.clean_rows(master).drop(*unused)


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean display title of every master posting."""
    return cleaning.with_titles(current_master(spark, data_dir, ["title"])).select("uuid", "title", "title_clean")


def split_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role names of every master posting."""
    return cleaning.with_titles(current_master(spark, data_dir, ["title"])).select("uuid", "title_clean", "roles")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting and scrape days and months of every master posting."""
    return cleaning.parsed_dates(current_master(spark, data_dir, ["newPostingDate", "scrape_date"]))


def entry_level_by_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry-level master postings ranked by salary midpoint, highest first."""
    m = cleaning.entry_level_midpoints(current_master(spark, data_dir, ["position", "salary_minimum", "salary_maximum"]))
    return global_row_number(m, [F.desc_nulls_last("salary_midpoint"), F.asc("uuid")], "row_pos")


def clean_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master postings counted by the first cleaning rule that drops them."""
    return cleaning.drop_reasons(current_master(spark, data_dir))


def title_role_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw titles with their clean title, roles and usage."""
    return cleaning.title_dictionary(current_master(spark, data_dir, ["title"]))


def role_counts_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per position level and role."""
    return cleaning.role_counts_by_level(current_master(spark, data_dir, ["position", "title"]))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings that look like the same job posted under different ids."""
    return reports.repost_groups(cleaning.with_titles(current_master(spark, data_dir, ["title", "salary_minimum", "salary_maximum", "categories", "skills"])))


# ---- skills and periods ---------------------------------------------------------------


def role_skill_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each skill is listed per role."""
    return skills.role_skill_freq(clean_rows(spark, data_dir, used=("skills",)))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each role's five most listed skills as one text."""
    return skills.top_skills(skills.role_skill_freq(clean_rows(spark, data_dir, used=("skills",))))


def rank_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each role's five best-ranked skills as rows, with their counts."""
    ranked = skills.ranked_skills(skills.role_skill_freq(clean_rows(spark, data_dir, used=("skills",))))
    return ranked.select("role", F.col("rank").cast("int").alias("rank"), "skill", "freq")


def job_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows expanded to their active months."""
    return periods.job_months(clean_rows(spark, data_dir))


def timeframe_stats(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Mean, median and count per timeframe and role."""
    return periods.timeframe_stats(clean_rows(spark, data_dir, used=()), as_of)


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and count per active month and role."""
    return periods.monthly_stats(clean_rows(spark, data_dir, used=()))


def shared_clean_rows(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Clean rows checkpointed to the shared folder, for reports that read
    them in more than one branch (statistics and top skills), so the upsert
    and the title chain run once instead of once per branch. Only what the
    reports read is stored; a caller names ``more`` columns."""
    shared_dir(spark)
    columns = ["uuid", "role", "salary_midpoint", "newPostingDate", "scrape_date", "skills", *more]
    return clean_rows(spark, data_dir, used=("skills", *more)).select(*columns).checkpoint(eager=True)


def combined_frames(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    clean = shared_clean_rows(spark, data_dir)
    top = skills.top_skills(skills.role_skill_freq(clean))
    return reports.combined_output(periods.timeframe_stats(clean, as_of), top)


def combined_output(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Gold timeframe report."""
    return combined_frames(spark, data_dir, as_of)


def monthly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold monthly report."""
    clean = shared_clean_rows(spark, data_dir)
    top = skills.top_skills(skills.role_skill_freq(clean))
    return reports.monthly_output(periods.monthly_stats(clean), top)


def top_roles(spark: SparkSession, data_dir: str, as_of=AS_OF, timeframe: str = params.DEFAULT_TIMEFRAME) -> DataFrame:
    """The ten best-paid roles of one timeframe."""
    return reports.top_roles(combined_frames(spark, data_dir, as_of), timeframe, as_of)


def top_roles_all_timeframes(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The ten best-paid roles of each timeframe."""
    return reports.top_roles_all(combined_frames(spark, data_dir, as_of), as_of)


def role_timeframe_pivot(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rounded mean salary per role in each timeframe side by side."""
    return reports.role_timeframe_pivot(combined_frames(spark, data_dir, as_of))


def monthly_role_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of mean salary per role."""
    return reports.monthly_role_trend(periods.monthly_stats(clean_rows(spark, data_dir, used=())))


def skill_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per month asking for each skill."""
    return reports.skill_demand_by_month(periods.job_months(clean_rows(spark, data_dir, used=("skills",))))


def active_postings_as_of(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Postings per role live on a given day."""
    return reports.active_postings(clean_rows(spark, data_dir, used=()), as_of)


def posting_lifetime_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days postings stayed visible, per role."""
    return reports.posting_lifetime(clean_rows(spark, data_dir, used=()))


def salary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary level and postings per job category."""
    return reports.salary_by_category(clean_rows(spark, data_dir, used=("categories",)))


def category_role_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each role within its category."""
    return reports.category_role_share(clean_rows(spark, data_dir, used=("categories",)))


def employment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per role and employment type."""
    return reports.employment_type_mix(clean_rows(spark, data_dir, used=("employmentType",)))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings paid far from their role's median."""
    return reports.salary_outliers(clean_rows(spark, data_dir, used=()))


def skill_trend_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each skill's share of a role's postings."""
    return trends.skill_trend_by_role(clean_rows(spark, data_dir, used=("skills",)))


def level_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles per position level and active month."""
    return trends.level_salary_bands(clean_rows(spark, data_dir, used=()))


def hiring_company_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and median pay per hiring company and month."""
    return trends.hiring_company_activity(clean_rows(spark, data_dir, used=()), tables.read_table(spark, data_dir, "posting_companies"))


def pay_revisions_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, and by how much, the pay of open postings was raised or lowered, per role."""
    offers = tables.posting_master(spark, data_dir).unionByName(versions.validate(tables.posting_batches(spark, data_dir)))
    return trends.pay_revisions(clean_rows(spark, data_dir, used=()), offers)


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay of a role's postings listing each skill against the role's median."""
    return reports.skill_salary_premium(clean_rows(spark, data_dir, used=("skills",)))


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill pairs asked for together by at least 20 postings."""
    return skills.skill_cooccurrence(clean_rows(spark, data_dir, used=("skills",)))


# ---- landed pages and ingest ------------------------------------------------------------


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status and result count of every landed page."""
    return pages.scan_pages(tables.landed_pages(spark, data_dir))


def gate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted pages and failure of every landed run."""
    return pages.gate_pages(tables.landed_pages(spark, data_dir))


def flatten_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per posting on accepted pages."""
    return pages.flatten_accepted(tables.landed_pages(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed run: fetched, parsed, valid and newly added postings."""
    return ingest.ingest_counts(
        tables.landed_pages(spark, data_dir), tables.scrape_runs(spark, data_dir), current_master(spark, data_dir)
    )


def run_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scrape run with its outcome, landed pages and gate result."""
    return ingest.run_outcome_audit(tables.scrape_runs(spark, data_dir), tables.landed_pages(spark, data_dir))


def run_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: run time, page landing times and postings it holds in the master
    after the batches and the landed runs."""
    runs, landed = tables.scrape_runs(spark, data_dir), tables.landed_pages(spark, data_dir)
    held = versions.current_arrivals(
        tables.posting_master(spark, data_dir), tables.posting_batches(spark, data_dir), ingest.run_batches(landed, runs)
    )
    return ingest.run_latency(runs, landed, held)


def payload_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed postings that lack a field which the ingest relies on."""
    return pages.payload_violations(tables.landed_pages(spark, data_dir))


def import_legacy_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed master rows from the master saved as text by the older job."""
    return legacy.import_legacy(tables.legacy_master(spark, data_dir))


# ---- jobs that write -------------------------------------------------------------------


def _workspace(spark: SparkSession, job: str) -> jobs.Workspace:
    return jobs.Workspace(spark, fresh_run_dir(spark, job))


def upsert_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the batches into the old master and write it as a new version."""
    ws = _workspace(spark, "upsert_master")
    v = jobs.upsert_job(ws, tables.posting_batches(spark, data_dir), seed_master=tables.posting_master(spark, data_dir))
    return ws.master.read(v)


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed runs on top of the upserted master; returns the new master."""
    ws = _workspace(spark, "ingest_runs")
    jobs.upsert_job(ws, tables.posting_batches(spark, data_dir), seed_master=tables.posting_master(spark, data_dir))
    v = jobs.ingest_job(ws, tables.landed_pages(spark, data_dir), tables.scrape_runs(spark, data_dir))
    return ws.master.read(v)


def clean_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the upserted master, then the clean table from it; returns the clean rows."""
    ws = _workspace(spark, "clean_jobs")
    jobs.upsert_job(ws, tables.posting_batches(spark, data_dir), seed_master=tables.posting_master(spark, data_dir))
    v, _ = jobs.clean_job(ws)
    return ws.clean.read(v)


def build_layers(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Upsert, clean and build the report layers; returns gold.combined_output."""
    ws = _workspace(spark, "build_layers")
    jobs.upsert_job(ws, tables.posting_batches(spark, data_dir), seed_master=tables.posting_master(spark, data_dir))
    jobs.clean_job(ws)
    v = layers.build_layers_job(ws, ws.clean.read(), as_of)
    return layers.read_layer(ws, "gold", "combined_output", v)


def full_refresh(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The daily job: upsert and ingest, clean, build layers, export."""
    ws = _workspace(spark, "full_refresh")
    jobs.upsert_job(ws, tables.posting_batches(spark, data_dir), seed_master=tables.posting_master(spark, data_dir))
    jobs.ingest_job(ws, tables.landed_pages(spark, data_dir), tables.scrape_runs(spark, data_dir))
    jobs.clean_job(ws)
    v = layers.build_layers_job(ws, ws.clean.read(), as_of)
    return layers.read_layer(ws, "gold", "combined_output", v)


def daily_refresh(spark: SparkSession, data_dir: str, days=params.REFRESH_DAYS) -> DataFrame:
    """The daily job on successive days of one workspace; returns each day's gold.combined_output."""
    ws = _workspace(spark, "daily_refresh")
    jobs.upsert_job(
        ws, tables.posting_batches(spark, data_dir), tables.posting_master(spark, data_dir), archive=True)
    landed, runs = tables.landed_pages(spark, data_dir), tables.scrape_runs(spark, data_dir)
    made = [(day, layers.refresh_job(ws, landed, runs, day)) for day in days]
    reports_of = [
        layers.read_layer(ws, "gold", "combined_output", v).select(F.lit(day).alias("refreshed_on"), "*") for day, v in made
    ]
    return reduce(DataFrame.unionByName, reports_of)


def withdraw_runs(spark: SparkSession, data_dir: str, run_ids=None) -> DataFrame:
    """Ingest everything, take faulty runs back out and rebuild the reports; returns the corrected master.

    ``run_ids`` lists the runs; by default they are all retries of the portal's main source.
    """
    ws = _workspace(spark, "withdraw_runs")
    jobs.upsert_job(
        ws, tables.posting_batches(spark, data_dir), tables.posting_master(spark, data_dir), archive=True)
    runs = tables.scrape_runs(spark, data_dir)
    jobs.ingest_job(ws, tables.landed_pages(spark, data_dir), runs)
    faulty = runs.where(F.col("source") == params.FAULTY_SOURCE) if run_ids is None else spark.createDataFrame(
        [(i,) for i in run_ids], "run_id long")
    v = jobs.withdraw_job(ws, faulty)
    jobs.clean_job(ws)
    layers.build_layers_job(ws, ws.clean.read())
    return ws.master.read(v)


def adopt_legacy_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted master with the postings that only the older job's master has."""
    ws = _workspace(spark, "adopt_legacy_master")
    jobs.upsert_job(ws, tables.posting_batches(spark, data_dir), seed_master=tables.posting_master(spark, data_dir))
    return ws.master.read(jobs.adopt_job(ws, import_legacy_master(spark, data_dir)))


def clean_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the clean table when the batches were folded into the old master."""
    ws = _workspace(spark, "clean_snapshot_diff")
    old = tables.posting_master(spark, data_dir)
    jobs.clean_job(ws, old)
    jobs.upsert_job(ws, tables.posting_batches(spark, data_dir), seed_master=old)
    v, snapshot = jobs.clean_job(ws)
    return cleaning.compare_clean(ws.clean.read(snapshot), ws.clean.read(v))


def export_report_csv(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Write the timeframe report as one CSV file; returns the file's numbered lines."""
    ws = _workspace(spark, "export_report_csv")
    clean = shared_clean_rows(spark, data_dir)
    tf = periods.timeframe_stats(clean, as_of)
    combined = reports.combined_output(tf, skills.top_skills(skills.role_skill_freq(clean)))
    lines = exports.report_lines(combined, tf)
    path = f"{ws.exports_root}/report"
    csv_text.write_single_text(lines, path, "line_no")
    return csv_text.read_text_lines(spark, path)


def export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master as one CSV file with list text; returns it read back."""
    ws = _workspace(spark, "export_master_csv")
    path = f"{ws.exports_root}/master"
    csv_text.write_single_csv(exports.master_as_text(current_master(spark, data_dir)), path)
    return csv_text.read_exact_csv(spark, path, list(params.MASTER_COLUMNS))


# ---- sketches for very large inputs ----------------------------------------------------------


def approx_timeframe_stats(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Timeframe statistics with sketch-based median and posting count."""
    return approx.approx_timeframe_stats(clean_rows(spark, data_dir, used=()), as_of)


def approx_monthly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct postings per active month and role."""
    return approx.approx_monthly_postings(periods.job_months(clean_rows(spark, data_dir, used=())))


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each role's top skills from one frequent-items sketch per role."""
    return approx.approx_top_skills(clean_rows(spark, data_dir, used=("skills",)))


# ---- graphs ------------------------------------------------------------------------------------


# ---- learned models ------------------------------------------------------------------------------


def salary_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted salary midpoint of every clean posting and role."""
    return learning.salary_prediction(shared_clean_rows(spark, data_dir, "position", "categories"))


def role_skill_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles grouped by the mix of skills they ask for."""
    return learning.role_skill_clusters(skills.role_skill_freq(shared_clean_rows(spark, data_dir)))


def title_role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles suggested for titles the cleaning rules reject."""
    return learning.title_role_classifier(cleaning.title_dictionary(current_master(spark, data_dir, ["title"])))


# ---- streams -----------------------------------------------------------------------------------


def _batch_stream(spark: SparkSession, data_dir: str, job: str) -> master_stream.MasterStream:
    root = fresh_run_dir(spark, job)
    return master_stream.run_master_stream(
        spark, f"{data_dir.rstrip('/')}/posting_batches.parquet", root, tables.posting_master(spark, data_dir)
    )


def incremental_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batch rows into the master; returns the master after the stream."""
    return _batch_stream(spark, data_dir, "incremental_upsert_stream").current("master")


def streaming_role_skill_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and skill counts kept current while batch rows stream in."""
    return master_stream.skill_freq_report(_batch_stream(spark, data_dir, "streaming_role_skill_freq").current("skill_freq"))


def streaming_monthly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold monthly report kept current while batch rows stream in."""
    ms = _batch_stream(spark, data_dir, "streaming_monthly_output")
    return master_stream.monthly_output_from_counts(
        ms.current("skill_freq"), ms.current("month_hist"), ms.current("month_posts")
    )


def _pages_stream(spark: SparkSession, data_dir: str, job: str) -> pages_stream.PagesStream:
    root = fresh_run_dir(spark, job)
    return pages_stream.run_pages_stream(
        spark,
        f"{data_dir.rstrip('/')}/landed_pages.parquet",
        root,
        current_master(spark, data_dir),
        tables.scrape_runs(spark, data_dir),
    )


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed pages into the master; returns the master after the stream."""
    return _pages_stream(spark, data_dir, "stream_ingest_pages").current("master")


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run ingest counts emitted while landed pages stream in."""
    return _pages_stream(spark, data_dir, "stream_ingest_counts").current("counts")
