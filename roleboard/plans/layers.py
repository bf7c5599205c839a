"""Bronze, silver and gold report tables, built as one atomic layer version.

The tables of a build go into ``layers/<layer>/<table>/version=N``. The version
counts once a single file is added to ``layers/commits``, after the last table,
so a failed build never shows a mix of old and new tables. Each table is computed
from the table below it as written, which cuts the lineage and lets every stage be
re-read or re-run on its own.

The session catalog's ``bronze``, ``silver`` and ``gold`` databases hold a view per
table. All views look up the newest commit when they are read, so one new file
moves them all to the next version together, and nothing in the catalog changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roleboard import params
from roleboard.functions.dates import portal_time
from roleboard.operators import exports, periods, reports, skills
from roleboard.plans.jobs import Workspace, clean_is_current, clean_job, ingest_job, unseen_pages
from roleboard.sources.csv_text import write_single_text
from roleboard.sources.storage import list_children, write_text_file

LAYER_TABLES = (
    ("bronze", "clean_jobs"),
    ("silver", "role_skills"),
    ("silver", "top5_skills"),
    ("silver", "job_months"),
    ("silver", "timeframe_table"),
    ("gold", "combined_output"),
    ("gold", "monthly_output"),
)


def _commits(ws: Workspace) -> str:
    return f"{ws.layers_root}/commits"


def layer_versions(ws: Workspace) -> list[int]:
    """Committed layer versions, oldest first."""
    return sorted(int(name) for name in list_children(ws.spark, _commits(ws)) if name.isdigit())


def layer_path(ws: Workspace, version: int, layer: str, table: str) -> str:
    return f"{ws.layers_root}/{layer}/{table}/version={version:06d}"


def read_layer(ws: Workspace, layer: str, table: str, version: int | None = None) -> DataFrame:
    """A table of the given or newest committed layer version."""
    v = version if version is not None else layer_versions(ws)[-1]
    return ws.spark.read.parquet(layer_path(ws, v, layer, table))


def bronze_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with the midpoint as a double, moved last."""
    others = [c for c in clean.columns if c != "salary_midpoint"]
    return clean.select(*others, F.col("salary_midpoint").cast("double").alias("salary_midpoint"))


def register_catalog(ws: Workspace) -> None:
    """Give the catalog a view of each table of this workspace, where it has none yet.

    Later builds need no change here. Moving the catalog to another workspace
    replaces the views one by one.
    """
    spark = ws.spark
    newest = f"(SELECT max(CAST(value AS INT)) FROM text.`{_commits(ws)}`)"
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{ws.root}/catalog/{layer}.db'")
    for layer, table in LAYER_TABLES:
        name = f"{layer}.{table}"
        if spark.catalog.tableExists(name):
            root = spark.sql(f"SHOW TBLPROPERTIES {name}").where("key = 'workspace'").first()
            if root and root.value == ws.root:
                continue
        columns = ", ".join(f"`{c}`" for c in read_layer(ws, layer, table).columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('workspace' = '{ws.root}') AS "
            f"SELECT {columns} FROM parquet.`{ws.layers_root}/{layer}/{table}` WHERE version = {newest}"
        )


def build_layers_job(
    ws: Workspace, clean: DataFrame, as_of=params.DEFAULT_AS_OF, register: bool = True, report: str = "timeframe"
) -> int:
    """Build the seven report tables from clean rows, export the ``timeframe`` or
    ``monthly`` report as CSV, and commit all of them together."""
    spark = ws.spark
    taken = [int(n.split("=", 1)[1]) for n in list_children(spark, f"{ws.layers_root}/bronze/clean_jobs") if "=" in n]
    v = max(taken, default=0) + 1

    def write(df: DataFrame, layer: str, table: str) -> DataFrame:
        path = layer_path(ws, v, layer, table)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    bronze = write(bronze_rows(clean), "bronze", "clean_jobs")
    role_skills = write(skills.role_skill_freq(bronze), "silver", "role_skills")
    top5 = write(skills.top_skills(role_skills), "silver", "top5_skills")
    months = write(periods.job_months(bronze), "silver", "job_months")
    tf = write(periods.timeframe_stats_from_months(months, as_of), "silver", "timeframe_table")
    combined = write(reports.combined_output(tf, top5), "gold", "combined_output")
    monthly_stats = periods.monthly_stats_from_months(months)
    monthly = write(reports.monthly_output(monthly_stats, top5), "gold", "monthly_output")
    lines = {
        "timeframe": lambda: exports.report_lines(combined, tf),
        "monthly": lambda: exports.report_lines(monthly, monthly_stats, "active_month"),
    }[report]()
    write_single_text(lines, report_path(ws, v), "line_no")
    write_text_file(spark, f"{_commits(ws)}/{v:06d}", str(v))
    if register:
        register_catalog(ws)
    return v


def report_path(ws: Workspace, version: int) -> str:
    """The folder of the report file that a layer version exported."""
    return f"{ws.exports_root}/report/version={version:06d}"


def refresh_job(
    ws: Workspace, pages: DataFrame, runs: DataFrame, day, report: str = "timeframe", strict: bool = False
) -> int:
    """The whole job of one ``day`` on a lasting workspace; returns the layer version.

    Landed runs that started by then, in local time, and that the workspace has not seen
    with these pages are ingested; a run that ``runs`` lacks counts as started. Then the
    clean table is rewritten, if the master changed, and the reports are made as of
    ``day``. Calling it again for the same day gives the same reports. A stage that fails
    leaves the earlier results of the later ones in place.
    """
    later = runs.where(portal_time(F.col("started_at")).cast("date") > F.lit(str(day)).cast("date")).select("run_id")
    new = unseen_pages(ws, pages.join(later, "run_id", "left_anti"))
    if not new.isEmpty():
        ingest_job(ws, new, runs, strict=strict)
    if not clean_is_current(ws):
        clean_job(ws)
    return build_layers_job(ws, ws.clean.read(), day, report=report)
