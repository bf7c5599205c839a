"""DuckDB statements for the daily job on successive days, withdrawn runs and table comparisons."""

from roleboard import params
from roleboard.sql.master import COLS, IMPORT_LEGACY_MASTER, IS_VALID, MASTER_CTE
from roleboard.sql.pages import FLAT_CTE, INGEST_RUNS, PAGES_CTE
from roleboard.sql.reports import CLEAN_CTE, full_refresh


def _day(day) -> str:
    # Only pages of runs that started by then, in local time; a run that is not recorded counts at once.
    return f"""
    (WITH landed_pages AS (
        SELECT p.* FROM main.landed_pages p LEFT JOIN scrape_runs s ON s.run_id = p.run_id
        WHERE s.run_id IS NULL OR CAST(timezone('UTC', s.started_at) + INTERVAL 8 HOUR AS DATE) <= DATE '{day}'
    ), report AS ({full_refresh(day)})
    SELECT DATE '{day}' AS refreshed_on, * FROM report)"""


DAILY_REFRESH = " UNION ALL ".join(_day(day) for day in params.REFRESH_DAYS)

FAULTY = f"(SELECT run_id FROM scrape_runs WHERE source = '{params.FAULTY_SOURCE}')"

WITHDRAW_RUNS = f"""
WITH posting_batches AS (SELECT * FROM main.posting_batches WHERE batch_id NOT IN {FAULTY}),
landed_pages AS (SELECT * FROM main.landed_pages WHERE run_id NOT IN {FAULTY}),
left_over AS ({INGEST_RUNS})
SELECT * FROM left_over"""

ADOPT_LEGACY_MASTER = f"""
WITH {MASTER_CTE}, old AS ({IMPORT_LEGACY_MASTER})
SELECT {COLS} FROM master
UNION ALL
SELECT *, (SELECT min(batch_id) - 1 FROM master), 0 FROM old WHERE {IS_VALID} AND uuid NOT IN (SELECT uuid FROM master)"""

CLEAN_SNAPSHOT_DIFF = f"""
WITH old AS (
    SELECT DISTINCT ON (uuid, role) * FROM (
        WITH master AS (SELECT {COLS} FROM posting_master), {CLEAN_CTE} SELECT * FROM clean)
), new AS (
    SELECT DISTINCT ON (uuid, role) * FROM (WITH {MASTER_CTE}, {CLEAN_CTE} SELECT * FROM clean)
), pairs AS (
    SELECT coalesce(o.uuid, n.uuid) AS uuid, coalesce(o.role, n.role) AS role,
        CASE WHEN o.uuid IS NULL THEN 'added' WHEN n.uuid IS NULL THEN 'removed'
             WHEN o.position <> n.position OR o.title <> n.title OR o.salary_minimum <> n.salary_minimum
                OR o.salary_maximum <> n.salary_maximum OR o.employmentType IS DISTINCT FROM n.employmentType
                OR o.categories <> n.categories OR o.newPostingDate <> n.newPostingDate
                OR o.skills IS DISTINCT FROM n.skills THEN 'changed' END AS change,
        o.salary_midpoint AS old_midpoint, n.salary_midpoint AS new_midpoint
    FROM old o FULL JOIN new n ON o.uuid = n.uuid AND o.role = n.role
)
SELECT * FROM pairs WHERE change IS NOT NULL"""


def _absent(path: str) -> str:
    return f"json_type(item, '{path}') IS NULL"


def _absent_in_list(path: str, field: str) -> str:
    return (
        f"(CASE WHEN json_type(item, '{path}') = 'ARRAY' THEN len(list_filter(CAST(json_extract(item, '{path}') AS JSON[]), "
        f"lambda x: json_type(x, '$.{field}') IS NULL)) > 0 ELSE true END)"
    )


_LACKING = {
    "uuid": _absent("$.uuid"),
    "position": _absent("$.positionLevels[0].position"),
    "title": _absent("$.title"),
    "salary_minimum": _absent("$.salary.minimum"),
    "salary_maximum": _absent("$.salary.maximum"),
    "type": _absent("$.salary.type.salaryType"),
    "employmentType": _absent_in_list("$.employmentTypes", "employmentType"),
    "categories": _absent("$.categories[0].category"),
    "updatedAt": _absent("$.metadata.updatedAt"),
    "newPostingDate": _absent("$.metadata.newPostingDate"),
    "skills": _absent_in_list("$.skills", "skill"),
}

PAYLOAD_VIOLATIONS = f"WITH {PAGES_CTE}, {FLAT_CTE} " + " UNION ALL ".join(
    f"SELECT run_id, page, pos, '{name}' AS missing_column FROM items WHERE {lacking}" for name, lacking in _LACKING.items()
)

STATEMENTS = {
    "daily_refresh": DAILY_REFRESH,
    "withdraw_runs": WITHDRAW_RUNS,
    "adopt_legacy_master": ADOPT_LEGACY_MASTER,
    "clean_snapshot_diff": CLEAN_SNAPSHOT_DIFF,
    "payload_violations": PAYLOAD_VIOLATIONS,
}
