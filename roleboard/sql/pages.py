"""DuckDB statements for landed pages: scan, gate, flatten, ingest counts."""

from roleboard.sql.master import IS_VALID, MASTER_CTE

# Distinct pages with the walk class of each: skip, fail, end or accept.
PAGES_CTE = """
pages AS (SELECT DISTINCT ON (run_id, page) run_id, page, status, body FROM landed_pages),
parsed AS (
    SELECT *,
        -- Nested CASE, not AND: DuckDB may evaluate both sides of an AND, and
        -- json_type raises on a body that is not JSON.
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN coalesce(json_type(body, '$.results') = 'ARRAY', false)
                 ELSE false END
        ELSE false END AS ok
    FROM pages
),
classed AS (
    SELECT run_id, page, status, body, ok,
        CASE WHEN ok THEN json_array_length(body, '$.results') END AS n,
        CASE WHEN status = 429 THEN 'skip'
             WHEN status <> 200 THEN 'fail'
             WHEN NOT ok THEN 'fail'
             WHEN json_array_length(body, '$.results') = 0 THEN 'end'
             ELSE 'accept' END AS cls
    FROM parsed
),
walk AS (
    SELECT r.run_id,
        least(
            (SELECT min(g) FROM range(0, 5) t(g)
              WHERE g NOT IN (SELECT page FROM classed c2 WHERE c2.run_id = r.run_id)),
            (SELECT min(page) FROM classed c3
              WHERE c3.run_id = r.run_id AND c3.page < 5 AND c3.cls IN ('fail', 'end'))
        ) AS stop
    FROM (SELECT DISTINCT run_id FROM classed) r
),
gate AS (
    SELECT w.run_id,
        coalesce((SELECT cls = 'fail' FROM classed c WHERE c.run_id = w.run_id AND c.page = w.stop), false) AS failed,
        w.stop
    FROM walk w
),
accepted AS (
    SELECT c.* FROM classed c JOIN gate g USING (run_id)
    WHERE NOT g.failed AND c.cls = 'accept' AND c.page < 5 AND (g.stop IS NULL OR c.page < g.stop)
)"""

SCAN_PAGES = f"""
WITH {PAGES_CTE}
SELECT run_id, page, status, ok AS parsed, CAST(n AS INTEGER) AS results_count FROM classed"""

GATE_PAGES = f"""
WITH {PAGES_CTE}
SELECT g.run_id,
    CASE WHEN g.failed THEN CAST([] AS INTEGER[])
         ELSE coalesce((SELECT list(page ORDER BY page) FROM accepted a WHERE a.run_id = g.run_id), CAST([] AS INTEGER[]))
    END AS accepted_pages,
    g.failed
FROM gate g"""


def _str(path: str) -> str:
    return f"(CASE WHEN json_type(item, '{path}') = 'VARCHAR' THEN json_extract_string(item, '{path}') END)"


def _whole(path: str) -> str:
    return (
        f"(CASE WHEN json_type(item, '{path}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(item, '{path}') AS BIGINT) "
        f"WHEN json_type(item, '{path}') = 'DOUBLE' AND CAST(json_extract(item, '{path}') AS DOUBLE) = "
        f"floor(CAST(json_extract(item, '{path}') AS DOUBLE)) THEN CAST(CAST(json_extract(item, '{path}') AS DOUBLE) AS BIGINT) END)"
    )


def _items(path: str, field: str) -> str:
    return (
        f"(CASE WHEN json_type(item, '{path}') = 'ARRAY' THEN "
        f"list_transform(CAST(json_extract(item, '{path}') AS JSON[]), lambda x: "
        f"CASE WHEN json_type(x, '$.{field}') = 'VARCHAR' THEN json_extract_string(x, '$.{field}') END) END)"
    )


FLAT_CTE = f"""
items AS (
    SELECT run_id, page, CAST(i - 1 AS INTEGER) AS pos, CAST(arr[i] AS JSON) AS item
    FROM (SELECT run_id, page, CAST(CASE WHEN ok THEN json_extract(body, '$.results') END AS JSON[]) AS arr
          FROM accepted) a,
         range(1, len(arr) + 1) t(i)
),
flat AS (
    SELECT run_id, page, pos,
        {_str('$.uuid')} AS uuid,
        {_str('$.positionLevels[0].position')} AS position,
        {_str('$.title')} AS title,
        {_whole('$.salary.minimum')} AS salary_minimum,
        {_whole('$.salary.maximum')} AS salary_maximum,
        {_str('$.salary.type.salaryType')} AS type,
        {_items('$.employmentTypes', 'employmentType')} AS employmentType,
        {_str('$.categories[0].category')} AS categories,
        {_str('$.metadata.updatedAt')} AS updatedAt,
        {_str('$.metadata.newPostingDate')} AS newPostingDate,
        {_items('$.skills', 'skill')} AS skills
    FROM items
)"""

FLATTEN_POSTINGS = f"WITH {PAGES_CTE}, {FLAT_CTE}\nSELECT * FROM flat"

INGEST_COUNTS = f"""
WITH {PAGES_CTE}, {FLAT_CTE}, {MASTER_CTE},
per_run AS (
    SELECT run_id, count(*) AS fetched, count(*) FILTER (WHERE {IS_VALID}) AS valid FROM flat GROUP BY run_id
),
first_seen AS (SELECT uuid, min(run_id) AS run_id FROM flat WHERE {IS_VALID} GROUP BY uuid),
added AS (
    SELECT run_id, count(*) AS added FROM first_seen
    WHERE uuid NOT IN (SELECT uuid FROM master) GROUP BY run_id
)
SELECT g.run_id, g.failed,
    coalesce(p.fetched, 0) AS fetched, coalesce(p.fetched, 0) AS parsed,
    coalesce(p.valid, 0) AS valid, coalesce(a.added, 0) AS added
FROM gate g LEFT JOIN per_run p USING (run_id) LEFT JOIN added a USING (run_id)"""

RUN_OUTCOME_AUDIT = f"""
WITH {PAGES_CTE},
landed AS (SELECT run_id, count(*) AS pages_landed FROM pages GROUP BY run_id),
acc AS (SELECT run_id, count(*) AS accepted, sum(n) AS postings FROM accepted GROUP BY run_id)
SELECT r.run_id, r.outcome, CAST(coalesce(l.pages_landed, 0) AS INTEGER) AS pages_landed,
    g.failed,
    CAST(CASE WHEN g.run_id IS NOT NULL THEN coalesce(a.accepted, 0) END AS INTEGER) AS accepted,
    CAST(CASE WHEN g.run_id IS NOT NULL THEN coalesce(a.postings, 0) END AS BIGINT) AS postings
FROM scrape_runs r LEFT JOIN landed l USING (run_id) LEFT JOIN gate g USING (run_id) LEFT JOIN acc a USING (run_id)"""

STATEMENTS = {
    "scan_pages": SCAN_PAGES,
    "gate_pages": GATE_PAGES,
    "flatten_postings": FLATTEN_POSTINGS,
    "ingest_counts": INGEST_COUNTS,
    "run_outcome_audit": RUN_OUTCOME_AUDIT,
}

# The master after the landed runs: old master plus batches, then the valid
# rows of every run's accepted pages (batch_id = run id, seq in (page, pos)
# order, stamp = run start in UTC), last arrival per posting.
INGESTED_MASTER_CTE = f"""
{PAGES_CTE}, {FLAT_CTE}, {MASTER_CTE.replace("master AS (", "master_before AS (")},
run_rows AS (
    SELECT f.uuid, f.position, f.title, f.salary_minimum, f.salary_maximum, f.type, f.employmentType,
        f.categories, f.updatedAt, f.newPostingDate, f.skills,
        strftime(timezone('UTC', r.started_at) + INTERVAL 8 HOUR, '%Y-%m-%d_%H-%M-%S') AS scrape_date,
        f.run_id AS batch_id, CAST(f.page AS BIGINT) * 4294967296 + f.pos AS seq
    FROM flat f LEFT JOIN scrape_runs r USING (run_id)
),
master AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY batch_id DESC, seq DESC) AS rn
        FROM (SELECT * FROM master_before UNION ALL SELECT * FROM run_rows WHERE {IS_VALID})
    ) WHERE rn = 1
)"""

INGEST_RUNS = f"WITH {INGESTED_MASTER_CTE}\nSELECT * FROM master"

STATEMENTS.update(
    {
        "ingest_runs": INGEST_RUNS,
        "stream_ingest_pages": INGEST_RUNS,
        "stream_ingest_counts": INGEST_COUNTS,
    }
)
