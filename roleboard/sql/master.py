"""DuckDB statements for batch validation, the upsert and version history."""

from roleboard import params

COLS = (
    "uuid, position, title, salary_minimum, salary_maximum, type, employmentType, categories, "
    "updatedAt, newPostingDate, skills, scrape_date, batch_id, seq"
)

IS_VALID = (
    "uuid IS NOT NULL AND salary_minimum IS NOT NULL AND salary_maximum IS NOT NULL "
    "AND salary_maximum > salary_minimum"
)

# Old master rows plus valid batch rows, and the latest of them per uuid.
MASTER_CTE = f"""
valid_batches AS (SELECT {COLS} FROM posting_batches WHERE {IS_VALID}),
all_versions AS (
    SELECT {COLS} FROM posting_master
    UNION ALL
    SELECT {COLS} FROM valid_batches
),
master AS (
    SELECT {COLS} FROM (
        SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY batch_id DESC, seq DESC) AS rn
        FROM all_versions
    ) WHERE rn = 1
)"""

DISTINCT_VERSIONS_CTE = f"""
versions AS (SELECT DISTINCT ON (uuid, batch_id, seq) {COLS} FROM all_versions)"""

VALIDATE_BATCH = f"SELECT {COLS} FROM posting_batches WHERE {IS_VALID}"

REJECTED_BATCH_ROWS = f"""
SELECT {COLS},
    CASE WHEN uuid IS NULL THEN 'null_uuid'
         WHEN salary_minimum IS NULL OR salary_maximum IS NULL THEN 'null_salary'
         ELSE 'bad_range' END AS reason
FROM posting_batches
WHERE NOT ({IS_VALID})"""

DEDUP_KEEP_LAST = f"""
SELECT {COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY batch_id DESC, seq DESC) AS rn
    FROM posting_batches WHERE uuid IS NOT NULL
) WHERE rn = 1"""

UPSERT_MASTER = f"WITH {MASTER_CTE}\nSELECT * FROM master"

MASTER_HISTORY = f"""
WITH {MASTER_CTE}, {DISTINCT_VERSIONS_CTE}
SELECT {COLS},
    lead(batch_id) OVER w AS valid_to_batch_id,
    lead(seq) OVER w AS valid_to_seq,
    lead(batch_id) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY uuid ORDER BY batch_id, seq)"""

_CHANGED = " OR ".join(
    f"{c} IS DISTINCT FROM lag({c}) OVER w"
    for c in (
        "position",
        "title",
        "salary_minimum",
        "salary_maximum",
        "type",
        "employmentType",
        "categories",
        "newPostingDate",
        "skills",
    )
)

MASTER_CHANGE_LOG = f"""
WITH {MASTER_CTE}, {DISTINCT_VERSIONS_CTE},
marked AS (
    SELECT uuid, batch_id, seq, salary_minimum, salary_maximum,
        CASE WHEN lag(batch_id) OVER w IS NULL THEN 'new'
             WHEN {_CHANGED} THEN 'updated' END AS change
    FROM versions
    WINDOW w AS (PARTITION BY uuid ORDER BY batch_id, seq)
)
SELECT uuid, batch_id, seq, change, salary_minimum, salary_maximum FROM marked WHERE change IS NOT NULL"""

STALE_OVERWRITES = f"""
WITH {MASTER_CTE},
per AS (
    SELECT uuid,
        arg_max(batch_id, (batch_id, seq)) AS master_batch_id,
        arg_max(scrape_date, (batch_id, seq)) AS master_scrape_date,
        max(scrape_date) AS newest_scrape_date
    FROM all_versions GROUP BY uuid
)
SELECT uuid, master_batch_id, master_scrape_date, newest_scrape_date
FROM per WHERE master_scrape_date < newest_scrape_date"""

# A posting date: ISO date, or ISO timestamp cut to its day; else null.
POSTING_DATE = """(CASE
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?')
        THEN CAST(try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') AS DATE)
    END)"""

SCRAPE_DAY = "CAST(try_strptime({c}, '%Y-%m-%d_%H-%M-%S') AS DATE)"

BATCH_QUALITY_PROFILE = f"""
SELECT batch_id,
    count(*) AS rows,
    count(*) FILTER (WHERE uuid IS NULL) AS null_uuid,
    count(*) FILTER (WHERE NOT coalesce(salary_maximum > salary_minimum, false)) AS bad_salary,
    count(*) - count(DISTINCT seq) AS repeated_rows,
    count(DISTINCT uuid) AS distinct_uuids,
    count(*) FILTER (WHERE {POSTING_DATE.format(c='newPostingDate')} IS NULL) AS bad_posting_date
FROM posting_batches GROUP BY batch_id"""

LATE_BATCH_REPORT = """
WITH per AS (SELECT batch_id, min(scrape_date) AS stamp FROM posting_batches GROUP BY batch_id),
w AS (
    SELECT batch_id, stamp,
        max(stamp) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_stamp
    FROM per
)
SELECT batch_id, stamp, prior_max_stamp,
    coalesce(stamp < prior_max_stamp, false) AS late,
    CAST(CASE WHEN stamp < prior_max_stamp
         THEN date_diff('day', CAST(substr(stamp, 1, 10) AS DATE), CAST(substr(prior_max_stamp, 1, 10) AS DATE))
         ELSE 0 END AS INTEGER) AS days_late
FROM w"""

PARSE_DATES = f"""
WITH {MASTER_CTE},
d AS (
    SELECT uuid, {POSTING_DATE.format(c='newPostingDate')} AS posting_date,
        {SCRAPE_DAY.format(c='scrape_date')} AS scrape_day
    FROM master
)
SELECT uuid, posting_date, scrape_day,
    strftime(posting_date, '%Y-%m') AS posting_month, strftime(scrape_day, '%Y-%m') AS scrape_month
FROM d"""

ENTRY_LEVEL_BY_MIDPOINT = f"""
WITH {MASTER_CTE},
e AS (
    SELECT uuid, CAST(floor((salary_minimum + salary_maximum) / 2) AS BIGINT) AS salary_midpoint
    FROM master WHERE position IN ('Fresh/entry level', 'Junior Executive', 'Executive')
)
SELECT uuid, salary_midpoint,
    row_number() OVER (ORDER BY salary_midpoint DESC NULLS LAST, uuid ASC) AS row_pos
FROM e"""

_TOKENS = ", ".join(f"'{t}'" for t in params.NULL_TOKENS)


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _num(c: str) -> str:
    t = _tok(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0+)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)"
    )


def _list(c: str) -> str:
    t = _tok(c)
    return f"string_split(translate({t}, '[]''', ''), ', ')"


IMPORT_LEGACY_MASTER = f"""
SELECT uuid, {_tok('position')} AS position, {_tok('title')} AS title,
    {_num('salary_minimum')} AS salary_minimum, {_num('salary_maximum')} AS salary_maximum,
    {_tok('type')} AS type, {_list('employmentType')} AS employmentType,
    {_tok('categories')} AS categories, {_tok('updatedAt')} AS updatedAt,
    {_tok('newPostingDate')} AS newPostingDate, {_list('skills')} AS skills,
    {_tok('scrape_date')} AS scrape_date
FROM legacy_master"""

STATEMENTS = {
    "validate_batch": VALIDATE_BATCH,
    "rejected_batch_rows": REJECTED_BATCH_ROWS,
    "dedup_keep_last": DEDUP_KEEP_LAST,
    "upsert_master": UPSERT_MASTER,
    "master_history": MASTER_HISTORY,
    "master_change_log": MASTER_CHANGE_LOG,
    "stale_overwrites": STALE_OVERWRITES,
    "batch_quality_profile": BATCH_QUALITY_PROFILE,
    "late_batch_report": LATE_BATCH_REPORT,
    "parse_dates": PARSE_DATES,
    "entry_level_by_midpoint": ENTRY_LEVEL_BY_MIDPOINT,
    "import_legacy_master": IMPORT_LEGACY_MASTER,
}
