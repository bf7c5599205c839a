"""DuckDB statements for the clean rows and every report built on them.

The title rules are spelled in RE2 syntax (DuckDB's regex engine); the
whitespace class is written out as in the Spark expressions.
"""

import datetime as _dt
import re

from roleboard import params
from roleboard.sql.master import COLS, MASTER_CTE, POSTING_DATE, SCRAPE_DAY
from roleboard.sql.pages import INGESTED_MASTER_CTE

WS = r"[\t-\r\x1C-\x20]"


def _rr(expr: str, pattern: str, repl: str) -> str:
    return f"regexp_replace({expr}, '{pattern}', '{repl}', 'g')"


def title_clean_sql(col: str) -> str:
    t = col
    t = _rr(t, r"[^\x00-\x7F]+", " ")
    t = _rr(t, r"\([^\n]*?\)", " ")
    t = _rr(t, r"\[[^\n]*?\]", " ")
    t = _rr(t, r"^[A-Z]{1,5}[0-9]{1,5}" + WS + "*-" + WS + "*", "")
    t = _rr(t, r"^[0-9]+" + WS + "*/" + WS + "*", "")
    t = _rr(t, r"#\w+", " ")
    t = _rr(t, r"^\W+", "")
    t = _rr(t, r"[-\t-\r\x1C-\x20]+\z", "")
    for phrase in params.PROMO_PHRASES:
        t = _rr(t, r"(?i)\b" + re.escape(phrase) + r"\b", " ")
    t = _rr(t, r"(?i)\b[0-9]+(\.[0-9]+)?" + WS + r"*days?\b", " ")
    t = f"translate({t}, '*|', '  ')"
    t = f"trim({_rr(t, WS + '+', ' ')}, ' ')"
    return (
        f"array_to_string(list_transform(regexp_extract_all({t}, '[A-Za-z]+|[^A-Za-z]+'), "
        f"lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '')"
    )


def roles_sql(col: str) -> str:
    parts = f"list_transform(string_split({col}, '/'), lambda p: trim(p, ' '))"
    kept = f"list_filter({parts}, lambda p: NOT contains(lower(p), 'senior'))"
    return f"list_filter({kept}, lambda p: regexp_full_match(p, '[A-Za-z &/+\\-]+'))"


_LEVELS = ", ".join(f"'{v}'" for v in params.ENTRY_LEVELS)
_PC = [
    "uuid", "position", "title", "salary_minimum", "salary_maximum", "type", "employmentType",
    "categories", "updatedAt", "newPostingDate", "skills", "scrape_date",
]
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _PC)

TITLED_CTE = f"""
titled AS (
    SELECT {COLS}, coalesce(title, '') AS title_filled,
        {title_clean_sql("coalesce(title, '')")} AS title_clean
    FROM master
),
roled AS (SELECT *, {roles_sql('title_clean')} AS roles FROM titled)"""

CLEAN_CTE = f"""
{TITLED_CTE},
entry AS (
    SELECT uuid, position, title_filled AS title, salary_minimum, salary_maximum, type, employmentType,
        categories, updatedAt, {POSTING_DATE.format(c='newPostingDate')} AS newPostingDate, skills,
        {SCRAPE_DAY.format(c='scrape_date')} AS scrape_date, title_clean, roles
    FROM roled
    WHERE position IN ({_LEVELS}) AND type = '{params.PAY_PERIOD}' AND salary_maximum >= {params.SALARY_FLOOR}
),
clean AS (
    SELECT uuid, position, title, salary_minimum, salary_maximum, type, employmentType, categories,
        updatedAt, newPostingDate, skills, scrape_date, title_clean,
        CAST(floor((salary_minimum + salary_maximum) / 2) AS BIGINT) AS salary_midpoint,
        unnest(roles) AS role
    FROM entry WHERE {_COMPLETE}
)"""

MONTHS_CTE = """
month_rows AS (
    SELECT * EXCLUDE (m), CAST(m AS DATE) AS m FROM (
        SELECT *, unnest(CASE WHEN date_trunc('month', newPostingDate) <= date_trunc('month', scrape_date)
            THEN generate_series(CAST(date_trunc('month', newPostingDate) AS TIMESTAMP),
                                 CAST(date_trunc('month', scrape_date) AS TIMESTAMP), INTERVAL 1 MONTH) END) AS m
        FROM clean
    )
)"""

SKILLS_CTE = """
freq AS (SELECT role, skill, count(*) AS freq FROM (SELECT role, unnest(skills) AS skill FROM clean) GROUP BY role, skill),
ranked AS (SELECT *, row_number() OVER (PARTITION BY role ORDER BY freq DESC, skill ASC NULLS FIRST) AS rn FROM freq),
top AS (SELECT role, string_agg(skill, ', ' ORDER BY rn) AS top_5_skills FROM ranked WHERE rn <= 5 GROUP BY role)"""


def _bounds(as_of: _dt.date) -> dict:
    m0 = as_of.replace(day=1)
    y0 = as_of.replace(month=1, day=1)

    def add(d, n):
        k = d.year * 12 + d.month - 1 + n
        return _dt.date(k // 12, k % 12 + 1, 1)

    return {"m0": m0, "y0": y0, "lm": add(m0, -1), "m5": add(m0, -5), "ly": add(y0, -12)}


def _timeframes_cte(as_of: _dt.date) -> str:
    b = {k: f"DATE '{v.isoformat()}'" for k, v in _bounds(as_of).items()}
    return f"""
tf_rows AS (
    SELECT 'YTD' AS timeframe, role, uuid, salary_midpoint FROM month_rows WHERE m BETWEEN {b['y0']} AND {b['m0']}
    UNION ALL SELECT 'Last Month', role, uuid, salary_midpoint FROM month_rows WHERE m = {b['lm']}
    UNION ALL SELECT 'Last 6 Months', role, uuid, salary_midpoint FROM month_rows WHERE m BETWEEN {b['m5']} AND {b['m0']}
    UNION ALL SELECT 'Last Year', role, uuid, salary_midpoint FROM month_rows WHERE m >= {b['ly']} AND m < {b['y0']}
),
tf_stats AS (
    SELECT timeframe, role, avg(CAST(salary_midpoint AS DOUBLE)) AS avg_salary,
        CAST(median(CAST(salary_midpoint AS DOUBLE)) AS DOUBLE) AS median_salary, count(DISTINCT uuid) AS job_count
    FROM tf_rows GROUP BY timeframe, role
),
combined AS (
    SELECT s.role, CAST(round_even(avg_salary, 0) AS INTEGER) AS avg_salary,
        CAST(round_even(median_salary, 0) AS INTEGER) AS median_salary, t.top_5_skills, job_count, timeframe
    FROM tf_stats s LEFT JOIN top t ON s.role = t.role WHERE job_count >= {params.MIN_JOBS}
)"""


AS_OF = params.DEFAULT_AS_OF
ALL_CTE = f"WITH {MASTER_CTE}, {CLEAN_CTE}, {MONTHS_CTE}, {SKILLS_CTE}, {_timeframes_cte(AS_OF)}"

MONTHLY_STATS_CTE = """
m_stats AS (
    SELECT strftime(m, '%Y-%m') AS active_month, role, avg(CAST(salary_midpoint AS DOUBLE)) AS avg_salary,
        CAST(median(CAST(salary_midpoint AS DOUBLE)) AS DOUBLE) AS median_salary, count(DISTINCT uuid) AS job_count
    FROM month_rows GROUP BY active_month, role
)"""

CLEAN_COLS = (
    "uuid, position, title, salary_minimum, salary_maximum, type, employmentType, categories, updatedAt, "
    "newPostingDate, skills, scrape_date, title_clean, salary_midpoint, role"
)

STATEMENTS = {
    "clean_titles": f"WITH {MASTER_CTE}, {TITLED_CTE} SELECT uuid, title_filled AS title, title_clean FROM titled",
    "split_roles": f"WITH {MASTER_CTE}, {TITLED_CTE} SELECT uuid, title_clean, roles FROM roled",
    "title_role_dictionary": f"""WITH {MASTER_CTE}, {TITLED_CTE}
        SELECT title_filled AS title, any_value(title_clean) AS title_clean, any_value(roles) AS roles,
            count(*) AS postings
        FROM roled GROUP BY title_filled""",
    "role_counts_by_level": f"""WITH {MASTER_CTE}, {TITLED_CTE}
        SELECT position, role, count(DISTINCT uuid) AS postings
        FROM (SELECT position, uuid, unnest(roles) AS role FROM roled) GROUP BY position, role""",
    "clean_drop_reasons": f"""WITH {MASTER_CTE}, {TITLED_CTE},
        r AS (SELECT CASE
            WHEN position IS NULL OR position NOT IN ({_LEVELS}) THEN 'position'
            WHEN len(roles) = 0 THEN 'no_role'
            WHEN {POSTING_DATE.format(c='newPostingDate')} IS NULL OR {SCRAPE_DAY.format(c='scrape_date')} IS NULL THEN 'bad_date'
            WHEN type IS NULL OR type <> '{params.PAY_PERIOD}' THEN 'pay_period'
            WHEN salary_maximum IS NULL OR salary_maximum < {params.SALARY_FLOOR} THEN 'salary_floor'
            WHEN NOT ({_COMPLETE.replace('title IS NOT NULL', 'title_filled IS NOT NULL')}) THEN 'incomplete'
            ELSE 'kept' END AS reason FROM roled)
        SELECT reason, count(*) AS postings FROM r GROUP BY reason""",
    "clean_jobs": f"WITH {MASTER_CTE}, {CLEAN_CTE} SELECT {CLEAN_COLS} FROM clean",
    "role_skill_freq": f"WITH {MASTER_CTE}, {CLEAN_CTE}, {SKILLS_CTE} SELECT role, skill, freq FROM freq",
    "top_skills": f"WITH {MASTER_CTE}, {CLEAN_CTE}, {SKILLS_CTE} SELECT role, top_5_skills FROM top",
    "rank_skills": f"""WITH {MASTER_CTE}, {CLEAN_CTE}, {SKILLS_CTE}
        SELECT role, CAST(rn AS INTEGER) AS rank, skill, freq FROM ranked WHERE rn <= 5""",
    "job_months": f"""WITH {MASTER_CTE}, {CLEAN_CTE}, {MONTHS_CTE}
        SELECT uuid, position, title, salary_minimum, salary_maximum, type, employmentType, categories, updatedAt,
            newPostingDate, skills, scrape_date, title_clean, CAST(salary_midpoint AS DOUBLE) AS salary_midpoint,
            role, strftime(m, '%Y-%m') AS active_month
        FROM month_rows""",
    "timeframe_stats": f"{ALL_CTE} SELECT timeframe, role, avg_salary, median_salary, job_count FROM tf_stats",
    "combined_output": f"{ALL_CTE} SELECT * FROM combined",
    "build_layers": f"{ALL_CTE} SELECT * FROM combined",
    "monthly_stats": f"""WITH {MASTER_CTE}, {CLEAN_CTE}, {MONTHS_CTE}, {MONTHLY_STATS_CTE}
        SELECT active_month, role, avg_salary, median_salary, job_count FROM m_stats""",
    "monthly_output": f"""WITH {MASTER_CTE}, {CLEAN_CTE}, {MONTHS_CTE}, {SKILLS_CTE}, {MONTHLY_STATS_CTE}
        SELECT s.role, CAST(round_even(avg_salary, 0) AS INTEGER) AS avg_salary,
            CAST(round_even(median_salary, 0) AS INTEGER) AS median_salary, t.top_5_skills, job_count, active_month
        FROM m_stats s LEFT JOIN top t ON s.role = t.role WHERE job_count >= {params.MIN_JOBS}""",
    "top_roles": f"""{ALL_CTE},
        ranked_roles AS (SELECT *, row_number() OVER (ORDER BY avg_salary DESC, role ASC) AS rank
            FROM combined WHERE timeframe = 'YTD')
        SELECT CAST(rank AS INTEGER) AS rank, role, avg_salary, median_salary, job_count,
            CAST(job_count AS VARCHAR) || ' jobs' AS jobs_label, 'YTD {AS_OF.year}' AS timeframe_label
        FROM ranked_roles WHERE rank <= {params.TOP_ROLES}""",
    "top_roles_all_timeframes": f"""{ALL_CTE},
        ranked_roles AS (SELECT *, row_number() OVER (PARTITION BY timeframe ORDER BY avg_salary DESC, role ASC) AS rank
            FROM combined)
        SELECT timeframe, CAST(rank AS INTEGER) AS rank, role, avg_salary, median_salary, job_count,
            CAST(job_count AS VARCHAR) || ' jobs' AS jobs_label,
            CASE WHEN timeframe = 'YTD' THEN 'YTD {AS_OF.year}' ELSE timeframe END AS timeframe_label
        FROM ranked_roles WHERE rank <= {params.TOP_ROLES}""",
    "role_timeframe_pivot": f"""{ALL_CTE}
        SELECT role,
            max(avg_salary) FILTER (WHERE timeframe = 'YTD') AS ytd,
            max(avg_salary) FILTER (WHERE timeframe = 'Last Month') AS last_month,
            max(avg_salary) FILTER (WHERE timeframe = 'Last 6 Months') AS last_6_months,
            max(avg_salary) FILTER (WHERE timeframe = 'Last Year') AS last_year
        FROM combined GROUP BY role""",
    "monthly_role_trend": f"""WITH {MASTER_CTE}, {CLEAN_CTE}, {MONTHS_CTE}, {MONTHLY_STATS_CTE}
        SELECT a.role, a.active_month, a.avg_salary, b.avg_salary AS prev_avg_salary,
            100.0 * (a.avg_salary - b.avg_salary) / b.avg_salary AS change_pct
        FROM m_stats a LEFT JOIN m_stats b ON a.role = b.role
            AND strftime(CAST(strptime(a.active_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH AS DATE), '%Y-%m') = b.active_month""",
    "skill_demand_by_month": f"""WITH {MASTER_CTE}, {CLEAN_CTE}, {MONTHS_CTE}
        SELECT strftime(m, '%Y-%m') AS active_month, skill, count(DISTINCT uuid) AS postings
        FROM (SELECT m, uuid, unnest(skills) AS skill FROM month_rows) GROUP BY 1, 2""",
    "active_postings_as_of": f"""WITH {MASTER_CTE}, {CLEAN_CTE}
        SELECT role, count(DISTINCT uuid) AS live_postings FROM clean
        WHERE newPostingDate <= DATE '{AS_OF.isoformat()}' AND DATE '{AS_OF.isoformat()}' <= scrape_date
        GROUP BY role""",
    "posting_lifetime_by_role": f"""WITH {MASTER_CTE}, {CLEAN_CTE},
        d AS (SELECT DISTINCT uuid, role, newPostingDate, scrape_date FROM clean)
        SELECT role, count(*) AS postings, avg(date_diff('day', newPostingDate, scrape_date)) AS avg_days,
            CAST(median(CAST(date_diff('day', newPostingDate, scrape_date) AS DOUBLE)) AS DOUBLE) AS median_days,
            CAST(max(date_diff('day', newPostingDate, scrape_date)) AS INTEGER) AS max_days
        FROM d GROUP BY role""",
    "salary_by_category": f"""WITH {MASTER_CTE}, {CLEAN_CTE},
        d AS (SELECT DISTINCT uuid, categories, salary_midpoint FROM clean)
        SELECT categories, count(DISTINCT uuid) AS postings, avg(CAST(salary_midpoint AS DOUBLE)) AS avg_salary,
            CAST(median(CAST(salary_midpoint AS DOUBLE)) AS DOUBLE) AS median_salary
        FROM d GROUP BY categories""",
    "category_role_share": f"""WITH {MASTER_CTE}, {CLEAN_CTE},
        d AS (SELECT DISTINCT uuid, categories, role FROM clean),
        tot AS (SELECT categories, count(DISTINCT uuid) AS n FROM d GROUP BY categories)
        SELECT d.categories, role, count(DISTINCT uuid) AS postings, count(DISTINCT uuid) / any_value(tot.n) AS share
        FROM d JOIN tot ON d.categories IS NOT DISTINCT FROM tot.categories GROUP BY d.categories, role""",
    "employment_type_mix": f"""WITH {MASTER_CTE}, {CLEAN_CTE}
        SELECT role, employment_type, count(DISTINCT uuid) AS postings
        FROM (SELECT role, uuid, unnest(employmentType) AS employment_type FROM clean) GROUP BY 1, 2""",
    "salary_outliers": f"""WITH {MASTER_CTE}, {CLEAN_CTE},
        d AS (SELECT DISTINCT uuid, role, salary_midpoint FROM clean),
        med AS (SELECT role, CAST(median(CAST(salary_midpoint AS DOUBLE)) AS DOUBLE) AS role_median FROM d GROUP BY role)
        SELECT uuid, d.role, salary_midpoint, role_median, salary_midpoint / role_median AS ratio
        FROM d JOIN med USING (role)
        WHERE salary_midpoint > 3 * role_median OR salary_midpoint < role_median / 3""",
    "skill_cooccurrence": f"""WITH {MASTER_CTE}, {CLEAN_CTE},
        s AS (SELECT DISTINCT uuid, skill FROM (SELECT uuid, unnest(skills) AS skill FROM clean) WHERE skill IS NOT NULL)
        SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
        FROM s a JOIN s b ON a.uuid = b.uuid AND a.skill < b.skill
        GROUP BY 1, 2 HAVING count(*) >= 20""",
    "repost_groups": f"""WITH {MASTER_CTE}, {TITLED_CTE}
        SELECT title_clean, salary_minimum, salary_maximum, categories, skill_set, count(*) AS postings,
            list_sort(list(uuid)) AS uuids
        FROM (SELECT *, list_sort(list_distinct(skills)) AS skill_set FROM titled)
        GROUP BY title_clean, salary_minimum, salary_maximum, categories, skill_set HAVING count(*) >= 2""",
}


def _csv_field(x: str) -> str:
    v = f"CAST({x} AS VARCHAR)"
    return (
        f"(CASE WHEN {v} IS NULL THEN '' "
        f"WHEN regexp_matches({v}, '[,\"\\r\\n]') OR starts_with({v}, ' ') OR ends_with({v}, ' ') "
        f"THEN '\"' || replace({v}, '\"', '\"\"') || '\"' ELSE {v} END)"
    )


_REPORT_COLS = ("role", "avg_salary", "median_salary", "top_5_skills", "job_count", "timeframe")

EXPORT_REPORT_CSV = f"""{ALL_CTE},
    lines AS (
        SELECT CAST(row_number() OVER (ORDER BY s.avg_salary DESC NULLS LAST, c.timeframe, c.role) + 1 AS INTEGER) AS line_no,
            {" || ',' || ".join(_csv_field("c." + col) for col in _REPORT_COLS)} AS line
        FROM combined c LEFT JOIN tf_stats s ON s.timeframe = c.timeframe AND s.role = c.role
    )
    SELECT CAST(1 AS INTEGER) AS line_no, '{",".join(_REPORT_COLS)}' AS line
    UNION ALL SELECT line_no, line FROM lines"""


def _list_text(x: str) -> str:
    quote = "''''"  # a SQL string literal holding one single quote
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL ELSE '[' || array_to_string(list_transform({x}, "
        f"lambda i: coalesce({quote} || i || {quote}, 'None')), ', ') || ']' END)"
    )


_MASTER_TEXT = ", ".join(
    (_list_text(c) if c in ("employmentType", "skills") else f"CAST({c} AS VARCHAR)") + f" AS {c}"
    for c in params.MASTER_COLUMNS
)

EXPORT_MASTER_CSV = f"WITH {MASTER_CTE} SELECT {_MASTER_TEXT} FROM master"

STATEMENTS.update(
    {
        "export_report_csv": EXPORT_REPORT_CSV,
        "export_master_csv": EXPORT_MASTER_CSV,
        "incremental_upsert_stream": f"WITH {MASTER_CTE}\nSELECT * FROM master",
        "streaming_role_skill_freq": STATEMENTS["role_skill_freq"],
        "streaming_monthly_output": STATEMENTS["monthly_output"],
    }
)

# The daily job's report: the gold timeframe report over the master after the
# landed runs were ingested.
def full_refresh(as_of: _dt.date) -> str:
    return (
        f"WITH {INGESTED_MASTER_CTE}, {CLEAN_CTE}, {MONTHS_CTE}, {SKILLS_CTE}, {_timeframes_cte(as_of)}\n"
        "SELECT * FROM combined"
    )


STATEMENTS["full_refresh"] = full_refresh(AS_OF)

NEAR_DUPLICATE_ROLES = f"""WITH {MASTER_CTE}, {CLEAN_CTE},
    w AS (
        SELECT role, list_distinct(list_filter(string_split(lower(role), ' '), lambda x: x <> '')) AS ws
        FROM (SELECT DISTINCT role FROM clean)
    ),
    pairs AS (
        SELECT a.role AS role_a, b.role AS role_b, len(list_intersect(a.ws, b.ws)) AS i,
            len(list_distinct(list_concat(a.ws, b.ws))) AS u
        FROM w a JOIN w b ON a.role < b.role
    )
    SELECT role_a, role_b, i / u AS similarity FROM pairs WHERE 5 * i >= 3 * u"""

# Roles of every accepted version, linked when one posting has both; the
# component of a role is the smallest role it reaches.
ROLE_ALIAS_COMPONENTS = f"""WITH RECURSIVE {MASTER_CTE},
    version_roles AS (
        SELECT DISTINCT uuid, unnest({roles_sql(title_clean_sql("coalesce(title, '')"))}) AS role
        FROM all_versions
    ),
    links AS (
        SELECT DISTINCT a.role AS a, b.role AS b FROM version_roles a JOIN version_roles b USING (uuid)
    ),
    reach(src, dst) AS (
        SELECT DISTINCT role, role FROM version_roles
        UNION
        SELECT r.src, l.b FROM reach r JOIN links l ON r.dst = l.a
    )
    SELECT src AS role, min(dst) AS component FROM reach GROUP BY src"""

STATEMENTS["near_duplicate_roles"] = NEAR_DUPLICATE_ROLES
STATEMENTS["role_alias_components"] = ROLE_ALIAS_COMPONENTS

# Share of a role's postings asking for each skill, this month and the month
# before; a skill asked for last month but not this month appears with share 0.
SKILL_TREND_BY_ROLE = f"""WITH {MASTER_CTE}, {CLEAN_CTE}, {MONTHS_CTE},
    tot AS (SELECT role, m, count(DISTINCT uuid) AS n FROM month_rows GROUP BY role, m),
    sk AS (
        SELECT role, m, skill, count(DISTINCT uuid) AS n
        FROM (SELECT role, m, uuid, unnest(skills) AS skill FROM month_rows)
        WHERE skill IS NOT NULL GROUP BY role, m, skill
    ),
    keys AS (
        SELECT role, m, skill FROM sk
        UNION SELECT role, CAST(m + INTERVAL 1 MONTH AS DATE), skill FROM sk
    ),
    j AS (
        SELECT k.role, k.m, k.skill, coalesce(c.n, 0) AS postings, t.n AS role_postings,
            coalesce(c.n, 0) / t.n AS share,
            CASE WHEN pt.n IS NOT NULL THEN coalesce(p.n, 0) / pt.n END AS prev_share
        FROM keys k
        JOIN tot t ON t.role = k.role AND t.m = k.m
        LEFT JOIN sk c ON c.role = k.role AND c.m = k.m AND c.skill = k.skill
        LEFT JOIN sk p ON p.role = k.role AND p.skill = k.skill AND p.m = CAST(k.m - INTERVAL 1 MONTH AS DATE)
        LEFT JOIN tot pt ON pt.role = k.role AND pt.m = CAST(k.m - INTERVAL 1 MONTH AS DATE)
    )
    SELECT role, strftime(m, '%Y-%m') AS active_month, skill, postings, role_postings, share, prev_share,
        share - prev_share AS share_change
    FROM j"""

# Quartiles of the salary midpoint over distinct postings per level and month.
LEVEL_SALARY_BANDS = f"""WITH {MASTER_CTE}, {CLEAN_CTE},
    p AS (SELECT DISTINCT uuid, position, salary_midpoint, newPostingDate, scrape_date FROM clean),
    pm AS (
        SELECT position, CAST(salary_midpoint AS DOUBLE) AS x,
            unnest(CASE WHEN date_trunc('month', newPostingDate) <= date_trunc('month', scrape_date)
                THEN generate_series(CAST(date_trunc('month', newPostingDate) AS TIMESTAMP),
                                     CAST(date_trunc('month', scrape_date) AS TIMESTAMP), INTERVAL 1 MONTH) END) AS m
        FROM p
    )
    SELECT position, strftime(m, '%Y-%m') AS active_month, count(*) AS postings,
        quantile_cont(x, 0.25) AS salary_p25, quantile_cont(x, 0.5) AS salary_median,
        quantile_cont(x, 0.75) AS salary_p75
    FROM pm GROUP BY position, m"""

# Per run: duration, page landing times after the start and postings whose
# current row (after the batches and the landed runs) came from the run.
RUN_LATENCY_REPORT = f"""WITH {INGESTED_MASTER_CTE},
    landed AS (
        SELECT run_id, count(DISTINCT page) AS pages_landed, min(fetched_at) AS f, max(fetched_at) AS l
        FROM landed_pages GROUP BY run_id
    ),
    whole AS MATERIALIZED (SELECT * FROM master),
    held AS (SELECT batch_id, count(*) AS n FROM whole GROUP BY batch_id)
    SELECT r.run_id, r.outcome, CAST(r.started_at AS TIMESTAMP) AS started_at,
        (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS run_seconds,
        coalesce(l.pages_landed, 0) AS pages_landed,
        (epoch_us(l.f) - epoch_us(r.started_at)) / 1e6 AS first_page_seconds,
        (epoch_us(l.l) - epoch_us(r.started_at)) / 1e6 AS last_page_seconds,
        coalesce(h.n, 0) AS current_postings
    FROM scrape_runs r LEFT JOIN landed l USING (run_id) LEFT JOIN held h ON h.batch_id = r.run_id"""

STATEMENTS["skill_trend_by_role"] = SKILL_TREND_BY_ROLE
STATEMENTS["level_salary_bands"] = LEVEL_SALARY_BANDS
STATEMENTS["run_latency_report"] = RUN_LATENCY_REPORT

# Median pay of a role's postings listing a skill against the role's median.
SKILL_SALARY_PREMIUM = f"""WITH {MASTER_CTE}, {CLEAN_CTE},
    p AS (SELECT DISTINCT role, uuid, CAST(salary_midpoint AS DOUBLE) AS x, skills FROM clean),
    r AS (SELECT role, count(*) AS role_postings, median(x) AS role_median FROM p GROUP BY role),
    s AS (
        SELECT role, skill, count(*) AS postings, median(x) AS median_salary
        FROM (SELECT DISTINCT role, uuid, x, unnest(skills) AS skill FROM p)
        WHERE skill IS NOT NULL GROUP BY role, skill HAVING count(*) >= {params.MIN_JOBS}
    )
    SELECT s.role, s.skill, s.postings, s.median_salary, r.role_postings, r.role_median,
        100.0 * (s.median_salary - r.role_median) / r.role_median AS premium_pct
    FROM s JOIN r USING (role)"""

STATEMENTS["skill_salary_premium"] = SKILL_SALARY_PREMIUM

# Distinct postings per month under their company's name without differences of case and spacing.
HIRING_COMPANY_ACTIVITY = f"""WITH {MASTER_CTE}, {CLEAN_CTE}, {MONTHS_CTE},
    named AS (SELECT uuid, trim(regexp_replace(lower(company), '[\\t-\\r ]+', ' ', 'g')) AS company FROM posting_companies),
    p AS (SELECT DISTINCT uuid, strftime(m, '%Y-%m') AS active_month, salary_midpoint FROM month_rows)
    SELECT active_month, nullif(company, '') AS company, count(*) AS postings,
        median(CAST(salary_midpoint AS DOUBLE)) AS median_salary
    FROM p LEFT JOIN named USING (uuid) GROUP BY ALL"""

# First and last monthly offer of each posting among all its accepted versions.
PAY_REVISIONS_BY_ROLE = f"""WITH {MASTER_CTE}, {CLEAN_CTE},
    offers AS (
        SELECT uuid, floor((salary_minimum + salary_maximum) / 2) AS x,
            row_number() OVER (PARTITION BY uuid ORDER BY batch_id, seq) AS up,
            row_number() OVER (PARTITION BY uuid ORDER BY batch_id DESC, seq DESC) AS down
        FROM all_versions WHERE type = 'Monthly'
    ),
    ends AS (SELECT uuid, max(x) FILTER (WHERE up = 1) AS a, max(x) FILTER (WHERE down = 1) AS b FROM offers GROUP BY uuid)
    SELECT role, count(*) AS postings, count(*) FILTER (WHERE b > a) AS raised, count(*) FILTER (WHERE b < a) AS lowered,
        median(CASE WHEN a <> b AND a > 0 THEN 100 * (b - a) / a END) AS median_change_pct
    FROM (SELECT DISTINCT uuid, role FROM clean) JOIN ends USING (uuid) GROUP BY role"""

STATEMENTS["hiring_company_activity"] = HIRING_COMPANY_ACTIVITY
STATEMENTS["pay_revisions_by_role"] = PAY_REVISIONS_BY_ROLE
