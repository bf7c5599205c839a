"""Business rules of the postings pipeline, kept together as plain values."""

import datetime as _dt

# Promotional phrases removed from titles, applied in this order.
PROMO_PHRASES = (
    "no interview",
    "fresh grad",
    "entry level",
    "travel opportunities",
    "travelling opportunities",
    "immediate hiring",
    "urgent hiring",
    "urgent",
    "hiring now",
    "fast hire",
)

# Position levels that count as entry level (compared case-sensitively).
ENTRY_LEVELS = ("Fresh/entry level", "Junior Executive", "Executive")

ROLE_SEPARATOR = "/"
EXCLUDED_TERM = "senior"
PAY_PERIOD = "Monthly"
SALARY_FLOOR = 2000
TOP_SKILLS = 5
MIN_JOBS = 5
TOP_ROLES = 10
DEFAULT_TIMEFRAME = "YTD"
DEFAULT_AS_OF = _dt.date(2024, 4, 15)
MAX_PAGES = 5
#: The days on which the daily job runs when none are given.
REFRESH_DAYS = (_dt.date(2024, 5, 24), _dt.date(2024, 6, 23))
#: The source whose runs are withdrawn when none are named.
FAULTY_SOURCE = "portal-main-retry"

# Timeframe labels of the calendar report, in report order.
TIMEFRAMES = ("YTD", "Last Month", "Last 6 Months", "Last Year")

# The columns of a posting as the portal describes it (master and batch).
POSTING_COLUMNS = (
    "uuid",
    "position",
    "title",
    "salary_minimum",
    "salary_maximum",
    "type",
    "employmentType",
    "categories",
    "updatedAt",
    "newPostingDate",
    "skills",
    "scrape_date",
)
ARRIVAL_COLUMNS = ("batch_id", "seq")
MASTER_COLUMNS = POSTING_COLUMNS + ARRIVAL_COLUMNS

# Columns whose change makes a new version of a posting "updated".
CHANGE_COLUMNS = (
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

# Texts the older text export used for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "null", "None", "nan")
