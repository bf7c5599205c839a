"""DuckDB statements of what the queries return, written independently of
the Spark code and used to test it.

Each constant is a complete statement over the input tables registered as
views under their own names (``posting_master``, ``posting_batches``,
``landed_pages``, ``scrape_runs``, ``legacy_master``). Shared steps (the
upsert, the clean rows, the month rows) are common table expressions that
the statements build on, so every statement states the whole computation.
"""

from __future__ import annotations

from roleboard.sql import master as _master
from roleboard.sql import pages as _pages
from roleboard.sql import refresh as _refresh
from roleboard.sql import reports as _reports


def all_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for mod in (_master, _pages, _reports, _refresh):
        out.update(mod.STATEMENTS)
    return out
