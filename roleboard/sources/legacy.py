"""Import of a master saved as text by the older single-machine job.

In that form every column is text, missing values were written as one of a
few tokens, salaries may carry a zero fraction (``3500.0``) and lists are
written as ``['a', 'b']``. The import is a per-row projection, so it scales
with the table and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roleboard import params


def null_token(c: Column, tokens=params.NULL_TOKENS) -> Column:
    """Exact missing-value tokens become null (case-sensitive, no trimming)."""
    return F.when(~c.isin(*tokens), c)


def whole_number_text(c: Column) -> Column:
    """Decimal text with an optional all-zero fraction as BIGINT, else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.0+)?\z"), F.regexp_extract(c, r"^([+-]?[0-9]+)", 1).try_cast("long"))


def parse_list_text(c: Column) -> Column:
    """List text to a list: delete every '[', ']' and single quote, then split
    on ', '. ``[]`` gives one empty string and an item holding ', ' splits."""
    return F.split(F.translate(c, "[]'", ""), ", ", -1)


def import_legacy(legacy: DataFrame, tokens=params.NULL_TOKENS) -> DataFrame:
    """Typed master rows (without arrival columns) from the text master."""
    out = []
    for name in params.POSTING_COLUMNS:
        c = F.col(name) if name == "uuid" else null_token(F.col(name), tokens)
        if name in ("salary_minimum", "salary_maximum"):
            c = whole_number_text(c)
        elif name in ("employmentType", "skills"):
            c = parse_list_text(c)
        out.append(c.alias(name))
    return legacy.select(*out)


def read_legacy_csv(spark, path: str, tokens=params.NULL_TOKENS) -> DataFrame:
    """Typed master rows from a master saved as a CSV file with a header.

    The text is read exactly (spaces, quotes and line breaks inside quoted
    fields kept) and then imported like :func:`import_legacy`.
    """
    from roleboard.sources.csv_text import read_exact_csv

    return import_legacy(read_exact_csv(spark, path, list(params.POSTING_COLUMNS)), tokens)
