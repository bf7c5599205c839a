"""Title normalisation and role splitting as built-in Column expressions.

Every step is a JVM-side regular expression or higher-order function, so the
whole chain runs inside whole-stage code generation with no Python per row.

Character classes are spelled out instead of using ``\\s`` or ``.``, because
the meaning of those differs between regex dialects: ``WS`` below is the ASCII
whitespace set (tab to carriage return and the file/group/record/unit
separators up to the space).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from roleboard import params

WS = r"[\t-\r\x1C-\x20]"


def _phrase_pattern(phrase: str) -> str:
    return r"(?i)\b" + re.escape(phrase) + r"\b"


def fill_title(title: Column) -> Column:
    """A missing title becomes empty text."""
    return F.coalesce(title.cast("string"), F.lit(""))


def strip_title_noise(text: Column, promo_phrases=params.PROMO_PHRASES) -> Column:
    """Remove emoji, bracketed asides, codes, hashtags and promotional words.

    The order of the steps matters and is part of the rule: for example a
    bracket removed first leaves a space that shields a code prefix.
    """
    t = text
    # Runs of non-ASCII characters (emoji, accents) become one space.
    t = F.regexp_replace(t, r"[^\x00-\x7F]+", " ")
    # Shortest (...) and then [...] asides within a line.
    t = F.regexp_replace(t, r"\([^\n]*?\)", " ")
    t = F.regexp_replace(t, r"\[[^\n]*?\]", " ")
    # Leading job codes such as "AB03 - " and then "11/ ".
    t = F.regexp_replace(t, r"^[A-Z]{1,5}[0-9]{1,5}" + WS + "*-" + WS + "*", "")
    t = F.regexp_replace(t, r"^[0-9]+" + WS + "*/" + WS + "*", "")
    # Hashtags.
    t = F.regexp_replace(t, r"#\w+", " ")
    # Leading punctuation, then trailing hyphens and whitespace.
    t = F.regexp_replace(t, r"^\W+", "")
    t = F.regexp_replace(t, r"[-\t-\r\x1C-\x20]+\z", "")
    for phrase in promo_phrases:
        t = F.regexp_replace(t, _phrase_pattern(phrase), " ")
    # Work-week notes such as "5 days" or "5.5days".
    t = F.regexp_replace(t, r"(?i)\b[0-9]+(\.[0-9]+)?" + WS + r"*days?\b", " ")
    t = F.translate(t, "*|", "  ")
    return F.trim(F.regexp_replace(t, WS + "+", " "))


def title_case(text: Column) -> Column:
    """Capitalise every run of ASCII letters and lower-case the rest of it.

    Unlike ``initcap``, a word restarts after any non-letter, so
    ``r&d co-ordinator`` becomes ``R&D Co-Ordinator``.
    """
    runs = F.regexp_extract_all(text, F.lit("[A-Za-z]+|[^A-Za-z]+"), 0)
    return F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))),
        "",
    )


def clean_title(title: Column, promo_phrases=params.PROMO_PHRASES) -> Column:
    """Raw portal title -> clean display title."""
    return title_case(strip_title_noise(fill_title(title), promo_phrases))


def split_roles(
    title_clean: Column,
    separator: str = params.ROLE_SEPARATOR,
    excluded_term: str = params.EXCLUDED_TERM,
) -> Column:
    """Clean title -> list of role names used for grouping.

    Split literally on the separator (empty parts kept), trim each part, drop
    parts containing the excluded term in any case, then keep only non-empty
    parts made of ASCII letters, spaces and ``& / + -``. Order and repeats
    are kept.
    """
    parts = F.transform(F.split(title_clean, re.escape(separator), -1), lambda p: F.trim(p))
    kept = F.filter(parts, lambda p: ~F.lower(p).contains(excluded_term.lower()))
    return F.filter(kept, lambda p: p.rlike(r"^[A-Za-z &/+\-]+$"))
