"""Landed API pages: parse, gate and flatten them into posting rows.

A landed page is one stored HTTP response of a scrape run: ``run_id``,
``page``, ``status`` and the response ``body``. Bodies are parsed once into
Spark's binary VARIANT form with ``try_parse_json``: a body that is not
complete, valid JSON becomes null instead of failing the job, and each field
is then read by path with its JSON type checked, so a wrong type yields null
for that one column and never poisons the page.

Gating walks each run's pages from 0 upward. The walk state is at most
``max_pages`` small (page, class) pairs per run, so grouping by run never
carries page contents; parsed pages are joined back only where accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roleboard import params

_NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _sub(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_string(v: Column, path: str) -> Column:
    """The text at ``path`` when it is a JSON string, else null."""
    s = _sub(v, path)
    return F.when(_json_type(s) == "STRING", F.variant_get(s, "$", "string"))


def json_whole_number(v: Column, path: str) -> Column:
    """The number at ``path`` when it is a JSON number with no fraction, else null."""
    s = _sub(v, path)
    t = _json_type(s)
    is_number = F.lit(False)
    for p in _NUMERIC_PREFIXES:
        is_number = is_number | t.startswith(p)
    d = F.try_variant_get(s, "$", "decimal(38,10)")
    return F.when(is_number & (d == F.floor(d)), F.try_variant_get(s, "$", "bigint"))


def json_array(v: Column, path: str) -> Column:
    """The array at ``path`` as an array of VARIANT items, null if not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def results_of(body: Column) -> Column:
    """The ``results`` array of a body that is a JSON object, else null."""
    v = F.try_parse_json(body)
    return F.when(_json_type(v).startswith("OBJECT"), json_array(v, "$.results"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Distinct pages with their ``results`` array parsed and walk class set.

    Rows equal in (run_id, page) are copies, so they are de-duplicated on
    those keys. Each body is parsed once, on the map side before the
    de-duplicating shuffle, so the shuffle carries the compact parsed form and every later
    step (scan, gate, flatten) reuses it instead of parsing again.
    """
    # An object that repeats a key still is an object; its last value counts.
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = pages.select("run_id", "page", "status", results_of(F.col("body")).alias("results"))
    d = parsed.dropDuplicates(["run_id", "page"])
    r = F.col("results")
    cls = (
        F.when(F.col("status") == 429, F.lit("skip"))
        .when(F.col("status") != 200, F.lit("fail"))
        .when(r.isNull(), F.lit("fail"))
        .when(F.size(r) == 0, F.lit("end"))
        .otherwise(F.lit("accept"))
    )
    return d.withColumn("cls", cls)


def run_hashes(pages: DataFrame) -> DataFrame:
    """(run_id, pages_hash): a hash that changes when a run lands with other pages."""
    one = pages.groupBy("run_id", "page").agg(F.min(F.xxhash64("page", "status", "body")).alias("h"))
    return one.groupBy("run_id").agg(F.bit_xor("h").alias("pages_hash"))


def scan_pages(pages: DataFrame) -> DataFrame:
    """What each distinct landed page holds: parse status and result count."""
    return scan_parsed(parse_pages(pages))


def scan_parsed(parsed: DataFrame) -> DataFrame:
    r = F.col("results")
    return parsed.select(
        "run_id",
        "page",
        "status",
        r.isNotNull().alias("parsed"),
        F.when(r.isNotNull(), F.size(r)).cast("int").alias("results_count"),
    )


def gate_pages(pages: DataFrame, max_pages: int = params.MAX_PAGES) -> DataFrame:
    """Per run: the accepted page numbers and whether the run fails.

    Pages 0 to ``max_pages - 1`` are walked in order. A 429 page is skipped,
    another error or an unreadable 200 body fails the run, and an empty
    result page or a missing page number ends the walk, so later pages cannot
    fail the run.
    """
    return gate_parsed(parse_pages(pages), max_pages)


def gate_parsed(parsed: DataFrame, max_pages: int = params.MAX_PAGES) -> DataFrame:
    d = parsed.select(
        "run_id", F.when(F.col("page") < max_pages, F.struct("page", "cls")).alias("p")
    )
    per_run = d.groupBy("run_id").agg(F.collect_list("p").alias("ps"))
    present = F.transform("ps", lambda p: p["page"])
    first_missing = F.array_min(F.array_except(F.sequence(F.lit(0), F.lit(max_pages - 1)), present))
    first_stop = F.array_min(
        F.transform(F.filter("ps", lambda p: p["cls"].isin("fail", "end")), lambda p: p["page"])
    )
    stop = F.least(first_missing, first_stop)
    failed = F.coalesce(
        F.exists("ps", lambda p: (p["page"] == first_stop) & (p["cls"] == "fail")) & (first_stop == stop),
        F.lit(False),
    )
    accepted = F.array_sort(
        F.transform(
            F.filter("ps", lambda p: (p["cls"] == "accept") & (stop.isNull() | (p["page"] < stop))),
            lambda p: p["page"],
        )
    )
    return per_run.select(
        "run_id",
        F.when(failed, F.array().cast("array<int>")).otherwise(accepted).alias("accepted_pages"),
        failed.alias("failed"),
    )


def accepted_parsed(parsed: DataFrame, gate: DataFrame) -> DataFrame:
    """The parsed pages that the gate accepted."""
    acc = gate.where(~F.col("failed")).select("run_id", F.explode("accepted_pages").alias("page"))
    return parsed.join(acc, ["run_id", "page"], "left_semi")


#: Where a posting has each column's value.
FIELD_PATHS = {
    "uuid": "$.uuid",
    "position": "$.positionLevels[0].position",
    "title": "$.title",
    "salary_minimum": "$.salary.minimum",
    "salary_maximum": "$.salary.maximum",
    "type": "$.salary.type.salaryType",
    "categories": "$.categories[0].category",
    "updatedAt": "$.metadata.updatedAt",
    "newPostingDate": "$.metadata.newPostingDate",
}
LIST_PATHS = {"employmentType": ("$.employmentTypes", "employmentType"), "skills": ("$.skills", "skill")}


def _field_list(item: Column, array_path: str, field: str) -> Column:
    return F.transform(json_array(item, array_path), lambda x: json_string(x, f"$.{field}"))


def _column(item: Column, name: str) -> Column:
    if name in LIST_PATHS:
        return _field_list(item, *LIST_PATHS[name])
    read = json_whole_number if name.startswith("salary_") else json_string
    return read(item, FIELD_PATHS[name])


def flatten(parsed: DataFrame) -> DataFrame:
    """One typed row per element of the parsed ``results`` array of each page.

    ``pos`` is the element's 0-based index. Level and category come from the
    first list item; employment types and skills keep every item in order.
    """
    items = parsed.select("run_id", "page", F.posexplode("results").alias("pos", "it"))
    it = F.col("it")
    return items.select(
        "run_id",
        "page",
        F.col("pos").cast("int").alias("pos"),
        *[_column(it, name).alias(name) for name in params.POSTING_COLUMNS[:-1]],
    )


def _lacking_list(item: Column, array_path: str, field: str) -> Column:
    """Whether a list is missing or one of its items lacks the field; an empty list is fine."""
    items = json_array(item, array_path)
    return items.isNull() | F.exists(items, lambda x: _sub(x, f"$.{field}").isNull())


def violations(parsed: DataFrame) -> DataFrame:
    """Each posting on the pages with each column of :func:`flatten` that it has no value for.

    The value itself may be null or of any type; what counts is that the way to it is there.
    """
    item = F.col("item")
    lacking = {name: _sub(item, path).isNull() for name, path in FIELD_PATHS.items()}
    lacking |= {name: _lacking_list(item, path, field) for name, (path, field) in LIST_PATHS.items()}
    missing = F.array_compact(F.array(*[F.when(is_missing, F.lit(name)) for name, is_missing in lacking.items()]))
    postings = parsed.select("run_id", "page", F.posexplode("results").alias("pos", "item"))
    return postings.select("run_id", "page", F.col("pos").cast("int").alias("pos"), F.explode(missing).alias("missing_column"))


def payload_violations(pages: DataFrame, max_pages: int = params.MAX_PAGES) -> DataFrame:
    """The fields that postings on accepted pages lack (see :func:`violations`)."""
    parsed = parse_pages(pages)
    return violations(accepted_parsed(parsed, gate_parsed(parsed, max_pages)))


def flatten_accepted(pages: DataFrame, max_pages: int = params.MAX_PAGES) -> DataFrame:
    """Flattened postings of the accepted pages of runs that did not fail."""
    parsed = parse_pages(pages)
    return flatten(accepted_parsed(parsed, gate_parsed(parsed, max_pages)))
