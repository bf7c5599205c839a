"""Allowing or blocking web pages by their address.

Rules for hosts and paths decide first. Other addresses are judged by
gradient-boosted trees over features of the address itself: its length, depth,
digits, entropy and parameters, and how often addresses with the same ending of
the host were blocked. The trees learn from the addresses that rules decide.

Everything runs as DataFrame functions and Spark ML. A null address, or one
without ``://``, has an empty host and path, fits no rule and is judged by the trees.
If the labelled addresses are all of one kind, so is every verdict; with none, all
are allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard.llm.store import keep
from roleboard.sources.tables import read_table

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
#: About so many labelled addresses are used to fit the trees, chosen by hash.
TRAINING_ROWS = 50_000
TREES, DEPTH = 20, 4
FEATURES = ["length", "host_length", "depth", "host_parts", "digits", "hyphens", "entropy", "parameters", "suffix_blocked"]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _UPPER.lower()), F.regexp_extract(url, _URL, 2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the path; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        on_host = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(on_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path and others) with the features that need no other address, and suffix."""
    url = F.coalesce("url", F.lit(""))
    n = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length("host"), "depth": _count(F.col("path"), "/"),
        "host_parts": _count(F.col("host"), r"\."), "digits": _count(url, "[0-9]") / n, "hyphens": _count(F.col("host"), "-"),
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda a, c: a - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0)),
        "parameters": _count(F.regexp_extract(url, r"\?([^#]*)", 1), "=").cast("int"),
        "suffix": F.substring_index("host", ".", -1),
    })


def judge(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` (page_id, url) with host, path, the rule that fits and the verdict."""
    host, path = split_url(F.col("url"))
    found = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    found = found.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for kv in rules.items() for x in kv])
    found = found.withColumn("by_rule", F.when(F.col("rule").isNotNull(), verdicts[F.col("rule")]))
    found = keep(lexical_features(found), "url-features")

    labelled = found.where("by_rule is not null").withColumn("label", (F.col("by_rule") == "block").cast("double"))
    seen, blocked = labelled.agg(F.count("*"), F.sum("label")).first()
    final = ["page_id", "host", "path", "rule"]
    if not seen or blocked in (0, seen):
        return found.select(*final, F.coalesce("by_rule", F.lit("block" if seen and blocked else "allow")).alias("verdict"))
    # Endings seen rarely lean towards the overall share.
    suffixes = labelled.groupBy("suffix").agg(((F.sum("label") + 10 * blocked / seen) / (F.count("*") + 10)).alias("suffix_blocked"))
    everything = found.join(suffixes, "suffix", "left").fillna(blocked / seen, ["suffix_blocked"])
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    chosen = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, TRAINING_ROWS / seen))
    sample = vectors.transform(everything.where(F.col("by_rule").isNotNull() & chosen)).select(
        "features", (F.col("by_rule") == "block").cast("double").alias("label"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(sample)
    judged = trees.transform(vectors.transform(everything))
    learned = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(*final, F.coalesce("by_rule", learned).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every crawled page."""
    return judge(read_table(spark, data_dir, "pages"))
