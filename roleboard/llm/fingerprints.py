"""SimHash fingerprints of whole texts, and searching them by Hamming distance.

The terms of a text are its five-word shingles. Each occurrence votes with its
64-bit hash: for a bit that is set, against one that is not; so a term weighs as
often as it occurs. A fingerprint has the bits with a majority. Votes are counted
in plain sums: a long holds four 16-bit counters, and a text's terms are counted
in parts of at most 60,000, so no counter can overflow.

``within`` finds all fingerprints within a radius r through block tables: the bits
are dealt into r + 1 blocks, of which at least one is equal in any such pair.

Everything here is DataFrame functions. Null counts as an empty text. A text of
fewer than five words is one term. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roleboard.llm.store import keep
from roleboard.sources.tables import read_table

BITS = 64
SHINGLE = 5
#: Most terms that are counted together in 16-bit counters.
PART = 60_000
_LANES = 0x0001000100010001
#: Text that one task orders when documents are put next to their followers.
BUCKET_BYTES = 16 << 20
_KEY = ["doc_id", "text_key"]


def with_next(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, text), next and row: the document that follows by doc_id, after the last the first.

    With doc_id and text_key, row names a single row, also if equal ones are stored.

    Documents are dealt into ranges of doc_id. Each range also gets a copy of the
    first document of the next one, so no window spans the table.
    """
    own = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // BUCKET_BYTES
    ids = documents.select(F.col("doc_id").cast("double").alias("doc_id"))
    cuts = ids.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    own = own.withColumn("_id", F.col("doc_id").cast("double"))
    own = Bucketizer(splits=splits, inputCol="_id", outputCol="bucket").transform(own).drop("_id") if cuts else own.withColumn("bucket", F.lit(0.0)).drop("_id")
    # One row per range: its first document goes to the range before it.
    row = F.struct("doc_id", "text_key")
    ranges = own.groupBy("bucket").agg(F.min(row).alias("first"))
    back = Window.orderBy("bucket")
    heads = ranges.select("first.*", F.coalesce(F.lag("bucket").over(back), F.max("bucket").over(Window.partitionBy())).alias("to"))
    copies = own.join(F.broadcast(heads), _KEY).dropDuplicates(["to"]).select(*_KEY, "text", F.col("to").alias("bucket"), F.lit(1).alias("copy"))
    line = Window.partitionBy("bucket").orderBy("copy", *_KEY)
    return (
        own.select(*_KEY, "text", "bucket", F.lit(0).alias("copy")).union(copies)
        .withColumns({"next": F.lead(F.struct(*_KEY, "text")).over(line), "row": F.row_number().over(line)})
        .where("copy = 0").drop("copy", "bucket")
    )


def fingerprint(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The ``fingerprint`` (long) of each row's text; ``keys`` name the row."""
    spaces = F.translate("text", "\t\n\x0b\f\r", "     ")
    words = texts.select(*keys, "text", F.transform(F.split(spaces, " "), lambda w: F.xxhash64(w)).alias("w"))
    shingle = F.transform(F.sequence(F.lit(0), F.size("w") - SHINGLE), lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(SHINGLE)]))
    terms = words.select(*keys, F.posexplode(F.when(F.size("w") >= SHINGLE, shingle).otherwise(F.array(F.xxhash64("text")))).alias("at", "term"))
    lanes = range(BITS // 4)
    votes = terms.groupBy(*keys, F.floor(F.col("at") / PART).alias("part")).agg(
        F.count("*").alias("n"), *[F.sum(F.shiftrightunsigned("term", k).bitwiseAND(F.lit(_LANES))).alias(f"s{k}") for k in lanes])
    counts = votes.groupBy(*keys).agg(F.sum("n").alias("n"), *[
        F.sum(F.shiftrightunsigned(f"s{k}", 16 * j).bitwiseAND(F.lit(0xFFFF))).alias(f"b{k + 16 * j}") for k in lanes for j in range(4)])
    bits = F.lit(0).cast("long")
    for b in range(BITS):
        bits = bits.bitwiseOR(F.shiftleft((2 * F.col(f"b{b}") > F.col("n")).cast("long"), b))
    return counts.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def within(fingerprints: DataFrame, queries: DataFrame, radius: int) -> DataFrame:
    """Pairs (query, fingerprint, distance) of different values at most ``radius`` bits apart.

    Both sides have a column fingerprint. Equal values are one row, however many
    texts have them; join back on the value to reach the texts.
    """
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    blocks = F.array(*[
        F.struct(F.lit(i).alias("i"), F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - hi), BITS - hi + lo).alias("bits"))
        for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True))])
    table = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(blocks).alias("block"))
    asked = queries.select("fingerprint").distinct().select(F.col("fingerprint").alias("query"), F.explode(blocks).alias("block"))
    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return asked.join(table, "block").select("query", "fingerprint", distance.alias("distance")).where(
        F.col("distance").between(1, radius)).distinct()


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints follow an edit: each document against itself with its last quarter replaced, and against the next."""
    documents = read_table(spark, data_dir, "documents")
    n = F.length("text")
    part = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - part), F.substring(F.col("next.text"), F.lit(1), part))
    rows = with_next(documents).select(
        *_KEY, "row", "text", edited.alias("edited"), n.cast("long").alias("n_chars"),
        F.col("next.doc_id").alias("next_id"), F.col("next.text_key").alias("next_key"))
    about = ["doc_id", "text_key", "row", "next_id", "next_key", "n_chars", "edited_sha256"]
    both = rows.withColumn("edited_sha256", F.sha2("edited", 256)).select(*about, F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("text").alias("text")), F.struct(F.lit(1).alias("kind"), F.col("edited").alias("text")))).alias("t")).select(*about, "t.*")
    prints = fingerprint(both, [*about, "kind"]).groupBy(*about).agg(
        F.max(F.when(F.col("kind") == 0, F.col("fingerprint"))).alias("own"), F.max(F.when(F.col("kind") == 1, F.col("fingerprint"))).alias("changed"))
    prints = keep(prints, "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("text_key").alias("next_key"), F.col("own").alias("after")).distinct()
    text = lambda c: F.lpad(F.lower(F.hex(c)), BITS // 4, "0")
    return prints.join(following, ["next_id", "next_key"]).select(
        "doc_id", "n_chars", "edited_sha256", text("own").alias("fingerprint"), text("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("after")).alias("near_next"))
