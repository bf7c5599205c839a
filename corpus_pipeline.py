"""From crawled documents to packed training sequences.

Each stage gets the documents that the one before it kept and writes its result
before the next one reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roleboard.llm.benchmark_leaks import find_leaks
from roleboard.llm.packing import pack, tokenizer_file
from roleboard.llm.repeated_passages import remove_repeats
from roleboard.llm.similar_texts import link_similar
from roleboard.llm.store import keep, keep_for_now
from roleboard.llm.toxicity import score_toxicity, train
from roleboard.sources.tables import read_table

#: Words whose ids a worker keeps: fewer than by default, as workers still hold memory of the stages before.
CACHED_WORDS = 250_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half; the score is learned from all labels."""
    detector = train(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, detector).where("score < 0.5").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: that with the smallest doc_id.

    Different texts that share a doc_id are documents of their own. Of equal rows one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = link_similar(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(rows.select("doc_id", "_row"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    # Most rows stay. Tables of the others and of repeated rows are small, so that the texts need no shuffle.
    rest = rows.groupBy("_row").count().join(first.withColumn("stays", F.lit(True)), "_row", "left").where("stays is null or count > 1")
    gone = keep(rest.select("_row"), "rows-that-go")
    repeated = keep(rest.where("stays").select("_row"), "repeated-rows")
    one = F.row_number().over(Window.partitionBy("_row").orderBy("doc_id"))
    single = rows.join(repeated, "_row", "left_semi").withColumn("_n", one).where("_n = 1").select(*docs.columns)
    return rows.join(gone, "_row", "left_anti").select(*docs.columns).union(single)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with nothing left go."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    chars = F.when(F.col("n_removed") > 0, F.length("kept").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumns({"text": text, "n_chars": chars}).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question.

    Ten words of a question as they stand are enough. With other numbers, names or units, a
    passage must have most of the question, as common phrases also fit a part of one.
    """
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).where("literal or share > 0.5")
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All tokens that are left, in sequences of at most 2048."""
    return pack(docs.withColumn("prompt_tokens", F.lit(0)), tokenizer_file(), cached_words=CACHED_WORDS, keep_words=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar_documents", drop_similar),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, forget = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs, forget_new = keep_for_now(stage(spark, docs, sf_dir), name.replace("_", "-"))
        if forget:
            forget()
        forget = forget_new
    return docs
