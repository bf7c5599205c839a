"""Skill demand per role: frequencies, top skills and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roleboard import params


def role_skill_freq(clean: DataFrame) -> DataFrame:
    """How often each skill is listed for each role over all clean rows.

    Every listed item counts, so repeats count again. The count is a partial
    aggregate, so a popular role is pre-counted on the map side.
    """
    return (
        clean.select("role", F.explode("skills").alias("skill"))
        .groupBy("role", "skill")
        .agg(F.count(F.lit(1)).alias("freq"))
    )


def ranked_skills(freq: DataFrame, k: int = params.TOP_SKILLS) -> DataFrame:
    """The ``k`` best skills per role: frequency descending, then name.

    Items without a name take no rank.

    The ranking window works on per-(role, skill) counts, one row per
    distinct skill of a role, and Spark limits each group before the shuffle.
    """
    w = Window.partitionBy("role").orderBy(F.desc("freq"), F.asc("skill"))
    return freq.where(F.col("skill").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_skills(freq: DataFrame, k: int = params.TOP_SKILLS) -> DataFrame:
    """Each role's ``k`` most listed skills joined with ', ' in rank order."""
    ranked = ranked_skills(freq, k)
    return ranked.groupBy("role").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "skill"))), lambda x: x["skill"]),
            ", ",
        ).alias("top_5_skills")
    )


def posting_skill_sets(clean: DataFrame) -> DataFrame:
    """(uuid, skill) for the distinct skills over each posting's clean rows."""
    return clean.select("uuid", F.explode("skills").alias("skill")).where(F.col("skill").isNotNull()).distinct()


def skill_cooccurrence(clean: DataFrame, min_postings: int = 20) -> DataFrame:
    """Unordered skill pairs that at least ``min_postings`` postings ask for together.

    A pair can only be that frequent if both skills are, so postings are first
    reduced to their frequent skills (exact pruning). Postings with the same
    reduced skill set are then counted once with a weight, and pairs are formed
    inside each distinct set only.
    """
    sets = posting_skill_sets(clean)
    support = sets.groupBy("skill").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_postings)
    frequent = sets.join(support.select("skill"), "skill", "left_semi")
    per_posting = frequent.groupBy("uuid").agg(F.array_sort(F.collect_list("skill")).alias("s"))
    weighted = per_posting.groupBy("s").agg(F.count(F.lit(1)).alias("w"))
    pairs = weighted.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda a, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")),
                    ),
                )
            )
        ).alias("p"),
        "w",
    )
    return (
        pairs.groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b"))
        .agg(F.sum("w").alias("postings"))
        .where(F.col("postings") >= min_postings)
    )


def weighted_skill_edges(clean: DataFrame) -> DataFrame:
    """Directed edges (src, dst, w): postings asking for both skills, both directions."""
    sets = posting_skill_sets(clean)
    per_posting = sets.groupBy("uuid").agg(F.array_sort(F.collect_list("skill")).alias("s"))
    weighted = per_posting.groupBy("s").agg(F.count(F.lit(1)).alias("w")).where(F.size("s") >= 2)
    pairs = weighted.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda a, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("p"),
        "w",
    )
    undirected = pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.sum("w").alias("w"))
    return undirected.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        undirected.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
