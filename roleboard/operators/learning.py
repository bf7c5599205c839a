"""Models learned from clean postings with Spark ML.

Training and scoring are distributed ``pyspark.ml`` pipelines. Train and
hold-out sets are split by a hash of the posting id, so a posting never
lands in both and the split does not depend on partitioning or row order.
Every model's output keeps a ``holdout`` flag so its accuracy can be checked
on postings it never saw.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    Normalizer,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roleboard.operators.ordering import global_row_number
from roleboard.session import shared_dir


def holdout_flag(key: Column, percent: int = 20) -> Column:
    """Deterministic split: about ``percent``% of keys are held out."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < percent


# Vocabularies keep every term.
ALL_TERMS = 2**31 - 1


# ---- salary from role, level, category and skills ---------------------------------------


def salary_prediction(
    clean: DataFrame,
    reg_params=(0.01, 0.1, 1.0, 10.0, 100.0),
    folds: int = 3,
    seed: int = 7,
) -> DataFrame:
    """Predicted monthly salary midpoint for every clean (posting, role).

    Features: one-hot role, level and category, plus the posting's skills as
    a bag of words. The feature pipeline is fitted once on the training
    postings; a linear regression is then tuned for its L2 penalty by k-fold
    cross-validation. It is fitted on the logarithm of the salaries with a Huber
    loss, so that the right-skewed salaries and a few extreme ones cannot drag
    the fit.
    """
    rows = clean.select("uuid", "role", "position", "categories", "skills", "salary_midpoint").dropDuplicates(
        ["uuid", "role"]
    )
    rows = rows.withColumn("holdout", holdout_flag(F.col("uuid")))
    train = rows.where(~F.col("holdout"))
    stages = []
    for c in ("role", "position", "categories"):
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(
        OneHotEncoder(
            inputCols=["role_ix", "position_ix", "categories_ix"],
            outputCols=["role_oh", "position_oh", "categories_oh"],
            handleInvalid="keep",
        )
    )
    stages.append(CountVectorizer(inputCol="skills", outputCol="skill_bag", vocabSize=ALL_TERMS, binary=True))
    stages.append(VectorAssembler(inputCols=["role_oh", "position_oh", "categories_oh", "skill_bag"], outputCol="features"))
    features = Pipeline(stages=stages).fit(train)
    label = F.log(F.greatest(F.col("salary_midpoint").cast("double"), F.lit(1.0)))
    shared_dir(clean.sparkSession)
    fit_rows = features.transform(train).select("features", label.alias("label")).checkpoint(eager=True)
    lr = LinearRegression(featuresCol="features", labelCol="label", solver="l-bfgs", loss="huber", elasticNetParam=0.0)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    tuner = CrossValidator(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(labelCol="label", metricName="mae"),
        numFolds=folds,
        seed=seed,
    )
    model = tuner.fit(fit_rows).bestModel
    return model.transform(features.transform(rows)).select(
        "uuid", "role", "salary_midpoint", F.exp("prediction").alias("predicted_midpoint"), "holdout"
    )


# ---- roles clustered by skill profile ---------------------------------------------------------


def _sparse_profile(size: int):
    """Per-role helper: (skill index, count) pairs -> sparse count vector."""

    def build(pairs):
        items = sorted((int(p["idx"]), float(p["freq"])) for p in pairs)
        return Vectors.sparse(size, [i for i, _ in items], [v for _, v in items])

    return F.udf(build, VectorUDT())


def role_skill_clusters(freq: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster roles by the mix of skills they ask for.

    A role's profile is a sparse vector of its skill frequencies over every
    skill, scaled to unit length, so roles are compared by the share of each
    skill rather than by how many postings they have. Each role contributes
    one row of (skill index, count) pairs, bounded by the number of distinct
    skills, never by the number of postings.
    """
    freq = freq.where(F.col("skill").isNotNull())
    indexer = StringIndexer(inputCol="skill", outputCol="idx", stringOrderType="alphabetAsc").fit(freq)
    size = len(indexer.labels)
    roles_n = freq.select("role").distinct().count()
    if not size or not roles_n:
        return freq.select("role", F.lit(0).alias("cluster")).limit(0)
    per_role = indexer.transform(freq).groupBy("role").agg(
        F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"), "freq")).alias("pairs")
    )
    profiles = per_role.select("role", _sparse_profile(size)(F.col("pairs")).alias("raw"))
    pipe = Pipeline(
        stages=[
            Normalizer(inputCol="raw", outputCol="features", p=2.0),
            KMeans(featuresCol="features", k=max(1, min(k, roles_n)), seed=seed, maxIter=50),
        ]
    )
    return pipe.fit(profiles).transform(profiles).select("role", F.col("prediction").cast("int").alias("cluster"))


# ---- roles for titles the rules reject ----------------------------------------------------------

SMOOTHING = 0.5
#: Roles and titles that are compared in one go.
ROLE_BLOCK, TITLE_BLOCK = 1024, 50_000
_STEP = 512


def _bags(titles: DataFrame) -> DataFrame:
    """``titles`` with the lower-cased words of each title."""
    tokenizer = RegexTokenizer(inputCol="title", outputCol="words", pattern="[^A-Za-z0-9+#&]+", toLowercase=True)
    return tokenizer.transform(titles.where(F.col("title").isNotNull()))


def _score_block(titles: pa.Table, roles: pa.Table) -> pa.Table:
    """For each title the likeliest role of a block, its log-likelihood, and that of all in the block relative to it."""
    label, first = np.unique(roles["label"].to_numpy(), return_index=True)
    prior, spread = (roles[c].to_numpy()[first] for c in ("prior", "spread"))
    known = roles.filter(pc.is_valid(roles["word"])).sort_by("word")
    word, gain = known["word"].to_numpy(), known["gain"].to_numpy()
    role = np.searchsorted(label, known["label"].to_numpy())
    out = []
    for i in range(0, titles.num_rows if len(label) else 0, _STEP):
        part = titles.slice(i, _STEP)
        n, bags = part.num_rows, part["bag"].combine_chunks()
        row = np.repeat(np.arange(n), pc.list_value_length(bags).to_numpy(zero_copy_only=False))
        used, weight = (bags.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("word", "weight"))
        low = np.searchsorted(word, used)
        size = np.searchsorted(word, used, side="right") - low
        at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(row, size) * len(label) + role[at]
        score = np.bincount(cell, np.repeat(weight, size) * gain[at], n * len(label)).reshape(n, -1)
        score += prior - np.outer(np.bincount(row, weight, n), spread)
        top = score.max(axis=1)
        out.append(pa.table({
            "title": part["title"],
            "label": label[score.round(9).argmax(axis=1)],
            "top": top,
            "mass": np.exp(score - top[:, None]).sum(axis=1),
        }))
    return pa.concat_tables(out) if out else pa.table(
        {"title": pa.array([], pa.string()), "label": pa.array([], pa.int64()), "top": pa.array([], pa.float64()), "mass": pa.array([], pa.float64())})


def title_role_classifier(dictionary: DataFrame, min_titles_per_role: int = 1) -> DataFrame:
    """Learn title -> role on titles the cleaning rules accept, and score all titles.

    ``dictionary`` has one row per distinct raw title with its ``roles`` (as
    the rules give them). Accepted titles (at least one role) are labelled
    with their first role; words of the raw title, lower-cased and weighted by
    their inverse document frequency, are the features of a multinomial naive
    Bayes model. Output: every title with its rule roles, the predicted role
    and whether the rules rejected it.

    The model is a table of the words that each role has. A word that a role
    lacks has the same small likelihood whatever the word is, so the full table of
    roles by words is never built. Blocks of titles meet blocks of roles in tasks.
    """
    shared_dir(dictionary.sparkSession)
    d = dictionary.select("title", "roles", "postings").withColumn("rejected", F.size("roles") == 0)
    d = d.withColumn("label_role", F.when(~F.col("rejected"), F.col("roles")[0])).withColumn(
        "holdout", holdout_flag(F.col("title"))
    ).checkpoint()
    train = d.where(~F.col("rejected") & ~F.col("holdout"))
    if min_titles_per_role > 1:
        keep = train.groupBy("label_role").count().where(F.col("count") >= min_titles_per_role).select("label_role")
        train = train.join(keep, "label_role", "left_semi")
    train = _bags(train.where(F.col("label_role").isNotNull()))
    n = train.count()
    idf = train.select(F.explode(F.array_distinct("words")).alias("text")).groupBy("text").count().select(
        "text", F.xxhash64("text").alias("word"), F.log((n + 1) / (F.col("count") + 1)).alias("idf")).checkpoint()
    counts = train.select("label_role", F.explode("words").alias("text")).groupBy("label_role", "text").count()
    weights = counts.join(idf, "text").select("label_role", "word", (F.col("count") * F.col("idf")).alias("weight"))
    sizes = train.groupBy("label_role").agg(F.count("*").alias("titles"))
    # Roles are numbered from the most frequent on; of equally likely ones the first is predicted.
    roles = global_row_number(sizes, [F.desc("titles"), F.asc("label_role")], "label").checkpoint()
    n_roles, n_words = roles.count(), idf.count()
    total = weights.groupBy("label_role").agg(F.sum("weight").alias("total"))
    model = (
        roles.join(total, "label_role", "left").join(weights, "label_role", "left").select(
            "label", "word",
            F.log((F.col("titles") + SMOOTHING) / (n + n_roles * SMOOTHING)).alias("prior"),
            F.log(F.coalesce("total", F.lit(0.0)) / SMOOTHING + n_words).alias("spread"),
            F.log1p(F.col("weight") / SMOOTHING).alias("gain"),
            (F.col("label") % (n_roles // ROLE_BLOCK + 1)).alias("block"))
    )
    titles = _bags(d.select("title").distinct())
    bags = titles.select("title", F.explode("words").alias("text")).join(idf, "text").groupBy("title", "word").agg(
        F.sum("idf").alias("weight")).groupBy("title").agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("bag"))
    none = F.array().cast("array<struct<word:bigint,weight:double>>")
    parts = d.count() // TITLE_BLOCK + 1
    titles = titles.select("title").join(bags, "title", "left").select(
        "title", F.coalesce("bag", none).alias("bag"), F.pmod(F.xxhash64("title"), F.lit(parts)).alias("part"))

    def each(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    scored = (
        titles.withColumn("block", each(n_roles // ROLE_BLOCK + 1)).groupBy("part", "block")
        .cogroup(model.withColumn("part", each(parts)).groupBy("part", "block"))
        .applyInArrow(_score_block, "title string, label long, top double, mass double")
    )
    best = scored.groupBy("title").agg(
        F.min_by("label", F.struct(-F.round("top", 9), "label")).alias("label"),
        F.max("top").alias("top"),
        F.collect_list(F.struct("top", "mass")).alias("blocks"),
    ).withColumn("confidence", F.expr("1 / aggregate(blocks, 0D, (sum, b) -> sum + b.mass * exp(b.top - top))"))
    predicted = best.join(roles, "label").select("title", F.col("label_role").alias("predicted_role"), "confidence")
    return d.join(predicted, "title", "left").select("title", "roles", "rejected", "predicted_role", "confidence", "holdout")
