"""Predicting a sighting's taxon category from its common and scientific names.

Features: each name is lower-cased and split at single whitespace characters
(``ml.feature.Tokenizer``), each token list is hashed into 1,024 term counts
(``HashingTF``: MurmurHash3 x86-32, seed 42), and the two vectors are
concatenated, common name first, into 2,048 features.  Labels number the
categories by descending training frequency, ties alphabetical.  The model is an L2-regularised, standardised logistic
regression with intercept, multinomial above two classes.

Splits are keyed on a hash of ``obs_id`` (or of the common name for the
grouped split) and a seed, so they are repeatable whatever the partitioning.
Features depend only on the two names, so training reads one row for each
distinct pair of names and category, weighted by how many sightings share it.
Tuning fits the four grid points concurrently on that persisted table and
refits the winner on all of it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
    Tokenizer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TRAINING_CATEGORIES = ("species", "form", "issf", "slash")
NUM_HASH_FEATURES = 1024
REG_PARAMS = (0.01, 0.001)
MAX_ITERS = (10, 20)
DEFAULT_SEED = 42
TEST_SHARE = 0.2


def training_rows(tagged: DataFrame) -> DataFrame:
    """Tagged rows whose category is one of the four trained categories (exact)."""
    return tagged.where(F.col("category").isin(*TRAINING_CATEGORIES))


def feature_stages() -> list:
    """The stateless feature stages: tokenise, hash and assemble both names.

    A null name reads as no tokens (the tokenizer itself rejects null, and an
    empty text would give one empty token), so the term counts always add up
    to the token counts.
    """
    return [
        SQLTransformer(
            statement="SELECT *, coalesce(common_name, '') AS _common_text, "
            "coalesce(scientific_name, '') AS _scientific_text FROM __THIS__"
        ),
        Tokenizer(inputCol="_common_text", outputCol="_common_split"),
        Tokenizer(inputCol="_scientific_text", outputCol="_scientific_split"),
        SQLTransformer(
            statement="SELECT *, "
            "IF(common_name IS NULL, CAST(array() AS array<string>), _common_split) AS common_words, "
            "IF(scientific_name IS NULL, CAST(array() AS array<string>), _scientific_split) AS scientific_words "
            "FROM __THIS__"
        ),
        HashingTF(inputCol="common_words", outputCol="_common_tf", numFeatures=NUM_HASH_FEATURES),
        HashingTF(
            inputCol="scientific_words", outputCol="_scientific_tf", numFeatures=NUM_HASH_FEATURES
        ),
        VectorAssembler(inputCols=["_common_tf", "_scientific_tf"], outputCol="features"),
    ]


def name_tokens(rows: DataFrame) -> DataFrame:
    """obs_id, zone_id, common_words, scientific_words."""
    tok = PipelineModel(stages=feature_stages()[:4])
    return tok.transform(rows).select("obs_id", "zone_id", "common_words", "scientific_words")


def hashed_name_features(rows: DataFrame) -> DataFrame:
    """obs_id, zone_id, feature_indices, feature_values of the 2,048-slot vector."""
    feats = PipelineModel(stages=feature_stages()).transform(rows)
    sparse = F.unwrap_udt("features")
    return feats.select(
        "obs_id",
        "zone_id",
        sparse["indices"].alias("feature_indices"),
        sparse["values"].alias("feature_values"),
    )


def category_label_index(rows: DataFrame) -> DataFrame:
    """category, n_rows, label: descending frequency, ties by category text."""
    counts = rows.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # One row per category: a single-partition window over a handful of rows.
    w = Window.orderBy(F.desc("n_rows"), F.asc("category"))
    return counts.select(
        "category", "n_rows", (F.row_number().over(w) - 1).cast("double").alias("label")
    )


def hash_split(key: Column, seed: int, share: float = TEST_SHARE, salt: int = 0) -> Column:
    """True for about ``share`` of keys, by a seeded 64-bit hash of the key."""
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(buckets)) < F.lit(
        int(share * buckets)
    )


def holdout_split(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """obs_id, zone_id, category, in_test: an 80/20 split keyed on obs_id."""
    return rows.select("obs_id", "zone_id", "category", hash_split(F.col("obs_id"), seed).alias("in_test"))


# Distinct names that a task of a fit goes through at each step.
NAMES_PER_TASK = 20_000


def classification_metrics(
    predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction"
) -> DataFrame:
    """n_rows, accuracy, weighted_precision, weighted_recall from one confusion count.

    The (label, prediction) counts are tiny (classes squared), so the per-class
    sums are small aggregates over them.  Precision of a never-predicted class
    is 0; weighted recall equals accuracy by definition.
    """
    conf = predictions.groupBy(F.col(label_col).alias("_l"), F.col(prediction_col).alias("_p")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    by_label = conf.groupBy("_l").agg(
        F.sum("_c").alias("_nl"), F.sum(F.when(F.col("_l") == F.col("_p"), F.col("_c")).otherwise(0)).alias("_tp")
    )
    by_pred = conf.groupBy(F.col("_p").alias("_l")).agg(F.sum("_c").alias("_np"))
    per = by_label.join(by_pred, "_l", "left")
    total = F.sum("_nl")
    return per.agg(
        total.cast("bigint").alias("n_rows"),
        (F.sum("_tp") / total).alias("accuracy"),
        (
            F.sum(
                F.when(F.col("_np") > 0, F.col("_nl") * F.col("_tp") / F.col("_np")).otherwise(0.0)
            )
            / total
        ).alias("weighted_precision"),
        (F.sum(F.when(F.col("_nl") > 0, F.col("_tp")).otherwise(0)) / total).alias("weighted_recall"),
    )


def majority_rate(rows: DataFrame, col: str = "category") -> DataFrame:
    """majority_rate: share of the rows taken by their most common value."""
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    return counts.agg((F.max("_c") / F.sum("_c")).alias("majority_rate"))


@dataclass
class TunedModel:
    """A fitted pipeline and the validation accuracy of every grid point."""

    model: PipelineModel
    reg_param: float
    max_iter: int
    grid: list[tuple[float, int, float]]


def weighted_names(rows: DataFrame, *more: Column) -> DataFrame:
    """Distinct names and category (and ``more``) of the rows, with their number as ``weight``."""
    columns = ["common_name", "scientific_name", "category", *more]
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _label_model(names: DataFrame) -> StringIndexerModel:
    counts = names.where("category IS NOT NULL").groupBy("category").agg(F.sum("weight").alias("n"))
    labels = [r.category for r in counts.orderBy(F.desc("n"), "category").collect()]
    return StringIndexerModel.from_labels(labels, inputCol="category", outputCol="label", handleInvalid="skip")


def _lr(reg: float, iters: int) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=reg,
        maxIter=iters,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        family="auto",
    )


def _accuracy(scored: DataFrame) -> float:
    right = F.when(F.col("label") == F.col("prediction"), F.col("weight")).otherwise(0.0)
    row = scored.agg((F.sum(right) / F.sum("weight")).alias("a")).first()
    return float(row["a"] or 0.0)


def tune_category_model(
    train: DataFrame,
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
) -> TunedModel:
    """Grid-search regParam x maxIter on a keyed 80/20 split, then refit on all.

    Grid points are fitted concurrently from ``parallelism`` driver threads.
    Ties go to the larger regParam, then the smaller maxIter.
    """
    stages = feature_stages()
    names = weighted_names(train, hash_split(F.col("obs_id"), seed, salt=1).alias("_val"))
    names = names.persist(StorageLevel.MEMORY_AND_DISK)
    labels = _label_model(names)
    feats = PipelineModel(stages=[*stages, labels]).transform(names)
    # Each step of a fit sends one set of coefficients per partition, so few rows stay in few of them.
    feats = feats.select("features", "label", "weight", "_val").coalesce(-(-names.count() // NAMES_PER_TASK) or 1)
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        inner_train = feats.where(~F.col("_val"))
        inner_val = feats.where(F.col("_val"))
        grid = [(r, m) for r in REG_PARAMS for m in MAX_ITERS]

        def score(point):
            reg, iters = point
            fitted = _lr(reg, iters).fit(inner_train)
            return reg, iters, _accuracy(fitted.transform(inner_val))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(score, grid))
        best = sorted(results, key=lambda t: (-t[2], -t[0], t[1]))[0]
        final_lr = _lr(best[0], best[1]).fit(feats)
    finally:
        feats.unpersist()
        names.unpersist()
    model = PipelineModel(stages=[*stages, labels, final_lr])
    return TunedModel(model, best[0], best[1], results)


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with label (when the category is known) and prediction indexes."""
    return model.transform(rows)


def predicted_categories(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Every row scored; ``predicted_category`` maps the index back to text.

    The label indexer is bypassed so rows of any category (or none) are kept.
    """
    stages = model.stages
    indexer = next(s for s in stages if hasattr(s, "labels"))
    feature_part = PipelineModel(stages=[s for s in stages if s is not indexer])
    scored = feature_part.transform(rows)
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=list(indexer.labels))
    return back.transform(scored)


def prediction_summary(
    tuned: TunedModel, scored: DataFrame, test: DataFrame, train_rows: int, **extra
) -> DataFrame:
    """One row: chosen parameters, split sizes, test metrics and majority rate.

    Metrics and the majority rate are one-row aggregates; their values are
    combined into the summary row on the driver.
    """
    spark = scored.sparkSession
    m = classification_metrics(scored).first()
    maj = majority_rate(test).first()
    n_test = test.count()
    values = {
        "reg_param": float(tuned.reg_param),
        "max_iter": int(tuned.max_iter),
        "n_train": int(train_rows),
        "n_test": int(n_test),
        **{k: int(v) for k, v in extra.items()},
        "accuracy": float(m["accuracy"] or 0.0),
        "weighted_precision": float(m["weighted_precision"] or 0.0),
        "weighted_recall": float(m["weighted_recall"] or 0.0),
        "majority_rate": float(maj["majority_rate"] or 0.0),
    }
    types = {"reg_param": "double", "max_iter": "int", "n_train": "bigint", "n_test": "bigint"}
    ddl = ", ".join(
        f"{k} {types.get(k, 'bigint' if k in extra else 'double')}" for k in values
    )
    return spark.createDataFrame([tuple(values.values())], ddl)


def tuning_table(spark: SparkSession, tuned: TunedModel) -> DataFrame:
    """reg_param, max_iter, validation_accuracy, chosen for every grid point."""
    return spark.createDataFrame(
        [
            (float(r), int(m), float(a), bool(r == tuned.reg_param and m == tuned.max_iter))
            for r, m, a in tuned.grid
        ],
        "reg_param double, max_iter int, validation_accuracy double, chosen boolean",
    )
