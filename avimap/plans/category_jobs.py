"""Classifier jobs over a folder's tables: train and store, tune, score, evaluate.

The tuned model is written once per input (and seed) under the shared
checkpoint folder, together with its grid results; scoring jobs load it
instead of retraining.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avimap.plans import classify
from avimap.plans.prepare import _fingerprint, prepared
from avimap.session import code_digest, path_exists, publish, work_path
from avimap.sources import tables


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.training_rows(prepared(spark, tables_dir))


def _model_home(spark: SparkSession, tables_dir: str, seed: int, kind: str) -> str | None:
    import sys

    from avimap.operators import spatial_join
    from avimap.plans import prepare

    code = code_digest(sys.modules[__name__], classify, prepare, spatial_join)
    key = _fingerprint(
        spark,
        [tables.table_path(tables_dir, "sightings"), tables.table_path(tables_dir, "zones")],
        code,
    )
    if key is None:
        return None
    try:
        return work_path(spark, f"category-model-{kind}-{key}-{seed}")
    except RuntimeError:
        return None


def trained_model(
    spark: SparkSession, tables_dir: str, seed: int = classify.DEFAULT_SEED
) -> tuple[PipelineModel, DataFrame]:
    """The stored tuned model and its grid table, training them when absent.

    Training uses the training side of the keyed hold-out split.  Model, grid
    and marker are saved in a staging folder that is renamed into place, so a
    stop mid-save leads to a retrain, never to loading half a model.
    """
    home = _model_home(spark, tables_dir, seed, "holdout")
    if home and path_exists(spark, f"{home}/_done"):
        return PipelineModel.load(f"{home}/model"), spark.read.parquet(f"{home}/grid")
    rows = _training(spark, tables_dir)
    train = rows.where(~classify.hash_split(F.col("obs_id"), seed))
    tuned = classify.tune_category_model(train, seed)
    grid = classify.tuning_table(spark, tuned)
    if home:
        staged = f"{home}-staging-{uuid.uuid4().hex[:12]}"
        tuned.model.write().overwrite().save(f"{staged}/model")
        grid.write.mode("overwrite").parquet(f"{staged}/grid")
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{staged}/_done")
        publish(spark, staged, home)
        return PipelineModel.load(f"{home}/model"), spark.read.parquet(f"{home}/grid")
    return tuned.model, grid


def category_model_tuning(spark: SparkSession, tables_dir: str, seed: int = classify.DEFAULT_SEED) -> DataFrame:
    """reg_param, max_iter, validation_accuracy, chosen for the four grid points."""
    return trained_model(spark, tables_dir, seed)[1]


def category_scoring(spark: SparkSession, tables_dir: str, seed: int = classify.DEFAULT_SEED) -> DataFrame:
    """Held-out rows with label and prediction indexes from the tuned model."""
    model, _ = trained_model(spark, tables_dir, seed)
    test = _training(spark, tables_dir).where(classify.hash_split(F.col("obs_id"), seed))
    return classify.score_rows(model, test).select(
        "common_name", "scientific_name", "category", "label", "prediction"
    )


def category_prediction(spark: SparkSession, tables_dir: str, seed: int = classify.DEFAULT_SEED) -> DataFrame:
    """One row: chosen parameters, split sizes and held-out metrics."""
    model, grid = trained_model(spark, tables_dir, seed)
    rows = _training(spark, tables_dir)
    in_test = classify.hash_split(F.col("obs_id"), seed)
    test = rows.where(in_test)
    n_train = rows.where(~in_test).count()
    chosen = grid.where("chosen").first()
    tuned = classify.TunedModel(model, chosen["reg_param"], chosen["max_iter"], [])
    scored = classify.score_rows(model, test)
    return classify.prediction_summary(tuned, scored, test, n_train)


def category_batch_scoring(
    spark: SparkSession,
    tables_dir: str,
    seed: int = classify.DEFAULT_SEED,
    output_path: str | None = None,
) -> DataFrame:
    """Predict a category for every tagged row with the stored model.

    Predictions are written as a Parquet table (under the shared folder unless
    ``output_path`` is given) and returned from it.
    """
    model, _ = trained_model(spark, tables_dir, seed)
    rows = prepared(spark, tables_dir)
    out = classify.predicted_categories(model, rows).select(
        "obs_id", "zone_id", "category", "predicted_category"
    )
    path = output_path
    if path is None:
        home = _model_home(spark, tables_dir, seed, "holdout")
        path = f"{home}/predictions" if home else None
    if path is None:
        return out
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def category_model_grouped_split(
    spark: SparkSession, tables_dir: str, seed: int = classify.DEFAULT_SEED
) -> DataFrame:
    """Evaluate with whole common names kept on one side of the split."""
    rows = _training(spark, tables_dir)
    in_test = classify.hash_split(F.col("common_name"), seed, salt=7)
    split = rows.withColumn("_test", in_test)
    train = split.where(~F.col("_test")).drop("_test")
    test = split.where(F.col("_test")).drop("_test")
    tuned = classify.tune_category_model(train, seed)
    scored = classify.score_rows(tuned.model, test)
    names = split.groupBy("common_name").agg(F.countDistinct("_test").alias("_sides"))
    shared = names.where(F.col("_sides") > 1).count()
    summary = classify.prediction_summary(
        tuned, scored, test, train.count(), shared_names=shared
    )
    return summary.select(
        "reg_param",
        "max_iter",
        "n_train",
        "n_test",
        "shared_names",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "majority_rate",
    )
