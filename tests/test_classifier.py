"""Classifier features, labels, splits and training on made-up names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from avimap.plans import classify


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up names; the category is guessable from the name by design.
    data = []
    for i in range(400):
        if i % 4 == 0:
            data.append((f"o{i}", "z1", f"Grey Lorvin {i % 7}", "lorvus griseus", "species"))
        elif i % 4 == 1:
            data.append((f"o{i}", "z1", f"Grey Lorvin (Coast) {i % 5}", "lorvus griseus maris", "issf"))
        elif i % 4 == 2:
            data.append((f"o{i}", "z2", f"Teal/Rust Duck {i % 3}", "anas una/rufa", "slash"))
        else:
            data.append((f"o{i}", "z2", f"Rock Dove (Town) {i % 3}", "columba urbana", "form"))
    data.append(("onull", "z2", None, None, "species"))
    return spark.createDataFrame(data, "obs_id string, zone_id string, common_name string, scientific_name string, category string")


def test_tokens_keep_inner_empties(spark):
    df = spark.createDataFrame([("a", "z", "  Grey  Lorvin ", "Ada's b/c (x)."), ("b", "z", None, None)],
                               "obs_id string, zone_id string, common_name string, scientific_name string")
    got = {r.obs_id: (r.common_words, r.scientific_words) for r in classify.name_tokens(df).collect()}
    assert got["a"] == (["", "", "grey", "", "lorvin"], ["ada's", "b/c", "(x)."])
    assert got["b"] == ([], [])


def test_hashed_features_sum_to_token_counts(rows):
    feats = classify.hashed_name_features(rows)
    toks = classify.name_tokens(rows)
    joined = feats.join(toks, ["obs_id", "zone_id"])
    for r in joined.collect():
        assert sum(r.feature_values) == len(r.common_words) + len(r.scientific_words)
        assert r.feature_indices == sorted(set(r.feature_indices))
        assert all(0 <= i < 2048 for i in r.feature_indices)
        assert all(v > 0 for v in r.feature_values)


def test_label_index_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "category string")
    got = [(r.category, r.n_rows, r.label) for r in classify.category_label_index(df).orderBy("label").collect()]
    assert got == [("c", 2, 0.0), ("a", 1, 1.0), ("b", 1, 2.0)]


def test_holdout_split_is_keyed(spark):
    ids = spark.range(20000).select(F.concat(F.lit("OBS"), F.col("id").cast("string")).alias("obs_id"))
    df = ids.select("obs_id", F.lit("z").alias("zone_id"), F.lit("species").alias("category"))
    a = {r.obs_id: r.in_test for r in classify.holdout_split(df.repartition(7), 5).collect()}
    b = {r.obs_id: r.in_test for r in classify.holdout_split(df.coalesce(1), 5).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.2) <= 0.01


def test_tuning_and_scoring(rows):
    train = rows.where(~classify.hash_split(F.col("obs_id"), 42))
    test = rows.where(classify.hash_split(F.col("obs_id"), 42))
    tuned = classify.tune_category_model(train, 42)
    assert len(tuned.grid) == 4
    assert tuned.reg_param in classify.REG_PARAMS and tuned.max_iter in classify.MAX_ITERS
    scored = classify.score_rows(tuned.model, test)
    m = classify.classification_metrics(scored).first()
    maj = classify.majority_rate(test).first()["majority_rate"]
    assert m.accuracy >= maj
    assert m.weighted_recall == pytest.approx(m.accuracy)
    every = classify.predicted_categories(tuned.model, rows).select("predicted_category").distinct().collect()
    assert {r[0] for r in every} <= {"species", "issf", "slash", "form"}


def test_training_reads_distinct_names_with_their_number_of_rows(rows):
    names = classify.weighted_names(rows.union(rows)).collect()
    assert len(names) == rows.select("common_name", "scientific_name", "category").distinct().count()
    assert sum(r.weight for r in names) == 2 * rows.count()
