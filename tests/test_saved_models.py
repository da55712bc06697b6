"""Saved forests are loaded again, and the registry keeps what training runs append."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricwatch.operators.explain import forest_impacts
from metricwatch.operators.forest import raw_scores, scaled_columns
from metricwatch.plans import forests, model
from metricwatch.operators.registry import EVENT_SCHEMA
from metricwatch.schema import FEATURES


def _features(spark, n=600, seed=4):
    data = np.random.default_rng(seed).normal(size=(n, len(FEATURES)))
    return spark.createDataFrame([tuple(map(float, r)) for r in data], FEATURES)


def test_a_loaded_forest_scores_like_the_saved_one(spark, tmp_path):
    rows = _features(spark)
    forest = forests.train_forest(rows, 0.1, n_trees=20)
    forest.version = "v9"
    forests.save_forest(forest, rows, str(tmp_path), "fit")
    loaded = forests.load_forest(spark, str(tmp_path), forests.saved_models(spark, str(tmp_path)).first())
    assert (loaded.offset, loaded.rows, loaded.flagged_share) == (forest.offset, 600, pytest.approx(0.1, abs=0.01))
    keyed = rows.withColumn("log_id", F.monotonically_increasing_id())
    before, after = (forests.score_rows(keyed, f, ["log_id"]) for f in (forest, loaded))
    assert before.exceptAll(after).isEmpty() and after.count() == 600


def test_training_runs_are_saved_registered_and_reused(spark, sf0001):
    first = model.training_job(spark, sf0001).first()
    second = model.training_job(spark, sf0001).first()
    # equal quality isn't an improvement on the version that the first run put in production
    assert first["promoted"] and not second["promoted"] and second["new_version"] is None
    runs = model.model_training_runs(spark, sf0001).orderBy("trained_at").collect()
    assert [r["registered_version"] for r in runs] == [first["new_version"], None]
    assert {(r["training_rows"], r["contamination"]) for r in runs} == {(first["rows_trained"], first["contamination"])}
    saved = forests.saved_models(spark, forests.models_dir(spark, sf0001)).count()
    scores = model.forest_score(spark, sf0001)
    assert abs(scores.agg(F.avg((F.col("prediction") == "anomaly").cast("double"))).first()[0] - first["flagged_share"]) < 0.05
    explained = model.forest_explain_predictions(spark, sf0001)
    assert explained.count() == 8 * scores.count()
    assert explained.select("log_id", "anomaly_score").distinct().exceptAll(scores.select("log_id", "anomaly_score")).isEmpty()
    assert forests.saved_models(spark, forests.models_dir(spark, sf0001)).count() == saved  # nothing was trained again


def test_impact_is_the_score_change_of_one_replaced_feature(spark):
    rows = _features(spark, 300)
    forest = forests.train_forest(rows, 0.1, n_trees=10)
    medians = spark.createDataFrame([(f, 0.25) for f in FEATURES], "feature string, median double")
    point = spark.createDataFrame([(1, *[2.0] * 13, 0.25)], ["log_id", *FEATURES])
    impacts = {i["feature"]: i["impact"] for i in forest_impacts(point, medians, forest).first()["impacts"]}
    arrays = spark.sparkContext.broadcast(forest.arrays)

    def score(df):
        return raw_scores(scaled_columns(df, forest.scaler), arrays, ["log_id"]).first()["raw_score"]

    for f in FEATURES[:3]:
        assert impacts[f] == pytest.approx(score(point.withColumn(f, F.lit(0.25))) - score(point), abs=1e-12)
    assert impacts[FEATURES[13]] == 0.0  # already at its median
