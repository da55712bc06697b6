"""Isolation forests as trained, saved and loaded by the model jobs.

A saved model is a folder with the tables ``nodes``, ``scaler`` and ``reference_features``
(its training rows) and the JSON row ``model``, which is written last: a save that stopped
halfway leaves a folder without that row, which no reader sees.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch.operators.forest import NODE_SCHEMA, ForestArrays, fit_nodes, in_large_batches, raw_scores, scaled_columns, tree_samples
from metricwatch.operators.quantiles import column_quantiles
from metricwatch.plans import metrics as metric_jobs
from metricwatch.schema import FEATURES, HIGH_RISK_CUTOFF, LABEL
from metricwatch.session import configure_session, job_dir, stage
from metricwatch.sources.reports import write_report, write_table
from metricwatch.sources.tables import read_table, read_written

N_TREES = 150
SAMPLE_SIZE = 256
SEED = 42
DEFAULT_CONTAMINATION = 0.05
FORESTS_PER_PASS = 32  # a forest takes about 3 MB in each task
_PRESENT = [f"_{f}" for f in FEATURES]

# ``origin`` is "training run" for a run of the training job, "fit" for a forest fitted on its
# own, and "version" for one fitted on the stored training features of a registered version.
MODEL_SCHEMA = (
    "model_id string, trained_at timestamp, origin string, version string, registered_version string, features array<string>, "
    "n_estimators int, random_state int, contamination double, sample_size int, training_rows long, decision_offset double, "
    "anomaly_rate double, precision double, recall double, f1_score double, false_positive_rate double"
)


@dataclass
class TrainedForest:
    scaler: DataFrame
    nodes: pd.DataFrame
    arrays: ForestArrays
    offset: float
    rows: int
    sample_size: int
    contamination: float
    flagged_share: float
    version: str | None = None
    training_scores: DataFrame | None = None  # keep columns + raw_score + mean_path; not saved


def train_forest(
    features: DataFrame,
    contamination: float,
    keep: list[str] = [],
    n_trees: int = N_TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> TrainedForest:
    """Standardize, sample, grow the trees, score the training rows and set the offset."""
    spark = features.sparkSession
    scaler = metric_jobs.scaler_statistics(features).transform(stage)
    scaled = scaled_columns(features.select(*keep, *[f for f in FEATURES if f not in keep]), scaler)
    n = features.count()
    psi = min(sample_size, n)
    samples = tree_samples(scaled, n, n_trees, sample_size, seed, identity=[c for c in keep if c == "line_id"])
    # the node table has at most trees x (2 * 256 - 1) rows: bounded, so it may reach the driver
    nodes = fit_nodes(samples, seed, sample_size=psi).toPandas().sort_values(["tree", "node"]).reset_index(drop=True)
    arrays = ForestArrays(nodes, FEATURES, psi)
    bc = spark.sparkContext.broadcast(arrays)
    scores = raw_scores(scaled, bc, keep).transform(stage)
    offset = float(column_quantiles(scores, ["raw_score"], contamination)["raw_score"] or 0.0)
    share = scores.agg(F.avg((F.col("raw_score") - F.lit(offset) < 0).cast("double"))).first()[0]
    return TrainedForest(scaler, nodes, arrays, offset, n, psi, contamination, float(share or 0.0), training_scores=scores)


def forest_outputs(scores: DataFrame, offset: float, version: str) -> DataFrame:
    """Score, class, risk and version from raw scores (class on the unrounded score)."""
    s = F.col("raw_score") - F.lit(offset)
    pred = F.when(s < 0, F.lit("anomaly")).otherwise(F.lit("normal"))
    risk = F.when(pred == "normal", F.lit("low")).when(s <= HIGH_RISK_CUTOFF, F.lit("high")).otherwise(F.lit("medium"))
    return scores.withColumns(
        {"anomaly_score": F.round(s, 6) + F.lit(0.0), "prediction": pred, "risk_level": risk, "model_version": F.lit(version)}
    )


def score_rows(rows: DataFrame, forest: TrainedForest, keep: list[str]) -> DataFrame:
    """``keep`` columns with the forest's score, class, risk and version; ``rows`` holds the 14 features."""
    scaled = scaled_columns(rows.select(*keep, *FEATURES), forest.scaler)
    arrays = rows.sparkSession.sparkContext.broadcast(forest.arrays)
    out = forest_outputs(raw_scores(scaled, arrays, keep), forest.offset, forest.version)
    return out.select(*keep, "model_version", "anomaly_score", "prediction", "risk_level")


class ScaledForest:
    """A forest with its scaler, ready to be sent to the tasks."""

    def __init__(self, forest: TrainedForest):
        stats = {r["feature"]: (r["mean"], r["scale"]) for r in forest.scaler.collect()}  # one row per feature
        self.mean, self.scale = (np.array([stats[f][i] for f in FEATURES], dtype=float) for i in (0, 1))
        self.arrays, self.offset = forest.arrays, forest.offset

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The unrounded score of each row, less the offset: an anomaly if below 0."""
        return self.arrays.raw_score((features - self.mean) / self.scale) - self.offset


def _present_features() -> list[F.Column]:
    return [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f"_{f}") for f in FEATURES]


def flagged_by(rows: DataFrame, forests: dict[str, TrainedForest], keep: list[str]) -> DataFrame:
    """``keep`` with one row per version: ``model_version`` and ``flagged``. Missing features count as 0.

    ``rows`` is read once for every ``FORESTS_PER_PASS`` versions, so it should be a written table if there are more.
    """
    spark, versions = rows.sparkSession, sorted(forests)
    slim = rows.select(*keep, *_present_features())
    schema = T.StructType([*slim.select(*keep).schema.fields, T.StructField("_flags", T.ArrayType(T.BooleanType()))])
    passes = []
    for start in range(0, len(versions), FORESTS_PER_PASS):
        names = versions[start : start + FORESTS_PER_PASS]
        sent = spark.sparkContext.broadcast([ScaledForest(forests[v]) for v in names])

        def judge(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in in_large_batches(batches):
                x = batch[_PRESENT].to_numpy(dtype=float)
                yield batch[keep].assign(_flags=list(np.column_stack([forest.scores(x) < 0 for forest in sent.value])))

        judged = slim.mapInPandas(judge, schema)
        named = F.arrays_zip(F.array(*[F.lit(v) for v in names]).alias("model_version"), F.col("_flags").alias("flagged"))
        passes.append(judged.select(*keep, F.inline(named)))
    return reduce(DataFrame.unionByName, passes)


def scored_by_own_version(rows: DataFrame, forests: dict[str, TrainedForest], version_col: str, keep: list[str]) -> DataFrame:
    """``keep`` with the score, class and risk that the forest of the row's own version gives.

    Rows whose version has no forest are left out. ``rows`` is read once for every ``FORESTS_PER_PASS`` versions.
    """
    spark, versions = rows.sparkSession, sorted(forests)
    kept = rows.select(*keep, F.col(version_col).alias("_version"))
    schema = T.StructType([*kept.schema.fields, T.StructField("raw_score", T.DoubleType())])
    passes = []
    for start in range(0, len(versions), FORESTS_PER_PASS):
        names = versions[start : start + FORESTS_PER_PASS]
        sent = spark.sparkContext.broadcast({v: ScaledForest(forests[v]) for v in names})

        def score(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for batch in in_large_batches(batches):
                for version, part in batch.groupby("_version"):
                    yield part[[*keep, "_version"]].assign(raw_score=sent.value[version].scores(part[_PRESENT].to_numpy(dtype=float)))

        own = rows.filter(F.col(version_col).isin(names)).select(*keep, F.col(version_col).alias("_version"), *_present_features())
        passes.append(own.mapInPandas(score, schema))
    scored = forest_outputs(reduce(DataFrame.unionByName, passes), 0.0, "").withColumn("model_version", F.col("_version"))
    return scored.select(*keep, "model_version", "anomaly_score", "prediction", "risk_level")


def models_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the models trained for one data folder."""
    return job_dir(spark, "models", data_dir)


def save_forest(forest: TrainedForest, features: DataFrame, root: str, origin: str, registered_version: str | None = None, metrics: dict = {}) -> str:
    """Save a forest with its training rows in a new folder of ``root``; returns the model id."""
    spark = forest.scaler.sparkSession
    model_id = uuid.uuid4().hex
    path = f"{root}/{model_id}"
    write_table(forest.scaler, f"{path}/scaler")
    write_table(spark.createDataFrame(forest.nodes, NODE_SCHEMA), f"{path}/nodes")
    write_table(features.select(F.lit(forest.version).alias("model_version"), *FEATURES), f"{path}/reference_features")
    quality = [metrics.get(k) for k in ("precision", "recall", "f1_score", "false_positive_rate")]
    settings = [N_TREES, SEED, forest.contamination, forest.sample_size, forest.rows, forest.offset, forest.flagged_share]
    row = (model_id, None, origin, forest.version, registered_version, FEATURES, *settings, *quality)
    write_report(spark.createDataFrame([row], MODEL_SCHEMA).withColumn("trained_at", F.current_timestamp()), f"{path}/model")
    return model_id


def saved_models(spark: SparkSession, root: str) -> DataFrame:
    """One row per model saved under ``root``; empty before the first."""
    return read_written(spark, f"{root}/*/model", MODEL_SCHEMA, "json")


def load_forest(spark: SparkSession, root: str, model: Row) -> TrainedForest:
    """The forest of one row of :func:`saved_models`."""
    path = f"{root}/{model['model_id']}"
    nodes = spark.read.parquet(f"{path}/nodes").toPandas().sort_values(["tree", "node"]).reset_index(drop=True)
    arrays = ForestArrays(nodes, model["features"], model["sample_size"])
    figures = [model[c] for c in ("decision_offset", "training_rows", "sample_size", "contamination", "anomaly_rate", "version")]
    return TrainedForest(spark.read.parquet(f"{path}/scaler"), nodes, arrays, *figures)


def training_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean readings and their feature rows, written once: the feature table holds all columns of the clean one."""
    features = metric_jobs.feature_table_frame(spark, data_dir).transform(stage)
    return features.select(*metric_jobs.CLEAN_COLUMNS), features


def contamination(clean: DataFrame) -> float:
    return float(metric_jobs.contamination_of(clean).first()["contamination"])


def fit_and_save(spark: SparkSession, data_dir: str, version: str, features: DataFrame | None = None) -> Row:
    """Fit a forest on all readings and save it without registering it; returns its model row.

    ``features``: the feature table of the readings, if it has been written already.
    """
    features = features or training_features(spark, data_dir)[1]
    forest = train_forest(features, contamination(features), keep=["line_id", LABEL])
    forest.version = version
    root = models_dir(spark, data_dir)
    model_id = save_forest(forest, features, root, "fit")
    return saved_models(spark, root).filter(F.col("model_id") == model_id).first()


def newest_model(spark: SparkSession, data_dir: str, next_version, features: DataFrame | None = None) -> Row:
    """The newest forest trained on the readings; one is fitted first if none is saved."""
    saved = saved_models(spark, models_dir(spark, data_dir)).filter(F.col("origin") != "version")
    newest = saved.orderBy(F.col("trained_at").desc(), "model_id").first()
    return newest or fit_and_save(spark, data_dir, next_version(spark, data_dir), features)


def version_forest(spark: SparkSession, data_dir: str, version: str) -> TrainedForest:
    """The saved forest of a registered version.

    A version registered elsewhere has only its stored training features: its forest is
    fitted on them once and saved. They carry no labels, so the offset uses the default
    contamination. Raises ``LookupError`` if there are neither.
    """
    root = models_dir(spark, data_dir)
    own = (F.col("registered_version") == version) | ((F.col("origin") == "version") & (F.col("version") == version))
    model = saved_models(spark, root).filter(own).orderBy("trained_at", "model_id").first()
    if model is not None:
        return load_forest(spark, root, model)
    features = read_table(spark, data_dir, "reference_features").filter(F.col("model_version") == version).select(*FEATURES)
    if features.isEmpty():
        raise LookupError(f"no saved forest and no training features for version {version}")
    forest = train_forest(features, DEFAULT_CONTAMINATION)
    forest.version = version
    save_forest(forest, features, root, "version")
    return forest
