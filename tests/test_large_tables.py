"""Steps with a path of their own for large tables, run on small ones."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metricwatch.operators import quantiles
from metricwatch.operators.features import with_rolling_means
from metricwatch.operators.forest import ForestArrays, _grow, in_large_batches
from metricwatch.operators.quantiles import column_quantiles
from metricwatch.plans.metrics import scaler_statistics
from metricwatch.schema import FEATURES


@pytest.mark.parametrize("margin", [0.2, 0.0])
def test_column_quantiles_are_exact_whether_the_sample_finds_the_range_or_not(spark, monkeypatch, margin):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=4000), rng.integers(0, 5, size=4000).astype(float)
    values = pd.DataFrame({"x": x, "y": y, "none": np.nan})
    monkeypatch.setattr(quantiles, "EXACT_GROUP_ROWS", 100)
    monkeypatch.setattr(quantiles, "SAMPLE_ROWS", 400)
    monkeypatch.setattr(quantiles, "SAMPLE_MARGIN", margin)
    df = spark.createDataFrame(values)
    for prob in (0.5, 0.05):
        found = column_quantiles(df, ["x", "y", "none"], prob)
        assert found["none"] is None
        assert found["x"] == pytest.approx(np.quantile(x, prob), abs=1e-12)
        assert found["y"] == np.quantile(y, prob)
    assert column_quantiles(df, ["none"], 0.5) == {"none": None}


def test_rolling_means_reach_over_several_short_buckets(spark):
    times = pd.to_datetime("2026-01-01") + pd.to_timedelta(np.arange(40), unit="min")
    rows = pd.DataFrame({"server_id": ["long"] * 40 + ["short"] * 3, "ts": [*times, *times[:3]], "n": range(43), "v": np.arange(43.0) ** 2})
    out = with_rolling_means(spark.createDataFrame(rows), ["ts", "n"], metrics=["v"], target_rows=3)
    got = out.toPandas().sort_values("n")
    want = rows.groupby("server_id")["v"].rolling(3, min_periods=1).mean()
    assert len(got) == 43 and list(got.columns) == ["server_id", "ts", "n", "v", "v_roll_mean_3"]
    assert got["v_roll_mean_3"].tolist() == pytest.approx(want.tolist())


def test_path_lengths_equal_a_walk_from_the_root():
    rng = np.random.default_rng(5)
    columns = ["a", "b", "c"]
    trees = [_grow(1, columns, 8)(pd.DataFrame(rng.normal(size=(256, 3)).round(1), columns=columns).assign(tree=t)) for t in range(12)]
    forest = ForestArrays(pd.concat(trees), columns, 256)
    x = rng.normal(size=(300, 3)).round(1)  # many values equal a threshold of their neighbours
    x[0, 1], x[1, 2] = np.nan, np.inf

    def walk(tree, row):
        node = 0
        while forest.feature[tree, node] >= 0:
            node = 2 * node + (1 if row[forest.feature[tree, node]] <= forest.threshold[tree, node] else 2)
        return forest.value[tree, node]

    assert forest.mean_path_length(x) == pytest.approx([np.mean([walk(t, row) for t in range(12)]) for row in x])


@pytest.mark.parametrize("rows, depth, size", [(256, 8, 1), (3000, 12, 2)])
def test_leaf_numbers_take_one_byte_unless_a_tree_has_more_than_256_leaves(rows, depth, size):
    rng = np.random.default_rng(6)
    columns = ["a", "b", "c"]
    data = rng.normal(size=(rows, 3))
    forest = ForestArrays(_grow(2, columns, depth)(pd.DataFrame(data, columns=columns).assign(tree=0)), columns, rows)
    assert forest._leaf_type.itemsize == size and (np.count_nonzero(forest.size[0][forest.feature[0] < 0]) > 256) == (size == 2)

    node = np.zeros(rows, dtype=int)
    for _ in range(depth):
        feature = forest.feature[0, node]
        right = data[np.arange(rows), feature] > forest.threshold[0, node]
        node = np.where(feature < 0, node, 2 * node + 1 + right)
    assert [*forest.mean_path_length(data)] == [*forest.value[0, node]]


def test_batches_are_joined_without_losing_rows():
    parts = [pd.DataFrame({"a": range(i, i + 4)}) for i in range(0, 20, 4)]
    joined = list(in_large_batches(iter(parts), rows=10))
    assert [len(p) for p in joined] == [12, 8] and [*pd.concat(joined)["a"]] == [*range(20)]
    assert list(in_large_batches(iter([]))) == []


def test_scaler_has_one_row_per_feature_and_none_without_rows(spark):
    df = spark.range(4).select(*[(F.col("id") * i).alias(f) for i, f in enumerate(FEATURES)])
    rows = {r["feature"]: r for r in scaler_statistics(df).collect()}
    assert [rows[f]["position"] for f in FEATURES] == [*range(1, 15)]
    assert rows[FEATURES[0]]["scale"] == 1.0 and rows[FEATURES[2]]["mean"] == 3.0
    assert scaler_statistics(df.limit(0)).count() == 0
