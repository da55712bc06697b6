"""Isolation forest: exact path lengths, partition independence, contamination."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from metricwatch.operators.forest import ForestArrays, average_path_length, fit_nodes, tree_samples
from metricwatch.schema import FEATURES


def test_average_path_length():
    assert average_path_length(np.array([256.0]))[0] == pytest.approx(10.244771, abs=1e-6)
    assert list(average_path_length(np.array([0.0, 1.0, 2.0]))) == [0.0, 0.0, 1.0]


def test_hand_built_tree_paths():
    # root splits cpu at 0; its left child splits memory at 1; leaves hold 3, 2 and 5 rows
    nodes = pd.DataFrame(
        [
            (0, 0, "cpu_usage", 0.0, 10, 0),
            (0, 1, "memory_usage", 1.0, 5, 1),
            (0, 2, None, None, 5, 1),
            (0, 3, None, None, 3, 2),
            (0, 4, None, None, 2, 2),
        ],
        columns=["tree", "node", "feature", "threshold", "size", "depth"],
    )
    arrays = ForestArrays(nodes, FEATURES, 10)
    x = np.zeros((3, len(FEATURES)))
    x[1, 1] = 5.0
    x[2, 0] = 3.0
    paths = arrays.mean_path_length(x)
    want = [2 + average_path_length(np.array([3.0]))[0], 2 + 1.0, 1 + average_path_length(np.array([5.0]))[0]]
    assert np.allclose(paths, want)


def _features(spark, n=3000, parts=4):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(n, len(FEATURES)))
    pdf = pd.DataFrame(data, columns=FEATURES)
    return spark.createDataFrame(pdf).repartition(parts)


def test_forest_is_independent_of_partitioning(spark):
    a = _features(spark, parts=3)
    b = _features(spark, parts=7)
    na = fit_nodes(tree_samples(a, 3000, n_trees=12, sample_size=64, seed=5), seed=5, sample_size=64).toPandas()
    nb = fit_nodes(tree_samples(b, 3000, n_trees=12, sample_size=64, seed=5), seed=5, sample_size=64).toPandas()
    key = ["tree", "node"]
    pd.testing.assert_frame_equal(na.sort_values(key).reset_index(drop=True), nb.sort_values(key).reset_index(drop=True))
    # sizes of children add up to the parent; roots hold the sample size; depth within limit
    sizes = {(r.tree, r.node): r.size for r in na.itertuples()}
    for r in na.itertuples():
        if isinstance(r.feature, str):
            assert sizes[(r.tree, 2 * r.node + 1)] + sizes[(r.tree, 2 * r.node + 2)] == r.size
    assert (na[na.node == 0]["size"] == 64).all()
    assert na["depth"].max() <= 6


def test_small_table_samples_every_row_per_tree(spark):
    small = _features(spark, n=100, parts=2)
    s = tree_samples(small, 100, n_trees=5, sample_size=256, seed=1)
    counts = {r["tree"]: r["count"] for r in s.groupBy("tree").count().collect()}
    assert counts == {t: 100 for t in range(5)}


def test_equal_rows_are_sampled_by_their_share(spark):
    # Made-up table: half of the rows are one repeated row.
    n = 20_000
    rows = spark.range(n).select("id", *[F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.rand(i)).alias(f) for i, f in enumerate(FEATURES)])
    for identity in ([], ["id"]):
        samples = tree_samples(rows, n, n_trees=20, sample_size=256, seed=3, identity=identity).toPandas()
        share = (samples[FEATURES[0]] == 0.0).groupby(samples["tree"]).agg(["mean", "size"])
        assert len(share) == 20 and (share["size"] == 256).all()
        assert share["mean"].between(0.3, 0.7).all()
