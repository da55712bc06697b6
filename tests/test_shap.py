import itertools
import math

import numpy as np
import pandas as pd
import pytest

from metricwatch.operators.forest import ForestArrays, _grow, average_path_length
from metricwatch.operators.shap import LeafPaths

FEATS = ["a", "b", "c", "d"]


def _forest(n_trees, rows, max_depth, seed=7):
    rng = np.random.default_rng(seed)
    parts = []
    for t in range(n_trees):
        x = rng.normal(size=(rows, len(FEATS)))
        pdf = pd.DataFrame(x, columns=FEATS).assign(tree=t)
        parts.append(_grow(seed, FEATS, max_depth)(pdf))
    return pd.concat(parts, ignore_index=True)


def _leaf_value(row):
    return row.depth + float(average_path_length(np.array([float(row.size)]))[0])


def _expected_given(nodes, tree, x, known, node=0):
    """Path-dependent E[f | x_known]: follow known splits, weight unknown ones by training counts."""
    rows = nodes[(nodes.tree == tree)].set_index("node")
    r = rows.loc[node]
    if not isinstance(r["feature"], str):
        return r["depth"] + float(average_path_length(np.array([float(r["size"])]))[0])
    left, right = 2 * node + 1, 2 * node + 2
    f = FEATS.index(r["feature"])
    if f in known:
        return _expected_given(nodes, tree, x, known, left if x[f] <= r["threshold"] else right)
    sl, sr = rows.loc[left]["size"], rows.loc[right]["size"]
    return (sl * _expected_given(nodes, tree, x, known, left) + sr * _expected_given(nodes, tree, x, known, right)) / r["size"]


def _brute_shapley(nodes, x):
    n_trees = int(nodes.tree.max()) + 1
    m = len(FEATS)
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                gain = sum(_expected_given(nodes, t, x, set(s) | {i}) - _expected_given(nodes, t, x, set(s)) for t in range(n_trees))
                phi[i] += w * gain / n_trees
    return phi


def test_depth_two_trees_match_brute_force_shapley():
    nodes = _forest(3, 4, 2)
    paths = LeafPaths(nodes, FEATS, _leaf_value)
    x = np.random.default_rng(1).normal(size=(5, len(FEATS))) * 1.5
    got = paths.shap(x)
    for row, phi in zip(x, got):
        assert phi == pytest.approx(_brute_shapley(nodes, row), abs=1e-9)


def test_values_add_up_to_the_path_length_gap():
    nodes = _forest(20, 64, 6)
    paths = LeafPaths(nodes, FEATS, _leaf_value)
    arrays = ForestArrays(nodes, FEATS, 64)
    x = np.random.default_rng(2).normal(size=(30, len(FEATS))) * 2
    phi = paths.shap(x)
    assert phi.sum(axis=1) == pytest.approx(arrays.mean_path_length(x) - paths.expected, abs=1e-6)
