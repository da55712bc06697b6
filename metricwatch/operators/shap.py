"""TreeSHAP values of isolation-forest path lengths (path-dependent, Lundberg et al. 2018).

For a tree, the expected output given the known features ``S`` is a sum over leaves:
``E[f | x_S] = sum_l v_l * prod_{j in U_l} (o_lj if j in S else z_lj)``, where ``U_l`` are the
distinct features split on the way to leaf ``l``, ``o_lj`` is 1 when ``x`` satisfies every
split on ``j`` along that path, and ``z_lj`` is the product of the training-count ratios
(child size / parent size) of those splits. Shapley values over this value function only
involve the (at most depth) features of each leaf, so for feature ``i`` of leaf ``l``::

    phi_i += v_l * (o_li - z_li) * sum_s w(s, m_l) * [t^s] prod_{j in U_l, j != i} (z_lj + o_lj t)

with ``m_l = |U_l|`` and ``w(s, m) = s! (m - s - 1)! / m!``. So a leaf's part depends on the row
only through which of its at most ``depth`` features satisfy their splits. It is computed once
for each of these patterns, and a row looks up its own. The forest's
output is the mean path length, so values are averaged over trees; they add up to the
row's mean path length minus the expected one.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from metricwatch.schema import FEATURES


class LeafPaths:
    """Per leaf: for each feature on its path the interval x must fall in to follow it (lo < x <= hi), and
    the leaf's part in the SHAP values for each pattern of features inside and outside their intervals."""

    def __init__(self, nodes: pd.DataFrame, features: list[str], value_of):
        index = {f: i for i, f in enumerate(features)}
        by_key = {(int(t), int(n)): r for t, n, r in zip(nodes["tree"], nodes["node"], nodes.itertuples(index=False))}
        self.n_trees = int(nodes["tree"].max()) + 1
        self.n_features = len(features)
        self.depth = max(1, int(nodes["depth"].max()))
        values, paths = [], []
        for (t, n), row in by_key.items():
            if isinstance(row.feature, str):
                continue
            slots: dict[int, list[float]] = {}
            child = n
            while child > 0:
                parent = (child - 1) // 2
                p = by_key[(t, parent)]
                f = index[p.feature]
                lo, hi, z = slots.get(f, [-np.inf, np.inf, 1.0])
                if child == 2 * parent + 1:
                    hi = min(hi, p.threshold)
                else:
                    lo = max(lo, p.threshold)
                z *= by_key[(t, child)].size / p.size
                slots[f] = [lo, hi, z]
                child = parent
            values.append(value_of(row))
            paths.append([(f, *slot) for f, slot in slots.items()])
        # expected output: leaves weighted by their share of the root's training rows
        self.expected = sum(v * math.prod(z for *_, z in path) for v, path in zip(values, paths)) / self.n_trees
        self.leaves = [([slot[:3] for slot in path], None) for path in paths]
        for m in set(map(len, paths)) - {0}:
            same = [i for i, path in enumerate(paths) if len(path) == m]
            parts = _contributions(np.array([[z for *_, z in paths[i]] for i in same])) * np.array(values, dtype=float)[same, None, None]
            for i, part in zip(same, parts / self.n_trees):
                self.leaves[i] = (self.leaves[i][0], part)

    def shap(self, x: np.ndarray) -> np.ndarray:
        """Mean-over-trees SHAP values of the leaf value, shape (rows, features)."""
        columns = np.ascontiguousarray(x.T)
        out = np.zeros((self.n_features, len(x)))
        for slots, part in self.leaves:
            pattern = np.zeros(len(x), dtype=np.intp)
            for i, (f, lo, hi) in enumerate(slots):
                pattern += ((columns[f] > lo) & (columns[f] <= hi)) * np.intp(1 << i)
            for i, (f, _, _) in enumerate(slots):
                out[f] += part[i].take(pattern)
        return out.T


def _contributions(z: np.ndarray) -> np.ndarray:
    """``phi / v`` of each feature for every pattern of satisfied splits: ``z`` (leaves, m) gives (leaves, m, 2^m); bit i is ``o_i``."""
    leaves, m = z.shape
    o = (np.arange(1 << m)[None, :] >> np.arange(m)[:, None] & 1).astype(float)
    weights = [math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)]
    out = np.empty((leaves, m, 1 << m))
    for i in range(m):
        # coefficients of prod_{j != i} (z_j + o_j t)
        poly = np.zeros((m, leaves, 1 << m))
        poly[0] = 1.0
        for j in range(m):
            if j != i:
                shifted = poly[:-1] * o[j]
                poly *= z[:, j, None]
                poly[1:] += shifted
        out[:, i] = (o[i] - z[:, i, None]) * np.tensordot(weights, poly, 1)
    return out


def shap_impacts(scores: DataFrame, paths_bc, keep: list[str], features: list[str] = FEATURES, batch_rows: int = 5_000) -> DataFrame:
    """One row per (keep, feature): impact = minus the feature's SHAP value of the mean path length."""
    schema = T.StructType(
        [f for f in scores.select(*keep).schema.fields] + [T.StructField("feature", T.StringType()), T.StructField("impact", T.DoubleType())]
    )

    def explain(batches):
        paths = paths_bc.value
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start : start + batch_rows]
                phi = paths.shap(part[features].to_numpy(dtype=float))
                out = part[keep].loc[part.index.repeat(len(features))].reset_index(drop=True)
                out["feature"] = np.tile(features, len(part))
                out["impact"] = -phi.reshape(-1)
                yield out

    return scores.select(*keep, *[c for c in features if c not in keep]).mapInPandas(explain, schema)
