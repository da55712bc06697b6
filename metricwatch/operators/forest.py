"""Isolation forest on Spark (Liu, Ting and Zhou, 2008).

* Sampling: each tree takes min(256, n) rows without replacement, chosen by the smallest
  seeded hash of the row's identity, so the same seed gives the same forest under any
  partitioning, and rows with equal values are drawn independently of each other.
  When the table holds enough rows, a pool of trees x 256 rows with the smallest hashes is
  dealt out to the trees; otherwise every tree ranks all rows by its own hash.
* Growing: ``groupBy("tree").applyInPandas`` builds each tree from its (at most 256) rows into
  a node table ``(tree, node, feature, threshold, size, depth)``; node ids are heap positions
  (children of ``i`` are ``2i+1`` and ``2i+2``), so the table is the whole model.
* Scoring: the node arrays are broadcast and each Arrow batch is scored with NumPy
  (``mapInPandas``); path length = leaf depth + c(leaf size), raw = -2^(-mean / c(psi)).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricwatch.operators.sequence import with_global_index
from metricwatch.schema import FEATURES

EULER_GAMMA = 0.5772156649
NODE_SCHEMA = "tree int, node int, feature string, threshold double, size long, depth int"


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): expected path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def row_hash(seed: int, *cols: str) -> F.Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def tree_samples(
    scaled: DataFrame,
    n_rows: int,
    n_trees: int = 150,
    sample_size: int = 256,
    seed: int = 42,
    features: list[str] = FEATURES,
    identity: list[str] = [],
) -> DataFrame:
    """Rows for each tree: ``tree`` + the feature columns, min(sample_size, n) rows per tree.

    Rows are put in a seeded hash order. With enough rows, the first trees x psi rows of
    that order are dealt out, psi per tree (a top-k, not a sort of the table). With fewer
    rows, tree ``t`` takes the psi ranks starting at ``t * psi``, wrapping around: every
    tree still gets psi distinct rows drawn uniformly, and the output has trees x psi rows
    whatever the table size.

    ``identity`` names columns that tell rows apart. Without them, equal rows are numbered.
    A hash limit leaves only slightly more rows than wanted before they are put in order.
    """
    psi = min(sample_size, n_rows)
    if not identity:
        scaled = scaled.groupBy(*features).agg(F.count(F.lit(1)).alias("_n"))
        scaled = scaled.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
        identity = ["_copy"]
    h = row_hash(seed, *identity, *features)
    h2 = row_hash(seed + 1, *identity, *features)
    if n_rows >= n_trees * psi:
        wanted = n_trees * psi
        limit = (wanted + 12 * math.isqrt(wanted) + 200) * 2**64 // n_rows - 2**63
        pool = scaled.select(*features, h.alias("_h"), h2.alias("_h2")).filter(F.col("_h") <= F.lit(min(limit, 2**63 - 1)))
        pool = pool.orderBy("_h", "_h2", *features).limit(n_trees * psi)
        w = Window.orderBy("_h", "_h2", *features)  # over the bounded pool only
        dealt = pool.withColumn("_r", F.row_number().over(w) - 1)
        return dealt.select((F.floor(F.col("_r") / psi)).cast("int").alias("tree"), *features)
    ranked = with_global_index(scaled.select(*features, h.alias("_h"), h2.alias("_h2")), ["_h", "_h2", *features], "_r")
    r0 = F.col("_r") - 1
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: F.pmod(r0 - t * psi, F.lit(n_rows)) < psi)
    return ranked.select(F.explode(trees).alias("tree"), *features).withColumn("tree", F.col("tree").cast("int"))


def _grow(seed: int, features: list[str], max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = []
        stack = [(0, np.arange(len(x)), 0)]
        while stack:
            node, idx, depth = stack.pop()
            part = x[idx]
            feature, threshold = None, None
            if depth < max_depth and len(idx) > 1:
                lo, hi = part.min(axis=0), part.max(axis=0)
                candidates = np.flatnonzero(hi > lo)
                if len(candidates):
                    k = int(rng.choice(candidates))
                    threshold = float(rng.uniform(lo[k], hi[k]))
                    if threshold >= hi[k]:
                        threshold = float(lo[k])
                    feature = features[k]
                    left = idx[part[:, k] <= threshold]
                    right = idx[part[:, k] > threshold]
                    stack.append((2 * node + 2, right, depth + 1))
                    stack.append((2 * node + 1, left, depth + 1))
            rows.append((tree, node, feature, threshold, len(idx), depth))
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "threshold", "size", "depth"])

    return grow


def fit_nodes(samples: DataFrame, seed: int = 42, features: list[str] = FEATURES, sample_size: int | None = None) -> DataFrame:
    """Grow one tree per ``tree`` group; returns the node table."""
    psi = sample_size
    if psi is None:
        psi = samples.groupBy("tree").count().agg(F.max("count")).first()[0]
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    return samples.groupBy("tree").applyInPandas(_grow(seed, features, max_depth), NODE_SCHEMA)


class ForestArrays:
    """Dense per-tree arrays of a node table, small enough to broadcast."""

    def __init__(self, nodes: pd.DataFrame, features: list[str], sample_size: int):
        self.features = features
        self.n_trees = int(nodes["tree"].max()) + 1
        width = int(nodes["node"].max()) + 1
        self.feature = np.full((self.n_trees, width), -1, dtype=np.int64)
        self.threshold = np.zeros((self.n_trees, width))
        self.value = np.zeros((self.n_trees, width))  # path length at a leaf
        self.size = np.zeros((self.n_trees, width))
        self.depth = np.zeros((self.n_trees, width), dtype=np.int64)
        index = {f: i for i, f in enumerate(features)}
        t = nodes["tree"].to_numpy(dtype=np.int64)
        n = nodes["node"].to_numpy(dtype=np.int64)
        feats = nodes["feature"].map(lambda f: index.get(f, -1) if isinstance(f, str) else -1).to_numpy(dtype=np.int64)
        self.feature[t, n] = feats
        self.threshold[t, n] = nodes["threshold"].fillna(0.0).to_numpy(dtype=float)
        self.size[t, n] = nodes["size"].to_numpy(dtype=float)
        self.depth[t, n] = nodes["depth"].to_numpy(dtype=np.int64)
        self.value[t, n] = self.depth[t, n] + average_path_length(self.size[t, n])
        self.max_depth = int(nodes["depth"].max())
        self.normalizer = float(average_path_length(np.array([float(sample_size)]))[0]) or 1.0

        # Rows are compared by their place among a feature's thresholds: small integers, which NumPy compares many at a time.
        self._thresholds = [np.unique(self.threshold[self.feature == i]) for i in range(len(features))]
        self._place_type = np.min_scalar_type(max((len(t) for t in self._thresholds), default=0))
        leaves = np.bincount(t[feats < 0], minlength=self.n_trees)
        self._leaf_type = np.min_scalar_type(int(leaves.max()) - 1)
        self._trees = [self._compiled(t) for t in range(self.n_trees)]

    def _compiled(self, tree: int) -> tuple:
        """The tree as nested ``(feature, place, leaves on the left, left, right)``, with None for a leaf, and the path length of each leaf from the left."""
        lengths: list[float] = []

        def visit(node: int):
            feature = int(self.feature[tree, node])
            if feature < 0:
                lengths.append(self.value[tree, node])
                return None
            place = self._place_type.type(np.searchsorted(self._thresholds[feature], self.threshold[tree, node]))
            before = len(lengths)
            left = visit(2 * node + 1)
            on_left = self._leaf_type.type(len(lengths) - before)
            return feature, place, on_left, left, visit(2 * node + 2)

        return visit(0), np.array(lengths)

    def _leaf(self, node: tuple, places: list[np.ndarray], buffers: list[np.ndarray], to_right: np.ndarray, depth: int = 0) -> np.ndarray:
        """The leaf below ``node`` that each row would reach, counted from the left, in ``buffers[depth]``.

        Leaves on the right have higher numbers, so the right one, set to 0 for rows that go left, and the left one need only a maximum.
        All steps are ones that NumPy does for many small integers at once, which a maximum with a single number isn't.
        """
        feature, place, on_left, left, right = node
        out, factor = buffers[depth], to_right.view(np.uint8)
        if right is None:
            np.greater(places[feature], place, out=to_right)
            np.multiply(factor, on_left, out=out)
        else:
            np.add(self._leaf(right, places, buffers, to_right, depth), on_left, out=out)
            np.greater(places[feature], place, out=to_right)
            np.multiply(out, factor, out=out)
        return out if left is None else np.maximum(out, self._leaf(left, places, buffers, to_right, depth + 1), out=out)

    def mean_path_length(self, x: np.ndarray) -> np.ndarray:
        # a value goes right where it is above the threshold; NaN is sorted last and always goes right
        places = [np.searchsorted(t, np.ascontiguousarray(x[:, i])).astype(self._place_type) for i, t in enumerate(self._thresholds)]
        buffers = [np.empty(len(x), self._leaf_type) for _ in range(self.max_depth + 1)]
        to_right = np.empty(len(x), bool)
        total = np.zeros(len(x))
        for root, lengths in self._trees:
            total += lengths[0] if root is None else lengths.take(self._leaf(root, places, buffers, to_right).astype(np.intp), mode="clip")
        return total / self.n_trees

    def raw_score(self, x: np.ndarray) -> np.ndarray:
        """-2^(-E[h] / c(psi)): lower is more anomalous."""
        return -np.power(2.0, -self.mean_path_length(x) / self.normalizer)


def in_large_batches(batches: Iterator[pd.DataFrame], rows: int = 50_000) -> Iterator[pd.DataFrame]:
    """The same rows in fewer batches: a tree is walked for a whole batch at once, which pays off from some ten thousand rows."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def scaled_columns(df: DataFrame, scaler: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Standardize with a scaler table (feature, mean, scale); nulls count as 0 first.

    The scaler has one row per feature, so its figures enter the plan as literals.
    """
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scaler.select("feature", "mean", "scale").collect()}
    scaled = {}
    for f in features:
        mean, scale = stats.get(f, (None, None))
        scaled[f] = (F.coalesce(F.col(f).cast("double"), F.lit(0.0)) - F.lit(mean).cast("double")) / F.lit(scale).cast("double")
    return df.withColumns(scaled)


def raw_scores(scaled: DataFrame, arrays_bc, keep: list[str], features: list[str] = FEATURES, out: str = "raw_score") -> DataFrame:
    """Append the forest's raw score (and mean path length) to every row, batch by batch."""
    schema = T.StructType(
        [f for f in scaled.select(*keep).schema.fields] + [T.StructField(out, T.DoubleType()), T.StructField("mean_path", T.DoubleType())]
    )

    def score(batches):
        arrays = arrays_bc.value
        for pdf in in_large_batches(batches):
            x = pdf[features].to_numpy(dtype=float)
            paths = arrays.mean_path_length(x) if len(x) else np.zeros(0)
            res = pdf[keep].copy()
            res[out] = -np.power(2.0, -paths / arrays.normalizer)
            res["mean_path"] = paths
            yield res

    return scaled.select(*keep, *[c for c in features if c not in keep]).mapInPandas(score, schema)
