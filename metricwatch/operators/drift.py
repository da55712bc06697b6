"""Population stability index (PSI) of numeric and categorical distributions.

Numeric PSI bins both sides on the reference's deciles: the distinct values among the
reference quantiles at 0, 0.1, ..., 1 (values and edges rounded to 9 decimals). The outer
edges are open, bins are closed on the left, and each bin's share is count / total + 1e-6.
PSI = sum((current - reference) * ln(current / reference)). A side with no values, or
fewer than three edges, gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricwatch.operators.keys import join_null_safe
from metricwatch.operators.quantiles import decile_grid, grouped_quantiles
from metricwatch.session import stage

EPSILON = 1e-6


def _clean_values(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    v = F.round(F.col(value_col).cast("double"), 9)
    return df.select(*group_cols, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))


SKETCH_STEPS = 2_000


def approximate_quantiles(values: DataFrame, group_cols: list[str], probabilities: list[float]) -> DataFrame:
    """Interpolated quantiles of ``_v`` per group from one mergeable sketch: group_cols + ``quantile``.

    Like the exact form, each lies between the values of two neighbouring ranks. The ranks
    are exact in groups of up to ``SKETCH_STEPS`` values, and at most 0.1% off beyond.
    """
    steps = ", ".join(f"{i / SKETCH_STEPS}D" for i in range(SKETCH_STEPS + 1))
    sketch = F.expr(f"percentile_approx(_v, array({steps}), {10 * SKETCH_STEPS})")
    n = F.col("_n")

    def at_rank(rank: F.Column) -> F.Column:
        return F.get("_q", F.round((rank - 0.5) / n * SKETCH_STEPS).cast("int"))

    def quantile(p: float) -> F.Column:
        position = F.lit(p) * (n - 1) + 1
        below = F.floor(position)
        return at_rank(below) + (position - below) * (at_rank(F.least(below + 1, n)) - at_rank(below))

    sketched = values.groupBy(*group_cols).agg(F.count("_v").alias("_n"), sketch.alias("_q"))
    return sketched.select(*group_cols, F.explode(F.array(*[quantile(p) for p in probabilities])).alias("quantile"))


def decile_edges(reference: DataFrame, group_cols: list[str], approximate: bool = False) -> DataFrame:
    """Per group: ``_edges``, the sorted distinct reference deciles rounded to 9 decimals."""
    grid = decile_grid()
    q = approximate_quantiles(reference, group_cols, grid) if approximate else grouped_quantiles(reference, group_cols, "_v", grid)
    return q.groupBy(*group_cols).agg(F.array_sort(F.array_distinct(F.collect_list(F.round("quantile", 9)))).alias("_edges"))


MAX_EDGES = 11


def bin_index(edges: F.Column, value: F.Column) -> F.Column:
    """Number of inner edges (all but the first and last) at or below the value."""
    n = F.size(edges)
    terms = [
        F.when((F.lit(k) < n) & F.coalesce(F.try_element_at(edges, F.lit(k)) <= value, F.lit(False)), F.lit(1)).otherwise(F.lit(0))
        for k in range(2, MAX_EDGES)
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _binned_counts(values: DataFrame, edges: DataFrame, group_cols: list[str], split_cols: list[str] = [], how: str = "inner") -> DataFrame:
    binned = join_null_safe(values, edges, group_cols, how).withColumn("_bin", bin_index(F.col("_edges"), F.col("_v")))
    return binned.groupBy(*group_cols, *split_cols, "_bin").agg(F.count(F.lit(1)).alias("_c"))


def numeric_psi(
    reference: DataFrame,
    current: DataFrame,
    group_cols: list[str],
    value_col: str = "value",
    approximate: bool = False,
    split_cols: list[str] = [],
) -> DataFrame:
    """PSI per group between two long tables (group_cols + value). Returns psi (6 decimals) and bins.

    ``split_cols`` are columns of the current side only (for example a day): one PSI per
    (group, split) against the group's whole reference. The reference is binned once per
    group; only its per-bin counts are paired with each split.
    """
    keys = group_cols + split_cols
    ref = _clean_values(reference, group_cols, value_col)
    cur = _clean_values(current, keys, value_col)
    # at most 11 edges and 10 bins per group, each read several times below: written once
    edges = stage(decile_edges(ref, group_cols, approximate))
    # groups without bins are counted too, so that no further pass over the values is needed to list all groups
    ref_values = stage(_binned_counts(ref, edges, group_cols, how="left"))
    cur_values = stage(_binned_counts(cur, edges, group_cols, split_cols, how="left"))
    with_bins = edges.filter(F.size("_edges") >= 3).select(*group_cols)
    ref_counts, cur_counts = (join_null_safe(counts, with_bins, group_cols, "left_semi") for counts in (ref_values, cur_values))
    ref_tot = ref_counts.groupBy(*group_cols).agg(F.sum("_c").alias("_rt"))
    cur_tot = cur_counts.groupBy(*keys).agg(F.sum("_c").alias("_ct"))
    ref_counts = ref_counts.withColumnRenamed("_c", "_rc")
    if split_cols:
        splits = current.select(*keys).distinct()
        groups = splits
        ref_counts = join_null_safe(ref_counts, splits, group_cols, "inner")
    else:
        groups = ref_values.select(*group_cols).unionByName(cur_values.select(*group_cols)).distinct()
    bins = join_null_safe(ref_counts, cur_counts.withColumnRenamed("_c", "_cc"), keys + ["_bin"], "full")
    bins = join_null_safe(join_null_safe(bins, ref_tot, group_cols, "left"), cur_tot, keys, "left")
    r = F.coalesce(F.col("_rc"), F.lit(0)) / F.col("_rt") + EPSILON
    c = F.coalesce(F.col("_cc"), F.lit(0)) / F.col("_ct") + EPSILON
    psi = bins.groupBy(*keys).agg(F.sum((c - r) * F.ln(c / r)).alias("_psi"))
    out = join_null_safe(groups, edges, group_cols, "left")
    out = join_null_safe(out, psi, keys, "left")
    has_edges = F.coalesce(F.size("_edges") >= 3, F.lit(False))
    return out.select(
        *keys,
        F.round(F.coalesce(F.col("_psi"), F.lit(0.0)), 6).alias("psi"),
        F.when(has_edges, F.size("_edges") - 1).otherwise(F.lit(0)).cast("int").alias("bins"),
    )


def categorical_psi(labelled: DataFrame, side_col: str, category_col: str, reference_side: str, current_side: str, group_cols: list[str] = []) -> DataFrame:
    """PSI of a category between two sides, over the union of categories; nulls dropped.

    Returns group_cols + psi (6 decimals) + categories; 0 if a side is empty.
    """
    d = labelled.filter(F.col(category_col).isNotNull())
    counts = d.groupBy(*group_cols, category_col).agg(
        F.count_if(F.col(side_col) == reference_side).alias("_rc"), F.count_if(F.col(side_col) == current_side).alias("_cc")
    )
    totals = d.groupBy(*group_cols).agg(
        F.count_if(F.col(side_col) == reference_side).alias("_rt"), F.count_if(F.col(side_col) == current_side).alias("_ct")
    )
    joined = join_null_safe(counts, totals, group_cols, "left") if group_cols else counts.crossJoin(totals)
    r = F.col("_rc") / F.col("_rt") + EPSILON
    c = F.col("_cc") / F.col("_ct") + EPSILON
    agg = joined.groupBy(*group_cols).agg(
        F.sum((c - r) * F.ln(c / r)).alias("_psi"), F.count(F.lit(1)).alias("categories"), F.first("_rt").alias("_rt"), F.first("_ct").alias("_ct")
    )
    empty = F.coalesce((F.col("_rt") == 0) | (F.col("_ct") == 0), F.lit(True))
    return agg.select(
        *group_cols,
        F.when(empty, F.lit(0.0)).otherwise(F.round("_psi", 6)).alias("psi"),
        F.col("categories").cast("int").alias("categories"),
    )


def unpivot_features(df: DataFrame, features: list[str], keep: list[str] = []) -> DataFrame:
    """Long form: keep + (feature, position, value) for each listed feature."""
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f).cast("double").alias("value")) for i, f in enumerate(features)])
    return df.select(*keep, F.inline(rows))


def numeric_psi_by_reference(reference: DataFrame, current: DataFrame, group_cols: list[str], ref_cols: list[str], value_col: str = "value") -> DataFrame:
    """PSI of one current distribution against several references (``ref_cols``, e.g. a model version).

    The current side is binned once, on the union of all references' inner edges of its
    group; each reference's edges are a subset of that union, so every fine bin lies in
    exactly one of the reference's bins and only the small per-bin counts are mapped to each
    reference. Returns ref_cols + group_cols + psi (6 decimals) + bins, one row per
    reference group.
    """
    keys = ref_cols + group_cols
    ref = _clean_values(reference, keys, value_col)
    cur = _clean_values(current, group_cols, value_col)
    # at most 11 edges per reference group, each read several times below: written once
    edges = stage(decile_edges(ref, keys))
    with_bins = edges.filter(F.size("_edges") >= 3)
    inner = with_bins.select(*keys, F.slice("_edges", 2, F.size("_edges") - 2).alias("_inner"))
    union = inner.groupBy(*group_cols).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("_inner")))).alias("_u"))
    v = F.col("_v")
    fine = join_null_safe(cur, F.broadcast(union), group_cols, "inner").withColumn("_fb", F.size(F.filter("_u", lambda e: e <= v)))
    # the current side may take long windows to derive: it is read once, and its totals are sums of these few counts
    fine_counts = stage(fine.groupBy(*group_cols, "_fb").agg(F.count(F.lit(1)).alias("_c")))
    lower = F.when(F.col("_fb") == 0, F.lit(float("-inf"))).otherwise(F.element_at("_u", F.col("_fb")))
    mapped = join_null_safe(join_null_safe(fine_counts, union, group_cols, "inner"), inner, group_cols, "inner")
    mapped = mapped.withColumn("_bin", F.size(F.filter("_inner", lambda e: e <= lower)))
    cur_counts = mapped.groupBy(*keys, "_bin").agg(F.sum("_c").alias("_cc"))
    ref_counts = stage(_binned_counts(ref, with_bins, keys)).withColumnRenamed("_c", "_rc")
    ref_tot = ref_counts.groupBy(*keys).agg(F.sum("_rc").alias("_rt"))
    cur_tot = fine_counts.groupBy(*group_cols).agg(F.sum("_c").alias("_ct"))
    bins = join_null_safe(ref_counts, cur_counts, keys + ["_bin"], "full")
    bins = join_null_safe(join_null_safe(bins, ref_tot, keys, "left"), cur_tot, group_cols, "left")
    r = F.coalesce(F.col("_rc"), F.lit(0)) / F.col("_rt") + EPSILON
    c = F.coalesce(F.col("_cc"), F.lit(0)) / F.col("_ct") + EPSILON
    psi = bins.groupBy(*keys).agg(F.sum((c - r) * F.ln(c / r)).alias("_psi"))
    # every reference group with values has edges, if only one
    out = join_null_safe(edges, psi, keys, "left")
    return out.select(
        *keys,
        F.round(F.coalesce(F.col("_psi"), F.lit(0.0)), 6).alias("psi"),
        F.when(F.size("_edges") >= 3, F.size("_edges") - 1).otherwise(F.lit(0)).cast("int").alias("bins"),
    )


def reference_bins(reference: DataFrame, ref_cols: list[str]) -> DataFrame:
    """The reference's decile bins with their counts: ref_cols + ``feature, cuts, inner, bin, reference, reference_total``.

    ``reference`` holds ref_cols, ``feature`` and ``value``. ``inner`` are the edges between the bins, and ``cuts`` is a name for
    them: equal edges of a feature have equal names. Features with fewer than three edges have no bins.
    """
    keys = [*ref_cols, "feature"]
    values = _clean_values(reference, keys, "value")
    edges = stage(decile_edges(values, keys).filter(F.size("_edges") >= 3))
    counted = _binned_counts(values, edges, keys).withColumnsRenamed({"_bin": "bin", "_c": "reference"})
    inner = F.slice("_edges", 2, F.size("_edges") - 2)
    named = edges.select(*keys, F.md5(F.to_json(F.struct("feature", inner.alias("inner")))).alias("cuts"), inner.alias("inner"))
    bins = named.withColumn("bin", F.explode(F.sequence(F.lit(0), F.size("inner"))))
    bins = join_null_safe(bins, counted, [*keys, "bin"], "left").fillna(0, ["reference"])
    return join_null_safe(bins, counted.groupBy(*keys).agg(F.sum("reference").alias("reference_total")), keys, "left")


def binned_by_cuts(values: DataFrame, bins: DataFrame, split_cols: list[str]) -> DataFrame:
    """How many values (split_cols + ``feature, value``) lie in each bin: split_cols + ``cuts, bin, count``.

    Each value is placed once, among the edges of all cuts of its feature; only the counts are then dealt to each of the cuts.
    """
    own = bins.select("feature", "cuts", "inner").distinct()
    merged = own.groupBy("feature").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("inner")))).alias("_all"))
    placed = _clean_values(values, [*split_cols, "feature"], "value").join(F.broadcast(merged), "feature")
    placed = placed.withColumn("_place", F.size(F.filter("_all", lambda edge: edge <= F.col("_v"))))
    counted = placed.groupBy(*split_cols, "feature", "_place").agg(F.count(F.lit(1)).alias("count"))
    lower = F.when(F.col("_place") > 0, F.get("_all", F.col("_place") - 1))
    dealt = counted.join(F.broadcast(merged), "feature").withColumn("_lower", lower).join(F.broadcast(own), "feature")
    dealt = dealt.withColumn("bin", F.size(F.filter("inner", lambda edge: edge <= F.col("_lower"))))
    return dealt.groupBy(*split_cols, "cuts", "bin").agg(F.sum("count").alias("count"))


def psi_term(reference_share: F.Column, current_share: F.Column) -> F.Column:
    """What one bin adds to the index."""
    r, c = reference_share + EPSILON, current_share + EPSILON
    return (c - r) * F.ln(c / r)
