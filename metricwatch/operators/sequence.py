"""Ordered operations that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task. Here the time line
of each long key is cut into buckets of about equal row count, the window runs per
``(key, bucket)``, and the few rows a bucket needs from earlier buckets (the last rows
before it, or the last non-null value) are carried in through a small per-bucket table.
Tables without a long key carry no bucket column, and a plain window is enough.
Global orders (a position in the whole table) use range partitioning plus per-partition
offsets instead of an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.operators.keys import join_null_safe
from metricwatch.session import stage

BUCKET = "_bucket"
MAX_BUCKETS = 1024


def with_time_buckets(df: DataFrame, key_cols: list[str], time_col: str, target_rows: int = 200_000) -> DataFrame:
    """Add ``_bucket`` where some key has more than ``target_rows`` rows; else return ``df`` as it is.

    The cuts are quantiles of the key's own times, so a stray time far from the others
    changes nothing. A key gets at most ``MAX_BUCKETS`` buckets; beyond that they grow.
    Equal times share a bucket. Keys that aren't cut have bucket 0, the others count from 1. Quantile sketches depend on the order in which tasks finish,
    so the cuts are written once and every use of the result reads the same ones.
    """
    t = F.unix_micros(F.col(time_col).cast("timestamp"))
    # at most one long key for each target_rows rows
    sizes = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > target_rows).transform(stage)
    if sizes.isEmpty():
        return df
    grid = ", ".join(f"{i / MAX_BUCKETS}D" for i in range(1, MAX_BUCKETS))
    quantiles = F.expr(f"percentile_approx(_t, array({grid}), {10 * MAX_BUCKETS})")
    long = join_null_safe(df.select(*key_cols, t.alias("_t")), F.broadcast(sizes), key_cols).groupBy(*key_cols, "_n").agg(quantiles.alias("_q"))
    wanted = F.least(F.ceil(F.col("_n") / target_rows), F.lit(MAX_BUCKETS)).cast("int")
    cuts = F.transform(F.sequence(F.lit(1), wanted - 1), lambda i: F.get("_q", F.floor(i * MAX_BUCKETS / wanted).cast("int") - 1))
    cuts = long.select(*key_cols, F.array_distinct(cuts).alias("_cuts")).transform(stage)
    # binary search: the number of cuts at or before the row's time, found from its highest bit down
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(MAX_BUCKETS.bit_length()))])
    passed = F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get("_cuts", found + step - 1) <= F.col("_t"), found + step).otherwise(found)
    )
    out = join_null_safe(df.withColumn("_t", t), F.broadcast(cuts), key_cols, "left")
    return out.withColumn(BUCKET, F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(passed + 1)).drop("_t", "_cuts")


def with_previous_rows(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    value_cols: list[str],
    k: int,
) -> DataFrame:
    """Add ``_prev{j}_{c}`` and ``_has_prev{j}`` for j = 1..k: the j-th preceding row of the key.

    ``df`` comes from :func:`with_time_buckets`; rows are ordered by ``order_cols`` within a
    key, and the bucket must be non-decreasing in that order.
    """
    if BUCKET not in df.columns:
        w = Window.partitionBy(*key_cols).orderBy(*order_cols)
        prev = {f"_prev{j}_{c}": F.lag(c, j).over(w) for j in range(1, k + 1) for c in value_cols}
        return df.withColumns(prev | {f"_has_prev{j}": F.row_number().over(w) > j for j in range(1, k + 1)})
    part = key_cols + [BUCKET]
    columns = list(dict.fromkeys([*order_cols, *value_cols]))
    # The last k rows of each bucket are all a later bucket can need: a few rows per bucket of the long keys.
    latest = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order_cols])
    tails = df.filter(F.col(BUCKET) > 0).select(*part, F.struct(*columns).alias("_row"), *[c for c in order_cols if c not in part])
    tails = tails.withColumn("_back", F.row_number().over(latest)).filter(F.col("_back") <= k)
    in_key = Window.partitionBy(*key_cols).orderBy(BUCKET, F.col("_back").desc())
    before = F.array_compact(F.array(*[F.lag("_row", j).over(in_key) for j in range(1, k + 1)]))
    first = F.row_number().over(Window.partitionBy(*part).orderBy(F.col("_back").desc()))
    carried = tails.withColumns({"_before": before, "_first": first}).filter("_first = 1").select(*part, F.explode("_before").alias("_row"))
    carried = carried.select(*part, *[F.col("_row")[c].alias(c) for c in columns if c not in part], F.lit(True).alias("_carried"))

    # They stand ahead of the bucket's own rows, so that one window finds all preceding rows.
    rows = df.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    w = Window.partitionBy(*part).orderBy(F.col("_carried").desc(), *order_cols)
    prev = {f"_has_prev{j}": F.row_number().over(w) > j for j in range(1, k + 1)}
    prev |= {f"_prev{j}_{c}": F.lag(c, j).over(w) for j in range(1, k + 1) for c in value_cols}
    return rows.withColumns(prev).filter(~F.col("_carried")).drop("_carried")


def forward_fill(
    df: DataFrame,
    key_cols: list[str],
    order_cols: list[str],
    value_col: str,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` at or before each row of the key.

    ``df`` comes from :func:`with_time_buckets`. This is an as-of lookup that stays parallel per key.
    """
    part = key_cols + [c for c in df.columns if c == BUCKET]
    w = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if BUCKET not in df.columns:
        return df.withColumn(out_col, F.last(value_col, ignorenulls=True).over(w))
    d = df.withColumn("_ff_in", F.last(value_col, ignorenulls=True).over(w))
    order_key = F.struct(*order_cols)
    # only keys that were cut have earlier buckets: one row for each of theirs, few enough to send to every task
    summary = df.filter(F.col(BUCKET) > 0).groupBy(*part).agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), order_key)).alias("_ff_last")
    )
    ws = Window.partitionBy(*key_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_ff_carry", F.last("_ff_last", ignorenulls=True).over(ws)).select(
        *part, "_ff_carry"
    )
    d = join_null_safe(d, F.broadcast(summary), part, "left")
    return d.withColumn(out_col, F.coalesce(F.col("_ff_in"), F.col("_ff_carry"))).drop("_ff_in", "_ff_carry")


def with_key_index(df: DataFrame, key_cols: list[str], order_cols: list[str], index_col: str = "_kidx", target_rows: int = 200_000) -> DataFrame:
    """Add ``index_col``: the 1-based position of each row within its key, in ``order_cols``.

    Rows are numbered per (key, time bucket) and shifted by the sizes of the key's earlier
    buckets, so a key with a large share of the rows is still numbered by many tasks.
    """
    bucketed = with_time_buckets(df, key_cols, order_cols[0], target_rows)
    if BUCKET not in bucketed.columns:
        return bucketed.withColumn(index_col, F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols)).cast("long"))
    sizes = bucketed.groupBy(*key_cols, BUCKET).agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*key_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*key_cols, BUCKET, F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_boff"))
    w = Window.partitionBy(*key_cols, BUCKET).orderBy(*order_cols)
    numbered = bucketed.withColumn("_brn", F.row_number().over(w))
    numbered = join_null_safe(numbered, sizes, key_cols + [BUCKET], "left")
    return numbered.withColumn(index_col, (F.col("_boff") + F.col("_brn")).cast("long")).drop("_brn", "_boff", BUCKET)


def with_global_index(df: DataFrame, order_cols: list[str], index_col: str = "_index") -> DataFrame:
    """Add ``index_col``: the 1-based position of each row in the total order ``order_cols``.

    The order must be total (unique). Rows are range-partitioned on the order, which splits
    repeated leading values across partitions; each partition is numbered locally and
    shifted by the sizes of the partitions before it. The numbered rows are written once
    to the shared folder so the offsets and the rows they apply to come from one run.
    """
    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .transform(stage)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: small and bounded by the partition count
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return out.withColumn(index_col, (F.col("_offset") + local + 1).cast("long")).drop("_pid", "_mid", "_offset")


def with_prefix_sum(df: DataFrame, index_col: str, value_col: str, out_col: str) -> DataFrame:
    """Running sum of ``value_col`` over a 1-based global index, computed without one big task.

    Sums are taken per block of consecutive indexes, the block totals are accumulated over
    the (small) block table, and each row adds its running sum inside its block.
    """
    block_rows = 1 << 20
    d = df.withColumn("_blk", F.floor((F.col(index_col) - 1) / block_rows))
    totals = d.groupBy("_blk").agg(F.sum(value_col).alias("_bs"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_blk", F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_boff"))
    inner = Window.partitionBy("_blk").orderBy(index_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.join(totals, "_blk").withColumn(out_col, F.col("_boff") + F.sum(value_col).over(inner))
    return d.drop("_blk", "_boff")


def ordered_struct(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])
