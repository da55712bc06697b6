"""Feature drift over the last days, from counts that are kept for each day of the prediction log.

Drift compares how many values fall between the deciles of a model's training features. Such counts can be added up, so
each day's counts are stored once and any range of days is a sum. A run reads the log rows that are new since the last one,
and the rows of the days on which they fall: late rows change the rolling means of rows after them.

Layout below ``table_dir``; every run adds to each table:

* ``counts/run=<id>`` - by how much the run changed the count of each (date, cuts, bin). ``cuts`` names a feature's deciles;
* ``edges/run=<id>`` - the first two and last two log rows of each server on the days the run read: all that the rolling means
  of other days can need;
* ``commits`` - written last: the highest log id, the number of log rows, and from which run on the counts of each ``cuts`` hold.

Runs without a commit are ignored, and only one may be under way. New training features have cuts of their own, for which the log is read once in full.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricwatch.operators.drift import binned_by_cuts, psi_term, reference_bins, unpivot_features
from metricwatch.plans.drift import reference_rows
from metricwatch.plans.predictions import log_feature_frame, prediction_log
from metricwatch.schema import BASE_METRICS, DRIFT_THRESHOLD, ENTITY, FEATURES
from metricwatch.session import configure_session, job_dir, stage
from metricwatch.sources.reports import write_table
from metricwatch.sources.tables import read_written

ROWS = "rows"  # stands for the number of log rows where a name of cuts is expected
SLIM = ["log_id", "timestamp", ENTITY, *BASE_METRICS]
SLIM_SCHEMA = f"log_id long, timestamp timestamp, {ENTITY} string, " + ", ".join(f"{m} double" for m in BASE_METRICS)
COUNTS_SCHEMA = "date date, cuts string, bin int, change long, run string"
EDGES_SCHEMA = f"{SLIM_SCHEMA}, date date, run string"
COMMIT_SCHEMA = "number int, run string, last_log_id long, log_rows long, cuts string, since int"


def _commits(spark: SparkSession, table_dir: str) -> DataFrame:
    """A row for each run and name of cuts: a few hundred per run."""
    return read_written(spark, f"{table_dir}/commits", COMMIT_SCHEMA, "json")


def _valid_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """``cuts, run, number``: the runs whose changes make up the present counts."""
    commits = _commits(spark, table_dir)
    newest = commits.agg(F.max("number")).first()[0]
    present = commits.filter(F.col("number") == newest).select("cuts", "since")
    runs = commits.select("number", "run").distinct()
    return runs.join(F.broadcast(present), F.col("number") >= F.col("since")).select("cuts", "run", "number")


def stored_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``date, cuts, bin, count`` of the whole log after the last committed run."""
    changes = read_written(spark, f"{table_dir}/counts", COUNTS_SCHEMA)
    valid = changes.join(F.broadcast(_valid_runs(spark, table_dir)), ["cuts", "run"])
    return valid.groupBy("date", "cuts", "bin").agg(F.sum("change").alias("count")).filter("count != 0")


def _stored_edges(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each server and day the edge rows of the last run that read the day."""
    runs = _valid_runs(spark, table_dir).filter(F.col("cuts") == ROWS).select("run", "number")
    edges = read_written(spark, f"{table_dir}/edges", EDGES_SCHEMA).join(F.broadcast(runs), "run")
    newest = edges.groupBy("date").agg(F.max("number").alias("number"))  # one row per day
    return edges.join(F.broadcast(newest), ["date", "number"]).select(*SLIM, "date")


def _edge_rows(rows: DataFrame) -> DataFrame:
    """The first two and last two rows of each server and day. Ranks are cut off at two before rows are shuffled."""
    day = Window.partitionBy(ENTITY, "date")
    first = rows.withColumn("_rank", F.row_number().over(day.orderBy("timestamp", "log_id"))).filter("_rank <= 2")
    last = rows.withColumn("_rank", F.row_number().over(day.orderBy(F.desc("timestamp"), F.desc("log_id")))).filter("_rank <= 2")
    return first.unionByName(last).drop("_rank").dropDuplicates(["log_id"])


def _counts(line: DataFrame, bins: DataFrame, sign: int) -> DataFrame:
    """``date, cuts, bin, change`` of log rows, with a count of the rows themselves."""
    features = stage(log_feature_frame(line).withColumn("date", F.to_date("timestamp")))
    counted = binned_by_cuts(unpivot_features(features, FEATURES, ["date"]), bins, ["date"])
    rows = features.groupBy("date").agg(F.count(F.lit(1)).alias("count")).select("date", F.lit(ROWS).alias("cuts"), F.lit(0).alias("bin"), "count")
    return counted.unionByName(rows).withColumn("change", F.col("count") * sign).drop("count")


def update_counts(log: DataFrame, bins: DataFrame, table_dir: str, commit: bool = True) -> None:
    """Bring the stored counts up to date with ``log``, for the cuts of ``bins`` (from :func:`reference_bins`).

    Log ids rise with each insert. If the number of rows up to the last known id has changed all the same, everything is counted anew.
    ``commit=False`` stops before the commit, as a failure would.
    """
    spark, run = log.sparkSession, uuid.uuid4().hex
    log = log.select(*SLIM)
    wanted = {ROWS} | {r["cuts"] for r in bins.select("cuts").distinct().collect()}  # one per feature and model version
    commits = _commits(spark, table_dir)
    last = commits.orderBy(F.desc("number")).first()
    number, mark, known_rows = (last["number"], last["last_log_id"], last["log_rows"]) if last else (0, None, 0)
    since = {r["cuts"]: r["since"] for r in commits.filter(F.col("number") == number).collect()} if last else {}
    since = {c: s for c, s in since.items() if c in wanted}

    new = log.filter(F.col("log_id") > mark) if last else log
    added, top = new.agg(F.count(F.lit(1)), F.max("log_id")).first()
    if last and log.count() - added != known_rows:  # the count comes from the file footers
        since, known_rows = {}, 0
        added, top = log.agg(F.count(F.lit(1)), F.max("log_id")).first()
    missing = wanted - set(since)
    if not added and not missing:
        return

    changes, edges = [], None
    if missing:  # the stored counts don't know these cuts: all rows
        changes.append(_counts(log, bins.filter(F.col("cuts").isin(missing)), 1).filter(F.col("cuts").isin(missing)))
    if ROWS in missing:
        edges = _edge_rows(log.withColumn("date", F.to_date("timestamp")))
    elif added:
        known = bins.filter(F.col("cuts").isin(list(since)))
        days = stage(new.select(F.to_date("timestamp").alias("date")).distinct())
        first, end = days.agg(F.min("date"), F.date_add(F.max("date"), 1)).first()
        near = log.filter((F.col("timestamp") >= F.lit(first).cast("timestamp")) & (F.col("timestamp") < F.lit(end).cast("timestamp")))
        near = stage(near.withColumn("date", F.to_date("timestamp")).join(F.broadcast(days), "date", "left_semi"))
        others = stage(_stored_edges(spark, table_dir).join(F.broadcast(days), "date", "left_anti"))
        # The same rows with and without the new ones: whatever these don't touch cancels out.
        changes.append(_counts(near.unionByName(others), known, 1))
        changes.append(_counts(near.filter(F.col("log_id") <= mark).unionByName(others), known, -1))
        edges = _edge_rows(near)

    total = reduce(DataFrame.unionByName, changes).groupBy("date", "cuts", "bin").agg(F.sum("change").alias("change"))
    write_table(total.filter("change != 0").coalesce(1), f"{table_dir}/counts/run={run}")  # ten rows at most per day and name of cuts
    if edges is not None:
        write_table(edges.select(*SLIM, "date"), f"{table_dir}/edges/run={run}")
    if commit:
        number, mark = number + 1, top if added else mark
        rows = [(number, run, mark, known_rows + added, c, since.get(c, number)) for c in sorted(wanted)]
        spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{table_dir}/commits")


def trailing_drift(counts: DataFrame, bins: DataFrame, versions: DataFrame, spans: list[int], threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Drift of every feature over the last ``spans`` days, for each date from the first to the last in ``counts``.

    All tables are small: ``counts`` has about ten rows per day, feature and model version.
    """
    counts = counts.transform(stage)
    first, last = counts.filter(F.col("cuts") == ROWS).agg(F.min("date"), F.max("date")).first()
    dates = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    span = F.explode(F.array(*[F.lit(n) for n in spans]))

    # A day's counts belong to the windows that end on it or on one of the days after it.
    served = F.sequence("day", F.least(F.date_add("day", F.col("days") - 1), F.lit(last).cast("date")))
    summed = counts.withColumnRenamed("date", "day").withColumn("days", span).withColumn("date", F.explode(served))
    summed = summed.groupBy("date", "days", "cuts", "bin").agg(F.sum("count").alias("current")).transform(stage)
    totals = summed.groupBy("date", "days", "cuts").agg(F.sum("current").alias("current_total"))
    rows = totals.filter(F.col("cuts") == ROWS).select("date", "days", F.col("current_total").alias("rows"))

    window = ["date", "days"]
    grid = bins.drop("inner").withColumn("days", span).withColumn("date", dates)
    grid = grid.join(summed, [*window, "cuts", "bin"], "left").join(totals, [*window, "cuts"])
    term = psi_term(F.col("reference") / F.col("reference_total"), F.coalesce("current", F.lit(0)) / F.col("current_total"))
    psi = grid.groupBy(*window, "model_version", "feature").agg(F.round(F.sum(term), 6).alias("psi"))

    wanted = versions.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in FEATURES]))).withColumn("days", span).withColumn("date", dates)
    result = wanted.join(psi, [*window, "model_version", "feature"], "left").join(rows, window, "left").fillna(0, ["psi", "rows"])
    return result.select("date", "days", "model_version", "feature", "rows", "psi", (F.col("psi") > threshold).alias("drifted"))


def trailing_feature_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drift of the log's features over the last 7 and 28 days against each version's training features, for every date."""
    configure_session(spark)
    table_dir = out_dir or job_dir(spark, "trailing_feature_drift", data_dir)
    references = reference_rows(spark, data_dir).filter("model_version is not null")
    bins = reference_bins(unpivot_features(references, FEATURES, ["model_version"]), ["model_version"]).transform(stage)
    update_counts(prediction_log(spark, data_dir), bins, table_dir)
    return trailing_drift(stored_counts(spark, table_dir), bins, references.select("model_version").distinct(), [7, 28])
