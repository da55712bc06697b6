"""Quality checks fire on dirty input; cleaning repairs it."""

from pyspark.sql import functions as F

from metricwatch.operators.cleaning import clean_readings
from metricwatch.operators.quality import quality_report
from metricwatch.plans.metrics import clean_metrics_strict
from metricwatch.schema import RAW_COLUMNS
from metricwatch.session import configure_session
from metricwatch.sources.reports import current_table

RAW = "line_id long, source_file string, timestamp string, server_id string, cpu_usage string, memory_usage string, request_count string, error_rate string, avg_latency_ms string, p95_latency_ms string, is_anomaly string"


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def _counts(report):
    return {(r["check"], r["column"]): (r["severity"], r["violations"]) for r in report.collect()}


def test_valid_row_passes(spark):
    df = _raw(spark, [(1, "f", "2026-01-01T00:00:00Z", "a", "50", "60", "120", "0.01", "200", "350", "0")])
    report = quality_report(df)
    assert all(r["valid"] for r in report.collect())
    assert all(v == 0 for _, v in _counts(report).values())


def test_range_and_latency_order_fail(spark):
    df = _raw(
        spark,
        [
            (1, "f", "2026-01-01T00:00:00Z", "a", "150", "60", "120", "0.01", "200", "350", "0"),
            (2, "f", "2026-01-01T00:05:00Z", "a", "50", "60", "120", "0.01", "500", "300", "0"),
        ],
    )
    counts = _counts(quality_report(df))
    assert counts[("above_max", "cpu_usage")] == ("error", 1)
    assert counts[("latency_order", "")] == ("error", 1)
    assert not quality_report(df).first()["valid"]


def test_dirty_cells(spark):
    # made-up dirty rows: bad time, missing id, text, infinity, a repeated row and a repeated key
    rows = [
        (1, "f", "not-a-time", "a", "50", "60", "120", "0.01", "200", "350", "0"),
        (2, "f", "2026-01-01 00:00:00", None, "NA", "60", "120", "0.01", "200", "350", "1"),
        (3, "f", "2026-01-01T00:00:00Z", "a", "1d", "60", "inf", "0.01", "200", "350", "0.0"),
        (4, "f", "2026-01-01T00:00:00Z", "a", "1d", "60", "inf", "0.01", "200", "350", "0.0"),
    ]
    counts = _counts(quality_report(_raw(spark, rows)))
    assert counts[("timestamps", "timestamp")][1] == 1
    assert counts[("server_id", "server_id")][1] == 1
    assert counts[("numeric", "cpu_usage")][1] == 2
    assert counts[("missing", "cpu_usage")][1] == 3
    assert counts[("finite", "request_count")][1] == 2
    assert counts[("duplicate_rows", "")] == ("warning", 1)
    assert counts[("duplicate_events", "")][1] == 1


def test_clean_repairs(spark):
    rows = [
        (1, "f", "2026-01-01T00:00:00Z", "a", "50", "60", "120", "0.01", "200", "350", "0"),
        (2, "f", "2026-01-01T00:05:00Z", "a", "NA", "160", "130", "0.03", "210", "360", "1.7"),
        (3, "f", "2026-01-01T00:10:00Z", "a", "70", "60", "-inf", "0.05", "220", "370", "x"),
        (4, "f", "2026-01-01T00:10:00Z", "a", "70", "60", "-inf", "0.05", "220", "370", "x"),
        (5, "f", "bad", "a", "70", "60", "1", "0.05", "220", "370", "0"),
    ]
    clean = {r["line_id"]: r for r in clean_readings(_raw(spark, rows)).collect()}
    assert sorted(clean) == [1, 2, 3]
    assert clean[2]["cpu_usage"] == 60.0  # median of 50 and 70
    assert clean[2]["memory_usage"] == 100.0  # clipped
    assert clean[3]["request_count"] == 125.0  # infinity -> null -> median of 120 and 130
    assert clean[2]["is_anomaly"] == 1 and clean[3]["is_anomaly"] == 0


def test_strict_cleaning_stops_on_errors_and_keeps_the_earlier_table(spark, tmp_path):
    def land(name, rows, columns=RAW_COLUMNS):
        texts = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
        texts.withColumn("line_id", F.monotonically_increasing_id()).write.parquet(f"{tmp_path}/{name}/metric_readings.parquet")
        return f"{tmp_path}/{name}"

    def value(column, second):
        return {"timestamp": f"2026-03-01 00:00:{second:02d}", "server_id": "s1", "is_anomaly": "0", "error_rate": "0.1"}.get(column, "20")

    good = [tuple(value(c, i) for c in RAW_COLUMNS) for i in range(3)]
    out = f"{tmp_path}/out"
    row = clean_metrics_strict(spark, land("good", good + good[:1]), out).first()
    assert (row["valid"], row["rows"], row["errors"], row["warnings"], row["cleaned_rows"]) == (True, 4, [], ["duplicate_events", "duplicate_rows"], 3)
    bad = [tuple("-5" if c == "cpu_usage" else v for c, v in zip(RAW_COLUMNS, good[0]))]
    row = clean_metrics_strict(spark, land("bad", bad), out).first()
    assert (row["valid"], row["errors"], row["cleaned_rows"]) == (False, ["below_min:cpu_usage"], 0)
    short = [c for c in RAW_COLUMNS if c != "memory_usage"]
    row = clean_metrics_strict(spark, land("short", [], short), out).first()
    assert (row["valid"], row["rows"], row["errors"]) == (False, 0, ["empty_table", "missing_column:memory_usage"])
    assert current_table(spark, out).count() == 3


def test_report_reads_the_table_once_for_both_kinds_of_repeats(spark):
    cells = ("50", "60", "120", "0.01", "200", "350", "0")
    # made-up rows: one event landed as two equal rows and one that differs, and an event of its own
    rows = [(1, "f", "t1", "a", *cells), (2, "f", "t1", "a", *cells), (3, "f", "t1", "a", "51", *cells[1:]), (4, "f", "t2", "a", *cells)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    df = _raw(spark, rows)
    report = quality_report(df.mapInPandas(counted, df.schema)).collect()
    counts = {(r["check"], r["column"]): (r["severity"], r["violations"]) for r in report}
    assert counts[("duplicate_rows", "")] == ("warning", 1) and counts[("duplicate_events", "")] == ("warning", 2)
    assert {r["rows"] for r in report} == {len(rows)}
    assert read.value <= 2 * len(rows)  # the checks of single cells with the number of rows, and the repeats


def test_plans_with_many_parsed_cells_stay_within_what_java_compiles(spark):
    configure_session(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
