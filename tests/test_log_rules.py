"""Edge cases of the log readers and the parity comparison."""
from metricwatch.sources.csv_log import parse_log_lines


def test_empty_text_fields_stay_empty(spark):
    line = "2026-01-20T10:00:00+00:00,,web-7,1,2,3,0.1,5,6,normal,,low,v1"
    row = parse_log_lines(spark.createDataFrame([(1, line)], "line_no long, line string")).first()
    assert (row["request_id"], row["server_id"], row["anomaly_score"]) == ("", "web-7", None)
