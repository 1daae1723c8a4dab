"""Exact risk decimals, undated log times, odd YAML keys, huge attempt numbers, folder tables as streams."""

import datetime as dt

from pyspark.sql import functions as F

from runwright.functions.yamlshred import shred_document
from runwright.operators.asof import next_match
from runwright.operators.audit import risk_score
from runwright.operators.remediate import attempt_number
from runwright.sources.ingest import import_service_logs
from runwright.sources.tables import SCHEMAS
from runwright.streaming.runs import read_event_stream


def test_risk_keeps_all_decimals(spark):
    df = spark.createDataFrame([(0.2500001,)], "c double")
    score = df.select(risk_score(F.col("c"), F.lit(0), F.lit(0), F.lit(0)).alias("s")).first().s
    assert f"{score:.8f}" == "0.29999996"


def test_time_without_date_is_null(spark):
    lines = [("f", 1, '{"event": "x", "timestamp": "12:30:15"}'), ("f", 2, '{"event": "x", "timestamp": "2026-03-01T12:30:15Z"}')]
    rows = import_service_logs(spark.createDataFrame(lines, "source_file string, line_no long, line string")).orderBy("line_no").collect()
    assert rows[0].ts is None and rows[1].ts == dt.datetime(2026, 3, 1, 12, 30, 15)


def test_overlong_number_as_job_key_is_no_failure():
    assert shred_document("jobs:\n  0x" + "f" * 5000 + ": {}\n")["syntax_ok"] is False


def test_attempt_number_beyond_int_is_null(spark):
    df = spark.createDataFrame([("Fix\n\nHealing attempt #99999999999",), ("Healing attempt #2",)], "m string")
    assert [r[0] for r in df.select(attempt_number(F.col("m"))).collect()] == [None, 2]


def test_next_match_equals_search_with_ties(spark):
    at = lambda h: dt.datetime(2026, 3, 1) + dt.timedelta(hours=h)
    left = [(1, at(h), h) for h in (0, 5, 5, 23, 30, 90)]
    right = [(1, at(h), n) for n, h in enumerate((5, 5, 24, 80))] + [(2, at(95), 9)]
    l = spark.createDataFrame(left, "k int, t timestamp, id int")
    r = spark.createDataFrame(right, "k int, u timestamp, run int")
    for strict in (True, False):
        got = sorted((x.id, x.match.run if x.match else None) for x in next_match(l, r, ["k"], "t", "u", ["run"], strict).collect())
        want = []
        for k, t, n in left:
            later = [(u, run) for j, u, run in right if j == k and (u > t or u == t and not strict)]
            want.append((n, min(later)[1] if later else None))
        assert got == sorted(want)


def test_stream_reads_table_stored_as_folder(spark, tmp_path):
    events = spark.createDataFrame([], SCHEMAS["run_events"])
    row = {f.name: None for f in SCHEMAS["run_events"].fields} | {"event_id": 7}
    events = events.union(spark.createDataFrame([tuple(row.values())], SCHEMAS["run_events"]))
    events.write.parquet(f"{tmp_path}/run_events.parquet")
    query = (read_event_stream(spark, str(tmp_path), "run_events.parquet").writeStream.format("memory").queryName("folder_table")
             .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("folder_table").select("event_id").collect()[0][0] == 7
