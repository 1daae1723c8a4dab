"""Publishing jobs: versions never overwrite, appends are idempotent, splits are exact."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from runwright.plans import publish
from runwright.sources.sinks import append_new, read_current, split_by, write_version
from tests.conftest import data_dir


def test_versions_never_overwrite(spark, tmp_path):
    d = data_dir("odd")
    first = publish.publish_snapshot(spark, d, str(tmp_path))["repo_files"]
    second = publish.publish_snapshot(spark, d, str(tmp_path))["repo_files"]
    assert first != second and os.path.isdir(first) and os.path.isdir(second)
    a = spark.read.parquet(first).exceptAll(spark.read.parquet(second)).count()
    assert a == 0


def test_readers_find_the_newest_version(spark, tmp_path):
    out = str(tmp_path)
    for n in (5, 3):
        write_version(spark, out, {"few": spark.range(n), "many": spark.range(10 * n)})
        assert [df.count() for df in read_current(spark, out, "many", "few")] == [10 * n, n]
    write_version(spark, out, {"few": spark.range(0)})
    assert [df.count() for df in read_current(spark, out, "few", "many")] == [0, 30]


def test_tables_written_together_become_current_together(spark, tmp_path):
    out = str(tmp_path)
    write_version(spark, out, {"kept": spark.range(4), "dropped": spark.range(6)})
    failing = spark.range(1).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_version(spark, out, {"kept": spark.range(9), "dropped": failing})
    assert [df.count() for df in read_current(spark, out, "kept", "dropped")] == [4, 6]


def test_split_keeps_rows_without_a_verdict(spark):
    rows = spark.createDataFrame([(1, True), (2, False), (3, None)], "id long, ok boolean")
    parts = split_by(rows, "ok", "good", "bad")
    assert {name: sorted(r.id for r in df.collect()) for name, df in parts.items()} == {"good": [1], "bad": [2, 3]}


def test_append_reports_a_table_with_other_columns(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    with pytest.raises(AnalysisException):
        append_new(spark, spark.range(3).selectExpr("id AS other"), str(tmp_path / "t"), ["other"])


def test_appends_are_idempotent(spark, tmp_path):
    d = data_dir("odd")
    n1 = publish.append_audit_trail(spark, d, str(tmp_path))["audit_trail"]
    n2 = publish.append_audit_trail(spark, d, str(tmp_path))["audit_trail"]
    assert n1 > 0 and n2 == 0
    b1 = publish.append_branches(spark, d, str(tmp_path))["branches"]
    b2 = publish.append_branches(spark, d, str(tmp_path))["branches"]
    assert b2 == 0
    assert spark.read.parquet(str(tmp_path / "branches")).count() == b1


def test_contract_split_is_exact(spark, tmp_path):
    d = data_dir("odd")
    out = publish.publish_event_contract(spark, d, str(tmp_path))
    a = spark.read.parquet(out["events_accepted"])
    r = spark.read.parquet(out["events_rejected"])
    events = spark.read.parquet(d + "/run_events.parquet").select("event_id").distinct()
    assert a.count() + r.count() == events.count()
    assert a.join(r, "event_id").count() == 0


def test_quarantine_and_events_cover_every_line(spark, tmp_path):
    d = data_dir("odd")
    out = publish.publish_service_logs(spark, d, str(tmp_path))
    e = spark.read.parquet(out["service_events"]).count()
    q = spark.read.parquet(out["service_quarantine"]).count()
    lines = spark.read.parquet(d + "/service_log.parquet").dropDuplicates(["source_file", "line_no"])
    assert e + q == lines.count()


def test_audit_findings_and_profiles(spark, tmp_path):
    d = data_dir("odd")
    out = publish.publish_audit(spark, d, str(tmp_path))
    v = spark.read.parquet(out["validations"])
    assert v.count() == spark.read.parquet(d + "/workflows.parquet").count()
    assert spark.read.parquet(out["findings"]).where("rule_id like 'secret%' and detail like '%ghp_%'").count() == 0
    prof = publish.publish_profiles(spark, d, str(tmp_path))
    assert spark.read.parquet(prof["profiles"]).count() > 0


def test_shredded_tables(spark, tmp_path):
    d = data_dir("odd")
    out = publish.publish_shredded_workflows(spark, d, str(tmp_path))
    docs = spark.read.parquet(out["workflow_documents"])
    assert docs.count() == spark.read.parquet(d + "/workflows.parquet").count()
    assert docs.where("NOT syntax_ok AND error IS NULL").count() == 0
    steps = spark.read.parquet(out["workflow_steps"])
    assert steps.groupBy("workflow_id", "job_no", "step_no").count().where("count > 1").count() == 0
    axes = spark.read.parquet(out["workflow_matrix_axes"])
    assert axes.where("axis_no < 1").count() == 0


def test_other_tables_publish(spark, tmp_path):
    d = data_dir("odd")
    for job in (publish.publish_upserted_snapshot, publish.publish_run_steps,
                publish.publish_log_lines, publish.publish_retained_logs):
        for path in job(spark, d, str(tmp_path)).values():
            assert os.path.isdir(path)
