"""Declared schemas for the CI tables and a reader that never infers.

Every table is read with an explicit schema so that a change in the export
format shows up as NULLs or a read error, not as a silently different type.
Parquet column pruning and predicate pushdown still apply: callers select
and filter after reading and Catalyst pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STEP = _schema(("number", I), ("name", S), ("conclusion", S), ("error_text", S))
JOB = _schema(("job_id", L), ("name", S), ("conclusion", S), ("steps", T.ArrayType(STEP, True)))

SCHEMAS: dict[str, T.StructType] = {
    "repos": _schema(("repo_id", L), ("owner", S), ("name", S), ("default_branch", S),
                     ("description", S), ("created_at", TS)),
    "pipelines": _schema(("pipeline_id", S), ("repo_spec", S), ("branch", S), ("mode", S),
                         ("trigger_type", S), ("no_pr", B), ("enable_monitoring", B),
                         ("no_heal", B), ("dry_run", B), ("started_at", TS)),
    "repo_files": _schema(("repo_id", L), ("ref", S), ("path", S), ("kind", S),
                          ("content", S), ("size_bytes", L)),
    "workflows": _schema(("workflow_id", L), ("repo_id", L), ("filename", S), ("path", S),
                         ("content", S), ("generator_model", S), ("confidence", D),
                         ("generated_at", TS)),
    "commits": _schema(("repo_id", L), ("commit_sha", S), ("pipeline_id", S), ("workflow_id", L),
                       ("branch_name", S), ("commit_message", S), ("pr_number", I),
                       ("pr_url", S), ("pr_status", S), ("committed_at", TS)),
    "run_events": _schema(("event_id", L), ("run_id", L), ("repo_id", L), ("workflow_id", L),
                          ("run_number", I), ("head_branch", S), ("head_sha", S), ("status", S),
                          ("conclusion", S), ("created_at", TS), ("updated_at", TS),
                          ("html_url", S)),
    "run_jobs": _schema(("run_id", L), ("fetched_at", TS), ("jobs", T.ArrayType(JOB, True))),
    "run_logs": _schema(("run_id", L), ("job_name", S), ("fetched_at", TS), ("log_text", S)),
    "agent_audit": _schema(("pipeline_id", S), ("seq", I), ("agent", S), ("action", S),
                           ("result", S), ("duration_seconds", D), ("recorded_at", TS)),
    "model_responses": _schema(("request_id", S), ("pipeline_id", S), ("purpose", S),
                               ("model", S), ("content", S), ("created_at", S), ("done", B),
                               ("total_duration", L), ("prompt_eval_count", L),
                               ("eval_count", L)),
    "service_log": _schema(("source_file", S), ("line_no", L), ("line", S)),
    "job_payloads": _schema(("payload_id", L), ("run_id", L), ("fetched_at", TS), ("payload", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one CI table from ``<tables_dir>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the CI tables of one folder: ``Tables(spark, d).run_events``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
