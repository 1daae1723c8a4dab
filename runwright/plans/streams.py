"""Streaming jobs over run events, run to the end of the available input."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.session import checkpoint_root, prepare
from runwright.sources.tables import read_table
from runwright.streaming import runs as S


def _state_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder per job and input, so a rerun resumes from its checkpoint."""
    digest = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/{job}/{digest}"


def track_run_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream run events into a restart-safe current-state table and return that table."""
    prepare(spark)
    state = _state_dir(spark, "run_state", tables_dir)
    q = S.run_state_stream(S.read_event_stream(spark, tables_dir, "run_events.parquet"), state)
    q.awaitTermination()
    S.compact(spark, state, S.merge_states)
    return S.read_run_state(spark, state)


def track_run_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream run events and report each run once, completed within its deadline or timed out."""
    prepare(spark)
    state = _state_dir(spark, "run_completion", tables_dir)
    S.run_completion_stream(S.read_event_stream(spark, tables_dir, "run_events.parquet"), state).awaitTermination()
    S.compact(spark, state, S.merge_parts)
    return S.read_completions(spark, state)


def run_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run metrics over the streamed run-state table (equals the batch metrics)."""
    from runwright.operators.runs import run_metrics
    state = track_run_state_stream(spark, tables_dir)
    return run_metrics(state.withColumn("updated_at", F.coalesce("completed_at", "started_at")))


def match_commits_to_runs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits matched to the streamed run-state table; earliest run per commit.

    A run's start may only become known long after it, with its last event, so
    the match is made over the table rather than within a bounded join window.
    """
    from runwright.operators.runs import match_commits_to_runs
    return match_commits_to_runs(read_table(spark, tables_dir, "commits"), track_run_state_stream(spark, tables_dir))


def attempt_ledger_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream agent commits into the healing-attempt ledger with keyed state."""
    from runwright.operators.remediate import attempt_number
    prepare(spark)
    state = _state_dir(spark, "attempt_ledger", tables_dir)
    commits = S.read_table_stream(spark, tables_dir, "commits", "commits.parquet")
    attempts = (commits.where(F.col("pipeline_id").isNotNull())
                .withColumn("attempt_number", attempt_number(F.col("commit_message")))
                .where(F.col("attempt_number").isNotNull())
                .select("pipeline_id", "attempt_number", "commit_sha", "repo_id", "branch_name",
                        "committed_at"))
    S.attempt_ledger_stream(attempts, f"{state}/changes", f"{state}/checkpoint").awaitTermination()
    return S.read_attempt_ledger(spark, f"{state}/changes").select(
        "pipeline_id", "attempt_number", "commit_sha", "repo_id", "branch_name", "committed_at",
        "attempts", "is_latest", "budget_spent")


def daily_fix_usage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream agent commits into daily counts of automatic fixes per repository."""
    from runwright.operators.remediate import attempt_number
    prepare(spark)
    state = _state_dir(spark, "daily_fix_usage", tables_dir)
    commits = S.read_table_stream(spark, tables_dir, "commits", "commits.parquet")
    attempts = (commits.where(F.col("pipeline_id").isNotNull()
                              & attempt_number(F.col("commit_message")).isNotNull())
                .select("repo_id", "commit_sha", "committed_at"))
    S.daily_fix_usage_stream(attempts, state).awaitTermination()
    S.compact(spark, state, S.merge_fixes)
    return S.read_daily_fix_usage(spark, state)


def circuit_breaker_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository pauses computed over the streamed, restart-safe run-state table.

    The stream keeps current run state per run; the pause rule then runs over
    that table with the skew-safe batch operator, so it equals the batch job.
    """
    from runwright.operators.runs import circuit_breaker
    state = track_run_state_stream(spark, tables_dir)
    return circuit_breaker(state.withColumn("updated_at", F.coalesce("completed_at", "started_at")))
