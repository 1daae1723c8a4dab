"""Jobs over CI run events: run state, monitoring, metrics and failure triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.operators import runs as R
from runwright.operators import triage as TR
from runwright.session import prepare, shared
from runwright.sources import ingest as ING
from runwright.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def current_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every run, from its latest event (batch form of the state stream)."""
    return R.run_state(_t(spark, tables_dir).run_events)


def latest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest five runs per repository."""
    return R.latest_runs(current_runs(spark, tables_dir), 5)


def match_commits_to_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run each agent commit triggered on its branch within 300 seconds."""
    t = _t(spark, tables_dir)
    return R.match_commits_to_runs(t.commits, R.run_state(t.run_events))


def route_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each run to complete, diagnose or fail."""
    return R.route_run_outcomes(current_runs(spark, tables_dir))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failure rate and mean duration per repository and UTC day."""
    return R.run_metrics(current_runs(spark, tables_dir))


def time_to_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each failed run to the next success on its branch."""
    return R.time_to_green(shared(current_runs(spark, tables_dir)))


def circuit_breaker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repository pauses after five consecutive failed runs."""
    return R.circuit_breaker(current_runs(spark, tables_dir))


def branch_health_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternating green and red intervals per repository and branch."""
    return R.branch_health_timeline(current_runs(spark, tables_dir))


def approx_failing_repos_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-estimated distinct failing repositories per UTC day."""
    return R.approx_failing_repos_daily(current_runs(spark, tables_dir))


def step_failure_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly failure counts and rates per job and step name."""
    t = _t(spark, tables_dir)
    return R.step_failure_trends(R.run_state(t.run_events), ING.ingest_run_jobs(t.run_jobs))


def scan_run_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised run records, one per distinct event."""
    return ING.scan_run_events(_t(spark, tables_dir).run_events)


def enforce_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run events checked against the record contract."""
    return ING.enforce_contracts(_t(spark, tables_dir).run_events).select(
        "event_id", "run_id", "accepted", "reasons")


def ingest_run_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest job results per run, one row per step."""
    return ING.ingest_run_jobs(_t(spark, tables_dir).run_jobs)


def ingest_run_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered lines of each job's latest log."""
    return ING.ingest_run_logs(_t(spark, tables_dir).run_logs)


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run logs fetched within 30 days before the newest fetch."""
    return ING.apply_retention(_t(spark, tables_dir).run_logs)


def ingest_repo_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean file table without directories or repeated rows."""
    return ING.ingest_repo_snapshot(_t(spark, tables_dir).repo_files)


def import_service_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events parsed from the agent's JSON log lines."""
    return ING.import_service_logs(_t(spark, tables_dir).service_log)


# Failure triage ------------------------------------------------------------

def _failures(t: Tables) -> tuple[DataFrame, DataFrame]:
    runs = R.run_state(t.run_events)
    return runs, TR.all_failures(runs, t.run_jobs)


def failed_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed steps of failed jobs of failed runs, with messages."""
    t = _t(spark, tables_dir)
    return TR.failed_steps(R.run_state(t.run_events), t.run_jobs).drop("error_text")


def unexplained_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder failures for failed runs without a failed step."""
    t = _t(spark, tables_dir)
    return TR.unexplained_failures(R.run_state(t.run_events), t.run_jobs)


def classify_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failure with its type and confidence."""
    _runs, f = _failures(_t(spark, tables_dir))
    return f.select("run_id", "job_no", "step_no", "step_name", "failure_type", "confidence")


def infer_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root cause text per classified failure."""
    _runs, f = _failures(_t(spark, tables_dir))
    return TR.infer_root_causes(f)


def assess_healability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per failed run: failure count and healability flags."""
    _runs, f = _failures(_t(spark, tables_dir))
    return TR.assess_healability(f)


def primary_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first failure of each failed run."""
    t = _t(spark, tables_dir)
    return TR.primary_of_runs(R.run_state(t.run_events), t.run_jobs).select(
        "run_id", "job_no", "step_no", "job_name", "step_name", "error_message",
        "failure_type", "confidence")


def log_excerpts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last 100 lines, first 2000 characters, of each job's latest log."""
    return TR.log_excerpts(_t(spark, tables_dir).run_logs)


def primary_with_excerpts(t: Tables) -> tuple[DataFrame, DataFrame]:
    runs = R.run_state(t.run_events)
    return runs, TR.with_excerpts(TR.primary_of_runs(runs, t.run_jobs), TR.log_excerpts(t.run_logs))


def select_strategies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The healing strategy for each failed run's primary failure."""
    _runs, p = primary_with_excerpts(_t(spark, tables_dir))
    return TR.select_strategies(p).select(
        "run_id", "priority", "strategy", "fix_type", "strategy_confidence")


def unmatched_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary failures no substring rule covers, with reasons."""
    _runs, p = primary_with_excerpts(_t(spark, tables_dir))
    return TR.unmatched_failures(p)


def fleet_failure_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why CI fails across the fleet: failed runs and repositories by type and strategy.

    The primary failure's strategy here ignores logs (empty excerpt), so the
    answer depends only on run events and job results.
    """
    t = _t(spark, tables_dir)
    primary = TR.primary_of_runs(R.run_state(t.run_events), t.run_jobs)
    return TR.fleet_failure_triage(TR.select_strategies(primary.withColumn("excerpt", F.lit(""))))


def approx_error_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 failure signatures with their counts."""
    t = _t(spark, tables_dir)
    return TR.approx_error_signatures(TR.failed_steps(R.run_state(t.run_events), t.run_jobs))


def workflow_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflow records checked against their contract, with machine-readable reasons."""
    return ING.enforce_workflow_contracts(_t(spark, tables_dir).workflows)


def workflow_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file under .github/workflows on every ref of the snapshot."""
    return ING.list_files(_t(spark, tables_dir).repo_files, prefix=".github/workflows")
