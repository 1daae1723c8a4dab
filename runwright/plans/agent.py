"""Jobs over the agent's own records: requests, patches, healing attempts,
pull requests, stage audit, model answers and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.functions.yamlshred import spread
from runwright.operators import audit as A
from runwright.operators import profile as P
from runwright.operators import remediate as H
from runwright.operators import report as T
from runwright.operators import runs as R
from runwright.operators import triage as TR
from runwright.plans.runs import _t
from runwright.sources import ingest as ING
from runwright.sources import requests as Q


def resolve_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests resolved to repositories and branches, or rejected with a reason."""
    t = _t(spark, tables_dir)
    return Q.resolve_repos(t.pipelines, t.repos).select("pipeline_id", "repo_id", "branch", "status")


def register_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work branches created by generating requests."""
    t = _t(spark, tables_dir)
    return Q.register_branches(Q.resolve_repos(t.pipelines, t.repos), t.repo_files)


def profile_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of every resolved request's repository at the requested branch."""
    t = _t(spark, tables_dir)
    resolved = Q.resolve_repos(t.pipelines, t.repos).where(F.col("status") == "resolved")
    wanted = (resolved.select("repo_id", F.col("branch").alias("ref")).distinct()
              .join(t.repos.select("repo_id", "owner", "name"), "repo_id"))
    prof = P.detect(P.markers_at(wanted, t.repo_files))
    return prof.select(
        "repo_id", F.col("ref").alias("branch"),
        F.concat_ws("/", "owner", "name").alias("full_name"),
        "language", "language_version", "package_manager", "dependencies_file", "build_tool",
        "test_framework", "has_tests", "has_linter", "custom_commands")


def upsert_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot with committed workflow files applied."""
    t = _t(spark, tables_dir)
    return ING.upsert_files(t.repo_files, t.commits, t.workflows)


def _patched(spark: SparkSession, tables_dir: str, patch) -> DataFrame:
    return H.apply_patch(_t(spark, tables_dir).workflows, patch)


def patch_gradle_permission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflows with a step making the Gradle wrapper executable."""
    return _patched(spark, tables_dir, H.patch_gradle_permission)


def patch_test_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflows whose Gradle test commands continue after failures."""
    return _patched(spark, tables_dir, H.patch_test_flags)


def patch_remove_build_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflows without 'Build package' steps."""
    return _patched(spark, tables_dir, H.patch_remove_build_step)


def patch_java_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflows with Java 11 and 21 pins rewritten to 17."""
    return _patched(spark, tables_dir, H.patch_java_version)


def patch_and_revalidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patch every workflow until stable and audit it before and after."""
    t = _t(spark, tables_dir)
    p = H.patch_until_stable(spread(t.workflows.select("workflow_id", "content")))
    before = A.audit_workflows(A.parse_workflows(p, keep=["rounds", "patched"])).select(
        "workflow_id", "rounds", F.col("patched").alias("content"),
        F.col("is_valid").alias("valid_before"), F.col("warnings").alias("warnings_before"))
    after = A.audit_workflows(A.parse_workflows(
        before, keep=["rounds", "valid_before", "warnings_before"]))
    return after.select("workflow_id", "rounds", "valid_before",
                        F.col("is_valid").alias("valid_after"), "warnings_before",
                        F.col("warnings").alias("warnings_after"))


def attempt_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Healing attempts per request with budget state."""
    return H.attempt_ledger(_t(spark, tables_dir).commits)


def _outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return H.attempt_outcomes(t.commits, R.run_state(t.run_events))


def attempt_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each healing attempt labelled by the next run on its branch."""
    return _outcomes(spark, tables_dir).select(
        "repo_id", "commit_sha", "pipeline_id", F.col("attempt_number").cast("int"), "run_id",
        "resulted_in_success")


def daily_fix_quota(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most two automatic fixes per repository per UTC day."""
    return H.daily_fix_quota(_t(spark, tables_dir).commits)


def healing_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success of each kind of fix."""
    return H.healing_effectiveness(_outcomes(spark, tables_dir))


def strategy_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical success rate of each kind of fix before each attempt."""
    return H.strategy_success_rates(_outcomes(spark, tables_dir))


def proposal_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fate of each pull request the agent opened."""
    t = _t(spark, tables_dir)
    return H.proposal_outcomes(t.commits, R.run_state(t.run_events))


def flaky_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step failures a later run of the same commit passed."""
    t = _t(spark, tables_dir)
    return H.flaky_failures(R.run_state(t.run_events), ING.ingest_run_jobs(t.run_jobs),
                            TR.with_classification)


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered stage history per request."""
    return T.audit_trail(_t(spark, tables_dir).agent_audit)


def request_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per last stage and outcome."""
    t = _t(spark, tables_dir)
    return T.request_funnel(t.pipelines, t.agent_audit)


def stage_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage duration statistics per agent."""
    return T.stage_timings(_t(spark, tables_dir).agent_audit)


def model_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, tokens and latency per model."""
    return T.model_usage(_t(spark, tables_dir).model_responses)


def merge_model_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable text of each model answer."""
    return T.merge_model_responses(_t(spark, tables_dir).model_responses)
