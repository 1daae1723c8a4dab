"""Each job equals its reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from runwright.plans import agent, fleet, runs
from runwright.plans import agent_sql, fleet_sql, runs_sql
from tests.conftest import assert_same, data_dir, duck_rows, spark_rows

CASES = [
    (runs.latest_runs, runs_sql.LATEST_FIVE_RUNS_PER_REPO),
    (runs.route_run_outcomes, runs_sql.ROUTE_BY_CONCLUSION),
    (runs.run_metrics, runs_sql.DAILY_RUN_METRICS),
    (runs.time_to_green, runs_sql.FAILED_RUN_TO_NEXT_GREEN),
    (runs.circuit_breaker, runs_sql.FAILURE_STREAK_PAUSES),
    (runs.branch_health_timeline, runs_sql.GREEN_RED_INTERVALS),
    (runs.approx_failing_repos_daily, runs_sql.FAILING_REPOS_PER_DAY),
    (runs.match_commits_to_runs, runs_sql.COMMIT_TO_TRIGGERED_RUN),
    (runs.step_failure_trends, runs_sql.WEEKLY_STEP_FAILURES),
    (runs.scan_run_events, runs_sql.NORMALISED_RUN_EVENTS),
    (runs.enforce_contracts, runs_sql.RUN_EVENT_CONTRACT),
    (runs.apply_retention, runs_sql.LOGS_WITHIN_30_DAYS),
    (runs.ingest_repo_snapshot, runs_sql.CLEAN_FILE_SNAPSHOT),
    (runs.failed_steps, runs_sql.FAILED_STEP_MESSAGES),
    (runs.unexplained_failures, runs_sql.PLACEHOLDER_FAILURES),
    (runs.classify_failures, runs_sql.FAILURE_TYPES),
    (runs.infer_root_causes, runs_sql.FAILURE_ROOT_CAUSES),
    (runs.assess_healability, runs_sql.RUN_HEALABILITY),
    (runs.primary_failures, runs_sql.FIRST_FAILURE_PER_RUN),
    (runs.log_excerpts, runs_sql.JOB_LOG_EXCERPTS),
    (runs.select_strategies, runs_sql.HEALING_STRATEGY_PER_RUN),
    (runs.unmatched_failures, runs_sql.UNCOVERED_FAILURES),
    (runs.fleet_failure_triage, runs_sql.FAILURES_BY_TYPE_AND_STRATEGY),
    (runs.ingest_run_logs, runs_sql.JOB_LOG_LINES),
    (runs.workflow_contracts, runs_sql.WORKFLOW_RECORD_CONTRACT),
    (runs.workflow_files, runs_sql.WORKFLOW_DIRECTORY_FILES),
    (runs.approx_error_signatures, runs_sql.TOP_ERROR_SIGNATURES),
    (agent.flaky_failures, runs_sql.FLAKY_STEPS),
    (fleet.detect_tests, fleet_sql.TESTS_PRESENT),
    (fleet.detect_linter, fleet_sql.LINTER_CONFIGURED),
    (fleet.assign_templates, fleet_sql.TEMPLATE_ASSIGNMENT),
    (agent.register_branches, agent_sql.WORK_BRANCHES),
    (agent.upsert_files, agent_sql.SNAPSHOT_WITH_COMMITTED_WORKFLOWS),
    (fleet.repo_markers, fleet_sql.ROOT_MARKER_FLAGS),
    (fleet.detect_language, fleet_sql.PRIMARY_LANGUAGE),
    (fleet.detect_package_manager, fleet_sql.PACKAGE_MANAGER),
    (fleet.detect_dependency_file, fleet_sql.DEPENDENCY_FILE),
    (fleet.detect_build_tool, fleet_sql.BUILD_TOOL),
    (fleet.detect_python_version, fleet_sql.PYTHON_VERSION),
    (fleet.detect_test_framework, fleet_sql.TEST_FRAMEWORK),
    (fleet.lookup_file_content, fleet_sql.MANIFEST_LOOKUP),
    (fleet.check_size, fleet_sql.OVERSIZED_WORKFLOWS),
    (fleet.change_stats, fleet_sql.WORKFLOW_CHANGE_STATS),
    (fleet.find_forbidden_commands, fleet_sql.DENIED_COMMANDS),
    (fleet.find_forbidden_actions, fleet_sql.DENIED_ACTIONS),
    (fleet.find_dangerous_shell, fleet_sql.DANGEROUS_SHELL),
    (fleet.plan_matrix, fleet_sql.PLANNED_MATRIX),
    (agent.attempt_ledger, agent_sql.ATTEMPT_LEDGER),
    (agent.daily_fix_quota, agent_sql.DAILY_QUOTA),
    (agent.attempt_outcomes, agent_sql.ATTEMPT_NEXT_RUN),
    (agent.healing_effectiveness, agent_sql.FIX_EFFECTIVENESS),
    (agent.strategy_success_rates, agent_sql.PRIOR_FIX_SUCCESS),
    (agent.proposal_outcomes, agent_sql.PULL_REQUEST_FATE),
    (agent.patch_java_version, agent_sql.JAVA_PIN_PATCH),
    (agent.audit_trail, agent_sql.STAGE_HISTORY),
    (agent.request_funnel, agent_sql.LAST_STAGE_FUNNEL),
    (agent.stage_timings, agent_sql.STAGE_DURATIONS),
    (agent.model_usage, agent_sql.MODEL_CALLS),
    (agent.resolve_repos, agent_sql.RESOLVED_REQUESTS),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(spark_rows(job(spark, d)), duck_rows(d, sql), f"{job.__name__}@{folder}")
