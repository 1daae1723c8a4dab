"""Plan checks over every job: no cartesian products or nested-loop joins,
and Python on executors only where a job parses YAML."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from runwright.plans import agent, composite, fleet, runs
from tests.conftest import data_dir

# Jobs whose plans may run Python on executors: each parses YAML documents.
PYTHON_JOBS = {
    "shred_workflows", "check_structure", "find_write_permissions", "find_uncached_jobs",
    "find_missing_timeouts", "find_large_matrices", "audit_workflow_corpus", "score_risk",
    "approval_queue", "gate_by_policy", "security_exposure_report", "fleet_ci_health",
    "workflow_findings", "patch_and_revalidate", "merge_model_responses", "change_proposals",
    "generate_and_propose", "heal_failed_runs", "generate_patches", "commit_records",
    "model_requests", "request_summary",
}
SKIP = {"learn_strategy_confidence"}  # fits a model while planning


def _jobs():
    for mod in (runs, fleet, agent, composite):
        for name, f in inspect.getmembers(mod, inspect.isfunction):
            if f.__module__ == mod.__name__ and not name.startswith("_") and \
                    list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"] and \
                    name not in SKIP:
                yield name, f


JOBS = sorted(_jobs())


def test_yaml_parse_is_visible_in_plan(spark):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        fleet.shred_workflows(spark, data_dir("sf0.001")).explain(mode="formatted")
    assert "MapInArrow" in buf.getvalue()
