"""Properties of the open-output jobs: proposals, commits, patches, healing,
escalations, model work and request summaries."""

from __future__ import annotations

import json

import pytest
import yaml

from runwright.plans import agent, composite
from tests.conftest import data_dir
from tests.test_audit_rules import expected

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_generate_and_propose(spark, folder):
    rows = composite.generate_and_propose(spark, data_dir(folder)).collect()
    assert rows
    for r in rows:
        e = expected(r.content)
        assert r.is_valid == (e["errors"] == 0 and e["security"] == 0)
        assert r.branch_name.startswith("agent/ci-") and r.requires_approval
        assert (r.commit_message is not None) == r.is_valid
        assert (r.pr_title is not None) == (r.pr_status == "open") == (r.pr_body is not None)
        if r.pr_body:
            assert r.risk_category.upper() in r.pr_body
        if not r.is_valid:
            assert r.not_proposed_reason == "invalid_workflow"


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_proposals_and_commit_records(spark, folder):
    d = data_dir(folder)
    for r in composite.change_proposals(spark, d).collect():
        assert r.status == "open" and r.head.startswith("agent/ci-") and r.title.startswith("ci: ")
    for r in composite.commit_records(spark, d).collect():
        if r.kind == "workflow":
            assert r.message.startswith("feat: Add CI workflow for ")
        else:
            assert r.kind == "patch" and "\n\nHealing attempt #" in r.message
            assert r.branch_name.startswith("agent/ci-")


@pytest.mark.parametrize("folder", FOLDERS)
def test_patches_and_healing(spark, folder):
    d = data_dir(folder)
    patches = composite.generate_patches(spark, d).collect()
    originals = {r.workflow_id: r.content for r in
                 spark.read.parquet(d + "/workflows.parquet").select("workflow_id", "content").collect()}

    def parses(text):
        try:
            yaml.safe_load(text)
            return True
        except yaml.YAMLError:
            return False

    for p in patches:
        assert p.patch_source in ("rule", "model", "none")
        assert (p.content is None) == (p.patch_source == "none")
        if p.patch_source == "rule" and parses(originals[p.workflow_id]):
            assert parses(p.content), p.run_id
    for h in composite.heal_failed_runs(spark, d).collect():
        assert h.head_branch.startswith("agent/ci-")
        assert (h.attempt_number is None) == (h.commit_message is None)
        if h.commit_message is not None:
            assert 1 <= h.attempt_number <= 3
            assert h.commit_message.endswith(f"Healing attempt #{h.attempt_number}")
        if h.commit_message is None or h.attempt_number == 3 and h.next_conclusion != "success":
            assert h.escalated


def test_only_changed_patches_within_the_budget_are_attempts(spark):
    rows = [(n, 1, "agent/ci-x", n, n != 2) for n in range(1, 7)] + [(9, 1, "main", 9, True)]
    patches = spark.createDataFrame(rows, "run_id long, repo_id long, head_branch string, started_at long, changed boolean")
    found = {r.run_id: r.attempt_number for r in composite._numbered(patches).collect()}
    assert found == {1: 1, 2: None, 3: 2, 4: 3, 5: None, 6: None}


def test_model_answers_replace_workflow_and_description(spark):
    d = data_dir("sf0.01")
    answers = {r.pipeline_id: r for r in composite._request_answers(composite._t(spark, d)).collect()}
    used = 0
    for r in composite.generate_and_propose(spark, d).collect():
        a = answers.get(r.pipeline_id)
        if a and a.model_workflow:
            assert r.content == a.model_workflow
            used += 1
        else:
            assert r.confidence in (0.85, 0.95) and r.path == ".github/workflows/ci.yml"
        if r.pr_body and a and a.model_body:
            assert r.pr_body.startswith(a.model_body + "\n")
        elif r.pr_body:
            assert ("Matrix builds" in r.pr_body) == ("matrix:" in r.content)
    assert used


@pytest.mark.parametrize("folder", FOLDERS)
def test_escalations_and_model_work(spark, folder):
    d = data_dir(folder)
    spent = {r.pipeline_id for r in agent.attempt_ledger(spark, d).collect() if r.budget_spent}
    for r in composite.escalations(spark, d).collect():
        assert r.pipeline_id in spent and r.attempts >= 1
        assert r.first_failures is None or len(r.first_failures) <= 3
        assert r.advice
    reqs = composite.model_requests(spark, d).collect()
    assert len({r.request_key for r in reqs}) == len(reqs)
    for r in reqs:
        assert r.purpose in ("workflow", "pr_description", "patch")
        ctx = json.loads(r.context)
        if r.purpose == "patch":
            assert len(ctx.get("log", "")) <= 1500 and r.run_id is not None


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_summary(spark, folder):
    d = data_dir(folder)
    rows = composite.request_summary(spark, d).collect()
    pipelines = spark.read.parquet(d + "/pipelines.parquet").select("pipeline_id").distinct().count()
    assert len(rows) == pipelines
    for r in rows:
        assert r.outcome in ("rejected", "escalated", "error", "success", "incomplete")
        assert r.success == (r.outcome == "success")
        if r.status != "resolved":
            assert r.outcome == "rejected" and r.repo_id is None
