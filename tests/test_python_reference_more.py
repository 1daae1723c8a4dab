"""More jobs checked against direct Python evaluations of their rules."""

from __future__ import annotations

import pandas as pd
import pytest
import yaml

from runwright.plans import agent, fleet
from runwright.plans import streams
from tests.conftest import data_dir
from tests.test_audit_rules import expected as audit_expected
from tests.test_patches import flags_added, gradle_permission, java_version, remove_build_step
from tests.test_python_reference import FOLDERS, _strict_object, table


def _jobs(text):
    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("jobs"), dict):
        return None
    return doc["jobs"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_job_table_and_job_findings(spark, folder):
    d = data_dir(folder)
    wf = table(folder, "workflows")
    want_jobs, timeouts, uncached, large, writes = set(), set(), set(), set(), set()
    for r in wf.itertuples():
        jobs = _jobs(r.content)
        if jobs is None:
            continue
        for i, (name, job) in enumerate(jobs.items(), start=1):
            name = str(name)
            if not isinstance(job, dict):
                want_jobs.add((r.workflow_id, i, name, False))
                continue
            want_jobs.add((r.workflow_id, i, name, True))
            if "timeout-minutes" not in job:
                timeouts.add((r.workflow_id, name))
            steps = job.get("steps") if isinstance(job.get("steps"), list) else []
            if not any(isinstance(s, dict) and isinstance(s.get("uses"), str)
                       and s["uses"].startswith("actions/cache") for s in steps):
                uncached.add((r.workflow_id, name))
            strategy = job.get("strategy")
            matrix = strategy.get("matrix") if isinstance(strategy, dict) else None
            if isinstance(matrix, dict):
                n = 1
                for v in matrix.values():
                    if isinstance(v, list):
                        n *= len(v)
                if n > 10:
                    large.add((r.workflow_id, name, n))
            perms = job.get("permissions")
            if isinstance(perms, dict):
                scopes = tuple(sorted(k for k in ("contents", "packages") if perms.get(k) == "write"))
                if scopes:
                    writes.add((r.workflow_id, name, scopes))
    got_jobs = {(r.workflow_id, r.job_no, r.job_name, r.is_mapping)
                for r in fleet.shred_workflows(spark, d).collect()}
    assert got_jobs == want_jobs
    assert {(r.workflow_id, r.job_name) for r in fleet.find_missing_timeouts(spark, d).collect()} == timeouts
    assert {(r.workflow_id, r.job_name) for r in fleet.find_uncached_jobs(spark, d).collect()} == uncached
    assert {(r.workflow_id, r.job_name, r.combinations)
            for r in fleet.find_large_matrices(spark, d).collect()} == large
    assert {(r.workflow_id, r.job_name, tuple(r.scopes))
            for r in fleet.find_write_permissions(spark, d).collect()} == writes


def _round(text):
    for f in (gradle_permission, flags_added, remove_build_step, java_version):
        text = f(text)
    return text


@pytest.mark.parametrize("folder", FOLDERS)
def test_patch_and_revalidate(spark, folder):
    wf = table(folder, "workflows")
    want = {}
    for r in wf.itertuples():
        text, rounds = r.content, 0
        while rounds < 3:
            nxt = _round(text)
            if nxt == text:
                break
            text, rounds = nxt, rounds + 1
        b, a = audit_expected(r.content), audit_expected(text)
        want[r.workflow_id] = (rounds, b["errors"] == 0 and b["security"] == 0,
                               a["errors"] == 0 and a["security"] == 0, b["warnings"], a["warnings"])
    got = {r.workflow_id: (r.rounds, r.valid_before, r.valid_after, r.warnings_before, r.warnings_after)
           for r in agent.patch_and_revalidate(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_completion_rule(spark, folder):
    ev = table(folder, "run_events").drop_duplicates("event_id")
    want = {}
    for run_id, g in ev.groupby("run_id"):
        start = g.created_at.min()
        deadline = start + pd.Timedelta(seconds=600)
        done = g[(g.status == "completed") & (g.updated_at <= deadline)]
        if len(done):
            first = done.sort_values(["updated_at", "event_id"], ascending=[True, False]).iloc[0]
            want[run_id] = ("completed", first.updated_at.tz_convert(None).to_pydatetime(), first.conclusion)
        else:
            want[run_id] = ("timed_out", None, None)
    got = {r.run_id: (r.outcome, r.completed_at, r.conclusion)
           for r in streams.track_run_completion(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_fleet_scripts_and_branches(spark, folder):
    d = data_dir(folder)
    resolved = {(r.repo_id, r.branch) for r in agent.resolve_repos(spark, d).collect()
                if r.status == "resolved"}
    files = table(folder, "repo_files")
    files = files[(files.kind == "file") & (files.path == "package.json")]
    got = {(r.repo_id, r.branch): r for r in agent.profile_fleet(spark, d).collect()}
    assert set(got) == resolved
    for (repo_id, branch), r in got.items():
        if r.language != "node":
            assert r.custom_commands is None
            continue
        contents = files[(files.repo_id == repo_id) & (files.ref == branch)].content.unique()
        obj = _strict_object(contents[0]) if len(contents) and contents[0] is not None else None
        scripts = obj.get("scripts") if obj else None
        want = {k: v for k, v in scripts.items() if isinstance(v, str)} if isinstance(scripts, dict) else {}
        assert dict(r.custom_commands) == want
        assert r.has_tests == (isinstance(scripts, dict) and "test" in scripts)
