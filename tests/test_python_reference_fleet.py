"""Fleet reports and planned steps checked against direct Python evaluations."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from runwright.plans import fleet, runs, streams
from tests.conftest import data_dir, spark_rows
from tests.test_audit_rules import ACTIONS, COMMANDS, SECRETS, SHELL, _jobs_write, expected
from tests.test_python_reference import FOLDERS, table


def current_runs(folder: str) -> pd.DataFrame:
    ev = table(folder, "run_events").drop_duplicates("event_id")
    ev = ev.sort_values(["run_id", "updated_at", "event_id"])
    return ev.groupby("run_id").tail(1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_scan_secrets(spark, folder):
    wf = table(folder, "workflows")
    want = {(r.workflow_id, i) for r in wf.itertuples()
            for i, p in enumerate(SECRETS, start=1) if re.search(p, r.content)}
    got = {(r.workflow_id, r.pattern_no) for r in fleet.scan_secrets(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_security_exposure_report(spark, folder):
    wf = table(folder, "workflows")
    ev = table(folder, "run_events")
    per_repo = {}
    for r in wf.itertuples():
        kinds = [any(re.search(p, r.content) for p in SECRETS),
                 any(re.search(p, r.content) for p in ACTIONS),
                 any(c in r.content for c in COMMANDS),
                 any(re.search(p, r.content) for p in SHELL),
                 _jobs_write(r.content) > 0]
        if any(kinds):
            acc = per_repo.setdefault(r.repo_id, [0, 0, 0, 0, 0, []])
            for i, k in enumerate(kinds):
                acc[i] += int(k)
            acc[5].append(r.workflow_id)
    want = {}
    for repo, acc in per_repo.items():
        n = ev[ev.workflow_id.isin(acc[5])].run_id.nunique()
        want[repo] = (*acc[:5], tuple(sorted(str(x) for x in acc[5])), n)
    got = {r.repo_id: (r.secrets, r.actions, r.commands, r.shell, r.write_jobs,
                       tuple(r.flagged_workflows), r.runs)
           for r in fleet.security_exposure_report(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_fleet_ci_health(spark, folder):
    repos = table(folder, "repos")
    cur = current_runs(folder)
    wf = table(folder, "workflows")
    audits = {r.workflow_id: expected(r.content) for r in wf.itertuples()}
    got = {r.repo_id: r for r in fleet.fleet_ci_health(spark, data_dir(folder)).collect()}
    assert set(got) == set(repos.repo_id)
    for repo in repos.repo_id:
        rr = cur[cur.repo_id == repo]
        completed = int((rr.status == "completed").sum())
        succ = int(((rr.status == "completed") & (rr.conclusion == "success")).sum())
        last = rr.sort_values(["created_at", "run_id"]).conclusion.iloc[-1] if len(rr) else None
        ws = wf[wf.repo_id == repo].workflow_id
        g = got[repo]
        assert (g.runs, g.completed, g.failed) == (len(rr), completed, int((rr.conclusion == "failure").sum()))
        assert g.success_rate == (succ / completed if completed else None)
        assert (g.last_conclusion if g.last_conclusion is not None else None) == \
            (last if isinstance(last, str) else None)
        inv = sum(1 for w in ws if not (audits[w]["errors"] == 0 and audits[w]["security"] == 0))
        flagged = sum(1 for w in ws if audits[w]["security"] > 0)
        assert (g.workflows, g.invalid_workflows, g.flagged_workflows) == (len(ws), inv, flagged)


PY_STEPS = {"pip": [], "poetry": ["Install Poetry"], "pipenv": ["Install Pipenv"]}


@pytest.mark.parametrize("folder", FOLDERS)
def test_plan_steps(spark, folder):
    d = data_dir(folder)
    prof = {r.repo_id: r for r in fleet.detect_package_manager(spark, d).collect()}
    tests = {r.repo_id: r.has_tests for r in fleet.detect_tests(spark, d).collect()}
    lint = {r.repo_id: r.has_linter for r in fleet.detect_linter(spark, d).collect()}
    tools = {r.repo_id: r.build_tool for r in fleet.detect_build_tool(spark, d).collect()}
    want = set()
    for repo, p in prof.items():
        lang, pm = p.language, p.package_manager
        if lang == "python":
            steps = ["Set up Python", *PY_STEPS[pm], "Install dependencies", "Cache pip packages",
                     "Lint with ruff and black", "Run tests", "Build package"]
        elif lang == "node":
            steps = ["Set up Node.js", *(["Install pnpm"] if pm == "pnpm" else []),
                     "Install dependencies", "Cache dependencies", "Lint code", "Run tests",
                     "Build project"]
        elif lang == "java":
            gradle = tools[repo] == "gradle"
            steps = ["Set up JDK", "Cache Gradle packages" if gradle else "Cache Maven packages",
                     "Lint with Checkstyle", "Run tests",
                     "Build with Gradle" if gradle else "Build with Maven"]
        else:
            steps = ["Lint (placeholder)", "Test (placeholder)", "Build (placeholder)"]
        steps = ["Checkout code"] + [s for s in steps
                                     if not (s.startswith("Lint") and not lint[repo])
                                     and not (s in ("Run tests", "Test (placeholder)") and not tests[repo])]
        want |= {(repo, i, s) for i, s in enumerate(steps, start=1)}
    got = {(r.repo_id, r.step_no, r.step_name) for r in fleet.plan_steps(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_streamed_metrics_equal_batch(spark, folder):
    d = data_dir(folder)
    assert spark_rows(streams.run_metrics_stream(spark, d)) == spark_rows(runs.run_metrics(spark, d))
