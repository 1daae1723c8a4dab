"""Jobs that SQL cannot state, checked against direct Python evaluations
of the same rules over the small and odd tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest
import yaml

from runwright.plans import agent, fleet, runs
from tests.conftest import data_dir
from tests.test_audit_rules import expected as audit_expected

FOLDERS = ["sf0.01", "odd"]


def table(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pandas()


def _strict_object(text):
    def no_constants(_):
        raise ValueError("not JSON")
    try:
        v = json.loads(text, parse_constant=no_constants)
    except (ValueError, TypeError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_log_events(spark, folder):
    lines = table(folder, "service_log").drop_duplicates(["source_file", "line_no"])
    want = {}
    for r in lines.itertuples():
        obj = _strict_object(r.line) if r.line is not None else None
        if obj is None:
            continue
        text = {k: obj.get(k) if isinstance(obj.get(k), str) else None
                for k in ("event", "logger", "level")}
        want[(r.source_file, r.line_no)] = (text["event"], text["logger"], text["level"])
    got = {(r.source_file, r.line_no): (r.event, r.logger, r.level)
           for r in runs.import_service_logs(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_flattened_job_steps(spark, folder):
    rj = table(folder, "run_jobs")
    rj = rj.sort_values("fetched_at").groupby("run_id").tail(1)
    want = set()
    for r in rj.itertuples():
        jobs = r.jobs if r.jobs is not None else []
        for j, job in enumerate(jobs, start=1):
            if job is None:
                continue
            steps = job["steps"] if job["steps"] is not None else []
            if len(steps) == 0:
                want.add((r.run_id, j, job["name"], None, None, None))
            for k, st in enumerate(steps, start=1):
                st = st or {}
                want.add((r.run_id, j, job["name"], k, st.get("name"), st.get("conclusion")))
    got = {(r.run_id, r.job_no, r.job_name, r.step_no, r.step_name, r.step_conclusion)
           for r in runs.ingest_run_jobs(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_package_scripts(spark, folder):
    repos = table(folder, "repos")
    files = table(folder, "repo_files")
    files = files[(files.kind == "file") & (files.path == "package.json")]
    want = set()
    for repo in repos.itertuples():
        ref = repo.default_branch if isinstance(repo.default_branch, str) else "main"
        for content in files[(files.repo_id == repo.repo_id) & (files.ref == ref)].content.unique():
            obj = _strict_object(content) if content is not None else None
            scripts = obj.get("scripts") if obj else None
            if isinstance(scripts, dict):
                want |= {(repo.repo_id, k, v) for k, v in scripts.items() if isinstance(v, str)}
    got = {(r.repo_id, r.script_name, r.script_command)
           for r in fleet.extract_scripts(spark, data_dir(folder)).collect()}
    assert got == want


def _strip(s: str) -> str:
    return re.sub(r"^\s+|\s+$", "", s)


def _extract(content: str) -> str:
    c = _strip(content)
    if "```yaml" in c:
        return _strip(c.split("```yaml", 1)[1].split("```", 1)[0])
    if "```" in c:
        return _strip(c.split("```", 1)[1].split("```", 1)[0])
    return c


@pytest.mark.parametrize("folder", FOLDERS)
def test_model_answers(spark, folder):
    mr = table(folder, "model_responses")
    want = {}
    for r in mr.itertuples():
        ex = _extract(r.content)
        usable = bool(r.done) and ex != ""
        if usable and r.purpose == "workflow":
            try:
                yaml.safe_load(ex)
            except yaml.YAMLError:
                usable = False
        want[r.request_id] = (ex, usable)
    got = {r.request_id: (r.extracted, r.usable)
           for r in agent.merge_model_responses(spark, data_dir(folder)).collect()}
    assert got == want


def _risk(conf: float, warnings: int, newlines: int, security: int):
    d = Decimal(repr(conf))
    score = (Decimal("0.4") * (1 - d) + min(Decimal("0.1") * warnings, Decimal("0.3"))
             + (Decimal("0.2") if newlines > 200 else Decimal("0.1") if newlines > 100 else 0)
             + (Decimal("0.5") if security > 0 else 0))
    score = min(Decimal(1), score)
    cat = ("critical" if score >= Decimal("0.7") else "high" if score >= Decimal("0.5")
           else "medium" if score >= Decimal("0.3") else "low")
    return float(score), cat


@pytest.mark.parametrize("folder", FOLDERS)
def test_risk_approval_and_tiers(spark, folder):
    wf = table(folder, "workflows")
    wf = wf[wf.confidence.notna()]
    risk = {r.workflow_id: r for r in fleet.score_risk(spark, data_dir(folder)).collect()}
    approval = {r.workflow_id: r.reason for r in fleet.approval_queue(spark, data_dir(folder)).collect()}
    tiers = {r.workflow_id: r.tier for r in fleet.gate_by_policy(spark, data_dir(folder)).collect()}
    assert set(risk) == set(wf.workflow_id) == set(approval) == set(tiers)
    for r in wf.itertuples():
        e = audit_expected(r.content)
        nl = r.content.count("\n")
        score, cat = _risk(r.confidence, e["warnings"], nl, e["security"])
        g = risk[r.workflow_id]
        assert (g.warnings, g.security_issues, g.newlines, g.risk_category) == \
            (e["warnings"], e["security"], nl, cat), r.workflow_id
        assert abs(g.risk_score - score) < 1e-12
        reason = ("security" if e["security"] > 0 else "high_risk" if Decimal(repr(score)) >= Decimal("0.5")
                  else "low_confidence" if r.confidence < 0.7 else "default")
        assert approval[r.workflow_id] == reason
        tier = ("reject" if r.confidence < 0.6 else "human_approval"
                if r.confidence < 0.7 or e["security"] > 0 else "pull_request"
                if r.confidence < 0.9 else "auto_commit")
        assert tiers[r.workflow_id] == tier


@pytest.mark.parametrize("folder", FOLDERS)
def test_track_run_state_equals_batch(spark, folder):
    from tests.conftest import spark_rows
    got = runs.current_runs(spark, data_dir(folder)).select(
        "run_id", "status", "conclusion", "started_at", "completed_at")
    from runwright.plans import streams
    streamed = streams.track_run_state_stream(spark, data_dir(folder)).select(
        "run_id", "status", "conclusion", "started_at", "completed_at")
    assert spark_rows(streamed) == spark_rows(got)


def _iso_utc(value):
    if not isinstance(value, str):
        return None
    try:
        t = dt.datetime.fromisoformat(value.strip())
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_log_times_and_extra_fields(spark, folder):
    lines = table(folder, "service_log").drop_duplicates(["source_file", "line_no"])
    want = {}
    for r in lines.itertuples():
        obj = _strict_object(r.line) if r.line is not None else None
        if obj is None:
            continue
        extra = {k: v for k, v in obj.items() if k not in ("event", "logger", "level", "timestamp")}
        want[(r.source_file, r.line_no)] = (_iso_utc(obj.get("timestamp")), extra)
    got = {(r.source_file, r.line_no): (r.ts, json.loads(r.extra))
           for r in runs.import_service_logs(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    mismatched = [k for k in want if got[k] != want[k]]
    assert not mismatched, [(k, got[k], want[k]) for k in mismatched[:3]]
