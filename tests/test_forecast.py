"""Predictions of run failures and failure types, and the choice of model answers, on made-up rows and held-out runs."""

from __future__ import annotations

import datetime as dt
import math

from runwright.operators import forecast
from runwright.operators.runs import run_state
from runwright.plans import composite
from runwright.sources.tables import SCHEMAS

START = dt.datetime(2026, 4, 1)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def event(run: int, begin: float, end: float, result: str | None, repo: int = 1, number: int = 0) -> tuple:
    return (run * 10 + number, run, repo, 7, run, "main", f"sha{run}", "completed" if result else "queued", result, at(begin), at(end), "")


def test_history_counts_first_results_reported_before_a_run_started(spark):
    rows = [event(1, 0, 10, "failure"), event(1, 0, 50, "success", number=1),  # reported again later
            event(2, 10, 20, "success"),  # starts when the first result arrives: not yet known
            event(3, 11, 30, None), event(4, 3000, 3010, "failure"), event(5, 60, 70, "failure", repo=2)]
    events = spark.createDataFrame(rows, SCHEMAS["run_events"])
    found = {r.run_id: (r.repo_runs, r.repo_failed, r.workflow_runs, r.commit_runs)
             for r in forecast.known_history(run_state(events), events).collect()}
    assert found == {1: (0, 0, 0, 0), 2: (0, 0, 0, 0), 3: (1, 1, 1, 0), 4: (2, 1, 2, 0), 5: (0, 0, 0, 0)}


def test_run_failures_without_runs_to_learn_from(spark):
    events = spark.createDataFrame([event(1, 0, 500, "failure"), event(2, 100, 600, "success")], SCHEMAS["run_events"])
    assert [tuple(r) for r in forecast.run_failure_chances(run_state(events), events).collect()] == [(2, 0.5)]
    none = events.where("false")
    assert forecast.run_failure_chances(run_state(none), none).collect() == []


def test_failure_types_of_odd_logs(spark):
    logs = [(k, "build", at(k), "assertion failed") for k in range(9)] + [(9, "build", at(9), ""), (10, "build", at(10), None), (11, "b", at(1), "\n")]
    logs = spark.createDataFrame(logs, SCHEMAS["run_logs"])
    failures = lambda kind: spark.createDataFrame([(k, at(k), kind if k % 2 == 0 else None) for k in range(12)],
                                                  "run_id long, started_at timestamp, rule_type string")
    one = {tuple(r) for r in forecast.failure_types_from_logs(failures("test_failure"), logs).collect()}
    assert one == {(8, "test_failure", "test_failure"), *((k, None, "test_failure") for k in (1, 3, 5, 7, 11))}
    none = {tuple(r) for r in forecast.failure_types_from_logs(failures(None), logs).collect()}
    assert none == {(k, None, None) for k in (*range(9), 11)}


def test_choice_of_model_answers(spark, tmp_path):
    """The answers and repositories are made up for the test."""
    good = "on: push\njobs:\n  a:\n    runs-on: x\n    steps:\n      - run: make\n"
    request = lambda key, repo, no_pr=False, mode="full", dry=False: (key, f"o/{repo}", None, mode, "manual", no_pr, True, False, dry, START)
    answer = lambda key, of, text, time, purpose="workflow", done=True: (key, of, purpose, "m", text, time, done, 1, 1, 1)
    tables = {
        "repos": [(1, "o", "scripted", None, None, START), (2, "o", "plain", None, None, START)],
        "repo_files": [(1, "main", "package.json", "file", '{"scripts": {"lint": "x"}}', 9), (2, "main", "go.mod", "file", "", 0)],
        "pipelines": [request("tie", "scripted"), request("tie", "scripted"), request("bad", "scripted"), request("plain", "plain"),
                      request("quiet", "scripted", no_pr=True), request("dry", "scripted", dry=True), request("look", "plain", mode="detect-only")],
        "model_responses": [
            answer("a", "tie", "x: 1", "2026-04-01T10:00:00+02:00"), answer("b", "tie", good, "2026-04-01T09:00:00Z"),
            answer("a2", "tie", "x: 2", "2026-04-01T09:00:00Z"), answer("z", "tie", "x: 3", "yesterday"), answer("y", "tie", "x: 4", None),
            answer("late", "tie", good, "2026-05-01T09:00:00Z", done=False),
            answer("c", "bad", "x: 1", None), answer("d", "bad", "Text", None, "pr_description"),
            answer("e", "plain", good, None), answer("f", "plain", "Old", "never", "pr_description"), answer("g", "plain", "New", None, "pr_description"),
            answer("h", "quiet", "Text", None, "pr_description")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.pipeline_id: tuple(r)[1:] for r in composite.model_assisted_proposals(spark, str(tmp_path)).collect()}
    assert found == {"tie": (1, "b", good.strip(), True, True, None), "bad": (1, "c", "x: 1", False, False, None),
                     "plain": (2, None, None, None, True, "g"), "quiet": (1, None, None, None, False, None)}
