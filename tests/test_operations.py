"""Operations jobs against direct Python evaluations over the odd and the smallest tables, and on rows made up here."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import yaml
from runwright.operators import audit, demand, remediate, similarity
from runwright.plans import  runs
from runwright.sources.log_store import LogStore
from tests.conftest import data_dir, spark_rows

FOLDERS = ["sf0.001", "odd"]


def table(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir(folder)}/{name}.parquet").to_pylist()
    for row in rows:
        for k, v in row.items():
            if isinstance(v, dt.datetime):
                row[k] = v.replace(tzinfo=None)
    return rows


def current(events: list[dict]) -> dict[int, dict]:
    out: dict[int, dict] = {}
    for e in events:
        if e["run_id"] not in out or (e["updated_at"], e["event_id"]) > (out[e["run_id"]]["updated_at"], out[e["run_id"]]["event_id"]):
            out[e["run_id"]] = e
    return out


# Families --------------------------------------------------------------------

def families(rows: list[tuple]) -> set[tuple]:
    """(key, family, members, owners) from all pairs of (key, text, owner)."""
    sets = {k: {x for line in (t or "").split("\n") if (x := line.strip(" \t\r")) and not x.startswith("#")} for k, t, _ in rows}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and 10 * len(sets[a] & sets[b]) >= 9 * len(sets[a] | sets[b]) and sets[b]:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    of = {k: find(k) for k in sets}
    size, owners = Counter(of.values()), defaultdict(set)
    for k, _, owner in rows:
        owners[of[k]].add(owner)
    return {(k, f, size[f], len(owners[f])) for k, f in of.items()}


@pytest.mark.parametrize("paired", [1, 3, 1000])
def test_families_of_documents_that_share_nearly_all_lines(spark, paired):
    base = [f"line {k}" for k in range(40)]
    texts = ["\n".join([*base, f"own {k}"]) for k in range(30)]  # all alike
    texts += ["\n".join([*base, *(f"x {k} {m}" for m in range(4))]) for k in range(12)]  # share much, alike to none
    texts += ["\n".join([*base[:18], *(f"z {m}" for m in range(k, k + 22))]) for k in range(12)]  # a chain
    texts += ["a\nb\nc", " c \r\n\tb\r\na\n\n# note", "a\nb", "", None, "# only a comment"]
    rows = [(k, t, k % 5) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, content string, repo long")
    found = {tuple(r) for r in similarity.document_families(docs, "id", "content", "repo", paired=paired).collect()}
    assert found == families(rows) and len({f for _, f, _, _ in found}) > 12


@pytest.mark.parametrize("most", [0, 1, 50, 900])
def test_families_by_cores_and_by_comparison(spark, most):
    base = [f"line {k}" for k in range(19)]
    texts = ["\n".join([*base, f"own {k}"]) for k in range(9)] + ["\n".join([*base, "own 3", f"more {k}"]) for k in range(5)]
    texts += ["\n".join(f"long {m}" for m in range(k, k + 45)) for k in (0, 2, 5, 30)] + ["\n".join(base[k:k + 17]) for k in range(3)]
    rows = [(k, t, k % 5) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, content string, repo long")
    assert {tuple(r) for r in similarity.document_families(docs, "id", "content", "repo", most=most).collect()} == families(rows)


def test_documents_that_share_common_lines_are_not_compared_in_pairs(spark, monkeypatch):
    def compared(pairs, *_):
        raise AssertionError(f"{pairs.count()} pairs")
    monkeypatch.setattr(similarity, "alike_pairs", compared)
    rows = [(k, "\n".join([f"step {k % 7 + 7 * m}" for m in range(9)] + [f"kind {k // 7 + 20 * m}" for m in range(9)]), k % 5) for k in range(140)]
    docs = spark.createDataFrame(rows, "id long, content string, repo long")
    assert {tuple(r) for r in similarity.document_families(docs, "id", "content", "repo").collect()} == families(rows)


# Demand ----------------------------------------------------------------------

def hourly(events: list[dict]) -> dict:
    begun, spans = defaultdict(dt.timedelta), []
    first: dict[int, dt.datetime] = {}
    for e in events:
        if e["status"] == "in_progress":
            first[e["run_id"]] = min(e["updated_at"], first.get(e["run_id"], e["updated_at"]))
    count = Counter()
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    for run, e in current(events).items():
        start = first.get(run, e["created_at"])
        if e["status"] == "completed" and start < e["updated_at"]:
            spans.append((start, e["updated_at"]))
            count[hour(start)] += 1
            begun[hour(start)] += max(start - e["created_at"], dt.timedelta())
    running, parts = defaultdict(dt.timedelta), defaultdict(list)
    for a, b in spans:
        h = hour(a)
        while h < b:
            end = h + dt.timedelta(hours=1)
            running[h] += min(b, end) - max(a, h)
            parts[h].append((max(a, h), b))
            h = end
    peak = {h: max(sum(a <= t < b for a, b in ps) for t, _ in ps) for h, ps in parts.items()}
    return {(h, peak[h], running[h].total_seconds(), count[h], begun[h].total_seconds()) for h in running}


def test_demand_of_long_runs_and_shared_moments(spark):
    at = lambda h, m=0, s=0: dt.datetime(2026, 3, 1) + dt.timedelta(hours=h, minutes=m, seconds=s)
    spans = [(at(1), at(30, 5)), (at(2), at(3)), (at(3), at(4)), (at(3), at(3, 0, 1)), (at(5, 59, 59), at(6)), (at(40), at(41)), (at(7), at(7))]
    events = [dict(event_id=2 * k + j, run_id=k, status=s, created_at=at(0), updated_at=t)
              for k, span in enumerate(spans) for j, (s, t) in enumerate(zip(("in_progress", "completed"), span))]
    rows = spark.createDataFrame(events, "event_id long, run_id long, status string, created_at timestamp, updated_at timestamp")
    found = set(spark_rows(demand.hourly_demand(demand.run_spans(rows))))
    assert found == hourly(events) and sum(r[2] for r in found) == sum((b - a).total_seconds() for a, b in spans)
    assert demand.hourly_demand(demand.run_spans(rows.limit(0))).count() == 0


# Log store -------------------------------------------------------------------

def loads(days: Counter) -> list[tuple]:
    out, stored = [], {}
    for version, day in enumerate(sorted(days), 1):
        gone = [d for d in stored if d <= day - dt.timedelta(days=30)]
        expired = sum(stored.pop(d) for d in gone)
        stored[day] = days[day]
        out.append((day, version, days[day], expired, sum(stored.values()), version == len(days)))
    return out


def test_log_store_deletes_and_repeats(spark, tmp_path):
    logs_of = lambda days: spark.createDataFrame(
        [(d, f"job {k}", dt.datetime(2026, 3, 1, 23) + dt.timedelta(days=d), f"text {d}") for d in days for k in range(2)],
        "run_id long, job_name string, fetched_at timestamp, log_text string")
    store = LogStore(spark, str(tmp_path / "store"), keep_days=5)
    assert store.read().count() == 0 and store.history().count() == 0
    store.load(logs_of([0, 1, 3, 9]))
    store.load(logs_of([3, 9]))
    assert {r.run_id for r in store.read().collect()} == {9} and store.history().count() == 4
    store.load(logs_of([9, 12, 13]))
    kept = store.read()
    assert kept.columns == ["run_id", "job_name", "fetched_at", "log_text"]
    assert Counter(r.run_id for r in kept.collect()) == {9: 2, 12: 2, 13: 2}
    on_disk = {p.name for p in (tmp_path / "store" / "logs").glob("*/day=*")}
    assert on_disk == {"day=2026-03-10", "day=2026-03-13", "day=2026-03-14"} and store.unused() == []
    later = LogStore(spark, str(tmp_path / "store"), keep_days=5)
    later.load(logs_of([30]))
    assert {r.run_id for r in later.read().collect()} == {30} and len(later.unused()) == 3


# Healing and rollbacks -------------------------------------------------------


def test_later_attempts_never_change_a_fix(spark):
    at = lambda k: dt.datetime(2026, 3, 1, k)
    rows = [("a", 1, "a1", at(1), False), ("a", 2, "a2", at(2), True), ("b", 3, "b3", at(1), False), ("b", 4, "b4", at(2), True),
            ("c", 1, "c1", at(1), None), ("c", 1, "c0", at(2), True)]
    schema = "pipeline_id string, attempt_number long, commit_sha string, committed_at timestamp, resulted_in_success boolean"
    end = lambda more: {r.pipeline_id: tuple(r)[1:] for r in remediate.healing_sessions(spark.createDataFrame(rows + more, schema)).collect()}
    assert end([]) == {"a": ("fixed", 2, "a2", 2, 0), "b": ("escalated", None, None, 1, 1), "c": ("open", None, None, 1, 0)}
    assert end([("a", 3, "a3", at(5), False), ("a", 4, "a4", at(6), True)])["a"] == ("fixed", 2, "a2", 2, 2)


# Actions ---------------------------------------------------------------------


def test_actions_of_reusable_workflows_count_once(spark):
    text = f"""
on: push
jobs:
  call: {{uses: ' org/flows/.github/workflows/a.yml@{"aB" * 20} '}}
  build: {{steps: [{{uses: actions/github-script}}, {{uses: actions/github-script}}, {{uses: ./local}}, {{uses: 'docker://x'}}, {{uses: 5}}, text]}}
  odd: text"""
    docs = spark.createDataFrame([(1, 7, text), (2, 7, text), (3, 8, "jobs: [a]")], "workflow_id long, repo_id long, content string")
    events = spark.createDataFrame([(1, 1), (1, 2), (1, 1), (2, 2), (3, 9)], "run_id long, workflow_id long")
    found = audit.action_inventory(audit.used_actions(audit.parse_workflows(docs)), events)
    assert {tuple(r) for r in found.collect()} == {
        ("org/flows/.github/workflows/a.yml", "aB" * 20, 2, 1, 2, True, False), ("actions/github-script", "", 2, 1, 2, False, True)}


# Logs ------------------------------------------------------------------------


# Payloads --------------------------------------------------------------------
