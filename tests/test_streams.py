"""Streams end with the batch result, whatever the arrival order, repeats or restarts."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from runwright.operators import runs as R
from runwright.plans import runs as runs_plan
from runwright.plans import streams
from runwright.streaming import runs as S
from tests.conftest import data_dir, spark_rows


@pytest.fixture(scope="module")
def shuffled_events(spark, tmp_path_factory):
    """Run events split into several files in a scrambled order, with repeats."""
    src = spark.read.parquet(data_dir("sf0.01") + "/run_events.parquet")
    scrambled = src.unionByName(src.where(F.col("event_id") % 7 == 0)).withColumn(
        "_k", F.xxhash64("event_id") % 5)
    folder = str(tmp_path_factory.mktemp("events"))
    for k in range(5):
        part = scrambled.where(F.abs(F.col("_k")) == k).drop("_k")
        part.coalesce(1).write.parquet(os.path.join(folder, f"part{k}"))
    for k in range(5):
        d = os.path.join(folder, f"part{k}")
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(folder, f"run_events_{k}.parquet"))
    return src, folder


def test_run_state_stream_equals_batch(spark, shuffled_events, tmp_path):
    src, folder = shuffled_events
    state = str(tmp_path / "state")
    for _ in range(2):  # the second pass restarts from the checkpoint and adds nothing
        q = S.run_state_stream(S.read_event_stream(spark, folder, "run_events_*.parquet", 1), state)
        q.awaitTermination()
    got = S.read_run_state(spark, state).select("run_id", "status", "conclusion", "started_at",
                                                "completed_at", "head_sha")
    want = R.run_state(src).select("run_id", "status", "conclusion", "started_at", "completed_at",
                                   "head_sha")
    assert spark_rows(got) == spark_rows(want)


@pytest.fixture(scope="module")
def late_events(spark, tmp_path_factory):
    """Run events in arrival order where some arrive up to six hours late, with repeats."""
    from pyspark.sql import Window
    src = spark.read.parquet(data_dir("sf0.01") + "/run_events.parquet")
    delay = F.abs(F.xxhash64("event_id")) % (6 * 3600 * 1_000_000)
    arrival = F.unix_micros("updated_at") + F.when(F.col("event_id") % 5 == 0, delay).otherwise(0)
    ordered = src.unionByName(src.where(F.col("event_id") % 7 == 0)).withColumn(
        "_k", F.floor(F.percent_rank().over(Window.orderBy(arrival)) * 4.999))
    folder = str(tmp_path_factory.mktemp("late"))
    for k in range(5):
        d = os.path.join(folder, f"part{k}")
        ordered.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(d)
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.link(os.path.join(d, name), os.path.join(folder, f"run_events_{k}.parquet"))
    return src, folder


def expected_completions(rows):
    """Outcome of every run by going through its events one by one."""
    runs = {}
    for r in rows:
        runs.setdefault(r.run_id, []).append(r)
    out = Counter()
    for run_id, events in runs.items():
        start = min(e.created_at for e in events)
        done = [e for e in events if e.status == "completed" and e.updated_at <= start + timedelta(seconds=600)]
        first = min(done, key=lambda e: (e.updated_at, -e.event_id), default=None)
        out[(run_id, start, "completed" if first else "timed_out", first and first.updated_at, first and first.conclusion)] += 1
    return out


@pytest.mark.parametrize("feed", ["late_events", "shuffled_events"])
def test_completion_stream_decides_every_run_once(spark, feed, request, tmp_path):
    src, folder = request.getfixturevalue(feed)
    for _ in range(2):  # the second pass restarts from the checkpoint and adds nothing
        S.run_completion_stream(S.read_event_stream(spark, folder, "run_events_*.parquet", 1),
                                str(tmp_path)).awaitTermination()
    got = S.read_completions(spark, str(tmp_path)).drop("repo_id").collect()
    assert Counter(tuple(r) for r in got) == expected_completions(src.collect())


def test_registered_completion_job_covers_every_run(spark):
    d = data_dir("sf0.01")
    got = streams.track_run_completion(spark, d).drop("repo_id").collect()
    assert Counter(tuple(r) for r in got) == expected_completions(
        spark.read.parquet(d + "/run_events.parquet").collect())


def test_fix_usage_counts_commits_that_arrive_weeks_late(spark, tmp_path):
    feed = tmp_path / "feed"
    for k, day in enumerate(["2026-05-20", "2026-04-01", "2026-05-20"]):  # the last batch repeats the first
        (spark.createDataFrame([(1, f"sha-{day}", day)], "repo_id long, commit_sha string, day string")
         .select("repo_id", "commit_sha", F.to_timestamp("day").alias("committed_at"))
         .coalesce(1).write.mode("append").parquet(str(feed)))
        source = spark.readStream.schema("repo_id long, commit_sha string, committed_at timestamp").parquet(str(feed))
        S.daily_fix_usage_stream(source, str(tmp_path / "state")).awaitTermination()
    got = {(str(r.day), r.attempts) for r in S.read_daily_fix_usage(spark, str(tmp_path / "state")).collect()}
    assert got == {("2026-05-20", 1), ("2026-04-01", 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_commit_matching_stream_equals_batch(spark, folder):
    d = data_dir(folder)
    got = streams.match_commits_to_runs_stream(spark, d)
    want = runs_plan.match_commits_to_runs(spark, d)
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attempt_ledger_stream_equals_batch(spark, folder):
    d = data_dir(folder)
    from runwright.plans import agent
    assert spark_rows(streams.attempt_ledger_stream(spark, d)) == \
        spark_rows(agent.attempt_ledger(spark, d))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_fix_usage_stream_equals_batch(spark, folder):
    d = data_dir(folder)
    from runwright.plans import agent
    batch = agent.daily_fix_quota(spark, d).groupBy("repo_id", "day").agg(
        F.count(F.lit(1)).alias("attempts"))
    assert spark_rows(streams.daily_fix_usage_stream(spark, d)) == spark_rows(batch)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_circuit_breaker_stream_equals_batch(spark, folder):
    d = data_dir(folder)
    assert spark_rows(streams.circuit_breaker_stream(spark, d)) == \
        spark_rows(runs_plan.circuit_breaker(spark, d))


def test_compaction_keeps_the_table(spark, late_events, tmp_path):
    src, folder = late_events
    state = str(tmp_path / "state")
    q = S.run_state_stream(S.read_event_stream(spark, folder, "run_events_*.parquet", 2), state)
    q.awaitTermination()
    before = spark_rows(S.read_run_state(spark, state))
    assert not S.compact(spark, state, S.merge_states)
    assert S.compact(spark, state, S.merge_states, 1)
    assert not S.compact(spark, state, S.merge_states, 1)
    assert spark_rows(S.read_run_state(spark, state)) == before
    want = R.run_state(src).select("run_id", "status", "conclusion", "started_at", "completed_at")
    got = S.read_run_state(spark, state).select("run_id", "status", "conclusion", "started_at",
                                                "completed_at")
    assert spark_rows(got) == spark_rows(want)


def test_stream_continues_after_compaction(spark, late_events, tmp_path):
    src, folder = late_events
    feed = tmp_path / "feed"
    feed.mkdir()
    state = str(tmp_path / "state")
    names = sorted(n for n in os.listdir(folder) if n.startswith("run_events_"))
    for i, name in enumerate(names):
        os.link(os.path.join(folder, name), feed / name)
        S.run_state_stream(S.read_event_stream(spark, str(feed), "run_events_*.parquet"),
                           state).awaitTermination()
        if i == 2:
            assert S.compact(spark, state, S.merge_states, 1)
    got = S.read_run_state(spark, state).select("run_id", "status", "conclusion", "started_at",
                                                "completed_at")
    want = R.run_state(src).select("run_id", "status", "conclusion", "started_at", "completed_at")
    assert spark_rows(got) == spark_rows(want)


def test_completions_and_fixes_continue_after_compaction(spark, tmp_path):
    """Every batch repeats a row of the one before; each is merged into a snapshot."""
    events = spark.read.parquet(data_dir("odd") + "/run_events.parquet")
    runs, fixes = str(tmp_path / "runs"), str(tmp_path / "fixes")
    commits = spark.range(30).selectExpr("id % 3 AS repo_id", "string(id) AS commit_sha", "timestamp_seconds(id * 9000) AS committed_at")
    for epoch in range(3):
        S.completion_parts(events.where(f"event_id % 3 IN ({epoch}, 0)")).write.parquet(f"{runs}/changes/epoch={epoch}")
        commits.where(f"repo_id IN ({epoch}, 0)").write.parquet(f"{fixes}/changes/epoch={epoch}")
        if epoch < 2:
            assert S.compact(spark, runs, S.merge_parts, 1) and S.compact(spark, fixes, S.merge_fixes, 1)
    assert spark_rows(S.read_completions(spark, runs)) == spark_rows(S.completions(S.completion_parts(events)))
    assert S.read_daily_fix_usage(spark, fixes).agg({"attempts": "sum"}).first()[0] == 30
