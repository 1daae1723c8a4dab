"""Green and red intervals per branch, checked against a direct walk over
small hand-built runs (ties, missing branches, other conclusions, runs that
have not completed) and over every run of the small and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from runwright.operators import runs as R
from tests.conftest import _norm, data_dir, spark_rows

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def walk(runs: pd.DataFrame) -> Counter:
    """The intervals by sorting each branch's runs and splitting at colour changes."""
    done = runs[(runs.status == "completed") & runs.conclusion.isin(["success", "failure"])
                & runs.repo_id.notna() & runs.head_branch.notna()]
    out = Counter()
    for _, g in done.groupby(["repo_id", "head_branch"]):
        rows = sorted(zip(g.updated_at, g.run_id, g.conclusion))
        streaks = []
        for t, rid, c in rows:
            colour = "green" if c == "success" else "red"
            if streaks and streaks[-1][0] == colour:
                streaks[-1][1].append((t, rid))
            else:
                streaks.append((colour, [(t, rid)]))
        repo, branch = g.repo_id.iloc[0], g.head_branch.iloc[0]
        for i, (colour, members) in enumerate(streaks):
            start = members[0][0]
            end = streaks[i + 1][1][0][0] if i + 1 < len(streaks) else None
            secs = (end - start).total_seconds() if end is not None else None
            row = (repo, branch, colour, start, end, secs, len(members), members[0][1],
                   members[-1][1])
            out[tuple(_norm(pd.Timestamp(x).to_pydatetime() if isinstance(x, pd.Timestamp) else x)
                      for x in row)] += 1
    return out


def made_up_runs() -> pd.DataFrame:
    # made up for the test: two repositories, one branch with a completion-time tie
    rows = [
        (1, 10, "main", "completed", "success", 0),
        (2, 10, "main", "completed", "failure", 60),
        (3, 10, "main", "completed", "failure", 60),
        (4, 10, "main", "completed", "cancelled", 90),
        (5, 10, "main", "in_progress", None, 100),
        (6, 10, "main", "completed", "success", 120),
        (7, 10, "main", "completed", "success", 86400 * 3),
        (8, 10, "dev", "completed", "failure", 30),
        (9, 10, None, "completed", "failure", 40),
        (10, 11, "main", "completed", "failure", 86400 * 2 + 5),
        (11, 11, "main", "completed", "success", 86400 * 2 + 5),
        (12, None, "main", "completed", "success", 50),
    ]
    df = pd.DataFrame(rows, columns=["run_id", "repo_id", "head_branch", "status", "conclusion", "s"])
    df["updated_at"] = [T0 + dt.timedelta(seconds=int(s)) for s in df.s]
    df["run_id"] = df.run_id.astype("int64")
    df["repo_id"] = df.repo_id.astype("Int64")
    return df.drop(columns="s")


def test_made_up_runs(spark):
    pdf = made_up_runs()
    sdf = spark.createDataFrame(
        pdf.astype(object).where(pdf.notna(), None),
        "run_id long, repo_id long, head_branch string, status string, conclusion string, "
        "updated_at timestamp")
    got = spark_rows(R.branch_health_timeline(sdf))
    assert got == walk(pdf)
    # main of repository 10: green, red (tied pair), green until now
    main = sorted((r for r in got if r[0] == 10 and r[1] == "main"), key=lambda r: r[3])
    assert [(r[2], r[6]) for r in main] == [("green", 1), ("red", 2), ("green", 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    ev = pq.read_table(f"{data_dir(folder)}/run_events.parquet").to_pandas()
    ev = ev.sort_values(["run_id", "updated_at", "event_id"]).groupby("run_id").tail(1)
    ev["updated_at"] = pd.to_datetime(ev.updated_at).dt.tz_localize(None) \
        if getattr(ev.updated_at.dt, "tz", None) is None else ev.updated_at.dt.tz_convert(None)
    got = spark_rows(R.branch_health_timeline(R.run_state(
        spark.read.parquet(f"{data_dir(folder)}/run_events.parquet"))))
    assert got == walk(ev)
