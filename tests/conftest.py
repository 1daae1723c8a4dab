"""Shared fixtures: a local Spark session, the test-table folders and a
DuckDB comparison helper.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import time
from collections import Counter

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

CI_TABLES = ["repos", "pipelines", "repo_files", "workflows", "commits", "run_events", "run_jobs",
             "run_logs", "agent_audit", "model_responses", "service_log"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from runwright.session import build_session
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                        "spark.checkpoint.dir": ckpt})
    yield s
    s.stop()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str) -> Counter:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CI_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_counter: Counter, duck_counter: Counter, label: str) -> None:
    missing = duck_counter - spark_counter
    extra = spark_counter - duck_counter
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} rows only in SQL, {sum(extra.values())} only in Spark; "
        f"e.g. SQL {list(missing)[:2]} Spark {list(extra)[:2]}")
