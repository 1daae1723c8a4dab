"""Exact bucketed percentiles equal numpy's linear interpolation.

Groups are made up for the test: a hot key holding most rows, heavy ties,
a single value, and values spanning several orders of magnitude.
"""

from __future__ import annotations

import numpy as np

from runwright.operators.report import exact_percentiles


def test_matches_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {
        "hot": np.concatenate([rng.exponential(3.0, 20000), np.full(500, 2.5)]),
        "ties": np.repeat([1.0, 2.0, 2.0, 7.5], 50),
        "one": np.array([4.25]),
        "wide": np.concatenate([rng.uniform(0, 1e-3, 30), rng.uniform(1e3, 1e6, 30), [0.0]]),
    }
    rows = [(k, float(v)) for k, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in exact_percentiles(df, "k", "v", {"p50": 0.5, "p95": 0.95}).collect()}
    for k, vals in groups.items():
        assert abs(got[k].p50 - np.percentile(vals, 50)) <= 1e-9 * max(1.0, abs(got[k].p50)), k
        assert abs(got[k].p95 - np.percentile(vals, 95)) <= 1e-9 * max(1.0, abs(got[k].p95)), k
