"""The failing-repository sketch: exact for small days, within 5% beyond."""

from __future__ import annotations

from pyspark.sql import functions as F

from runwright.operators.runs import approx_failing_repos_daily


def test_sketch_accuracy(spark):
    # Made-up failed runs: day d has d * 7 distinct repositories, each failing twice.
    rows = spark.range(1, 60).select(
        F.date_add(F.lit("2026-03-01").cast("date"), F.col("id").cast("int")).alias("day"),
        (F.col("id") * 7).alias("n"))
    runs = (rows.select("day", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("r"))
            .select(F.col("day").cast("timestamp").alias("updated_at"),
                    (F.col("r") * 1000003).alias("repo_id"), F.lit("failure").alias("conclusion"))
            .unionByName(rows.select(F.col("day").cast("timestamp").alias("updated_at"),
                                     F.lit(1000003).cast("long").alias("repo_id"),
                                     F.lit("failure").alias("conclusion"))))
    got = {r.day: r.failing_repos_est for r in approx_failing_repos_daily(runs.repartition(5)).collect()}
    for day, n in ((r.day, r.n) for r in rows.collect()):
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n
