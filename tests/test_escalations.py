"""The first failures of a branch are kept without gathering all of them."""

from pyspark.sql import functions as F

from runwright.plans.composite import first_of_each


def test_first_three_of_a_large_branch(spark):
    items = spark.range(5000).select(F.when(F.col("id") < 4998, 1).otherwise(2).alias("repo_id"), (F.lit(10000) - F.col("id")).alias("item"),
                                     (F.col("id") % 7).alias("part"))
    found = {r.repo_id: r.top for r in first_of_each(items, ["repo_id"], 3).collect()}
    assert found == {1: [5003, 5004, 5005], 2: [5001, 5002]}
