"""Publishing results: versioned snapshots, idempotent appends, split tables.

Parquet has no MERGE, so every sink is written so that re-running it gives
the same table:

* snapshots and replaced tables go to a new version folder, never over the
  folder being read; once complete, it is entered in the list of versions,
  whose newest entry is what readers get;
* appends first drop rows whose key is already present (anti join);
* tables that belong together (accepted / rejected, events / quarantine)
  enter the list of versions in one step, so readers never mix their versions.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What reading a missing folder, or one without data files, reports.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_version(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write new versions of tables that belong together; returns the folder of each.

    All become current at once, when the single file that lists them is in
    place.  A job that ends before then leaves the earlier versions current.
    """
    root = out_dir.rstrip("/")
    version = uuid.uuid4().hex[:16]
    paths = {name: f"{root}/{name}/v-{version}" for name in tables}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(paths[name])
    listed = F.create_map(*[F.lit(x) for pair in paths.items() for x in pair])
    (spark.range(0, 1, 1, 1).select(listed.alias("paths"), F.current_timestamp().alias("written_at"), F.lit(version).alias("version"))
     .write.mode("append").parquet(f"{root}/versions"))
    return paths


def read_current(spark: SparkSession, out_dir: str, *names: str) -> list[DataFrame]:
    """The newest complete versions of tables, all as they stood at one moment."""
    listed = spark.read.parquet(f"{out_dir.rstrip('/')}/versions").select(F.explode("paths").alias("name", "path"), "written_at", "version")
    newest = listed.where(F.col("name").isin(*names)).groupBy("name").agg(F.max_by("path", F.struct("written_at", "version")).alias("path"))
    paths = {row["name"]: row["path"] for row in newest.collect()}
    return [spark.read.parquet(paths[name]) for name in names]


def append_new(spark: SparkSession, df: DataFrame, table_dir: str, keys: list[str]) -> int:
    """Append rows whose key is not yet in the table; re-running appends nothing twice.

    Returns the number of rows appended.
    """
    try:
        existing = spark.read.parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        fresh = df
    else:
        fresh = df.join(existing.select(*keys), keys, "left_anti")
    fresh = fresh.cache()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(table_dir)
    fresh.unpersist()
    return n


def split_by(df: DataFrame, flag: str, accepted: str, rejected: str) -> dict[str, DataFrame]:
    """Rows with ``flag`` true as one table and all others, unknown ones too, as another."""
    kept = F.coalesce(F.col(flag), F.lit(False))
    return {accepted: df.where(kept), rejected: df.where(~kept)}
