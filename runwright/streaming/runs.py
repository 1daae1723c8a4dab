"""Streaming run tracking: current run state and run completion.

Every stream reads files under a declared schema and records its progress in a
checkpoint in the shared folder, so a restart resumes where it stopped.

Run state, run completion and daily fix usage keep no state in the stream.
Each micro-batch is reduced on its own and written to its epoch's folder of a
changelog, and readers reduce the changelog once more.  The reductions are
minima, maxima and distinct rows, so neither arrival order nor repeats nor
lateness of any length change the result, and an epoch written again after a
restart holds the same rows.  Changelogs are compacted into snapshots, so that
reading takes time by the size of the table, not of its history.  The attempt
ledger is a keyed stateful stream.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runwright.functions import rules
from runwright.operators.runs import STATE_FIELDS
from runwright.sources.sinks import NOTHING_WRITTEN, read_current, write_version
from runwright.sources.tables import SCHEMAS

# Epochs that gather in a changelog before they are merged into a snapshot.
COMPACT_EPOCHS = 20


def _table_glob(source_dir: str, name: str) -> str:
    """A pattern that a table matches whether it is one file or a folder of part files.

    The source lists what a pattern matches, but takes a plain path for a folder.
    """
    return f"{source_dir}/{name if '*' in name else f'{name[:-1]}[{name[-1]}]'}"


def read_event_stream(spark: SparkSession, source_dir: str, file_glob: str = "run_events*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run events arriving as Parquet files in ``source_dir``, under the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["run_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_table_glob(source_dir, file_glob))


# Changelogs -------------------------------------------------------------------

def _append_epoch(changes_dir: str, reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    def write(batch: DataFrame, epoch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{changes_dir}/epoch={epoch_id}")
    return write


def changelog_stream(source: DataFrame, state_dir: str, reduce: Callable[[DataFrame], DataFrame]):
    """Start the stream that writes each micro-batch, reduced, to ``state_dir``/changes; returns the query."""
    return (source.writeStream.foreachBatch(_append_epoch(f"{state_dir}/changes", reduce))
            .option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).start())


def _snapshot(spark: SparkSession, state_dir: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot and the last epoch that it holds, or (None, -1)."""
    try:
        (snapshot,) = read_current(spark, state_dir, "snapshot")
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return None, -1
    return snapshot.drop("epoch"), snapshot.agg(F.max("epoch")).first()[0]


def read_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest snapshot and all later epochs of a changelog, still to be merged."""
    snapshot, last = _snapshot(spark, state_dir)
    later = spark.read.parquet(f"{state_dir}/changes").where(F.col("epoch") > last).drop("epoch")
    return later if snapshot is None else snapshot.unionByName(later)


def compact(spark: SparkSession, state_dir: str, merge: Callable[[DataFrame], DataFrame],
            least_epochs: int = COMPACT_EPOCHS) -> bool:
    """Merge a changelog into a new snapshot once ``least_epochs`` have gathered; returns whether it did.

    Call it while no batch is being written.  Nothing is deleted or
    overwritten: readers go on with the earlier snapshot until the new one is
    complete.
    """
    newest = spark.read.parquet(f"{state_dir}/changes").agg(F.max("epoch")).first()[0]
    if newest is None or newest - _snapshot(spark, state_dir)[1] < least_epochs:
        return False
    merged = merge(read_changes(spark, state_dir))
    write_version(spark, state_dir, {"snapshot": merged.withColumn("epoch", F.lit(newest))})
    return True


# Current run state ----------------------------------------------------------

def run_state_stream(events: DataFrame, state_dir: str):
    """Start the current-state stream: each batch's greatest event per run; returns the query."""
    return changelog_stream(events, state_dir, lambda batch: batch.groupBy("run_id").agg(
        F.max_by(F.struct(*STATE_FIELDS), F.struct("updated_at", "event_id")).alias("e")))


def merge_states(changes: DataFrame) -> DataFrame:
    """The greatest event of each run."""
    return changes.groupBy("run_id").agg(
        F.max_by("e", F.struct(F.col("e.updated_at"), F.col("e.event_id"))).alias("e"))


def read_run_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The run-state table: snapshot and changelog collapsed to the current event per run."""
    cur = merge_states(read_changes(spark, state_dir))
    completed_at = F.when(F.col("e.status") == "completed", F.col("e.updated_at"))
    return cur.select(
        "run_id", "e.repo_id", "e.workflow_id", "e.run_number", "e.head_branch", "e.head_sha",
        "e.status", "e.conclusion", F.col("e.created_at").alias("started_at"),
        completed_at.alias("completed_at"),
        ((F.unix_micros(completed_at) - F.unix_micros("e.created_at")) / F.lit(1e6))
        .alias("duration_seconds"),
        "e.html_url")


# Run completion -------------------------------------------------------------

def completion_parts(events: DataFrame) -> DataFrame:
    """Per run: earliest start and earliest completion event (ties by the greater event_id)."""
    done = F.when(F.col("status") == "completed", F.struct(
        F.col("updated_at").alias("at"), (-F.col("event_id")).alias("place"), "conclusion"))
    return events.groupBy("run_id").agg(
        F.max("repo_id").alias("repo_id"), F.min("created_at").alias("started_at"), F.min(done).alias("done"))


def merge_parts(parts: DataFrame) -> DataFrame:
    """One part per run that says what all its parts say."""
    return parts.groupBy("run_id").agg(
        F.max("repo_id").alias("repo_id"), F.min("started_at").alias("started_at"), F.min("done").alias("done"))


def completions(parts: DataFrame, timeout_seconds: int = rules.RUN_COMPLETION_SECONDS) -> DataFrame:
    """One row per run from any number of its parts: completed within the deadline, or timed out."""
    deadline = F.col("started_at") + F.expr(f"INTERVAL {timeout_seconds} SECONDS")
    ok = F.coalesce(F.col("done.at") <= deadline, F.lit(False))
    return merge_parts(parts).select(
        "run_id", "repo_id", "started_at",
        F.when(ok, "completed").otherwise("timed_out").alias("outcome"),
        F.when(ok, F.col("done.at")).alias("completed_at"),
        F.when(ok, F.col("done.conclusion")).alias("conclusion"))


def run_completion_stream(events: DataFrame, state_dir: str):
    """Start the completion stream: each batch's parts per run; returns the query."""
    return changelog_stream(events, state_dir, completion_parts)


def read_completions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every run once, decided from all its events so far."""
    return completions(read_changes(spark, state_dir))


# Other tables -----------------------------------------------------------------

def read_table_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Any CI table arriving as Parquet files in ``source_dir``, under its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_table_glob(source_dir, file_glob))


# Healing-attempt ledger --------------------------------------------------------

LEDGER_SCHEMA = ("pipeline_id string, attempt_number int, commit_sha string, repo_id long, "
                 "branch_name string, committed_at timestamp, attempts int, is_latest boolean, "
                 "budget_spent boolean, version long")
LEDGER_STATE = "ledger string, version long"


def _ledger_state_fn(budget: int):
    import json

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (pipeline_id,) = key
        if state.exists:
            text, version = state.get
            ledger = {int(n): tuple(v) for n, v in json.loads(text).items()}
        else:
            ledger, version = {}, 0
        changed = False
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                cand = (row.committed_at.value, row.commit_sha, int(row.repo_id), row.branch_name)
                n = int(row.attempt_number)
                if n not in ledger or cand[:2] < tuple(ledger[n][:2]):
                    ledger[n] = cand
                    changed = True
        if not changed:
            return
        version += 1
        state.update((json.dumps({str(n): list(v) for n, v in ledger.items()}), version))
        top = max(ledger)
        rows = [{"pipeline_id": pipeline_id, "attempt_number": n, "commit_sha": v[1], "repo_id": v[2],
                 "branch_name": v[3], "committed_at": pd.Timestamp(v[0], tz="UTC"),
                 "attempts": len(ledger), "is_latest": n == top, "budget_spent": top >= budget,
                 "version": version} for n, v in sorted(ledger.items())]
        yield pd.DataFrame(rows)

    return update


def attempt_ledger_stream(attempts: DataFrame, changes_dir: str, checkpoint_dir: str,
                          budget: int = rules.MAX_HEALING_ATTEMPTS):
    """Start the keyed ledger stream over attempt commits; returns the query.

    State per request holds the earliest commit of each attempt number.
    Whenever it changes, the request's whole ledger (a few rows) is emitted
    with a new version; readers keep the highest version per request, and an
    epoch rewritten after a restart carries the same rows and versions.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    out = attempts.groupBy("pipeline_id").applyInPandasWithState(
        _ledger_state_fn(budget), LEDGER_SCHEMA, LEDGER_STATE, "update", GroupStateTimeout.NoTimeout)
    return (out.writeStream.outputMode("update").foreachBatch(_append_epoch(changes_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_attempt_ledger(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The ledger: each request's rows from its highest emitted version."""
    changes = spark.read.parquet(changes_dir)
    latest = changes.groupBy("pipeline_id").agg(F.max("version").alias("version"))
    return changes.join(latest, ["pipeline_id", "version"], "left_semi").drop("version", "epoch")


# Daily fix usage -----------------------------------------------------------------

def daily_fix_usage_stream(attempts: DataFrame, state_dir: str):
    """Start the stream of attempt commits, repeats within a batch dropped; returns the query."""
    return changelog_stream(attempts, state_dir, lambda batch: batch.select("repo_id", "commit_sha", "committed_at").distinct())


def merge_fixes(attempts: DataFrame) -> DataFrame:
    """Each commit of a repository once, at its earliest time."""
    return attempts.groupBy("repo_id", "commit_sha").agg(F.min("committed_at").alias("committed_at"))


def read_daily_fix_usage(spark: SparkSession, state_dir: str) -> DataFrame:
    """Attempts per repository and UTC day, each commit counted once however often it arrived."""
    return (merge_fixes(read_changes(spark, state_dir)).groupBy("repo_id", F.to_date("committed_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts")))
