"""Ingestion: clean snapshots, flattened job results, numbered log lines,
normalised run events, record contracts and the agent's JSON service log.

Each function is a pure DataFrame transformation; the matching ``write_*``
helpers in :mod:`runwright.sources.sinks` publish the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_STATUSES = ["queued", "in_progress", "completed"]
RUN_CONCLUSIONS = ["success", "failure", "cancelled", "skipped"]


def ingest_repo_snapshot(repo_files: DataFrame) -> DataFrame:
    """Clean file table: file rows only, one per (repo_id, ref, path).

    Rows equal in (repo_id, ref, path) are copies, so keeping any one of them
    is exact.  Paths and refs are kept byte for byte.
    """
    return (repo_files.where(F.col("kind") == "file")
            .select("repo_id", "ref", "path", "content", "size_bytes")
            .dropDuplicates(["repo_id", "ref", "path"]))


def latest_run_jobs(run_jobs: DataFrame) -> DataFrame:
    """The current fetch per run: the one with the greatest fetched_at.

    ``max_by`` aggregates partially on the map side, so a run fetched twice
    ships one jobs array, not two.
    """
    return run_jobs.groupBy("run_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("jobs", "fetched_at").alias("jobs"))


def flatten_run_steps(latest_jobs: DataFrame) -> DataFrame:
    """One row per step of each job, with 1-based job and step positions.

    A NULL job element keeps its position but gives no row; a job with NULL
    or empty steps gives one row whose step fields are NULL.
    """
    jobs = (latest_jobs.select("run_id", "fetched_at", F.posexplode("jobs").alias("jpos", "job"))
            .where(F.col("job").isNotNull()))
    steps = jobs.select("run_id", "fetched_at", "jpos", "job",
                        F.posexplode_outer("job.steps").alias("spos", "step"))
    return steps.select(
        "run_id", "fetched_at",
        (F.col("jpos") + 1).cast("int").alias("job_no"),
        F.col("job.job_id").alias("job_id"),
        F.col("job.name").alias("job_name"),
        F.col("job.conclusion").alias("job_conclusion"),
        (F.col("spos") + 1).cast("int").alias("step_no"),
        F.col("step.number").alias("step_number"),
        F.col("step.name").alias("step_name"),
        F.col("step.conclusion").alias("step_conclusion"),
        F.col("step.error_text").alias("error_text"))


def ingest_run_jobs(run_jobs: DataFrame) -> DataFrame:
    """Latest fetch per run, flattened to one row per step."""
    return flatten_run_steps(latest_run_jobs(run_jobs))


def latest_logs(run_logs: DataFrame) -> DataFrame:
    """The current log per (run_id, job_name): the greatest fetched_at."""
    return run_logs.groupBy("run_id", "job_name").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("log_text", "fetched_at").alias("log_text"))


def ingest_run_logs(run_logs: DataFrame) -> DataFrame:
    """Numbered log lines of each job's latest fetch.

    Lines split at line feeds; one carriage return before a line feed is
    dropped; a trailing empty piece after a final line feed is not a line and
    an empty log has no lines.
    """
    logs = latest_logs(run_logs)
    body = F.regexp_replace(F.col("log_text"), "\r\n", "\n")
    body = F.regexp_replace(body, "\n\\z", "")
    lines = F.when(F.col("log_text") == "", F.array()).otherwise(F.split(body, "\n", -1))
    return logs.select("run_id", "job_name", "fetched_at",
                       F.posexplode(lines).alias("pos", "text")).select(
        "run_id", "job_name", "fetched_at", (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def apply_retention(run_logs: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Keep log rows fetched within ``days`` days before ``as_of`` (inclusive at both ends).

    ``as_of`` defaults to the greatest fetched_at in the table, evaluated once
    as a scalar subquery.
    """
    if as_of is None:
        as_of_col = run_logs.agg(F.max("fetched_at")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    lower = as_of_col - F.expr(f"INTERVAL {days * 24} HOURS")
    return (run_logs.where((F.col("fetched_at") >= lower) & (F.col("fetched_at") <= as_of_col))
            .select("run_id", "job_name", "fetched_at", "log_text"))


def scan_run_events(run_events: DataFrame) -> DataFrame:
    """Run records, one per distinct event: start is created_at; completion only once completed."""
    ev = run_events.dropDuplicates(["event_id"])
    return ev.select(
        "event_id", "run_id", "repo_id", "workflow_id", "run_number", "head_branch", "head_sha",
        "status", "conclusion", "html_url",
        F.col("created_at").alias("started_at"),
        F.when(F.col("status") == "completed", F.col("updated_at")).alias("completed_at"),
        "updated_at")


def required(col: str) -> tuple[str, F.Column]:
    """Rule: the field must not be NULL."""
    return (f"{col}_missing", F.col(col).isNull())


def in_domain(col: str, values: list[str], nullable: bool = True) -> tuple[str, F.Column]:
    """Rule: the field is one of ``values`` (exact comparison); NULL allowed when ``nullable``."""
    c = F.col(col)
    bad = c.isNotNull() & ~c.isin(*values)
    return (f"{col}_domain", (bad if nullable else c.isNull() | bad))


def in_range(col: str, low: float, high: float) -> tuple[str, F.Column]:
    """Rule: a non-NULL value lies in [low, high]."""
    c = F.col(col)
    return (f"{col}_range", c.isNotNull() & ~c.between(low, high))


def check_records(df: DataFrame, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """Add ``reasons`` (sorted codes of the violated rules) and ``accepted`` (no violation).

    Each check is (code, predicate true when the row violates it).  Rules are
    plain column expressions, so checking is one narrow projection.
    """
    arr = F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(code)) for code, bad in checks])
    reasons = F.array_sort(F.array_compact(arr))
    return df.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def run_event_checks() -> list[tuple[str, F.Column]]:
    """The run record contract: status and conclusion domains, conclusion only once completed,
    and no update before the run's start."""
    return [
        in_domain("status", RUN_STATUSES, nullable=False),
        in_domain("conclusion", RUN_CONCLUSIONS),
        ("conclusion_early", F.col("conclusion").isNotNull()
         & ~F.coalesce(F.col("status") == "completed", F.lit(False))),
        ("time_order", F.col("updated_at") < F.col("created_at")),
    ]


def enforce_contracts(run_events: DataFrame) -> DataFrame:
    """Check each distinct event against the run record contract.

    ``reasons`` is the sorted list of violated rules; an event is accepted when
    it has none.  Comparisons are exact.
    """
    ev = run_events.dropDuplicates(["event_id"])
    return check_records(ev.select("event_id", "run_id", "status", "conclusion", "created_at",
                                   "updated_at"), run_event_checks())


def workflow_checks() -> list[tuple[str, F.Column]]:
    """The workflow record contract."""
    return [required(c) for c in ["workflow_id", "repo_id", "filename", "path", "content"]] + [
        in_range("confidence", 0.0, 1.0),
        ("path_outside_workflows",
         ~F.coalesce(F.col("path").startswith(".github/workflows/"), F.lit(False))),
        ("generated_without_time", F.col("confidence").isNotNull() & F.col("generated_at").isNull()),
    ]


def enforce_workflow_contracts(workflows: DataFrame) -> DataFrame:
    """Check workflow records: required fields, confidence in [0, 1], path, generation time."""
    return check_records(workflows.select("workflow_id", "repo_id", "filename", "path", "content",
                                          "confidence", "generated_at"),
                         workflow_checks()).select("workflow_id", "repo_id", "accepted", "reasons")


def list_files(repo_files: DataFrame, prefix: str | None = None, ref: str | None = None) -> DataFrame:
    """File rows (not directories) at any depth under ``prefix`` and on ``ref``.

    Both conditions are simple predicates that Spark pushes into the Parquet
    scan.
    """
    files = ingest_repo_snapshot(repo_files)
    if ref is not None:
        files = files.where(F.col("ref") == ref)
    if prefix:
        files = files.where(F.col("path").startswith(prefix.rstrip("/") + "/"))
    return files


def _json_string(v: F.Column, key: str) -> F.Column:
    field = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(v, f"$.{key}", "string"))


SERVICE_LOG_KEYS = ["event", "logger", "level", "timestamp"]


def parse_service_log(service_log: DataFrame) -> DataFrame:
    """Parse every line as JSON; ``obj`` is NULL unless the line is a JSON object."""
    v = F.try_parse_json(F.col("line"))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    return service_log.select("source_file", "line_no", "line",
                              F.when(is_obj, v).alias("obj"))


def import_service_logs(service_log: DataFrame) -> DataFrame:
    """Typed events from the JSON lines that are objects; see :func:`service_log_quarantine`."""
    parsed = parse_service_log(service_log).where(F.col("obj").isNotNull())
    obj = F.col("obj")
    rest = F.variant_get(obj, "$", "map<string,variant>")
    extra = F.map_filter(rest, lambda k, _v: ~k.isin(*SERVICE_LOG_KEYS))
    extra_json = F.to_json(extra)
    ts_text = _json_string(obj, "timestamp")
    return parsed.select(
        "source_file", "line_no",
        _json_string(obj, "event").alias("event"),
        _json_string(obj, "logger").alias("logger"),
        _json_string(obj, "level").alias("level"),
        # a bare time of day would be taken as today's
        F.when(ts_text.rlike("^\\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_timestamp(ts_text)).alias("ts"),
        extra_json.alias("extra"))


def service_log_quarantine(service_log: DataFrame) -> DataFrame:
    """Lines that are empty, truncated, plain text, or JSON but not an object."""
    return (parse_service_log(service_log).where(F.col("obj").isNull())
            .select("source_file", "line_no", "line"))


def upsert_files(repo_files: DataFrame, commits: DataFrame, workflows: DataFrame) -> DataFrame:
    """Apply committed workflow files to the snapshot, creating or replacing by key.

    A commit naming a known workflow puts that workflow's content at
    (commit repo, ref = branch_name, workflow path); per key the latest commit
    wins, ties by greater commit_sha.  Changes are reduced to one row per key
    with a partial ``max_by`` before a full outer join with the clean base.
    """
    base = ingest_repo_snapshot(repo_files)
    wf = workflows.select("workflow_id", F.col("path").alias("path"), "content")
    changes = (commits.select("repo_id", "commit_sha", "workflow_id", F.col("branch_name").alias("ref"),
                              "committed_at")
               .where(F.col("workflow_id").isNotNull())
               .join(wf, "workflow_id")
               .groupBy("repo_id", "ref", "path")
               .agg(F.max_by("content", F.struct("committed_at", "commit_sha")).alias("new_content")))
    j = base.join(changes, ["repo_id", "ref", "path"], "full_outer")
    is_change = F.col("new_content").isNotNull()
    return j.select(
        "repo_id", "ref", "path",
        F.when(is_change, F.col("new_content")).otherwise(F.col("content")).alias("content"),
        F.when(is_change, F.octet_length("new_content").cast("long")).otherwise(F.col("size_bytes"))
        .alias("size_bytes"),
        is_change.alias("changed"))
