"""Publishing jobs: compute a result and write it with the sinks in
:mod:`runwright.sources.sinks`.

Each takes ``(spark, tables_dir, out_dir)`` and returns the folders it wrote.
Replaced tables get a new version folder (the one being read is never
overwritten); appended tables skip keys already present, so re-running a
job writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from runwright.functions.payloads import with_faults
from runwright.operators import audit as A
from runwright.operators import report as T
from runwright.plans import agent, fleet, runs
from runwright.plans.runs import _t
from runwright.sources import ingest as ING
from runwright.sources import requests as Q
from runwright.sources.log_store import LogStore
from runwright.sources.sinks import append_new, split_by, write_version


def _dir(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def publish_snapshot(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Clean file snapshot as a new version."""
    return write_version(spark, out_dir, {"repo_files": runs.ingest_repo_snapshot(spark, tables_dir)})


def publish_upserted_snapshot(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Snapshot with committed workflow files applied, as a new version."""
    return write_version(spark, out_dir, {"repo_files": agent.upsert_files(spark, tables_dir)})


def publish_run_steps(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """The run_steps table (latest fetch per run replaces earlier ones)."""
    return write_version(spark, out_dir, {"run_steps": runs.ingest_run_jobs(spark, tables_dir)})


def publish_log_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """The numbered log lines table (latest fetch per job)."""
    return write_version(spark, out_dir, {"log_lines": runs.ingest_run_logs(spark, tables_dir)})


def publish_retained_logs(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """The store of run logs rolled forward by all new dates; expired ones leave it."""
    store = LogStore(spark, _dir(out_dir, "run_logs"))
    store.load(_t(spark, tables_dir).run_logs)
    return {"run_logs": store.folder}


def publish_job_payloads(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Received job results that fit the declared layout, as text, and the rejected ones with their reasons."""
    checked = with_faults(_t(spark, tables_dir).job_payloads).withColumn("accepted", F.size("reasons") == 0)
    return write_version(spark, out_dir, split_by(checked, "accepted", "job_payloads", "job_payload_rejects"))


def publish_event_contract(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Accepted and rejected run events, every event in exactly one of them."""
    checked = ING.enforce_contracts(_t(spark, tables_dir).run_events)
    return write_version(spark, out_dir, split_by(checked, "accepted", "events_accepted", "events_rejected"))


def publish_service_logs(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Parsed service-log events and the quarantined lines."""
    lines = _t(spark, tables_dir).service_log
    return write_version(spark, out_dir, {"service_events": ING.import_service_logs(lines),
                                          "service_quarantine": ING.service_log_quarantine(lines)})


def publish_audit(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """One validation row per workflow and the long-form findings."""
    parsed = A.parse_workflows(_t(spark, tables_dir).workflows)
    return write_version(spark, out_dir, {"validations": fleet.audit_workflow_corpus(spark, tables_dir),
                                          "findings": A.findings(parsed)})


def publish_profiles(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Profiles of resolved requests (replaced) and rejected requests with reasons."""
    t = _t(spark, tables_dir)
    rejected = Q.resolve_repos(t.pipelines, t.repos).where(F.col("status") != "resolved").select(
        "pipeline_id", "status")
    return write_version(spark, out_dir, {"profiles": agent.profile_fleet(spark, tables_dir), "rejected_requests": rejected})


def append_audit_trail(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Append new stage rows to the audit table; re-running adds nothing."""
    trail = T.audit_trail(_t(spark, tables_dir).agent_audit, by_seq=True)
    return {"audit_trail": append_new(spark, trail, _dir(out_dir, "audit_trail"),
                                      ["pipeline_id", "seq"])}


def append_branches(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Append newly named work branches; existing ones are never rewritten."""
    branches = agent.register_branches(spark, tables_dir)
    return {"branches": append_new(spark, branches, _dir(out_dir, "branches"),
                                   ["repo_id", "branch_name"])}


def publish_shredded_workflows(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Parse every workflow once and write the document, job, step and matrix-axis tables."""
    parsed = A.parse_workflows(_t(spark, tables_dir).workflows).persist()
    out = write_version(spark, out_dir, {
        "workflow_documents": A.shredded_documents(parsed),
        "workflow_jobs": A.shredded_jobs(parsed),
        "workflow_steps": A.shredded_steps(parsed),
        "workflow_matrix_axes": A.shredded_matrix_axes(parsed),
    })
    parsed.unpersist()
    return out
