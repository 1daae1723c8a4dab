"""Jobs over repository snapshots and workflow documents: profiling,
templates, generation, audit, risk and policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.operators import audit as A
from runwright.operators import generate as G
from runwright.operators import profile as P
from runwright.operators import runs as R
from runwright.plans.runs import _t
from runwright.sources.tables import Tables


def _profiles(t: Tables) -> DataFrame:
    return P.profile_repos(t.repos, t.repo_files)


def repo_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Presence flags of each repository's tree at its default branch."""
    t = _t(spark, tables_dir)
    m = P.markers_at(P.default_refs(t.repos), t.repo_files, count_files=True)
    return m.select("repo_id", F.col("files").cast("long").alias("files"), *P.MARKER_COLUMNS)


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary language of each repository."""
    return _profiles(_t(spark, tables_dir)).select("repo_id", "language")


def detect_package_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package manager of each repository."""
    return _profiles(_t(spark, tables_dir)).select("repo_id", "language", "package_manager")


def detect_dependency_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependency manifest of each repository."""
    return _profiles(_t(spark, tables_dir)).select("repo_id", "language", "dependencies_file")


def detect_build_tool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build tool of each repository."""
    return _profiles(_t(spark, tables_dir)).select("repo_id", "language", "build_tool")


def detect_python_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Python version of each Python repository."""
    p = _profiles(_t(spark, tables_dir))
    return p.where(F.col("language") == "python").select("repo_id", "language_version")


def detect_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each repository has tests."""
    return _profiles(_t(spark, tables_dir)).select("repo_id", "language", "has_tests")


def detect_test_framework(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test framework of each Python repository."""
    p = _profiles(_t(spark, tables_dir))
    return p.where(F.col("language") == "python").select("repo_id", "test_framework")


def detect_linter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each repository has a linter configured."""
    return _profiles(_t(spark, tables_dir)).select("repo_id", "language", "has_linter")


def extract_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scripts of every root package.json."""
    t = _t(spark, tables_dir)
    return P.extract_scripts(t.repos, t.repo_files)


def lookup_file_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content of the manifests profiling reads, per repository."""
    t = _t(spark, tables_dir)
    return P.lookup_file_content(t.repos, t.repo_files)


def _templated(t: Tables) -> DataFrame:
    return G.assign_templates(_profiles(t))


def assign_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template variant and family of each repository."""
    return _templated(_t(spark, tables_dir)).select("repo_id", "language", "template", "family")


def plan_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered steps of each repository's generated workflow."""
    return G.plan_steps(_templated(_t(spark, tables_dir)))


def plan_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime versions each repository's workflow builds on."""
    return G.plan_matrix(_templated(_t(spark, tables_dir)))


def generate_workflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rendered workflow document per repository at its default branch."""
    t = _t(spark, tables_dir)
    templated = _templated(t).withColumnRenamed("ref", "branch")
    return G.generate_workflows(templated)


# Audit ---------------------------------------------------------------------

def _parsed(t: Tables) -> DataFrame:
    return A.parse_workflows(t.workflows)


def shred_workflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job table of every parsable workflow with a jobs mapping."""
    return A.shredded_jobs(_parsed(_t(spark, tables_dir)))


def check_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflow documents over the size limit."""
    return A.check_size(_t(spark, tables_dir).workflows)


def check_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structure errors of each parsable workflow."""
    return A.check_structure(_parsed(_t(spark, tables_dir)))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflows whose text looks like it holds an inline secret."""
    return A.scan_secrets(_t(spark, tables_dir).workflows)


def find_forbidden_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflows using a deny-listed action."""
    return A.find_forbidden_actions(_t(spark, tables_dir).workflows)


def find_forbidden_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflows containing a deny-listed shell command."""
    return A.find_forbidden_commands(_t(spark, tables_dir).workflows)


def find_dangerous_shell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workflows that evaluate variables or run downloaded code."""
    return A.find_dangerous_shell(_t(spark, tables_dir).workflows)


def _jobs(t: Tables) -> DataFrame:
    return A.shredded_jobs(_parsed(t))


def find_write_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs with write access to contents or packages."""
    return A.find_write_permissions(_jobs(_t(spark, tables_dir)))


def find_uncached_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs without a dependency cache step."""
    return A.find_uncached_jobs(_jobs(_t(spark, tables_dir)))


def find_missing_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs without a timeout."""
    return A.find_missing_timeouts(_jobs(_t(spark, tables_dir)))


def find_large_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose matrix expands to more than ten combinations."""
    return A.find_large_matrices(_jobs(_t(spark, tables_dir)))


def _audited(t: Tables) -> DataFrame:
    return A.audit_workflows(_parsed(t))


def audit_workflow_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit verdict per workflow."""
    return _audited(_t(spark, tables_dir)).select(
        "workflow_id", "syntax_ok", "on_is_bare", "errors", "security_issues", "warnings",
        "is_valid")


def change_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each workflow as a change: file touched and lines added."""
    return A.change_stats(_t(spark, tables_dir).workflows)


def score_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk score and category of each generated workflow."""
    return A.score_risk(_audited(_t(spark, tables_dir)))


def approval_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval reason of each generated workflow."""
    risk = A.with_risk(_audited(_t(spark, tables_dir)))
    return A.approval_queue(risk.where(F.col("confidence").isNotNull()))


def gate_by_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence tier of each generated workflow."""
    return A.gate_by_policy(_audited(_t(spark, tables_dir)))


def security_exposure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security findings and runs of flagged workflows per repository."""
    t = _t(spark, tables_dir)
    return A.security_exposure_report(_parsed(t), t.run_events)


def fleet_ci_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One CI health row per repository."""
    t = _t(spark, tables_dir)
    return A.fleet_ci_health(t.repos, R.run_state(t.run_events), _audited(t))


def workflow_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form audit findings: one row per finding with rule, severity, job and ordinal."""
    return A.findings(_parsed(_t(spark, tables_dir)))
