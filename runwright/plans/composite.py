"""End-to-end jobs: generate-and-propose, patch-and-heal, escalation, request
summaries, model work queues and strategy confidence learning.

These chain the operators of the other plans.  Their outputs are records a
data team publishes (commits, pull requests, patches, escalations); the
exact wording of messages is ours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwright.functions import rules
from runwright.operators import audit as A
from runwright.operators import generate as G
from runwright.operators import profile as P
from runwright.operators import remediate as H
from runwright.operators import report as T
from runwright.operators import runs as R
from runwright.operators import triage as TR
from runwright.operators.asof import next_match
from runwright.plans.runs import _t
from runwright.session import shared
from runwright.sources import requests as Q
from runwright.sources.tables import Tables

AGENT_BRANCH_PREFIX = "agent/ci-"
MODEL_STRATEGIES = ["python_dependency", "node_dependency", "llm_analysis"]
MODEL_EXCERPT_MIN = 50


def _pct(x: Column) -> Column:
    return F.concat(F.format_number(F.bround(x * 100, 0), 0), F.lit("%"))


def commit_message(language: Column, package_manager: Column, has_tests: Column,
                   has_linter: Column, confidence: Column) -> Column:
    """Multi-line message of a workflow commit; absent facts are left out."""
    return F.concat_ws(
        "\n",
        F.concat(F.lit("feat: Add CI workflow for "), F.coalesce(language, F.lit("unknown")),
                 F.lit(" project")),
        F.lit(""), F.lit("Generated by the CI fleet agent"), F.lit(""),
        F.concat(F.lit("- Language: "), F.coalesce(language, F.lit("unknown"))),
        F.when(package_manager.isNotNull(), F.concat(F.lit("- Package Manager: "), package_manager)),
        F.when(has_tests, F.lit("- Tests: Included")),
        F.when(has_linter, F.lit("- Linting: Enabled")),
        F.when(confidence.isNotNull(), F.concat(F.lit("- Confidence: "), _pct(confidence))))


def patch_commit_message(description: Column, attempt: Column) -> Column:
    return F.concat(F.lit("fix: "), description, F.lit("\n\nHealing attempt #"), attempt.cast("string"))


# Generation and proposals ---------------------------------------------------

def _requests(t: Tables) -> DataFrame:
    """Resolved generating requests: generate-only or full, not dry runs."""
    r = Q.resolve_repos(t.pipelines, t.repos)
    return r.where((F.col("status") == "resolved") & F.col("mode").isin("generate-only", "full")
                   & ~F.col("dry_run"))


def _generated(t: Tables, wanted: DataFrame) -> DataFrame:
    """Profile, template, render, audit and risk-score one workflow per wanted (repo_id, ref)."""
    wanted = wanted.join(t.repos.select("repo_id", "owner", "name"), "repo_id")
    prof = G.assign_templates(P.detect(P.markers_at(wanted, t.repo_files)))
    wf = G.generate_workflows(prof.withColumnRenamed("ref", "branch")).join(
        prof.select("repo_id", F.col("ref").alias("branch"), "owner", "name", "package_manager",
                    "has_tests", "has_linter"), ["repo_id", "branch"])
    keep = ["branch", "language", "template", "owner", "name", "package_manager", "has_tests",
            "has_linter", "generator_model", "filename"]
    return _scored(wf.withColumn("workflow_id", F.xxhash64("repo_id", "branch")), keep)


def _scored(wf: DataFrame, keep: list[str]) -> DataFrame:
    """Verdict and risk of every workflow text."""
    audited = A.audit_workflows(A.parse_workflows(wf, keep=keep))
    nl = A.newline_count(F.col("content"))
    score = A.risk_score(F.col("confidence"), F.col("warnings"), nl, F.col("security_issues"))
    return (audited.withColumn("risk_score", score.cast("double"))
            .withColumn("risk_category", A.risk_category(score)))


def pr_body(written: Column | None = None) -> Column:
    """Pull-request description: a written one or a list of features and configuration, then warnings and risk."""
    listed = F.concat_ws(
        "\n",
        F.lit("## Automated CI workflow"), F.lit(""),
        F.concat(F.lit("Adds a CI workflow for this "), F.col("language"), F.lit(" project.")),
        F.lit(""), F.lit("### Included"),
        F.when(F.col("has_linter"), F.lit("- Linting")),
        F.when(F.col("has_tests"), F.lit("- Tests")),
        F.lit("- Build"), F.when(F.contains("content", F.lit("matrix:")), F.lit("- Matrix builds")),
        F.when(F.contains("content", F.lit("actions/cache")), F.lit("- Dependency caching")), F.lit(""),
        F.lit("### Configuration"),
        F.concat(F.lit("- Language: "), F.col("language")),
        F.concat(F.lit("- Package manager: "), F.coalesce("package_manager", F.lit("N/A"))),
        F.concat(F.lit("- Confidence: "), _pct(F.col("confidence"))))
    return F.concat_ws(
        "\n", listed if written is None else F.coalesce(written, listed), F.lit(""),
        F.concat(F.lit("Warnings: "), F.col("warnings").cast("string")),
        F.concat(F.lit("Risk level: "), F.upper("risk_category")),
        F.concat(F.lit("Risk score: "), F.format_number(F.bround("risk_score", 2), 2)))


def _request_answers(t: Tables) -> DataFrame:
    """Latest usable model answers per request: a workflow and a proposal description, NULL without one.

    An answer without a readable time is the earliest; of answers from one
    moment the greatest request_id counts.
    """
    m = T.merge_model_responses(t.model_responses.where(F.col("purpose").isin("workflow", "pr_description")))
    at = F.col("created_at").try_cast("timestamp").alias("at")
    m = m.where("usable").join(t.model_responses.select("request_id", at), "request_id")
    latest = lambda purpose: F.max_by(F.when(F.col("purpose") == purpose, F.struct("request_id", "extracted")),
                                      F.when(F.col("purpose") == purpose, F.struct("at", "request_id")))
    return (m.groupBy("pipeline_id").agg(latest("workflow").alias("w"), latest("pr_description").alias("d"))
            .select("pipeline_id", F.col("w.request_id").alias("workflow_request_id"), F.col("w.extracted").alias("model_workflow"),
                    F.col("d.request_id").alias("description_request_id"), F.col("d.extracted").alias("model_body")))


def generate_and_propose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate, audit and score a workflow per generating request; propose the valid ones.

    One row per request: its branch, commit message and pull request (title,
    head, base, body, status 'open'), or the reason nothing was proposed.  A
    usable model answer replaces the request's workflow or description.
    """
    t = _t(spark, tables_dir)
    req = _requests(t).withColumn("branch_name", Q.branch_name(F.col("started_at")))
    wanted = req.select("repo_id", F.col("branch").alias("ref")).distinct()
    g = _generated(t, wanted)
    j = req.join(g.withColumnRenamed("branch", "ref"),
                 (req["repo_id"] == g["repo_id"]) & (req["branch"] == F.col("ref"))).drop(g["repo_id"])
    answers = _request_answers(t)
    written = _scored(answers.where("model_workflow is not null").select(
        "pipeline_id", F.xxhash64("pipeline_id").alias("workflow_id"), F.col("model_workflow").alias("content"),
        F.lit(G.CUSTOM_COMMANDS_CONFIDENCE).alias("confidence")), ["pipeline_id"])
    verdict = ["content", "confidence", "is_valid", "errors", "warnings", "security_issues", "risk_score", "risk_category"]
    j = (j.join(written.select("pipeline_id", F.struct(*verdict).alias("written")), "pipeline_id", "left")
         .join(answers.select("pipeline_id", "model_body"), "pipeline_id", "left")
         .withColumns({c: F.coalesce(F.col(f"written.{c}"), F.col(c)) for c in verdict}))
    msg = commit_message(F.col("language"), F.col("package_manager"), F.col("has_tests"),
                         F.col("has_linter"), F.col("confidence"))
    proposed = F.col("is_valid") & ~F.col("no_pr")
    return j.select(
        "pipeline_id", "repo_id", "branch_name", F.col("branch").alias("base"), "mode", "language",
        "template", "path", "content", "confidence", "is_valid", "errors", "warnings",
        "security_issues", "risk_score", "risk_category", F.lit(True).alias("requires_approval"),
        F.when(F.col("is_valid"), msg).alias("commit_message"),
        F.when(proposed, F.concat(F.lit("ci: add CI workflow for "), F.col("owner"), F.lit("/"),
                                  F.col("name"))).alias("pr_title"),
        F.when(proposed, pr_body(F.col("model_body"))).alias("pr_body"),
        F.when(proposed, F.lit("open")).alias("pr_status"),
        F.when(~F.col("is_valid"), "invalid_workflow").when(F.col("no_pr"), "no_pr")
        .alias("not_proposed_reason"))


def model_assisted_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model answers each generating request uses, and whether its workflow is proposed.

    A model's workflow is only used for repositories with scripts of their own,
    which templates cannot know.  One that fails the audit is not proposed and
    not replaced by the template.
    """
    t = _t(spark, tables_dir)
    req = _requests(t).select("pipeline_id", "repo_id", "branch", "no_pr")
    answers = shared(_request_answers(t))
    asked = req.join(answers.where("workflow_request_id is not null"), "pipeline_id")
    wanted = asked.select("repo_id", F.col("branch").alias("ref")).distinct()
    scripted = (P.detect(P.markers_at(wanted, t.repo_files)).where(F.size("custom_commands") > 0)
                .select("repo_id", F.col("ref").alias("branch")))
    written = shared(asked.join(scripted, ["repo_id", "branch"], "left_semi").select("pipeline_id", "workflow_request_id", "model_workflow"))
    verdicts = A.audit_workflows(A.parse_workflows(written.select(
        "pipeline_id", F.xxhash64("pipeline_id").alias("workflow_id"), F.col("model_workflow").alias("content")), keep=["pipeline_id"]))
    proposed = ~F.coalesce("no_pr", F.lit(False)) & F.coalesce("model_valid", F.lit(True))
    return (req.join(written, "pipeline_id", "left")
            .join(verdicts.select("pipeline_id", F.col("is_valid").alias("model_valid")), "pipeline_id", "left")
            .join(answers.select("pipeline_id", "description_request_id"), "pipeline_id", "left")
            .withColumn("proposed", proposed)
            .select("pipeline_id", "repo_id", "workflow_request_id", "model_workflow", "model_valid", "proposed",
                    F.when(F.col("proposed"), F.col("description_request_id")).alias("description_request_id")))


def change_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbox of pull requests for the valid generated workflows of agent commits.

    Each repository with an agent workflow commit gets the workflow generated
    for its default branch; valid ones become a pull request from the
    commit's branch.
    """
    t = _t(spark, tables_dir)
    wf_commits = (t.commits.where(F.col("workflow_id").isNotNull()
                                  & F.col("branch_name").startswith(AGENT_BRANCH_PREFIX))
                  .groupBy("repo_id", "branch_name")
                  .agg(F.min("committed_at").alias("committed_at")))
    wanted = P.default_refs(t.repos).select("repo_id", "ref")
    g = _generated(t, wanted).where(F.col("is_valid"))
    j = wf_commits.join(g, "repo_id")
    return j.select(
        "repo_id", F.col("branch_name").alias("head"), F.col("branch").alias("base"),
        F.concat(F.lit("ci: add CI workflow for "), F.col("owner"), F.lit("/"), F.col("name"))
        .alias("title"), pr_body().alias("body"), F.lit("open").alias("status"),
        "risk_category", "risk_score")


def commit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One commit record per generated workflow commit and per healing patch.

    Workflow commits carry the templated multi-line message of the repository
    profile; patch commits name their fix and attempt number.
    """
    t = _t(spark, tables_dir)
    wf_commits = (t.commits.dropDuplicates(["repo_id", "commit_sha"])
                  .where(F.col("workflow_id").isNotNull()
                         & H.attempt_number(F.col("commit_message")).isNull()))
    prof = P.profile_repos(t.repos, t.repo_files).select(
        "repo_id", "language", "package_manager", "has_tests", "has_linter")
    wf = t.workflows.select("workflow_id", "path", F.coalesce("confidence", F.lit(1.0)).alias("confidence"))
    gen = (wf_commits.join(wf, "workflow_id").join(prof, "repo_id", "left")
           .select("repo_id", "branch_name", "pipeline_id", "commit_sha",
                   F.lit("workflow").alias("kind"), F.array("path").alias("files"),
                   commit_message(F.col("language"), F.col("package_manager"), F.col("has_tests"),
                                  F.col("has_linter"), F.col("confidence")).alias("message")))
    patches = _numbered(_patches(t)).where(F.col("attempt_number").isNotNull())
    pat = patches.select(
        "repo_id", F.col("head_branch").alias("branch_name"), F.lit(None).cast("string").alias("pipeline_id"),
        F.lit(None).cast("string").alias("commit_sha"), F.lit("patch").alias("kind"),
        "files_modified",
        patch_commit_message(F.col("description"), F.col("attempt_number")).alias("message"))
    return gen.unionByName(pat.withColumnRenamed("files_modified", "files"))


# Healing --------------------------------------------------------------------

DESCRIPTIONS = {
    "gradle_permission": "Add execute permission to gradlew",
    "test_failure_gradle": "Continue after test failures",
    "python_build_failure": "Remove build step",
    "java_version": "Pin Java 17",
}


def _branch_pipelines(t: Tables) -> DataFrame:
    return (t.commits.where(F.col("pipeline_id").isNotNull())
            .select("repo_id", "branch_name", "pipeline_id").distinct())


def _model_patches(t: Tables) -> DataFrame:
    """Usable model patch answers per (repo_id, branch), latest answer first."""
    m = T.merge_model_responses(t.model_responses.where(F.col("purpose") == "patch"))
    m = m.where(F.col("usable")).join(t.model_responses.select("request_id", "created_at"), "request_id")
    return (m.join(_branch_pipelines(t), "pipeline_id")
            .groupBy("repo_id", F.col("branch_name").alias("head_branch"))
            .agg(F.max_by("extracted", F.struct("created_at", "request_id")).alias("model_text")))


def _patches(t: Tables) -> DataFrame:
    """Patch of each failed run's workflow, from the rule of its strategy or a model answer."""
    runs = shared(R.run_state(t.run_events))
    primary = TR.primary_of_runs(runs, t.run_jobs)
    p = TR.select_strategies(TR.with_excerpts(primary, TR.log_excerpts(t.run_logs)))
    p = p.join(runs.select("run_id", "workflow_id", "head_branch", "started_at"), "run_id")
    wf = t.workflows.select("workflow_id", "path", F.col("content").alias("original"))
    p = p.join(wf, "workflow_id").join(_model_patches(t), ["repo_id", "head_branch"], "left")
    s, orig = F.col("strategy"), F.col("original")
    wants_model = (s.isin(*MODEL_STRATEGIES)
                   | ((s == "test_failure_gradle") & (F.length("excerpt") > MODEL_EXCERPT_MIN)))
    use_model = wants_model & F.col("model_text").isNotNull()
    rule = (F.when(s == "gradle_permission", H.patch_gradle_permission(orig))
            .when(s == "test_failure_gradle", H.patch_test_flags(orig))
            .when(s == "python_build_failure", H.patch_remove_build_step(orig))
            .when(s == "java_version", H.patch_java_version(orig)))
    source = F.when(use_model, "model").when(rule.isNotNull(), "rule").otherwise("none")
    content = F.when(use_model, F.col("model_text")).otherwise(rule)
    conf = (F.when(use_model, rules.PATCH_CONFIDENCE["model"])
            .when(s == "gradle_permission", rules.PATCH_CONFIDENCE["gradle_permission"])
            .when(s == "test_failure_gradle", rules.PATCH_CONFIDENCE["test_failure_gradle"])
            .when(s == "python_build_failure", rules.PATCH_CONFIDENCE["python_build_failure"])
            .when(s == "java_version", rules.PATCH_CONFIDENCE["java_version"]))
    desc = F.coalesce(F.when(use_model, F.lit("Apply model-suggested fix")), *[F.when(s == k, F.lit(v)) for k, v in DESCRIPTIONS.items()],
                      F.lit("Apply model-suggested fix"))
    return p.select(
        "run_id", "repo_id", "workflow_id", "head_branch", "started_at", "failure_type",
        "strategy", "fix_type", "strategy_confidence", source.alias("patch_source"),
        content.alias("content"), F.when(content.isNotNull(), F.array("path")).alias("files_modified"),
        F.when(content.isNotNull(), conf).alias("confidence"),
        F.when(content.isNotNull(), desc).alias("description"),
        F.coalesce(content != orig, F.lit(False)).alias("changed"))


def _numbered(patches: DataFrame) -> DataFrame:
    """Patches on agent branches with their attempt number, NULL where nothing is committed.

    Only a changed workflow is an attempt, and a branch has no more of them than the budget.
    """
    w = (Window.partitionBy("repo_id", "head_branch").orderBy("started_at", "run_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    n = F.sum(F.col("changed").cast("int")).over(w).cast("int")
    return (patches.where(F.col("head_branch").startswith(AGENT_BRANCH_PREFIX)).withColumn("attempt_number", n)
            .withColumn("attempt_number", F.when(F.col("changed") & (F.col("attempt_number") <= rules.MAX_HEALING_ATTEMPTS),
                                                 F.col("attempt_number"))))


def generate_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patched workflow, files, confidence and description for each failed run."""
    return _patches(_t(spark, tables_dir)).drop("started_at")


def heal_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full healing pass over failed runs on agent branches.

    Per failed run: strategy and patch, the patch re-validated, the commit
    message with its attempt number, the next run on the branch and whether
    the request is escalated (budget of three attempts spent or no patch).
    """
    t = _t(spark, tables_dir)
    p = _numbered(_patches(t))
    audited = A.audit_workflows(A.parse_workflows(
        p.select(F.col("run_id").alias("workflow_id"), F.coalesce("content", F.lit("")).alias("content"))))
    p = p.join(audited.select(F.col("workflow_id").alias("run_id"),
                              F.col("is_valid").alias("valid_after")), "run_id")
    runs = shared(R.run_state(t.run_events)).select("repo_id", "head_branch", "started_at",
                                            F.col("run_id").alias("next_run_id"), "conclusion")
    m = next_match(p, runs, ["repo_id", "head_branch"], "started_at", "started_at",
                   ["next_run_id", "conclusion"], strict=True, match_col="next")
    committed = F.col("attempt_number").isNotNull()
    return m.select(
        "run_id", "repo_id", "head_branch", "failure_type", "strategy", "patch_source",
        "confidence", "valid_after", "attempt_number",
        F.when(committed, patch_commit_message(F.col("description"), F.col("attempt_number")))
        .alias("commit_message"),
        F.col("next.next_run_id").alias("next_run_id"),
        F.col("next.conclusion").alias("next_conclusion"),
        (~committed | (F.col("attempt_number") >= rules.MAX_HEALING_ATTEMPTS)
         & F.coalesce(F.col("next.conclusion") != "success", F.lit(True))).alias("escalated"))


def manual_advice(failure_type: Column, message: Column) -> Column:
    msg = F.lower(message)
    return (F.when(failure_type == "test_failure",
                   F.lit("Review the test logs, reproduce locally and fix the failing tests."))
            .when(failure_type == "build_error",
                  F.lit("Check compilation errors, build dependencies and tool versions."))
            .when(msg.contains("gradle"),
                  F.lit("Make gradlew executable and check the Gradle version."))
            .when(msg.contains("permission"),
                  F.lit("Grant execute permission to the files the job runs."))
            .otherwise(F.lit("Review the complete logs and compare with a working workflow.")))


def escalations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per escalated request (three or more attempts, the last one not a success): failures, strategies tried and advice."""
    t = _t(spark, tables_dir)
    ledger = H.attempt_ledger(t.commits)
    runs = R.run_state(t.run_events)
    fixed = (H.attempt_outcomes(t.commits, runs).where("resulted_in_success")
             .select("pipeline_id", "attempt_number").distinct())
    esc = (ledger.where(F.col("is_latest") & F.col("budget_spent"))
           .join(fixed, ["pipeline_id", "attempt_number"], "left_anti")
           .select("pipeline_id", "repo_id", "branch_name", "attempts"))
    tried = (H.attempts(t.commits).groupBy("pipeline_id")
             .agg(F.array_sort(F.collect_set(H.fix_kind(F.col("commit_message")))).alias("strategies_tried")))
    f = TR.all_failures(runs, t.run_jobs).join(
        runs.select("run_id", F.col("head_branch").alias("branch_name"), "started_at"), "run_id")
    f = f.join(esc.select("repo_id", "branch_name").distinct(), ["repo_id", "branch_name"], "left_semi")
    item = F.struct("started_at", "run_id", "job_no", "step_no", "failure_type", "step_name",
                    F.substring("error_message", 1, rules.ESCALATION_MESSAGE_CHARS).alias("message"))
    branch = ["repo_id", "branch_name"]
    per = f.groupBy(*branch).agg(
        F.count(F.lit(1)).alias("failure_count"),
        F.min_by(F.struct("failure_type", "error_message"), F.struct("started_at", "run_id", "job_no", "step_no"))
        .alias("first"))
    top = first_of_each(f.select(*branch, item.alias("item"), F.pmod(F.xxhash64("run_id"), F.lit(64)).alias("part")), branch, 3)
    j = esc.join(per, branch, "left").join(top, branch, "left").join(tried, "pipeline_id", "left")
    return j.select(
        "pipeline_id", "repo_id", "branch_name", "attempts",
        F.coalesce("failure_count", F.lit(0)).alias("failure_count"),
        F.transform("top", lambda x: F.concat_ws(": ", F.upper(x["failure_type"]), x["step_name"],
                                                  x["message"])).alias("first_failures"),
        "strategies_tried",
        manual_advice(F.col("first.failure_type"), F.col("first.error_message")).alias("advice"))


def first_of_each(items: DataFrame, keys: list[str], n: int) -> DataFrame:
    """(keys, top): the n smallest of the ``item`` column per key, in order.

    Every ``part`` of a key keeps its own n first, so that no task holds all items of a large key.
    """
    place = F.row_number().over(Window.partitionBy(*keys, "part").orderBy("item"))
    few = items.withColumn("place", place).where(F.col("place") <= n)
    return few.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list("item")), 1, n).alias("top"))


# Requests and model work -----------------------------------------------------

def model_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work queue for the text model with a stable request key.

    Repositories whose profile has custom commands (workflow enhancement),
    valid generated workflows (proposal descriptions), and primary failures
    whose strategy needs the model (patches, log cut to 1,500 characters).
    """
    t = _t(spark, tables_dir)
    g = _generated(t, P.default_refs(t.repos).select("repo_id", "ref"))
    prof = P.profile_repos(t.repos, t.repo_files)
    custom = prof.where(F.size("custom_commands") > 0).select(
        "repo_id", F.lit(None).cast("long").alias("run_id"), F.lit("workflow").alias("purpose"),
        F.to_json("custom_commands").alias("context"))
    desc = g.where(F.col("is_valid")).select(
        "repo_id", F.lit(None).cast("long").alias("run_id"), F.lit("pr_description").alias("purpose"),
        F.to_json(F.struct("language", "package_manager", "has_tests", "has_linter", "risk_category",
                           "warnings")).alias("context"))
    runs = R.run_state(t.run_events)
    primary = TR.primary_of_runs(runs, t.run_jobs)
    p = TR.select_strategies(TR.with_excerpts(primary, TR.log_excerpts(t.run_logs)))
    needs = p.where(F.col("strategy").isin(*MODEL_STRATEGIES)
                    | ((F.col("strategy") == "test_failure_gradle")
                       & (F.length("excerpt") > MODEL_EXCERPT_MIN)))
    patch = needs.select(
        "repo_id", "run_id", F.lit("patch").alias("purpose"),
        F.to_json(F.struct("failure_type", "step_name", "error_message",
                           F.substring("excerpt", 1, rules.MODEL_LOG_CHARS).alias("log"))).alias("context"))
    q = custom.unionByName(desc).unionByName(patch)
    key = F.sha2(F.concat_ws("|", "purpose", F.col("repo_id").cast("string"),
                             F.coalesce(F.col("run_id").cast("string"), F.lit("")), "context"), 256)
    return q.withColumn("request_key", key).dropDuplicates(["request_key"])


def _last_runs(commits: DataFrame, runs: DataFrame) -> DataFrame:
    """(pipeline_id, run_id): the run that answered each request's newest commit with a run.

    A workflow commit has the run it triggered, a healing attempt the next run on its branch.
    """
    own = commits.where(F.col("pipeline_id").isNotNull()).dropDuplicates(["repo_id", "commit_sha"])
    first = (own.where(H.attempt_number(F.col("commit_message")).isNull())
             .select("repo_id", "commit_sha", "pipeline_id", "committed_at")
             .join(R.match_commits_to_runs(commits, runs).select("repo_id", "commit_sha", "run_id"), ["repo_id", "commit_sha"]))
    healed = H.attempt_outcomes(commits, runs).select(first.columns)
    return (first.unionByName(healed).where(F.col("run_id").isNotNull()).groupBy("pipeline_id")
            .agg(F.max_by("run_id", F.struct("committed_at", "commit_sha")).alias("run_id")))


def request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request: profile, verdict, risk, run conclusion, attempts, errors, duration, success."""
    t = _t(spark, tables_dir)
    req = Q.resolve_repos(t.pipelines, t.repos)
    prof = P.detect(P.markers_at(req.where(F.col("status") == "resolved")
                                 .select("repo_id", F.col("branch").alias("ref")).distinct(),
                                 t.repo_files)).select("repo_id", F.col("ref").alias("branch"), "language")
    wf_commit = (t.commits.where(F.col("pipeline_id").isNotNull() & F.col("workflow_id").isNotNull()
                                 & H.attempt_number(F.col("commit_message")).isNull())
                 .groupBy("pipeline_id").agg(F.min_by(F.struct("workflow_id", "commit_sha", "repo_id"),
                                                      F.struct("committed_at", "commit_sha")).alias("c")))
    verdict = A.with_risk(A.audit_workflows(A.parse_workflows(t.workflows))).select(
        "workflow_id", "is_valid", "risk_score", "risk_category")
    runs = shared(R.run_state(t.run_events))
    last_run = _last_runs(t.commits, runs).join(runs.select("run_id", "conclusion"), "run_id")
    ledger = H.attempt_ledger(t.commits).where(F.col("is_latest")).select(
        "pipeline_id", "attempts", "budget_spent")
    stages = T.stage_rows(t.agent_audit).groupBy("pipeline_id").agg(
        F.count(F.when(F.col("agent") == "error", 1)).alias("errors"),
        F.sum("duration_seconds").alias("duration_seconds"))
    j = (req.join(prof, ["repo_id", "branch"], "left").join(wf_commit, "pipeline_id", "left")
         .join(verdict, F.col("c.workflow_id") == verdict["workflow_id"], "left")
         .join(last_run.select("pipeline_id", "conclusion"), "pipeline_id", "left")
         .join(ledger, "pipeline_id", "left").join(stages, "pipeline_id", "left"))
    escalated = F.coalesce(F.col("budget_spent"), F.lit(False)) & F.coalesce(
        F.col("conclusion") != "success", F.lit(True))
    errors = F.coalesce("errors", F.lit(0))
    outcome = (F.when(F.col("status") != "resolved", "rejected").when(escalated, "escalated")
               .when(errors > 0, "error").when(F.col("conclusion") == "success", "success")
               .otherwise("incomplete"))
    return j.select("pipeline_id", "repo_id", "branch", "status", "mode", "language",
                    "is_valid", "risk_score", "risk_category", F.col("conclusion").alias("run_conclusion"),
                    F.coalesce("attempts", F.lit(0)).alias("attempts"), errors.alias("errors"),
                    "duration_seconds", outcome.alias("outcome"),
                    (outcome == "success").alias("success"))


def learn_strategy_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a healing attempt fixes the build; see :mod:`runwright.operators.learn`."""
    from runwright.operators.learn import strategy_confidence
    t = _t(spark, tables_dir)
    runs = shared(R.run_state(t.run_events))
    return strategy_confidence(H.attempt_outcomes(t.commits, runs), runs)
