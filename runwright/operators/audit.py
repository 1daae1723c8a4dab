"""Workflow audit: size, syntax, structure, security and warning rules,
verdicts, change statistics, risk, approval and policy tiers.

Each workflow is parsed once (:func:`runwright.functions.yamlshred.shred`).
Every rule after that is a Spark expression over the parsed struct or over
the raw text, so a whole audit is one narrow stage per partition: no
shuffle, no join, and no Python outside the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwright.functions import rules
from runwright.session import shared
from runwright.functions.yamlshred import shred

# Python-compatible regex semantics in Java: '.' stops only at a line feed,
# \w \s \d are Unicode classes.
DOT_STOPS_AT_LF = "(?d)"
UNICODE_CLASSES = "(?U)"

AUDIT_INPUT = ["workflow_id", "repo_id", "path", "content", "confidence"]


def parse_workflows(workflows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Workflows with their parsed ``doc`` struct; ``keep`` names extra columns to carry."""
    cols = [c for c in AUDIT_INPUT + (keep or []) if c in workflows.columns]
    return shred(workflows.select(*cols))


# Raw-text rules ------------------------------------------------------------

def secret_hits(content: Column) -> list[tuple[int, str, Column]]:
    return [(n, rid, F.regexp_like(content, F.lit("(?iU)" + rx)))
            for n, rid, rx in rules.SECRET_PATTERNS]


def action_pattern(entry: str) -> str:
    return "uses:.*" + entry.replace("*", ".*")


def action_hits(content: Column) -> list[tuple[str, Column]]:
    return [(e, F.regexp_like(content, F.lit(DOT_STOPS_AT_LF + action_pattern(e))))
            for e in rules.FORBIDDEN_ACTIONS]


def command_hits(content: Column) -> list[tuple[str, Column]]:
    return [(c, content.contains(c)) for c in rules.FORBIDDEN_COMMANDS]


def shell_hits(content: Column) -> list[tuple[int, str, Column]]:
    return [(n, rid, F.regexp_like(content, F.lit("(?dU)" + rx)))
            for n, rid, rx in rules.DANGEROUS_SHELL_PATTERNS]


def _hits_table(workflows: DataFrame, hits: list[tuple], key_name: str, key_type: str,
                extra: str | None = None) -> DataFrame:
    """Turn a list of (key, [label,] predicate) into one row per workflow and matching key."""
    structs = []
    for h in hits:
        fields = [F.lit(h[0]).cast(key_type).alias(key_name)]
        if extra:
            fields.append(F.lit(h[1]).alias(extra))
        structs.append(F.when(h[-1], F.struct(*fields)))
    arr = F.array_compact(F.array(*structs))
    return (workflows.select("workflow_id", F.explode(arr).alias("h"))
            .select("workflow_id", "h.*", F.lit("security").alias("severity")))


def scan_secrets(workflows: DataFrame) -> DataFrame:
    """One row per workflow and secret pattern found; the matched text is never output."""
    return _hits_table(workflows, secret_hits(F.col("content")), "pattern_no", "int", "rule_id")


def find_forbidden_actions(workflows: DataFrame) -> DataFrame:
    return _hits_table(workflows, action_hits(F.col("content")), "entry", "string")


def find_forbidden_commands(workflows: DataFrame) -> DataFrame:
    return _hits_table(workflows, command_hits(F.col("content")), "command", "string")


def find_dangerous_shell(workflows: DataFrame) -> DataFrame:
    return _hits_table(workflows, shell_hits(F.col("content")), "pattern_no", "int", "rule_id")


def check_size(workflows: DataFrame, limit: int = rules.MAX_WORKFLOW_CHARS) -> DataFrame:
    """Documents longer than ``limit`` characters (code points)."""
    n = F.length("content")
    return workflows.where(n > limit).select("workflow_id", n.cast("int").alias("length"),
                                             F.lit("error").alias("severity"))


def change_stats(workflows: DataFrame) -> DataFrame:
    """A workflow as a change: its path and the number of line feeds it adds."""
    return workflows.select("workflow_id", F.array("path").alias("files_changed"),
                            newline_count(F.col("content")).alias("lines_added"),
                            F.lit(0).alias("lines_removed"))


def newline_count(content: Column) -> Column:
    return (F.length(content) - F.length(F.replace(content, F.lit("\n"), F.lit("")))).cast("int")


# Parsed-document rules -----------------------------------------------------

def mapping_jobs(parsed: DataFrame) -> DataFrame:
    """One row per job mapping (a job value that is itself a mapping)."""
    return (parsed.where(F.col("doc.syntax_ok") & (F.col("doc.jobs_state") == "mapping"))
            .select("workflow_id", F.explode("doc.jobs").alias("job"))
            .select("workflow_id", "job.*"))


def shredded_jobs(parsed: DataFrame) -> DataFrame:
    """The job table: every job of every workflow with a jobs mapping, in document order."""
    j = mapping_jobs(parsed)
    return j.select("workflow_id", "job_no", "job_name", "is_mapping", "has_runs_on",
                    "has_timeout", "steps_kind", "step_count", "has_cache_step",
                    "combinations", "write_scopes")


def shredded_documents(parsed: DataFrame) -> DataFrame:
    d = F.col("doc")
    return parsed.select("workflow_id", d["syntax_ok"].alias("syntax_ok"),
                         d["error"].alias("error"),
                         F.when(d["syntax_ok"], d["on_is_bare"]).alias("on_is_bare"),
                         d["jobs_state"].alias("jobs_state"))


def shredded_steps(parsed: DataFrame) -> DataFrame:
    j = mapping_jobs(parsed).where(F.col("is_mapping"))
    return j.select("workflow_id", "job_no", "job_name", F.explode("steps").alias("s")).select(
        "workflow_id", "job_no", "job_name", "s.*")


def shredded_matrix_axes(parsed: DataFrame) -> DataFrame:
    j = mapping_jobs(parsed).where(F.col("is_mapping"))
    return j.select("workflow_id", "job_no", "job_name", F.explode("matrix_axes").alias("a")).select(
        "workflow_id", "job_no", "job_name", "a.*")


def used_actions(parsed: DataFrame) -> DataFrame:
    """(workflow_id, repo_id, action, version), once per workflow: actions of steps and reusable workflows of jobs.

    Local paths and container images are no actions.  Without an '@' the version is empty.
    """
    jobs = parsed.where(F.col("doc.jobs_state") == "mapping").select("workflow_id", "repo_id", F.explode("doc.jobs").alias("job"))
    uses = jobs.select("workflow_id", "repo_id", F.explode(F.concat(
        F.array("job.uses"), F.coalesce("job.steps.uses", F.array().cast("array<string>")))).alias("uses"))
    name = F.regexp_replace("uses", r"(?U)^\s+|\s+$", "")
    found = uses.select("workflow_id", "repo_id", name.alias("uses")).where("uses <> '' and not startswith(uses, './') and not startswith(uses, 'docker://')")
    at = F.instr("uses", "@")
    return found.select("workflow_id", "repo_id", F.when(at > 0, F.substring("uses", F.lit(1), at - 1)).otherwise(F.col("uses")).alias("action"),
                        F.when(at > 0, F.substring("uses", at + 1, F.length("uses"))).otherwise("").alias("version")).distinct()


def action_inventory(used: DataFrame, run_events: DataFrame) -> DataFrame:
    """How many workflows, repositories and runs use each version of each action, and whether it is pinned or deny-listed.

    Runs are counted per workflow first: a run belongs to one workflow as a rule,
    and the few that name several are counted once.
    """
    named = run_events.where("workflow_id is not null").select("run_id", "workflow_id").distinct()
    several = named.groupBy("run_id").agg(F.min("workflow_id").alias("workflow_id"), F.max("workflow_id").alias("last"))
    single = several.where("workflow_id = last").groupBy("workflow_id").agg(F.count("*").alias("runs"))
    mixed = named.join(several.where("workflow_id < last").select("run_id"), "run_id", "left_semi")
    key = ["action", "version"]
    counts = used.join(single, "workflow_id", "left").groupBy(*key).agg(F.count("*").alias("workflows"), F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"))
    repos = used.select(*key, "repo_id").distinct().groupBy(*key).agg(F.count("repo_id").alias("repos"))
    more = used.join(mixed, "workflow_id").select(*key, "run_id").distinct().groupBy(*key).agg(F.count("*").alias("more"))
    denied = [entry.removesuffix("@*") for entry in rules.FORBIDDEN_ACTIONS]
    return counts.join(repos, key).join(more, key, "left").select(
        *key, "workflows", "repos", (F.col("runs") + F.coalesce("more", F.lit(0))).alias("runs"),
        F.col("version").rlike("^[0-9a-fA-F]{40}\\z").alias("pinned"), F.col("action").isin(*denied).alias("denied"))


def _warning_jobs(jobs: DataFrame) -> DataFrame:
    return jobs.where(F.col("is_mapping"))


def find_uncached_jobs(jobs: DataFrame) -> DataFrame:
    return (_warning_jobs(jobs).where(~F.col("has_cache_step"))
            .select("workflow_id", "job_name", F.lit("warning").alias("severity")))


def find_missing_timeouts(jobs: DataFrame) -> DataFrame:
    return (_warning_jobs(jobs).where(~F.col("has_timeout"))
            .select("workflow_id", "job_name", F.lit("warning").alias("severity")))


def find_large_matrices(jobs: DataFrame, limit: int = rules.MAX_MATRIX_COMBINATIONS) -> DataFrame:
    return (_warning_jobs(jobs).where(F.col("combinations") > limit)
            .select("workflow_id", "job_name", "combinations", F.lit("warning").alias("severity")))


def write_scopes(job: Column) -> Column:
    return F.array_sort(F.filter(job["write_scopes"], lambda s: s.isin(*rules.WRITE_SCOPES)))


def find_write_permissions(jobs: DataFrame) -> DataFrame:
    scopes = F.array_sort(F.filter("write_scopes", lambda s: s.isin(*rules.WRITE_SCOPES)))
    return (_warning_jobs(jobs).select("workflow_id", "job_name", scopes.alias("scopes"))
            .where(F.size("scopes") > 0).withColumn("severity", F.lit("security")))


def structure_errors(doc: Column) -> Column:
    """Ordered structure errors of a parsed document as array<struct<rule_id, job_name>>."""
    def err(rule_id: str, job_name: Column | None = None) -> Column:
        return F.struct(F.lit(rule_id).alias("rule_id"),
                        (job_name if job_name is not None else F.lit(None).cast("string"))
                        .alias("job_name"))

    state = doc["jobs_state"]
    top = F.array_compact(F.array(
        F.when(~doc["has_on"], err("no_trigger")),
        F.when(state.isin("absent", "null"), err("no_jobs")),
        F.when(state.isin("empty", "other"), err("empty_jobs"))))
    per_job = F.flatten(F.transform(
        doc["jobs"],
        lambda j: F.when(~j["is_mapping"], F.array(err("job_not_mapping", j["job_name"])))
        .otherwise(F.array_compact(F.array(
            F.when(~j["has_runs_on"], err("no_runs_on", j["job_name"])),
            F.when(j["steps_kind"] == "missing", err("no_steps", j["job_name"])),
            F.when(j["steps_kind"].isin("empty", "other"), err("bad_steps", j["job_name"])))))))
    none = F.filter(top, lambda _e: F.lit(False))
    per_job = F.coalesce(F.when(state == "mapping", per_job), none)
    return F.when(doc["syntax_ok"], F.concat(top, per_job))


def check_structure(parsed: DataFrame) -> DataFrame:
    """One row per structure error of each parsable workflow, ordinal in check order."""
    errs = structure_errors(F.col("doc"))
    return (parsed.where(F.col("doc.syntax_ok"))
            .select("workflow_id", F.posexplode(errs).alias("pos", "e"))
            .select("workflow_id", (F.col("pos") + 1).cast("int").alias("ordinal"),
                    "e.rule_id", "e.job_name"))


# Verdicts ------------------------------------------------------------------

def _count(preds: list[Column]) -> Column:
    total = F.lit(0)
    for p in preds:
        total = total + F.coalesce(p.cast("int"), F.lit(0))
    return total


def _mapping_job_list(doc: Column) -> Column:
    jobs = F.when(doc["syntax_ok"] & (doc["jobs_state"] == "mapping"), doc["jobs"])
    return F.filter(jobs, lambda j: j["is_mapping"])


def _sum_over(jobs: Column, f) -> Column:
    return F.coalesce(F.aggregate(jobs, F.lit(0), lambda acc, j: acc + f(j).cast("int")), F.lit(0))


def raw_security_count(content: Column) -> Column:
    return _count([h[-1] for h in secret_hits(content)] + [h[-1] for h in action_hits(content)]
                  + [h[-1] for h in command_hits(content)] + [h[-1] for h in shell_hits(content)])


def write_job_count(doc: Column) -> Column:
    jobs = F.filter(_mapping_job_list(doc), lambda j: F.size(write_scopes(j)) > 0)
    return F.coalesce(F.size(jobs), F.lit(0))


def audit_columns(doc: Column, content: Column) -> dict[str, Column]:
    """Counts and flags of one workflow's audit, as expressions over its parse and text."""
    ok = doc["syntax_ok"]
    size_err = (F.length(content) > rules.MAX_WORKFLOW_CHARS).cast("int")
    struct_errs = F.coalesce(F.size(structure_errors(doc)), F.lit(0))
    errors = size_err + F.when(ok, struct_errs).otherwise(1)
    security = F.when(ok, raw_security_count(content) + write_job_count(doc)).otherwise(0)
    jobs = _mapping_job_list(doc)
    warnings = F.when(ok, _sum_over(jobs, lambda j: ~j["has_cache_step"])
                      + _sum_over(jobs, lambda j: ~j["has_timeout"])
                      + _sum_over(jobs, lambda j: F.coalesce(
                          j["combinations"] > rules.MAX_MATRIX_COMBINATIONS, F.lit(False)))
                      ).otherwise(0)
    return {
        "syntax_ok": ok,
        "on_is_bare": F.when(ok, doc["on_is_bare"]),
        "errors": errors.cast("int"),
        "security_issues": security.cast("int"),
        "warnings": warnings.cast("int"),
        "is_valid": (errors == 0) & (security == 0),
    }


def audit_workflows(parsed: DataFrame) -> DataFrame:
    """One verdict row per parsed workflow; other input columns are kept."""
    cols = audit_columns(F.col("doc"), F.col("content"))
    keep = [c for c in parsed.columns if c != "doc"]
    return parsed.select(*keep, *[v.alias(k) for k, v in cols.items()])


def findings(parsed: DataFrame) -> DataFrame:
    """Long-form findings: workflow_id, ordinal, severity, rule_id, job_name, detail.

    Order follows the audit: size, syntax, structure, security, then warnings
    grouped by rule and then by job.  Secret findings name the pattern only;
    matched text is never copied.
    """
    doc, content = F.col("doc"), F.col("content")
    ok = doc["syntax_ok"]

    def f(sev: str, rule: str, job: Column | None, detail: Column) -> Column:
        return F.struct(F.lit(sev).alias("severity"), F.lit(rule).alias("rule_id"),
                        (job if job is not None else F.lit(None).cast("string")).alias("job_name"),
                        detail.cast("string").alias("detail"))

    size = F.array(F.when(F.length(content) > rules.MAX_WORKFLOW_CHARS,
                          f("error", "size", None, F.length(content))))
    syntax = F.array(F.when(~ok, f("error", "syntax", None, doc["error"])))
    structure = F.transform(F.coalesce(structure_errors(doc), F.array().cast(
        "array<struct<rule_id:string,job_name:string>>")),
        lambda e: F.struct(F.lit("error").alias("severity"), e["rule_id"].alias("rule_id"),
                           e["job_name"].alias("job_name"),
                           F.lit(None).cast("string").alias("detail")))
    sec = ([F.when(ok & h[-1], f("security", "secret_" + h[1], None, F.lit(h[0])))
            for h in secret_hits(content)]
           + [F.when(ok & h[-1], f("security", "forbidden_action", None, F.lit(h[0])))
              for h in action_hits(content)]
           + [F.when(ok & h[-1], f("security", "forbidden_command", None, F.lit(h[0])))
              for h in command_hits(content)]
           + [F.when(ok & h[-1], f("security", "shell_" + h[1], None, F.lit(h[0])))
              for h in shell_hits(content)])
    jobs = F.coalesce(_mapping_job_list(doc), F.filter(doc["jobs"], lambda _j: F.lit(False)))
    write = F.transform(F.filter(jobs, lambda j: F.size(write_scopes(j)) > 0),
                        lambda j: f("security", "write_permission", j["job_name"],
                                    F.array_join(write_scopes(j), ",")))
    no_cache = F.transform(F.filter(jobs, lambda j: ~j["has_cache_step"]),
                           lambda j: f("warning", "no_cache", j["job_name"], F.lit(None)))
    no_timeout = F.transform(F.filter(jobs, lambda j: ~j["has_timeout"]),
                             lambda j: f("warning", "no_timeout", j["job_name"], F.lit(None)))
    matrix = F.transform(F.filter(jobs, lambda j: F.coalesce(
        j["combinations"] > rules.MAX_MATRIX_COMBINATIONS, F.lit(False))),
        lambda j: f("warning", "large_matrix", j["job_name"], j["combinations"]))
    everything = F.array_compact(F.concat(size, syntax, structure, F.array(*sec), write,
                                          no_cache, no_timeout, matrix))
    return (parsed.select("workflow_id", F.posexplode(everything).alias("pos", "x"))
            .select("workflow_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "x.*"))


# Risk, approval and policy -------------------------------------------------

def _dec(c: Column) -> Column:
    return c.cast("decimal(38,18)")


def risk_score(confidence: Column, warnings: Column, newlines: Column, security: Column) -> Column:
    """Capped weighted risk, computed in DECIMAL so category boundaries are exact."""
    # Narrow factors keep all decimals; products of two DECIMAL(38,18) would keep six.
    tenths = lambda x: F.lit(x).cast("decimal(2,1)")
    conf_term = _dec(tenths("0.4") * (F.lit(1).cast("decimal(1,0)") - confidence.cast("decimal(30,17)")))
    warn_term = _dec(F.least(tenths("0.1") * warnings.cast("decimal(10,0)"), tenths("0.3")))
    size_term = (F.when(newlines > 200, _dec(F.lit("0.2"))).when(newlines > 100, _dec(F.lit("0.1")))
                 .otherwise(_dec(F.lit(0))))
    sec_term = F.when(security > 0, _dec(F.lit("0.5"))).otherwise(_dec(F.lit(0)))
    total = sum((x.cast("decimal(34,18)") for x in (warn_term, size_term, sec_term)), conf_term.cast("decimal(34,18)"))
    return _dec(F.least(F.lit(1).cast("decimal(34,18)"), total))


def risk_category(score: Column) -> Column:
    expr = None
    for bound, name in rules.RISK_CATEGORIES:
        hit = score >= _dec(F.lit(str(bound)))
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, name)
    return expr.otherwise("low")


def with_risk(audited: DataFrame) -> DataFrame:
    """Audited workflows with newlines, risk_score and risk_category; both NULL without a confidence."""
    df = audited.withColumn("newlines", newline_count(F.col("content")))
    generated = F.col("confidence").isNotNull()
    score = risk_score(F.col("confidence"), F.col("warnings"), F.col("newlines"), F.col("security_issues"))
    return (df.withColumn("risk_score", F.when(generated, score.cast("double")))
            .withColumn("risk_category", F.when(generated, risk_category(score))))


def score_risk(audited: DataFrame) -> DataFrame:
    """Risk score and category per generated workflow (non-NULL confidence)."""
    return with_risk(audited).where(F.col("confidence").isNotNull()).select(
        "workflow_id", "warnings", "security_issues", "newlines", "risk_score", "risk_category")


def approval_queue(risk: DataFrame) -> DataFrame:
    """Every generated workflow needs approval; ``reason`` names the first rule that fires."""
    r = _dec(F.col("risk_score"))
    reason = (F.when(F.col("security_issues") > 0, "security")
              .when(r >= _dec(F.lit("0.5")), "high_risk")
              .when(F.col("confidence") < 0.7, "low_confidence").otherwise("default"))
    return risk.select("workflow_id", reason.alias("reason"), F.lit(True).alias("requires_approval"))


def gate_by_policy(audited: DataFrame) -> DataFrame:
    """Confidence tiers: reject, human approval, pull request or automatic commit."""
    c = F.col("confidence")
    tier = (F.when(c < rules.GATE_REJECT_BELOW, "reject")
            .when((c < rules.GATE_HUMAN_BELOW) | (F.col("security_issues") > 0), "human_approval")
            .when(c < rules.GATE_PULL_REQUEST_BELOW, "pull_request").otherwise("auto_commit"))
    return (audited.where(c.isNotNull())
            .select("workflow_id", "confidence", "security_issues", tier.alias("tier")))


# Fleet reports -------------------------------------------------------------

def security_kinds(parsed: DataFrame) -> DataFrame:
    """Per workflow: which kinds of security finding it carries (raw text, any syntax)."""
    content, doc = F.col("content"), F.col("doc")

    def anyof(hits: list) -> Column:
        return F.greatest(*[h[-1] for h in hits], F.lit(False))

    return parsed.select(
        "workflow_id", "repo_id",
        anyof(secret_hits(content)).alias("k_secret"),
        anyof(action_hits(content)).alias("k_action"),
        anyof(command_hits(content)).alias("k_command"),
        anyof(shell_hits(content)).alias("k_shell"),
        F.coalesce(write_job_count(doc) > 0, F.lit(False)).alias("k_write"))


def security_exposure_report(parsed: DataFrame, run_events: DataFrame) -> DataFrame:
    """Per repository with a flagged workflow: workflows per finding kind and runs of them.

    Run events are first reduced to distinct (workflow_id, run_id) pairs with a
    partial aggregate; only then are they joined to the flagged workflows.
    """
    k = security_kinds(parsed)
    kinds = ["k_secret", "k_action", "k_command", "k_shell", "k_write"]
    flagged = shared(k.where(F.greatest(*[F.col(c) for c in kinds])))
    per_repo = flagged.groupBy("repo_id").agg(
        *[F.count(F.when(F.col(c), 1)).cast("int").alias(n) for c, n in
          zip(kinds, ["secrets", "actions", "commands", "shell", "write_jobs"])],
        F.array_sort(F.collect_list(F.col("workflow_id").cast("string"))).alias("flagged_workflows"))
    pairs = run_events.select("workflow_id", "run_id").distinct()
    runs = (pairs.join(flagged.select("workflow_id", "repo_id"), "workflow_id")
            .groupBy("repo_id").agg(F.count_distinct("run_id").alias("runs")))
    return (per_repo.join(runs, "repo_id", "left")
            .select("repo_id", "secrets", "actions", "commands", "shell", "write_jobs",
                    "flagged_workflows", F.coalesce("runs", F.lit(0)).cast("long").alias("runs")))


def fleet_ci_health(repos: DataFrame, runs: DataFrame, audited: DataFrame) -> DataFrame:
    """One health row per repository from its runs and its workflows' audit verdicts."""
    r = runs.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("status") == "completed", 1)).alias("completed"),
        F.count(F.when(F.col("conclusion") == "failure", 1)).alias("failed"),
        F.count(F.when((F.col("status") == "completed") & (F.col("conclusion") == "success"), 1))
        .alias("successes"),
        F.max_by("conclusion", F.struct("started_at", "run_id")).alias("last_conclusion"))
    w = audited.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("workflows"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("invalid_workflows"),
        F.count(F.when(F.col("security_issues") > 0, 1)).alias("flagged_workflows"))
    j = repos.select("repo_id").join(r, "repo_id", "left").join(w, "repo_id", "left")
    z = F.lit(0).cast("long")
    return j.select(
        "repo_id", F.coalesce("runs", z).alias("runs"), F.coalesce("completed", z).alias("completed"),
        F.coalesce("failed", z).alias("failed"),
        F.when(F.col("completed") > 0, F.col("successes") / F.col("completed")).alias("success_rate"),
        "last_conclusion", F.coalesce("workflows", z).alias("workflows"),
        F.coalesce("invalid_workflows", z).alias("invalid_workflows"),
        F.coalesce("flagged_workflows", z).alias("flagged_workflows"))
