"""Remediation: rule-based workflow patches and the healing-attempt ledger.

Patches work on a document's lines.  Rather than exploding lines into rows
and re-assembling them (a shuffle and an ordered collect per document), each
patch is a higher-order array expression over ``split(content, '\\n', -1)``
evaluated inside the row, so patching is a narrow projection.  Untouched
lines are rejoined with line feeds, which keeps the rest of the text byte for
byte (carriage returns stay inside their lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwright.functions import rules
from runwright.operators.asof import next_match
from runwright.session import shared

GRADLE_CHMOD = "chmod +x gradlew"
JAVA_PINS = ["java-version: '11'", "java-version: '21'"]
JAVA_TARGET = "java-version: '17'"


def _lines(content: Column) -> Column:
    return F.split(content, "\n", -1)


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def patch_gradle_permission(content: Column) -> Column:
    """Insert a step making the Gradle wrapper executable before the first step that runs it.

    The step is the first line containing '- name:' with './gradlew' in one of
    its next four lines.  Unchanged when the text already makes the wrapper
    executable or no line qualifies.
    """
    lines = _lines(content)
    candidates = F.transform(lines, lambda ln, i: ln.contains("- name:") & F.exists(
        F.slice(lines, i + 2, 4), lambda nxt: nxt.contains("./gradlew")))
    first = F.array_position(candidates, True)
    target = F.element_at(lines, F.greatest(first, F.lit(1)).cast("int"))
    indent = F.repeat(F.lit(" "), F.length(F.regexp_extract(target, r"(?U)^\s*", 0)))
    step = F.array(F.concat(indent, F.lit("- name: Make gradlew executable")),
                   F.concat(indent, F.lit("  run: " + GRADLE_CHMOD)))
    patched = F.array_join(F.concat(F.slice(lines, 1, (first - 1).cast("int")), step,
                                    F.slice(lines, first.cast("int"), F.size(lines))), "\n")
    return F.when(content.contains(GRADLE_CHMOD) | (first == 0), content).otherwise(patched)


def patch_test_flags(content: Column) -> Column:
    """Add ``--continue --no-daemon`` to Gradle test commands, in place.

    A line is rewritten when the line before it contains '- name:' and 'test'
    (any case), and it contains 'run:', './gradlew' and 'test' but not
    '--continue'.  Every 'test' in it becomes 'test --continue --no-daemon'.
    """
    lines = _lines(content)

    def rewrite(ln: Column, i: Column) -> Column:
        prev = F.get(lines, i - 1)
        hit = ((i > 0) & prev.contains("- name:") & F.lower(prev).contains("test")
               & ln.contains("run:") & ln.contains("./gradlew") & ln.contains("test")
               & ~ln.contains("--continue"))
        return F.when(hit, F.replace(ln, F.lit("test"), F.lit("test --continue --no-daemon"))
                      ).otherwise(ln)

    return F.array_join(F.transform(lines, rewrite), "\n")


# Regular expressions for the build-step patch ('.' never used; lines are [^\n]).
_WS = r"[\s&&[^\n]]"
_LINE_START = r"(?<![^\n])"
_BUILD_START = r"(?=[^\n]*- name:)(?=[^\n]*(?i:build package))[^\n]*+"
_NOT_BOUNDARY = rf"(?!{_WS}*(?:- name:|strategy:))(?!{_WS}*(?:\n|\z))[^\n]*+"
_BUILD_BLOCK = rf"{_LINE_START}{_BUILD_START}(?:\n{_NOT_BOUNDARY})*+"


def patch_remove_build_step(content: Column) -> Column:
    """Delete every 'Build package' step and its body.

    A '- name:' line mentioning 'build package' (any case) starts skipping;
    skipping ends at a line that, stripped, is empty or starts with '- name:'
    or 'strategy:', which is kept unless it starts skipping again.

    Equivalent to that line-by-line scan, but as two linear regular-expression
    passes over the text: blocks followed by a line feed are removed with it,
    and a block that runs to the end of the text takes the line feed before it.
    """
    inner = F.regexp_replace(content, "(?U)" + _BUILD_BLOCK + r"\n", "")
    return F.regexp_replace(inner, "(?U)" + r"\n?" + _BUILD_BLOCK + r"\z", "")


def patch_java_version(content: Column) -> Column:
    """Rewrite single-quoted Java 11 and 21 pins to 17."""
    out = content
    for pin in JAVA_PINS:
        out = F.replace(out, F.lit(pin), F.lit(JAVA_TARGET))
    return out


PATCHES = {
    "gradle_permission": patch_gradle_permission,
    "test_flags": patch_test_flags,
    "remove_build_step": patch_remove_build_step,
    "java_version": patch_java_version,
}


def apply_patch(workflows: DataFrame, patch) -> DataFrame:
    """``workflow_id, content, changed`` after one patch."""
    return workflows.select("workflow_id", "content", patch(F.col("content")).alias("patched")).select(
        "workflow_id", F.col("patched").alias("content"),
        (F.col("patched") != F.col("content")).alias("changed"))


def patch_round(df: DataFrame, src: str, dst: str) -> DataFrame:
    """One round of all four patches in order, from column ``src`` to ``dst``.

    Each patch is its own projection so the optimizer keeps the intermediate
    text instead of inlining one patch's expression into the next.
    """
    cur = src
    for i, patch in enumerate(PATCHES.values()):
        nxt = f"{dst}_{i}"
        df = df.withColumn(nxt, patch(F.col(cur)))
        cur = nxt
    df = df.withColumnRenamed(cur, dst)
    return df.drop(*[f"{dst}_{i}" for i in range(len(PATCHES) - 1)])


def patch_until_stable(workflows: DataFrame, max_rounds: int = rules.MAX_HEALING_ATTEMPTS) -> DataFrame:
    """Apply patch rounds until the text stops changing or ``max_rounds`` rounds changed it.

    Patching is deterministic, so once a round changes nothing later rounds
    would not either; ``rounds`` counts the leading rounds that changed text.
    """
    df = workflows.withColumn("_c0", F.col("content"))
    rounds = F.lit(0)
    still = F.lit(True)
    for r in range(1, max_rounds + 1):
        df = patch_round(df, f"_c{r - 1}", f"_c{r}")
        still = still & (F.col(f"_c{r}") != F.col(f"_c{r - 1}"))
        rounds = rounds + still.cast("int")
    return (df.withColumn("rounds", rounds.cast("int"))
            .withColumn("patched", F.col(f"_c{max_rounds}"))
            .drop(*[f"_c{r}" for r in range(max_rounds + 1)]))


# Healing attempts ----------------------------------------------------------

ATTEMPT_LINE = r"(?dm)^Healing attempt #0*([1-9][0-9]*)\r?$"


def attempt_number(message: Column) -> Column:
    """n of the first 'Healing attempt #n' line (n a positive integer), else NULL."""
    n = F.regexp_extract(message, ATTEMPT_LINE, 1)
    return F.when(n != "", n.try_cast("int"))


def fix_kind(message: Column) -> Column:
    """The kind of fix: the commit message's first line, white space trimmed."""
    return _strip(F.substring_index(message, "\n", 1))


def attempts(commits: DataFrame, require_pipeline: bool = True) -> DataFrame:
    """Distinct healing-attempt commits with their attempt number."""
    c = commits.dropDuplicates(["repo_id", "commit_sha"]).withColumn(
        "attempt_number", attempt_number(F.col("commit_message")))
    c = c.where(F.col("attempt_number").isNotNull())
    if require_pipeline:
        c = c.where(F.col("pipeline_id").isNotNull())
    return c


def attempt_ledger(commits: DataFrame, budget: int = rules.MAX_HEALING_ATTEMPTS) -> DataFrame:
    """One row per (pipeline, attempt number): its commit, count, latest flag and budget flag."""
    a = attempts(commits)
    first = a.groupBy("pipeline_id", "attempt_number").agg(F.min_by(
        F.struct("commit_sha", "repo_id", "branch_name", "committed_at"),
        F.struct("committed_at", "commit_sha")).alias("c"))
    w = Window.partitionBy("pipeline_id")
    return first.select(
        "pipeline_id", F.col("attempt_number").cast("int").alias("attempt_number"),
        "c.commit_sha", "c.repo_id", "c.branch_name", "c.committed_at",
        F.count(F.lit(1)).over(w).cast("int").alias("attempts"),
        (F.col("attempt_number") == F.max("attempt_number").over(w)).alias("is_latest"),
        (F.max("attempt_number").over(w) >= budget).alias("budget_spent"))


def attempt_outcomes(commits: DataFrame, runs: DataFrame) -> DataFrame:
    """Label each attempt by the conclusion of the next run on its branch (no time limit)."""
    a = attempts(commits).select("repo_id", "commit_sha", "pipeline_id", "attempt_number",
                                 "branch_name", "committed_at", "commit_message")
    r = runs.select("repo_id", F.col("head_branch").alias("branch_name"), "started_at",
                    "run_id", "conclusion")
    m = next_match(a, r, ["repo_id", "branch_name"], "committed_at", "started_at",
                   ["run_id", "conclusion"], strict=False)
    concl = F.col("match.conclusion")
    label = F.when(concl == "success", True).when(concl == "failure", False)
    return m.select("repo_id", "commit_sha", "pipeline_id", "attempt_number", "branch_name",
                    "committed_at", "commit_message",
                    F.col("match.run_id").alias("run_id"), label.alias("resulted_in_success"))


def healing_sessions(outcomes: DataFrame, budget: int = rules.MAX_HEALING_ATTEMPTS) -> DataFrame:
    """How each request's healing ended: the first attempt within the budget that succeeded, else escalated or still open.

    ``outcomes`` are labelled attempts; of several commits with one number the
    earliest counts.  Attempts after the fix or beyond the budget are excess and
    never change the outcome.
    """
    tried = outcomes.groupBy("pipeline_id", "attempt_number").agg(F.min_by(
        F.struct("commit_sha", "resulted_in_success"), F.struct("committed_at", "commit_sha")).alias("c"))
    number, worked = F.col("attempt_number"), F.col("c.resulted_in_success")
    fixed = F.min(F.when(worked & (number <= budget), number)).over(Window.partitionBy("pipeline_id"))
    used = number <= F.coalesce("fixed_by", F.lit(budget))
    return (tried.withColumn("fixed_by", fixed).groupBy("pipeline_id").agg(
        F.first("fixed_by").cast("int").alias("fixed_by"),
        F.max(F.when(number == F.col("fixed_by"), F.col("c.commit_sha"))).alias("fixed_sha"),
        F.coalesce(F.max((number == budget) & ~worked), F.lit(False)).alias("spent"),
        F.count_if(used).cast("int").alias("attempts_used"), F.count_if(~used).cast("int").alias("excess_attempts"))
        .select("pipeline_id", F.when(F.col("fixed_by").isNotNull(), "fixed").when(F.col("spent"), "escalated").otherwise("open").alias("outcome"),
                "fixed_by", "fixed_sha", "attempts_used", "excess_attempts"))


def plan_rollbacks(commits: DataFrame, runs: DataFrame) -> DataFrame:
    """For each branch whose newest commit fails: the last good commit, its workflow and how many commits lie after it.

    A commit is as good as its latest run that succeeded or failed.  Branches are
    reduced by aggregates only, so a branch of any length is spread over tasks.
    """
    latest = (runs.where(F.col("conclusion").isin("success", "failure")).groupBy("repo_id", F.col("head_sha").alias("commit_sha"))
              .agg(F.max_by("conclusion", F.struct("started_at", "run_id")).alias("result")))
    judged = shared(commits.dropDuplicates(["repo_id", "commit_sha"]).select("repo_id", "branch_name", "commit_sha", "workflow_id", "committed_at")
                    .join(latest, ["repo_id", "commit_sha"], "left").withColumn("place", F.struct("committed_at", "commit_sha")))
    branch = ["repo_id", "branch_name"]
    bad = judged.groupBy(*branch).agg(
        F.max_by(F.struct("commit_sha", "result"), "place").alias("newest"),
        F.max(F.when(F.col("result") == "success", F.struct("place", "workflow_id"))).alias("good")).where("newest.result = 'failure'")
    after = (judged.join(bad.select(*branch, "good"), branch).where(F.col("good").isNull() | (F.col("place") > F.col("good.place")))
             .groupBy(*branch).agg(F.count("*").cast("int").alias("reverts")))
    return bad.join(after, branch).select(*branch, F.col("newest.commit_sha").alias("bad_sha"), F.col("good.place.commit_sha").alias("good_sha"),
                                          F.col("good.workflow_id").alias("restore_workflow_id"), "reverts")


def daily_fix_quota(commits: DataFrame, per_day: int = 2) -> DataFrame:
    """Rank attempts per repository and UTC day; the first ``per_day`` are admitted."""
    a = attempts(commits).withColumn("day", F.to_date("committed_at"))
    w = Window.partitionBy("repo_id", "day").orderBy("committed_at", "commit_sha")
    return a.select("repo_id", "commit_sha", "day", F.row_number().over(w).alias("rank")).withColumn(
        "admitted", F.col("rank") <= per_day)


def healing_effectiveness(outcomes: DataFrame) -> DataFrame:
    """Per kind of fix: attempts, labelled attempts, successes, rate and mean attempt number."""
    label = F.col("resulted_in_success")
    agg = (outcomes.withColumn("fix", fix_kind(F.col("commit_message")))
           .groupBy("fix").agg(
               F.count(F.lit(1)).alias("attempts"),
               F.count(label).alias("labelled"),
               F.count(F.when(label, 1)).alias("successes"),
               F.avg("attempt_number").alias("mean_attempt_number")))
    rate = F.when(F.col("labelled") > 0, F.col("successes") / F.col("labelled"))
    return agg.select("fix", "attempts", "labelled", "successes", rate.alias("success_rate"),
                      "mean_attempt_number")


def strategy_success_rates(outcomes: DataFrame, bucket_seconds: int = 7 * 86400) -> DataFrame:
    """For each labelled attempt, the success rate of earlier labelled attempts of its fix.

    Running counts per fix are split by time bucket: each bucket counts its own
    rows with a window, and the totals of earlier buckets come from a small
    per-bucket table, so a fix with a large share of attempts is not one task.
    """
    lab = (outcomes.where(F.col("resulted_in_success").isNotNull())
           .withColumn("fix", fix_kind(F.col("commit_message")))
           .withColumn("_ok", F.col("resulted_in_success").cast("int"))
           .withColumn("_b", F.floor(F.unix_micros("committed_at") / (bucket_seconds * 1_000_000))))
    w_in = (Window.partitionBy("fix", "_b").orderBy("committed_at", "commit_sha")
            .rowsBetween(Window.unboundedPreceding, -1))
    lab = (lab.withColumn("_n_in", F.count(F.lit(1)).over(w_in))
           .withColumn("_s_in", F.coalesce(F.sum("_ok").over(w_in), F.lit(0))))
    per_bucket = lab.groupBy("fix", "_b").agg(F.count(F.lit(1)).alias("_n"), F.sum("_ok").alias("_s"))
    w_b = Window.partitionBy("fix").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("fix", "_b",
                                F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_n_before"),
                                F.coalesce(F.sum("_s").over(w_b), F.lit(0)).alias("_s_before"))
    j = lab.join(offsets, ["fix", "_b"])
    n = F.col("_n_in") + F.col("_n_before")
    s = F.col("_s_in") + F.col("_s_before")
    return j.select("repo_id", "commit_sha", "fix", n.cast("int").alias("prior_attempts"),
                    F.when(n > 0, s / n).alias("prior_rate"))


def proposal_outcomes(commits: DataFrame, runs: DataFrame) -> DataFrame:
    """Fate of each pull request: status, attempts on its branch and the branch's latest run."""
    c = commits.dropDuplicates(["repo_id", "commit_sha"])
    prs = c.where(F.col("pr_number").isNotNull()).groupBy("repo_id", "pr_number").agg(
        F.min_by(F.struct("branch_name", "pr_status"), F.struct("committed_at", "commit_sha"))
        .alias("c"))
    prs = prs.select("repo_id", "pr_number", "c.branch_name",
                     F.lower(_strip(F.col("c.pr_status"))).alias("status"))
    att = (attempts(commits, require_pipeline=False)
           .groupBy("repo_id", "branch_name").agg(F.count(F.lit(1)).alias("attempts")))
    last = (runs.where(F.col("head_branch").isNotNull())
            .groupBy("repo_id", F.col("head_branch").alias("branch_name"))
            .agg(F.max_by("conclusion", F.struct("started_at", "run_id")).alias("last_conclusion")))
    return (prs.join(att, ["repo_id", "branch_name"], "left")
            .join(last, ["repo_id", "branch_name"], "left")
            .select("repo_id", "pr_number", "branch_name", "status",
                    F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
                    "last_conclusion"))


def flaky_failures(runs: DataFrame, run_steps: DataFrame, classify) -> DataFrame:
    """Failed steps that a later run of the same commit passed: flaky_test or transient.

    Only runs that started after their commit's first failure can show that, so
    the successful steps of all others are left out before any are shuffled.  The
    latest successful occurrence per (repo, commit, job, step) is a partial
    aggregate; a failed step is flaky when that success comes later by (start,
    run_id).  No window and no pairing of runs.
    """
    runs = runs.select("run_id", "repo_id", "head_sha", "started_at")
    commit, started = ["repo_id", "head_sha"], F.struct("started_at", "run_id")
    keys = [*commit, "job_name", "step_name"]
    failed = run_steps.where(F.col("step_conclusion") == "failure").join(runs, "run_id")
    first = failed.groupBy(*commit).agg(F.min(started).alias("first_failure"))
    later = runs.join(first, commit).where(started > F.col("first_failure")).drop("first_failure")
    ok = (run_steps.where(F.col("step_conclusion") == "success").join(later.hint("shuffle_hash"), "run_id")
          .groupBy(*keys).agg(F.max(started).alias("last_ok")))
    j = failed.join(ok, keys).where(started < F.col("last_ok"))
    msg = F.when(F.col("error_text").isNotNull() & (F.col("error_text") != ""), F.col("error_text")
                 ).otherwise(F.concat(F.lit("Step '"), F.col("step_name"),
                                      F.lit("' failed with conclusion: failure")))
    j = classify(j.withColumn("error_message", msg))
    return j.select("run_id", "job_no", "step_no", "head_sha", "job_name", "step_name",
                    F.when(F.col("failure_type") == "test_failure", "flaky_test")
                    .otherwise("transient").alias("label"))
