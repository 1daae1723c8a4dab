"""Failure triage: failed steps, placeholders, classification, root causes,
healability, primary failures, log excerpts and healing strategy selection.

Rules are ordered ``CASE WHEN`` chains built from :mod:`runwright.functions.rules`,
so classification is a narrow projection with no shuffle and no Python.
Joins are all on ``run_id`` (or ``run_id, job_name``), which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwright.functions import rules
from runwright.session import shared
from runwright.sources.ingest import latest_run_jobs

# Python-compatible regex semantics in Java: '.' stops only at a line feed
# (UNIX_LINES) and \d, \w, \s are Unicode classes.
PY_REGEX = "(?dU)"

FAILURE_COLUMNS = ["run_id", "job_no", "step_no", "job_name", "step_name", "error_message"]


def failed_runs(runs: DataFrame) -> DataFrame:
    """Runs whose current state is completed with conclusion failure."""
    return runs.where((F.col("status") == "completed") & (F.col("conclusion") == "failure"))


def synthesized_message(step_name: Column) -> Column:
    return F.concat(F.lit("Step '"), step_name, F.lit("' failed with conclusion: failure"))


STEP_ARRAY = "array<struct<number:int,name:string,conclusion:string,error_text:string>>"
JOB_ARRAY = f"array<struct<job_id:bigint,name:string,conclusion:string,steps:{STEP_ARRAY}>>"
FAILURE_ARRAY = ("array<struct<job_no:int,step_no:int,job_name:string,step_name:string,"
                 "error_text:string,error_message:string>>")


def _job_failures(job: Column, i: Column) -> Column:
    """Failed steps of one failed job, with 1-based positions, as an array of failure structs."""
    steps = F.coalesce(job["steps"], F.array().cast(STEP_ARRAY))
    indexed = F.transform(steps, lambda st, k: F.struct(k.alias("k"), st.alias("s")))
    failed = F.filter(indexed, lambda x: x["s"].isNotNull() & (x["s"]["conclusion"] == "failure"))
    return F.transform(failed, lambda x: F.struct(
        (i + 1).cast("int").alias("job_no"), (x["k"] + 1).cast("int").alias("step_no"),
        job["name"].alias("job_name"), x["s"]["name"].alias("step_name"),
        x["s"]["error_text"].alias("error_text"),
        F.when(x["s"]["error_text"].isNotNull() & (x["s"]["error_text"] != ""), x["s"]["error_text"])
        .otherwise(synthesized_message(x["s"]["name"])).alias("error_message")))


def failure_lists(runs: DataFrame, run_jobs: DataFrame) -> DataFrame:
    """One row per failed run with its failed steps, in (job, step) order.

    Columns: run_id, repo_id, ``found`` (the failed steps of failed jobs of the
    latest fetch) and ``failures`` (``found``, or the single placeholder when
    it is empty).  Run state and the latest fetch are each aggregated by
    run_id once and joined once; everything after is per-row array work, so
    placeholders and primary failures need no anti join and no second
    aggregation.  The failed-run keys are persisted and first used to reduce
    the job results with a semi join, so only failed runs' job arrays are
    shuffled, while run events are still read once.
    """
    failed = shared(failed_runs(runs).select("run_id", "repo_id"))
    jobs_of_failed = run_jobs.join(failed.select("run_id"), "run_id", "left_semi")
    latest = latest_run_jobs(jobs_of_failed).select("run_id", "jobs")
    j = failed.join(latest, "run_id", "left")
    jobs = F.coalesce(F.col("jobs"), F.array().cast(JOB_ARRAY))
    per_job = F.transform(jobs, lambda job, i: F.when(
        job.isNotNull() & (job["conclusion"] == "failure"), _job_failures(job, i))
        .otherwise(F.array().cast(FAILURE_ARRAY)))
    found = F.flatten(per_job)
    placeholder = F.array(F.struct(
        F.lit(None).cast("int").alias("job_no"), F.lit(None).cast("int").alias("step_no"),
        F.lit(rules.PLACEHOLDER_NAME).alias("job_name"), F.lit(rules.PLACEHOLDER_NAME).alias("step_name"),
        F.lit(None).cast("string").alias("error_text"),
        F.lit(rules.PLACEHOLDER_MESSAGE).alias("error_message")))
    j = j.select("run_id", "repo_id", found.alias("found"))
    return j.withColumn("failures", F.when(F.size("found") > 0, F.col("found")).otherwise(placeholder))


def failed_steps(runs: DataFrame, run_jobs: DataFrame) -> DataFrame:
    """Failed steps of failed jobs of failed runs, from each run's latest fetch."""
    lists = failure_lists(runs, run_jobs)
    return lists.select("run_id", F.explode("found").alias("f")).select(
        "run_id", "f.job_no", "f.step_no", "f.job_name", "f.step_name", "f.error_message",
        "f.error_text")


def unexplained_failures(runs: DataFrame, run_jobs: DataFrame) -> DataFrame:
    """One placeholder failure for each failed run with no failed step."""
    lists = failure_lists(runs, run_jobs).where(F.size("found") == 0)
    return lists.select(
        "run_id",
        F.lit(rules.PLACEHOLDER_NAME).alias("job_name"),
        F.lit(rules.PLACEHOLDER_NAME).alias("step_name"),
        F.lit(rules.PLACEHOLDER_MESSAGE).alias("error_message"),
        F.lit("unknown").alias("failure_type"),
        F.lit(rules.UNKNOWN_CONFIDENCE).alias("confidence"))


CLASS_TYPES = ([t for t, _p in rules.FAILURE_PATTERNS] + [t for _k, t in rules.STEP_NAME_KEYWORDS]
               + ["unknown"])
CLASS_CONFIDENCE = ([rules.PATTERN_CONFIDENCE] * len(rules.FAILURE_PATTERNS)
                    + [rules.KEYWORD_CONFIDENCE] * len(rules.STEP_NAME_KEYWORDS)
                    + [rules.UNKNOWN_CONFIDENCE])


def failure_class(step_name: Column, message: Column) -> Column:
    """1-based index into ``CLASS_TYPES``: first matching pattern group, then keyword, else unknown.

    Each pattern group is one alternation, so a row runs at most five regular
    expressions, once each.
    """
    t = F.lower(F.concat(step_name, F.lit(" "), message))
    name = F.lower(step_name)
    expr = None
    for i, (_type, patterns) in enumerate(rules.FAILURE_PATTERNS, start=1):
        hit = F.regexp_like(t, F.lit(PY_REGEX + "|".join(f"(?:{p})" for p in patterns)))
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, i)
    offset = len(rules.FAILURE_PATTERNS)
    for i, (keywords, _type) in enumerate(rules.STEP_NAME_KEYWORDS, start=offset + 1):
        hit = F.lit(False)
        for kw in keywords:
            hit = hit | name.contains(kw)
        expr = expr.when(hit, i)
    return expr.otherwise(len(CLASS_TYPES))


def with_classification(df: DataFrame, step_name: str = "step_name",
                        message: str = "error_message") -> DataFrame:
    """Add failure_type and confidence; the class index is computed once per row."""
    df = df.withColumn("_cls", failure_class(F.col(step_name), F.col(message)))
    return (df.withColumn("failure_type",
                          F.element_at(F.array(*[F.lit(x) for x in CLASS_TYPES]), F.col("_cls")))
            .withColumn("confidence",
                        F.element_at(F.array(*[F.lit(x) for x in CLASS_CONFIDENCE]), F.col("_cls")))
            .drop("_cls"))


def classify_failures(steps: DataFrame) -> DataFrame:
    """Add failure_type and confidence to failed steps."""
    return with_classification(steps)


def _classified(rows: DataFrame) -> DataFrame:
    """Classify failures; placeholders (no position) are 'unknown' at 0.3 without matching."""
    c = with_classification(rows)
    placeholder = F.col("job_no").isNull()
    return (c.withColumn("failure_type", F.when(placeholder, F.lit("unknown"))
                         .otherwise(F.col("failure_type")))
            .withColumn("confidence", F.when(placeholder, F.lit(rules.UNKNOWN_CONFIDENCE))
                        .otherwise(F.col("confidence"))))


FAILURE_COLS = ["run_id", "repo_id", "job_no", "step_no", "job_name", "step_name", "error_message"]


def all_failures(runs: DataFrame, run_jobs: DataFrame) -> DataFrame:
    """Classified failed steps plus placeholders for failed runs without any."""
    lists = failure_lists(runs, run_jobs)
    rows = lists.select("run_id", "repo_id", F.explode("failures").alias("f")).select(
        "run_id", "repo_id", "f.job_no", "f.step_no", "f.job_name", "f.step_name", "f.error_message")
    return _classified(rows)


def primary_of_runs(runs: DataFrame, run_jobs: DataFrame) -> DataFrame:
    """The first failure of each failed run, classified: the array's first element."""
    lists = failure_lists(runs, run_jobs)
    rows = lists.select("run_id", "repo_id", F.element_at("failures", 1).alias("f")).select(
        "run_id", "repo_id", "f.job_no", "f.step_no", "f.job_name", "f.step_name", "f.error_message")
    return _classified(rows)


def types_by_message(runs: DataFrame, run_jobs: DataFrame) -> DataFrame:
    """(run_id, rule_type): the first failure's type where a pattern matches and its step left a message, else NULL."""
    lists = failure_lists(runs, run_jobs)
    rows = lists.select("run_id", F.element_at("failures", 1).alias("f")).select(
        "run_id", "f.job_no", "f.step_name", "f.error_message", "f.error_text")
    told = (F.col("error_text") != "") & (F.col("confidence") == rules.PATTERN_CONFIDENCE)
    return _classified(rows).select("run_id", F.when(told, F.col("failure_type")).alias("rule_type"))


def root_cause(step_name: Column, failure_type: Column) -> Column:
    expr = F.when((failure_type == "build_error") & F.lower(step_name).contains("gradlew"),
                  F.lit(rules.GRADLEW_ROOT_CAUSE))
    for ftype, cause in rules.ROOT_CAUSES.items():
        expr = expr.when(failure_type == ftype, cause)
    return expr


def infer_root_causes(failures: DataFrame) -> DataFrame:
    """Root-cause text per classified failure; placeholders (no position) get NULL."""
    cause = F.when(F.col("job_no").isNotNull(), root_cause(F.col("step_name"), F.col("failure_type")))
    return failures.select("run_id", "job_no", "step_no", "failure_type", cause.alias("root_cause"))


def assess_healability(failures: DataFrame) -> DataFrame:
    """Per failed run: failure count, healable (any failure) and confidently healable."""
    confident = (F.col("confidence") > rules.UNKNOWN_CONFIDENCE) & \
        ~F.col("failure_type").isin(*rules.NOT_HEALABLE_TYPES)
    agg = failures.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("failures"),
        F.bool_or(confident).alias("confidently_healable"))
    return agg.select("run_id", "failures", (F.col("failures") > 0).alias("healable"),
                      "confidently_healable")


def primary_failures(failures: DataFrame) -> DataFrame:
    """The first failure of each run by (job_no, step_no); a placeholder is its run's only one."""
    cols = [c for c in failures.columns if c != "run_id"]
    first = failures.groupBy("run_id").agg(
        F.min_by(F.struct(*cols), F.struct("job_no", "step_no")).alias("f"))
    return first.select("run_id", "f.*")


def log_excerpts(run_logs: DataFrame, lines: int = rules.EXCERPT_LINES,
                 chars: int = rules.EXCERPT_CHARS) -> DataFrame:
    """The last ``lines`` lines of each job's latest log, cut to its first ``chars`` characters.

    Pieces are split at line feeds with carriage returns kept and a trailing
    empty piece counted, as the healer reads them.
    """
    pieces = F.split(F.col("log_text"), "\n", -1)
    n = F.size(pieces)
    tail = F.slice(pieces, F.greatest(n - (lines - 1), F.lit(1)), lines)
    excerpt = F.substring(F.array_join(tail, "\n"), 1, chars)
    # Cut before grouping, so that whole logs are never shuffled.
    cut = run_logs.select("run_id", "job_name", "fetched_at", F.struct(n.cast("int").alias("lines"), excerpt.alias("excerpt")).alias("log"))
    return cut.groupBy("run_id", "job_name").agg(F.max_by("log", "fetched_at").alias("log")).select("run_id", "job_name", "log.*")


def with_excerpts(primary: DataFrame, excerpts: DataFrame) -> DataFrame:
    """Attach each primary failure's log excerpt ('' when its job has no log)."""
    ex = excerpts.select("run_id", "job_name", "excerpt")
    return (primary.join(ex, ["run_id", "job_name"], "left")
            .withColumn("excerpt", F.coalesce("excerpt", F.lit(""))))


def strategy_text(step_name: Column, message: Column, excerpt: Column) -> Column:
    return F.lower(F.concat(step_name, F.lit(" "), message, F.lit(" "), excerpt))


def substring_rule_priority(t: Column) -> Column:
    """Priority (1-6) of the first substring healing rule that matches ``t``, else NULL."""
    expr = None
    for priority, _name, patterns, _fix, _conf in rules.HEALING_STRATEGIES:
        hit = F.lit(False)
        for p in patterns:
            hit = hit | t.contains(p.lower())
        expr = F.when(hit, F.lit(priority)) if expr is None else expr.when(hit, priority)
    return expr


STRATEGY_TABLE = ([(p, n, f, c) for p, n, _pats, f, c in rules.HEALING_STRATEGIES]
                  + [rules.GRADLE_FALLBACK, rules.TEST_FALLBACK, rules.MODEL_FALLBACK])


def _with_rule_text(df: DataFrame) -> DataFrame:
    """Materialise the matching text and the first substring rule, each once per row."""
    df = df.withColumn("_t", strategy_text(F.col("step_name"), F.col("error_message"),
                                           F.col("excerpt")))
    return df.withColumn("_sub", substring_rule_priority(F.col("_t")))


def select_strategies(primary_with_excerpt: DataFrame) -> DataFrame:
    """Choose the healing strategy of each run's primary failure."""
    df = _with_rule_text(primary_with_excerpt)
    t, ftype = F.col("_t"), F.col("failure_type")
    priority = (F.when(F.col("_sub").isNotNull(), F.col("_sub"))
                .when((ftype == "build_error") & t.contains("gradle"), rules.GRADLE_FALLBACK[0])
                .when(ftype == "test_failure", rules.TEST_FALLBACK[0])
                .otherwise(rules.MODEL_FALLBACK[0]))
    df = df.withColumn("priority", priority).drop("_t", "_sub")

    def lookup(i: int) -> Column:
        by_priority = {row[0]: row[i] for row in STRATEGY_TABLE}
        arr = F.array(*[F.lit(by_priority[p]) for p in range(1, max(by_priority) + 1)])
        return F.element_at(arr, F.col("priority"))

    return df.select("*", lookup(1).alias("strategy"), lookup(2).alias("fix_type"),
                     lookup(3).alias("strategy_confidence"))


def unmatched_failures(primary_with_excerpt: DataFrame) -> DataFrame:
    """Primary failures that no substring healing rule covers, with the reasons why."""
    df = _with_rule_text(primary_with_excerpt).where(F.col("_sub").isNull())
    t = F.col("_t")
    kind = (F.when(t.contains("test") & t.contains("failed"),
                   F.lit("test failure without a matching rule"))
            .when(t.contains("build"), "build failure without a matching rule")
            .when(t.contains("permission") | t.contains("denied"),
                  "permission problem without a matching rule")
            .otherwise("unrecognised error"))
    reasons = F.concat_ws(
        "; ",
        F.when(F.length("excerpt") < 20, F.lit("log excerpt too short")),
        F.when(F.col("failure_type") == "unknown", F.lit("failure type unknown")),
        kind)
    return df.select("run_id", "failure_type", reasons.alias("reasons"))


def fleet_failure_triage(strategies: DataFrame) -> DataFrame:
    """Failed runs and distinct repositories per (failure type, chosen strategy)."""
    return (strategies.groupBy("failure_type", "strategy")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_distinct("repo_id").alias("repos")))


def error_signature(text: Column) -> Column:
    """Lower-case, digits runs to '#', white space collapsed, trimmed."""
    s = F.regexp_replace(F.lower(text), "(?U)\\d+", "#")
    s = F.regexp_replace(s, "(?U)\\s+", " ")
    return F.regexp_replace(s, "^ | $", "")


def approx_error_signatures(steps: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent failure signatures with their counts.

    Counting is a partial (map-side) aggregate per signature, so only one row
    per distinct signature per task is shuffled; the top ``k`` is taken with a
    per-partition top-k and a final merge (no global sort).
    """
    text = F.col("error_text")
    sig = steps.where(text.isNotNull() & (text != "")).select(error_signature(text).alias("signature"))
    counts = sig.groupBy("signature").agg(F.count(F.lit(1)).cast("double").alias("failures_est"))
    top = counts.orderBy(F.desc("failures_est"), "signature").limit(k)
    w = Window.orderBy(F.desc("failures_est"), "signature")
    return top.select("signature", "failures_est", F.row_number().over(w).alias("rank"))
