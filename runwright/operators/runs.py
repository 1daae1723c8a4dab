"""Run monitoring: current run state, recent runs, commit-to-run matching,
routing, metrics, time to green and the repository circuit breaker.

Run status arrives as a stream of webhook events, out of order, sometimes
hours late and sometimes twice.  Every operator here starts from
``run_state``: the current event of each run is the one with the greatest
``updated_at``, ties broken by the greater ``event_id``.  ``max_by`` is a
partial aggregate, so the collapse happens map-side before the shuffle on
``run_id`` and repeated deliveries cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwright.functions import rules
from runwright.operators.asof import next_match, running_sums
from runwright.session import shared

STATE_FIELDS = ["repo_id", "workflow_id", "run_number", "head_branch", "head_sha", "status",
                "conclusion", "created_at", "updated_at", "html_url", "event_id"]


def run_state(run_events: DataFrame) -> DataFrame:
    """One row per run from its current event.

    Columns: run_id, the event's fields, ``started_at`` (its created_at) and
    ``completed_at`` (its updated_at when status is exactly 'completed').
    """
    current = run_events.groupBy("run_id").agg(
        F.max_by(F.struct(*STATE_FIELDS), F.struct("updated_at", "event_id")).alias("e"))
    return current.select(
        "run_id", "e.*",
        F.col("e.created_at").alias("started_at"),
        F.when(F.col("e.status") == "completed", F.col("e.updated_at")).alias("completed_at"))


def duration_seconds(start: str, end: str) -> F.Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1e6)


def latest_runs(runs: DataFrame, k: int = 5, by_branch: bool = False) -> DataFrame:
    """The newest ``k`` runs per repository (optionally per branch), by start then run_id.

    ``row_number() <= k`` lets Spark insert a partial window-group limit before
    the shuffle, so a repository with millions of runs ships only k rows per
    input partition.
    """
    part = ["repo_id", "head_branch"] if by_branch else ["repo_id"]
    w = Window.partitionBy(*part).orderBy(F.desc("started_at"), F.desc("run_id"))
    return (runs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("repo_id", "rank", "run_id", "head_branch",
                    F.col("started_at").alias("created_at"), "status", "conclusion"))


def match_commits_to_runs(commits: DataFrame, runs: DataFrame,
                          wait_seconds: int = rules.RUN_DISCOVERY_SECONDS) -> DataFrame:
    """For each commit, the earliest run on its branch starting within ``wait_seconds``.

    The candidate runs share repo_id and have head_branch equal to the
    commit's branch; start is at or after the commit and at most
    ``wait_seconds`` later.  Earliest by start, then smallest run_id.  The
    commit's head_sha is deliberately not used.
    """
    c = commits.select("repo_id", "commit_sha", "branch_name", "committed_at").dropDuplicates(
        ["repo_id", "commit_sha"])
    r = runs.select("repo_id", F.col("head_branch").alias("branch_name"), "started_at", "run_id")
    m = next_match(c, r, ["repo_id", "branch_name"], "committed_at", "started_at", ["run_id"],
                   strict=False, bucket_seconds=max(wait_seconds, 1) * 12)
    ok = F.col("match").isNotNull() & (
        F.col("match.t") - F.unix_micros("committed_at") <= F.lit(wait_seconds * 1_000_000))
    return m.select(
        "repo_id", "commit_sha",
        F.when(ok, F.col("match.run_id")).alias("run_id"),
        F.when(ok, F.timestamp_micros(F.col("match.t"))).alias("run_started_at"),
        F.coalesce(ok, F.lit(False)).alias("found"))


def route_run_outcomes(runs: DataFrame) -> DataFrame:
    """Route each run: complete (success, cancelled, skipped), diagnose (failure), else fail."""
    c = F.col("conclusion")
    route = (F.when(c.isin("success", "cancelled", "skipped"), "complete")
             .when(c == "failure", "diagnose").otherwise("fail"))
    return runs.select("run_id", "status", "conclusion", route.alias("route"))


def run_metrics(runs: DataFrame) -> DataFrame:
    """Runs, completions, failures, failure rate and mean duration per repo and UTC start day.

    Durations are summed as exact integer microseconds, so the mean does not
    depend on the order in which partitions are combined.
    """
    done = F.col("status") == "completed"
    agg = (runs.withColumn("day", F.to_date("started_at"))
           .groupBy("repo_id", "day")
           .agg(F.count(F.lit(1)).alias("runs"),
                F.count(F.when(done, 1)).alias("completed"),
                F.count(F.when(F.col("conclusion") == "failure", 1)).alias("failures"),
                F.sum(F.when(done, F.unix_micros("updated_at") - F.unix_micros("started_at")))
                .alias("_dur_us")))
    rate = F.when(F.col("completed") > 0, F.col("failures") / F.col("completed"))
    mean = F.when(F.col("completed") > 0, F.col("_dur_us") / F.col("completed") / F.lit(1e6))
    return agg.select("repo_id", "day", "runs", "completed", "failures",
                      rate.alias("failure_rate"), mean.alias("avg_duration_seconds"))


def time_to_green(runs: DataFrame) -> DataFrame:
    """For each failed run, the first later successful run on the same repo and branch."""
    failed = runs.where(F.col("conclusion") == "failure").select(
        "run_id", "repo_id", "head_branch", "started_at")
    green = runs.where(F.col("conclusion") == "success").select(
        "repo_id", "head_branch", "started_at", F.col("run_id").alias("green_run_id"))
    m = next_match(failed, green, ["repo_id", "head_branch"], "started_at", "started_at",
                   ["green_run_id"], strict=True)
    return m.select(
        "run_id", "repo_id", "head_branch", F.col("match.green_run_id").alias("green_run_id"),
        ((F.col("match.t") - F.unix_micros("started_at")) / F.lit(1e6)).alias("seconds_to_green"))


def circuit_breaker(runs: DataFrame, threshold: int = 5, pause_seconds: int = 3600) -> DataFrame:
    """Pause a repository after ``threshold`` consecutive failed runs.

    Completed runs concluding success or failure are ordered per repository by
    completion time, then run_id; other conclusions are ignored.  Each maximal
    streak of failures of length >= threshold gives one pause from its
    ``threshold``-th failure until ``pause_seconds`` after its last failure.

    Gaps and islands without a per-repository window: running counts of
    successes (the streak id) and failures come from bucketed prefix sums;
    streaks are a partial aggregate; the ``threshold``-th failure of a streak
    is found by an equi-join on (repo_id, running failure count).
    """
    r = (runs.where((F.col("status") == "completed") & F.col("conclusion").isin("success", "failure"))
         .select("repo_id", "run_id", F.col("updated_at").alias("done_at"),
                 (F.col("conclusion") == "success").cast("long").alias("ok"),
                 (F.col("conclusion") == "failure").cast("long").alias("fail")))
    r = running_sums(r, ["repo_id"], "done_at", ["run_id"], ["ok", "fail"])
    fails = r.where(F.col("fail") == 1).select(
        "repo_id", "done_at", F.col("cum_ok").alias("streak"), F.col("cum_fail").alias("nth"))
    streaks = (fails.groupBy("repo_id", "streak")
               .agg(F.count(F.lit(1)).alias("failures"), F.min("nth").alias("first_nth"),
                    F.max("done_at").alias("last_failure"))
               .where(F.col("failures") >= threshold)
               .withColumn("nth", F.col("first_nth") + (threshold - 1)))
    nth = fails.select("repo_id", "nth", F.col("done_at").alias("paused_from"))
    return (streaks.join(nth, ["repo_id", "nth"])
            .select("repo_id", "paused_from",
                    (F.col("last_failure") + F.expr(f"INTERVAL {pause_seconds} SECONDS"))
                    .alias("paused_until"),
                    F.col("failures").cast("int").alias("failures")))


def branch_health_timeline(runs: DataFrame) -> DataFrame:
    """Alternating green and red intervals per repository and branch.

    Completed runs concluding success (green) or failure (red) are ordered per
    repository and branch by completion time, then run_id; other conclusions
    and runs without a repository or branch are ignored.  Each maximal streak
    of one colour is an interval from its first run's completion until the
    next streak's first completion (open, with no end, for the branch's
    current colour).

    Built like the circuit breaker, without a window over a whole branch:
    bucketed prefix sums give each run the running counts of green and red
    runs.  A red streak is identified by the green count before it and a green
    streak by the red count, so streaks are a partial aggregate; the streak
    that follows is found by an equi-join on the opposite colour and the
    streak's last running count of its own colour.
    """
    part = ["repo_id", "head_branch"]
    r = (runs.where((F.col("status") == "completed") & F.col("conclusion").isin("success", "failure")
                    & F.col("repo_id").isNotNull() & F.col("head_branch").isNotNull())
         .select(*part, "run_id", F.col("updated_at").alias("done_at"),
                 (F.col("conclusion") == "success").cast("long").alias("ok"),
                 (F.col("conclusion") == "failure").cast("long").alias("fail")))
    r = running_sums(r, part, "done_at", ["run_id"], ["ok", "fail"])
    green = F.col("ok") == 1
    r = r.select(*part, "run_id", "done_at",
                 F.when(green, "green").otherwise("red").alias("health"),
                 F.when(green, F.col("cum_fail")).otherwise(F.col("cum_ok")).alias("streak"),
                 F.when(green, F.col("cum_ok")).otherwise(F.col("cum_fail")).alias("own"))
    streaks = shared(r.groupBy(*part, "health", "streak").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min(F.struct("done_at", "run_id")).alias("first"),
        F.max(F.struct("done_at", "run_id")).alias("last"),
        F.max("own").alias("next_streak")))
    # each streak keyed as the successor of the opposite-coloured streak before it
    following = streaks.select(
        *part, F.when(F.col("health") == "green", "red").otherwise("green").alias("health"),
        F.col("streak").alias("next_streak"), F.col("first.done_at").alias("ended_at"))
    out = streaks.join(following, [*part, "health", "next_streak"], "left")
    return out.select(
        *part, "health",
        F.col("first.done_at").alias("started_at"), "ended_at",
        ((F.unix_micros("ended_at") - F.unix_micros("first.done_at")) / F.lit(1e6))
        .alias("duration_seconds"),
        "runs", F.col("first.run_id").alias("first_run_id"),
        F.col("last.run_id").alias("last_run_id"))


def approx_failing_repos_daily(runs: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimated distinct repositories with a failed run, per UTC day of the current event.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``): each task builds
    a sketch per day and only sketches are shuffled, so the cost does not grow
    with the number of distinct repositories.  At small cardinalities the
    sketch keeps exact coupons, so small days are counted exactly.
    """
    failed = runs.where(F.col("conclusion") == "failure").select(
        F.to_date("updated_at").alias("day"), "repo_id")
    return (failed.groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("repo_id", lg_config_k))
                 .cast("double").alias("failing_repos_est")))


def step_failure_trends(runs: DataFrame, run_steps: DataFrame) -> DataFrame:
    """Weekly step occurrences, failures and failure rate per job and step name.

    Steps of runs without any event are left out; the week is the Monday of
    the run's UTC start week.
    """
    weeks = runs.select("run_id", F.date_trunc("week", "started_at").cast("date").alias("week"))
    steps = run_steps.where(F.col("step_no").isNotNull()).select(
        "run_id", "job_name", "step_name", "step_conclusion")
    agg = (steps.join(weeks, "run_id")
           .groupBy("job_name", "step_name", "week")
           .agg(F.count(F.lit(1)).alias("occurrences"),
                F.count(F.when(F.col("step_conclusion") == "failure", 1)).alias("failures")))
    return agg.withColumn("failure_rate", F.col("failures") / F.col("occurrences"))
