"""Agent activity: audit trail, request funnel, stage timings, model usage
and model answers.

Stage histories are short (tens of rows per request), so per-request windows
are bounded; everything fleet-wide is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwright.functions import rules
from runwright.functions.yamlshred import shred
from runwright.session import shared


def stage_rows(agent_audit: DataFrame) -> DataFrame:
    """Audit rows with the duplicate of a doubly-recorded stage removed.

    A stage recorded as '<Name>Agent' and directly after (next seq, same
    action) as '<Name>' counts once, as the 'Agent' row.  Repeated deliveries
    (equal pipeline_id and seq are copies) sit next to each other in seq
    order, so both steps use one window over the request and one shuffle.
    """
    w = Window.partitionBy("pipeline_id").orderBy("seq")
    a = (agent_audit.withColumn("_copy", F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False)))
         .where(~F.col("_copy")).drop("_copy"))
    prev = F.struct(F.lag("seq").over(w).alias("seq"), F.lag("agent").over(w).alias("agent"),
                    F.lag("action").over(w).alias("action"))
    a = a.withColumn("_prev", prev)
    dup = ((F.col("_prev.seq") == F.col("seq") - 1) & (F.col("_prev.action") == F.col("action"))
           & (F.col("_prev.agent") == F.concat(F.col("agent"), F.lit("Agent"))))
    return a.where(~F.coalesce(dup, F.lit(False))).drop("_prev")


def audit_trail(agent_audit: DataFrame, by_seq: bool = False) -> DataFrame:
    """Ordered stage history per request; results cut to 500 characters.

    Stages are numbered from 1, or keep their ``seq``, which does not shift
    when an earlier stage arrives late.
    """
    s = stage_rows(agent_audit)
    w = Window.partitionBy("pipeline_id").orderBy("seq")
    place = F.col("seq") if by_seq else F.row_number().over(w).cast("int").alias("ordinal")
    return s.select("pipeline_id", place, "agent",
                    "action", F.substring("result", 1, rules.AUDIT_RESULT_CHARS).alias("result"),
                    "duration_seconds", "recorded_at",
                    F.coalesce(F.col("agent") == "error", F.lit(False)).alias("is_error"))


def strip_agent_suffix(agent: Column) -> Column:
    return F.regexp_replace(agent, "Agent$", "")


def request_outcomes(pipelines: DataFrame, agent_audit: DataFrame) -> DataFrame:
    """Per distinct request: last non-error stage (or 'none') and outcome."""
    s = stage_rows(agent_audit)
    per = s.groupBy("pipeline_id").agg(
        F.max_by(F.when(F.col("agent") != "error", F.col("agent")),
                 F.when(F.col("agent") != "error", F.col("seq"))).alias("last_agent"),
        F.bool_or(F.col("agent") == "error").alias("has_error"))
    p = pipelines.select("pipeline_id").distinct()
    j = p.join(per, "pipeline_id", "left")
    return j.select("pipeline_id",
                    F.coalesce(strip_agent_suffix(F.col("last_agent")), F.lit("none")).alias("last_stage"),
                    F.when(F.coalesce("has_error", F.lit(False)), "error").otherwise("finished")
                    .alias("outcome"))


def request_funnel(pipelines: DataFrame, agent_audit: DataFrame) -> DataFrame:
    """Requests per (last stage, outcome)."""
    return (request_outcomes(pipelines, agent_audit).groupBy("last_stage", "outcome")
            .agg(F.count(F.lit(1)).alias("requests")))


HISTOGRAM_BUCKETS = 4096


def exact_percentiles(values: DataFrame, key: str, value: str, quantiles: dict[str, float],
                      buckets: int = HISTOGRAM_BUCKETS) -> DataFrame:
    """Exact percentiles (linear interpolation at q*(n-1)) per ``key`` without one task per key.

    1. Per key: count, min and max (partial aggregate).
    2. Values fall into ``buckets`` log-spaced buckets; counts per (key,
       bucket) form a small histogram whose running counts locate the bucket
       and the rank inside it of every needed order statistic.
    3. Only the located buckets are read again; their values are collapsed to
       (value, count) and ranked, which fixes each order statistic exactly.
    A key holding most of the rows is thus split over its buckets.
    """
    v = F.col(value)
    base = shared(values.where(v.isNotNull()).select(key, value))
    stats = base.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_lo"),
                                  F.max(value).alias("_hi"))
    span = F.log1p(F.col("_hi") - F.col("_lo"))
    bucket = F.when(span > 0, F.least(F.floor(F.log1p(v - F.col("_lo")) / span * buckets),
                                      F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int")
    bucketed = shared(base.join(stats.select(key, "_lo", "_hi"), key).withColumn("_b", bucket))
    hist = bucketed.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_upto", F.sum("_c").over(w)).withColumn("_before", F.col("_upto") - F.col("_c"))

    ranks = []
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        ranks += [F.struct(F.lit(name).alias("_q"), F.floor(pos).cast("long").alias("_r")),
                  F.struct(F.lit(name).alias("_q"), F.ceil(pos).cast("long").alias("_r"))]
    targets = stats.select(key, F.explode(F.array(*ranks)).alias("t")).select(key, "t._q", "t._r")
    located = (targets.join(hist, key)
               .where((F.col("_r") >= F.col("_before")) & (F.col("_r") < F.col("_upto")))
               .select(key, "_q", "_r", "_b", (F.col("_r") - F.col("_before")).alias("_rin")))
    wanted = located.select(key, "_b").distinct()
    distinct_vals = (bucketed.join(wanted, [key, "_b"], "left_semi")
                     .groupBy(key, "_b", value).agg(F.count(F.lit(1)).alias("_cv")))
    wv = Window.partitionBy(key, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    distinct_vals = (distinct_vals.withColumn("_vupto", F.sum("_cv").over(wv))
                     .withColumn("_vbefore", F.col("_vupto") - F.col("_cv")))
    at_rank = (located.join(distinct_vals, [key, "_b"])
               .where((F.col("_rin") >= F.col("_vbefore")) & (F.col("_rin") < F.col("_vupto")))
               .select(key, "_q", "_r", F.col(value).alias("_v")))
    per_q = at_rank.groupBy(key, "_q").agg(
        F.min("_r").alias("_rlo"), F.max("_r").alias("_rhi"),
        F.min_by("_v", "_r").alias("_vlo"), F.max_by("_v", "_r").alias("_vhi"))
    qs = per_q.join(stats.select(key, "_n"), key)
    pos = None
    for name, q in quantiles.items():
        term = F.lit(q) * (F.col("_n") - 1)
        pos = F.when(F.col("_q") == name, term) if pos is None else pos.when(F.col("_q") == name, term)
    interp = F.when(F.col("_rhi") == F.col("_rlo"), F.col("_vlo")).otherwise(
        F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (pos - F.col("_rlo")))
    wide = qs.groupBy(key).pivot("_q", list(quantiles)).agg(F.first(interp))
    return wide


def stage_timings(agent_audit: DataFrame) -> DataFrame:
    """Count, total, median, 95th percentile and maximum of stage durations per agent.

    Percentiles are exact (linear interpolation) and computed with
    :func:`exact_percentiles`, so no agent's durations are gathered in one task.
    The total is summed in DECIMAL, so it does not depend on summation order.
    """
    s = stage_rows(agent_audit).where((F.col("agent") != "error")
                                      & F.col("duration_seconds").isNotNull())
    d = F.col("duration_seconds")
    totals = s.groupBy("agent").agg(
        F.count(F.lit(1)).alias("stages"),
        F.sum(d.cast("decimal(38,18)")).cast("double").alias("total_seconds"),
        F.max(d).alias("max_seconds"))
    pct = exact_percentiles(s, "agent", "duration_seconds", {"p50": 0.5, "p95": 0.95})
    return totals.join(pct, "agent").select("agent", "stages", "total_seconds", "p50", "p95",
                                            "max_seconds")


def model_usage(model_responses: DataFrame) -> DataFrame:
    """Calls, completed calls, tokens and mean latency per model."""
    return model_responses.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("done"), 1)).alias("done_calls"),
        F.coalesce(F.sum("prompt_eval_count"), F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce(F.sum("eval_count"), F.lit(0)).cast("long").alias("output_tokens"),
        F.avg(F.col("total_duration") / F.lit(1e9)).alias("avg_seconds"))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def extract_answer(content: Column) -> Column:
    """The usable text of a model answer: a yaml fence, else any fence, else the whole text."""
    c = _strip(content)
    yaml_at = F.instr(c, "```yaml")
    fence_at = F.instr(c, "```")
    after_yaml = F.substring_index(F.substr(c, yaml_at + F.lit(7)), "```", 1)
    after_fence = F.substring_index(F.substr(c, fence_at + F.lit(3)), "```", 1)
    return (F.when(yaml_at > 0, _strip(after_yaml)).when(fence_at > 0, _strip(after_fence))
            .otherwise(c))


def merge_model_responses(model_responses: DataFrame) -> DataFrame:
    """Unwrap each answer and decide whether it is used (else the job falls back)."""
    r = model_responses.select("request_id", "pipeline_id", "purpose", "done",
                               extract_answer(F.col("content")).alias("extracted"))
    parsed = shred(r, content_col="extracted")
    usable = (F.coalesce(F.col("done"), F.lit(False)) & (F.col("extracted") != "")
              & ((F.col("purpose") != "workflow") | F.col("doc.syntax_ok")))
    return parsed.select("request_id", "pipeline_id", "purpose", "extracted",
                         F.coalesce(usable, F.lit(False)).alias("usable"))
