"""Learning the chance that a healing attempt fixes the build.

The success rate of each kind of fix over the training attempts is where the
prediction starts; its log odds then move with the attempt number and the
repository's history.  The history holds only outcomes known when the attempt
was committed.  Each effect is shrunk by how uncertain it is, at every size of
data alike: one that chance could explain is zero.  And the effects only count
if those learned from the earlier training attempts clearly improve the
prediction of the later ones, so that what does not last is not learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwright.operators.asof import running_sums
from runwright.operators.remediate import fix_kind
from runwright.session import shared

CLIP_LOW, CLIP_HIGH = 0.01, 0.99
TEST_SHARE = 0.2
PRIOR_WEIGHT = 5.0
STANDARD_ERRORS = 3.0
FEATURES = ["later_attempt", "repo_lift", "repo_fail_lift"]


def history_features(labelled: DataFrame, runs: DataFrame) -> DataFrame:
    """What was known of each attempt's repository: attempts, successes, runs, failed runs.

    An outcome counts from the last update of its run on, and only for attempts
    committed after that.  Attempts and outcomes are merged in time order and
    counted with bucketed running sums, so a repository with a large share of
    all runs is spread over its time buckets.
    """
    def events(df: DataFrame, name: str, time: str, order: int, **counts: Column) -> DataFrame:
        return df.select("repo_id", F.col(name).cast("string").alias("commit_sha"), F.col(time).alias("t"),
                         F.lit(order).alias("_kind"),
                         *(counts.get(c, F.lit(0)).cast("long").alias(c) for c in ("is_attempt", "ok", "is_run", "failed")))

    ended = runs.where(F.col("conclusion").isNotNull())
    known = labelled.join(ended.select("run_id", F.col("updated_at").alias("known_at")), "run_id")
    merged = (events(labelled, "commit_sha", "committed_at", 0)
              .unionByName(events(known, "commit_sha", "known_at", 1, is_attempt=F.lit(1), ok=F.col("label")))
              .unionByName(events(ended, "run_id", "updated_at", 2, is_run=F.lit(1), failed=F.col("conclusion") == "failure")))
    cols = ["is_attempt", "ok", "is_run", "failed"]
    sums = running_sums(merged, ["repo_id"], "t", ["_kind", "commit_sha"], cols)
    return sums.where(F.col("_kind") == 0).select(
        "repo_id", "commit_sha", *[F.col(f"cum_{c}").alias(f"prior_{c}") for c in cols])


def _clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(CLIP_LOW)), F.lit(CLIP_HIGH))


def _with_start(train: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` with the log odds of its fix's training success rate (the overall rate for a new fix)."""
    overall = train.agg(F.avg("label")).scalar()
    rates = train.groupBy("fix").agg(F.avg("label").alias("_rate"))
    p = _clipped(F.coalesce("_rate", overall, F.lit(0.5)))
    return df.join(rates, "fix", "left").withColumn("start", F.log(p / (1 - p))).drop("_rate")


def _with_features(train: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` with its start and how far attempt number and repository depart from the training average.

    Departures, unlike counts, do not drift as history grows.
    """
    mean = train.agg(F.avg("label").alias("ok"), F.avg(F.log("attempt_number")).alias("number"),
                     (F.sum("prior_failed") / F.nullif(F.sum("prior_is_run"), F.lit(0))).alias("failed"))
    of = lambda name: F.coalesce(mean.select(name).scalar(), F.lit(0.0))
    lift = lambda hits, n, usual: (F.col(hits) - usual * F.col(n)) / (F.col(n) + PRIOR_WEIGHT)
    return (_with_start(train, df).withColumn("later_attempt", F.log("attempt_number") - of("number"))
            .withColumn("repo_lift", lift("prior_ok", "prior_is_attempt", of("ok")))
            .withColumn("repo_fail_lift", lift("prior_failed", "prior_is_run", of("failed"))))


def _sigmoid(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def effects(ready: DataFrame) -> dict[str, float]:
    """Change of the log odds per unit of each feature: one Newton step from the start, shrunk.

    An effect within ``STANDARD_ERRORS`` of zero becomes zero, larger ones lose
    less the surer they are.  Attempts of one repository often share a run and
    so an outcome; the errors therefore count repositories, not attempts.
    """
    p = _sigmoid(F.col("start"))
    each = ready.groupBy("repo_id").agg(
        *(F.sum(F.col(x) * (F.col("label") - p)).alias(f"slope_{x}") for x in FEATURES),
        *(F.sum(F.col(x) * F.col(x) * p * (1 - p)).alias(f"weight_{x}") for x in FEATURES))
    sums = each.agg(*(F.struct(F.sum(f"slope_{x}").alias("slope"), F.sum(F.pow(f"slope_{x}", F.lit(2))).alias("spread"),
                               F.sum(f"weight_{x}").alias("weight")).alias(x) for x in FEATURES)).first()
    out = {}
    for x in FEATURES:
        slope, spread, weight = sums[x]
        sure = slope * slope / spread if spread and weight else 0.0
        out[x] = slope / weight * (1 - STANDARD_ERRORS ** 2 / sure) if sure > STANDARD_ERRORS ** 2 else 0.0
    return out


def _moved(found: dict[str, float]) -> Column:
    odds = F.col("start")
    for feature, effect in found.items():
        odds = odds + F.lit(effect) * F.col(feature)
    return _clipped(_sigmoid(odds))


def lasting(earlier: DataFrame, later: DataFrame) -> bool:
    """Whether effects learned from ``earlier`` lower the log loss on ``later`` by more than chance could."""
    loss = lambda p: -F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))
    gain = loss(_moved({})) - loss(_moved(effects(_with_features(earlier, earlier))))
    total, spread = (_with_features(earlier, later).groupBy("repo_id").agg(F.sum(gain).alias("gain"))
                     .agg(F.sum("gain"), F.sum(F.col("gain") * F.col("gain"))).first())
    return bool(spread) and total > STANDARD_ERRORS * spread ** 0.5


def strategy_confidence(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """p_success for each labelled attempt in the last 20% of the labelled time span."""
    lab = (outcomes.where(F.col("resulted_in_success").isNotNull())
           .withColumn("label", F.col("resulted_in_success").cast("double"))
           .withColumn("fix", fix_kind(F.col("commit_message"))))
    data = lab.join(history_features(lab, runs), ["repo_id", "commit_sha"])
    data = shared(data.withColumn("_t", F.unix_micros("committed_at").cast("double")))
    first, last = data.agg(F.min("_t"), F.max("_t")).first()
    if first is None:
        return data.select("repo_id", "commit_sha", F.lit(None).cast("double").alias("p_success"))
    at = lambda share: F.col("_t") < first + share * (last - first)
    known = 1 - TEST_SHARE
    train, test = data.where(at(known)), data.where(~at(known))
    found = effects(_with_features(train, train)) if lasting(train.where(at(known ** 2)), train.where(~at(known ** 2))) else {}
    return _with_features(train, test).select("repo_id", "commit_sha", _moved(found).alias("p_success"))
