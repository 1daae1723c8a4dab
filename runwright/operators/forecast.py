"""Learning from runs: whether a starting run will fail, and what kind of failure a log tells of.

Both learners are logistic regressions that Spark fits over all training rows; only their coefficients, whose
number is fixed, come to the driver.  They train on the first 80% of the labelled time and predict the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwright.operators.asof import running_sums
from runwright.session import shared
from runwright.sources.ingest import latest_logs

TRAIN_SHARE = 0.8
CLIP_LOW, CLIP_HIGH = 0.01, 0.99

# What a run shares with earlier runs whose outcomes may tell of its own.
CIRCLES = {"repo": ["repo_id"], "workflow": ["repo_id", "workflow_id"], "branch": ["repo_id", "head_branch"],
           "commit": ["repo_id", "head_sha"]}
USUAL_RUNS = 5.0
HISTORY = [f"{circle}_{part}" for circle in CIRCLES for part in ("runs", "failed")]

WORD_BUCKETS = 1 << 14


def training_end(starts: DataFrame, start: str) -> Column:
    """The moment after ``TRAIN_SHARE`` of the time between the first and the last start, in microseconds."""
    t = F.unix_micros(start)
    return starts.agg(F.min(t) + TRAIN_SHARE * (F.max(t) - F.min(t))).scalar()


def known_history(runs: DataFrame, run_events: DataFrame) -> DataFrame:
    """Per run, how many runs of its repository, workflow, branch and commit had ended before it started, and failed.

    A run's first result counts, from the moment it was reported: whether a later
    one would replace it was not known then.  Counts come from running sums over
    time buckets, so one busy repository is spread over many tasks.
    """
    keys = F.array(*(F.struct(F.lit(circle).alias("circle"), F.concat_ws("/", *(F.col(c).cast("string") for c in cols)).alias("of"))
                     for circle, cols in CIRCLES.items()))
    ended = run_events.where("status = 'completed' and conclusion in ('success', 'failure')")
    first = ended.groupBy("run_id").agg(F.min_by(
        F.struct("repo_id", "workflow_id", "head_branch", "head_sha", "conclusion", "updated_at"),
        F.struct("updated_at", "event_id")).alias("e")).select("run_id", "e.*")
    row = lambda df, time, result, failed: df.select(
        "run_id", F.explode(keys).alias("k"), F.col(time).alias("t"), F.lit(result).alias("result"),
        failed.cast("long").alias("failed")).select("run_id", "k.*", "t", "result", "failed")
    both = (row(runs, "created_at", 0, F.lit(0))  # before results of the same moment
            .unionByName(row(first, "updated_at", 1, F.col("conclusion") == "failure")))
    sums = running_sums(both, ["circle", "of"], "t", ["result", "run_id"], ["result", "failed"]).where("result = 0")
    of = lambda circle, c: F.max(F.when(F.col("circle") == circle, F.col(c)))
    return sums.groupBy("run_id").agg(*(of(circle, f"cum_{c}").alias(f"{circle}_{name}")
                                        for circle in CIRCLES for c, name in (("result", "runs"), ("failed", "failed"))))


def run_failure_chances(runs: DataFrame, run_events: DataFrame) -> DataFrame:
    """(run_id, p_failure) for every completed run in the last fifth of the time.

    ``runs`` is the current state of each run.  Runs that had ended before that
    fifth are learned from.  Without any, the chance is one half.
    """
    labelled = shared(runs.where("status = 'completed' and conclusion in ('success', 'failure')")
                      .withColumn("label", (F.col("conclusion") == "failure").cast("double")))
    cut = training_end(labelled, "created_at")
    history = known_history(labelled, run_events)
    # Shares of a count that grows towards one: features keep their scale however long the history is.
    grown = [(F.col(f"{c}_{part}") / (F.col(f"{c}_runs") + USUAL_RUNS)).alias(f"{c}_{part}") for c in CIRCLES for part in ("runs", "failed")]
    rows = (labelled.select("run_id", "label", (F.unix_micros("updated_at") < cut).alias("train"), (F.unix_micros("created_at") >= cut).alias("test"))
            .join(history.select("run_id", *grown), "run_id"))
    rows = shared(VectorAssembler(inputCols=HISTORY, outputCol="features").transform(rows))
    train, test = rows.where("train"), rows.where("test")
    if train.isEmpty():
        return test.select("run_id", F.lit(0.5).alias("p_failure"))
    model = LogisticRegression(regParam=0.01, family="multinomial").fit(train)
    chance = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return model.transform(test).select("run_id", F.greatest(F.lit(CLIP_LOW), F.least(F.lit(CLIP_HIGH), chance)).alias("p_failure"))


def log_words(run_logs: DataFrame) -> DataFrame:
    """(run_id, words): numbers of the different words in all logs of a run, for runs with a log that isn't empty.

    Words are hashed into a fixed number of buckets before they are gathered, so
    that a run with endless logs stays small.
    """
    logs = latest_logs(run_logs).where("log_text <> ''")
    words = F.array_distinct(F.split(F.lower("log_text"), "[^\\p{L}_]+"))
    bucket = F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS)).cast("int")
    return (logs.select("run_id", F.explode(words).alias("word")).select("run_id", bucket.alias("word"))
            .groupBy("run_id").agg(F.collect_set("word").alias("words")))


def failure_types_from_logs(failures: DataFrame, run_logs: DataFrame) -> DataFrame:
    """(run_id, rule_type, failure_type): the type of each failure as its run's log tells it.

    ``failures`` have run_id, started_at and rule_type, NULL where the step's
    message tells nothing.  Failures with a type from the first 80% of their time
    are learned from, all others are returned.  Step names and messages are never
    looked at.  Without any to learn from, failure_type is NULL.
    """
    logs = log_words(run_logs.join(failures.select("run_id"), "run_id", "left_semi"))
    rows = shared(failures.join(logs, "run_id"))
    train = F.col("rule_type").isNotNull() & F.coalesce(
        F.unix_micros("started_at") < training_end(rows.where("rule_type is not null"), "started_at"), F.lit(False))
    rows = shared(HashingTF(numFeatures=WORD_BUCKETS, binary=True, inputCol="words", outputCol="features")
                  .transform(rows.withColumn("train", train)))
    known, rest = rows.where("train"), rows.where("not train")
    types = [r[0] for r in known.select("rule_type").distinct().orderBy("rule_type").collect()]  # as many as there are rules at most
    if not types:
        return rest.select("run_id", "rule_type", F.lit(None).cast("string").alias("failure_type"))
    names = F.array(*map(F.lit, types))
    labelled = known.withColumn("label", (F.array_position(names, F.col("rule_type")) - 1).cast("double"))
    model = LogisticRegression(regParam=0.01, tol=1e-3, maxIter=30, family="multinomial").fit(labelled)
    return model.transform(rest).select("run_id", "rule_type", F.element_at(names, F.col("prediction").cast("int") + 1).alias("failure_type"))
