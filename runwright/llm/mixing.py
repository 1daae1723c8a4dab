"""Mixing a corpus to target shares of domains when a document may belong to several.

A classifier fitted on labelled documents gives every document a probability for
each domain.  Projected-gradient least squares then finds nonnegative document
rates whose expected tokens per domain match the targets.  Only sums per domain
reach the driver; a document's rate is a function of its own probabilities and
of those sums.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwright.llm.durable import durable

LABELLED_ROWS = 4_000
WORDS = 8
STEPS = 12
SLACK = 0.05
TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def _features(df: DataFrame, text: str, words: list[str]) -> DataFrame:
    """Exact token count and how often each of the given words occurs, per token.

    The text is split once; only the given words are kept to be counted.
    """
    split = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), "[ \\t-\\r]+"), "")
    told = F.array_join(F.filter("mix_words", lambda w: w.isin(words)), "  ")
    df = (df.withColumn("mix_words", split).withColumn("mix_tokens", F.size("mix_words").cast("long"))
          .withColumn("mix_words", F.concat(F.lit(" "), told, F.lit(" "))))
    counts = [((F.octet_length("mix_words") - F.octet_length(F.replace("mix_words", F.lit(f" {w} "), F.lit(""))))
               / F.lit(float(len(f" {w} ".encode()))) / F.greatest("mix_tokens", F.lit(1))) for w in words]
    return df.withColumn("mix_features", array_to_vector(F.array(*counts) if counts else F.array(F.lit(0.0)))).drop("mix_words")


def telling_words(sample: DataFrame, text: str, domain: str) -> list[str]:
    """The most frequent words of every domain of a bounded sample."""
    each = sample.select(domain, F.explode(F.split(text, "[ \\t-\\r]+")).alias("word")).where("word <> ''").groupBy(domain, "word").count()
    place = F.row_number().over(Window.partitionBy(domain).orderBy(F.desc("count"), "word"))
    return [r[0] for r in each.withColumn("place", place).where(F.col("place") <= WORDS).select("word").distinct().orderBy("word").collect()]


def domain_posteriors(docs: DataFrame, labelled: DataFrame, text: str = "text", domain: str = "domain",
                      rows: int = LABELLED_ROWS) -> tuple[DataFrame, list[str]]:
    """``docs`` with mix_tokens and mix_p, the probability of each domain, and the domains in order.

    At most ``rows`` labelled rows (text, domain), chosen by hash, fit the classifier.
    """
    sample = durable(labelled.select(text, domain).where(F.col(domain).isNotNull())
                     .orderBy(F.xxhash64(text, domain), text).limit(rows))
    names = [r[0] for r in sample.select(domain).distinct().orderBy(domain).collect()]
    words = telling_words(sample, text, domain)
    ready = _features(docs, text, words)
    if len(names) < 2:
        return ready.withColumn("mix_p", F.array(F.lit(1.0))), names or ["unknown"]
    known = durable(_features(sample, text, words).select(domain, "mix_features"))
    index = StringIndexer(inputCol=domain, outputCol="mix_label", stringOrderType="alphabetAsc").fit(known)
    model = LogisticRegression(featuresCol="mix_features", labelCol="mix_label", probabilityCol="mix_probability",
                               rawPredictionCol="mix_raw", predictionCol="mix_best", regParam=1e-5, maxIter=30).fit(index.transform(known))
    return model.transform(ready).withColumn("mix_p", vector_to_array("mix_probability")), names


def fit_rates(posteriors: DataFrame, targets: list[float], steps: int = STEPS) -> list[list[float]]:
    """Gradient of every step, from which ``rate`` derives any document's rate.

    Targets are shares; the total is a little over the smallest at which no domain
    has to lose tokens, so that documents are repeated rather than thrown away.
    """
    at = range(len(targets))
    share = [t / (sum(targets) or 1.0) for t in targets]
    gradients: list[list[float]] = []
    start, goal = None, None
    for _ in range(steps):
        sums = posteriors.select("mix_tokens", "mix_p", rate(gradients).alias("r")).agg(
            *(F.sum(F.col("r") * F.col("mix_tokens") * F.col("mix_p")[d]) for d in at)).first()
        now = [float(x or 0.0) for x in sums]
        if start is None:
            start = now
            total = (1 + SLACK) * max((s / t for s, t in zip(now, share) if t > 0), default=0.0)
            goal = [total * t for t in share]
        step = [(n - g) / s if s > 0 else 0.0 for n, g, s in zip(now, goal, start)]
        if max(map(abs, step)) < 1e-6:
            break
        gradients.append(step)
    return gradients


def rate(gradients: list[list[float]]):
    """Rate of a row with probabilities mix_p after the given gradient steps from 1, never negative."""
    if not gradients:
        return F.lit(1.0)
    steps = F.array(*(F.array(*map(F.lit, g)) for g in gradients))
    dot = lambda g: F.aggregate(F.zip_with("mix_p", g, lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(steps, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - dot(g)))


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                   key: str = "doc_id", text: str = "text", columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with domain, tokens, rate and copies; rows whose copies come to zero go.

    ``copies`` rounds the rate up or down by a hash of the key, so that its mean is
    the rate.  Domains without a target get none; empty texts have rate as any other
    and weigh nothing.  Texts are classified once and written with the given
    columns, so leave out the text where it is not needed.
    """
    columns = columns or docs.columns
    scored, names = domain_posteriors(docs, labelled, text)
    scored = durable(scored.select(*columns, "mix_tokens", F.transform("mix_p", lambda p: F.round(p, 4)).alias("mix_p")))
    small = durable(scored.groupBy("mix_p").agg(F.sum("mix_tokens").alias("mix_tokens")))
    wanted = [float(targets.get(n, 0.0)) for n in names]
    gradients = fit_rates(small, wanted if sum(wanted) else [1.0] * len(names))
    place = F.array_position("mix_p", F.array_max("mix_p")).cast("int")
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (scored.select(*columns, F.element_at(F.array(*map(F.lit, names)), place).alias("mix_domain"),
                          "mix_tokens", rate(gradients).alias("mix_rate"))
            .withColumn("mix_copies", F.floor(F.col("mix_rate") + draw)).where("mix_copies > 0"))


def labelled_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Text and language of the documents that people have labelled."""
    ids = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id")
    chosen = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", F.col("lang").alias("domain"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the rate at which it enters a corpus of the target language shares."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = [c for c in docs.columns if c != "text"]
    return mix_to_targets(docs, labelled_languages(spark, tables), TARGETS, columns=columns)
