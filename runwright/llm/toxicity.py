"""Toxicity by two Kneser-Ney word models, one of toxic and one of ordinary documents.

A word's weight is the number of different words it follows in its class, less a
discount.  Both models back off to the same continuation counts of all labelled text, so a
rare expression counts for neither side until labelled text tells them apart.
The length-normalised log-likelihoods of a text are compared, along with its
strongest words, and a logistic curve fitted on other labelled documents turns the result into a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.llm.texts import lower_ascii, map_texts, mix, text_bytes, word_bounds, word_hashes

LABELLED_ROWS = 6_000
LEAST_COUNT = 3
DISCOUNT = 2.5


def tokens(text: str) -> np.ndarray:
    raw = lower_ascii(text_bytes(text))
    # punctuation at words' ends would split counts of one word
    raw = np.where((raw < 48) | ((raw > 57) & (raw < 97)) | ((raw > 122) & (raw < 128)), 32, raw).astype(np.uint8)
    return word_hashes(raw, word_bounds(raw)[0])


def pairs(words: np.ndarray) -> np.ndarray:
    before = np.concatenate([np.zeros(min(1, len(words)), np.uint64), words[:-1]])
    return mix(before * np.uint64(3) + words)


def count_expressions(marked: DataFrame, text: str, toxic: str) -> DataFrame:
    """(word, pair, t, o): how often each word pair stands in toxic and in ordinary rows."""
    def count(batches):
        for batch in batches:
            found = [(tokens(t or ""), bool(y)) for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            if not found:
                continue
            words = np.concatenate([w for w, _ in found])
            both = np.concatenate([pairs(w) for w, _ in found])
            side = np.concatenate([np.full(len(w), y) for w, y in found])
            each, first, back = np.unique(both, return_index=True, return_inverse=True)
            bad = np.bincount(back, side, len(each)).astype(np.int64)
            every = np.bincount(back, minlength=len(each))
            yield pa.RecordBatch.from_arrays([pa.array(words[first].view(np.int64)), pa.array(each.view(np.int64)),
                                              pa.array(bad), pa.array(every - bad)], ["word", "pair", "t", "o"])

    return (marked.select(text, toxic).mapInArrow(count, "word long, pair long, t long, o long")
            .groupBy("word", "pair").agg(F.sum("t").alias("t"), F.sum("o").alias("o")))


class Ratios:
    """Log ratio of the toxic to the ordinary model for every word of a text."""

    def __init__(self, counts: DataFrame):
        by_word = counts.groupBy("word").agg(
            F.sum(F.expr("int(t > 0)")).alias("ct"), F.sum(F.expr("int(o > 0)")).alias("co"),
            F.sum("t").alias("t"), F.sum("o").alias("o")).persist()
        total = by_word.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("ct", "co")), F.sum(F.expr("int(ct > 0)")),
                            F.sum(F.expr("int(co > 0)"))).first()
        nt, no, kt, ko = (float(x or 0) + 1.0 for x in total)
        words = by_word.where(F.col("t") + F.col("o") >= LEAST_COUNT).toPandas().sort_values("word")
        by_word.unpersist()
        shared = (words.ct + words.co).to_numpy(float) / (nt + no)
        keep = lambda n: np.maximum(n.to_numpy(float) - DISCOUNT, 0)
        low_t = keep(words.ct) / nt + DISCOUNT * kt / nt * shared
        low_o = keep(words.co) / no + DISCOUNT * ko / no * shared
        self.words = words.word.to_numpy(np.int64)
        self.word_ratio = np.log(low_t / low_o) if len(words) else np.zeros(0)

    def __call__(self, text: str) -> np.ndarray:
        words = tokens(text).view(np.int64)
        if not len(self.words) or not len(words):
            return np.zeros(len(words))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.word_ratio[at], 0.0)


def evidence(ratios: np.ndarray) -> tuple[float, float]:
    """Mean log ratio per word, and the second largest of a single word: one odd word proves nothing."""
    if len(ratios) < 2:
        return float(ratios.sum()), 0.0
    return float(ratios.mean()), float(np.partition(ratios, -2)[-2])


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[float]:
    """Slopes and offset of the logistic curve through labelled rows of x; a flat one without both labels."""
    flat = [0.0] * x.shape[1]
    if not len(y) or y.min() == y.max():
        return [*flat, 4.0 if len(y) and y.max() else -4.0]
    features = np.column_stack([x, np.ones(len(x))])
    pull = np.array([1.0] * x.shape[1] + [1e-6])
    fit = np.zeros(x.shape[1] + 1)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        slope = features.T @ (weight * (y - p)) - pull * fit
        bend = (features.T * (weight * p * (1 - p))) @ features + np.diag(pull)
        fit += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return fit.tolist()


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", rows: int = LABELLED_ROWS, threshold: float = 0.3) -> DataFrame:
    """(key, score, predicted) for every row of ``docs``; empty and NULL texts get the score of no evidence.

    At most ``rows`` labelled keys of each class, chosen by hash, are learned from:
    three in four for the word models, the rest for the curve.
    """
    usable = labels.where(F.col(key).isNotNull() & F.col(toxic).isNotNull()).select(F.col(key).alias("label_key"), F.col(toxic).alias("y"))
    usable = usable.withColumn("order", F.xxhash64("label_key"))
    sizes = {r[0]: r[1] for r in usable.groupBy("y").count().collect()}
    chosen = None
    for y in (0, 1):
        part = usable.where(F.col("y") == y).orderBy("order", "label_key").limit(rows)
        part = part.withColumn("weight", F.lit(max(1.0, sizes.get(y, 0) / rows)))
        chosen = part if chosen is None else chosen.union(part)
    marked = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("label_key"))
    held = F.pmod(F.shiftright("order", 7), F.lit(4)) == 0
    ratios = Ratios(count_expressions(marked.where(~held), text, "y"))
    measure = lambda frame: map_texts(frame, key, text, lambda: lambda t: evidence(ratios(t)), [("mean", "double"), ("peak", "double")])
    curve = measure(marked.where(held)).join(F.broadcast(chosen), F.col(key) == F.col("label_key")).select("mean", "peak", "y", "weight").toPandas()
    a, b, c = logistic_curve(curve[["mean", "peak"]].to_numpy(float), curve.y.to_numpy(float), curve.weight.to_numpy(float))
    score = 1 / (1 + F.exp(-(F.lit(a) * F.col("mean") + F.lit(b) * F.col("peak") + F.lit(c))))
    return measure(docs).select(key, score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4))
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold != 2)
    scored = score_toxicity(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    return scored.select("doc_id", (fold == 2).alias("held_out"), "score", "predicted")
