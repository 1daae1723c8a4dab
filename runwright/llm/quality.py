"""Quality rules: plain text counts, and how much likelier a text is in trusted text than in the corpus.

Character n-grams are hashed into a fixed number of buckets.  Two multinomials
over the buckets, one from trusted documents and one from the whole corpus,
give each text a log-likelihood ratio per n-gram; texts below a fixed threshold
are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.llm.texts import SPACE, map_texts, mix, text_bytes, word_bounds, word_hashes

BUCKETS = 1 << 16
GRAM = 4
TRUSTED_ROWS = 20_000
THRESHOLD = -0.5
VERDICT = 6  # place of the verdict in what a judge returns
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def gram_buckets(raw: np.ndarray) -> np.ndarray:
    """Bucket of every run of four bytes, white space taken as one kind of character."""
    if len(raw) < GRAM:
        return np.zeros(0, np.int64)
    plain = np.where(SPACE[raw], 32, raw).astype(np.uint32)
    code = plain[:-3] | plain[1:-2] << np.uint32(8) | plain[2:-1] << np.uint32(16) | plain[3:] << np.uint32(24)
    return (code * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)


def bucket_counts(docs: DataFrame, text: str, trusted: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts per bucket over all rows, and over the rows marked as trusted."""
    def count(batches):
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for value, good in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(gram_buckets(text_bytes(value or "")), minlength=BUCKETS)
                sums[0] += found
                if good:
                    sums[1] += found
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0][used]), pa.array(sums[1][used])],
                                         ["bucket", "n", "good"])

    totals = np.zeros((2, BUCKETS))
    rows = (docs.select(text, trusted).mapInArrow(count, "bucket long, n long, good long")
            .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toPandas())
    totals[:, rows.bucket.to_numpy(np.int64)] = rows[["n", "good"]].to_numpy(float).T
    return totals[0], totals[1]


def gram_weights(corpus: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log ratio per bucket; trusted counts are smoothed towards the corpus."""
    if not good.sum():
        return np.zeros(BUCKETS)
    share = (corpus + 0.01) / (corpus + 0.01).sum()
    pull = BUCKETS / 4
    return np.log((good + pull * share) / (good.sum() + pull) / share)


def text_counts(raw: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, words in repeated three-word windows."""
    starts, ends = word_bounds(raw)
    n = len(starts)
    if not n:
        return 0, 0, int(SYMBOLS[raw].sum()), 0, 0
    chars = int((~SPACE[raw] & ((raw & 0xC0) != 0x80)).sum())
    lines = [x for x in raw.tobytes().split(b"\n") if x.strip()]
    repeated = 0
    if n >= 3:
        h = word_hashes(raw, starts)
        windows = mix(mix(h[:-2]) * np.uint64(3) + h[1:-1]) * np.uint64(5) + h[2:]
        _, back, count = np.unique(windows, return_inverse=True, return_counts=True)
        hit = np.flatnonzero(count[back] > 1)
        covered = np.zeros(n, bool)
        for k in range(3):
            covered[hit + k] = True
        repeated = int(covered.sum())
    return n, chars, int(SYMBOLS[raw].sum()), len(lines) - len(set(lines)), repeated


def quality_judge(docs: DataFrame, trusted_ids: DataFrame, key: str, text: str, trusted_rows: int, threshold: float):
    """A function for tasks that returns one judging a text: counts, whether plain rules fail it, verdict, ratio.

    At most ``trusted_rows`` keys of ``trusted_ids``, chosen by hash, make up the
    trusted text; corpus counts cover all rows.  NULL and empty texts have no
    words and fail; without trusted text only the plain rules decide.
    """
    chosen = (trusted_ids.select(F.col(key).alias("trusted_key")).where(F.col(key).isNotNull()).distinct()
              .orderBy(F.xxhash64("trusted_key"), "trusted_key").limit(trusted_rows))
    marked = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("trusted_key"), "left")
    weights = gram_weights(*bucket_counts(marked.withColumn("good", F.col("trusted_key").isNotNull()), text, "good"))

    def make():
        def judge(value: str) -> tuple:
            raw = text_bytes(value)
            counts = text_counts(raw)
            grams = gram_buckets(raw)
            ratio = float(weights[grams].mean()) if len(grams) else 0.0
            failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
            return (*counts, failed, not failed and ratio >= threshold, ratio)
        return judge

    return make


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text",
                  trusted_rows: int = TRUSTED_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """Counts, log-likelihood ratio per n-gram and verdict for every row of ``docs``; see ``quality_judge``."""
    make = quality_judge(docs, trusted_ids, key, text, trusted_rows, threshold)
    return map_texts(docs, key, text, make, [
        ("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
        ("n_repeat_words", "long"), ("base_failed", "boolean"), ("kept", "boolean"), ("log_ratio", "double")])


def good_documents(docs: DataFrame, trusted_ids: DataFrame, key: str = "doc_id", text: str = "text",
                   trusted_rows: int = TRUSTED_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text passes, whatever their key: it may be NULL or repeated."""
    make = quality_judge(docs, trusted_ids, key, text, trusted_rows, threshold)

    def keep(batches):
        judge = make()
        for batch in batches:
            yield batch.filter(pa.array([judge(t or "")[VERDICT] for t in batch.column(text).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def trusted_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that people have marked as good."""
    return spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{tables}/documents.parquet"), trusted_documents(spark, tables))
