"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Rows lie in blocks.  Each block has one sorted list of candidates per dimension.
An anchor reads all lists at once, from the end that its sign in that dimension
favours, and every row it meets is scored exactly.  The values at which the lists
stand bound the score of all rows not met yet; once that bound is strictly below
what is still wanted, the rest of the block is left unread.  What blocks find is
merged by anchor.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwright.llm.durable import durable

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
BLOCK = 4096
ANCHORS = 4096
FIRST_DEPTH = 32
EXACT = 2 ** 53
FAR = 2 ** 63 - 1


def matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    """Vectors as rows; whole numbers in double precision where that is exact for their products, else Python's."""
    values = table[name].combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1) if len(values) else np.zeros((0, 0), np.int64)


class Lists:
    """Candidates sorted by each dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, anchor: np.ndarray, windows: list[tuple[int, int]], k: int, allowed: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each window (low, high) of scores its first k rows as (score, place): high scores first, then small ids."""
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met = np.zeros(n, bool)
        scores = np.zeros(n, self.vectors.dtype)
        depth = FIRST_DEPTH
        while True:
            whole = depth >= n or not len(up) + len(down)
            before = met.copy()
            if whole:
                met[:] = True
            else:
                met[self.order[n - depth:, up]] = True
                met[self.order[:depth, down]] = True
            new = np.flatnonzero(met & ~before)
            scores[new] = self.vectors[new] @ anchor
            bound = -1 if whole else self.sorted[n - depth, up] @ anchor[up] + self.sorted[depth - 1, down] @ anchor[down]
            at = np.flatnonzero(met & allowed & (scores >= min(low for low, _ in windows)) & (scores <= max(high for _, high in windows)))
            at = at[np.lexsort((self.ids[at], -scores[at]))]
            found, falling = [], -scores[at]
            for low, high in windows:
                first = np.searchsorted(falling, -high)
                found.append(at[first:min(first + k, np.searchsorted(falling, -low, "right"))])
            if whole or all(bound < (scores[f[-1]] if len(f) == k else low) for f, (low, _) in zip(found, windows)):
                return [[(int(scores[x]), int(x)) for x in f] for f in found]
            depth *= 4


def exact(*vectors: np.ndarray) -> list[np.ndarray]:
    """The same numbers in a type in which their inner products are exact."""
    most = [float(np.abs(v.astype(float)).max(initial=0)) for v in vectors]
    kind = float if most[0] * most[1] * max(vectors[0].shape[1], 1) < EXACT else object
    return [v.astype(kind) for v in vectors]


def pair_up(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """``search`` over every group of anchors with every block of rows: the stated anchors against all rows."""
    n, asked = rows.count(), anchors.count()
    blocks, groups = max(1, ceil(n / BLOCK)), max(1, ceil(asked / ANCHORS))
    numbered = lambda df, own, m, other, k: (df.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(m)))
                                             .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(k - 1)).cast("array<bigint>"))))
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns))
    return (numbered(anchors, "group", groups, "block", blocks).groupBy("group", "block")
            .cogroup(numbered(rows, "block", blocks, "group", groups).groupBy("group", "block")).applyInArrow(search, schema))


def find_positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The first k other rows of each anchor's label in one block."""
    out = []
    if anchors.num_rows and rows.num_rows:
        asked, vectors = exact(matrix(anchors), matrix(rows))
        labels, ids, own = (rows[c].to_numpy() for c in ("label", "id", "row"))
        wanted = anchors["label"].to_numpy()
        for label in np.unique(wanted):
            at = np.flatnonzero(labels == label)
            if not len(at):
                continue
            lists = Lists(vectors[at], ids[at])
            for x in np.flatnonzero(wanted == label):
                row = anchors["row"][int(x)].as_py()
                out += [(row, int(ids[at[p]]), int(own[at[p]]), score)
                        for score, p in lists.best(asked[x], [(-np.inf, np.inf)], k, own[at] != row)[0]]
    return as_table(out, ["anchor", "positive_id", "positive", "positive_score"])


def find_negatives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The first k rows of other labels within the window of each anchor's positives, in one block."""
    out = []
    if anchors.num_rows and rows.num_rows:
        asked, vectors = exact(matrix(anchors), matrix(rows))
        labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
        lists = Lists(vectors, ids)
        for x, (row, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("row", "label", "positives")))):
            windows = [(-(-p["score"] // 2), 19 * p["score"] // 20) for p in positives]
            for p, found in zip(positives, lists.best(asked[x], windows, k, labels != label)):
                out += [(row, p["positive"], int(ids[at]), score) for score, at in found]
    return as_table(out, ["anchor", "positive", "negative_id", "negative_score"])


def as_table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({n: pa.array([min(max(v, -FAR), FAR) for v in c], pa.int64()) for n, c in zip(names, columns)})


def mine_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products of vectors whose components are ``floor(256 * x)``.
    An anchor's positives are the first rows of its label; for each one come the
    first rows of other labels with 50% to 95% of its score.  High scores come first,
    then small keys.  Rows whose label, key or vector is NULL, or with a component
    that is NULL or not finite, take no part.  Shorter vectors count as filled up with
    zeros.  Rows with the same key are different rows.  Scores beyond 64 bits are
    held at their ends.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    base = durable(rows.where(F.col(label).isNotNull() & F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")))
    width = base.agg(F.max(F.size("vector"))).first()[0] or 0
    base = base.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    anchors = base.where("asks").drop("asks")

    met = pair_up(base, anchors, lambda a, r: find_positives(a, r, positives), "anchor long, positive_id long, positive long, positive_score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id", "positive")
    near = durable(met.withColumn("at", F.row_number().over(order)).where(F.col("at") <= positives).drop("at"))

    windows = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(F.struct("positive", F.col("positive_score").alias("score"))).alias("positives"))
    found = pair_up(base, anchors.join(windows, "row"), lambda a, r: find_negatives(a, r, negatives),
                    "anchor long, positive long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).join(near, ["anchor", "positive"])
            .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; a seventh of the labels is moved on by one first, as wrong labels would be."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", label.alias("label"))
    return mine_negatives(rows, F.col("vec_id") % 50 == 0)
