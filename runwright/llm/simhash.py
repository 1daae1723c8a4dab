"""Near-duplicate groups by SimHash fingerprints that differ in at most two bits.

A fingerprint is cut into two halves.  Of two fingerprints that differ in at
most two bits, one half differs in at most one, so the two meet in a bucket
keyed by that half, either whole or with the same bit left out.  Buckets are
found by equality joins and every pair in them is verified.

Buckets with many distinct fingerprints are never paired up.  Their members are
keyed once more with all but two bits of the fingerprint fixed; at most four
distinct fingerprints share such a key and all of them are links.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwright.llm.durable import components, durable
from runwright.llm.texts import map_texts

SEED = 42
PAIRED = 256
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the lower-cased words' shingles; zero without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    if len(words) < shingle:
        hashes = np.array([digest(join(words), SEED)], np.uint64)
    else:
        runs = zip(*(words[k:] for k in range(shingle)))
        hashes = np.fromiter((digest(join(r), SEED) for r in runs), np.uint64, len(words) - shingle + 1)
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ BITS for k in range(8)])
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def near_links(prints: DataFrame, paired: int = PAIRED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within two bits of each other.

    Bucket sizes up to ``paired`` are compared pair by pair, larger ones by finer
    keys; both are exact.  Each fingerprint becomes 66 rows, so they are first
    spread over as many tasks as a shuffle has, however small they are.  Spark's
    size estimates don't count these rows, so the joins ask for a merge: else it
    might take them for a small table and gather them all in the driver.
    """
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (prints.repartition(tasks, F.xxhash64("fp")).select("fp", F.explode(F.sequence(F.lit(0), F.lit(65))).alias("k"))
             .withColumn("half", F.expr("if(k < 33, fp & 4294967295L, shiftrightunsigned(fp, 32))"))
             .withColumn("cut", F.expr("if(k % 33 = 0, half, half & ~shiftleft(1L, k % 33 - 1))"))
             .select("fp", F.expr("shiftleft(cast(k as bigint), 32) | cut").alias("key")))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = durable(keyed.join(shared.hint("merge"), "key"))
    few = met.where(F.col("n") <= paired)
    pairs = (few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")).hint("merge"), "key")
             .where("a < b and bit_count(a ^ b) <= 2").select("a", "b"))
    free = (met.where(F.col("n") > paired)
            .withColumn("k", F.expr("cast(shiftright(key, 32) as int)"))
            .withColumn("low", F.expr("if(k < 33, 0, 32)")).withColumn("other", F.expr("32 - low"))
            .withColumn("masks", F.expr("""
                if(k % 33 = 0,
                   flatten(transform(sequence(0, 31), i -> transform(sequence(0, 31), j ->
                       shiftleft(1L, other + i) | shiftleft(1L, other + j)))),
                   transform(sequence(0, 31), j -> shiftleft(1L, low + k % 33 - 1) | shiftleft(1L, other + j)))"""))
            .select("fp", F.explode(F.array_distinct("masks")).alias("mask")).distinct())
    group = Window.partitionBy("mask", F.expr("fp & ~mask"))
    stars = free.select(F.col("fp").alias("a"), F.min("fp").over(group).alias("b")).where("a <> b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest key reachable over links of at most two bits.
    Texts without words (NULL, empty, white space) have fingerprint zero and are
    linked like any other; repeated rows stay; extra columns are ignored.  All
    joins ask for a merge, so no table of fingerprints passes through the driver.
    """
    marked = durable(map_texts(docs.select(key, text), key, text, lambda: lambda t: (fingerprint(t, shingle),), [("fp", "long")]))
    first = marked.groupBy("fp").agg(F.min(key).alias("first"))
    nodes = components(near_links(first.select("fp")))
    grouped = first.join(nodes.hint("merge"), first.fp == nodes.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest.hint("merge"), "root").select("fp", "component_id")
    return marked.join(named.hint("merge"), "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
