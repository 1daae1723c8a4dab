"""Benchmark decontamination by spaced seeds.

Fixed masks pick some of eight successive words and ignore the rest, so a seed
survives a changed word at an ignored place.  Seeds of benchmark items and of
training documents meet in an equality join.  Each alignment that a seed finds is
then compared word by word, and the equal words must cover enough of the item or
form a long passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = 8
MASKS = ((0, 1, 2, 5, 6), (0, 2, 3, 4, 7))
BROADCAST_SEEDS = 500_000
MIN_WORDS = 8
MIN_COVER = 0.5
LONG_PASSAGE = 50
AROUND = 4
SPLIT = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def split_words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.col(text)), SPLIT), "")


def equal_places(doc: str, item: str, shift: str) -> Column:
    """Places of the item whose word stands in the document too, shifted, with equal words around it.

    More than half of the words up to ``AROUND`` places away, itself included, must be
    equal, so that chance meetings of common words do not count.
    """
    first = F.greatest(F.lit(0), -F.col(shift))
    last = F.least(F.size(item), F.size(doc) - F.col(shift))
    part = lambda words, start: F.slice(words, (start + 1).cast("int"), F.greatest(last - first, F.lit(0)).cast("int"))
    same = F.zip_with(part(F.col(doc), first + F.col(shift)), part(F.col(item), first), lambda a, b: (a == b).cast("int"))
    near = lambda e, k: F.aggregate(F.slice(e, F.greatest(k + 1 - AROUND, F.lit(1)), F.least(k, F.lit(AROUND)) + 1 + AROUND), F.lit(0), lambda a, b: a + b)
    return F.transform(F.array(same), lambda e: F.filter(
        F.transform(e, lambda x, k: F.when((x == 1) & (2 * near(e, k) > F.least(k, F.lit(AROUND)) + 1 + F.least(F.size(e) - 1 - k, F.lit(AROUND))), k + first)), lambda k: k.isNotNull()))[0]


def seeds(df: DataFrame, key: str, text: str, at: str, *more: str) -> DataFrame:
    """(key, more, at, mask, seed) for every position and mask of every text of eight words or more.

    ``more`` names further columns to keep; "words" is the text's own words.
    """
    shifted = [F.slice("words", k + 1, F.greatest(F.size("words") - F.lit(SPAN - 1), F.lit(0))).alias(f"w{k}") for k in range(SPAN)]
    windows = (df.withColumn("words", split_words(text)).where(F.size("words") >= SPAN)
               .select(key, *more, F.posexplode(F.arrays_zip(*shifted)).alias(at, "x")))
    hashed = [F.struct(F.lit(m).alias("mask"), F.xxhash64(F.lit(m), *(F.col(f"x.w{k}") for k in mask)).alias("seed"))
              for m, mask in enumerate(MASKS)]
    return windows.select(key, *more, at, F.explode(F.array(*hashed)).alias("s")).select(key, *more, at, "s.mask", "s.seed")


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, n_words, cover, first_word) for every document that holds a benchmark passage.

    n_words counts the item's words found in place in the document, cover is their share
    of the item and first_word the document word where the passage starts.
    An alignment needs eight equal words, a leak half of the item or fifty words on one alignment.  Items and
    texts of fewer than eight words (NULL and empty ones too) never match.  Documents
    with the same key or none are compared each for itself; repeated rows give one result.
    Up to ``BROADCAST_SEEDS`` seeds of the benchmark are looked up where the texts are read,
    and only words in place of an item are shuffled; with more, seeds and texts are.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("item_text")).where("item_text is not null")
    wanted = items.select("item", split_words("item_text").alias("item_words"))
    known = (seeds(items, "item", "item_text", "item_at").distinct()
             .join(wanted.groupBy("item").agg(F.max(F.size("item_words")).alias("longest")), "item"))
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("t")).withColumn("row", F.xxhash64("doc", "t"))
    shift = F.col("doc_at") - F.col("item_at")
    if known.count() <= BROADCAST_SEEDS:
        found = seeds(texts, "row", "t", "doc_at", "doc", "words").join(F.broadcast(known), ["mask", "seed"]).withColumn("shift", shift)
    else:
        found = (seeds(texts, "row", "t", "doc_at").join(known, ["mask", "seed"]).select("row", "item", "longest", shift.alias("shift")).distinct()
                 .join(texts, "row").withColumn("words", split_words("t")))
    in_place = F.array_join(F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.col("longest")), " ")
    hits = found.select("row", "doc", "item", "shift", in_place.alias("part")).distinct()
    confirmed = (hits.withColumns({"part": F.split("part", " "), "part_shift": F.least("shift", F.lit(0))}).join(wanted, "item")
                 .select("row", "doc", "item", "shift", F.size("item_words").alias("length"), equal_places("part", "item_words", "part_shift").alias("places"))
                 .where(F.size("places") >= MIN_WORDS))
    return (confirmed.groupBy("row", "doc", "item")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_words"),
                 F.min(F.col("shift") + F.array_min("places")).cast("long").alias("first_word"),
                 F.max("length").alias("length"), F.max(F.size("places")).alias("longest"))
            .withColumn("cover", F.col("n_words") / F.col("length"))
            .where((F.col("cover") >= MIN_COVER) | (F.col("longest") >= LONG_PASSAGE))
            .select(F.col("doc").alias(key), F.col("item").alias(item), "n_words", "cover", "first_word"))


def leaked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document and benchmark item whose passage it holds."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
