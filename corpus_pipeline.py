"""Training corpus in five stages: quality, near duplicates, benchmark leaks, secrets, mixing.

Every stage takes (spark, docs, folder of tables) and returns the documents it
keeps; the last one adds their rate and number of copies in the mixed corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.llm import decontaminate, mixing, quality, secrets, simhash
from runwright.llm.durable import durable


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs, quality.trusted_documents(spark, tables))


def with_row_key(docs: DataFrame) -> DataFrame:
    """A hash of id and text: ids may be NULL or repeated, so they cannot tell documents apart."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates; one without an id only where no other is left."""
    keyed = with_row_key(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = (simhash.near_duplicates(keyed.select(order.alias("place"), "text"), "place")
             .select(F.col("component_id.row_key").alias("row_key")).distinct())
    return keyed.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without benchmark passages."""
    keyed = with_row_key(docs)
    leaks = decontaminate.find_leaks(keyed, spark.read.parquet(f"{tables}/benchmark.parquet"), "row_key").select("row_key").distinct()
    return keyed.join(leaks, "row_key", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    return secrets.without_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with the rate and copies that bring languages to their target shares."""
    return mixing.mix_to_targets(docs, mixing.labelled_languages(spark, tables), mixing.TARGETS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", mask_secrets),
    ("mixing to target weights", mix_languages),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table, each one's result written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = durable(stage(spark, docs, tables))
    return docs
