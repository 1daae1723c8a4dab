"""Lines that many documents share stay in one document only.

A line's key is hashed to 128 bits.  What is known of each key -- how many
documents hold it and which is the last -- lies in runs: tables sorted and
bucketed by key, so that a new batch of documents meets them in a merge join
without moving them.  A batch adds a run of its own with the keys on which the
runs aren't settled yet.  When a level has too many runs, they are merged into
one of the next level.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.llm.durable import durable, shared_folder, written

LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
BATCHES = 4
RUNS_A_LEVEL = 3
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["high", "low"]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def place_of(key: str, text: str) -> Column:
    """Orders documents by key, NULL first, and tells texts under the same key apart."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text"))


def keyed_lines(docs: DataFrame, key: str, text: str, least_length: int) -> DataFrame:
    """(place, at, high, low) of every line whose key is long enough."""
    line = F.btrim("line", F.lit(SPACE))
    return (docs.select(place_of(key, text).alias("place"), F.posexplode(F.split(lower_ascii(F.col(text)), "\n", -1)).alias("at", "line"))
            .select("place", "at", line.alias("line")).where(F.char_length("line") >= least_length)
            .select("place", "at", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low")))


class LineRuns:
    """What is known of line keys, in sorted runs on levels: (high, low, documents, last).

    The tables lie in a database of their own in the session's shared folder;
    :meth:`drop` removes it.
    """

    def __init__(self, spark: SparkSession, enough: int = LEAST_DOCUMENTS, runs_a_level: int = RUNS_A_LEVEL):
        self.spark, self.enough, self.runs_a_level = spark, enough, runs_a_level
        self.name = f"line_runs_{uuid.uuid4().hex}"
        self.levels: dict[int, list[str]] = defaultdict(list)
        spark.sql(f"CREATE DATABASE {self.name} LOCATION '{shared_folder(spark)}/{self.name}'")

    def add(self, lines: DataFrame) -> None:
        """Add a batch of documents' lines; no document may come in two batches."""
        own = lines.select("place", *KEY).distinct().groupBy(*KEY).agg(F.count("*").alias("documents"), F.max("place").alias("last"))
        for run in self._runs():
            known = self.spark.table(run).where(F.col("documents") >= self.enough).select(*KEY, F.col("last").alias("known_last"))
            own = own.alias("own").join(known.alias("known"), [F.col(f"own.{k}") == F.col(f"known.{k}") for k in KEY]
                                        + [F.col("known_last") >= F.col("last")], "left_anti")
        self._write(own, 0)

    def repeated(self) -> DataFrame:
        """(high, low, last) of the keys that enough documents hold."""
        return self._merged(self._runs()).where(F.col("documents") >= self.enough).select(*KEY, "last")

    def drop(self) -> None:
        self.spark.sql(f"DROP DATABASE {self.name} CASCADE")

    def _runs(self) -> list[str]:
        return [run for level in self.levels.values() for run in level]

    def _merged(self, runs: list[str]) -> DataFrame:
        rows = self.spark.table(runs[0])
        for run in runs[1:]:
            rows = rows.union(self.spark.table(run))
        return rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))

    def _write(self, rows: DataFrame, level: int) -> None:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        run = f"{self.name}.run_{uuid.uuid4().hex}"
        rows.repartition(buckets, *KEY).write.bucketBy(buckets, *KEY).sortBy(*KEY).saveAsTable(run)
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.runs_a_level:
            full = self.levels.pop(level)
            self._write(self._merged(full), level + 1)
            for old in full:
                self.spark.sql(f"DROP TABLE {old}")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = LEAST_LENGTH,
                        least_documents: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped``.

    Lines are equal if they are so without white space at both ends and with A-Z
    in lower case.  Of lines with at least ``least_length`` characters that at
    least ``least_documents`` documents hold, only those in the document with the
    largest key stay.  NULL and empty texts are one empty line.  Rows with the
    same key and the same text count as one document, others with the same or no
    key as several; no key is the smallest.
    """
    spark = docs.sparkSession
    lines = written(keyed_lines(docs, key, text, least_length).withColumn("batch", F.pmod(F.xxhash64("place"), F.lit(batches))))
    runs = LineRuns(spark, least_documents)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    gone = durable(lines.join(runs.repeated(), KEY).where(F.col("place") < F.col("last"))
                   .groupBy("place").agg(F.array_distinct(F.collect_list("at")).alias("gone")))
    runs.drop()
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    parts = (docs.select(F.struct("*").alias("row"), place_of(key, text).alias("place")).join(gone, "place", "left")
             .withColumn("lines", F.split(whole, "\n", -1)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.when(F.col("gone").isNull(), whole).otherwise(F.array_join(F.transform(stay, lambda at: F.get("lines", at)), "\n"))
    return parts.select("row.*", kept.alias("kept_text"), F.size("lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document has and loses, and the digest of what stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


# The same result for DuckDB, which needs all lines at once.
LINES_KEPT_ONCE = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
    SELECT doc_id, line, place, last IS NOT NULL AND doc_id < last AS gone FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
