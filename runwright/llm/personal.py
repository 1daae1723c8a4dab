"""Personal data by bootstrapped contextual extraction.

Four strict patterns find seeds.  The words in front of seeds are lexical
patterns; patterns and the identifiers that follow them form a graph over which
confidence is passed back and forth, and patterns that nearly always introduce
personal data point out identifiers of other shapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwright.llm.durable import durable
from runwright.llm.spans import match_spans

LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = f"(?:(?<!{LOCAL})|\\G){LOCAL}++@[A-Za-z0-9-]+(?:\\.[A-Za-z0-9-]+)+"
IP = "(?<![0-9])[0-9]++\\.[0-9]+\\.[0-9]+\\.[0-9]+"
CARD = "(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = "\\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")
IDENTIFIER = "(?<![^\\t-\\r ])[A-Za-z#]{0,4}[0-9][A-Za-z0-9/-]{4,30}(?![^\\t-\\r .,;])"
CUE_WORDS = 2
ROUNDS = 3
CONFIDENT = 0.9


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, d.cast("int") * 2 - 9).otherwise(d.cast("int") * 2)))
    return F.aggregate(F.filter(places, lambda d: d.isNotNull()), F.lit(0), lambda a, d: a + d) % 10 == 0


def _kept(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$")
    if kind == "card":
        return luhn(digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def strict_spans(text: Column) -> Column:
    """array<struct<start, rank, kind, end, found>> of e-mail and IP addresses, card and phone numbers, by start."""
    none = "array<struct<start:bigint,rank:int,kind:string,end:bigint,found:string>>"
    gates = {"email": F.contains(text, F.lit("@")), "ip": text.rlike("[0-9]\\.[0-9]"), "card": text.rlike("[0-9](?:[ -]?[0-9]){13}"),
             "phone": text.rlike("\\+[0-9]")}

    def named(rank: int, kind: str, pattern: str) -> Column:
        spans = F.filter(match_spans(text, F.lit(pattern)), lambda s: _kept(kind, s["found"]))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                                     s["end"].alias("end"), s["found"].alias("found"))).cast(none)

    parts = [F.when(gates[kind], named(rank, kind, pattern)).otherwise(F.array().cast(none))
             for rank, (kind, pattern) in enumerate(zip(KINDS, (EMAIL, IP, CARD, PHONE)))]
    return F.array_sort(F.concat(*parts))


def score_cues(uses: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(cue, confidence) from distinct (cue, value, seed) rows.

    A cue is as good as the mean of its values, held back where it has few; a
    value that is no seed is as good as its best cue of the round before.
    """
    cues = uses.groupBy("cue").agg((F.sum(F.expr("int(seed)")) / (F.count("*") + 1)).alias("confidence"))
    for _ in range(rounds - 1):
        rated = uses.join(cues, "cue")
        values = rated.where("not seed").groupBy("value").agg(F.max("confidence").alias("belief"))
        again = uses.join(values, "value", "left").withColumn("belief", F.when(F.col("seed"), 1.0).otherwise(
            F.when(F.col("belief") >= CONFIDENT, F.col("belief")).otherwise(0.0)))
        cues = durable(again.groupBy("cue").agg((F.sum("belief") / (F.count("*") + 1)).alias("confidence")))
    return cues


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, base, more) for every row: strict spans and spans found by context, offsets in code points.

    NULL texts count as empty; keys may be NULL or repeated.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    cue = f"(?:[^\\t-\\r ]+[\\t-\\r ]+){{0,{CUE_WORDS - 1}}}[^\\t-\\r ]+[\\t-\\r ]*$"
    strict = docs.select(F.col(key).alias("doc"), strict_spans(value).alias("base"), value.alias("t"))
    ids = F.when(F.col("t").rlike("[0-9]") & F.col("t").rlike(IDENTIFIER), match_spans(F.col("t"), F.lit(IDENTIFIER)))
    free = F.filter(ids, lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    uses = F.concat(
        F.transform("base", lambda b: F.struct(b["found"].alias("value"), b["start"].alias("start"), b["end"].alias("end"), F.lit(True).alias("seed"))),
        F.transform(F.coalesce(free, F.array().cast("array<struct<found:string,start:bigint,end:bigint>>")),
                    lambda s: F.struct(s["found"].alias("value"), s["start"].alias("start"), s["end"].alias("end"), F.lit(False).alias("seed"))))
    near = F.transform(uses, lambda u: F.struct(
        F.lower(F.regexp_extract(F.substring(F.col("t"), F.greatest(u["start"] - 59, F.lit(1)).cast("int"),
                                             F.least(u["start"], F.lit(60)).cast("int")), cue, 0)).alias("cue"),
        F.xxhash64(u["value"]).alias("value"), u["start"].alias("start"), u["end"].alias("end"), u["seed"].alias("seed")))
    found = durable(strict.select("doc", F.monotonically_increasing_id().alias("row"), F.transform("base", lambda b: b.dropFields("found")).alias("base"),
                                  near.alias("uses")))
    each = found.select("row", F.explode("uses").alias("u")).select("row", "u.*").where("trim(cue) <> ''")
    good = score_cues(each.select("cue", "value", "seed").distinct()).where(F.col("confidence") >= CONFIDENT)
    more = (each.where("not seed").join(good, "cue").groupBy("row")
            .agg(F.array_sort(F.collect_set(F.struct("start", F.lit(len(KINDS)).alias("rank"), F.lit("context").alias("kind"), "end"))).alias("more")))
    return found.join(more, "row", "left").select(F.col("doc").alias(key), "base", F.coalesce(
        "more", F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")).alias("more"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts, digest and positions."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(F.transform("base", lambda s: s["rank"]), lambda r: r == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.array_sort(F.concat("base", "more"))).alias("spans"))
