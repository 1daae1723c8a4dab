"""License scans by ordered signature rules.

A keyword decides which rules look at a text, each rule is one regular
expression over its words, and overlapping detections are resolved: one that
lies within another of the same or a higher priority is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BREAKS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that are always reported, with their labels.
PHRASES = [("cc", "cc by", "cc-by"), ("general", "general public license", "gpl"), ("rights", "all rights reserved", "reserved")]

# License families: keyword, words of the name, label, versions.
FAMILIES = [
    ("general", "(?:gnu )?general public licen[sc]e", "gpl", ("1", "2", "3")),
    ("gpl", "(?:gnu )?gpl", "gpl", ("1", "2", "3")),
    ("lesser", "(?:gnu )?lesser general public licen[sc]e", "lgpl", ("2", "2 1", "3")),
    ("library", "(?:gnu )?library general public licen[sc]e", "lgpl", ("2",)),
    ("lgpl", "(?:gnu )?lgpl", "lgpl", ("2", "2 1", "3")),
    ("affero", "(?:gnu )?affero general public licen[sc]e", "agpl", ("1", "3")),
    ("agpl", "(?:gnu )?agpl", "agpl", ("1", "3")),
    ("apache", "apache(?: software)? licen[sc]e", "apache", ("1", "1 1", "2")),
    ("mozilla", "mozilla public licen[sc]e", "mpl", ("1", "1 1", "2")),
    ("mpl", "mpl", "mpl", ("1", "1 1", "2")),
    ("eclipse", "eclipse public licen[sc]e", "epl", ("1", "2")),
    ("epl", "epl", "epl", ("1", "2")),
    ("european", "european union public licen[sc]e", "eupl", ("1", "1 1", "1 2")),
    ("artistic", "artistic licen[sc]e", "artistic", ("1", "2")),
    ("boost", "boost software licen[sc]e", "bsl", ("1",)),
    ("academic", "academic free licen[sc]e", "afl", ("1 1", "1 2", "2", "2 1", "3")),
    ("open", "open software licen[sc]e", "osl", ("1", "2", "2 1", "3")),
    ("free", "(?:gnu )?free documentation licen[sc]e", "gfdl", ("1 1", "1 2", "1 3")),
    ("development", "common development and distribution licen[sc]e", "cddl", ("1", "1 1")),
]
CREATIVE = [("by", "attribution"), ("by sa", "attribution share ?alike"), ("by nc", "attribution non ?commercial"),
            ("by nd", "attribution no ?deriv(?:ative)?s"), ("by nc sa", "attribution non ?commercial share ?alike"),
            ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s")]
SINGLE = [
    ("mit", "(?:released |licensed |available |distributed )?(?:under )?(?:the )?mit licen[sc]e", "mit"),
    ("permission", "permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("permission", "permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("isc", "isc licen[sc]e", "isc"),
    ("redistribution", "redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("bsd", "(?:2 clause |simplified )bsd(?: licen[sc]e)?", "bsd-2"),
    ("bsd", "bsd 2 clause", "bsd-2"),
    ("bsd", "(?:3 clause |new |revised )bsd(?: licen[sc]e)?", "bsd-3"),
    ("bsd", "bsd 3 clause", "bsd-3"),
    ("bsd", "bsd licen[sc]e", "bsd"),
    ("unlicense", "(?:the )?unlicense", "unlicense"),
    ("unencumbered", "free and unencumbered software released into the public domain", "unlicense"),
    ("domain", "(?:released |dedicated |placed )?(?:in |into |to )?(?:the )?public domain", "public-domain"),
    ("cc0", "cc0(?: 1 0)?", "cc0"),
    ("zlib", "zlib licen[sc]e", "zlib"),
    ("proprietary", "proprietary and confidential", "proprietary"),
    ("wtfpl", "wtfpl", "wtfpl"),
]


# What real notices say where they don't name their license in the usual way.
NOTICES = [
    ("apache", "apache 2 0", "apache-2"),
    ("endorse", "neither the name of (?:[^ ]+ ){1,15}may be used to endorse or promote products", "bsd-3"),
    ("altered", "altered source versions must be plainly marked as such", "zlib"),
    ("fuck", "do what the fuck you want to(?: public licen[sc]e)?", "wtfpl"),
    ("organization", "permission is hereby granted free of charge to any person or organization obtaining a copy", "bsl-1"),
]
# Tags of licenses without a family of versions, as words.
TAGS = [("mit", "mit"), ("isc", "isc"), ("0bsd", "0bsd"), ("bsd 2 clause", "bsd-2"), ("bsd 3 clause", "bsd-3"), ("unlicense", "unlicense"),
        ("cc0 1 0", "cc0"), ("zlib", "zlib"), ("wtfpl", "wtfpl")]
TAGGED = "spdx license identifier"
LATER = "or (?:any |at your option any )?later(?: version)?"


def rules() -> list[tuple[str, str, str, int, bool]]:
    """(keyword, pattern, label, priority, base): a version outranks a bare name, an SPDX tag outranks both."""
    out = [(k, p, label, 0, True) for k, p, label in PHRASES]
    for keyword, name, label, versions in FAMILIES:
        out.append((keyword, name, label, 1, False))
        for version in versions:
            number = version if " " in version else f"{version}(?: 0)?"
            tag = f"{label}-{version.replace(' ', '.')}"
            out.append((keyword, f"{name} (?:version |v )?{number}", tag, 2, False))
            out.append((keyword, f"{name} v{number}", tag, 2, False))
            out.append((keyword, f"{name} (?:version |v ?)?{number} {LATER}", f"{tag}+", 3, False))
            out += [("spdx", f"{TAGGED} {label} {number}(?: only)?", tag, 4, False), ("spdx", f"{TAGGED} {label} {number} or later", f"{tag}+", 4, False)]
            if label.endswith("gpl"):
                notice = f"{name} as published by the free software foundation (?:either )?version {number}(?: of the licen[sc]e)?"
                out += [(keyword, notice, tag, 2, False), (keyword, f"{notice} {LATER}", f"{tag}+", 3, False)]
                if keyword == label and " " not in version:
                    short = f"{label}v{version}"
                    out += [(short, f"(?:gnu )?{short}(?: 0)?", tag, 2, False), (short, f"(?:gnu )?{short}(?: 0)? {LATER}", f"{tag}+", 3, False)]
    for short, words in CREATIVE:
        label = f"cc-{short.replace(' ', '-')}"
        out += [("cc", f"cc {short}", label, 1, False), ("creative", f"creative commons {words}", label, 1, False)]
        for version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
            tag = f"{label}-{version.replace(' ', '.')}"
            out += [("cc", f"cc {short} {version}", tag, 2, False),
                    ("creative", f"creative commons {words} {version}", tag, 2, False),
                    ("spdx", f"{TAGGED} cc {short} {version}", tag, 4, False)]
    out += [("spdx", f"{TAGGED} {words}", label, 4, False) for words, label in TAGS]
    return out + [(k, p, label, 2, False) for k, p, label in SINGLE + NOTICES]


def detect_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text of ``docs`` (NULL counts as empty) with its license phrases and labels.

    Places are word numbers from 0.  ``score`` is the priority of the best
    detection out of four, 0 without one.  Keys may be NULL or repeated.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(rules(), "keyword string, pattern string, label string, priority int, base boolean")
    keywords = sorted({r[0] for r in rules()})
    value = F.coalesce(F.col(text), F.lit(""))
    gate = "(?<![A-Za-z0-9])(?i:" + "|".join(keywords) + ")(?![A-Za-z0-9])"
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(value, UPPER, LOWER), BREAKS, " ")), F.lit(" "))
    row = F.xxhash64(key, text)
    hits = (docs.select(row.alias("doc"), F.when(value.rlike(gate), plain).alias("words")).where("words is not null")
            .withColumn("keyword", F.explode(F.filter(F.array(*map(F.lit, keywords)),
                                                      lambda k: F.contains("words", F.concat(F.lit(" "), k, F.lit(" ")))))))
    pattern = F.concat(F.lit("(?<= )"), F.col("pattern"), F.lit("(?= )"))
    spaces = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
    matched = (hits.join(F.broadcast(table), "keyword").withColumn("pattern", pattern).where("words rlike pattern")
               .withColumn("found", F.expr("regexp_extract_all(words, pattern, 0)")).withColumn("gaps", F.expr("split(words, pattern, -1)"))
               .select("doc", "label", "priority", "base", F.posexplode("found").alias("i", "hit"), "gaps", "found"))
    before = F.aggregate(F.slice("gaps", 1, F.col("i") + 1), F.lit(0), lambda a, g: a + spaces(g))
    within = F.aggregate(F.slice("found", 1, F.col("i")), F.lit(0), lambda a, g: a + spaces(g))
    spans = (matched.withColumn("first", (before + within - 1).cast("long"))
             .withColumn("last", F.col("first") + spaces(F.col("hit"))).select("doc", "label", "priority", "base", "first", "last").distinct())
    order = Window.partitionBy("doc").orderBy("first", F.desc("last"), F.desc("priority"), "label").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.lit(False)
    for p in range(1, 5):
        inside = inside | ((F.col("priority") <= p) & (F.max(F.when(F.col("priority") == p, F.col("last"))).over(order) >= F.col("last")))
    kept = spans.withColumn("inside", F.coalesce(inside, F.lit(False)))
    listed = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    found = kept.groupBy("doc").agg(
        F.count(F.when(F.col("base"), 1)).alias("n_base"), F.min(F.when(F.col("base"), F.col("first"))).alias("first_word"),
        F.max(F.when(F.col("base"), F.col("first"))).alias("last_word"), listed(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        listed(F.when(F.col("base") | ~F.col("inside"), F.col("label"))).alias("labels"), (F.max("priority") / 4).alias("score"))
    sizes = docs.select(key, row.alias("row"), F.regexp_count(value, F.lit(WORD)).cast("long").alias("n_words"))
    return sizes.join(found, F.col("row") == F.col("doc"), "left").select(
        key, "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document."""
    return detect_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
