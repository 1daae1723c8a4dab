"""Positions of pattern matches as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART = 256


def match_spans(text: Column, pattern: Column, length=F.char_length) -> Column:
    """array<struct<found, start, end>> of the leftmost non-overlapping matches of a pattern.

    The text between matches gives their offsets, in units of ``length``
    (code points unless told otherwise).
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: length(g).cast("long"))
    spans = "array<struct<found:string,start:bigint,end:bigint>>"
    begin = lambda at: F.struct(at.cast("long").alias("at"), F.array().cast(spans).alias("out"))

    def add(state: Column, item: Column) -> Column:
        first = state["at"] + item["gap"]
        end = first + length(item["found"])
        return F.struct(end.cast("long").alias("at"), F.concat(state["out"], F.array(F.struct(
            item["found"].alias("found"), first.cast("long").alias("start"), end.cast("long").alias("end")))).alias("out"))

    def starts(parts: Column) -> Column:
        covered = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda n, item: n + item["gap"] + length(item["found"]))
        return F.aggregate(parts, F.array(F.lit(0).cast("long")), lambda at, part: F.concat(at, F.array(F.element_at(at, -1) + covered(part))))

    # Matches are placed in parts, because adding to an array copies it.
    pairs = F.zip_with(found, F.slice(gaps, 1, F.greatest(F.size(found), F.lit(0))),
                       lambda m, g: F.struct(m.alias("found"), g.alias("gap")))
    parts = F.transform(F.array(pairs), lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.greatest(F.size(p), F.lit(1)) - 1) / PART).cast("int")), lambda k: F.slice(p, k * PART + 1, PART)))
    placed = F.transform(parts, lambda ps: F.flatten(F.zip_with(
        ps, F.slice(starts(ps), 1, F.size(ps)), lambda part, at: F.aggregate(part, begin(at), add, lambda s: s["out"]))))[0]
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(spans))
