"""Forward as-of matching: for each left row, the first right row at or after it.

Spark has no as-of join.  A plain window over ``keys`` would send every row of
a hot key (one monorepo branch can carry a large share of all runs) to one
task, and a range join would emit all pairs within a key.  Instead time is cut
into buckets:

1. Within a bucket, left and right rows are unioned and a range window over
   ``(keys, bucket)`` finds the first right row after each left row.
2. Across buckets, right rows are first reduced to one minimum per
   ``(keys, bucket)``; a window over that small table gives, for every bucket,
   the first right row in any later bucket.

Hot keys are therefore split by time, and the only per-key window runs over
one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwright.session import shared

DAY_SECONDS = 86400


def _bucket(micros: Column, bucket_seconds: int) -> Column:
    return F.floor(micros / F.lit(bucket_seconds * 1_000_000)).cast("long")


def next_match(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
               right_time: str, right_fields: Sequence[str], strict: bool,
               bucket_seconds: int = DAY_SECONDS, match_col: str = "match") -> DataFrame:
    """Attach to every left row the earliest right row with equal ``keys`` and a later time.

    The earliest is by ``right_time``, then by ``right_fields`` in order, so put
    the tie-breaking field first.  ``strict`` asks for a right time strictly
    after the left time, otherwise at or after.  The result has all left
    columns plus ``match_col``, a struct of ``right_time`` (as ``t``) and
    ``right_fields``, NULL when nothing matches.  Right rows with a NULL key or
    time never match.
    """
    keys = list(keys)
    lcols = left.columns
    lt = F.unix_micros(F.col(left_time))
    rt = F.unix_micros(F.col(right_time))
    m_struct = F.struct(rt.alias("t"), *[F.col(c) for c in right_fields])

    no_null_key = F.lit(True)
    for k in keys:
        no_null_key = no_null_key & F.col(k).isNotNull()
    r = (right.where(F.col(right_time).isNotNull() & no_null_key)
         .select(*keys, rt.alias("_t"), m_struct.alias("_m")))
    r = shared(r.withColumn("_b", _bucket(F.col("_t"), bucket_seconds)))
    l = left.select(*keys, lt.alias("_t"), F.struct(*[F.col(c) for c in lcols]).alias("_l"))
    l = shared(l.withColumn("_b", _bucket(F.col("_t"), bucket_seconds)))

    m_type = r.schema["_m"].dataType
    l_type = l.schema["_l"].dataType
    unioned = (l.withColumn("_m", F.lit(None).cast(m_type))
               .unionByName(r.withColumn("_l", F.lit(None).cast(l_type))))
    # Latest first, so that each frame only adds rows to the one before: linear in a bucket's rows.
    w_in = (Window.partitionBy(*keys, "_b").orderBy(F.desc("_t"))
            .rangeBetween(Window.unboundedPreceding, -1 if strict else 0))
    in_bucket = (unioned.withColumn("_in", F.min("_m").over(w_in))
                 .where(F.col("_l").isNotNull())
                 .select(*keys, "_b", "_l", "_in"))

    per_bucket = r.groupBy(*keys, "_b").agg(F.min("_m").alias("_bm"))
    left_buckets = l.select(*keys, "_b").distinct().withColumn("_bm", F.lit(None).cast(m_type))
    w_next = Window.partitionBy(*keys).orderBy(F.desc("_b")).rangeBetween(Window.unboundedPreceding, -1)
    later = (per_bucket.unionByName(left_buckets)
             .withColumn("_next", F.min("_bm").over(w_next))
             .groupBy(*keys, "_b").agg(F.min("_next").alias("_next")))

    joined = in_bucket.join(later, [*keys, "_b"], "left")
    found = F.when(F.col(f"_l.{left_time}").isNotNull(), F.coalesce("_in", "_next"))
    return joined.select("_l.*", found.alias(match_col))


def running_sums(df: DataFrame, part: Sequence[str], time_col: str, tie_cols: Sequence[str],
                 value_cols: Sequence[str], bucket_seconds: int = DAY_SECONDS,
                 prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``value_cols`` per ``part`` in (time, ties) order.

    Each time bucket sums its own rows with a window over ``(part, bucket)``;
    the totals of earlier buckets come from a one-row-per-bucket table and a
    window over that, so a key with a large share of the rows is spread over
    its buckets instead of landing in one task.
    """
    part = list(part)
    df = shared(df.withColumn("_rb", _bucket(F.unix_micros(F.col(time_col)), bucket_seconds)))
    w_in = (Window.partitionBy(*part, "_rb").orderBy(time_col, *tie_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = df.groupBy(*part, "_rb").agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    w_b = Window.partitionBy(*part).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_rb", *[F.coalesce(F.sum(f"_tot_{c}").over(w_b), F.lit(0))
                                             .alias(f"_off_{c}") for c in value_cols])
    inner = df.select("*", *[F.sum(c).over(w_in).alias(f"_in_{c}") for c in value_cols])
    out = inner.join(offsets, [*part, "_rb"])
    return out.select(*df.columns, *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(prefix + c)
                                     for c in value_cols]).drop("_rb")
