"""Ordered per-key computations that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in
one task, so a single hot key (one chart hit, one test line) caps the whole
job.  Here each key's rows are cut into buckets of the ordering value, the
row-level window runs per ``(key, bucket)``, and whatever must cross a
bucket boundary travels through a small table with one row per non-empty
bucket.  Raw rows are shuffled once per pass and never consumed twice, so
Spark does not recompute the upstream plan for side branches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fixed_bucket(value: str | Column, width: int) -> Column:
    """``floor(value / width)`` for integral values, exact."""
    v = F.col(value) if isinstance(value, str) else value
    return ((v - F.pmod(v, F.lit(width))) / width).cast("bigint")


def assign_islands(df: DataFrame, part: Sequence[str], value: str, tiebreak: str, max_step: str,
                   bucket_width: int, out: str) -> DataFrame:
    """Add ``out``: the first ``value`` of each row's island.

    Within ``part``, rows ordered by ``(value, tiebreak)`` form islands: a
    row starts a new island when it is first, or when ``value`` exceeds the
    previous row's by strictly more than ``max_step`` (a NULL step never
    splits).  ``value`` must be non-null and integral; ``max_step`` must be
    constant within ``part``.

    Two passes over the rows, each one shuffle by ``(part, bucket)``:

    1. per bucket, the first and last value and the largest value that
       starts an island judged only by in-bucket neighbours;
    2. a window over those bucket rows gives each bucket its predecessor's
       last value and the latest island start before it; joined back, the
       row window settles the first row of each bucket and fills forward.
    """
    part = list(part)
    rows = df.withColumn("_bk", fixed_bucket(value, bucket_width))
    w = Window.partitionBy(*part, "_bk").orderBy(value, tiebreak)
    v, step = F.col(value), F.col(max_step)

    # Pass 1: bucket summaries.
    local = (rows.select(*part, "_bk", value, tiebreak, max_step)
             .withColumn("_lag", F.lag(value).over(w)))
    local_start = F.when(F.col("_lag").isNotNull() & F.coalesce(v - F.col("_lag") > step, F.lit(False)), v)
    buckets = (local.groupBy(*part, "_bk")
               .agg(F.min(value).alias("_first"), F.max(value).alias("_last"),
                    F.max(local_start).alias("_local_max"), F.max(max_step).alias("_step")))
    wb = Window.partitionBy(*part).orderBy("_bk")
    prev_last = F.lag("_last").over(wb)
    buckets = buckets.withColumn("_prev_last", prev_last)
    head_starts = F.col("_prev_last").isNull() | F.coalesce(F.col("_first") - F.col("_prev_last") > F.col("_step"),
                                                            F.lit(False))
    buckets = buckets.withColumn("_bucket_max", F.greatest("_local_max", F.when(head_starts, F.col("_first"))))
    buckets = buckets.select(
        *part, "_bk", "_prev_last",
        F.max("_bucket_max").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))

    # Pass 2: rows with their bucket's boundary facts.
    joined = rows.join(buckets, [*part, "_bk"])
    prev = F.coalesce(F.lag(value).over(w), F.col("_prev_last"))
    joined = joined.withColumn("_prev", prev)
    starts = F.col("_prev").isNull() | F.coalesce(v - F.col("_prev") > step, F.lit(False))
    joined = joined.withColumn("_start", F.when(starts, v))
    # The default frame of an ordered window is RANGE UNBOUNDED PRECEDING to
    # CURRENT ROW: tied rows see each other's starts, whatever their order.
    filled = F.greatest(F.max("_start").over(w), F.col("_carry"))
    return joined.withColumn(out, filled).drop("_bk", "_prev_last", "_carry", "_prev", "_start")
