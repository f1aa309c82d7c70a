"""Overlaps and unions of intervals, cut into buckets so that no group of intervals has to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.sequence import fixed_bucket


def _buckets(start: Column, end: Column, width: int) -> Column:
    """Numbers of the buckets from ``start`` to ``end``, both included."""
    return F.sequence(fixed_bucket(start, width), fixed_bucket(end, width))


def overlapping_pairs(intervals: DataFrame, part: Sequence[str], start: str, end: str, order: Column, width: int) -> DataFrame:
    """Pairs of intervals of one ``part`` that share a number, as structs ``earlier`` and ``later``, each pair once.

    ``start`` and ``end`` are integers that both belong to the interval.  ``order`` tells intervals of a part apart and
    decides which of two with the same start is the earlier one.  A pair is looked for only where its later interval
    starts: the earlier one is listed in every bucket it covers, the later one in a single bucket.
    """
    rows = intervals.select(*part, F.struct("*", order.alias("_order")).alias("_row"))
    earlier = rows.select(*part, F.col("_row").alias("earlier"),
                          F.explode(_buckets(F.col("_row")[start], F.col("_row")[end], width)).alias("_bucket"))
    later = rows.select(*part, F.col("_row").alias("later"), fixed_bucket(F.col("_row")[start], width).alias("_bucket"))
    place = lambda side: F.struct(F.col(side)[start], F.col(side)["_order"])
    meets = (place("earlier") < place("later")) & (F.col("earlier")[end] >= F.col("later")[start])
    return earlier.join(later, [*part, "_bucket"]).where(meets).select("earlier", "later")


def covered_length(intervals: DataFrame, keys: Sequence[str], start: str, end: str, width: int = 600) -> DataFrame:
    """How many integers the intervals of each ``keys`` group cover together: the keys and ``covered``.

    An interval holds ``start`` and all up to below ``end``; an empty one or one with a null end covers nothing, and its group
    is still returned.  Intervals are cut at bucket borders and equal pieces are merged before they are shuffled, so what the
    ordered pass sees of a group and bucket is bounded by ``width``, however many intervals there are.
    """
    some = F.col(end) > F.col(start)
    piece = F.struct(F.greatest(F.col(start), F.col("_bucket") * width).alias("_from"),
                     F.least(F.col(end), (F.col("_bucket") + 1) * width).alias("_to"))
    pieces = (intervals.withColumn("_bucket", F.explode_outer(F.when(some, _buckets(F.col(start), F.col(end) - 1, width))))
              .groupBy(*keys, "_bucket").agg(F.collect_set(F.when(F.col("_bucket").isNotNull(), piece)).alias("_pieces"))
              .select(*keys, "_bucket", F.explode_outer("_pieces").alias("_piece")).select(*keys, "_bucket", "_piece.*"))
    before = Window.partitionBy(*keys, "_bucket").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("_to") - F.greatest(F.col("_from"), F.max("_to").over(before))
    return (pieces.withColumn("_new", F.when(F.col("_bucket").isNotNull(), F.greatest(new, F.lit(0))))
            .groupBy(*keys).agg(F.coalesce(F.sum("_new"), F.lit(0)).cast("bigint").alias("covered")))
