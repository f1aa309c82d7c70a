"""As-of joins: each event with the latest earlier row of a history, split by time where a key is frequent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import epoch_seconds
from strata.operators.sequence import fixed_bucket

DAY = 86_400


def latest_before(events: DataFrame, history: DataFrame, key: str, event_time: str, history_time: str, tiebreak: str,
                  columns: Sequence[str], bucket_seconds: int = DAY) -> DataFrame:
    """Add to every event ``columns`` of its key's latest history row strictly before it.

    Of history rows of one time the larger ``tiebreak`` counts.  Events without an earlier row, a key or a time get
    nulls.  Times are ``timestamp_ntz``.

    Both tables are laid in one order of time, in which a running maximum carries the latest history row forward.  The order is
    cut into spans, one task each, so no key has to fit in one; what holds at the start of a span comes from one row per
    key and earlier span.
    """
    past = F.struct(F.col(history_time).alias("_at"), F.col(tiebreak).alias("_tie"), F.struct(*columns).alias("_kept"))
    changes = (history.where(F.col(key).isNotNull() & F.col(history_time).isNotNull())
               .select(F.col(key).alias("_key"), F.col(history_time).alias("_time"), F.lit(True).alias("_is_change"), past.alias("_past")))
    rows = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(False).alias("_is_change"), F.struct("*").alias("_event"))
    both = rows.unionByName(changes, allowMissingColumns=True).withColumn("_span", fixed_bucket(epoch_seconds("_time"), bucket_seconds))

    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (both.groupBy("_key", "_span").agg(F.max("_past").alias("_last"))
             .select("_key", "_span", F.max("_last").over(earlier).alias("_before")))
    # An event comes before the changes of its own time.
    so_far = Window.partitionBy("_key", "_span").orderBy("_time", "_is_change").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (both.withColumn("_now", F.max("_past").over(so_far)).where("not _is_change")
             .join(spans.where("_before is not null"), ["_key", "_span"], "left").withColumn("_found", F.coalesce("_now", "_before")["_kept"]))
    return found.select("_event.*", *[F.col("_found").getField(c).alias(c) for c in columns])
