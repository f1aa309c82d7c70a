"""Per-subscription message statistics and attaching them to subscriptions.

Messages are by far the largest table and one subscriber line can hold a
large share of them.  Aggregating messages by ``subscription_id`` first lets
Spark combine rows map-side, so the hot key is collapsed before any shuffle,
and the join to subscriptions then sees one row per subscription.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_subscription(messages: DataFrame, aggs: Mapping[str, Column], keys: tuple[str, ...] = ()) -> DataFrame:
    """``groupBy(subscription_id, *keys).agg(aggs)`` with output names taken from ``aggs``."""
    return messages.groupBy("subscription_id", *keys).agg(*[c.alias(n) for n, c in aggs.items()])


def to_service(stats: DataFrame, subscriptions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach ``service_id`` (and ``extra`` subscription columns) to per-subscription rows.

    Inner join: rows of subscriptions that do not exist are dropped.
    """
    subs = subscriptions.select(F.col("id").alias("subscription_id"), "service_id", *extra)
    return stats.join(subs, "subscription_id")


def nullif_zero(c: Column) -> Column:
    """A count of zero becomes NULL, as for a metric whose source has no rows."""
    return F.when(c != 0, c)
