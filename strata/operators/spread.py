"""Joins of rows with very frequent keys to a table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_keys(rows: DataFrame, key: str, share: float = 0.001) -> list:
    """Every ``key`` that holds more than ``share`` of the rows, and maybe some that hold fewer; at most ``1 / share`` keys."""
    return [k for k in rows.stat.freqItems([key], share).first()[0] if k is not None]


def repeat_per_part(lookup: DataFrame, key: str, parts: int, frequent: Sequence | None = None) -> DataFrame:
    """Add ``_part``: rows with a ``frequent`` key (None: all rows) come once for each part, others only in part 0."""
    every = F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))
    if frequent is not None:
        every = F.when(F.col(key).isin(*frequent), every).otherwise(F.array(F.lit(0).cast("long")))
    return lookup.withColumn("_part", F.explode(every))


def spread_left_join(rows: DataFrame, lookup: DataFrame, key: str, by: str, parts: int = 16,
                     frequent: Sequence | None = None) -> DataFrame:
    """Left join on ``key`` in which the rows of one key are dealt over ``parts`` tasks by the hash of ``by``.

    Streams run without adaptive execution, so a plain join leaves all rows of a
    frequent key to one task.  Each lookup row is repeated once per part instead.
    Where the ``frequent`` keys are known, only their rows are dealt and only their
    lookup rows repeated; rows without a key, which match nothing, are always dealt.
    Spark's size estimate leaves the repeats out, so the lookup is kept from being
    broadcast: the driver would have to hold all of them.
    """
    # The part stays an expression of the join condition, so it isn't shuffled with the rows.
    part = F.pmod(F.xxhash64(by), F.lit(parts))
    if frequent is not None:
        part = F.when(F.col(key).isNull() | F.col(key).isin(*frequent), part).otherwise(0)
    repeated = repeat_per_part(lookup, key, parts, frequent).withColumnRenamed(key, "_key")
    return rows.join(repeated.hint("merge"), (F.col(key) == F.col("_key")) & (part == F.col("_part")), "left").drop("_key", "_part")
