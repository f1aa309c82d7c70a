"""Streams stopped and restarted from their checkpoints end with the batch results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.operators.spread import frequent_keys, repeat_per_part, spread_left_join
from strata.tables import SCHEMAS

T0 = dt.datetime(2024, 2, 1, 10, 0, 0)


def _msg(i, sub, minutes, status=1, cost="1.50"):
    from decimal import Decimal
    c = Decimal(cost)
    ts = T0 + dt.timedelta(minutes=minutes)
    return (i, sub, 12, 2, status, 0, c, c, c, c, ts, ts + dt.timedelta(minutes=1))


def _write_files(spark, folder, table, batches, first=0):
    for n, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/part{n}")
    return folder


def _tables(spark):
    subs = spark.createDataFrame(
        [(1, 10, None, None, None, 6, 0, None, T0), (2, 11, None, None, None, 10, 0, None, T0),
         (3, 99, None, None, None, None, 0, None, T0)], SCHEMAS["subscriptions"])
    # Service names are made up for the test; one repeats across ids, one is missing.
    svc = spark.createDataFrame([(10, "Daily Tips", "OptIn", 12), (11, "Daily Tips", "OptIn", 12)],
                                SCHEMAS["message_services"])
    return subs, svc


@pytest.mark.parametrize("known", [False, True])
def test_rows_of_a_frequent_key_are_joined_in_several_tasks(spark, known):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("key"), F.col("id").alias("at"))
    rows = rows.union(spark.createDataFrame([(None, 1), (2, None)], "key long, at long"))
    lookup = spark.createDataFrame([(1, "a"), (20, "b"), (None, "c")], "key long, name string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = spread_left_join(rows, lookup, "key", by="at", frequent=frequent_keys(rows, "key") if known else None)
        assert joined.exceptAll(rows.join(lookup, "key", "left")).count() == 0 and joined.count() == rows.count()
        largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 0.5 * 20_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_only_lookup_rows_of_frequent_keys_are_repeated(spark):
    rows = spark.range(1_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).when(F.col("id") % 10 < 6, 1).alias("key"))
    frequent = frequent_keys(rows, "key", share=0.1)
    assert 1 in frequent and None not in frequent and len(frequent) <= 10
    lookup = spark.createDataFrame([(1,), (-2,), (-3,), (None,)], "key long")
    assert repeat_per_part(lookup, "key", 16, frequent).count() == 16 + 3
    assert repeat_per_part(lookup, "key", 16, []).count() == 4


def test_repeated_lookup_rows_are_never_broadcast(spark):
    rows, lookup = spark.range(100).selectExpr("id as key", "id as at"), spark.range(10).selectExpr("id as key", "true as found")
    plan = spread_left_join(rows, lookup, "key", by="at")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan
