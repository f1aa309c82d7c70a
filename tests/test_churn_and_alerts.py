"""Churn scores rank held-out churned subscriptions above retained ones; alerts flag real departures."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import alerts
from strata.tables import SCHEMAS, TableSet


def test_churn_score_beats_chance_on_held_out_ids(spark, sf):
    scores = jobs.churn_score(spark, sf)
    subs = spark.read.parquet(f"{sf}/subscriptions.parquet")
    labelled = (subs.where(F.col("status").isin(6, 10, 99) & (F.pmod("id", F.lit(2)) == 1))
                .select("id", F.when(F.col("status") == 6, 0.0).otherwise(1.0).alias("label"))
                .join(scores, "id"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(labelled)
    assert auc >= 0.65, auc
    means = {r.label: r.m for r in labelled.groupBy("label").agg(F.avg("churn_score").alias("m")).collect()}
    assert means[1.0] > means[0.0]
    assert scores.count() == subs.count()
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_alert_flags_a_spike_after_a_steady_baseline(spark):
    start = dt.datetime(2024, 1, 1, 9, 0)
    # Made-up subscriptions: two a day for 20 days, then thirty on day 21.
    rows = []
    for d in range(21):
        for k in range(30 if d == 20 else 2 + (d % 2)):
            rows.append((d * 100 + k, 5, None, None, None, 6, 0, None, start + dt.timedelta(days=d, minutes=k)))
    subs = spark.createDataFrame(rows, SCHEMAS["subscriptions"])
    empty_m = spark.createDataFrame([], SCHEMAS["subscription_messages"])
    empty_c = spark.createDataFrame([], SCHEMAS["subscription_status_changes"])
    got = alerts.volume_anomaly_alerts(TableSet(subscriptions=subs, subscription_messages=empty_m,
                                                subscription_status_changes=empty_c)).collect()
    assert [(r.day, r.metric, r.value, r.direction) for r in got] == [
        (dt.date(2024, 1, 21), "new_subscribers", 30, "spike")]


def test_quantiles_sit_within_the_position_bound(spark, odd):
    from strata.plans import subscribers

    t = TableSet.load(spark, odd)
    got = {r.service_id: r for r in subscribers.approx_charge_quantiles(t).collect()}
    values = (t.subscription_messages.where("type = 2 AND status = 1 AND cost IS NOT NULL")
              .join(t.subscriptions.select(F.col("id").alias("subscription_id"), "service_id"), "subscription_id")
              .groupBy("service_id").agg(F.sort_array(F.collect_list("cost")).alias("v")).collect())
    import math
    for r in values:
        n, v, q = len(r.v), r.v, got[r.service_id]
        assert q.n == n and q.p10 <= q.p50 <= q.p90
        for p, x in ((0.1, q.p10), (0.5, q.p50), (0.9, q.p90)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, c in enumerate(v) if c == x]
            assert any(abs(pos - target) <= 0.01 * n + 1 for pos in positions)
