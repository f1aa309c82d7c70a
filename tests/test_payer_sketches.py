"""Estimated numbers of paying subscribers against exact ones."""

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans import subscribers
from strata.tables import TableSet


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_daily_and_monthly_estimates_are_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    t = TableSet.load(spark, folder)
    exact = jobs.billed_subscribers_daily(spark, folder).join(jobs.approx_billed_subscribers_daily(spark, folder), ["service_id", "day"], "full")
    assert exact.where("approx_billed_subscribers is null or billed_subscribers is null or abs(approx_billed_subscribers - billed_subscribers) > 0.05 * billed_subscribers").count() == 0

    paid = (t.subscription_messages.where("type = 2 and status = 1 and sent_at is not null").select(F.col("subscription_id").alias("id"), F.to_date("sent_at").alias("paid"))
            .distinct().join(t.subscriptions.select("id", "service_id"), "id"))
    last = paid.agg(F.max("paid")).first()[0]
    windows = paid.select("service_id", "id", F.explode(F.sequence("paid", F.date_add("paid", 29))).alias("day")).where(F.col("day") <= F.lit(last))
    exact = windows.groupBy("service_id", "day").agg(F.count_distinct("id").alias("payers"))
    both = exact.join(subscribers.monthly_active_payers(subscribers.payer_sketches(t)), ["service_id", "day"], "full")
    assert both.count() > 0 and both.where("payers is null or active_payers is null or abs(active_payers - payers) > 0.05 * payers").count() == 0
