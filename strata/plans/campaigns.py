"""Campaign reports: visit funnel, performance over a period and the daily series.

Each metric is aggregated from its own fact table down to one row per
campaign (or campaign and day) before the results are joined, so facts
never multiply each other.  Money sums are ``decimal(38,2)``; a metric
whose source has no rows for a campaign is NULL unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import codes
from strata.functions import (
    MONEY_SUM, count_if, epoch_bucket, half_up_money_ratio, half_up_ratio, in_period,
)
from strata.operators.metrics import per_subscription
from strata.tables import TableSet

Period = Sequence[str]


def campaign_performance(t: TableSet, period: Period) -> DataFrame:
    """Conversion, postbacks, payout, revenue, profit and payout per 1,000 visits.

    One row per campaign that is live (``archived = 0`` and ``active = 1``)
    and has a page hit created in the period.  Subscriptions, postback
    history and messages reach the campaign through
    ``subscriptions.campaign_id``; revenue counts successful messages of any
    type whose ``sent_at`` lies in the period.
    """
    live = t.campaigns.where((F.col("archived") == 0) & (F.col("active") == 1)).select("id", "name", "cost")

    visits = (t.page_hits.where(in_period("created_at", period))
              .groupBy(F.col("campaign_id").alias("id")).agg(F.count(F.lit(1)).alias("visits")))

    subs = t.subscriptions.select("id", "campaign_id", "created_at")
    new_subs = (subs.where(in_period("created_at", period))
                .groupBy(F.col("campaign_id").alias("id")).agg(F.count(F.lit(1)).alias("subscriptions")))

    history = (t.postback_history.where(in_period("created_at", period))
               .select("subscription_id", "skimmed")
               .join(subs.select(F.col("id").alias("subscription_id"), "campaign_id"), "subscription_id")
               .groupBy(F.col("campaign_id").alias("id"))
               .agg(count_if(F.col("skimmed") == codes.POSTBACK_SENT).alias("postback_sent"),
                    count_if(F.col("skimmed") == codes.POSTBACK_DECLINED).alias("postback_declined"),
                    F.count(F.lit(1)).alias("history_rows")))

    paid = (t.subscription_messages
            .where((F.col("status") == codes.SUCCESSFUL) & in_period("sent_at", period))
            .select("subscription_id", "cost"))
    per_sub = per_subscription(paid, {"revenue": F.sum("cost")})
    revenue = (per_sub.join(subs.select(F.col("id").alias("subscription_id"), "campaign_id"), "subscription_id")
               .groupBy(F.col("campaign_id").alias("id")).agg(F.sum("revenue").alias("revenue")))

    out = (live.join(visits, "id")
           .join(new_subs, "id", "left")
           .join(history, "id", "left")
           .join(revenue, "id", "left"))
    # payout sums cost over sent rows and 0 over the others; with a NULL cost it
    # is 0 when some row was not sent, and NULL when every row was.
    payout = (F.when(F.col("history_rows").isNull(), F.lit(None))
              .when(F.col("cost").isNull(),
                    F.when(F.col("postback_sent") < F.col("history_rows"), F.lit(0)))
              .otherwise(F.col("cost") * F.col("postback_sent"))).cast(MONEY_SUM)
    out = out.withColumn("payout", payout).withColumn("revenue", F.col("revenue").cast(MONEY_SUM))
    return out.select(
        "id", "name", "visits", "subscriptions",
        half_up_ratio("subscriptions", "visits", 100).alias("conversion_pct"),
        "postback_sent", "postback_declined", "payout", "revenue",
        (F.col("revenue") - F.col("payout")).cast(MONEY_SUM).alias("profit"),
        half_up_money_ratio("payout", "visits", 1000).alias("epcm"),
    )


def campaign_funnel(t: TableSet, period: Period) -> DataFrame:
    """Visits, conversions, declined subscriptions, payout and revenue per campaign.

    Every campaign appears, archived ones included.  Conversions are link
    rows created in the period, attributed through the linked page hit.
    ``declined`` counts subscriptions created in the period that carry the
    campaign's postback, when that postback exists.  Payout and revenue only
    count hits whose postback exists; revenue counts each message sent in
    the period once per link row that reaches it, from hits of any date.
    """
    hits = t.page_hits.select("id", "campaign_id", "postback_id", "created_at")
    postbacks = t.postbacks.select(F.col("id").alias("postback_id"), "postback_cost")

    visits = (hits.where(in_period("created_at", period))
              .groupBy(F.col("campaign_id").alias("id")).agg(F.count(F.lit(1)).alias("visits")))

    links = t.subscription_page_hit
    conversions = (links.where(in_period("created_at", period)).select("page_hit_id")
                   .join(hits.select(F.col("id").alias("page_hit_id"), "campaign_id"), "page_hit_id")
                   .groupBy(F.col("campaign_id").alias("id")).agg(F.count(F.lit(1)).alias("conversions")))

    declined_by_postback = (t.subscriptions.where(in_period("created_at", period))
                            .groupBy("postback_id").agg(F.count(F.lit(1)).alias("declined"))
                            .join(postbacks.select("postback_id"), "postback_id", "left_semi"))
    declined = (t.campaigns.select("id", "postback_id")
                .join(declined_by_postback, "postback_id").select("id", "declined"))

    paid_hits = hits.join(postbacks, "postback_id")
    payout = (paid_hits.where(in_period("created_at", period))
              .groupBy(F.col("campaign_id").alias("id")).agg(F.sum("postback_cost").alias("payout")))

    sent = t.subscription_messages.where(in_period("sent_at", period)).select("subscription_id", "cost")
    per_sub = per_subscription(sent, {"revenue": F.sum("cost"), "n": F.count(F.lit(1))})
    linked = (links.select("page_hit_id", "subscription_id")
              .join(paid_hits.select(F.col("id").alias("page_hit_id"), "campaign_id"), "page_hit_id"))
    revenue = (linked.join(per_sub, "subscription_id")
               .groupBy(F.col("campaign_id").alias("id")).agg(F.sum("revenue").alias("revenue")))

    return (t.campaigns.select("id", "name", "archived")
            .join(visits, "id", "left")
            .join(conversions, "id", "left")
            .join(declined, "id", "left")
            .join(payout, "id", "left")
            .join(revenue, "id", "left")
            .select("id", "name", "archived", "visits", "conversions", "declined",
                    F.col("payout").cast(MONEY_SUM).alias("payout"),
                    F.col("revenue").cast(MONEY_SUM).alias("revenue")))


def campaign_daily_performance(t: TableSet) -> DataFrame:
    """The campaign report as a day series over all campaigns.

    One row per campaign of the campaigns table and day with a page hit of
    that campaign created that day.  Each measure is dated by its own row's timestamp; counts
    with nothing to count are 0 and revenue is 0.00 when nothing was sent.
    """
    visits = (t.page_hits.where(F.col("campaign_id").isNotNull())
              .groupBy(F.col("campaign_id").alias("id"), F.to_date("created_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("visits")))

    subs = t.subscriptions.select("id", "campaign_id", "created_at")
    sub_campaign = subs.select(F.col("id").alias("subscription_id"), "campaign_id")
    new_subs = (subs.groupBy(F.col("campaign_id").alias("id"), F.to_date("created_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("subscriptions")))

    sent = (t.postback_history.where(F.col("skimmed") == codes.POSTBACK_SENT)
            .groupBy("subscription_id", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"))
            .join(sub_campaign, "subscription_id")
            .groupBy(F.col("campaign_id").alias("id"), "day").agg(F.sum("n").alias("postback_sent")))

    paid = t.subscription_messages.where((F.col("status") == codes.SUCCESSFUL) & F.col("sent_at").isNotNull())
    per_sub_day = (paid.groupBy("subscription_id", F.to_date("sent_at").alias("day"))
                   .agg(F.sum("cost").alias("revenue")))
    revenue = (per_sub_day.join(sub_campaign, "subscription_id")
               .groupBy(F.col("campaign_id").alias("id"), "day").agg(F.sum("revenue").alias("revenue")))

    cost = t.campaigns.select("id", "cost")
    out = (visits.join(new_subs, ["id", "day"], "left")
           .join(sent, ["id", "day"], "left")
           .join(revenue, ["id", "day"], "left")
           .join(cost, "id"))
    sent_n = F.coalesce(F.col("postback_sent"), F.lit(0))
    return out.select(
        "id", "day", "visits",
        F.coalesce(F.col("subscriptions"), F.lit(0)).alias("subscriptions"),
        sent_n.alias("postback_sent"),
        (F.col("cost") * sent_n).cast(MONEY_SUM).alias("payout"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def hourly_visits_per_campaign(t: TableSet) -> DataFrame:
    """Visits per campaign and epoch-aligned hour, and how many came with a postback.

    NULL campaign ids form one group; unknown ids are kept as they are.
    """
    return (t.page_hits
            .groupBy("campaign_id", epoch_bucket("created_at", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 count_if(F.col("postback_id").isNotNull()).alias("with_postback")))


def earned_per_subscription(t: TableSet) -> DataFrame:
    """Lifetime revenue of each paying subscription: ``subscription_id``, ``earned``; repeated message rows count once.

    Messages are made distinct by subscription and id, which also spreads a subscription with very many of them.
    """
    paid = t.subscription_messages.where((F.col("status") == codes.SUCCESSFUL) & F.col("cost").isNotNull())
    return (paid.groupBy("subscription_id", "id").agg(F.max("cost").alias("cost"))
            .groupBy("subscription_id").agg(F.sum("cost").cast(MONEY_SUM).alias("earned")))


def campaign_attribution_gap(t: TableSet) -> DataFrame:
    """Subscriptions and revenue of each campaign by landing-page visit and by the campaign stored on the subscription.

    Each subscription is credited to a campaign at most once each way, however many visits or links it has, so
    no revenue is counted twice within a column.
    """
    stored = t.subscriptions.where(F.col("campaign_id").isNotNull()).select(
        F.col("id").alias("subscription_id"), "campaign_id", F.lit(True).alias("stored"), F.lit(False).alias("visited"))
    links = t.subscription_page_hit.select("subscription_id", "page_hit_id").distinct()
    hits = t.page_hits.where(F.col("campaign_id").isNotNull()).select(F.col("id").alias("page_hit_id"), "campaign_id")
    visited = (links.join(hits, "page_hit_id").join(t.subscriptions.select(F.col("id").alias("subscription_id")), "subscription_id")
               .select("subscription_id", "campaign_id", F.lit(False).alias("stored"), F.lit(True).alias("visited")))
    credits = (stored.unionByName(visited).groupBy("subscription_id", "campaign_id")
               .agg(F.max("stored").alias("stored"), F.max("visited").alias("visited")))
    earned = lambda way: F.coalesce(F.sum(F.when(F.col(way), F.col("earned"))), F.lit(0)).cast(MONEY_SUM)
    return (credits.join(earned_per_subscription(t), "subscription_id", "left").groupBy("campaign_id")
            .agg(count_if(F.col("stored")).alias("stored_subscriptions"), count_if(F.col("visited")).alias("visited_subscriptions"),
                 count_if(F.col("stored") & F.col("visited")).alias("both_subscriptions"),
                 earned("stored").alias("stored_revenue"), earned("visited").alias("visited_revenue")))


def campaign_cohort_revenue(t: TableSet) -> DataFrame:
    """Lifetime revenue per campaign and month in which its subscriptions started, in all and per subscription."""
    cohorts = t.subscriptions.where(F.col("campaign_id").isNotNull()).select(
        F.col("id").alias("subscription_id"), "campaign_id", F.trunc(F.to_date("created_at"), "month").alias("cohort_month"))
    return (cohorts.join(earned_per_subscription(t), "subscription_id", "left").groupBy("campaign_id", "cohort_month")
            .agg(F.count("*").alias("subscriptions"), F.coalesce(F.sum("earned"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
            .withColumn("revenue_per_subscription", half_up_money_ratio("revenue", "subscriptions", 1)))
