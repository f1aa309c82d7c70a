"""Service reports: carrier billing, period snapshot, period summary, lifetime and volume.

Message metrics are first aggregated per subscription (see
:mod:`strata.operators.metrics`), then attached to the subscription's
service, then summed per service.  Counts that are empty for a service are
NULL where the report says so, because each metric comes from its own
filtered source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import codes
from strata.functions import (
    MONEY_SUM, count_if, epoch_bucket, half_up_ratio, in_period, money_text, percent_text, sum_if,
)
from strata.operators.metrics import nullif_zero, per_subscription, to_service
from strata.tables import TableSet

Period = Sequence[str]


def _is_billing() -> Column:
    return F.col("type") == codes.BILLING


def _is_success() -> Column:
    return F.col("status") == codes.SUCCESSFUL


CURRENCIES = ("cost", "local_currency_cost", "gbp_cost", "eur_cost")
EARNED_NAMES = ("earned", "lc_earned", "gbp_earned", "eur_earned")


def carrier_billing(t: TableSet, period: Period, account_id: int) -> DataFrame:
    """Billing attempts, failures and earnings per reportable service and carrier network.

    One row per service (``account_id`` and a reportable type) and network
    of its subscriptions; a service without subscriptions, and subscriptions
    without a network, give a NULL network.  Attempts and failures test the
    message's ``created_at``; earnings test ``sent_at`` and the message's own
    account.  Retry earnings are 0 rather than NULL when some earned message
    qualifies.  Cost and revenue come from subscriptions created in the period.
    """
    services = (t.message_services
                .where((F.col("account_id") == account_id) & F.col("type").isin(*codes.REPORTABLE_TYPES))
                .select(F.col("id").alias("service_id"), "name"))
    subs = t.subscriptions.join(services.select("service_id"), "service_id", "left_semi")
    networks = subs.select("service_id", "network_id").distinct()

    sub_metrics = (subs.where(in_period("created_at", period))
                   .join(t.postbacks.select(F.col("id").alias("postback_id"), "lifetime_earnings"),
                         "postback_id", "left")
                   .groupBy("service_id", "network_id")
                   .agg(sum_if(F.col("postbacks_sent").isNotNull(), "lifetime_earnings").alias("cost"),
                        F.sum("lifetime_revenue").alias("revenue")))

    created = in_period("created_at", period)
    earned_row = (_is_billing() & _is_success() & in_period("sent_at", period)
                  & (F.col("account_id") == account_id))
    retry_row = earned_row & (F.col("retry_count") > 0)
    aggs = {
        "bill_attempts": count_if(created & _is_billing() & (F.col("status") != codes.NOT_AN_ATTEMPT)),
        "bill_failed": count_if(created & (F.col("status") == codes.FAILED)),
        "earned_rows": count_if(earned_row),
    }
    for name, cur in zip(EARNED_NAMES, CURRENCIES):
        aggs[name] = sum_if(earned_row, cur)
        aggs["retry_" + name] = sum_if(retry_row, cur)
    messages = t.subscription_messages.where(created | in_period("sent_at", period))
    per_sub = per_subscription(messages, aggs)
    msg_metrics = (to_service(per_sub, subs, extra=("network_id",))
                   .groupBy("service_id", "network_id")
                   .agg(*[F.sum(n).alias(n) for n in aggs]))

    rows = services.join(networks, "service_id", "left")
    out = _left_join_null_safe(rows, sub_metrics, ("service_id", "network_id"))
    out = _left_join_null_safe(out, msg_metrics, ("service_id", "network_id"))
    earned_any = F.coalesce(F.col("earned_rows"), F.lit(0)) > 0
    cols = [
        "name", F.col("service_id").alias("id"), "network_id",
        F.col("cost").cast(MONEY_SUM).alias("cost"), F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        nullif_zero(F.col("bill_attempts")).alias("bill_attempts"),
        nullif_zero(F.col("bill_failed")).alias("bill_failed"),
    ]
    cols += [F.col(n).cast(MONEY_SUM).alias(n) for n in EARNED_NAMES]
    cols += [F.when(earned_any, F.coalesce(F.col("retry_" + n), F.lit(0))).cast(MONEY_SUM).alias("retry_" + n)
             for n in EARNED_NAMES]
    return out.select(*cols)


def _left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where NULL matches NULL, keeping the left key columns."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col("_r_" + k))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*["_r_" + k for k in keys])


def service_snapshot(t: TableSet, period: Period, account_id: int) -> DataFrame:
    """Attempted, successful and failed messages with amounts per service of one account.

    Every metric uses messages created in the period.  ``attempted`` and
    ``total`` cover billing messages; ``successful``, ``revenue`` and
    ``failed`` ignore the type, so successful can exceed attempted.  Empty
    metrics are NULL.
    """
    services = t.message_services.where(F.col("account_id") == account_id).select("name", F.col("id").alias("service_id"))
    messages = t.subscription_messages.where(in_period("created_at", period))
    aggs = {
        "attempted": count_if(_is_billing()),
        "total": sum_if(_is_billing(), "cost"),
        "successful": count_if(_is_success()),
        "revenue": sum_if(_is_success(), "cost"),
        "failed": count_if(F.col("status") == codes.FAILED),
    }
    per_sub = per_subscription(messages, aggs)
    per_service = (to_service(per_sub, t.subscriptions)
                   .join(services.select("service_id"), "service_id", "left_semi")
                   .groupBy("service_id").agg(*[F.sum(n).alias(n) for n in aggs]))
    out = services.join(per_service, "service_id", "left")
    return out.select(
        "name", F.col("service_id").alias("id"),
        nullif_zero(F.col("attempted")).alias("attempted"),
        F.col("total").cast(MONEY_SUM).alias("total"),
        nullif_zero(F.col("successful")).alias("successful"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        nullif_zero(F.col("failed")).alias("failed"),
    )


# The message column that holds a charge in each currency.
CHARGE_COLUMNS = {"USD": "cost", "GBP": "gbp_cost", "EUR": "eur_cost", "local": "local_currency_cost"}


def service_period(t: TableSet, period: Period, currency: str = "USD") -> DataFrame:
    """New subscribers, unsubscribes and billing delivery per service over a period.

    One row per service of the services table with a billing message
    created in the period.
    ``failed`` is attempted minus successful; ``unsubscribes`` counts
    distinct status-change ids moving to 10 or 99 in the period.  ``revenue`` is in ``currency``.
    """
    billing = t.subscription_messages.where(in_period("created_at", period) & _is_billing())
    per_sub = per_subscription(billing, {"attempted": F.count(F.lit(1)),
                                         "successful": count_if(_is_success()),
                                         "revenue": sum_if(_is_success(), CHARGE_COLUMNS[currency])})
    billed = (to_service(per_sub, t.subscriptions).groupBy("service_id")
              .agg(F.sum("attempted").alias("attempted"), F.sum("successful").alias("successful"),
                   F.sum("revenue").alias("revenue")))

    subs = t.subscriptions.select("id", "service_id", "created_at")
    new_subs = (subs.where(in_period("created_at", period)).groupBy("service_id")
                .agg(F.count(F.lit(1)).alias("new_subscribers")))
    unsubs = (t.subscription_status_changes
              .where(in_period("created_at", period) & F.col("status_to").isin(*codes.UNSUBSCRIBE_CODES))
              .select("id", "subscription_id")
              .join(subs.select(F.col("id").alias("subscription_id"), "service_id"), "subscription_id")
              .groupBy("service_id").agg(F.count_distinct("id").alias("unsubscribes")))

    out = (billed.join(t.message_services.select(F.col("id").alias("service_id"), "name"), "service_id")
           .join(new_subs, "service_id", "left")
           .join(unsubs, "service_id", "left"))
    return out.select(
        "name", F.col("service_id").alias("id"), "new_subscribers", "unsubscribes",
        "attempted", "successful", (F.col("attempted") - F.col("successful")).alias("failed"),
        half_up_ratio("successful", "attempted", 100).alias("delivery_pct"),
        F.round(F.col("revenue"), 2).cast(MONEY_SUM).alias("revenue"),
    )


def service_lifetime(t: TableSet) -> DataFrame:
    """Lifetime subscriber segments, billing success, revenue, postback cost and profit.

    One row per reportable service with a subscription.  A subscription is
    billed when it has a successful billing message.  Segments: current is
    status not 10, active is 6, inactive is billed outside 6 and 10, unbilled
    is never billed and not 10; a NULL status only counts in the total.
    Cost is the campaign's payout once per sent postback.  Profit subtracts
    that cost from USD revenue as the source data records it.
    """
    services = (t.message_services.where(F.col("type").isin(*codes.REPORTABLE_TYPES))
                .select("name", F.col("id").alias("service_id")))
    billing = t.subscription_messages.where(_is_billing())
    per_sub = per_subscription(billing, {
        "attempted": F.count(F.lit(1)),
        "successful": count_if(_is_success()),
        "revenue_usd": sum_if(_is_success(), "cost"),
        "revenue_gbp": sum_if(_is_success(), "gbp_cost"),
        "revenue_eur": sum_if(_is_success(), "eur_cost"),
    })
    subs = (t.subscriptions.select(F.col("id").alias("subscription_id"), "service_id", "status", "campaign_id")
            .join(services.select("service_id"), "service_id", "left_semi"))
    status = F.col("status")
    billed = F.coalesce(F.col("successful"), F.lit(0)) > 0
    per_service = (subs.join(per_sub, "subscription_id", "left").groupBy("service_id").agg(
        F.count(F.lit(1)).alias("total_subs"),
        count_if(status != codes.UNSUBSCRIBED).alias("current_subs"),
        count_if(status == codes.ACTIVE).alias("active_subs"),
        count_if(billed & ~status.isin(codes.ACTIVE, codes.UNSUBSCRIBED)).alias("inactive_subs"),
        count_if(~billed & (status != codes.UNSUBSCRIBED)).alias("unbilled_subs"),
        F.sum("attempted").alias("attempted"),
        F.sum("successful").alias("successful"),
        F.sum("revenue_usd").alias("revenue_usd"),
        F.sum("revenue_gbp").alias("revenue_gbp"),
        F.sum("revenue_eur").alias("revenue_eur"),
    ))

    cost = (t.postback_history.where(F.col("skimmed") == codes.POSTBACK_SENT)
            .groupBy("subscription_id").agg(F.count(F.lit(1)).alias("sent"))
            .join(subs, "subscription_id")
            .join(t.campaigns.select(F.col("id").alias("campaign_id"), "cost"), "campaign_id")
            .groupBy("service_id").agg(F.sum(F.col("cost") * F.col("sent")).alias("cost_usd")))

    out = services.join(per_service, "service_id").join(cost, "service_id", "left")
    attempted = nullif_zero(F.col("attempted"))
    has_billing = attempted.isNotNull()
    return out.select(
        "name", F.col("service_id").alias("id"),
        "total_subs", "current_subs", "active_subs", "inactive_subs", "unbilled_subs",
        attempted.alias("attempted"),
        F.when(has_billing, F.col("successful")).alias("successful"),
        F.when(has_billing, F.col("attempted") - F.col("successful")).alias("failed"),
        half_up_ratio("successful", attempted, 100).alias("success_pct"),
        F.col("revenue_usd").cast(MONEY_SUM).alias("revenue_usd"),
        F.col("revenue_gbp").cast(MONEY_SUM).alias("revenue_gbp"),
        F.col("revenue_eur").cast(MONEY_SUM).alias("revenue_eur"),
        F.col("cost_usd").cast(MONEY_SUM).alias("cost_usd"),
        (F.col("revenue_usd") - F.col("cost_usd")).cast(MONEY_SUM).alias("profit_usd"),
    )


def service_lifetime_display(t: TableSet) -> DataFrame:
    """The lifetime report's ratios and money as display text: ``12.50%``, ``$3.00``, ``£2.10``, ``€2.40``."""
    lifetime = service_lifetime(t)
    return lifetime.select(
        "name", "id",
        percent_text("success_pct").alias("success_pct_text"),
        money_text("revenue_usd", "$").alias("revenue_usd_text"),
        money_text("revenue_gbp", "£").alias("revenue_gbp_text"),
        money_text("revenue_eur", "€").alias("revenue_eur_text"),
        money_text("profit_usd", "$").alias("profit_usd_text"),
    )


def message_volume(t: TableSet, period: Period | None, bucket_seconds: int = 3600) -> DataFrame:
    """Messages per epoch-aligned time bucket, outcome and service name, ascending by time.

    The outcome is ``Successful`` for status 1 and ``Other`` otherwise.
    Services sharing a name merge; messages of unknown subscriptions or
    services, and nameless services, fall under a NULL name.  With no
    period, every message counts.
    """
    messages = t.subscription_messages
    if period is not None:
        messages = messages.where(in_period("created_at", period))
    return volume_by_name(messages, t.subscriptions, t.message_services, bucket_seconds).orderBy("time")


def status_code(status: Column) -> Column:
    return F.when(status == codes.SUCCESSFUL, F.lit("Successful")).otherwise(F.lit("Other"))


def subscription_names(subscriptions: DataFrame, services: DataFrame) -> DataFrame:
    """``subscription_id -> service_name`` for every subscription (NULL for unknown services)."""
    return (subscriptions.select(F.col("id").alias("subscription_id"), F.col("service_id"))
            .join(services.select(F.col("id").alias("service_id"), F.col("name").alias("service_name")),
                  "service_id", "left")
            .select("subscription_id", "service_name"))


def volume_by_name(messages: DataFrame, subscriptions: DataFrame, services: DataFrame,
                   bucket_seconds: int) -> DataFrame:
    """Counts per bucket, outcome and subscription first, then per service name."""
    per_sub = (messages.groupBy(epoch_bucket("created_at", bucket_seconds).alias("time"),
                                status_code(F.col("status")).alias("status_code"), "subscription_id")
               .agg(F.count(F.lit(1)).alias("messages")))
    named = per_sub.join(subscription_names(subscriptions, services), "subscription_id", "left")
    return (named.groupBy("time", "status_code", "service_name")
            .agg(F.sum("messages").alias("messages"))
            .select("time", "status_code", "service_name", "messages"))
