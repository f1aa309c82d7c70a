"""Subscriber lifecycle and billing analytics: status, tenure, retention, daily series, charges.

Message metrics are aggregated per subscription (and day or charge value)
before joining subscriptions, so a subscriber line that holds a large share
of the messages is combined map-side.  Per-subscription results come from
plain aggregates of the change log rather than windows, which keeps every
subscription's history out of any single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import codes
from strata.functions import MONEY_SUM, count_if, epoch_seconds, half_up_ratio, int_div, sum_if
from strata.operators.asof import latest_before
from strata.operators.metrics import per_subscription, to_service
from strata.tables import TableSet

#: Sketches with 2**14 counters are off by 0.8% as a rule.
SKETCH_PRECISION = 14


def _billing() -> Column:
    return F.col("type") == codes.BILLING


def _success() -> Column:
    return F.col("status") == codes.SUCCESSFUL


def _unsubscribe() -> Column:
    return F.col("status_to").isin(*codes.UNSUBSCRIBE_CODES)


# ---------------------------------------------------------------- status and lifecycle

def latest_status(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Each subscription's current status: its latest change (by time, then change id) or its own.

    The latest change is the largest ``(created_at, id)`` struct per
    subscription, an ordinary aggregate; changes with a NULL ``status_to``
    and changes of unknown subscriptions are ignored.
    """
    latest = (changes.where(F.col("status_to").isNotNull())
              .groupBy("subscription_id")
              .agg(F.max(F.struct("created_at", "id", "status_to")).alias("_last")))
    out = subscriptions.join(latest.withColumnRenamed("subscription_id", "id"), "id", "left")
    return (out.withColumn("status", F.coalesce(F.col("_last.status_to"), F.col("status")))
            .withColumn("status_changed_at", F.col("_last.created_at"))
            .drop("_last"))


def subscription_tenure(t: TableSet) -> DataFrame:
    """First unsubscribe, whole days lasted, and whether the subscription came back afterwards."""
    ch = (t.subscription_status_changes.where(F.col("status_to").isNotNull())
          .groupBy("subscription_id")
          .agg(F.min(F.when(_unsubscribe(), F.col("created_at"))).alias("first_unsubscribed_at"),
               F.max(F.when(F.col("status_to") == codes.ACTIVE, F.col("created_at"))).alias("_last_back")))
    out = (t.subscriptions.select("id", "service_id", "created_at")
           .join(ch.withColumnRenamed("subscription_id", "id"), "id", "left"))
    first = F.col("first_unsubscribed_at")
    seconds = epoch_seconds(first) - epoch_seconds("created_at")
    return out.select(
        "id", "service_id", "created_at", "first_unsubscribed_at",
        F.when(first.isNotNull(), int_div(seconds, F.lit(86400)).cast("bigint")).alias("tenure_days"),
        F.when(first.isNotNull(), F.coalesce(F.col("_last_back") > first, F.lit(False))).alias("reactivated"),
    )


def monthly_cohort_retention(t: TableSet, days: int = 30) -> DataFrame:
    """Per service and month of creation: subscriptions and those with no unsubscribe within ``days``.

    A subscription left when its earliest unsubscribe happened before
    ``created_at + days``; changes dated before creation count as leaving.
    """
    first_leave = (t.subscription_status_changes.where(_unsubscribe())
                   .groupBy("subscription_id").agg(F.min("created_at").alias("_left_at")))
    subs = t.subscriptions.select("id", "service_id", "created_at").join(
        first_leave.withColumnRenamed("subscription_id", "id"), "id", "left")
    left = F.col("_left_at") < F.col("created_at") + F.make_dt_interval(days=F.lit(days))
    out = (subs.groupBy("service_id", F.trunc(F.to_date("created_at"), "month").alias("cohort_month"))
           .agg(F.count(F.lit(1)).alias("subscriptions"),
                count_if(~F.coalesce(left, F.lit(False))).alias("retained_30d")))
    return out.withColumn("retained_pct", half_up_ratio("retained_30d", "subscriptions", 100))


def charges_after_unsubscribe(t: TableSet) -> DataFrame:
    """Successful charges made while the subscription's latest status change was an unsubscribe.

    A charge goes by the latest change strictly before it.  A message that repeats appears once, and charges of unknown
    subscriptions are left out.
    """
    charges = (t.subscription_messages.where(_billing() & _success())
               .select("id", "subscription_id", F.col("created_at").alias("charged_at"), "cost", "local_currency_cost"))
    changes = (t.subscription_status_changes.where(F.col("status_to").isNotNull())
               .withColumn("status_changed_at", F.col("created_at")))
    governed = latest_before(charges, changes, "subscription_id", "charged_at", "created_at", "id", ["status_to", "status_changed_at"])
    after = governed.where(_unsubscribe()).dropDuplicates(["id"])
    return to_service(after, t.subscriptions).select("id", "subscription_id", "service_id", "charged_at", "status_to", "status_changed_at",
                                                     "cost", "local_currency_cost")


def subscriber_base_daily(t: TableSet, first_day: str, last_day: str) -> DataFrame:
    """Subscribers of each service at the end of every day from ``first_day`` to ``last_day``.

    Each subscription's creation and status changes become days on which it joins (+1) or leaves (-1); a running sum over the
    calendar gives the stock.  The last change of a day decides, and changes from before the creation count from that day on.
    """
    changes = (t.subscription_status_changes.where(F.col("status_to").isNotNull())
               .select("subscription_id", F.struct(F.col("created_at").alias("at"), "id", "status_to").alias("change")))
    created = t.subscriptions.select(F.col("id").alias("subscription_id"), "service_id", F.to_date("created_at").alias("joined"))
    changed = changes.join(created, "subscription_id").withColumn("day", F.greatest(F.to_date("change.at"), "joined"))
    start = created.select("subscription_id", "service_id", F.col("joined").alias("day"))
    per_day = (start.unionByName(changed.drop("joined"), allowMissingColumns=True)
               .groupBy("service_id", "subscription_id", "day").agg(F.max("change").alias("last")))
    in_order = Window.partitionBy("service_id", "subscription_id").orderBy("day")
    stays = F.when(F.col("last.status_to").isin(*codes.UNSUBSCRIBE_CODES), 0).otherwise(1)
    moves = per_day.withColumn("stays", stays).select("service_id", F.greatest("day", F.lit(first_day).cast("date")).alias("day"),
                                                      (F.col("stays") - F.coalesce(F.lag("stays").over(in_order), F.lit(0))).alias("moves"))
    days = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    calendar = created.select("service_id").distinct().select("service_id", days.alias("day"), F.lit(0).alias("moves"))
    daily = (calendar.union(moves.where(F.col("day") <= F.lit(last_day).cast("date")))
             .groupBy("service_id", "day").agg(F.sum("moves").alias("moves")))
    return daily.select("service_id", "day", F.sum("moves").over(Window.partitionBy("service_id").orderBy("day")).alias("subscribers"))


# ---------------------------------------------------------------- daily series

def service_daily_series(t: TableSet) -> DataFrame:
    """New subscribers, unsubscribes, billing attempts, successes and revenue per service and day.

    Rows with every metric zero are absent; missing counts are 0.
    """
    subs = t.subscriptions.select("id", "service_id", "created_at")
    sub_service = subs.select(F.col("id").alias("subscription_id"), "service_id")
    zero = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast(MONEY_SUM)

    new = (subs.groupBy("service_id", F.to_date("created_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("new_subscribers"))
           .select("service_id", "day", "new_subscribers", zero.alias("unsubscribes"), zero.alias("attempted"),
                   zero.alias("successful"), zero_money.alias("revenue")))
    unsubs = (t.subscription_status_changes.where(_unsubscribe())
              .select("id", "subscription_id", F.to_date("created_at").alias("day"))
              .join(sub_service, "subscription_id")
              .groupBy("service_id", "day").agg(F.count_distinct("id").alias("unsubscribes"))
              .select("service_id", "day", zero.alias("new_subscribers"), "unsubscribes", zero.alias("attempted"),
                      zero.alias("successful"), zero_money.alias("revenue")))
    billing = t.subscription_messages.where(_billing())
    per_sub = (billing.groupBy("subscription_id", F.to_date("created_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("attempted"), count_if(_success()).alias("successful"),
                    sum_if(_success(), "cost").alias("revenue")))
    msgs = (per_sub.join(sub_service, "subscription_id")
            .groupBy("service_id", "day")
            .agg(F.sum("attempted").alias("attempted"), F.sum("successful").alias("successful"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
            .select("service_id", "day", zero.alias("new_subscribers"), zero.alias("unsubscribes"),
                    "attempted", "successful", "revenue"))
    out = (new.unionByName(unsubs).unionByName(msgs)
           .groupBy("service_id", "day")
           .agg(*[F.sum(c).alias(c) for c in ("new_subscribers", "unsubscribes", "attempted", "successful")],
                F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    nonzero = ((F.col("new_subscribers") != 0) | (F.col("unsubscribes") != 0) | (F.col("attempted") != 0)
               | (F.col("successful") != 0) | (F.col("revenue") != 0))
    return out.where(nonzero)


def daily_billing_by_network(t: TableSet) -> DataFrame:
    """Billing attempts, successes, failures and revenue per day, service and carrier network."""
    billing = t.subscription_messages.where(_billing())
    per_sub = (billing.groupBy("subscription_id", F.to_date("created_at").alias("day"))
               .agg(count_if(F.col("status") != codes.NOT_AN_ATTEMPT).alias("attempts"),
                    count_if(_success()).alias("successes"),
                    count_if(F.col("status") == codes.FAILED).alias("failures"),
                    sum_if(_success(), "cost").alias("revenue")))
    return (to_service(per_sub, t.subscriptions, extra=("network_id",))
            .groupBy("day", "service_id", "network_id")
            .agg(F.sum("attempts").alias("attempts"), F.sum("successes").alias("successes"),
                 F.sum("failures").alias("failures"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue")))


def _billed(messages: DataFrame) -> DataFrame:
    return messages.where(_billing() & _success() & F.col("sent_at").isNotNull())


def billed_subscribers_daily(t: TableSet) -> DataFrame:
    """Distinct subscribers successfully billed, and their charges, per service and day of sending.

    Charges are first counted per subscriber and day, so the distinct count
    is a plain count of those rows per service and day.
    """
    per_sub = (_billed(t.subscription_messages)
               .groupBy("subscription_id", F.to_date("sent_at").alias("day"))
               .agg(F.count(F.lit(1)).alias("charges")))
    return (to_service(per_sub, t.subscriptions).groupBy("service_id", "day")
            .agg(F.count(F.lit(1)).alias("billed_subscribers"), F.sum("charges").alias("charges")))


def payer_sketches(t: TableSet, precision: int = SKETCH_PRECISION) -> DataFrame:
    """A mergeable sketch of the billed subscribers of each service and day of sending: ``service_id``, ``day``, ``payers``.

    Sketches have a bounded size and merge over days, services or runs, so they can be stored instead of the subscribers.
    """
    billed = _billed(t.subscription_messages).select("subscription_id", F.to_date("sent_at").alias("day"))
    return to_service(billed, t.subscriptions).groupBy("service_id", "day").agg(F.hll_sketch_agg("subscription_id", precision).alias("payers"))


def approx_billed_subscribers_daily(sketches: DataFrame) -> DataFrame:
    """Estimated distinct billed subscribers per service and day, from :func:`payer_sketches`."""
    return sketches.select("service_id", "day", F.hll_sketch_estimate("payers").cast("double").alias("approx_billed_subscribers"))


def monthly_active_payers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimated different subscribers who paid within the last ``days`` days, per service and day up to the last payment.

    Each day's sketch is merged into the windows it belongs to; subscribers are never counted again.
    """
    last = sketches.agg(F.max("day").alias("last"))
    reached = F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), "last")))
    return (sketches.crossJoin(F.broadcast(last)).select("service_id", reached.alias("day"), "payers").groupBy("service_id", "day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("payers")).cast("double").alias("active_payers")))


def subscription_billing_flags(t: TableSet) -> DataFrame:
    """Whether each subscription was ever billed, how often, and when first."""
    billed = (t.subscription_messages.where(_billing() & _success())
              .groupBy("subscription_id")
              .agg(F.count(F.lit(1)).alias("billed_messages"), F.min("created_at").alias("first_billed_at")))
    out = t.subscriptions.select("id", "service_id").join(billed.withColumnRenamed("subscription_id", "id"), "id", "left")
    n = F.coalesce(F.col("billed_messages"), F.lit(0))
    return out.select("id", "service_id", (n > 0).alias("ever_billed"), n.alias("billed_messages"),
                      "first_billed_at")


# ---------------------------------------------------------------- charge statistics

def _charges(t: TableSet) -> DataFrame:
    return t.subscription_messages.where(_billing() & _success())


def charge_counts(t: TableSet) -> DataFrame:
    """Successful billing charges with a cost, counted per service and distinct cost.

    Counted per subscription and cost first, so a subscriber line holding
    many charges is collapsed before the join to subscriptions.
    """
    counts = (_charges(t).where(F.col("cost").isNotNull())
              .groupBy("subscription_id", "cost").agg(F.count(F.lit(1)).alias("_c")))
    return to_service(counts, t.subscriptions).groupBy("service_id", "cost").agg(F.sum("_c").alias("_c"))


def lower_quantiles(per_value: DataFrame, key: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per ``key``: ``n`` and, for each name and q, the value at ascending position ``ceil(q * n)``.

    ``per_value`` holds one row per key and distinct value with its count
    ``_c``; the ordered pass runs over distinct values, not rows.
    """
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (per_value.withColumn("_cum", F.sum("_c").over(w))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(key))))
    picks = []
    for name, q in quantiles.items():
        target = F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1))
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(key).agg(F.max("_n").alias("n"), *picks)


def median_charge_per_service(t: TableSet) -> DataFrame:
    """Exact lower median (position ``ceil(n/2)``) of successful billing charges per service."""
    out = lower_quantiles(charge_counts(t), "service_id", "cost", {"median_cost": 0.5})
    return out.select("service_id", F.col("n").alias("charges"), "median_cost")


def approx_charge_quantiles(t: TableSet) -> DataFrame:
    """10th, 50th and 90th percentile of successful billing charges per service.

    The values are the lower quantiles at positions ``ceil(q * n)``,
    computed from counts per distinct charge, which on tariff-like data is
    cheaper than a sketch over every message and exact.
    """
    out = lower_quantiles(charge_counts(t), "service_id", "cost", {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return out.select("service_id", "n", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("p10", "p50", "p90")])


def earnings_by_retry_count(t: TableSet) -> DataFrame:
    """Successful billing charges and earnings per service and number of retries needed."""
    per_sub = per_subscription(_charges(t), {
        "charges": F.count(F.lit(1)), "earned": F.sum("cost"), "lc_earned": F.sum("local_currency_cost"),
    }, keys=("retry_count",))
    return (to_service(per_sub, t.subscriptions).groupBy("service_id", "retry_count")
            .agg(F.sum("charges").alias("charges"), F.sum("earned").cast(MONEY_SUM).alias("earned"),
                 F.sum("lc_earned").cast(MONEY_SUM).alias("lc_earned")))


def revenue_currency_check(t: TableSet) -> DataFrame:
    """Revenue in USD, GBP and EUR per service, implied conversion ratios and charges missing an amount."""
    any_missing = F.col("cost").isNull() | F.col("gbp_cost").isNull() | F.col("eur_cost").isNull()
    per_sub = per_subscription(_charges(t), {
        "charges": F.count(F.lit(1)), "usd": F.sum("cost"), "gbp": F.sum("gbp_cost"), "eur": F.sum("eur_cost"),
        "missing": count_if(any_missing),
    })
    out = (to_service(per_sub, t.subscriptions).groupBy("service_id")
           .agg(F.sum("charges").alias("charges"), F.sum("usd").cast(MONEY_SUM).alias("revenue_usd"),
                F.sum("gbp").cast(MONEY_SUM).alias("revenue_gbp"), F.sum("eur").cast(MONEY_SUM).alias("revenue_eur"),
                F.sum("missing").alias("missing_amounts")))
    usd = F.col("revenue_usd")

    def ratio(c: str) -> Column:
        return F.when(usd != 0, F.col(c).cast("double") / usd.cast("double"))

    return out.select("service_id", "charges", "revenue_usd", "revenue_gbp", "revenue_eur", "missing_amounts",
                      ratio("revenue_gbp").alias("gbp_per_usd"), ratio("revenue_eur").alias("eur_per_usd"))
