"""Hand-computed cases for the campaign and service reports, built from small made-up rows."""

import datetime as dt
from decimal import Decimal as D

from strata.plans import campaigns, services
from strata.tables import SCHEMAS, TableSet

P = ("2024-02-01 00:00:00", "2024-02-29 23:59:59")
IN = dt.datetime(2024, 2, 10, 12, 0)
BEFORE = dt.datetime(2024, 1, 10, 12, 0)
AFTER = dt.datetime(2024, 3, 2, 12, 0)


def _tables(spark, **rows):
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
              for name in ("message_services", "campaigns", "postbacks", "page_hits", "subscription_page_hit",
                           "subscriptions", "postback_history", "subscription_status_changes",
                           "subscription_messages")}
    return TableSet(**frames)


def _sub(i, service=1, campaign=None, postback=None, network=None, status=6, created=IN, sent=None, revenue=None):
    return (i, service, campaign, postback, network, status, sent, revenue, created)


def _msg(i, sub, type_=2, status=1, cost="1.00", created=IN, sent=IN, retry=0, account=12):
    c = None if cost is None else D(cost)
    return (i, sub, account, type_, status, retry, c, c, c, c, created, sent)


def test_campaign_performance_ratios_and_payout_nulls(spark):
    t = _tables(
        spark,
        campaigns=[(1, "Live", 0, 1, None, D("2.00")), (2, "Declined only", 0, 1, None, D("2.00")),
                   (3, "No postbacks", 0, 1, None, D("2.00")), (4, "No visits", 0, 1, None, D("2.00")),
                   (5, "Archived", 1, 1, None, D("2.00"))],
        page_hits=[(10 + k, 1, None, IN) for k in range(8)] + [(30, 2, None, IN), (31, 3, None, IN), (32, 5, None, IN)],
        subscriptions=[_sub(100, campaign=1), _sub(101, campaign=2, created=BEFORE), _sub(102, campaign=4)],
        postback_history=[(1, 100, 0, IN), (2, 100, 1, IN), (3, 101, 1, IN)],
        subscription_messages=[_msg(1, 100, cost="5.00"), _msg(2, 100, cost="7.00", sent=AFTER)],
    )
    got = {r.id: r for r in campaigns.campaign_performance(t, P).collect()}
    assert set(got) == {1, 2, 3}
    live = got[1]
    assert (live.visits, live.subscriptions, live.conversion_pct) == (8, 1, D("12.50"))
    assert (live.postback_sent, live.postback_declined, live.payout) == (1, 1, D("2.00"))
    assert (live.revenue, live.profit, live.epcm) == (D("5.00"), D("3.00"), D("250.00"))
    assert got[2].payout == D("0.00") and got[2].subscriptions is None
    assert got[3].payout is None and got[3].postback_sent is None and got[3].profit is None


def test_funnel_counts_a_message_once_per_linking_row(spark):
    t = _tables(
        spark,
        campaigns=[(1, "C", 0, 1, 7, D("1.00"))],
        postbacks=[(7, D("0.50"), D("3.00"))],
        page_hits=[(10, 1, 7, IN), (11, 1, 7, BEFORE), (12, 1, None, IN)],
        subscription_page_hit=[(10, 100, IN), (11, 100, IN), (99, 100, IN)],
        subscriptions=[_sub(100, postback=7)],
        subscription_messages=[_msg(1, 100, cost="5.00", status=5)],
    )
    r = campaigns.campaign_funnel(t, P).first()
    assert (r.visits, r.conversions, r.declined, r.payout, r.revenue) == (2, 2, 1, D("0.50"), D("10.00"))


def test_carrier_billing_groups_by_network_with_zero_retries_and_null_failures(spark):
    t = _tables(
        spark,
        message_services=[(1, "Tips", "OptIn", 12), (2, "Empty", "Interval", 12), (3, "Other", "optin", 12)],
        subscriptions=[_sub(100, network=1), _sub(101, network=1), _sub(102, network=2)],
        subscription_messages=[_msg(1, 100), _msg(2, 101), _msg(3, 102)],
    )
    got = {(r.id, r.network_id): r for r in services.carrier_billing(t, P, 12).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, None)}
    assert got[(1, 1)].earned == D("2.00") and got[(1, 2)].earned == D("1.00")
    assert got[(1, 1)].retry_earned == D("0.00") and got[(1, 1)].bill_failed is None
    assert got[(1, 1)].bill_attempts == 2
    empty = got[(2, None)]
    assert empty.earned is None and empty.retry_earned is None and empty.bill_attempts is None


def test_snapshot_and_period_reports_on_a_content_only_service(spark):
    t = _tables(
        spark,
        message_services=[(1, "Content", "OptIn", 12)],
        subscriptions=[_sub(100)],
        subscription_messages=[_msg(1, 100, type_=1, status=1)],
    )
    snap = services.service_snapshot(t, P, 12).first()
    assert (snap.attempted, snap.successful, snap.failed) == (None, 1, None)
    assert services.service_period(t, P).count() == 0


def test_billed_after_the_period_counts_by_its_own_timestamp(spark):
    t = _tables(
        spark,
        message_services=[(1, "Tips", "OptIn", 12)],
        campaigns=[(5, "C", 0, 1, None, D("1.00"))],
        page_hits=[(10, 5, None, IN)],
        subscriptions=[_sub(100, campaign=5)],
        subscription_messages=[_msg(1, 100, cost="4.00", created=dt.datetime(2024, 2, 29, 23, 0),
                                    sent=dt.datetime(2024, 3, 1, 2, 0))],
    )
    assert services.service_period(t, P).first().revenue == D("4.00")
    billing = services.carrier_billing(t, P, 12).first()
    assert billing.bill_attempts == 1 and billing.earned is None
    assert campaigns.campaign_performance(t, P).first().revenue is None


def test_lifetime_segments_and_unsubscribe_counting(spark):
    t = _tables(
        spark,
        message_services=[(1, "Tips", "OptIn", 12)],
        subscriptions=[_sub(1, status=6), _sub(2, status=6), _sub(3, status=10), _sub(4, status=99),
                       _sub(5, status=None)],
        subscription_messages=[_msg(1, 1), _msg(2, 3), _msg(3, 4), _msg(4, 2, status=5)],
        subscription_status_changes=[(1, 4, 10, IN), (2, 4, 99, IN + dt.timedelta(hours=1))],
    )
    r = services.service_lifetime(t).first()
    assert (r.total_subs, r.current_subs, r.active_subs, r.inactive_subs, r.unbilled_subs) == (5, 3, 2, 1, 1)
    assert (r.attempted, r.successful, r.failed, r.success_pct) == (4, 3, 1, D("75.00"))
    assert services.service_period(t, P).first().unsubscribes == 2
    display = services.service_lifetime_display(t).first()
    assert (display.success_pct_text, display.revenue_usd_text, display.profit_usd_text) == ("75.00%", "$3.00", None)
