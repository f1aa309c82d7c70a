"""Jobs: each reads the raw tables from a folder and returns one report.

Every function takes ``(spark, folder)`` plus report parameters with the
defaults used by the monthly reporting run, applies the session settings
of :mod:`strata.session`, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from strata.operators.spread import frequent_keys
from strata.plans import airplay, alerts, banking, campaigns, checks, churn, loads, services, subscribers
from strata.sources import store
from strata.session import configure
from strata.streaming import jobs as streams
from strata.tables import RAW_TABLES, SCHEMAS, TableSet

# Reporting month and account of the default monthly run.
REPORT_PERIOD = ("2024-02-01 00:00:00", "2024-02-29 23:59:59")
REPORT_ACCOUNT = 12
# First and last month of the balance pivot.
PIVOT_MONTHS = ("2023-01", "2024-06")
# First and last day of the daily subscriber numbers.
SUBSCRIBER_DAYS = ("2024-01-01", "2024-03-31")


def _tables(spark: SparkSession, folder: str) -> TableSet:
    configure(spark)
    return TableSet.load(spark, folder)


def campaign_performance(spark: SparkSession, folder: str, period=REPORT_PERIOD) -> DataFrame:
    return campaigns.campaign_performance(_tables(spark, folder), period)


def campaign_funnel(spark: SparkSession, folder: str, period=REPORT_PERIOD) -> DataFrame:
    return campaigns.campaign_funnel(_tables(spark, folder), period)


def campaign_daily_performance(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.campaign_daily_performance(_tables(spark, folder))


def hourly_visits_per_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.hourly_visits_per_campaign(_tables(spark, folder))


def carrier_billing(spark: SparkSession, folder: str, period=REPORT_PERIOD, account_id=REPORT_ACCOUNT) -> DataFrame:
    return services.carrier_billing(_tables(spark, folder), period, account_id)


def service_snapshot(spark: SparkSession, folder: str, period=REPORT_PERIOD, account_id=REPORT_ACCOUNT) -> DataFrame:
    return services.service_snapshot(_tables(spark, folder), period, account_id)


def service_period(spark: SparkSession, folder: str, period=REPORT_PERIOD, currency: str = "USD") -> DataFrame:
    return services.service_period(_tables(spark, folder), period, currency)


def service_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    return services.service_lifetime(_tables(spark, folder))


def service_lifetime_display(spark: SparkSession, folder: str) -> DataFrame:
    return services.service_lifetime_display(_tables(spark, folder))


def message_volume(spark: SparkSession, folder: str, period=REPORT_PERIOD, bucket_seconds: int = 3600) -> DataFrame:
    return services.message_volume(_tables(spark, folder), period, bucket_seconds)


def match_rollup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.match_rollup(t.api_matches_raw, t.api_tracks)


def match_play_assignment(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.play_assignment(t.api_matches_raw, t.api_tracks)


# The busiest monitored key: the chart hit on its most matched station.
HOT_KEY = {"external_client_id": 301, "track_id": 555, "station_id": 1}


def match_rollup_for_key(spark: SparkSession, folder: str, external_client_id: int = HOT_KEY["external_client_id"],
                         track_id: int = HOT_KEY["track_id"], station_id: int = HOT_KEY["station_id"]) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.match_rollup_for_key(t.api_matches_raw, t.api_tracks, external_client_id, track_id, station_id)


def _plays(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.match_rollup(t.api_matches_raw, t.api_tracks)


def daily_plays_per_track(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.daily_plays_per_track(_plays(spark, folder))


def station_daily_airplay(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.station_daily_airplay(_plays(spark, folder))


def track_station_reach(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.track_station_reach(_plays(spark, folder))


def top_tracks_per_station(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return airplay.top_tracks_per_station(_plays(spark, folder), k)


def approx_track_station_reach(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.approx_track_station_reach(_tables(spark, folder).api_matches_raw)


def _balances(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).bank_balance_history


def rate_tiers(spark: SparkSession, folder: str, multipliers=banking.TIER_MULTIPLIERS, step=banking.TIER_STEP) -> DataFrame:
    return banking.rate_tiers(_balances(spark, folder), multipliers, step)


def rate_tiers_indented(spark: SparkSession, folder: str, multipliers=banking.TIER_MULTIPLIERS, step=banking.TIER_STEP) -> DataFrame:
    return banking.rate_tiers_indented(_balances(spark, folder), multipliers, step)


def rate_dispersion_stats(spark: SparkSession, folder: str) -> DataFrame:
    return banking.rate_dispersion_stats(_balances(spark, folder))


def rate_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    return banking.rate_tier_summary(_balances(spark, folder))


def bank_daily_balances(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the per-bank daily balance table partitioned by posting date and read it back."""
    path = out or store.table_dir(spark, "bank_daily_balances", folder)
    store.overwrite(banking.daily_balances(_balances(spark, folder)), path, ["postingdate"])
    return store.read_back(spark, path, ["postingdate", "fdiccert", "balance", "fica_wrate", "max_savings_rate"],
                           "fdiccert bigint, balance decimal(28,2), fica_wrate decimal(9,4), "
                           "max_savings_rate decimal(9,4), postingdate date")


def bank_month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    return banking.month_end_balances(_balances(spark, folder)).select(
        "snapshot_date", "fdiccert", "bank_aum", "bank_rate")


def latest_bank_balances(spark: SparkSession, folder: str) -> DataFrame:
    return banking.latest_bank_balances(_balances(spark, folder))


def balance_year_ago(spark: SparkSession, folder: str) -> DataFrame:
    return banking.balance_year_ago(_balances(spark, folder))


def bank_balance_changes(spark: SparkSession, folder: str) -> DataFrame:
    return banking.balance_changes(_balances(spark, folder))


def bank_pivot(spark: SparkSession, folder: str, months=PIVOT_MONTHS) -> DataFrame:
    return banking.balance_pivot(_balances(spark, folder), banking.month_columns(*months))


def _load(spark: SparkSession, folder: str, name: str, result, partition_by: list[str], raw: str,
          out: str | None) -> DataFrame:
    """Write a load's table, then read its clean rows back."""
    path = out or store.table_dir(spark, name, folder)
    loads.write_load(result, path, partition_by)
    fields = [f for f in StructType.fromDDL(SCHEMAS[raw]).fields if f.name not in partition_by]
    schema = StructType(fields + [StructField(c, DateType()) for c in partition_by])
    return loads.read_clean(spark, path, result.columns, schema)


def load_subscription_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return _load(spark, folder, "load_subscription_messages",
                 loads.load_subscription_messages(t.subscription_messages, t.subscriptions),
                 ["created_date"], "subscription_messages", out)


def load_subscriptions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return _load(spark, folder, "load_subscriptions", loads.load_subscriptions(t.subscriptions, t.message_services),
                 ["created_month"], "subscriptions", out)


def load_visit_links(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return _load(spark, folder, "load_visit_links",
                 loads.load_visit_links(t.subscription_page_hit, t.page_hits, t.subscriptions),
                 [], "subscription_page_hit", out)


def load_bank_balances(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return _load(spark, folder, "load_bank_balances", loads.load_bank_balances(t.bank_balance_history),
                 ["postingdate"], "bank_balance_history", out)


def load_api_matches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = _tables(spark, folder)
    return _load(spark, folder, "load_api_matches", loads.load_api_matches(t.api_matches_raw, t.api_tracks),
                 ["stream_date"], "api_matches_raw", out)


def referential_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.referential_check(_tables(spark, folder))


def repeated_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return checks.repeated_row_counts({name: t[name] for name in RAW_TABLES})


def lifetime_revenue_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.lifetime_revenue_check(_tables(spark, folder))


def postbacks_sent_check(spark: SparkSession, folder: str) -> DataFrame:
    return checks.postbacks_sent_check(_tables(spark, folder))


def subscription_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.subscription_tenure(_tables(spark, folder))


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.monthly_cohort_retention(_tables(spark, folder))


def service_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.service_daily_series(_tables(spark, folder))


def daily_billing_by_network(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.daily_billing_by_network(_tables(spark, folder))


def billed_subscribers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.billed_subscribers_daily(_tables(spark, folder))


def approx_billed_subscribers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.approx_billed_subscribers_daily(subscribers.payer_sketches(_tables(spark, folder)))


def monthly_active_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches are written first and then merged over days, as a nightly run would do."""
    path = store.table_dir(spark, "payer_sketches", folder)
    store.overwrite(subscribers.payer_sketches(_tables(spark, folder)), path)
    return subscribers.monthly_active_payers(store.read_back(spark, path, ["service_id", "day", "payers"]))


def charges_after_unsubscribe(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.charges_after_unsubscribe(_tables(spark, folder))


def subscriber_base_daily(spark: SparkSession, folder: str, days=SUBSCRIBER_DAYS) -> DataFrame:
    return subscribers.subscriber_base_daily(_tables(spark, folder), *days)


def campaign_attribution_gap(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.campaign_attribution_gap(_tables(spark, folder))


def campaign_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.campaign_cohort_revenue(_tables(spark, folder))


def play_overlap_audit(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.play_overlaps(_plays(spark, folder))


def play_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return airplay.play_coverage(t.api_matches_raw, t.api_tracks)


def weekly_airplay_chart(spark: SparkSession, folder: str) -> DataFrame:
    return airplay.weekly_chart(_plays(spark, folder))


def rate_tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    return banking.rate_tier_migration(_balances(spark, folder))


def bank_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    return banking.rate_changes(_balances(spark, folder))


def subscription_billing_flags(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.subscription_billing_flags(_tables(spark, folder))


def median_charge_per_service(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.median_charge_per_service(_tables(spark, folder))


def approx_charge_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.approx_charge_quantiles(_tables(spark, folder))


def earnings_by_retry_count(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.earnings_by_retry_count(_tables(spark, folder))


def revenue_currency_check(spark: SparkSession, folder: str) -> DataFrame:
    return subscribers.revenue_currency_check(_tables(spark, folder))


def apply_status_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge each subscription's latest status change into the stored subscriptions table.

    The merged table is a full rewrite computed from the raw subscriptions
    and the whole change log, so applying the same changes again gives the
    same table.
    """
    t = _tables(spark, folder)
    path = out or store.table_dir(spark, "current_subscriptions", folder)
    merged = subscribers.latest_status(t.subscriptions, t.subscription_status_changes)
    store.overwrite(merged, path)
    return store.read_back(spark, path, ["id", "status", "status_changed_at"])


def _table_glob(folder: str, name: str) -> str:
    """A stream source path matching exactly the table's Parquet file (or folder) in ``folder``."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def message_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly volume stream over the message table until caught up, then read its table.

    Buckets already closed by the watermark are also written to ``closed``.
    """
    t = _tables(spark, folder)
    base = store.table_dir(spark, "message_volume_stream", folder)
    q = streams.start_message_volume(spark, _table_glob(folder, "subscription_messages"), t.subscriptions,
                                     t.message_services, f"{base}/volume", f"{base}/checkpoint",
                                     frequent=frequent_keys(t.subscription_messages, "subscription_id"))
    q.awaitTermination()
    streams.write_closed_buckets(spark, f"{base}/volume", f"{base}/closed", streams.watermark_of(q))
    return streams.read_message_volume(spark, f"{base}/volume")


def status_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the status upsert stream over the change log until caught up, then read current status."""
    t = _tables(spark, folder)
    base = store.table_dir(spark, "status_change_stream", folder)
    q = streams.start_status_changes(spark, _table_glob(folder, "subscription_status_changes"),
                                     f"{base}/updates", f"{base}/checkpoint")
    q.awaitTermination()
    return streams.write_current_status(spark, f"{base}/updates", t.subscriptions, f"{base}/current")


def message_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the message export as a stream into the clean table and read it back."""
    t = _tables(spark, folder)
    base = store.table_dir(spark, "message_ingest_stream", folder)
    for q in streams.start_message_ingest(spark, _table_glob(folder, "subscription_messages"), t.subscriptions,
                                          f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoint"):
        q.awaitTermination()
    return streams.read_clean(spark, f"{base}/clean", "subscription_messages", "created_date")


def match_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw matches as a stream into the clean match table and read it back."""
    t = _tables(spark, folder)
    base = store.table_dir(spark, "match_ingest_stream", folder)
    for q in streams.start_match_ingest(spark, _table_glob(folder, "api_matches_raw"), t.api_tracks,
                                        f"{base}/clean", f"{base}/quarantine", f"{base}/checkpoint",
                                        frequent=frequent_keys(t.api_matches_raw, "track_id")):
        q.awaitTermination()
    return streams.read_clean(spark, f"{base}/clean", "api_matches_raw", "stream_date")


def churn_score(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_score(_tables(spark, folder))


def volume_anomaly_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alerts.volume_anomaly_alerts(_tables(spark, folder))
