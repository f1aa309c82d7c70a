"""Rate tiers, month-end panels, shifted-date matches and latest-date snapshots on hand-built rows."""

import collections
import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F


from strata.plans import banking
from strata.tables import SCHEMAS

DAY = dt.date(2024, 6, 28)


def _balances(spark, rates_bps, day=DAY):
    rows = [(day, 100 + i, None if r is None else D(r) / 100, D("10.00"), None) for i, r in enumerate(rates_bps)]
    return spark.createDataFrame(rows, SCHEMAS["bank_balance_history"])


def test_tiers_around_the_lower_median_with_observed_labels(spark):
    got = {r.fdiccert: r.bucket_name for r in banking.rate_tiers(_balances(spark, [10, 20, 30, 40])).collect()}
    assert got == {100: "01.) < 10 bps", 101: "07.) 20 to 20 bps", 102: "10.) > 30 bps", 103: "10.) > 30 bps"}
    stats = banking.rate_dispersion_stats(_balances(spark, [10, 20, 30, 40])).first()
    assert stats.banks == 4 and stats.median_bps == D("20.0000") and round(stats.stddev_bps, 2) == 11.18
    indented = banking.rate_tiers_indented(_balances(spark, [10, 20, 30, 40])).where("fdiccert = 101").first()
    assert indented.bucket_name == "\t\t\t20 to 20 bps"


def test_equal_rates_fall_in_tier_ten_and_null_rates_get_no_label(spark):
    tiers = banking.rate_tiers(_balances(spark, [50, 50, 50, None])).collect()
    assert {r.bucket_name for r in tiers if r.max_rate_bps is not None} == {"10.) > 50 bps"}
    assert [r.bucket_name for r in tiers if r.max_rate_bps is None] == [None]
    summary = [tuple(r) for r in banking.rate_tier_summary(_balances(spark, [50, 50, 50, None])).collect()]
    assert summary == [(10, 4, D("50.0000"), D("50.0000"))]


def test_only_positive_balances_on_the_latest_date_count(spark):
    rows = [(DAY, 1, D("0.5"), D("0.00"), None), (DAY, 2, D("0.7"), D("5.00"), None),
            (DAY - dt.timedelta(days=1), 3, D("0.9"), D("5.00"), None)]
    df = spark.createDataFrame(rows, SCHEMAS["bank_balance_history"])
    assert [r.fdiccert for r in banking.rate_tiers(df).collect()] == [2]


def test_month_end_panel_matches_filings_in_the_three_month_window(spark):
    bal = spark.createDataFrame([(dt.date(2020, 5, 29), 1, D("1"), D("5.00"), D("1")),
                                 (dt.date(2020, 6, 30), 1, D("1"), D("6.00"), D("1")),
                                 (dt.date(2017, 12, 29), 1, D("1"), D("7.00"), D("1"))],
                                SCHEMAS["bank_balance_history"])
    filings = spark.createDataFrame([(dt.date(2020, 3, 31), 1, D("100.00")), (dt.date(2020, 6, 30), 1, D("200.00")),
                                     (dt.date(2017, 9, 30), 1, D("300.00"))],
                                    "call_report_date date, cert bigint, asset decimal(18,2)")
    rates = spark.createDataFrame([], "date date, fed_funds_rate decimal(9,4), fica_rate decimal(9,4), "
                                      "ultra_short_rate decimal(9,4)")
    directory = spark.createDataFrame([(1, "TX")], "fdic_cert_id bigint, state string")
    regions = spark.createDataFrame([("TX", "South")], "state string, region string")
    got = {r.snapshot_date: (r.total_assets_q_end, r.region) for r in
           banking.month_end_panel(bal, rates, filings, directory, regions).collect()}
    assert got == {dt.date(2020, 5, 29): (D("100.00"), "South"), dt.date(2020, 6, 30): (D("200.00"), "South"),
                   dt.date(2017, 12, 29): (None, "South")}


def test_three_years_before_a_leap_day_and_latest_date_snapshots(spark):
    assets = spark.createDataFrame([(dt.date(2020, 2, 29), 1, D("1.00")), (dt.date(2017, 2, 28), 2, D("2.00")),
                                    (dt.date(2017, 2, 27), 3, D("3.00"))],
                                   "call_report_date date, cert bigint, asset decimal(18,2)")
    got = [tuple(r) for r in banking.assets_years_ago(assets).collect()]
    assert got == [(dt.date(2017, 2, 28), 2, D("2.00"))]
    filings = spark.createDataFrame([(dt.date(2020, 3, 31), 1), (dt.date(2020, 6, 30), 1), (dt.date(2020, 3, 31), 2)],
                                    "call_report_date date, cert bigint")
    assert [r.cert for r in banking.latest_filings(filings, ["cert"]).collect()] == [1]


def test_pivot_has_one_column_per_month_with_nulls_for_missing_days(spark):
    rows = [(dt.date(2024, 1, 31), 1, None, D("5.00"), None), (dt.date(2024, 1, 31), 1, None, D("5.00"), None),
            (dt.date(2024, 3, 29), 2, None, D("1.00"), None), (dt.date(2024, 3, 28), 1, None, D("9.00"), None)]
    df = spark.createDataFrame(rows, SCHEMAS["bank_balance_history"])
    got = {r.fdiccert: tuple(r)[1:] for r in banking.balance_pivot(df, banking.month_columns("2024-01", "2024-03")).collect()}
    assert got == {1: (D("10.00"), None, None), 2: (None, None, D("1.00"))}
    assert banking.balance_pivot(df, banking.month_columns("2024-01", "2024-03")).columns == ["fdiccert", "m2024_01", "m2024_02", "m2024_03"]


def test_tier_moves_equal_single_date_tiers(spark, sf):
    """Each month end's tiers equal those of a table that ends on that date; the moves are counted from them in Python."""
    balances = spark.read.parquet(f"{sf}/bank_balance_history.parquet")
    ends = sorted(r.postingdate for r in banking.month_ends(balances).collect())
    got = {}
    for r in banking.month_end_tiers(balances).collect():
        got.setdefault(r.month_end, {})[r.fdiccert] = r.tier
    for end in (ends[0], ends[7], ends[-1]):
        until = balances.where(F.col("postingdate") <= F.lit(end))
        assert got[end] == {r.fdiccert: r.tier for r in banking.assign_tiers(banking.current_rates(until)).where("x is not null").collect()}
    expected = collections.Counter()
    for before, now in zip(ends, ends[1:]):
        for bank in got[before].keys() | got[now].keys():
            expected[now, got[before].get(bank), got[now].get(bank)] += 1
    assert {tuple(r)[:3]: r.banks for r in banking.rate_tier_migration(balances).collect()} == dict(expected)


def test_region_columns_add_up_to_the_total_of_each_month_end(spark, sf):
    balances = spark.read.parquet(f"{sf}/bank_balance_history.parquet")
    places = balances.select("fdiccert", F.when(F.col("fdiccert") % 2 == 0, "NORTH").otherwise("FAR SOUTH").alias("region")).distinct()
    got = {r.month_end: (r.north, r.far_south) for r in banking.region_balance_pivot(balances, places, ["NORTH", "FAR SOUTH"]).collect()}
    totals = (balances.join(banking.month_ends(balances).select("postingdate"), "postingdate").groupBy("postingdate", (F.col("fdiccert") % 2).alias("odd"))
              .agg(F.sum("newbalance").alias("total")).collect())
    assert {(r.postingdate, r.odd): r.total for r in totals} == {(day, i): total for day, both in got.items() for i, total in enumerate(both) if total is not None}


def test_profile_keeps_every_listed_bank_with_its_tier_attributes_and_filings(spark):
    tiers = banking.rate_tiers(_balances(spark, [10, 20, 30, 40]))
    directory = spark.createDataFrame([("First", "Ohio", 100), ("Second", "Iowa", 101), ("New", None, 500)], "name string, state string, fdic_cert_id long")
    institutions = spark.createDataFrame([(101, "SM"), (500, "N"), (900, "NM")], "CERT long, BKCLASS string")
    filings = spark.createDataFrame([(100, 7), (900, 9)], "cert long, numemp long")
    rows = banking.bank_profile(tiers, directory, institutions, [filings]).select("fdic_cert_id", "name", "state", "bucket_name", "BKCLASS", "numemp").collect()
    assert sorted(map(tuple, rows)) == [
        (100, "First", "Ohio", "01.) < 10 bps", None, 7),
        (101, "Second", "Iowa", "07.) 20 to 20 bps", "SM", None),
        (500, "New", None, None, "N", None),
    ]
