"""Column functions: exact half-up ratios, display text, epoch buckets and date shifts."""

import datetime as dt
from decimal import Decimal as D


from strata import functions as fx


def test_half_up_ratios_round_exact_halves_up_and_null_on_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 0), (None, 4), (1, 16000)], "n bigint, d bigint")
    got = [r[0] for r in df.select(fx.half_up_ratio("n", "d", 100)).collect()]
    assert got == [D("12.50"), D("33.33"), D("66.67"), None, None, D("0.01")]
    money = spark.createDataFrame([(D("2.00"), 8), (D("-0.05"), 2), (D("1.00"), 0)], "m decimal(38,2), d bigint")
    got = [r[0] for r in money.select(fx.half_up_money_ratio("m", "d", 1000)).collect()]
    assert got == [D("250.00"), D("-25.00"), None]


def test_display_text(spark):
    df = spark.createDataFrame([(D("12.5"), D("-12.5")), (None, None)], "p decimal(18,2), m decimal(38,2)")
    got = [tuple(r) for r in df.select(fx.percent_text("p"), fx.money_text("m", "$"), fx.money_text("m", "€")).collect()]
    assert got == [("12.50%", "$-12.50", "€-12.50"), (None, None, None)]
    ratio = spark.createDataFrame([(1, 8)], "n bigint, d bigint")
    assert ratio.select(fx.format_percent("n", "d", 1)).first()[0] == "0.13%"


def test_epoch_buckets_and_inclusive_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 1, 10, 59, 59),), (dt.datetime(1969, 12, 31, 23, 30),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(fx.epoch_bucket("t", 3600)).collect()]
    assert got == [dt.datetime(2024, 2, 1, 10, 0), dt.datetime(1969, 12, 31, 23, 0)]
    weekly = df.select(fx.epoch_bucket("t", 7 * 86400)).first()[0]
    assert weekly == dt.datetime(2024, 2, 1)  # the epoch began on a Thursday
    inside = df.select(fx.in_period("t", ("2024-02-01 00:00:00", "2024-02-01 10:59:59")).alias("i")).collect()
    assert [r.i for r in inside] == [True, False]


def test_quarter_ends_and_month_aligned_shifts(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),), (dt.date(2017, 2, 28),), (dt.date(2020, 11, 3),)], "d date")
    got = [tuple(r) for r in df.select(fx.quarter_end("d"), fx.shift_from_next_day("d", -36),
                                        fx.shift_from_next_day("d", 12)).collect()]
    assert got == [(dt.date(2020, 3, 31), dt.date(2017, 3, 1), dt.date(2021, 3, 1)),
                   (dt.date(2017, 3, 31), dt.date(2014, 3, 1), dt.date(2018, 3, 1)),
                   (dt.date(2020, 12, 31), dt.date(2017, 11, 4), dt.date(2021, 11, 4))]
    q = spark.createDataFrame([(D("7.9"),), (D("-7.9"),)], "v decimal(9,4)").select(fx.quantize("v", 2)).collect()
    assert [r[0] for r in q] == [6, -6]
