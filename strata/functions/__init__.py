"""Column expressions: periods, epoch buckets, exact ratios, display text, dates."""

from strata.functions.columns import (
    MONEY, MONEY_SUM, PCT, col, count_if, epoch_bucket, epoch_seconds, format_percent, half_up_money_ratio,
    half_up_ratio, in_period, int_div, money_sum, money_text, month_start, ntz_from_seconds,
    percent_text, quantize, quarter_end, shift_from_next_day, sum_if, ts_ntz,
)
