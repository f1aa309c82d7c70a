"""Bank deposit analytics: rate tiers, daily and month-end balance panels, latest snapshots.

``bank_balance_history`` holds deposits placed per bank (``fdiccert``) per
posting date, the bank's best savings rate and the weighted sweep rate.
Global statistics (latest date, median, deviation, month ends) are one row
or one row per month, so they are joined back as broadcasts whose size is
bounded by the calendar, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import quantize, shift_from_next_day

BPS = "decimal(13,4)"
BALANCE = "decimal(28,2)"
# Multipliers of the deviation for the cuts below and above the median, and the quantum.
TIER_MULTIPLIERS = (0.4, 0.3, 0.2, 0.1)
TIER_STEP = 2


# ---------------------------------------------------------------- rate tiers

def current_rates(balances: DataFrame) -> DataFrame:
    """Per bank with a positive balance on the table's latest posting date: ``x`` = best rate in bps."""
    latest = balances.agg(F.max("postingdate").alias("postingdate"))
    current = (balances.join(F.broadcast(latest), "postingdate", "left_semi")
               .where(F.col("newbalance") > 0))
    return (current.groupBy("fdiccert")
            .agg((F.max("max_savings_rate") * 100).cast(BPS).alias("x")))


def lower_median(values: DataFrame, col: str) -> DataFrame:
    """One row ``(n, median)``: the value at ascending position ``ceil(n/2)``, NULLs first.

    Rows are counted per distinct value first, so the ordered pass sees one
    row per distinct value, not one per input row.
    """
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    total = values.agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col(col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_cum", F.sum("_c").over(w)).crossJoin(F.broadcast(total))
    target = F.ceil(F.col("n") / 2)
    return (ranked.where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target))
            .select("n", F.col(col).alias("median")))


def lower_medians(values: DataFrame, by: str, col: str) -> DataFrame:
    """:func:`lower_median` of every ``by`` group in one pass: the group and its ``median``."""
    counts = values.groupBy(by, col).agg(F.count("*").alias("_c"))
    up_to = Window.partitionBy(by).orderBy(F.col(col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(by, col, "_c", F.sum("_c").over(up_to).alias("_cum"), F.sum("_c").over(Window.partitionBy(by)).alias("_n"))
    target = F.ceil(F.col("_n") / 2)
    return ranked.where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)).select(by, F.col(col).alias("median"))


def rate_statistics(rates: DataFrame) -> DataFrame:
    """One row: ``banks``, lower ``median``, population ``stddev`` and the range of ``x``."""
    spread = rates.agg(F.stddev_pop("x").alias("stddev"), F.min("x").alias("min_x"), F.max("x").alias("max_x"))
    return lower_median(rates, "x").withColumnRenamed("n", "banks").crossJoin(spread)


def tier_cuts(stats: DataFrame, multipliers: Sequence[float] = TIER_MULTIPLIERS, step: int = TIER_STEP) -> list[Column]:
    """Nine cuts from four multiples of the deviation, largest first, rounded to ``step`` basis points."""
    m, s = F.col("median"), F.col("stddev")
    below = [m - quantize(F.lit(k) * s, step).cast(BPS) for k in multipliers]
    middle = [quantize(m, step).cast(BPS)]
    above = [m + quantize(F.lit(k) * s, step).cast(BPS) for k in reversed(multipliers)]
    return below + middle + above


def _tier(cuts: Sequence[Column]) -> Column:
    """Position of the first cut above ``x``, else one more than there are (also for a NULL ``x``)."""
    tier = F.lit(len(cuts) + 1)
    for i in reversed(range(len(cuts))):
        tier = F.when(F.col("x") < cuts[i], F.lit(i + 1)).otherwise(tier)
    return tier.cast("int")


def assign_tiers(rates: DataFrame, multipliers: Sequence[float] = TIER_MULTIPLIERS, step: int = TIER_STEP) -> DataFrame:
    """Add ``tier`` 1..10: the first cut above ``x``, else 10 (also for a NULL ``x``)."""
    stats = rate_statistics(rates)
    cuts = tier_cuts(stats, multipliers, step)
    bounded = stats.select(*[c.alias(f"_cut{i}") for i, c in enumerate(cuts)])
    return (rates.crossJoin(F.broadcast(bounded))
            .withColumn("tier", _tier([F.col(f"_cut{i}") for i in range(len(cuts))]))
            .drop(*[f"_cut{i}" for i in range(len(cuts))]))


def tier_bounds(tiered: DataFrame) -> DataFrame:
    """Members and observed floor and ceiling of each populated tier (at most ten rows)."""
    return tiered.groupBy("tier").agg(F.count(F.lit(1)).alias("members"),
                                      F.min("x").alias("floor_bps"), F.max("x").alias("ceiling_bps"))


def _range_text(tier: Column, lo: Column, hi: Column) -> Column:
    lo_t, hi_t = F.floor(lo).cast("string"), F.floor(hi).cast("string")
    return (F.when(tier == 1, F.concat(F.lit("< "), hi_t, F.lit(" bps")))
            .when(tier == 10, F.concat(F.lit("> "), lo_t, F.lit(" bps")))
            .otherwise(F.concat(lo_t, F.lit(" to "), hi_t, F.lit(" bps"))))


def _tier_labels(balances: DataFrame, prefix, multipliers: Sequence[float], step: int) -> DataFrame:
    tiered = assign_tiers(current_rates(balances), multipliers, step)
    bounds = tier_bounds(tiered)
    labelled = tiered.join(F.broadcast(bounds), "tier")
    text = _range_text(F.col("tier"), F.col("floor_bps"), F.col("ceiling_bps"))
    name = F.when(F.col("x").isNotNull(), F.concat(prefix(F.col("tier")), text))
    return labelled.select("fdiccert", F.col("x").alias("max_rate_bps"), name.alias("bucket_name"))


def rate_tiers(balances: DataFrame, multipliers: Sequence[float] = TIER_MULTIPLIERS, step: int = TIER_STEP) -> DataFrame:
    """Each bank's best current rate in bps and its tier label, e.g. ``03.) 40 to 44 bps``."""
    return _tier_labels(balances, lambda t: F.concat(F.lpad(t.cast("string"), 2, "0"), F.lit(".) ")), multipliers, step)


def rate_tiers_indented(balances: DataFrame, multipliers: Sequence[float] = TIER_MULTIPLIERS, step: int = TIER_STEP) -> DataFrame:
    """The same tiers with ``10 - tier`` leading tabs, so a text sort lists tier 10 first."""
    return _tier_labels(balances, lambda t: F.repeat(F.lit("\t"), 10 - t), multipliers, step)


def rate_dispersion_stats(balances: DataFrame) -> DataFrame:
    """Banks, lower median, population deviation and range of current best rates."""
    stats = rate_statistics(current_rates(balances))
    return stats.select("banks", F.col("median").alias("median_bps"), F.col("stddev").alias("stddev_bps"),
                        F.col("min_x").alias("min_bps"), F.col("max_x").alias("max_bps"))


def rate_tier_summary(balances: DataFrame) -> DataFrame:
    """Members, floor and ceiling per populated tier."""
    return tier_bounds(assign_tiers(current_rates(balances))).select(
        "tier", "members", "floor_bps", "ceiling_bps")


def month_end_tiers(balances: DataFrame, multipliers: Sequence[float] = TIER_MULTIPLIERS, step: int = TIER_STEP) -> DataFrame:
    """The tier of each bank with a rate on every month end, by the median and deviation of that date.

    All dates are done in one pass; the statistics are one row per month.
    """
    on_ends = balances.join(F.broadcast(month_ends(balances).select("postingdate")), "postingdate", "left_semi").where(F.col("newbalance") > 0)
    rates = on_ends.groupBy("postingdate", "fdiccert").agg((F.max("max_savings_rate") * 100).cast(BPS).alias("x"))
    spread = rates.groupBy("postingdate").agg(F.round(F.stddev_pop("x"), 6).alias("stddev"))
    stats = lower_medians(rates, "postingdate", "x").join(spread, "postingdate")
    tiered = rates.where(F.col("x").isNotNull()).join(F.broadcast(stats), "postingdate")
    return tiered.select(F.col("postingdate").alias("month_end"), "fdiccert", _tier(tier_cuts(tiered, multipliers, step)).alias("tier"))


def rate_tier_migration(balances: DataFrame) -> DataFrame:
    """How many banks were in ``from_tier`` at one month end and in ``to_tier`` at the next; null where a bank has no rate.

    Each tier counts as the new one of its date and as the old one of the date after it, so no bank's history is sorted.
    """
    dates = month_ends(balances).select(F.col("postingdate").alias("month_end"))
    following = dates.withColumn("next_end", F.lead("month_end").over(Window.orderBy("month_end")))  # one row per month
    tiers = month_end_tiers(balances).join(F.broadcast(following), "month_end")
    first = dates.agg(F.min("month_end").alias("first"))
    nothing = F.lit(None).cast("int")
    now = tiers.join(F.broadcast(first), F.col("month_end") > F.col("first")).select("month_end", "fdiccert", nothing.alias("from_tier"), F.col("tier").alias("to_tier"))
    before = tiers.where(F.col("next_end").isNotNull()).select(F.col("next_end").alias("month_end"), "fdiccert", F.col("tier").alias("from_tier"), nothing.alias("to_tier"))
    moves = now.union(before).groupBy("month_end", "fdiccert").agg(F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier"))
    return moves.groupBy("month_end", "from_tier", "to_tier").agg(F.count("*").alias("banks"))


# ---------------------------------------------------------------- balance panels

def daily_balances(balances: DataFrame) -> DataFrame:
    """Per posting date and bank: summed balance (repeats counted), largest sweep and best rate."""
    return (balances.groupBy("postingdate", "fdiccert")
            .agg(F.sum("newbalance").cast(BALANCE).alias("balance"),
                 F.max("fica_wrate").alias("fica_wrate"),
                 F.max("max_savings_rate").alias("max_savings_rate")))


def month_ends(balances: DataFrame) -> DataFrame:
    """The last posting date of each calendar month across all banks (one row per month)."""
    return (balances.groupBy(F.trunc("postingdate", "month").alias("month"))
            .agg(F.max("postingdate").alias("postingdate")))


def month_end_balances(balances: DataFrame) -> DataFrame:
    """Balance and sweep rate of each bank with rows on each month end."""
    ends = month_ends(balances).select("postingdate")
    on_ends = balances.join(F.broadcast(ends), "postingdate", "left_semi")
    return (on_ends.groupBy(F.col("postingdate").alias("snapshot_date"), "fdiccert")
            .agg(F.sum("newbalance").cast(BALANCE).alias("bank_aum"),
                 F.max("fica_wrate").alias("bank_rate"),
                 F.max("max_savings_rate").alias("best_rate")))


def latest_rows(df: DataFrame, date_col: str) -> DataFrame:
    """Rows on the table-wide latest ``date_col``, not each entity's own latest row."""
    latest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), date_col, "left_semi")


def latest_bank_balances(balances: DataFrame) -> DataFrame:
    return latest_rows(balances, "postingdate").select(
        "postingdate", "fdiccert", "max_savings_rate", "newbalance", "fica_wrate")


def rows_years_before_latest(df: DataFrame, date_col: str, years: int) -> DataFrame:
    """Rows whose date, plus a day and ``years`` years, equals the latest date plus a day.

    Adding the day first lines month ends up: 2017-02-28 pairs with 2020-02-29.
    """
    anchor = df.agg(F.date_add(F.max(date_col), 1).alias("_k"))
    keyed = df.withColumn("_k", shift_from_next_day(date_col, 12 * years))
    return keyed.join(F.broadcast(anchor), "_k", "left_semi").drop("_k")


def balance_year_ago(balances: DataFrame) -> DataFrame:
    return rows_years_before_latest(balances, "postingdate", 1).select(
        "postingdate", "fdiccert", F.col("newbalance").alias("balance_previous_1y"))


def balance_changes(balances: DataFrame) -> DataFrame:
    """Day-over-day change of each bank's summed deposits between its consecutive posting dates.

    The window runs over daily totals, one row per bank and date.
    """
    daily = balances.groupBy("fdiccert", "postingdate").agg(F.sum("newbalance").cast(BALANCE).alias("balance"))
    w = Window.partitionBy("fdiccert").orderBy("postingdate")
    return (daily.withColumn("prev_postingdate", F.lag("postingdate").over(w))
            .withColumn("prev_balance", F.lag("balance").over(w))
            .withColumn("change", (F.col("balance") - F.col("prev_balance")).cast("decimal(29,2)"))
            .select("fdiccert", "postingdate", "balance", "prev_postingdate", "prev_balance", "change"))


def month_columns(first_month: str, last_month: str) -> list[tuple[str, str]]:
    """``[('2023-01-01', 'm2023_01'), ...]`` for each month from ``first_month`` to ``last_month``."""
    y, m = int(first_month[:4]), int(first_month[5:7])
    ly, lm = int(last_month[:4]), int(last_month[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append((f"{y:04d}-{m:02d}-01", f"m{y:04d}_{m:02d}"))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def balance_pivot(balances: DataFrame, months: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per bank, one column per month: the bank's summed balance on that month's end."""
    panel = month_end_balances(balances).withColumn("month", F.trunc("snapshot_date", "month").cast("string"))
    pivoted = (panel.groupBy("fdiccert").pivot("month", [m for m, _ in months])
               .agg(F.first("bank_aum")))
    return pivoted.select("fdiccert", *[F.col(f"`{m}`").cast(BALANCE).alias(name) for m, name in months])


def region_balance_pivot(balances: DataFrame, locations: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Deposits on each month end, one column per region; null where a region's banks have no balance on that date.

    ``locations`` has the ``region`` of each ``fdiccert``.  Balances are added up per bank before regions are looked up.
    """
    totals = month_end_balances(balances).select(F.col("snapshot_date").alias("month_end"), "fdiccert", "bank_aum")
    pivoted = (totals.join(locations, "fdiccert", "left").groupBy("month_end").pivot("region", list(regions)).agg(F.sum("bank_aum")))
    return pivoted.select("month_end", *[F.col(f"`{r}`").cast(BALANCE).alias(r.lower().replace(" ", "_")) for r in regions])


def rate_changes(balances: DataFrame) -> DataFrame:
    """Every change of a bank's best savings rate from one posting date with a rate to the next, in basis points."""
    best = (balances.where((F.col("newbalance") > 0) & F.col("max_savings_rate").isNotNull())
            .groupBy("fdiccert", "postingdate").agg(F.max("max_savings_rate").alias("rate")))
    w = Window.partitionBy("fdiccert").orderBy("postingdate")
    return (best.withColumn("prev_postingdate", F.lag("postingdate").over(w)).withColumn("prev_rate", F.lag("rate").over(w))
            .where(F.col("rate") != F.col("prev_rate"))
            .select("fdiccert", "postingdate", "prev_postingdate", "prev_rate", "rate", ((F.col("rate") - F.col("prev_rate")) * 100).cast(BPS).alias("change_bps")))


# ---------------------------------------------------------------- filings

def latest_filings(filings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns of every bank that filed on the table-wide latest ``call_report_date``."""
    return latest_rows(filings, "call_report_date").select(*columns)


def assets_years_ago(assets: DataFrame, years: int = 3, anchor: DataFrame | None = None) -> DataFrame:
    """Assets filed exactly ``years`` before the latest filing date, month ends aligned.

    ``anchor`` (one column ``call_report_date``) supplies the latest date
    when it comes from another table; by default the assets table's own.
    """
    source = assets if anchor is None else anchor
    target = source.agg(F.date_add(F.max("call_report_date"), 1).alias("_k"))
    keyed = assets.withColumn("_k", shift_from_next_day("call_report_date", 12 * years))
    return (keyed.join(F.broadcast(target), "_k", "left_semi")
            .select("call_report_date", "cert", F.col("asset").alias(f"assets_previous_{years}y")))


def month_end_panel(balances: DataFrame, market_rates: DataFrame, quarter_assets: DataFrame,
                    directory: DataFrame, regions: DataFrame) -> DataFrame:
    """Month-end balance and best rate per bank with market rates, recent filed assets and region.

    ``market_rates``: ``date, fed_funds_rate, fica_rate, ultra_short_rate``.
    ``quarter_assets``: ``call_report_date, cert, asset``; a filing matches a
    snapshot when ``add_months(snapshot + 1 day, -3) < call_report_date <= snapshot``.
    ``directory``: ``fdic_cert_id, state``; ``regions``: ``state, region``.
    The interval join is an equi-join on the bank with a residual date range.
    """
    panel = month_end_balances(balances)
    rates = market_rates.select(F.col("date").alias("snapshot_date"), "fed_funds_rate",
                                F.col("fica_rate").alias("sc_rate_fica"), "ultra_short_rate")
    filings = quarter_assets.select(F.col("cert").alias("fdiccert"), "call_report_date",
                                    F.col("asset").alias("total_assets_q_end"))
    window_ok = ((F.col("call_report_date") > F.add_months(F.date_add("snapshot_date", 1), -3))
                 & (F.col("call_report_date") <= F.col("snapshot_date")))
    with_assets = (panel.alias("p").join(filings.alias("f"), (F.col("p.fdiccert") == F.col("f.fdiccert")) & window_ok,
                                         "left")
                   .select("p.*", "total_assets_q_end"))
    region = (directory.select(F.col("fdic_cert_id").alias("fdiccert"), "state")
              .join(regions, "state", "left").select("fdiccert", "region"))
    return (with_assets.join(rates, "snapshot_date", "left").join(region, "fdiccert", "left")
            .select("snapshot_date", "fdiccert", "bank_aum", F.col("best_rate").alias("bank_rate"),
                    "fed_funds_rate", "sc_rate_fica", "ultra_short_rate", "total_assets_q_end", "region"))


def bank_profile(tiers: DataFrame, directory: DataFrame, institutions: DataFrame,
                 snapshots: Sequence[DataFrame]) -> DataFrame:
    """One row per bank of the directory with its rate tier, attributes and latest filing lines.

    ``tiers`` is keyed by ``fdiccert``, ``institutions`` by ``CERT`` and each
    snapshot by ``cert``; all are one row per bank, so left joins keep one
    row per directory entry.
    """
    out = directory.join(tiers.withColumnRenamed("fdiccert", "fdic_cert_id"), "fdic_cert_id", "left")
    out = out.join(institutions.withColumnRenamed("CERT", "fdic_cert_id"), "fdic_cert_id", "left")
    for snap in snapshots:
        out = out.join(snap.withColumnRenamed("cert", "fdic_cert_id"), "fdic_cert_id", "left")
    return out
