"""Alerts on services and days whose volumes depart sharply from their usual level.

The daily series per service (new subscriptions, unsubscribes, billing
attempts) is completed with zero days between each service's first and
last active day, then each day is compared with the same service's
previous ``baseline_days`` days: a day is flagged when it lies at least
``threshold`` standard deviations from the baseline mean, with enough
history and a non-trivial volume.  Windows run per service and metric over
one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.subscribers import service_daily_series
from strata.tables import TableSet

METRICS = ("new_subscribers", "unsubscribes", "attempted")


def volume_anomaly_alerts(t: TableSet, baseline_days: int = 14, threshold: float = 3.0,
                          min_history: int = 7, min_volume: int = 5, min_deviation: float = 1.0) -> DataFrame:
    series = service_daily_series(t).select("service_id", "day", *METRICS)
    span = series.groupBy("service_id").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    calendar = span.select("service_id", F.explode(F.sequence("_lo", "_hi")).alias("day"))
    full = calendar.join(series, ["service_id", "day"], "left").fillna(0, subset=list(METRICS))
    long = full.unpivot(["service_id", "day"], list(METRICS), "metric", "value")
    w = (Window.partitionBy("service_id", "metric").orderBy(F.datediff("day", F.lit("1970-01-01")))
         .rangeBetween(-baseline_days, -1))
    scored = (long.withColumn("baseline_mean", F.avg("value").over(w))
              .withColumn("baseline_stddev", F.stddev_pop("value").over(w))
              .withColumn("history_days", F.count(F.lit(1)).over(w)))
    z = (F.col("value") - F.col("baseline_mean")) / F.greatest("baseline_stddev", F.lit(min_deviation))
    # A flat baseline has no deviation of its own; the floor lets departures from it count.
    flagged = scored.withColumn("z_score", z)
    hit = ((F.col("history_days") >= min_history) & (F.abs(F.col("z_score")) >= threshold)
           & (F.greatest(F.col("value"), F.col("baseline_mean")) >= min_volume))
    return (flagged.where(hit)
            .select("service_id", "day", "metric", F.col("value").cast("bigint").alias("value"),
                    "baseline_mean", "baseline_stddev", "z_score",
                    F.when(F.col("z_score") > 0, "spike").otherwise("drop").alias("direction")))
