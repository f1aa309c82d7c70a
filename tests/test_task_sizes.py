"""How much a single task holds after a shuffle."""

import pytest
from pyspark.sql import functions as F

from strata.plans import airplay
from strata.session import configure
from strata.tables import SCHEMAS, TableSet

ROWS = 3_000_000


@pytest.fixture(scope="module")
def tables(spark):
    """Tables of made-up rows with a subscription, visit, link and postback for each number."""
    configure(spark)
    n = spark.range(ROWS)
    at = F.lit("2024-02-01 10:00:00").cast("timestamp_ntz")
    values = {"created_at": at, "skimmed": F.lit(0), "service_id": F.lit(7)}

    def table(name):
        return n.select(*[values.get(f.split()[0], F.col("id")).cast(f.split()[1]).alias(f.split()[0])
                          for f in SCHEMAS[name].replace("decimal(18,2)", "double").split(", ")])

    return TableSet(**{name: table(name) for name in ("subscriptions", "page_hits", "subscription_page_hit", "postback_history")})


def test_small_groups_of_stations_take_small_counters(spark):
    matches = spark.createDataFrame([], SCHEMAS["api_matches_raw"])
    plan = airplay.approx_track_station_reach(matches)._jdf.queryExecution().optimizedPlan().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
