"""Play rollup: hand-computed plays, bucket stitching, and the reports built on plays."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import airplay
from tests.compare import spark_rows

MATCH_SCHEMA = ("track_id bigint, station_id bigint, stream_match_time timestamp_ntz, "
                "track_match_time bigint, match_duration bigint")
TRACK_SCHEMA = "id bigint, external_client_id bigint, duration bigint"


def _ts(second):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=second)


def _matches(spark, rows):
    return spark.createDataFrame([(t, st, _ts(s), o, d) for t, st, s, o, d in rows], MATCH_SCHEMA)


def test_hand_computed_plays_split_only_on_steps_over_the_duration(spark):
    # deltas 1000, 1000, 1002, 1102, 1203: a step of exactly 100 stays, 101 splits.
    rows = [(1, 1, 1000, 0, 10), (1, 1, 1010, 10, 10), (1, 1, 1050, 48, 10), (1, 1, 1112, 10, 10),
            (1, 1, 1203, 0, 10)]
    # The same rows on a second station give the same plays there.
    rows += [(1, 2, s, o, d) for _, _, s, o, d in rows]
    tracks = spark.createDataFrame([(1, 7, 100)], TRACK_SCHEMA)
    got = airplay.match_rollup(_matches(spark, rows), tracks).orderBy("station_id", "group_delta").collect()
    assert [tuple(r) for r in got] == [
        (7, 1, st, 1000, _ts(1000), _ts(1112), 0, 112, 4, 52) for st in (1,)
    ] + [(7, 1, 1, 1203, _ts(1203), _ts(1203), 0, 0, 1, 0)] + [
        (7, 1, 2, 1000, _ts(1000), _ts(1112), 0, 112, 4, 52), (7, 1, 2, 1203, _ts(1203), _ts(1203), 0, 0, 1, 0)]


def test_null_offsets_form_one_play_and_unknown_or_clientless_tracks_drop(spark):
    rows = [(1, 1, 100, None, 5), (1, 1, 300, None, None), (1, 1, 200, 0, 5), (2, 1, 100, 0, 5), (3, 1, 100, 0, 5)]
    tracks = spark.createDataFrame([(1, 7, None), (3, None, 10)], TRACK_SCHEMA)
    got = {r.group_delta: r for r in airplay.match_rollup(_matches(spark, rows), tracks).collect()}
    assert set(got) == {None, 200}
    assert got[None].total_matches == 2 and got[None].time_gap == 195 and got[None].track_match_time_till is None
    assert got[200].total_matches == 1


def test_tiny_buckets_give_the_same_plays_as_whole_keys(spark, sf):
    m = spark.read.parquet(f"{sf}/api_matches_raw.parquet")
    t = spark.read.parquet(f"{sf}/api_tracks.parquet")
    whole = airplay.match_rollup(m, t, bucket_seconds=10**12)
    split = airplay.match_rollup(m, t, bucket_seconds=7)
    assert spark_rows(whole) == spark_rows(split)


def test_play_sizes_sum_to_the_joined_matches(spark, odd):
    m = spark.read.parquet(f"{odd}/api_matches_raw.parquet")
    t = spark.read.parquet(f"{odd}/api_tracks.parquet")
    joined = airplay.matches_with_tracks(m, t).count()
    plays = airplay.match_rollup(m, t)
    assert plays.agg(F.sum("total_matches")).first()[0] == joined
    assert airplay.play_assignment(m, t).count() == joined
    assert plays.where(F.col("time_gap") < 0).count() == 0


def test_top_tracks_rank_by_plays_then_track(spark):
    plays = spark.createDataFrame(
        [(1, tr, 9) for tr, n in [(5, 3), (4, 3), (6, 1)] for _ in range(n)],
        "station_id bigint, track_id bigint, external_client_id bigint")
    got = [tuple(r) for r in airplay.top_tracks_per_station(plays, k=2).orderBy("rank").collect()]
    assert got == [(1, 1, 4, 9, 3), (1, 2, 5, 9, 3)]


def test_approx_reach_within_five_percent(spark, sf):
    m = spark.read.parquet(f"{sf}/api_matches_raw.parquet")
    exact = m.groupBy("track_id", F.to_date("stream_match_time").alias("match_date")).agg(
        F.count_distinct("station_id").alias("exact"))
    approx = airplay.approx_track_station_reach(m)
    joined = exact.join(approx, ["track_id", "match_date"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("approx_stations").isNull()).count() == 0
    assert joined.where(F.abs(F.col("approx_stations") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
