"""As-of joins, overlaps and unions of intervals against plain searches over random made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.asof import latest_before
from strata.operators.intervals import covered_length, overlapping_pairs
from strata.plans import airplay
from tests.compare import spark_rows


def _time(second):
    return None if second is None else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=second)


@pytest.mark.parametrize("span", [7, 10**9])
def test_latest_earlier_row_with_ties_and_a_frequent_key(spark, span):
    rng = random.Random(1)
    events = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*range(60), None])) for i in range(400)]
    history = [(i, rng.choice([1, 1, 2, 9]), rng.randrange(60), rng.choice([5, 6, None])) for i in range(80)]
    expected = {}
    for i, key, at in events:
        earlier = [(t, tie, value) for tie, k, t, value in history if key is not None and at is not None and k == key and t < at]
        last = max(earlier, key=lambda r: r[:2], default=(None, None, None))
        expected[i] = (last[2], _time(last[0]))
    got = latest_before(spark.createDataFrame([(i, k, _time(t)) for i, k, t in events], "id long, key long, at timestamp_ntz"),
                        spark.createDataFrame([(i, k, _time(t), v, _time(t)) for i, k, t, v in history], "tie long, key long, at timestamp_ntz, value int, since timestamp_ntz"),
                        "key", "at", "at", "tie", ["value", "since"], span)
    assert got.columns == ["id", "key", "at", "value", "since"]
    assert {r.id: (r.value, r.since) for r in got.collect()} == expected


@pytest.mark.parametrize("width", [5, 10**6])
def test_overlaps_and_unions_equal_plain_searches(spark, width):
    rng = random.Random(2)
    rows = [(i, rng.randrange(3), a, a + rng.choice([0, 0, 3, 20])) for i in range(150) for a in [rng.randrange(120)]]
    df = spark.createDataFrame(rows, "id long, part long, a long, b long")
    got = [tuple(sorted((r.earlier.id, r.later.id))) for r in overlapping_pairs(df, ["part"], "a", "b", F.col("id"), width).collect()]
    assert sorted(got) == sorted((x[0], y[0]) for x in rows for y in rows if x[0] < y[0] and x[1] == y[1] and max(x[2], y[2]) <= min(x[3], y[3]))
    empty = [(900, 7, None, 4), (901, 7, 4, None), (902, 8, 9, 2)]
    covered = covered_length(spark.createDataFrame(rows + empty, df.schema), ["part"], "a", "b", width).collect()
    expected = {part: len({s for _, p, a, b in rows if p == part for s in range(a, b)}) for part in range(3)}
    assert {r.part: r.covered for r in covered} == {**expected, 7: 0, 8: 0}


def test_intervals_are_shuffled_once_and_their_lengths_once(spark):
    df = spark.createDataFrame([(None, 0, 5), (None, 0, 5), (None, 0, 7), (None, 6, 9), (1, 3, 3), (1, None, 4)], "part long, a long, b long")
    covered = covered_length(df, ["part"], "a", "b", 4)
    assert covered._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert {r.part: r.covered for r in covered.collect()} == {None: 9, 1: 0}


def test_play_reports_equal_counts_over_the_plays_themselves(spark, odd):
    """Overlaps, coverage and the weekly chart recounted in plain Python from the matches tagged with their play."""
    matches, tracks = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("api_matches_raw", "api_tracks"))
    plays = airplay.match_rollup(matches, tracks).checkpoint()
    rows, by_key = plays.collect(), {}
    for r in rows:
        by_key.setdefault((r.track_id, r.station_id), []).append(r)
    lowest = lambda r: (r.group_delta is None, r.group_delta or 0)
    expected = []
    for (track, station), own in by_key.items():
        own.sort(key=lowest)
        for i, a in enumerate(own):
            for b in own[i + 1:]:
                start, end = max(a.stream_match_time_start, b.stream_match_time_start), min(a.stream_match_time_till, b.stream_match_time_till)
                if start <= end:
                    expected.append((track, station, a.group_delta, b.group_delta, start, int((end - start).total_seconds())))
    assert len(expected) > 0 and sorted(map(str, expected)) == sorted(str(tuple(r)) for r in airplay.play_overlaps(plays).collect())

    lengths = {r.id: r.duration for r in tracks.collect()}
    aired = {(r.external_client_id, r.track_id, r.station_id, r.group_delta): set() for r in rows}
    for r in airplay.play_assignment(matches, tracks).collect():
        if r.track_match_time is not None and r.match_duration is not None:
            limit = lengths[r.track_id] if lengths[r.track_id] is not None else 10**9
            aired[r.external_client_id, r.track_id, r.station_id, r.group_delta].update(
                range(max(0, r.track_match_time), min(limit, r.track_match_time + r.match_duration)))
    coverage = airplay.play_coverage(matches, tracks).collect()
    assert {tuple(r)[:4]: r.covered_seconds for r in coverage} == {key: len(seconds) for key, seconds in aired.items()} and len(coverage) == len(aired)
    assert all((r.covered_pct is None) == (r.duration is None or r.duration <= 0) for r in coverage)
    assert all(abs(float(r.covered_pct) - 100 * r.covered_seconds / r.duration) <= 0.005001 for r in coverage if r.covered_pct is not None)

    weeks = {}
    for r in rows:
        day = r.stream_match_time_start.date()
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), {}).setdefault(r.track_id, []).append(r.station_id)
    chart, ranks = set(), {}
    for week, counts in sorted(weeks.items()):
        for track, stations in counts.items():
            ranks.setdefault(track, {})[week] = 1 + sum(len(s) > len(stations) for s in counts.values())
            own = ranks[track]
            chart.add((week, track, len(stations), len(set(stations)), own[week], own.get(week - dt.timedelta(days=7)), min(own.values()), len(own)))
    assert {(r[0], r[1], *r[3:]) for r in airplay.weekly_chart(plays).collect()} == chart


def test_daily_and_reach_reports_count_plays(spark):
    day = lambda d, h=0: dt.datetime(2024, 2, d, h)
    plays = spark.createDataFrame([(9, 5, 1, day(1, 23), day(2), 3), (9, 5, 1, day(1, 2), day(1, 2), 1), (9, 5, 2, day(2), day(2, 5), 2), (8, 6, 1, day(1), day(1), 4)],
                                  "external_client_id long, track_id long, station_id long, stream_match_time_start timestamp_ntz, stream_match_time_till timestamp_ntz, total_matches long")
    one, two = dt.date(2024, 2, 1).isoformat(), dt.date(2024, 2, 2).isoformat()
    assert spark_rows(airplay.daily_plays_per_track(plays)) == [(8, 6, one, 1, 1, 4), (9, 5, one, 2, 1, 4), (9, 5, two, 1, 1, 2)]
    assert spark_rows(airplay.station_daily_airplay(plays)) == [(1, one, 3, 2, 8), (2, two, 1, 1, 2)]
    assert [tuple(r) for r in airplay.track_station_reach(plays).orderBy("track_id").collect()] == [(9, 5, 2, 3, day(1, 2), day(2, 5)), (8, 6, 1, 1, day(1), day(1))]


def test_assignment_and_single_key_agree_with_the_rollup(spark, odd):
    matches, tracks = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("api_matches_raw", "api_tracks"))
    plays = airplay.match_rollup(matches, tracks).checkpoint()
    tagged = airplay.play_assignment(matches, tracks).groupBy(*airplay.KEY, "group_delta").count()
    assert spark_rows(tagged) == spark_rows(plays.select(*airplay.KEY, "group_delta", "total_matches"))
    key = plays.orderBy(F.desc("total_matches")).select(*airplay.KEY).first()
    one = plays.where((F.col("external_client_id") == key[0]) & (F.col("track_id") == key[1]) & (F.col("station_id") == key[2]))
    assert spark_rows(airplay.match_rollup_for_key(matches, tracks, *key)) == spark_rows(one)
