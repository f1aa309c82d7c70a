"""Bucketed islands and the play rollup against a plain-Python brute force on random inputs."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.sequence import assign_islands
from strata.plans import airplay
from tests.compare import normalized_rows

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3),                       # key
              st.integers(-40, 200),                   # value
              st.integers(0, 5)),                      # tiebreak
    min_size=1, max_size=120)
steps_strategy = st.lists(st.one_of(st.none(), st.integers(0, 15)), min_size=4, max_size=4)


def brute_islands(rows, steps):
    by_key = defaultdict(list)
    for k, v, t in rows:
        by_key[k].append((v, t))
    out = []
    for k, items in by_key.items():
        items.sort()
        first = None
        prev = None
        for v, t in items:
            if prev is None or (steps[k] is not None and v - prev > steps[k]):
                first = v
            out.append((k, v, t, first))
            prev = v
    return normalized_rows(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, steps=steps_strategy, width=st.sampled_from([1, 3, 7, 50, 10**9]))
def test_islands_match_brute_force(spark, rows, steps, width):
    df = spark.createDataFrame([(k, v, t, steps[k]) for k, v, t in rows], "k bigint, v bigint, t bigint, step bigint")
    got = assign_islands(df, ["k"], "v", "t", "step", width, "first").select("k", "v", "t", "first").collect()
    assert normalized_rows([tuple(r) for r in got]) == brute_islands(rows, steps)


def brute_rollup(matches, durations):
    """Plays per (track, station) as described in the airplay module, computed row by row."""
    keyed = defaultdict(list)
    for track, station, s, offset, dur in matches:
        if track not in durations:
            continue
        delta = None if offset is None else s - offset
        keyed[(track, station)].append((delta, s, offset, dur))
    out = []
    for (track, station), items in keyed.items():
        plays = defaultdict(list)
        timed = sorted((r for r in items if r[0] is not None), key=lambda r: (r[0], r[1]))
        prev, first = None, None
        for r in timed:
            d = durations[track]
            if prev is None or (d is not None and r[0] - prev > d):
                first = r[0]
            plays[first].append(r)
            prev = r[0]
        for r in items:
            if r[0] is None:
                plays[None].append(r)
        for g, rs in plays.items():
            ordered = sorted(rs, key=lambda r: (r[1], -math.inf if r[3] is None else r[3]))
            gaps = [0] + [b[1] - a[1] - (a[3] or 0) for a, b in zip(ordered, ordered[1:])]
            offsets = [r[2] for r in rs if r[2] is not None]
            o0 = min(offsets) if offsets else None
            span = max(r[1] for r in rs) - min(r[1] for r in rs)
            out.append((7, track, station, g, min(r[1] for r in rs), max(r[1] for r in rs), o0,
                        None if o0 is None else o0 + span, len(rs), max(gaps)))
    return normalized_rows(out)


match_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 2), st.integers(0, 400),
              st.one_of(st.none(), st.integers(0, 60)), st.one_of(st.none(), st.integers(0, 20))),
    min_size=1, max_size=80)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(matches=match_strategy, width=st.sampled_from([5, 30, 10**9]),
       duration=st.one_of(st.none(), st.integers(0, 40)))
def test_rollup_matches_brute_force(spark, matches, width, duration):
    base = dt.datetime(2024, 2, 1)
    rows = [(t, s, base + dt.timedelta(seconds=sec), o, d) for t, s, sec, o, d in matches]
    m = spark.createDataFrame(rows, "track_id bigint, station_id bigint, stream_match_time timestamp_ntz, "
                                    "track_match_time bigint, match_duration bigint")
    durations = {1: duration, 2: 25}  # track 3 is unknown
    tracks = spark.createDataFrame([(k, 7, v) for k, v in durations.items()],
                                   "id bigint, external_client_id bigint, duration bigint")
    epoch = int(base.replace(tzinfo=dt.timezone.utc).timestamp())
    got = airplay.match_rollup(m, tracks, bucket_seconds=width).collect()
    got = [(r.external_client_id, r.track_id, r.station_id, None if r.group_delta is None else r.group_delta - epoch,
            int((r.stream_match_time_start - base).total_seconds()), int((r.stream_match_time_till - base).total_seconds()),
            r.track_match_time_start, r.track_match_time_till, r.total_matches, r.time_gap) for r in got]
    assert normalized_rows(got) == brute_rollup(matches, durations)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rates=st.lists(st.one_of(st.none(), st.integers(0, 600)), min_size=1, max_size=40))
def test_tiers_never_fall_as_rates_rise(spark, rates):
    from decimal import Decimal

    from strata.plans import banking
    from strata.tables import SCHEMAS

    day = dt.date(2024, 6, 28)
    rows = [(day, i, None if r is None else Decimal(r) / 100, Decimal("1.00"), None) for i, r in enumerate(rates)]
    tiered = banking.assign_tiers(banking.current_rates(spark.createDataFrame(rows, SCHEMAS["bank_balance_history"])))
    pairs = sorted((r.x, r.tier) for r in tiered.collect() if r.x is not None)
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    assert all(1 <= r.tier <= 10 for r in tiered.collect())
    assert tiered.count() == len(rates)
