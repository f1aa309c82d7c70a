"""Airplay monitoring: collapse raw fingerprint matches into plays, and play reports.

A play of a track on a station yields a run of matches.  For each match,
``delta`` = epoch second of the stream time minus the offset into the track
is when the track would have started.  Per key (client, track, station),
matches ordered by ``(delta, stream time)`` start a new play when delta
jumps by strictly more than the track's duration over the previous match;
a NULL duration never splits.  Matches with a NULL delta form one play per
key with a NULL ``group_delta``.

Play assignment runs through :func:`strata.operators.sequence.assign_islands`
and the gap rollup works per play and hour, so a key holding a large share of
all matches is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import epoch_seconds, half_up_ratio, ntz_from_seconds
from strata.operators.intervals import covered_length, overlapping_pairs
from strata.operators.sequence import assign_islands, fixed_bucket
from strata.sources import store

KEY = ("external_client_id", "track_id", "station_id")
MATCH_COLUMNS = ("track_id", "station_id", "stream_match_time", "track_match_time", "match_duration")
PLAY_COLUMNS = (
    "external_client_id", "track_id", "station_id", "group_delta", "stream_match_time_start",
    "stream_match_time_till", "track_match_time_start", "track_match_time_till", "total_matches", "time_gap",
)
# Width of the ordering buckets, in seconds of delta or stream time.
BUCKET_SECONDS = 3600


def matches_with_tracks(matches: DataFrame, tracks: DataFrame) -> DataFrame:
    """Matches of known tracks with a client, with ``external_client_id``, ``duration``, ``s`` and ``delta``."""
    t = (tracks.where(F.col("external_client_id").isNotNull())
         .select(F.col("id").alias("track_id"), "external_client_id", "duration"))
    s = epoch_seconds("stream_match_time")
    return (matches.select(*MATCH_COLUMNS).join(t, "track_id")
            .withColumn("s", s)
            .withColumn("delta", s - F.col("track_match_time")))


def assign_plays(joined: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``group_delta``, the delta of the first match of each match's play."""
    timed = assign_islands(joined.where(F.col("delta").isNotNull()), KEY, "delta", "s", "duration",
                           bucket_seconds, "group_delta")
    untimed = joined.where(F.col("delta").isNull()).withColumn("group_delta", F.lit(None).cast("bigint"))
    return timed.unionByName(untimed)


def play_assignment(matches: DataFrame, tracks: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every match of a known track with a client, tagged with its play's ``group_delta``."""
    tagged = assign_plays(matches_with_tracks(matches, tracks), bucket_seconds)
    return tagged.select("external_client_id", "track_id", "station_id", "stream_match_time",
                         "track_match_time", "match_duration", "group_delta")


def rollup_plays(tagged: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """One row per play: span, offsets, match count and the longest idle gap.

    The gap of a match is its stream second minus the previous match's
    second and duration (NULL duration as 0), ordering the play by stream
    time then duration with NULLs first; the first match gives 0.  Matches
    are summarised per play and hour of stream time first (gaps inside the
    hour come from a window); the gaps across hours are then taken from
    those summaries, one row per play and hour.
    """
    play = [*KEY, "_null_play", "group_delta"]
    df = (tagged.withColumn("_null_play", F.col("group_delta").isNull())
          .withColumn("_sb", fixed_bucket("s", bucket_seconds)))
    w = Window.partitionBy(*play, "_sb").orderBy("s", "match_duration")
    inner_gap = F.col("s") - F.lag("s").over(w) - F.coalesce(F.lag("match_duration").over(w), F.lit(0))
    per_bucket = (df.withColumn("_gap", inner_gap)
                  .groupBy(*play, "_sb")
                  .agg(F.min("stream_match_time").alias("_t0"), F.max("stream_match_time").alias("_t1"),
                       F.min("track_match_time").alias("_o0"), F.min("s").alias("_s0"), F.max("s").alias("_s1"),
                       F.count(F.lit(1)).alias("_n"), F.max("_gap").alias("_gap"),
                       F.max(F.struct(F.col("s").alias("s"), F.col("match_duration").alias("d"))).alias("_tail")))
    wb = Window.partitionBy(*play).orderBy("_sb")
    prev = F.lag("_tail").over(wb)
    boundary = F.col("_s0") - prev["s"] - F.coalesce(prev["d"], F.lit(0))
    per_bucket = per_bucket.withColumn("_edge", boundary)
    out = per_bucket.groupBy(*play).agg(
        F.min("_t0").alias("stream_match_time_start"), F.max("_t1").alias("stream_match_time_till"),
        F.min("_o0").alias("track_match_time_start"), (F.max("_s1") - F.min("_s0")).alias("_span"),
        F.sum("_n").alias("total_matches"),
        F.greatest(F.lit(0), F.max("_gap"), F.max("_edge")).cast("bigint").alias("time_gap"))
    return (out.withColumn("track_match_time_till", F.col("track_match_time_start") + F.col("_span"))
            .select(*PLAY_COLUMNS))


def match_rollup(matches: DataFrame, tracks: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Collapse raw matches into one row per play of a track on a station."""
    tagged = assign_plays(matches_with_tracks(matches, tracks), bucket_seconds)
    return rollup_plays(tagged, bucket_seconds)


def match_rollup_for_key(matches: DataFrame, tracks: DataFrame, external_client_id: int, track_id: int,
                         station_id: int) -> DataFrame:
    """The play rollup of one client, track and station; the filter reaches the scan."""
    picked = matches.where((F.col("track_id") == track_id) & (F.col("station_id") == station_id))
    plays = match_rollup(picked, tracks)
    return plays.where(F.col("external_client_id") == external_client_id)


def daily_plays_per_track(plays: DataFrame) -> DataFrame:
    """Plays, stations and matches per client, track and day of the play's start."""
    return (plays.groupBy("external_client_id", "track_id",
                          F.to_date("stream_match_time_start").alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("station_id").alias("stations"),
                 F.sum("total_matches").alias("matches")))


def station_daily_airplay(plays: DataFrame) -> DataFrame:
    """Plays, distinct tracks and matches per station and day of the play's start."""
    return (plays.groupBy("station_id", F.to_date("stream_match_time_start").alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("track_id").alias("tracks"),
                 F.sum("total_matches").alias("matches")))


def track_station_reach(plays: DataFrame) -> DataFrame:
    """Stations, plays, and first and last airplay per monitored track."""
    return (plays.groupBy("external_client_id", "track_id")
            .agg(F.count_distinct("station_id").alias("stations"), F.count(F.lit(1)).alias("plays"),
                 F.min("stream_match_time_start").alias("first_heard"),
                 F.max("stream_match_time_till").alias("last_heard")))


def top_tracks_per_station(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks per station, ties by track id; ranks start at 1.

    Plays are counted per station and track first, so the ranking window
    only sees one row per track a station played.
    """
    counts = (plays.groupBy("station_id", "track_id", "external_client_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy("station_id").orderBy(F.col("plays").desc(), F.col("track_id").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("station_id", "rank", "track_id", "external_client_id", "plays"))


def approx_track_station_reach(matches: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct stations per track and day, straight from raw matches (HyperLogLog).

    There is a group for every track and day and most have few stations, so they are counted by sketches that start small.
    Full ones have ``2**precision`` counters.
    """
    return (matches.groupBy("track_id", F.to_date("stream_match_time").alias("match_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("station_id", precision)).cast("double").alias("approx_stations")))


def play_overlaps(plays: DataFrame, bucket_seconds: int = 6 * 3600) -> DataFrame:
    """Pairs of plays of one track on one station that share at least a second of stream time.

    ``group_delta`` is the smaller one of the two plays and ``other_group_delta`` the larger; that of the play of matches
    without an offset is null and always the other one.
    """
    spans = plays.select("track_id", "station_id", "group_delta", epoch_seconds("stream_match_time_start").alias("s0"),
                         epoch_seconds("stream_match_time_till").alias("s1"))
    order = F.struct(F.col("group_delta").isNull(), "group_delta")
    pairs = overlapping_pairs(spans, ["track_id", "station_id"], "s0", "s1", order, bucket_seconds)
    a, b = F.col("earlier.group_delta"), F.col("later.group_delta")
    start = F.col("later.s0")
    return pairs.select("earlier.track_id", "earlier.station_id", F.least(a, b).alias("group_delta"),
                        F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b)).alias("other_group_delta"),
                        ntz_from_seconds(start).alias("overlap_start"), (F.least("earlier.s1", "later.s1") - start).alias("overlap_seconds"))


def play_coverage(matches: DataFrame, tracks: DataFrame) -> DataFrame:
    """Different seconds of its track that each play aired, and their share of the track's length.

    A match covers ``match_duration`` seconds from its offset, as far as they lie within the track; matches that lack
    either cover nothing.  A track of unknown length has no upper limit and no share.
    """
    start = F.col("track_match_time")
    end = start + F.when(F.col("match_duration") > 0, F.col("match_duration"))
    aired = (assign_plays(matches_with_tracks(matches, tracks))
             .select(*KEY, "group_delta", "duration", F.greatest(start, F.when(start.isNotNull(), F.lit(0))).alias("aired_from"),
                     F.when(end.isNotNull(), F.least(end, "duration")).alias("aired_to")))
    covered = covered_length(aired, [*KEY, "group_delta", "duration"], "aired_from", "aired_to")
    return covered.select(*KEY, "group_delta", "duration", F.col("covered").alias("covered_seconds"), half_up_ratio("covered", "duration").alias("covered_pct"))


def weekly_chart(plays: DataFrame) -> DataFrame:
    """All tracks by number of plays in each week from Monday, with their movement, best rank and weeks on the chart.

    Ranks and history are taken from one row per week and track.
    """
    weekly = (plays.groupBy(F.trunc(F.to_date("stream_match_time_start"), "week").alias("week_start"), "track_id", "external_client_id")
              .agg(F.count("*").alias("plays"), F.count_distinct("station_id").alias("stations")))
    # Ranks come from counts per number of plays, so no week's tracks have to be sorted in one task.
    counts = weekly.groupBy("week_start", "plays").agg(F.count("*").alias("_tracks"))
    more = Window.partitionBy("week_start").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("week_start", "plays", (1 + F.coalesce(F.sum("_tracks").over(more), F.lit(0))).cast("int").alias("rank"))
    of_track = Window.partitionBy("track_id").orderBy("week_start")
    last_week = F.lag("week_start").over(of_track) == F.date_sub("week_start", 7)
    return (weekly.join(ranks, ["week_start", "plays"])
            .select("week_start", "track_id", "external_client_id", "plays", "stations", "rank",
                    F.when(last_week, F.lag("rank").over(of_track)).alias("prev_rank"), F.min("rank").over(of_track).alias("best_rank"),
                    F.row_number().over(of_track).alias("weeks_on_chart")))


# ---------------------------------------------------------------- incremental plays

# Hash buckets of (track, station) keys partitioning the match store and plays table.  Each
# delivery rewrites the plays of every bucket it touches, so size buckets to the data
# (about a gigabyte of stored matches each); the count is fixed when a store is created.
KEY_BUCKETS = 256


def key_bucket(buckets: int = KEY_BUCKETS):
    return F.pmod(F.xxhash64("track_id", "station_id"), F.lit(buckets)).cast("int")


def upsert_match_batch(spark, batch: DataFrame, tracks: DataFrame, store_path: str, batch_id: str,
                       buckets: int = KEY_BUCKETS) -> None:
    """Add one delivery of raw matches to the store and refresh the plays of the keys it touches.

    The delivery is written to ``matches/key_bucket=*/batch_id=<batch_id>``
    with dynamic partition overwrite, so rerunning a delivery replaces its
    own files.  Every key bucket the delivery touches is then rolled up again
    from all stored matches of that bucket (late matches included) and its
    ``plays/key_bucket=*`` partition is replaced; other buckets stay as they
    are.  The plays table therefore always equals a full rollup.
    """
    staged = (batch.select(*MATCH_COLUMNS).withColumn("key_bucket", key_bucket(buckets))
              .withColumn("batch_id", F.lit(batch_id)))
    store.overwrite_partitions(staged, f"{store_path}/matches", ["key_bucket", "batch_id"])
    touched = spark.read.parquet(f"{store_path}/matches").where(F.col("batch_id") == batch_id) \
        .select("key_bucket").distinct()
    history = (spark.read.parquet(f"{store_path}/matches")
               .join(F.broadcast(touched), "key_bucket", "left_semi")
               .select(*MATCH_COLUMNS))
    plays = match_rollup(history, tracks).withColumn("key_bucket", key_bucket(buckets))
    store.overwrite_partitions(plays, f"{store_path}/plays", ["key_bucket"])


def read_plays(spark, store_path: str) -> DataFrame:
    return spark.read.parquet(f"{store_path}/plays").select(*PLAY_COLUMNS)
