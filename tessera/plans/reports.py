"""Reports over the gold tables.

Every report aggregates the large fact table *before* joining it to dimensions: the
per-track (or per-day, per-pair) partial aggregates combine on the map side, so a
viral track or a heavy account adds rows to a map-side hash table rather than to one
reduce task, and the joins afterwards only see one row per group. Join strategies are
left to adaptive execution, which broadcasts a side only when its measured size is
under the broadcast threshold and otherwise shuffles (splitting skewed partitions).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import fill_numeric_nulls, release_year
from tessera.operators import views
from tessera.plans import layers
from tessera.sources import tables

#: The joined listening view as metadata: base table first, then each left-joined table
#: with its columns and join condition.
LISTENING_VIEW_SPEC = [
    {"table": "factstream", "alias": "factstream", "cols": ["stream_id", "listen_duration"]},
    {"table": "dimuser", "alias": "dimuser", "cols": ["user_id", "user_name"],
     "condition": "factstream.user_id = dimuser.user_id"},
    {"table": "dimtrack", "alias": "dimtrack", "cols": ["track_id", "track_name"],
     "condition": "factstream.track_id = dimtrack.track_id"},
]
#: Relative rank accuracy of the approximate median: rank error at most n / 10000.
APPROX_MEDIAN_ACCURACY = 10000
#: Relative standard deviation of the distinct-listener sketch (HyperLogLog++).
DISTINCT_LISTENERS_RSD = 0.02


# ------------------------------------------------------------ building blocks

def streams_per_track(facts: DataFrame) -> DataFrame:
    """Fact rows per ``track_id`` (NULL and dangling ids form their own groups)."""
    return facts.groupBy("track_id").agg(F.count("stream_id").alias("total_streams"))


def track_artist(current_tracks: DataFrame, current_artists: DataFrame) -> DataFrame:
    """Current tracks joined to their current artist (inner: unknown artists drop)."""
    a = current_artists.select("artist_id", "artist_name", "genre",
                               F.col("country").alias("artist_country"))
    return current_tracks.join(a, "artist_id", "inner")


def current_track_catalog(current_tracks: DataFrame, current_artists: DataFrame) -> DataFrame:
    return track_artist(current_tracks, current_artists).select(
        "track_id", "track_name", "duration_sec", "durationFlag", "release_date",
        "artist_id", "artist_name", "genre", "artist_country")


def streams_by_artist(facts: DataFrame, current_tracks: DataFrame,
                      current_artists: DataFrame) -> DataFrame:
    """Facts reaching each artist through a current track: ``artist_id, streams``."""
    per_track = streams_per_track(facts.where(F.col("track_id").isNotNull()))
    mapped = per_track.join(current_tracks.select("track_id", "artist_id"), "track_id")
    per_artist = mapped.groupBy("artist_id").agg(F.sum("total_streams").alias("streams"))
    return per_artist.join(current_artists.select("artist_id", "artist_name"), "artist_id")


def top_artists(facts: DataFrame, current_tracks: DataFrame, current_artists: DataFrame,
                k: int = 3) -> DataFrame:
    """The ``k`` artists with most streams; ties by ``artist_id``; ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject): each task keeps
    its own k best rows and only those reach the final merge.
    """
    per_artist = streams_by_artist(facts, current_tracks, current_artists)
    top = per_artist.orderBy(F.desc("streams"), F.asc("artist_id")).limit(k)
    # The ranking window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("streams"), F.asc("artist_id")))
    return top.select(rank.cast("int").alias("rank"), "artist_id", "artist_name",
                      F.col("streams").cast("bigint").alias("streams"))


def artist_streams_and_listeners(facts: DataFrame, current_tracks: DataFrame,
                                 current_artists: DataFrame) -> DataFrame:
    """Streams and exact distinct listeners per current artist (zeros included).

    Facts are first reduced to distinct ``(track, user)`` pairs with their counts;
    hashing on both columns spreads a viral track's listeners over many tasks.
    """
    pairs = (facts.where(F.col("track_id").isNotNull())
             .groupBy("track_id", "user_id").agg(F.count("stream_id").alias("n")))
    mapped = pairs.join(current_tracks.select("track_id", "artist_id"), "track_id")
    by_artist_user = mapped.groupBy("artist_id", "user_id").agg(F.sum("n").alias("n"))
    per_artist = by_artist_user.groupBy("artist_id").agg(
        F.sum("n").alias("streams"), F.count("user_id").alias("listeners"))
    return (current_artists.select("artist_id", "artist_name")
            .join(per_artist, "artist_id", "left")
            .select("artist_id", "artist_name",
                    F.coalesce(F.col("streams"), F.lit(0)).cast("bigint").alias("streams"),
                    F.coalesce(F.col("listeners"), F.lit(0)).cast("bigint").alias("listeners")))


def approx_listeners_by_artist(facts: DataFrame, current_tracks: DataFrame,
                               rsd: float = DISTINCT_LISTENERS_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct listeners per artist with at least one stream.

    One sketch per track is built on the map side, and the sketches of an artist's tracks are
    merged, so neither rows nor distinct listeners of a popular track are ever shuffled.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    tracks = facts.where("track_id is not null").groupBy("track_id").agg(F.hll_sketch_agg("user_id", size).alias("sketch"))
    mapped = tracks.join(current_tracks.select("track_id", "artist_id"), "track_id")
    return mapped.groupBy("artist_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("approx_listeners"))


def avg_duration_by_genre(current_tracks: DataFrame, current_artists: DataFrame,
                          genre: str = "Pop") -> DataFrame:
    """One row: the genre, its current track count and mean non-NULL duration."""
    artists = current_artists.where(F.col("genre") == F.lit(genre)).select("artist_id")
    matched = current_tracks.join(artists, "artist_id", "left_semi")
    return matched.agg(F.count(F.lit(1)).alias("track_count"),
                       F.avg("duration_sec").alias("avg_duration_sec")).select(
        F.lit(genre).alias("genre"), F.col("track_count").cast("bigint"),
        F.col("avg_duration_sec").cast("double"))


def duration_band_counts(current_tracks: DataFrame) -> DataFrame:
    return current_tracks.groupBy("durationFlag").agg(F.count(F.lit(1)).alias("tracks"))


def daily_listening(facts: DataFrame, current_dates: DataFrame) -> DataFrame:
    """Streams and seconds listened per day: pre-aggregated per ``date_key``, then joined."""
    per_day = (facts.where(F.col("date_key").isNotNull()).groupBy("date_key")
               .agg(F.count(F.lit(1)).alias("streams"),
                    F.sum("listen_duration").alias("listen_seconds")))
    return (per_day.join(current_dates.select("date_key", "date"), "date_key")
            .select("date_key", "date", F.col("streams").cast("bigint"),
                    F.col("listen_seconds").cast("bigint")))


def streams_with_user_version(facts: DataFrame, user_history: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Each event with the user version valid at its time (point-in-time join).

    ``more`` names further event columns to keep.

    An equi-join on ``user_id`` with the validity range as a join filter; a user has
    few versions, and adaptive execution splits a heavy account's partition.
    """
    f = facts.select("stream_id", "user_id", "stream_timestamp", *more).alias("f")
    h = user_history.select("user_id", "subscription_type", "country", "start_date",
                            "end_date").alias("h")
    on = ((F.col("f.user_id") == F.col("h.user_id"))
          & (F.col("h.start_date") <= F.col("f.stream_timestamp"))
          & (F.col("h.end_date").isNull() | (F.col("f.stream_timestamp") < F.col("h.end_date"))))
    return f.join(h, on, "left").select(
        F.col("f.stream_id").alias("stream_id"), F.col("f.user_id").alias("user_id"),
        F.col("f.stream_timestamp").alias("stream_timestamp"),
        F.col("h.subscription_type").alias("subscription_type"),
        F.col("h.country").alias("country"), F.col("h.start_date").alias("version_start"),
        *[F.col(f"f.{c}").alias(c) for c in more])


def track_play_counts(facts: DataFrame, current_tracks: DataFrame) -> DataFrame:
    """Every current track with its stream count (0 when never played)."""
    counts = streams_per_track(facts.where(F.col("track_id").isNotNull()))
    return (current_tracks.select("track_id").join(counts, "track_id", "left")
            .select("track_id", F.coalesce(F.col("total_streams"), F.lit(0))
                    .cast("bigint").alias("total_streams")))


def hit_feature_table(facts: DataFrame, current_tracks: DataFrame,
                      current_artists: DataFrame) -> DataFrame:
    """One feature row per current track with a current artist.

    Steps in the project's order: counts per track, track joined to artist, left join
    of the counts, NULL numerics to 0, then the release year (NULL stays NULL).
    """
    counts = streams_per_track(facts.where(F.col("track_id").isNotNull()))
    base = track_artist(current_tracks, current_artists).select(
        "track_id", "duration_sec", "release_date", "genre", "artist_country")
    joined = base.join(counts, "track_id", "left")
    filled = fill_numeric_nulls(joined)
    return filled.select("track_id", "duration_sec", "release_date", "genre", "artist_country",
                         F.col("total_streams").cast("bigint").alias("total_streams"),
                         release_year("release_date").alias("release_year"))


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """Interpolated median (mean of the two middle values for an even count).

    Spark's exact percentile keeps a value -> count map per task, so its memory is
    bounded by the distinct values; for per-track stream counts that is at most
    sqrt(2 x facts) values, whatever the number of tracks.
    """
    return df.agg(F.median(F.col(column).cast("double")).alias("median"))


def approx_median(df: DataFrame, column: str,
                  accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """A value of the column whose rank is within n / accuracy of the middle."""
    return df.agg(F.percentile_approx(column, 0.5, accuracy).alias("approx_median"))


def star_view(silver_streams: DataFrame, silver_users_df: DataFrame,
              silver_tracks: DataFrame) -> DataFrame:
    """The joined listening view: facts, then users, then tracks, as a metadata spec."""
    tables = {"factstream": silver_streams, "dimuser": silver_users_df,
              "dimtrack": silver_tracks}
    return views.view_from_metadata(LISTENING_VIEW_SPEC, tables.__getitem__)


# ------------------------------------------------------- jobs over a folder

def _gold(spark: SparkSession, folder: str) -> layers.Gold:
    return layers.Gold(spark, folder)


def top_artists_by_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Who are the top 3 artists by total streams?"""
    g = _gold(spark, folder)
    return top_artists(g.streams, g.current_tracks, g.current_artists, 3)


def streams_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return artist_streams_and_listeners(g.streams, g.current_tracks, g.current_artists)


def approx_distinct_listeners_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    listened = approx_listeners_by_artist(g.streams, g.current_tracks)
    return listened.join(g.current_artists.select("artist_id"), "artist_id", "left_semi")


def average_duration_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """What is the average duration of Pop tracks?"""
    g = _gold(spark, folder)
    return avg_duration_by_genre(g.current_tracks, g.current_artists, "Pop")


def streams_per_track_job(spark: SparkSession, folder: str) -> DataFrame:
    return streams_per_track(_gold(spark, folder).streams)


def hit_features(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return hit_feature_table(g.streams, g.current_tracks, g.current_artists)


def median_streams_per_track(spark: SparkSession, folder: str) -> DataFrame:
    return exact_median(hit_features(spark, folder), "total_streams").select(
        F.col("median").alias("median_streams"))


def approx_median_streams_per_track(spark: SparkSession, folder: str) -> DataFrame:
    return approx_median(hit_features(spark, folder), "total_streams").select(
        F.col("approx_median").cast("bigint").alias("approx_median"))


def duration_band_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return duration_band_counts(_gold(spark, folder).current_tracks)


def daily_listening_job(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return daily_listening(g.streams, g.current_dates)


def streams_with_user_version_job(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return streams_with_user_version(g.streams, g.users)


def current_track_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return current_track_catalog(g.current_tracks, g.current_artists)


def track_play_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    g = _gold(spark, folder)
    return track_play_counts(g.streams, g.current_tracks)


def training_row_cap(spark: SparkSession, folder: str, n: int = 100_000) -> DataFrame:
    """At most ``n`` feature rows, in no set order (the training-set cap)."""
    return hit_features(spark, folder).limit(n)


def star_view_from_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Silver facts left-joined to silver users, then to silver tracks."""
    streams = layers.clean_streams(tables.read_table(spark, folder, tables.STREAMS))
    users = layers.silver_users(tables.read_table(spark, folder, tables.USERS))
    tracks = layers.clean_tracks(tables.read_table(spark, folder, tables.TRACKS))
    return star_view(streams, users, tracks)


#: Each event with the versions of user, track and artist valid at its time, and its day.
EVENT_TIME_VIEW = [
    {"table": "streams", "alias": "f", "cols": "stream_id, stream_timestamp, listen_duration"},
    {"table": "users", "alias": "u", "cols": "user_id, subscription_type", "condition": "f.user_id = u.user_id",
     "period": {"moment": "f.stream_timestamp"}},
    {"table": "tracks", "alias": "t", "cols": "track_id, track_name", "condition": "f.track_id = t.track_id",
     "period": {"moment": "f.stream_timestamp"}},
    {"table": "artists", "alias": "a", "cols": "artist_id, genre", "condition": "t.artist_id = a.artist_id",
     "period": {"moment": "f.stream_timestamp"}},
    {"table": "dates", "alias": "d", "cols": "date_key, is_weekend", "condition": "CAST(f.stream_timestamp AS date) = d.date"},
]


def star_view_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Gold facts with user, track and artist as they were at the event's time."""
    gold = layers.Gold(spark, folder)
    return views.view_from_metadata(EVENT_TIME_VIEW, lambda name: getattr(gold, name))
