"""Per-table settings of the silver and gold layers, and their batch builders.

Silver cleans landed rows (the same function serves batch reads and streams):

=============  ===========================================================
table          silver steps
=============  ===========================================================
dim_users      upper-case ``user_name``; keep the first row per key
dim_artists    keep the first row per ``artist_id``
dim_tracks     add ``durationFlag``; hyphens in ``track_name`` become spaces
dim_date       copied as landed
fact_streams   copied as landed
=============  ===========================================================

Gold applies the key rules and change capture: type 2 history for the four
dimensions, type 1 (latest version) for the listening fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.columns import (drop_columns, duration_flag, fill_numeric_nulls,
                                      is_valid_email, release_year, replace_hyphens,
                                      upper_name)
from tessera.operators import changes, dedup, quality
from tessera.sources import tables

#: Columns the bronze reader may add that silver never keeps.
RESCUED = "_rescued_data"
#: Arrival stamp of a landed row (the extract run that copied it).
LANDED_AT = "landed_at"

#: Key rules of the gold dimensions, as named SQL predicates.
USER_RULES = {"rule no 1": "user_id is NOT NULL"}
ARTIST_RULES = {"rule no 1": "artist_id is NOT NULL"}

USER_HISTORY = changes.ChangeSpec(
    name="gold_dim_user", keys=("user_id",), sequence="updated_at",
    columns=("user_id", "user_name", "email", "country", "subscription_type", "updated_at"),
    rules=USER_RULES)
ARTIST_HISTORY = changes.ChangeSpec(
    name="gold_dim_artist", keys=("artist_id",), sequence="updated_at",
    columns=("artist_id", "artist_name", "genre", "country", "updated_at"),
    rules=ARTIST_RULES)
TRACK_HISTORY = changes.ChangeSpec(
    name="gold_dim_track", keys=("track_id",), sequence="updated_at",
    columns=("track_id", "track_name", "artist_id", "duration_sec", "release_date",
             "explicit", "durationFlag", "updated_at"))
DATE_HISTORY = changes.ChangeSpec(
    name="gold_dim_date", keys=("date_key",), sequence="date",
    columns=("date_key", "date", "year", "month", "day", "day_name", "is_weekend"))
STREAM_LATEST = changes.ChangeSpec(
    name="gold_fact_stream", keys=("stream_id",), sequence="stream_timestamp",
    columns=("stream_id", "user_id", "track_id", "date_key", "listen_duration",
             "stream_timestamp"),
    scd_type=1)


# ---------------------------------------------------------------- silver steps

def clean_users(df: DataFrame) -> DataFrame:
    """Silver user cleaning: upper-case names, drop the rescued-data column."""
    return drop_columns(df, [RESCUED]).withColumn("user_name", upper_name("user_name"))


def clean_artists(df: DataFrame) -> DataFrame:
    return drop_columns(df, [RESCUED])


def clean_tracks(df: DataFrame) -> DataFrame:
    """Silver track cleaning: add ``durationFlag`` and replace hyphens in titles."""
    return (drop_columns(df, [RESCUED])
            .withColumn("durationFlag", duration_flag("duration_sec"))
            .withColumn("track_name", replace_hyphens("track_name")))


def clean_dates(df: DataFrame) -> DataFrame:
    return drop_columns(df, [RESCUED])


def clean_streams(df: DataFrame) -> DataFrame:
    return drop_columns(df, [RESCUED])


def with_rescued(df: DataFrame, clean) -> DataFrame:
    """Clean rows as above, but keep the rescued-data column."""
    kept = "_kept"
    return clean(df.withColumnRenamed(RESCUED, kept)).withColumnRenamed(kept, RESCUED)


def silver_users(landed: DataFrame) -> DataFrame:
    """Batch silver users: cleaned, first row ever landed per ``user_id``."""
    return dedup.first_seen(clean_users(landed), ["user_id"], LANDED_AT)


def silver_user_versions(landed: DataFrame) -> DataFrame:
    """Batch silver users keeping every version: first row per (user, change time)."""
    return dedup.first_seen(clean_users(landed), ["user_id", "updated_at"], LANDED_AT)


def silver_artists(landed: DataFrame) -> DataFrame:
    return dedup.first_seen(clean_artists(landed), ["artist_id"], LANDED_AT)


# ------------------------------------------------------------------ gold builds

def gold_user_history(landed_users: DataFrame) -> DataFrame:
    """Type 2 users from all landed rows: names upper-cased, key rule applied."""
    staged = quality.expect_all_or_drop(clean_users(landed_users), USER_RULES)
    return changes.history(quality.expect_all_or_drop(staged, USER_RULES), USER_HISTORY)


def gold_artist_history(landed_artists: DataFrame) -> DataFrame:
    staged = quality.expect_all_or_drop(clean_artists(landed_artists), ARTIST_RULES)
    return changes.history(quality.expect_all_or_drop(staged, ARTIST_RULES), ARTIST_HISTORY)


def gold_track_history(landed_tracks: DataFrame) -> DataFrame:
    return changes.history(clean_tracks(landed_tracks), TRACK_HISTORY)


def gold_date_history(landed_dates: DataFrame) -> DataFrame:
    return changes.history(clean_dates(landed_dates), DATE_HISTORY)


def gold_stream_latest(landed_streams: DataFrame) -> DataFrame:
    return changes.latest_per_key(clean_streams(landed_streams), STREAM_LATEST)


class Gold:
    """Lazily built gold tables over the landed tables of one folder.

    Each property is a DataFrame plan; nothing runs until an action. Reports combine
    them and Catalyst prunes the columns each report does not read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def landed(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    @property
    def users(self) -> DataFrame:
        return gold_user_history(self.landed(tables.USERS))

    @property
    def artists(self) -> DataFrame:
        return gold_artist_history(self.landed(tables.ARTISTS))

    @property
    def tracks(self) -> DataFrame:
        return gold_track_history(self.landed(tables.TRACKS))

    @property
    def dates(self) -> DataFrame:
        return gold_date_history(self.landed(tables.DATES))

    @property
    def streams(self) -> DataFrame:
        return gold_stream_latest(self.landed(tables.STREAMS))

    @property
    def current_tracks(self) -> DataFrame:
        return changes.current(self.tracks)

    @property
    def current_artists(self) -> DataFrame:
        return changes.current(self.artists)

    @property
    def current_dates(self) -> DataFrame:
        return changes.current(self.dates)


# ------------------------------------------------------- jobs over a folder

def upper_user_names(spark: SparkSession, folder: str) -> DataFrame:
    users = tables.read_table(spark, folder, tables.USERS)
    return users.select("user_id", upper_name("user_name").alias("user_name"))


def clean_track_names(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.read_table(spark, folder, tables.TRACKS)
    return t.select("track_id", "updated_at", replace_hyphens("track_name").alias("track_name"))


def duration_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.read_table(spark, folder, tables.TRACKS)
    return t.select("track_id", "duration_sec", duration_flag("duration_sec").alias("durationFlag"))


def validate_emails(spark: SparkSession, folder: str) -> DataFrame:
    u = tables.read_table(spark, folder, tables.USERS)
    return u.select("user_id", "email", is_valid_email("email").alias("is_valid_email"))


def release_years(spark: SparkSession, folder: str) -> DataFrame:
    t = tables.read_table(spark, folder, tables.TRACKS)
    return t.select("track_id", "release_date", release_year("release_date").alias("release_year"))


def fill_track_numeric_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return fill_numeric_nulls(tables.read_table(spark, folder, tables.TRACKS))


def drop_track_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Landed tracks without the rescued-data and explicit columns (absent names ignored)."""
    return drop_columns(tables.read_table(spark, folder, tables.TRACKS), [RESCUED, "explicit"])


def rule_filter_users(spark: SparkSession, folder: str) -> DataFrame:
    return quality.expect_all_or_drop(tables.read_table(spark, folder, tables.USERS), USER_RULES)


def rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Pass / fail counts of each key rule over all landed user and artist rows."""
    users = quality.rule_metrics(tables.read_table(spark, folder, tables.USERS), USER_RULES,
                                 tables.USERS)
    artists = quality.rule_metrics(tables.read_table(spark, folder, tables.ARTISTS),
                                   ARTIST_RULES, tables.ARTISTS)
    return users.unionByName(artists)


def gold_dim_user_history(spark: SparkSession, folder: str) -> DataFrame:
    return Gold(spark, folder).users


def gold_dim_artist_history(spark: SparkSession, folder: str) -> DataFrame:
    return Gold(spark, folder).artists


def gold_dim_track_history(spark: SparkSession, folder: str) -> DataFrame:
    return Gold(spark, folder).tracks


def gold_dim_date_history(spark: SparkSession, folder: str) -> DataFrame:
    return Gold(spark, folder).dates


def gold_fact_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    return Gold(spark, folder).streams
