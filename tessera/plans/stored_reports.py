"""Reports over stored gold tables, read by their catalog names.

:func:`store` writes DataFrames once as tables of a new database in the shared work area, so a
report reads finished tables however often it needs them, and SQL users find them by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import changes
from tessera.plans import layers, reports
from tessera.plans.adhoc import VIEW_NAMES
from tessera.session import work_dir
from tessera.sources.tables import table_scan


def store(spark: SparkSession, frames: dict[str, DataFrame]) -> dict[str, str]:
    """Write each DataFrame as a table of a new database; returns the full table names."""
    folder = work_dir(spark, "gold")
    database = "gold_" + folder.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{folder}'")
    for name, df in frames.items():
        df.write.saveAsTable(f"{database}.{name}")
    return {name: f"{database}.{name}" for name in frames}


def stored_gold(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Build the named gold tables, store them and read them back by name."""
    gold = layers.Gold(spark, folder)
    stored = store(spark, {name: getattr(gold, VIEW_NAMES[name]) for name in names})
    return {name: table_scan(spark, full) for name, full in stored.items()}


def month_of(time: str) -> Column:
    """First day of the month of a time."""
    return F.trunc(F.col(time).cast("date"), "month")


def reference_counts(child: DataFrame, key: str, parent: DataFrame, child_name: str, parent_name: str) -> DataFrame:
    """One row: how many rows of ``child`` have no ``key``, or one that ``parent`` lacks.

    Rows are counted per key before the join, so a key that many rows share is joined once.
    """
    counted = child.groupBy(key).agg(F.count("*").alias("n"))
    known = parent.select(key).distinct().withColumn("known", F.lit(True))
    missing, unknown = F.col(key).isNull(), F.col(key).isNotNull() & F.col("known").isNull()

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("bigint")

    return counted.join(known, key, "left").agg(
        total(F.lit(True)).alias("child_rows"), total(missing).alias("null_refs"), total(unknown).alias("unknown_refs"),
        F.count(F.when(unknown, F.lit(1))).alias("unknown_keys"),
    ).select(F.lit(child_name).alias("child_table"), F.lit(key).alias("key_column"), F.lit(parent_name).alias("parent_table"), "*")


def gold_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What joins over gold lose: missing and unknown users, tracks, days and artists."""
    gold = stored_gold(spark, folder, list(VIEW_NAMES))
    facts = gold["factstream"]
    return (reference_counts(facts, "user_id", gold["dimuser"], "factstream", "dimuser")
            .unionByName(reference_counts(facts, "track_id", gold["dimtrack"], "factstream", "dimtrack"))
            .unionByName(reference_counts(facts, "date_key", gold["dimdate"], "factstream", "dimdate"))
            .unionByName(reference_counts(changes.current(gold["dimtrack"]), "artist_id", gold["dimartist"], "dimtrack", "dimartist")))


def plan_switches(user_history: DataFrame) -> DataFrame:
    """Moves between subscription plans per month; case and outer spaces of a plan do not matter."""
    before = Window.partitionBy("user_id").orderBy("start_date")  # a user has few versions
    versions = (user_history.select("user_id", "start_date", F.upper(F.trim("subscription_type")).alias("to_plan"))
                .withColumn("from_plan", F.lag("to_plan").over(before))
                .withColumn("earlier", F.lag("start_date").over(before)))
    switched = versions.where(F.col("earlier").isNotNull() & ~F.col("from_plan").eqNullSafe(F.col("to_plan")))
    return switched.groupBy(month_of("start_date").alias("month"), "from_plan", "to_plan").agg(F.count("*").alias("switches"))


def subscription_switches(spark: SparkSession, folder: str) -> DataFrame:
    """How users move between subscription plans each month."""
    return plan_switches(stored_gold(spark, folder, ["dimuser"])["dimuser"])


def monthly_listening(facts: DataFrame, user_history: DataFrame, current_tracks: DataFrame,
                      current_artists: DataFrame) -> DataFrame:
    """Streams, listeners and seconds per month, genre and the plan held at the time.

    Facts are reduced per listener and track before they meet the catalogue, so a viral track
    brings one row for each of its listeners.
    """
    events = reports.streams_with_user_version(facts, user_history, ["track_id", "listen_duration"])
    heard = (events.groupBy(month_of("stream_timestamp").alias("month"), "track_id", "subscription_type", "user_id")
             .agg(F.count("*").alias("streams"), F.sum("listen_duration").alias("seconds")))
    genres = reports.track_artist(current_tracks.select("track_id", "artist_id"), current_artists).select("track_id", "genre")
    keys = ["month", "genre", "subscription_type"]
    listeners = (heard.join(genres, "track_id", "left").groupBy(*keys, "user_id")
                 .agg(F.sum("streams").alias("streams"), F.sum("seconds").alias("seconds")))
    return listeners.groupBy(*keys).agg(
        F.sum("streams").alias("streams"), F.count("user_id").alias("listeners"), F.sum("seconds").alias("listen_seconds"))


def gold_monthly_listening(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregated gold table for reporting, stored and read back by name."""
    gold = layers.Gold(spark, folder)
    result = monthly_listening(gold.streams, gold.users, gold.current_tracks, gold.current_artists)
    return table_scan(spark, store(spark, {"monthly_listening": result})["monthly_listening"])


def listener_retention(facts: DataFrame) -> DataFrame:
    """Share of each month's new listeners who are back in later months.

    A listener is one row with the set of months they listened in, however many streams they have.
    """
    months = (facts.where("user_id is not null").groupBy("user_id")
              .agg(F.collect_set(month_of("stream_timestamp")).alias("months"))
              .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")))
    since = F.months_between("month", "cohort_month").cast("int")
    counted = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("listeners"))
    # Everyone of a cohort listened in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("listeners"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("listeners") / F.col("cohort_size"))


def monthly_listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many listeners come back in the months after their first stream."""
    return listener_retention(layers.Gold(spark, folder).streams)
