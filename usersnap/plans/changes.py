"""Jobs that compare snapshots with each other or with the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usersnap import functions as UF
from usersnap.operators import landings as L
from usersnap.operators.changes import compare_sets, day_over_day, versions
from usersnap.operators.clean import clean_users
from usersnap.schema import CLEAN_FIELDS, PAYLOAD_FIELDS
from usersnap.sources.tables import landed_files, stored_users, user_records


def _effective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.effective_records(user_records(spark, tables_dir), landed_files(spark, tables_dir))


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Days with effective landings; one row per landing file, so tiny.
    return L.effective_landings(landed_files(spark, tables_dir)).select("snapshot_day").distinct()


def daily_user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids added, removed or changed between each snapshot day and the previous one."""
    rows = _effective(spark, tables_dir).where(F.col("id").isNotNull())
    first_day = _days(spark, tables_dir).agg(F.min("snapshot_day").alias("snapshot_day"))
    compared = day_over_day(rows, _days(spark, tables_dir), "id", PAYLOAD_FIELDS).join(
        F.broadcast(first_day), "snapshot_day", "left_anti"
    )
    change = (
        F.when(F.col("today") & ~F.col("previous"), "added")
        .when(~F.col("today") & F.col("previous"), "removed")
        .when(F.col("differs"), "changed")
    )
    return compared.select("snapshot_day", "id", change.alias("change")).where(F.col("change").isNotNull())


def daily_user_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot day: ids present, new, lost and kept against the previous snapshot day."""
    days = _days(spark, tables_dir)
    present = _effective(spark, tables_dir).where(F.col("id").isNotNull()).select("snapshot_day", "id")
    flow = day_over_day(present, days, "id", []).groupBy("snapshot_day").agg(
        F.count_if("today").alias("users"),
        F.count_if(F.col("today") & ~F.col("previous")).alias("new_users"),
        F.count_if(~F.col("today") & F.col("previous")).alias("lost_users"),
        F.count_if(F.col("today") & F.col("previous")).alias("kept_users"),
    )
    counts = ["users", "new_users", "lost_users", "kept_users"]
    return (
        F.broadcast(days)
        .join(flow, "snapshot_day", "left")
        .select("snapshot_day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of each first-seen cohort that are present on every later snapshot day.

    One aggregate per id gathers its distinct snapshot days (bounded by the
    calendar); the first is the cohort day. Counting ids per (cohort, day)
    leaves at most days x days rows, which one more aggregate folds into a
    day -> count map per cohort. The grid of (cohort, later snapshot day)
    comes from exploding a date sequence per cohort and keeping snapshot
    days with an equi-join, so there is no cross join and one scan.
    """
    days = _days(spark, tables_dir)
    per_id = (
        _effective(spark, tables_dir)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("snapshot_day")).alias("_days"))
        .select(F.col("_days")[0].alias("cohort_day"), F.explode("_days").alias("snapshot_day"))
    )
    per_cohort = (
        per_id.groupBy("cohort_day", "snapshot_day")
        .agg(F.count(F.lit(1)).alias("present_users"))
        .groupBy("cohort_day")
        .agg(F.map_from_entries(F.collect_list(F.struct("snapshot_day", "present_users"))).alias("_present"))
    )
    # One scalar: the last snapshot day closes every cohort's date sequence.
    last_day = days.agg(F.max("snapshot_day")).first()[0]
    grid = per_cohort.select(
        "cohort_day",
        F.col("_present")[F.col("cohort_day")].alias("cohort_users"),
        F.explode(F.sequence("cohort_day", F.lit(last_day))).alias("snapshot_day"),
        "_present",
    ).join(F.broadcast(days), "snapshot_day")
    return grid.select(
        "cohort_day",
        "snapshot_day",
        "cohort_users",
        F.coalesce(F.col("_present")[F.col("snapshot_day")], F.lit(0)).cast("bigint").alias("present_users"),
    )


def user_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every user's record with validity periods over snapshot days.

    A day's state of an id is its row from the latest-landed landing, then the
    greatest row_in_file (a partial `max_by` per (day, id)).
    """
    rows = _effective(spark, tables_dir).where(F.col("id").isNotNull())
    best = F.max_by(F.struct(*PAYLOAD_FIELDS), F.struct("landed_at", "row_in_file", "landing_id"))
    states = rows.groupBy("snapshot_day", "id").agg(best.alias("_s")).select(
        "snapshot_day", "id", *[F.col(f"_s.{c}").alias(c) for c in PAYLOAD_FIELDS]
    )
    return versions(states, _days(spark, tables_dir), "id", PAYLOAD_FIELDS)


def snapshot_diff_vs_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id as inserted, deleted, updated or unchanged from the stored table to the cleaned latest snapshot."""
    latest = clean_users(L.latest_snapshot(user_records(spark, tables_dir), landed_files(spark, tables_dir)))
    stored = stored_users(spark, tables_dir)
    payload = [c for c in CLEAN_FIELDS if c != "id"]
    compared = compare_sets(
        stored.where(F.col("id").isNotNull()), latest.where(F.col("id").isNotNull()), ["id"], payload
    )
    change = (
        F.when(~F.col("in_left"), "inserted")
        .when(~F.col("in_right"), "deleted")
        .when(F.col("differs"), "updated")
        .otherwise("unchanged")
    )
    return compared.select("id", change.alias("change"))


def ip_validity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an id's IP address turned from valid to invalid or back.

    An id's state on a day is the validity of its row from the latest-landed
    landing, then the greatest row_in_file (a partial `max_by` per (day,
    id)); it is compared with the state on the id's previous snapshot day
    with a row. The window per id holds at most one row per snapshot day.
    """
    rows = _effective(spark, tables_dir).where(F.col("id").isNotNull())
    pick = F.max_by(UF.ip_validity("ip_address"), F.struct("landed_at", "row_in_file", "landing_id"))
    states = rows.groupBy("snapshot_day", "id").agg(pick.alias("ip_validity"))
    previous = F.lag("ip_validity").over(Window.partitionBy("id").orderBy("snapshot_day"))
    return (
        states.withColumn("previous_validity", previous)
        .where(F.col("previous_validity").isNotNull() & (F.col("previous_validity") != F.col("ip_validity")))
        .select("snapshot_day", "id", "previous_validity", "ip_validity")
    )
