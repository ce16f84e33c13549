"""Jobs over snapshot days: the records of effective landings, per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usersnap import functions as UF
from usersnap.operators import landings as L
from usersnap.operators.changes import latest_per_key
from usersnap.operators.clean import clean_users
from usersnap.operators.frequency import frequency
from usersnap.operators.report import insight_report
from usersnap.schema import CLEAN_FIELDS, PAYLOAD_FIELDS, RAW_FIELDS
from usersnap.sources.tables import landed_files, user_records


def _effective(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.effective_records(user_records(spark, tables_dir), landed_files(spark, tables_dir))


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_snapshot(user_records(spark, tables_dir), landed_files(spark, tables_dir))


def country_frequency_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cleaned country and snapshot day."""
    return frequency(_effective(spark, tables_dir), UF.normalize_country("country"), "country", "freq", by=["snapshot_day"])


def email_domain_frequency_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per e-mail domain label and snapshot day."""
    return frequency(_effective(spark, tables_dir), UF.email_domain("email"), "email_domain", "count", by=["snapshot_day"])


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids and rows per snapshot day."""
    return _effective(spark, tables_dir).groupBy("snapshot_day").agg(
        F.count_distinct("id").alias("users"), F.count(F.lit(1)).alias("rows")
    )


def shared_ip_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid IP addresses used by two or more ids on the same snapshot day."""
    return (
        _effective(spark, tables_dir)
        .where(F.col("id").isNotNull() & (UF.ip_validity("ip_address") == "valid"))
        .groupBy("snapshot_day", "ip_address")
        .agg(F.count_distinct("id").alias("users"))
        .where("users >= 2")
    )


def ip_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per snapshot day and kind of IP address."""
    return frequency(_effective(spark, tables_dir), UF.ip_kind("ip_address"), "ip_kind", "rows", by=["snapshot_day"])


def snapshot_volume_anomalies(spark: SparkSession, tables_dir: str, window_days: int = 7, tolerance: float = 0.2) -> DataFrame:
    """Days whose row count is off the mean of the previous `window_days` snapshot days by more than `tolerance`.

    The per-day counts are one row per calendar day, so the ordered window
    over them runs on a tiny table.
    """
    per_day = _effective(spark, tables_dir).groupBy("snapshot_day").agg(F.count(F.lit(1)).alias("rows"))
    trailing = Window.orderBy("snapshot_day").rowsBetween(-window_days, -1)
    with_mean = per_day.withColumn(
        "trailing_mean",
        F.when(F.count(F.lit(1)).over(trailing) == window_days, F.avg("rows").over(trailing)),
    )
    off = (F.col("rows") < (1 - tolerance) * F.col("trailing_mean")) | (F.col("rows") > (1 + tolerance) * F.col("trailing_mean"))
    return with_mean.withColumn("anomalous", F.coalesce(off, F.lit(False))).select(
        "snapshot_day", "rows", "trailing_mean", "anomalous"
    )


def daily_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insight report of every snapshot day's cleaned snapshot."""
    cleaned = _effective(spark, tables_dir).withColumn("country", UF.normalize_country("country"))
    return insight_report(cleaned, by=["snapshot_day"])


def latest_record_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's most recent cleaned record: greatest day, then landed_at, then row_in_file."""
    rows = _effective(spark, tables_dir).where(F.col("id").isNotNull())
    latest = latest_per_key(
        rows,
        "id",
        order=["snapshot_day", "landed_at", "row_in_file", "landing_id"],
        keep=["snapshot_day", *RAW_FIELDS],
    )
    return clean_users(latest).select("snapshot_day", *CLEAN_FIELDS)


def deduplicated_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned latest snapshot with exact repeats removed (NULL equal to NULL)."""
    return clean_users(_latest(spark, tables_dir)).select(*CLEAN_FIELDS).distinct()


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot day, ids on two or more rows and how many distinct records they carry.

    Two aggregation levels instead of a distinct count over a tuple: first
    per (day, id, record), then per (day, id). Grouping treats NULLs as equal
    and both levels combine map-side.
    """
    records = (
        _effective(spark, tables_dir)
        .where(F.col("id").isNotNull())
        .groupBy("snapshot_day", "id", *PAYLOAD_FIELDS)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        records.groupBy("snapshot_day", "id")
        .agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_records"))
        .where("rows >= 2")
    )


def id_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot day, rows and distinct id texts by kind of id (canonical, padded, overflow, ...)."""
    return (
        _effective(spark, tables_dir)
        .groupBy("snapshot_day", UF.id_kind("id").alias("id_kind"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))
    )


def complete_daily_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's full cleaned snapshot; a shard without a good file keeps its last good delivery.

    A shard is a file's name without its retry suffix. Its good files of one day
    serve every snapshot day until the shard's next day with good files.
    """
    records, files = user_records(spark, tables_dir), landed_files(spark, tables_dir)
    good = L.effective_landings(files).join(records.select("landing_id").distinct(), "landing_id", "left_semi")
    shard = F.regexp_replace(F.substring_index("file_name", "/", -1), r"-retry[0-9]+(?=\.json\z)", "")
    deliveries = good.select("landing_id", "file_name", F.col("snapshot_day").alias("source_day"), shard.alias("shard"))
    days = files.select("snapshot_day").distinct()
    # One scalar: the last snapshot day closes every shard's newest delivery.
    last_day = days.agg(F.max("snapshot_day")).first()[0]
    in_order = Window.partitionBy("shard").orderBy("source_day")
    until = F.coalesce(F.date_sub(F.lead("source_day").over(in_order), 1), F.lit(last_day).cast("date"))
    served = deliveries.select("shard", "source_day").distinct().withColumn("until", until)
    served = served.select("shard", "source_day", F.explode(F.sequence("source_day", "until")).alias("snapshot_day"))
    served = served.join(F.broadcast(days), "snapshot_day", "left_semi")
    used = deliveries.join(served, ["shard", "source_day"]).select("landing_id", "file_name", "source_day", "snapshot_day")
    return clean_users(records.join(used, "landing_id")).select("snapshot_day", "source_day", "file_name", "row_in_file", *CLEAN_FIELDS)


def report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact of a day's insight report as published that night and as it stands after late and corrected files.

    The published report knows the files that landed before the next day, 00:00
    UTC. A file's records count for each report that the file belongs to.
    """
    files = landed_files(spark, tables_dir)
    in_time = F.unix_micros("landed_at") < (F.unix_date("snapshot_day") + 1).cast("bigint") * 86_400_000_000
    published = L.effective_landings(files.where(in_time)).withColumn("edition", F.lit("published"))
    landings = published.unionByName(L.effective_landings(files).withColumn("edition", F.lit("final")))
    rows = user_records(spark, tables_dir).join(landings.select("landing_id", "snapshot_day", "edition"), "landing_id")
    facts = insight_report(rows.withColumn("country", UF.normalize_country("country")), by=["snapshot_day", "edition"], reports=landings)
    parts = ["label", "position", "value"]
    sides = [
        F.max(F.when(F.col("edition") == edition, F.col(part))).alias(f"{edition}_{part}")
        for edition in ("published", "final")
        for part in parts
    ]
    differs = [~F.col(f"published_{part}").eqNullSafe(F.col(f"final_{part}")) for part in parts]
    return facts.groupBy("snapshot_day", "section", "extreme").agg(*sides).withColumn("corrected", differs[0] | differs[1] | differs[2])
