"""Jobs that write tables: target creation, insight publication, history, upsert, quarantine."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.operators import landings as L
from usersnap.operators.changes import latest_per_key
from usersnap.functions import ip_validity, parse_date
from usersnap.operators.clean import clean_users
from usersnap.operators.filled import filled_from_history
from usersnap.operators.release import published_groups
from usersnap.operators.report import insight_report
from usersnap.operators.rules import with_reasons
from usersnap.schema import CLEAN_FIELDS, RAW_FIELDS
from usersnap.sources.bucketed import create_bucketed, merge_bucketed, read_bucketed
from usersnap.sources.catalog import declared_columns, ensure_table, replace_rows, table_columns
from usersnap.sources.postgres import copy_line, write_bulk_load
from usersnap.sources.tables import column_rules, landed_files, stored_users, user_records
from usersnap.workspace import fresh_folder, stored

log = logging.getLogger(__name__)

HISTORY_COLUMNS = ["snapshot_day", "file_name", "row_in_file", *CLEAN_FIELDS]


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the nine-column target (declared order, written types) if absent; describe it.

    Creating twice leaves the first table untouched, which the job shows by
    running the creation twice.
    """
    declared = declared_columns(column_rules(spark, tables_dir))
    table = _table_name("users_target")
    location = fresh_folder(spark, "users_target")
    ensure_table(spark, table, declared, location)
    ensure_table(spark, table, declared, location)
    return table_columns(spark, table)


def user_insight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insight report of the stored target, published as a parquet table and read back."""
    report = insight_report(stored_users(spark, tables_dir))
    path = fresh_folder(spark, "insight_report")
    report.write.parquet(path)
    return spark.read.parquet(path)


def write_history_days(days: DataFrame, path: str) -> None:
    """Write cleaned snapshot rows partitioned by snapshot_day, replacing only the days present.

    Dynamic partition overwrite makes reloading a day idempotent and leaves
    all other days alone; a rerun after a failure rewrites the same days.
    The `rebalance` hint clusters rows by day so each task writes few files,
    while adaptive execution splits a day that is too large for one task.
    """
    (
        days.select(*HISTORY_COLUMNS)
        .hint("rebalance", "snapshot_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_day")
        .parquet(path)
    )


def cleaned_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = L.effective_records(user_records(spark, tables_dir), landed_files(spark, tables_dir))
    return clean_users(records)


def snapshot_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every snapshot day into a day-partitioned history, then reload the newest day again."""
    path = fresh_folder(spark, "snapshot_history")
    write_history_days(cleaned_history_rows(spark, tables_dir), path)
    write_history_days(clean_users(L.latest_snapshot(user_records(spark, tables_dir), landed_files(spark, tables_dir))), path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def load_upsert_target(table: DataFrame, path: str) -> None:
    """Store `table` as the first version of the upsert target at `path`."""
    table.select(*CLEAN_FIELDS).write.parquet(f"{path}/version=0")


def read_upsert_target(spark: SparkSession, path: str) -> DataFrame:
    """The target's rows as they stand: of each id those of its newest version, and all rows without id."""
    rows = spark.read.parquet(path)
    newest = rows.where("version > 0").groupBy("id").agg(F.max("version").alias("newest"))
    return rows.join(newest, "id", "left").where("newest IS NULL OR version = newest").select("version", *CLEAN_FIELDS)


def upsert_by_id(spark: SparkSession, snapshot: DataFrame, path: str) -> int:
    """Merge `snapshot` (cleaned rows with landed_at, row_in_file, landing_id) into the target at `path`.

    Per id the row of the latest-landed landing, then greatest row_in_file,
    wins. Only ids whose stored row is missing, repeated or different are
    written, as a new version next to the old ones; files already there are
    never touched. Returns the number of rows written.
    """
    winners = stored(
        latest_per_key(
            snapshot.where(F.col("id").isNotNull()),
            "id",
            order=["landed_at", "row_in_file", "landing_id"],
            keep=CLEAN_FIELDS,
        ).select(*CLEAN_FIELDS),
        "upsert",
    )
    current = read_upsert_target(spark, path)
    same = F.struct(*CLEAN_FIELDS)
    held = stored(current.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), F.first(same).alias("_held")).where("id IS NOT NULL"), "upsert")
    changed = stored(winners.join(held, "id", "left").where(~F.coalesce((F.col("_n") == 1) & F.col("_held").eqNullSafe(same), F.lit(False))).select(*CLEAN_FIELDS), "upsert")
    written = changed.count()
    if written:
        version = spark.read.parquet(path).agg(F.max("version")).first()[0] + 1
        changed.write.mode("append").parquet(f"{path}/version={version}")
    return written


def user_upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored target after merging the cleaned newest snapshot into it by id."""
    path = fresh_folder(spark, "upsert_target")
    load_upsert_target(stored_users(spark, tables_dir), path)
    snapshot = clean_users(L.latest_snapshot(user_records(spark, tables_dir), landed_files(spark, tables_dir)))
    upsert_by_id(spark, snapshot, path)
    return read_upsert_target(spark, path).select(*CLEAN_FIELDS)


def bucketed_user_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored target, kept in buckets by id, after merging the cleaned newest snapshot into it.

    Gives the rows of `user_upsert_by_id`; what is stored is neither shuffled by the merge nor by reading.
    """
    table = _table_name("users_by_id")
    create_bucketed(stored_users(spark, tables_dir), table, fresh_folder(spark, "users_by_id"))
    snapshot = clean_users(L.latest_snapshot(user_records(spark, tables_dir), landed_files(spark, tables_dir)))
    order = ["landed_at", "row_in_file", "landing_id"]
    merge_bucketed(spark, table, latest_per_key(snapshot.where("id is not null"), "id", order=order, keep=CLEAN_FIELDS))
    return read_bucketed(spark, table)


def quarantine_snapshot(snapshot: DataFrame, rules: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Label each raw snapshot row with rule reasons; write accepted rows cleaned, quarantined rows raw with reasons.

    Returns the labels read back from both written tables.
    """
    labelled = with_reasons(snapshot.select("file_name", "row_in_file", *RAW_FIELDS), rules, skip_lengths=("date",))
    labelled = labelled.persist()
    try:
        clean_users(labelled.where("accepted")).select("file_name", "row_in_file", *CLEAN_FIELDS).write.parquet(accepted_path)
        labelled.where("NOT accepted").select("file_name", "row_in_file", *RAW_FIELDS, "reasons").write.parquet(quarantine_path)
    finally:
        labelled.unpersist()
    spark = snapshot.sparkSession
    accepted = spark.read.parquet(accepted_path).select(
        "file_name", "row_in_file", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("reasons")
    )
    rejected = spark.read.parquet(quarantine_path).select("file_name", "row_in_file", F.lit(False).alias("accepted"), "reasons")
    return accepted.unionByName(rejected)


def bad_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the newest snapshot into rows meeting the declared rules and quarantined rows with reasons."""
    snapshot = L.latest_snapshot(user_records(spark, tables_dir), landed_files(spark, tables_dir))
    base = fresh_folder(spark, "quarantine")
    return quarantine_snapshot(snapshot, column_rules(spark, tables_dir), f"{base}/accepted", f"{base}/quarantined")


def purge_departed(spark: SparkSession, path: str, days: int = 30) -> int:
    """Remove users last seen more than `days` days before the newest snapshot from the history at `path`.

    Only older days can hold rows of departed users, and such a row stays if its
    id is seen again within the last `days` days; rows without id go by their own
    day. Newer days are neither rewritten nor joined. Returns the number of rows
    removed; purging again removes none.
    """
    history = spark.read.parquet(path)
    newest = history.agg(F.max("snapshot_day")).first()[0]
    if newest is None:
        return 0
    first_kept = F.date_sub(F.lit(newest), days)
    old = history.where(F.col("snapshot_day") < first_kept)
    present = stored(history.where(F.col("snapshot_day") >= first_kept).select("id").distinct(), "present-ids")
    staying = stored(old.join(present, "id", "left_semi").select(*HISTORY_COLUMNS), "staying-rows")
    before = {r["snapshot_day"]: r["count"] for r in old.groupBy("snapshot_day").count().collect()}  # one row per day
    after = {r["snapshot_day"]: r["count"] for r in staying.groupBy("snapshot_day").count().collect()}
    shrunk = [day for day, rows in before.items() if 0 < after.get(day, 0) < rows]
    if shrunk:
        write_history_days(staying.where(F.col("snapshot_day").isin(shrunk)), path)
    for day in before.keys() - after.keys():
        # A day without any row left is not part of a dynamic overwrite: its partition is replaced by an empty one.
        staying.where("false").drop("snapshot_day").write.mode("overwrite").parquet(f"{path}/snapshot_day={day}")
    return sum(before.values()) - sum(after.values())


def departed_user_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot history after users who left the feed over 30 days ago were removed from it."""
    path = fresh_folder(spark, "snapshot_history")
    write_history_days(cleaned_history_rows(spark, tables_dir), path)
    purge_departed(spark, path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def repaired_dates(users: DataFrame, records: DataFrame) -> DataFrame:
    """`users` with true dates in place of those an older job moved to January, and a `status`.

    That job kept year and day of month. A January date is `repaired` if the
    records with the same id send exactly one date of that year and day of month,
    `ambiguous` if several, `unmatched` if none; other rows are `kept`.
    """
    parts = [F.year("sent").alias("_year"), F.dayofmonth("sent").alias("_day")]
    sent = records.select(F.col("id").alias("_id"), parse_date("date").alias("sent")).where("_id is not null and sent is not null")
    candidates = stored(
        sent.distinct().groupBy("_id", *parts).agg(F.count(F.lit(1)).alias("_dates"), F.min("sent").alias("_sent")), "sent-dates"
    )
    moved = F.month("date") == 1
    same = moved & (F.col("id") == F.col("_id")) & (F.year("date") == F.col("_year")) & (F.dayofmonth("date") == F.col("_day"))
    status = (
        F.when(~F.coalesce(moved, F.lit(False)), "kept")
        .when(F.col("_dates") == 1, "repaired")
        .when(F.col("_dates") > 1, "ambiguous")
        .otherwise("unmatched")
    )
    labelled = users.join(candidates, same, "left").withColumn("status", status)
    date = F.when(F.col("status") == "repaired", F.col("_sent")).otherwise(F.col("date"))
    return labelled.withColumn("date", date).select(*users.columns, "status")


def stored_date_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the dates of the stored table and replace its rows; returns them with what happened to each."""
    table = _table_name("users_target")
    ensure_table(spark, table, declared_columns(column_rules(spark, tables_dir)), fresh_folder(spark, "users_target"))
    replace_rows(stored_users(spark, tables_dir), table)
    repaired = stored(repaired_dates(spark.table(table).select(*CLEAN_FIELDS), user_records(spark, tables_dir)), "repaired-dates")
    replace_rows(repaired, table)
    return repaired


def filled_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned newest snapshot, its gaps filled from earlier deliveries of the same person.

    Replaces the rows of a target table in its declared columns; a snapshot without rows leaves
    the target as it is.
    """
    records, files = user_records(spark, tables_dir), landed_files(spark, tables_dir)
    usable = {c: F.trim(c) != "" for c in ("country", "email", "gender")}
    usable |= {"date": parse_date("date").isNotNull(), "ip_address": ip_validity("ip_address") == "valid"}
    order = ["snapshot_day", "landed_at", "landing_id", "row_in_file"]
    completed = filled_from_history(L.latest_snapshot(records, files), L.effective_records(records, files), ["id", "first_name", "last_name"], usable, order)
    rows = stored(clean_users(completed).select("landing_id", "row_in_file", *CLEAN_FIELDS, "filled"), "filled_snapshot")
    table = _table_name("users_target")
    ensure_table(spark, table, declared_columns(column_rules(spark, tables_dir)), fresh_folder(spark, "users_target"))
    if not rows.isEmpty():
        replace_rows(rows, table)
    return rows


def anonymous_release(spark: SparkSession, tables_dir: str, least_users: int = 5) -> DataFrame:
    """The newest snapshot as counts for outsiders, in groups of at least `least_users` users.

    The number of rows that no group may show is logged.
    """
    latest = L.latest_snapshot(user_records(spark, tables_dir), landed_files(spark, tables_dir))
    plain = {c: F.nullif(F.trim(F.lower(F.col(c))), F.lit("")) for c in ("country", "gender")}
    groups, withheld = published_groups(latest.select(*[v.alias(c) for c, v in plain.items()], parse_date("date").alias("date"), "id"), least_users)
    log.info("rows withheld from the release: %d", withheld)
    return groups


def postgres_bulk_load(spark: SparkSession, tables_dir: str, table: str = "public.users") -> DataFrame:
    """The cleaned newest snapshot as files that PostgreSQL loads in bulk, with the script that does it.

    Returns the lines with the landing and place of their records. Without records nothing is written.
    """
    latest = clean_users(L.latest_snapshot(user_records(spark, tables_dir), landed_files(spark, tables_dir)))
    lines = latest.select("landing_id", "row_in_file", copy_line(CLEAN_FIELDS).alias("line"))
    folder = fresh_folder(spark, "postgres_load")
    if write_bulk_load(lines, table, [(c, "date" if c == "date" else "text") for c in CLEAN_FIELDS], folder):
        log.info("bulk load for %s written to %s", table, folder)
    return lines
