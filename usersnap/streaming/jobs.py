"""Streaming jobs: snapshot refresh, history, running counts, late-cutoff daily users.

Batch writers are idempotent per batch id: a batch that runs again after a
failure rewrites exactly the partitions it wrote the first time (dynamic
partition overwrite on ``batch_id``), so no row is added twice, and nothing
is written for a batch before its files are fully parsed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from usersnap.operators.clean import clean_users
from usersnap.operators.report import insight_report
from usersnap.schema import CLEAN_FIELDS
from usersnap.streaming.source import DEFAULT_FILES_PER_TRIGGER, landed_records, landing_stream, parsed_landings, zero_byte_files

HISTORY_COLUMNS = ["snapshot_day", "file_name", "row_in_file", *CLEAN_FIELDS]


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: list[str]) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .parquet(path)
    )


def _rejected() -> Column:
    """The rejected files of a batch with their reasons: an aggregate no longer than the batch's list of files."""
    file = F.struct("file_name", F.unix_date("snapshot_day").alias("day"), F.unix_micros("landed_at").alias("micros"), F.col("status").alias("reason"))
    return F.collect_list(F.when(F.col("status") != "accepted", file)).alias("rejected")


def _record_rejected(spark: SparkSession, files: list, path: str, batch_id: int) -> None:
    if not files:
        return
    rows = spark.createDataFrame([tuple(f) for f in files], "file_name string, day int, micros long, reason string").select(
        "file_name", F.date_from_unix_date("day").alias("snapshot_day"), F.timestamp_micros("micros").alias("landed_at"), "reason"
    )
    _write_batch_partition(rows, path, batch_id, [])


def _record_zero_byte(spark: SparkSession, landing_root: str, path: str) -> None:
    """Record landed files without content, which no batch ever sees, unless they are recorded already."""
    new = zero_byte_files(spark, landing_root).join(rejected_files(spark, path).select("file_name"), "file_name", "left_anti")
    rows = new.select("file_name", "snapshot_day", "landed_at", F.lit("empty").alias("reason"), F.lit(-1).alias("batch_id"))
    if not rows.isEmpty():
        rows.write.mode("append").partitionBy("batch_id").parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_snapshot_refresh(
    spark: SparkSession,
    landing_root: str,
    target: str,
    rejected: str,
    checkpoint: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    report: str | None = None,
) -> None:
    """Keep `target` equal to the accepted files of the newest snapshot day seen so far.

    Per batch: files are classified first (rejected ones are recorded with
    their reason); then the batch's files of its newest day are read again and
    written as the batch's own (day, batch) partition, unless an even newer
    day is already in the target (older days are not applied). Nothing is
    ever deleted: the target as read (`read_target`) is the newest day
    present, so a newer day replaces the older one the moment its write
    commits, and a batch that runs again rewrites only its own partition.
    With `report`, every batch that changes the target also publishes the
    insight report of the new target there (as its own batch partition; see
    `read_report`). Runs until the files available now are processed; call
    again to resume.
    """

    # The target's newest day, read once per run and kept up to date by the batches.
    state = {"current": _read(spark, target, HISTORY_SCHEMA).agg(F.max("snapshot_day")).first()[0]}

    def refresh(batch: DataFrame, batch_id: int) -> None:
        accepted_day = F.when(F.col("status") == "accepted", F.col("snapshot_day"))
        summary = parsed_landings(batch).agg(F.max(accepted_day).alias("newest"), _rejected()).first()
        _record_rejected(spark, summary["rejected"], rejected, batch_id)
        newest, current = summary["newest"], state["current"]
        if newest is None or (current is not None and newest < current):
            return
        # Parsing one day's files again takes less time than keeping the records of all days.
        rows = clean_users(landed_records(parsed_landings(batch.where(F.col("snapshot_day") == F.lit(newest)))))
        _write_batch_partition(rows.select(*HISTORY_COLUMNS), target, batch_id, ["snapshot_day"])
        state["current"] = newest
        if report is not None:
            _write_batch_partition(insight_report(read_target(spark, target)), report, batch_id, [])

    stream = landing_stream(spark, landing_root, max_files_per_trigger=max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(refresh), checkpoint)
    _record_zero_byte(spark, landing_root, rejected)


HISTORY_SCHEMA = (
    "snapshot_day date, file_name string, row_in_file int, country string, date date, email string, "
    "first_name string, gender string, id string, ip_address string, last_name string, ip_validity string, batch_id int"
)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The refreshed target: rows of the newest snapshot day present (file_name, row_in_file, cleaned columns).

    The day is a partition column, so the filter prunes every other day's files.
    """
    written = _read(spark, target, HISTORY_SCHEMA)
    newest = written.agg(F.max("snapshot_day")).first()[0]
    return written.where(F.col("snapshot_day") == F.lit(newest)).select("file_name", "row_in_file", *CLEAN_FIELDS)


REPORT_SCHEMA = "section string, extreme string, position bigint, label string, value bigint, batch_id int"


def read_report(spark: SparkSession, report: str) -> DataFrame:
    """The insight report published by the latest batch that changed the target."""
    published = _read(spark, report, REPORT_SCHEMA)
    latest = published.agg(F.max("batch_id")).first()[0]
    return published.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def run_snapshot_history(
    spark: SparkSession,
    landing_root: str,
    history: str,
    rejected: str,
    checkpoint: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> None:
    """Append each new file's cleaned records to `history` exactly once (partitioned by day and batch).

    The files are parsed as they are written; the same pass notes the rejected ones.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        parsed = parsed_landings(batch).observe(seen, _rejected())
        rows = clean_users(landed_records(parsed)).select(*HISTORY_COLUMNS)
        _write_batch_partition(rows, history, batch_id, ["snapshot_day"])
        _record_rejected(spark, seen.get["rejected"], rejected, batch_id)

    stream = landing_stream(spark, landing_root, max_files_per_trigger=max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(append), checkpoint)
    _record_zero_byte(spark, landing_root, rejected)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Every row appended to the history so far."""
    return _read(spark, history, HISTORY_SCHEMA).select(*HISTORY_COLUMNS)


def run_country_counts(spark: SparkSession, landing_root: str, counts: str, checkpoint: str) -> None:
    """Running rows per cleaned country; the state store keeps the counts across restarts.

    A streaming aggregation in complete mode: the result has one row per
    country, and each batch publishes the whole (small) table as its own
    ``batch_id`` partition, so a reader never sees a half-written table and a
    rerun batch rewrites only its own partition.
    """
    stream = landing_stream(spark, landing_root)
    per_country = clean_users(landed_records(parsed_landings(stream))).groupBy("country").agg(F.count(F.lit(1)).alias("freq"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, counts, batch_id, [])

    _run(per_country.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def read_country_counts(spark: SparkSession, counts: str) -> DataFrame:
    """The counts published by the latest batch."""
    published = _read(spark, counts, "country string, freq bigint, batch_id int")
    latest = published.agg(F.max("batch_id")).first()[0]
    return published.where(F.col("batch_id") == F.lit(latest)).select("country", "freq")


MICROS_PER_DAY = 86_400_000_000


def _deadline_micros(day_col, allowance_days: int):
    # 00:00 UTC of day + allowance, as microseconds since the epoch.
    return (F.unix_date(day_col) + allowance_days).cast("bigint") * MICROS_PER_DAY


def run_daily_users_late_cutoff(
    spark: SparkSession,
    landing_root: str,
    out: str,
    checkpoint: str,
    allowance_days: int = 3,
) -> None:
    """Distinct users per snapshot day from files landing before day + `allowance_days`, 00:00 UTC.

    Per batch: late files are recorded under ``dropped``; counted files go
    to ``files`` and their distinct (day, id) pairs to ``pairs``, partitioned
    by day. Then every day whose allowance has passed by the newest arrival
    so far, and that was not emitted yet, is emitted once under ``emitted``:
    the due days come from the small ``files`` table, and only their
    partitions of ``pairs`` are read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_landings(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = parsed.where(F.col("status") == "accepted")
            counted = F.unix_micros("landed_at") < _deadline_micros(F.col("snapshot_day"), allowance_days)
            _write_batch_partition(accepted.where(~counted).select("file_name", "snapshot_day", "landed_at"), f"{out}/dropped", batch_id, [])
            kept = accepted.where(counted)
            _write_batch_partition(kept.select("snapshot_day", "file_name", "landed_at"), f"{out}/files", batch_id, [])
            pairs = landed_records(kept).where(F.col("id").isNotNull()).select("snapshot_day", "id").distinct()
            _write_batch_partition(pairs, f"{out}/pairs", batch_id, ["snapshot_day"])
        finally:
            parsed.unpersist()
        now = batch.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        if now is not None:
            emit_due_days(spark, out, now, allowance_days, batch_id)

    stream = landing_stream(spark, landing_root)
    _run(stream.writeStream.foreachBatch(handle), checkpoint)


PAIRS_SCHEMA = "id string, snapshot_day date, batch_id int"
FILES_SCHEMA = "snapshot_day date, file_name string, landed_at timestamp, batch_id int"
TOTALS_SCHEMA = "snapshot_day date, users bigint, files bigint, batch_id int"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _day_totals(spark: SparkSession, out: str, days: list | None = None) -> DataFrame:
    """Distinct users and counted files per day, for `days` only when given (partition pruning)."""
    pairs = _read(spark, f"{out}/pairs", PAIRS_SCHEMA)
    files = _read(spark, f"{out}/files", FILES_SCHEMA)
    if days is not None:
        pairs = pairs.where(F.col("snapshot_day").isin(days))
        files = files.where(F.col("snapshot_day").isin(days))
    users = pairs.groupBy("snapshot_day").agg(F.count_distinct("id").alias("users"))
    per_day = files.groupBy("snapshot_day").agg(F.count_distinct("file_name").alias("files"))
    return per_day.join(users, "snapshot_day", "left").select(
        "snapshot_day", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), "files"
    )


def emit_due_days(spark: SparkSession, out: str, now_micros: int, allowance_days: int, batch_id: int) -> None:
    """Emit, once, every day whose allowance ended by `now_micros` (an arrival time).

    The candidate days are one row per calendar day, so they are collected
    to name the day partitions to read.
    """
    done = _read(spark, f"{out}/emitted", TOTALS_SCHEMA).select("snapshot_day")
    due = (
        _read(spark, f"{out}/files", FILES_SCHEMA)
        .select("snapshot_day")
        .distinct()
        .where(_deadline_micros(F.col("snapshot_day"), allowance_days) <= F.lit(now_micros))
        .join(done, "snapshot_day", "left_anti")
    )
    days = [r["snapshot_day"] for r in due.collect()]
    if days:
        _write_batch_partition(_day_totals(spark, out, days), f"{out}/emitted", batch_id, [])


def emitted_days(spark: SparkSession, out: str) -> DataFrame:
    """Days already emitted because their allowance had passed."""
    return _read(spark, f"{out}/emitted", TOTALS_SCHEMA).drop("batch_id")


def daily_users_result(spark: SparkSession, out: str) -> DataFrame:
    """Users and files of every day with a counted file, emitted or still within its allowance."""
    return _day_totals(spark, out)


REJECTED_SCHEMA = "file_name string, snapshot_day date, landed_at timestamp, reason string, batch_id int"


def rejected_files(spark: SparkSession, rejected: str) -> DataFrame:
    """Files a streaming job refused, with the reason (empty or malformed)."""
    return _read(spark, rejected, REJECTED_SCHEMA).drop("batch_id")
