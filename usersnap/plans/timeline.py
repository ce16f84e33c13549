"""The log of every version of each day's insight report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.functions import normalize_country
from usersnap.operators.timeline import arrivals, report_versions
from usersnap.sources.tables import landed_files, user_records
from usersnap.workspace import fresh_folder, stored

LOG_COLUMNS = "landing_id bigint, snapshot_day date, facts array<struct<section string, extreme string, position bigint, label string, value bigint>>, landed_on date"


def extend_report_log(records: DataFrame, landed: DataFrame, path: str) -> int:
    """Add the report versions of all arrivals that the log at `path` lacks; returns how many arrivals it wrote.

    The log is partitioned by the date on which files landed. A date with an
    arrival that is not logged is written as a whole and replaces its partition,
    so a run that stopped halfway can be repeated: no version is lost or
    doubled. An arrival without records is logged without facts. Only records
    of snapshot days with new arrivals are read.
    """
    spark = landed.sparkSession
    every = stored(arrivals(landed).withColumn("landed_on", F.to_date("landed_at")), "arrivals")
    # The first write, of no rows, makes the folder readable.
    spark.createDataFrame([], LOG_COLUMNS).write.mode("append").parquet(path)
    logged = spark.read.schema(LOG_COLUMNS).parquet(path).select("landing_id")
    dates = every.join(logged, "landing_id", "left_anti").select("landed_on").distinct()
    pending = stored(every.join(dates, "landed_on", "left_semi"), "arrivals")
    n_pending = pending.count()
    if n_pending:
        landings = every.join(pending.select("snapshot_day").distinct(), "snapshot_day", "left_semi")
        versions = report_versions(records.withColumn("country", normalize_country("country")), landings)
        rows = pending.select("landing_id", "snapshot_day", "landed_on").join(versions, "landing_id", "left")
        (
            rows.select("landing_id", "snapshot_day", "facts", "landed_on")
            .hint("rebalance", "landed_on")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("landed_on")
            .parquet(path)
        )
    return n_pending


def read_report_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per arrival and fact of the log at `path`."""
    return spark.read.schema(LOG_COLUMNS).parquet(path).select("landing_id", "snapshot_day", F.inline("facts"))


def report_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each day's insight report, logged as files arrive and correct earlier ones.

    The log is filled in two runs, for the files that had landed by half of the
    time and then for all: the second one goes on where the first one ended.
    """
    path = fresh_folder(spark, "report_log")
    records, landed = user_records(spark, tables_dir), landed_files(spark, tables_dir)
    half = landed.select(F.timestamp_micros(F.floor((F.min(F.unix_micros("landed_at")) + F.max(F.unix_micros("landed_at"))) / 2)).alias("half"))
    extend_report_log(records, landed.join(F.broadcast(half), F.col("landed_at") <= F.col("half"), "left_semi"), path)
    extend_report_log(records, landed, path)
    return read_report_log(spark, path)
