"""Landings: which landed files count, and the records they carry.

A landing is one downloaded file. Only landings whose records were parsed
(`layout` set) carry rows, and when a path was written more than once only
its latest landing counts: that is the *effective* landing of the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LANDING_COLUMNS = ["landing_id", "file_name", "snapshot_day", "landed_at"]


def effective_landings(landed_files: DataFrame) -> DataFrame:
    """Parsed landings, keeping only the latest landed_at of each file_name.

    The landing catalogue has one row per file, so the window over file_name
    is small; ties on landed_at fall back to the larger landing_id.
    """
    latest_first = Window.partitionBy("file_name").orderBy(F.col("landed_at").desc(), F.col("landing_id").desc())
    return (
        landed_files.where(F.col("layout").isNotNull())
        .withColumn("_rank", F.row_number().over(latest_first))
        .where("_rank = 1")
        .select(*LANDING_COLUMNS, "layout")
    )


def loadable_landings(landed_files: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Landings that are not in the quarantine (an anti-join on landing_id)."""
    return landed_files.join(quarantine.select("landing_id"), "landing_id", "left_anti")


def records_of(user_records: DataFrame, landings: DataFrame) -> DataFrame:
    """Attach snapshot_day, file_name and landed_at to the records of `landings`.

    The landing side is one row per file: Spark broadcasts it by its size, so
    the records are not shuffled for this join.
    """
    return user_records.join(landings.select(*LANDING_COLUMNS), "landing_id", "inner")


def effective_records(user_records: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Records of every effective landing, with their landing's attributes."""
    return records_of(user_records, effective_landings(landed_files))


def latest_snapshot(user_records: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Records of the effective landings of the greatest snapshot_day; the day comes from the landings alone."""
    landings = effective_landings(landed_files)
    last_day = landings.agg(F.max("snapshot_day").alias("snapshot_day"))
    return records_of(user_records, landings.join(F.broadcast(last_day), "snapshot_day", "left_semi"))
