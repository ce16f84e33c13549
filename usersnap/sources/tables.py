"""Access to the project's parquet tables.

Each table is one parquet dataset ``<tables_dir>/<name>.parquet``. Reading
through `spark.read.parquet` keeps filter pushdown and column pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USER_RECORDS = "user_records"
LANDED_FILES = "landed_files"
STORED_USERS = "stored_users"
COLUMN_RULES = "column_rules"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the project table `name` from `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_RECORDS)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_FILES)


def stored_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STORED_USERS)


def column_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COLUMN_RULES)
