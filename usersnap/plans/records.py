"""Row-level jobs: one output row per landed user record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap import functions as UF
from usersnap.operators.clean import clean_users as clean
from usersnap.schema import CLEAN_FIELDS
from usersnap.sources.tables import user_records

KEY = ["landing_id", "row_in_file"]


def normalize_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent country beside its title-cased form."""
    return user_records(spark, tables_dir).select(
        *KEY, F.col("country").alias("country_raw"), UF.normalize_country("country").alias("country_clean")
    )


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent date text beside its dd/MM/yyyy reading (NULL when not a real date)."""
    return user_records(spark, tables_dir).select(
        *KEY, F.col("date").alias("date_raw"), UF.parse_date("date").alias("date_clean")
    )


def parse_date_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent date text beside the legacy reading that took the month as minutes."""
    return user_records(spark, tables_dir).select(
        *KEY, F.col("date").alias("date_raw"), UF.parse_date_legacy("date").alias("date_legacy")
    )


def ip_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sent IP address with its 'valid' / 'invalid' label."""
    return user_records(spark, tables_dir).select(*KEY, "ip_address", UF.ip_validity("ip_address").alias("ip_validity"))


def email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sent e-mail with its first domain label."""
    return user_records(spark, tables_dir).select(*KEY, "email", UF.email_domain("email").alias("email_domain"))


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record cleaned; row count unchanged."""
    return clean(user_records(spark, tables_dir)).select(*KEY, *CLEAN_FIELDS)


def preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first `rows` cleaned records by (landing_id, row_in_file).

    Sorting before the limit makes the preview repeatable; the planner turns
    it into a per-partition top-k.
    """
    return clean_users(spark, tables_dir).orderBy(*KEY).limit(rows)
