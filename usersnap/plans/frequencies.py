"""Aggregate jobs over every landed record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usersnap import functions as UF
from usersnap.operators import frequency as freq_ops
from usersnap.sources.tables import user_records


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL id texts."""
    return user_records(spark, tables_dir).agg(F.count_distinct("id").alias("users"))


def _countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freq_ops.frequency(user_records(spark, tables_dir), UF.normalize_country("country"), "country", "freq")


def _domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freq_ops.frequency(user_records(spark, tables_dir), UF.email_domain("email"), "email_domain", "count")


def country_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per cleaned country (NULL a group of its own)."""
    return _countries(spark, tables_dir)


def email_domain_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per e-mail domain label ('' and NULL are separate groups)."""
    return _domains(spark, tables_dir)


def country_frequency_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country frequencies with their 0-based place in descending order."""
    return freq_ops.ranked(_countries(spark, tables_dir), "country", "freq")


def country_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and least frequent cleaned country."""
    return freq_ops.extremes(_countries(spark, tables_dir), "country", "freq")


def email_domain_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most and least frequent e-mail domain label."""
    return freq_ops.extremes(_domains(spark, tables_dir), "email_domain", "count")


def top_k_countries(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The `k` most frequent cleaned countries."""
    return freq_ops.top_k(_countries(spark, tables_dir), "country", "freq", k)


def top_k_email_domains(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The `k` most frequent e-mail domain labels."""
    return freq_ops.top_k(_domains(spark, tables_dir), "email_domain", "count", k)


def gender_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct users per gender label as sent."""
    return user_records(spark, tables_dir).groupBy("gender").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("users")
    )


def country_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct users per cleaned country."""
    return (
        user_records(spark, tables_dir)
        .groupBy(UF.normalize_country("country").alias("country"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("users"))
    )


def email_domain_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent domain label of each country (ties: smallest label).

    Counts per (country, domain) first, then one more aggregate per country
    picks the best pair by the min of (-rows, domain) and sums the rows.
    """
    pairs = (
        user_records(spark, tables_dir)
        .select(UF.normalize_country("country").alias("country"), UF.email_domain("email").alias("email_domain"))
        .where("country IS NOT NULL AND email_domain IS NOT NULL AND email_domain <> ''")
        .groupBy("country", "email_domain")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    best = F.min(F.struct((-F.col("rows")).alias("neg"), F.col("email_domain").alias("d"), F.col("rows").alias("r")))
    return pairs.groupBy("country").agg(best.alias("_best"), F.sum("rows").alias("country_rows")).select(
        "country", F.col("_best.d").alias("email_domain"), F.col("_best.r").alias("rows"), "country_rows"
    )


def country_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country key, each raw spelling sent, its rows and the number of spellings.

    The spelling counts are aggregated first; the number of spellings per key
    is a window over that small table (one row per distinct spelling).
    """
    spellings = (
        user_records(spark, tables_dir)
        .select(UF.country_key("country").alias("country_key"), F.col("country").alias("spelling"))
        .where("country_key IS NOT NULL AND country_key <> ''")
        .groupBy("country_key", "spelling")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return spellings.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("country_key")))


def ip_validity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid and invalid IP rows, and the invalid share per cleaned country."""
    valid = UF.ip_validity("ip_address") == "valid"
    return (
        user_records(spark, tables_dir)
        .groupBy(UF.normalize_country("country").alias("country"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(valid).alias("valid_rows"),
            F.count_if(~valid).alias("invalid_rows"),
        )
        .withColumn("invalid_share", F.col("invalid_rows") / F.col("rows"))
    )


def shared_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail keys used by two or more distinct ids across all records."""
    return (
        user_records(spark, tables_dir)
        .where(F.col("id").isNotNull())
        .select(UF.email_key("email").alias("email_key"), "id")
        .where(F.col("email_key").isNotNull())
        .groupBy("email_key")
        .agg(F.count_distinct("id").alias("users"))
        .where("users >= 2")
    )
