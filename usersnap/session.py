"""Session settings the jobs are written for.

The jobs leave physical choices to Spark: adaptive execution coalesces
small shuffle partitions, splits skewed join partitions and turns joins
into broadcasts when a side turns out small at run time. These settings
make that explicit for a large cluster; apply them with `configure` on a
builder or `apply` on a running session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Sized for wide clusters: many initial shuffle partitions that adaptive
# execution coalesces to about `advisoryPartitionSizeInBytes` each, scan
# splits of 256 MB, and skew handling for joins on heavy keys.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Add the recommended settings (and `overrides`) to a session builder."""
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def apply(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set the recommended runtime SQL settings on a running session."""
    for key, value in {**RECOMMENDED, **(overrides or {})}.items():
        spark.conf.set(key, value)
