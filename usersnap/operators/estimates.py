"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1 % gives estimates well inside
# a 5 % error band, with a sketch of a few kilobytes per group.
DISTINCT_RSD = 0.01

# Items the frequent-items sketch tracks. Its counts are off by at most about
# 3.5 / (0.75 * HEAVY_ITEMS_TRACKED) of all rows, well under 0.1 %.
HEAVY_ITEMS_TRACKED = 8192


def approx_distinct(df: DataFrame, column: str, by: Sequence[str] = (), name: str = "approx_users") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values, per `by` group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd=DISTINCT_RSD).cast("double").alias(name))


def heavy_hitters(df: DataFrame, key: Column, name: str, min_share: float, share_error: float) -> DataFrame:
    """Keys holding at least `min_share` of all rows, with approximate shares.

    A mergeable frequent-items sketch (`approx_top_k`) runs as a partial
    aggregate, so only per-partition sketches are shuffled, whatever the skew.
    NULL is a key of its own. Keys are kept from `min_share - share_error`
    up; the sketch's error is far below `share_error`, so every key at or
    above `min_share` is kept and none below `min_share - 2 * share_error`.
    """
    keep_from = min_share - share_error
    most = int(1 / keep_from) + 1
    sketch = df.select(key.alias("_k")).agg(
        F.expr(f"approx_top_k(_k, {most}, {HEAVY_ITEMS_TRACKED})").alias("_top"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return (
        sketch.select(F.inline("_top"), "_rows")
        .select(F.col("item").alias(name), (F.col("count") / F.col("_rows")).alias("approx_share"))
        .where(F.col("approx_share") >= keep_from)
    )


def sampled_shares(df: DataFrame, key: Column, name: str, fraction: float, seed: int) -> DataFrame:
    """Each key's share of a Bernoulli sample of the rows, with the sample counts.

    Sampling happens inside each scan task and the aggregate runs on the
    sample only; shares are estimates of the full-data shares, with the
    binomial standard error sqrt(p (1 - p) / n) of a sample of n rows. The
    closing window runs over the per-key counts, one row per key.
    """
    sample = df.select(key.alias(name)).sample(withReplacement=False, fraction=fraction, seed=seed)
    per_key = sample.groupBy(name).agg(F.count(F.lit(1)).alias("sampled_rows"))
    total = F.sum("sampled_rows").over(Window.partitionBy())
    share = F.col("sampled_rows") / F.col("_n")
    return (
        per_key.withColumn("_n", total)
        .withColumn("approx_share", share)
        .withColumn("standard_error", F.sqrt(share * (1 - share) / F.col("_n")))
        .drop("_n")
    )
