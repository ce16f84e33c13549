"""Group frequencies, their order, extremes and top-k.

Order of groups everywhere: count descending, then key ascending by code
point (Spark compares strings as UTF-8 bytes, which is code-point order),
NULL key last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usersnap.workspace import checkpointed


def frequency(df: DataFrame, key: Column | str, key_name: str, count_name: str = "freq", by: Sequence[str] = ()) -> DataFrame:
    """Rows per key (NULL is a group of its own), optionally per `by` columns.

    A hash aggregate with a map-side partial count: a heavy key costs one
    partial row per input partition, so skew never reaches one reducer.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return df.groupBy(*by, key_col.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))


def group_order(key: str, count: str) -> list[Column]:
    """Sort expressions of the canonical group order."""
    return [F.col(count).desc(), F.col(key).asc_nulls_last()]


def _order_struct(key: str, count: str) -> Column:
    # Ascending order of this struct is the canonical group order.
    return F.struct(
        (-F.col(count)).alias("neg_count"),
        F.col(key).isNull().alias("key_is_null"),
        F.col(key).alias("key"),
        F.col(count).alias("count"),
    )


def extremes(freq: DataFrame, key: str, count: str, by: Sequence[str] = ()) -> DataFrame:
    """First ('top', position 0) and last ('bottom', position groups-1) group.

    One aggregate of min and max of an order struct plus a group count: no
    global sort and nothing collected. A single group yields both rows for it;
    no groups yields no rows. Independent of the input's partitioning.
    """
    order = _order_struct(key, count)
    summary = freq.groupBy(*by).agg(
        F.min(order).alias("_lo"),
        F.max(order).alias("_hi"),
        F.count(F.lit(1)).alias("_groups"),
    )
    pair = F.array(
        F.struct(
            F.lit("top").alias("extreme"),
            F.lit(0).cast("bigint").alias("position"),
            F.col("_lo.key").alias(key),
            F.col("_lo.count").alias(count),
        ),
        F.struct(
            F.lit("bottom").alias("extreme"),
            (F.col("_groups") - 1).cast("bigint").alias("position"),
            F.col("_hi.key").alias(key),
            F.col("_hi.count").alias(count),
        ),
    )
    return summary.where(F.col("_groups") > 0).select(*by, F.inline(pair))


def top_k(freq: DataFrame, key: str, count: str, k: int = 10) -> DataFrame:
    """The first `k` groups with their 0-based position.

    `orderBy(...).limit(k)` plans as a TakeOrderedAndProject: each partition
    keeps its own k best and only those meet, so nothing large is sorted.
    """
    best = freq.orderBy(*group_order(key, count)).limit(k)
    place = Window.orderBy(*group_order(key, count))
    return best.select((F.row_number().over(place) - 1).cast("bigint").alias("position"), key, count)


def ranked(freq: DataFrame, key: str, count: str) -> DataFrame:
    """Every group with its 0-based position in the canonical order.

    Scales past one partition: the groups are range-partitioned and sorted,
    the sorted partitions are checkpointed so their layout is fixed, each row
    gets its index inside its partition, and a tiny table of per-partition
    row counts gives every partition its starting offset.
    """
    in_order = checkpointed(freq.orderBy(*group_order(key, count)).withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(*group_order(key, count))
    sizes = in_order.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        in_order.withColumn("_local", F.row_number().over(local) - 1)
        .join(F.broadcast(offsets), "_part")
        .select((F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint").alias("position"), key, count)
    )
