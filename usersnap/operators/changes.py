"""Change detection between snapshots: sets of records per id, presence, versions.

Comparisons of the *set* of records a key carries are exact and need no
join: every row is tagged with the side it belongs to, one aggregate per
(key, record) notes which sides hold that record, and one aggregate per key
combines those notes. Grouping treats NULL as equal to NULL, and both
aggregates combine map-side, so a key holding a large share of the rows
never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _combine(tagged: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    # tagged: keys, payload and a boolean `_left` (True: left side, False: right side).
    per_record = tagged.groupBy(*keys, *payload).agg(
        F.max(F.col("_left")).alias("_l"), F.max(~F.col("_left")).alias("_r")
    )
    return per_record.groupBy(*keys).agg(
        F.max("_l").alias("in_left"),
        F.max("_r").alias("in_right"),
        F.max(~(F.col("_l") & F.col("_r"))).alias("differs"),
    )


def compare_sets(left: DataFrame, right: DataFrame, keys: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """Per key: in_left, in_right and differs (the sets of payload tuples are not equal).

    `keys` must be non-NULL on both sides; payload columns may hold NULLs,
    which compare equal.
    """
    tagged = left.select(*keys, *payload, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, *payload, F.lit(False).alias("_left"))
    )
    return _combine(tagged, keys, payload)


#: Snapshot days whose presence one number holds, beside the day before them.
DAYS_PER_BLOCK = 62


def day_bits(days: DataFrame) -> DataFrame:
    """Each snapshot day with its block of days and its bit (from 1) in the block's number.

    `days` holds one row per calendar day, so the single-partition window is
    over a handful of rows.
    """
    index = F.row_number().over(Window.orderBy("snapshot_day")) - 1
    return days.select("snapshot_day").distinct().select(
        "snapshot_day", F.floor(index / DAYS_PER_BLOCK).cast("int").alias("_block"), (index % DAYS_PER_BLOCK + 1).alias("_bit")
    )


def day_over_day(rows: DataFrame, days: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """For every day and key: present today, present the previous snapshot day, payload set differs.

    The days on which a record is present are the bits of one number per block
    of days, so a record is shuffled once however many days it is compared on.
    Bit 0 is the last day of the block before.
    """
    bits = day_bits(days)
    own = bits.select("snapshot_day", "_block", F.expr("shiftleft(1L, _bit)").alias("_on"))
    carried = bits.where(F.col("_bit") == DAYS_PER_BLOCK).select("snapshot_day", (F.col("_block") + 1).alias("_block"), F.lit(1).cast("bigint").alias("_on"))
    placed = rows.join(F.broadcast(own.unionByName(carried)), "snapshot_day")
    per_record = placed.groupBy("_block", key, *payload).agg(F.bit_or("_on").alias("_on"))
    # A bit that differs from the one before it: the record came or went on that day.
    turned = F.col("_on").bitwiseXOR(F.shiftleft("_on", 1))
    per_key = per_record.groupBy("_block", key).agg(F.bit_or("_on").alias("_on"), F.bit_or(turned).alias("_turned"))
    compared = per_key.join(F.broadcast(bits), "_block").select(
        "snapshot_day",
        key,
        F.expr("getbit(_on, _bit) = 1").alias("today"),
        F.expr("getbit(_on, _bit - 1) = 1").alias("previous"),
        F.expr("getbit(_turned, _bit) = 1").alias("differs"),
    )
    return compared.where(F.col("today") | F.col("previous"))


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per key: the `keep` columns of the row greatest by `order`.

    `max_by` is a partial aggregate, so even a key holding a large share of
    the rows is reduced map-side before the shuffle.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(key).agg(best.alias("_best")).select(key, *[F.col(f"_best.{c}").alias(c) for c in keep if c != key])


def versions(states: DataFrame, days: DataFrame, key: str, state: Sequence[str]) -> DataFrame:
    """Collapse per-day states into versions: maximal runs of consecutive snapshot days with equal state.

    `states` holds one row per (snapshot_day, key). The window per key holds
    at most one row per snapshot day, so its size is bounded by the calendar,
    not by the data volume.
    """
    calendar = (
        days.select("snapshot_day")
        .distinct()
        .withColumn("day_index", F.row_number().over(Window.orderBy("snapshot_day")))
        .withColumn("is_last", F.col("snapshot_day") == F.max("snapshot_day").over(Window.partitionBy()))
    )
    indexed = states.join(F.broadcast(calendar), "snapshot_day")
    by_key = Window.partitionBy(key).orderBy("day_index")
    state_struct = F.struct(*[F.col(c) for c in state])
    starts = indexed.withColumn(
        "_new",
        F.when(
            (F.lag("day_index").over(by_key) == F.col("day_index") - 1)
            & F.lag(state_struct).over(by_key).eqNullSafe(state_struct),
            0,
        ).otherwise(1),
    ).withColumn("_version", F.sum("_new").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy(key, "_version").agg(
        F.min("snapshot_day").alias("valid_from"),
        F.max("snapshot_day").alias("valid_to"),
        F.max("is_last").alias("is_current"),
        F.first(state_struct).alias("_state"),
    )
    return runs.select(
        key,
        "valid_from",
        "valid_to",
        "is_current",
        *[F.col(f"_state.{c}").alias(c) for c in state],
    )
