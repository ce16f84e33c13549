"""Declared table rules: counting violations and labelling rows with reasons.

The rules come from the target's column declarations (one row per column:
name, position, declared type, length limit, primary-key flag). That table
is a handful of rows of metadata and is read on the driver to build
column expressions; the data itself is checked in one distributed pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usersnap.functions import integer_id
from usersnap.workspace import stored


@dataclass(frozen=True)
class TableRules:
    key: str | None
    length_limits: dict[str, int]


def read_rules(rules: DataFrame, table: DataFrame, skip_lengths=()) -> TableRules:
    """Primary key and the length limits that apply to text columns of `table`.

    Columns in `skip_lengths` get no length rule (for instance a raw date
    text whose stored form is a date).
    """
    text_columns = {f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)} - set(skip_lengths)
    key = None
    limits: dict[str, int] = {}
    for row in rules.orderBy("position").collect():
        if row["is_primary_key"]:
            key = row["column_name"]
        elif row["max_length"] is not None and row["column_name"] in text_columns:
            limits[row["column_name"]] = int(row["max_length"])
    return TableRules(key, limits)


def _too_long(column: str, limit: int) -> Column:
    # `char_length` counts code points, not bytes.
    return F.char_length(F.col(column)) > limit


def duplicated_key_values(table: DataFrame, key: str) -> DataFrame:
    """Integer key values that occur in two or more rows, with their row counts."""
    return (
        table.select(integer_id(key).alias("_key_int"))
        .where(F.col("_key_int").isNotNull())
        .groupBy("_key_int")
        .agg(F.count(F.lit(1)).alias("_key_rows"))
        .where("_key_rows >= 2")
    )


def rule_violations(table: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (rule, column): rows breaking key_null, key_not_int, key_duplicate and too_long.

    Rules with no violation still get a row with 0.
    """
    spec = read_rules(rules, table)
    counts: list[tuple[str, str, Column]] = []
    if spec.key is not None:
        key = F.col(spec.key)
        counts.append(("key_null", spec.key, F.count_if(key.isNull())))
        counts.append(("key_not_int", spec.key, F.count_if(key.isNotNull() & integer_id(key).isNull())))
    for column, limit in spec.length_limits.items():
        counts.append(("too_long", column, F.count_if(_too_long(column, limit))))
    aggregated = table.agg(*[c.alias(f"_v{i}") for i, (_, _, c) in enumerate(counts)])
    entries = [F.struct(F.lit(r).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_v{i}").alias("violations"))
               for i, (r, col, _) in enumerate(counts)]
    result = aggregated.select(F.inline(F.array(*entries)))
    if spec.key is not None:
        duplicates = duplicated_key_values(table, spec.key).agg(
            F.coalesce(F.sum("_key_rows"), F.lit(0)).cast("bigint").alias("violations")
        )
        result = result.unionByName(
            duplicates.select(F.lit("key_duplicate").alias("rule"), F.lit(spec.key).alias("column_name"), "violations")
        )
    return result


def with_reasons(table: DataFrame, rules: DataFrame, skip_lengths=()) -> DataFrame:
    """Append `reasons` (sorted, distinct rule labels; empty when none) and `accepted`.

    Labels: key_null, key_not_int, key_duplicate and too_long:<column>.
    Duplicated key values are found by one aggregate, stored, and joined back on
    the integer value: usually few enough to be broadcast, else adaptive
    execution splits the rows of a dominant or missing key.
    """
    spec = read_rules(rules, table, skip_lengths)
    labels: list[Column] = []
    labelled = table
    if spec.key is not None:
        key = F.col(spec.key)
        labelled = labelled.withColumn("_key_int", integer_id(key)).join(
            stored(duplicated_key_values(table, spec.key), "duplicated-keys"), "_key_int", "left"
        )
        labels.append(F.when(key.isNull(), F.lit("key_null")))
        labels.append(F.when(key.isNotNull() & F.col("_key_int").isNull(), F.lit("key_not_int")))
        labels.append(F.when(F.col("_key_rows").isNotNull(), F.lit("key_duplicate")))
    for column, limit in spec.length_limits.items():
        labels.append(F.when(_too_long(column, limit), F.lit(f"too_long:{column}")))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))
    return (
        labelled.withColumn("reasons", reasons)
        .withColumn("accepted", F.size("reasons") == 0)
        .drop("_key_int", "_key_rows")
    )
