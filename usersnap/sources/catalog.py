"""The target table in the session catalog."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.schema import CLEAN_TYPES


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def declared_columns(rules: DataFrame) -> list[str]:
    """Column names of the declared table in declared position order (a few rows of metadata)."""
    return [r["column_name"] for r in rules.select("column_name", "position").orderBy("position").collect()]


def ensure_table(
    spark: SparkSession,
    table: str,
    columns: Sequence[str],
    location: str,
    extra: Sequence[tuple[str, str]] = (),
) -> None:
    """Create `table` as a parquet table at `location` unless it exists.

    Columns come in the given order with the types the clean job writes
    (``date`` a date, all others strings), followed by `extra` (name, type)
    columns. An existing table is never dropped, emptied or altered.
    """
    if spark.catalog.tableExists(table):
        return
    ddl = ", ".join([f"{_quote(c)} {CLEAN_TYPES.get(c, 'string')}" for c in columns] + [f"{_quote(n)} {t}" for n, t in extra])
    location_sql = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet LOCATION '{location_sql}'")


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """column_name, position (1-based) and Spark type name of each column of `table`."""
    fields = spark.table(table).schema.fields
    return spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "column_name string, position int, data_type string",
    )


def table_location(spark: SparkSession, table: str) -> str:
    """The storage location of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def replace_rows(df: DataFrame, table: str) -> str:
    """Replace every row of `table` with `df`, matched to the table's columns by name.

    The rows are written to a new version folder beside the current one; only
    after that write has committed is the table pointed at it (`ALTER TABLE
    ... SET LOCATION`, a catalog update). A failure at any point before leaves
    the table and its files as they were. Earlier versions are kept for
    rollback. Returns the new location.
    """
    spark = df.sparkSession
    columns = spark.table(table).columns
    current = table_location(spark, table).rstrip("/")
    stem = re.sub(r"\.v[0-9a-f]{32}$", "", current)
    fresh = f"{stem}.v{uuid.uuid4().hex}"
    df.select(*[F.col(c) for c in columns]).write.parquet(fresh)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{fresh}'")
    spark.catalog.refreshTable(table)
    return fresh
