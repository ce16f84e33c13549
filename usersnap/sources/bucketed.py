"""A user table kept in buckets by id, merged and read without shuffling what is stored.

Rows of one id always lie in the same bucket. So joins and aggregates by id read the stored
rows where they are, and only the (much smaller) delivered rows are dealt to the buckets. A
merge adds versions of changed rows; the newest version of each id counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.schema import CLEAN_FIELDS
from usersnap.workspace import stored

#: Tasks that share the writing of each bucket, so that one heavy id is not a single task's work.
WRITERS = 4


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as a shuffle has partitions: then a join deals the other side to the buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _append(rows: DataFrame, table: str, version: int, buckets: int, location: str) -> None:
    writer = F.pmod(F.xxhash64(*CLEAN_FIELDS), F.lit(WRITERS))
    dealt = rows.select(*CLEAN_FIELDS, F.lit(version).alias("version")).repartition(buckets, F.pmod(F.hash("id"), F.lit(buckets)), writer)
    dealt.write.mode("append").format("parquet").bucketBy(buckets, "id").sortBy("id").option("path", location).saveAsTable(table)


def create_bucketed(rows: DataFrame, table: str, location: str) -> None:
    """Store cleaned rows as version 0 of the new catalog table `table`."""
    _append(rows, table, 0, bucket_count(rows.sparkSession), location)


def read_bucketed(spark: SparkSession, table: str) -> DataFrame:
    """The newest rows of each id, and all rows without id. The plan has no shuffle."""
    rows = spark.table(table)
    newest = rows.where("id is not null").groupBy("id").agg(F.max("version").alias("newest"))
    return rows.join(newest.hint("merge"), "id", "left").where("newest is null or version = newest").select(*CLEAN_FIELDS)


def _fingerprint() -> list[Column]:
    """The number of an id's rows and two checksums over them, whatever their order."""
    told = [x for c in CLEAN_FIELDS for x in (F.col(c), F.col(c).isNull())]
    return [F.count("*").alias("n"), F.bit_xor(F.xxhash64(*told)).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), *told)).alias("y")]


def changed_rows(spark: SparkSession, table: str, delivered: DataFrame) -> DataFrame:
    """Those of the delivered rows (one for each id) that the table lacks or holds differently."""
    held = read_bucketed(spark, table).where("id is not null").groupBy("id").agg(*_fingerprint())
    told = [x for c in CLEAN_FIELDS for x in (F.col(c), F.col(c).isNull())]
    marked = delivered.where("id is not null").select(*CLEAN_FIELDS, F.xxhash64(*told).alias("new_x"), F.xxhash64(F.lit(1), *told).alias("new_y"))
    same = (F.col("n") == 1) & (F.col("x") == F.col("new_x")) & (F.col("y") == F.col("new_y"))
    return marked.join(held.hint("merge"), "id", "left").where(~F.coalesce(same, F.lit(False))).select(*CLEAN_FIELDS)


def merge_bucketed(spark: SparkSession, table: str, delivered: DataFrame) -> int:
    """Merge delivered rows (one for each id) into the table; returns how many were written.

    Merging the same rows again writes nothing. Files that are there are never touched.
    """
    changed = stored(changed_rows(spark, table, delivered), "merge")
    written = changed.count()
    if written:
        detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"describe table extended {table}").where("col_name in ('Location', 'Num Buckets')").collect()}
        version = spark.table(table).agg(F.max("version")).first()[0] + 1
        _append(changed, table, version, int(detail["Num Buckets"]), detail["Location"])
        spark.catalog.refreshTable(table)
    return written
