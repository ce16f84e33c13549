"""Identity resolution: user ids linked through shared e-mail addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap import functions as UF
from usersnap.operators.graph import component_roots, connected_components
from usersnap.operators.landings import effective_records
from usersnap.schema import RAW_FIELDS
from usersnap.sources.tables import landed_files, user_records
from usersnap.workspace import stored


def linked_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id with the smallest id of its group and the group's size.

    Ids are linked when rows carry them with the same e-mail key. Instead of
    all pairs of ids per address, each id is linked to the smallest id of the
    address (a star per address), which has the same components with one
    edge per (address, id).
    """
    rows = user_records(spark, tables_dir).where(F.col("id").isNotNull())
    nodes = rows.select(F.col("id").alias("node")).distinct()
    pairs = stored(rows.select(UF.email_key("email").alias("email_key"), "id").where(F.col("email_key").isNotNull()).distinct(), "identity")
    # Both aggregates are stored before they are joined: Spark splits a hot key only if no side is an aggregate.
    centres = stored(pairs.groupBy("email_key").agg(F.min("id").alias("centre")), "identity")
    edges = pairs.join(centres, "email_key").select(F.col("id").alias("u"), F.col("centre").alias("v"))
    labels = stored(connected_components(nodes, edges), "identity")
    sizes = stored(labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")), "identity")
    return labels.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("group_id"), "group_size"
    )


def _mark(column: str) -> Column:
    """A field as it is compared between rows: lower-case, without surrounding spaces, NULL if blank."""
    return F.nullif(F.lower(F.trim(F.col(column))), F.lit(""))


def persons(records: DataFrame) -> DataFrame:
    """One row per person behind `records`: the newest record, first and last day, and counts.

    Records have three marks: id, e-mail, and first with last name. Two records
    are one person if two marks agree, or if a chain of such pairs links them.
    Records with equal marks are folded first, so daily repeats cost one node;
    each pair of marks then links its records to the first of them.
    """
    names = F.when(_mark("first_name").isNotNull() & _mark("last_name").isNotNull(), F.struct(_mark("first_name").alias("first"), _mark("last_name").alias("last")))
    place = F.struct("landing_id", "row_in_file")
    newest = F.struct("snapshot_day", "landed_at", "landing_id", "row_in_file", *RAW_FIELDS)
    marked = records.select(_mark("id").alias("id_mark"), _mark("email").alias("email_mark"), names.alias("name_mark"), place.alias("place"), newest.alias("record"))
    marks = ["id_mark", "email_mark", "name_mark"]
    # A record with fewer than two marks matches none, not even one with the same mark: it is folded with nothing.
    alone = sum(F.col(m).isNotNull().cast("int") for m in marks) < 2
    folded = stored(
        marked.groupBy(*marks, F.when(alone, F.col("place")).alias("_alone")).agg(
            F.min("place").alias("node"),
            F.max("record").alias("record"),
            F.min("record.snapshot_day").alias("first_day"),
            F.max("record.snapshot_day").alias("last_day"),
            F.count(F.lit(1)).alias("rows"),
        ),
        "persons",
    )
    pairs = [("id_mark", "email_mark"), ("id_mark", "name_mark"), ("email_mark", "name_mark")]
    both = [F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.to_json(F.struct(a, b))) for a, b in pairs]
    keyed = stored(folded.select("node", F.explode(F.array_compact(F.array(*both))).alias("pair")), "persons")
    firsts = stored(keyed.groupBy("pair").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "persons")
    roots = component_roots(keyed.join(firsts, "pair").select(F.col("node").alias("u"), F.col("first").alias("v")))
    person = folded.join(roots, "node", "left").groupBy(F.coalesce("component", "node").alias("person"))
    counted = person.agg(
        F.max("record").alias("record"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("rows").alias("rows"),
        F.count_distinct("id_mark").alias("ids"),
        F.count_distinct("email_mark").alias("emails"),
    )
    return counted.select("record.landing_id", "record.row_in_file", *[f"record.{c}" for c in RAW_FIELDS], "first_day", "last_day", "rows", "ids", "emails")


def person_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master record per real person across all snapshots, whatever happened to their ids and e-mail addresses."""
    return persons(effective_records(user_records(spark, tables_dir), landed_files(spark, tables_dir)))
