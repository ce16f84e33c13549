"""The insight report after every arrival of a file, from one pass over the records.

A file's records count from its arrival until the next file of the same name.
Within a snapshot day the arrivals are numbered, so each file adds its group
counts at one number and takes them back at another. Running sums over these
changes give every version's counts; no record is read once per version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usersnap.functions import email_domain

FACTS = "array<struct<section string, extreme string, position bigint, label string, value bigint>>"


def arrivals(landed_files: DataFrame) -> DataFrame:
    """Each parsed landing with its `version` within its snapshot day and the version `until` which it counts.

    `until` is NULL for landings that nothing has replaced. Works on the
    catalogue of landings, which has one row per file.
    """
    order = F.struct("landed_at", "landing_id")
    parsed = landed_files.where("layout IS NOT NULL").withColumn("order", order)
    replaced = parsed.withColumn("end", F.lead("order").over(Window.partitionBy("file_name").orderBy("order")))
    events = replaced.select(
        "landing_id",
        "snapshot_day",
        "landed_at",
        F.inline(F.array(F.struct(F.col("order").alias("at"), F.lit(1).alias("starts")), F.struct(F.col("end").alias("at"), F.lit(0).alias("starts")))),
    ).where("at IS NOT NULL")
    # An end sorts before the start that causes it, so it counts the versions before.
    numbered = events.withColumn("number", F.sum("starts").over(Window.partitionBy("snapshot_day").orderBy("at", "starts").rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("landing_id", "snapshot_day", "landed_at").agg(
        F.max(F.when(F.col("starts") == 1, F.col("number"))).alias("version"),
        (F.max(F.when(F.col("starts") == 0, F.col("number"))) + 1).alias("until"),
    )


def _changes(records: DataFrame, landings: DataFrame) -> DataFrame:
    """Rows of each country, e-mail domain and id per snapshot day, wherever their number changes."""
    keyed = records.select("landing_id", "country", email_domain("email").alias("email_domain"), "id")
    sets = [["landing_id", "country"], ["landing_id", "email_domain"], ["landing_id", "id"]]
    groups = keyed.groupingSets(sets, "landing_id", "country", "email_domain", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping("country").alias("no_country"), F.grouping("email_domain").alias("no_domain")
    )
    section = F.when(F.col("no_country") == 0, "country").when(F.col("no_domain") == 0, "email_domain").otherwise("users")
    steps = F.array(F.struct(F.col("version").alias("at"), F.col("rows").alias("change")), F.struct(F.col("until").alias("at"), (-F.col("rows")).alias("change")))
    return (
        groups.select("landing_id", section.alias("section"), F.coalesce("country", "email_domain", "id").alias("key"), "rows")
        .join(landings.select("landing_id", "snapshot_day", "version", "until"), "landing_id")
        .select("snapshot_day", "section", "key", F.inline(steps))
        .where("at IS NOT NULL")
        .groupBy("snapshot_day", "section", "key", "at")
        .agg(F.sum("change").alias("change"))
    )


def report_versions(records: DataFrame, landings: DataFrame) -> DataFrame:
    """The insight report of each landing's snapshot day as it stood after that landing.

    `records` are user records with a cleaned country, `landings` comes from
    `arrivals`. Returns landing_id and `facts`, an array of the rows that
    `insight_report` would give (section, extreme, position, label, value);
    it is NULL where no record counted.
    """
    over_key = Window.partitionBy("snapshot_day", "section", "key").orderBy("at")
    rows = F.sum("change").over(over_key.rowsBetween(Window.unboundedPreceding, 0))
    last = landings.groupBy("snapshot_day").agg(F.max("version").alias("last"))
    states = (
        _changes(records, landings)
        .select("snapshot_day", "section", "key", "at", "change", rows.alias("rows"), F.lead("at").over(over_key).alias("next"))
        .join(last, "snapshot_day")
    )

    # Ids: only the changes of their number go on, not each id for each version.
    seen = (F.col("rows") > 0).cast("int") - (F.col("rows") > F.col("change")).cast("int")
    entered = states.where("section = 'users' AND key IS NOT NULL").groupBy("snapshot_day", F.col("at").alias("version")).agg(F.sum(seen).alias("entered"))
    so_far = Window.partitionBy("snapshot_day").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    numbered = landings.select("landing_id", "snapshot_day", "version").join(entered, ["snapshot_day", "version"], "left")
    users = numbered.withColumn("users", F.coalesce(F.sum("entered").over(so_far), F.lit(0)))

    # Groups: the order is by count descending, then key by code point, NULL last.
    order = F.struct((-F.col("rows")).alias("neg"), F.col("key").isNull().alias("null_key"), F.col("key").alias("key"))
    spans = states.where("section != 'users' AND rows > 0").withColumn("end", F.coalesce(F.col("next") - 1, "last")).where("at <= end")
    extremes = (
        spans.withColumn("version", F.explode(F.sequence("at", "end")))
        .groupBy("snapshot_day", "version", "section")
        .agg(F.min(order).alias("top"), F.max(order).alias("bottom"), F.count("*").alias("groups"))
    )
    found = extremes.groupBy("snapshot_day", "version").agg(
        F.flatten(
            F.collect_list(
                F.array(
                    F.struct("section", F.lit("top"), F.lit(0).cast("bigint"), "top.key", -F.col("top.neg")),
                    F.struct("section", F.lit("bottom"), F.col("groups") - 1, "bottom.key", -F.col("bottom.neg")),
                )
            )
        )
        .cast(FACTS)
        .alias("groups")
    )
    total = F.array(F.struct(F.lit("users"), F.lit(None), F.lit(None), F.lit(None), "users")).cast(FACTS)
    return users.join(found, ["snapshot_day", "version"], "left").select("landing_id", F.concat(total, "groups").alias("facts"))
