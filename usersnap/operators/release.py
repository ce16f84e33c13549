"""Grouped counts that can be published: every group covers enough users to hide each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usersnap.workspace import stored


def published_groups(rows: DataFrame, least: int) -> tuple[DataFrame, int]:
    """Groups of at least `least` distinct users, and the number of rows in none of them.

    `rows` has country, gender, date and id. Rows are grouped by country, gender and month;
    those in groups that are too small are grouped again by year, decade, without the date and
    without the gender. So no row counts in two groups. NULL equals NULL; a NULL id is no user.
    Returns level (1 to 5), country, gender, period_start, users and rows.
    """
    decade = F.make_date(F.floor(F.year("date") / 10).cast("int") * 10, F.lit(1), F.lit(1))
    no_date, gender = F.lit(None).cast("date"), F.col("gender")
    levels = [(gender, F.trunc("date", "month")), (gender, F.trunc("date", "year")), (gender, decade), (gender, no_date), (F.lit(None).cast("string"), no_date)]
    # One row for each user and day of a group, however often the feed repeats it.
    left = stored(rows.groupBy("country", "gender", "date", "id").agg(F.count("*").alias("n")), "release")
    published = None
    for level, (told, period) in enumerate(levels, 1):
        keyed = left.withColumn("group", F.struct("country", told.alias("gender"), period.alias("period_start")))
        groups = stored(keyed.groupBy("group").agg(F.count_distinct("id").alias("users"), F.sum("n").alias("rows")), "release")
        large = groups.where(F.col("users") >= least)
        found = large.select(F.lit(level).alias("level"), "group.country", "group.gender", "group.period_start", "users", "rows")
        published = found if published is None else published.unionByName(found)
        left = stored(keyed.join(large.select(F.col("group").alias("done")), F.col("group").eqNullSafe(F.col("done")), "left_anti").drop("group"), "release")
    return published, left.agg(F.sum("n")).first()[0] or 0
