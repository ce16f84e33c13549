"""Comparison of snapshot days. All records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from usersnap.operators.changes import DAYS_PER_BLOCK, day_over_day


def test_days_are_compared_as_sets_across_blocks_of_days(spark):
    draw = random.Random(3)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=k + k // 9) for k in range(2 * DAYS_PER_BLOCK + 3)]
    rows = {(day, key, draw.choice(["x", "y", None])) for day in days for key in "abcd" for _ in range(draw.randint(0, 2))}
    held = {(day, key): {p for d, k, p in rows if (d, k) == (day, key)} for day in days for key in "abcd"}
    want = set()
    for day, before in zip(days, [None, *days]):
        for key in "abcd":
            now, then = held[day, key], held.get((before, key), set())
            if now or then:
                want.add((day, key, bool(now), bool(then), now != then))
    frame = spark.createDataFrame([*rows, *rows], "snapshot_day date, key string, payload string")
    calendar = spark.createDataFrame([(d,) for d in days], "snapshot_day date")
    got = day_over_day(frame, calendar, "key", ["payload"])
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_a_record_is_shuffled_once_for_all_its_days(spark):
    days = spark.createDataFrame([(dt.date(2026, 1, d),) for d in (1, 2, 3)], "snapshot_day date")
    rows = days.withColumn("key", F.lit("a")).coalesce(1)
    plan = day_over_day(rows, days, "key", [])._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
