"""Versions of the insight report: hand-written files, and runs of the log that stop."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from usersnap.plans.timeline import extend_report_log, read_report_log

DAY = date(2024, 3, 1)


@pytest.fixture
def landed(spark):
    at = datetime(2024, 3, 1, 22)
    rows = [
        (1, "a", DAY, at, "lines"),
        (2, "b", DAY, at + timedelta(hours=1), "array"),
        (3, "b", DAY, at + timedelta(hours=1), None),
        (4, "a", DAY, at + timedelta(hours=9), "lines"),  # replaces the first file on the next date
        (5, "c", DAY + timedelta(days=1), at + timedelta(hours=9), "lines"),  # brings no records
        (6, "b", DAY, at + timedelta(hours=30), "lines"),  # replaces the second file with nothing
    ]
    return spark.createDataFrame(rows, "landing_id long, file_name string, snapshot_day date, landed_at timestamp, layout string")


@pytest.fixture
def records(spark):
    rows = [(1, "1", "peru", "x@one.org"), (1, "2", "peru", "x@one.org"), (2, "2", "CHAD", None), (2, None, "chad", "y@two.org"), (2, "3", "chad", "y@two.org"), (4, "9", None, "z")]
    return spark.createDataFrame(rows, "landing_id long, id string, country string, email string")


def facts(spark, path):
    rows = read_report_log(spark, path).collect()
    assert len({(r.landing_id, r.section, r.extreme) for r in rows}) == len(rows)
    return {(r.landing_id, r.section, r.extreme): (r.position, r.label, r.value) for r in rows}


def test_each_arrival_has_its_report(spark, landed, records, scratch):
    path = f"{scratch}/log"
    assert extend_report_log(records, landed, path) == 5
    got = facts(spark, path)
    assert {k[0]: got[k][2] for k in got if k[1] == "users"} == {1: 2, 2: 3, 4: 3, 6: 1}
    assert got[1, "country", "top"] == got[1, "country", "bottom"] == (0, "Peru", 2)
    assert (got[2, "country", "top"], got[2, "country", "bottom"]) == ((0, "Chad", 3), (1, "Peru", 2))
    assert (got[4, "country", "top"], got[4, "country", "bottom"]) == ((0, "Chad", 3), (1, None, 1))
    assert got[4, "email_domain", "bottom"] == (2, None, 1)
    assert got[6, "email_domain", "top"] == (0, "", 1)


def test_the_log_goes_on_after_a_stop(spark, landed, records, scratch):
    whole, parts = f"{scratch}/whole", f"{scratch}/parts"
    extend_report_log(records, landed, whole)
    assert extend_report_log(records, landed.where("landing_id = 1"), parts) == 1
    assert extend_report_log(records, landed.where("landing_id <= 4"), parts) == 3
    assert extend_report_log(records, landed, parts) == 3
    assert extend_report_log(records, landed, parts) == 0
    assert facts(spark, parts) == facts(spark, whole)
    assert spark.read.parquet(parts).where(F.col("facts").isNull()).select("landing_id").collect() == [(5,)]
