"""The user table in buckets: merges, and plans that leave the stored rows where they are (records made up for the tests)."""

from __future__ import annotations

import uuid

import pytest
from usersnap.plans.reference_sql import reference_sql
from usersnap.plans.stores import bucketed_user_upsert
from usersnap.schema import CLEAN_FIELDS
from usersnap.sources import bucketed

SCHEMA = ", ".join(f"{c} string" for c in CLEAN_FIELDS)


def _rows(spark, rows):
    """Users given as (id, country); all else is NULL."""
    return spark.createDataFrame([tuple({"id": i, "country": c}.get(name) for name in CLEAN_FIELDS) for i, c in rows], SCHEMA)


@pytest.fixture
def table(spark, scratch):
    name = f"people_{uuid.uuid4().hex[:12]}"
    bucketed.create_bucketed(_rows(spark, [("1", "Peru"), ("2", None), ("2", None), ("3", "Chad"), (None, "Mali"), (None, "Mali")]), name, f"{scratch}/people")
    yield name
    spark.sql(f"drop table {name}")


def _stored(spark, table):
    return sorted(((r.id, r.country) for r in bucketed.read_bucketed(spark, table).collect()), key=str)


def test_merge_writes_changes_only(spark, table):
    delivered = _rows(spark, [("1", "Peru"), ("2", None), ("3", "Cuba"), ("4", "Fiji"), (None, "Iran")])
    expected = sorted([("1", "Peru"), ("2", None), ("3", "Cuba"), ("4", "Fiji"), (None, "Mali"), (None, "Mali")], key=str)
    assert bucketed.merge_bucketed(spark, table, delivered) == 3
    assert _stored(spark, table) == expected
    assert bucketed.merge_bucketed(spark, table, delivered) == 0
    assert bucketed.merge_bucketed(spark, table, _rows(spark, [("3", "Chad")])) == 1
    assert ("3", "Chad") in _stored(spark, table)


def test_stored_rows_are_not_shuffled(spark, table):
    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange")

    assert exchanges(bucketed.read_bucketed(spark, table)) == 0
    assert exchanges(bucketed.changed_rows(spark, table, _rows(spark, [("3", "Cuba")]))) == 1
