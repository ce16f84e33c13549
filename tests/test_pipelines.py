"""Readers, the daily pipeline, table writers and JDBC on small files built here.

All records below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F
from usersnap.plans.stores import load_upsert_target, purge_departed, read_upsert_target, upsert_by_id, write_history_days
from usersnap.schema import CLEAN_FIELDS
from usersnap.sources.catalog import ensure_table, table_columns
from usersnap.sources import postgres

DECLARED = ["country", "date", "email", "first_name", "gender", "id", "ip_address", "last_name", "ip_validity"]


def _user(i, country="china", day="01/02/2020"):
    return {"country": country, "date": day, "email": f"u{i}@mail.example.org", "first_name": f"F{i}",
            "gender": "Male", "id": str(i), "ip_address": f"10.0.0.{i}", "last_name": f"L{i}"}


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _array(objs):
    return json.dumps(objs, ensure_ascii=False)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _landing(spark, root, days):
    """Write one array file per (day, users) and return a landing catalogue for them."""
    rows = []
    for n, (day, users) in enumerate(days):
        name = f"landing/users/{day}/users-000-000.json"
        _write(root, name, users if isinstance(users, str) else _array(users))
        rows.append((n + 1, name, day, "array"))
    return spark.createDataFrame(rows, "landing_id long, file_name string, day string, layout string").select(
        "landing_id", "file_name", F.to_date("day").alias("snapshot_day"),
        (F.to_timestamp("day") + F.expr("INTERVAL 2 HOURS")).alias("landed_at"), "layout")


def _target(spark, scratch):
    table = f"target_{uuid.uuid4().hex[:8]}"
    ensure_table(spark, table, DECLARED, os.path.join(scratch, "target"))
    return table


def test_ensure_table_leaves_existing_table_alone(spark, scratch):
    table = f"t_{uuid.uuid4().hex[:8]}"
    location = os.path.join(scratch, "t")
    ensure_table(spark, table, DECLARED, location)
    spark.sql(f"INSERT INTO {table} VALUES ('A', DATE'2020-01-01', 'e', 'f', 'g', '1', 'ip', 'l', 'valid')")
    ensure_table(spark, table, ["other"], location)
    assert spark.table(table).count() == 1
    cols = [(r["column_name"], r["position"], r["data_type"]) for r in table_columns(spark, table).collect()]
    assert cols[1] == ("date", 2, "date") and cols[5] == ("id", 6, "string") and len(cols) == 9


def test_history_reload_replaces_only_that_day(spark, scratch):
    path = os.path.join(scratch, "history")

    def day(d, ids):
        return spark.createDataFrame(
            [(d, "f", i, None, None, None, None, None, str(i), None, None, "invalid") for i in ids],
            "snapshot_day string, file_name string, row_in_file int, country string, date date, email string, "
            "first_name string, gender string, id string, ip_address string, last_name string, ip_validity string",
        ).withColumn("snapshot_day", F.to_date("snapshot_day"))

    write_history_days(day("2026-10-01", [1, 2]).unionByName(day("2026-10-02", [3])), path)
    write_history_days(day("2026-10-02", [4, 5]), path)
    write_history_days(day("2026-10-02", [4, 5]), path)
    got = _rows(spark.read.parquet(path), ["snapshot_day", "id"])
    assert [(str(d), i) for d, i in got] == [("2026-10-01", "1"), ("2026-10-01", "2"), ("2026-10-02", "4"), ("2026-10-02", "5")]


def test_upsert_updates_inserts_and_keeps_the_rest(spark, scratch):
    path = os.path.join(scratch, "upsert")
    schema = ", ".join(f"{c} {'date' if c == 'date' else 'string'}" for c in CLEAN_FIELDS)
    stored = spark.createDataFrame(
        [("A", None, "old", None, None, "1", None, None, "valid"),
         ("B", None, "keep", None, None, "2", None, None, "valid"),
         ("B", None, "keep", None, None, "2", None, None, "valid"),
         ("C", None, "nullid", None, None, None, None, None, "invalid")], schema)
    load_upsert_target(stored, path)
    snapshot = spark.createDataFrame(
        [("A", None, "new", None, None, "1", None, None, "valid", 1, 0, 7),
         ("A", None, "newer", None, None, "1", None, None, "valid", 2, 0, 8),
         ("D", None, "ins", None, None, "4", None, None, "valid", 1, 1, 7),
         ("E", None, "skip", None, None, None, None, None, "valid", 1, 2, 7)],
        schema + ", landed_at long, row_in_file int, landing_id long")
    assert [upsert_by_id(spark, snapshot, path) for _ in range(2)] == [2, 0]
    again = spark.createDataFrame([("D", None, "other", None, None, "4", None, None, "valid", 1, 0, 9)], snapshot.schema)
    assert upsert_by_id(spark, again, path) == 1
    assert upsert_by_id(spark, snapshot.where("id = '4'"), path) == 1
    got = sorted(((r["id"] or "", r["email"]) for r in read_upsert_target(spark, path).collect()))
    assert got == [("", "nullid"), ("1", "newer"), ("2", "keep"), ("2", "keep"), ("4", "ins")]


def test_purge_removes_departed_users_from_the_stored_history(spark, scratch):
    path = os.path.join(scratch, "history")
    # (day, id): user 1 stays, 2 left on the second day, 3 is seen on the first day only; a row without id goes by its day.
    rows = [("2026-10-01", "1"), ("2026-10-01", "3"), ("2026-10-02", "2"), ("2026-10-02", None), ("2026-10-05", "1"), ("2026-10-15", None), ("2026-10-15", "1")]
    days = spark.createDataFrame(rows, "day string, id string").select(
        F.to_date("day").alias("snapshot_day"), F.lit("f").alias("file_name"), F.lit(0).alias("row_in_file"),
        *[F.col("id") if c == "id" else F.lit(None).cast("date" if c == "date" else "string").alias(c) for c in CLEAN_FIELDS])
    write_history_days(days, path)
    assert purge_departed(spark, path, days=10) == 3
    left = [(str(r.snapshot_day), r.id) for r in spark.read.parquet(path).collect()]
    assert sorted(left, key=str) == [("2026-10-01", "1"), ("2026-10-05", "1"), ("2026-10-15", "1"), ("2026-10-15", None)]
    assert purge_departed(spark, path, days=10) == 0


def test_bulk_load_files_hold_every_row_and_a_script(spark, scratch):
    rows = [(1, "tab\there", None), (2, "back\\slash\nnew\rline", "\x00nul"), (3, "", "\\N")]
    lines = spark.createDataFrame(rows, "id int, a string, b string").select(postgres.copy_line(["id", "a", "b"]).alias("line"))
    columns = [("id", "text"), ("a", "text"), ("b", "text")]
    assert not postgres.write_bulk_load(lines.where("false"), "feed.users", columns, scratch + "/none") and not os.path.exists(scratch + "/none")
    assert postgres.write_bulk_load(lines, "feed.users", columns, scratch + "/load")
    written = sorted(r.value for r in spark.read.text(scratch + "/load/rows").collect())
    assert written == ["1\ttab\\there\t\\N", "2\tback\\\\slash\\nnew\\rline\tnul", "3\t\t\\\\N"]
    script = [r.value for r in spark.read.text(scratch + "/load/load.sql", wholetext=True).collect()][0].splitlines()
    assert script[1:4] == ["BEGIN;", 'CREATE TABLE IF NOT EXISTS "feed"."users" ("id" text, "a" text, "b" text);', 'DELETE FROM "feed"."users";']
    copied = [line.split("'")[1] for line in script if line.startswith("\\copy")]
    assert script[-1] == "COMMIT;" and all(os.path.getsize(f"{scratch}/load/{name}") for name in copied)
    assert len(copied) == sum(name.endswith(".txt") for name in os.listdir(scratch + "/load/rows") if os.path.getsize(f"{scratch}/load/rows/{name}"))
