"""Jobs without a reference statement, checked against exact or brute-force results."""

from __future__ import annotations

import os

import pytest

from tests.compare import duckdb_result
from usersnap.plans import identity

SCALES = ["sf0.001", "odd"]


def _union_find_groups(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    out = {}
    for group in members.values():
        root = min(group)
        for i in group:
            out[i] = (root, len(group))
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_linked_identity_groups_match_union_find(spark, data_root, scale):
    tables_dir = os.path.join(data_root, scale)
    rows = duckdb_result(
        tables_dir,
        """SELECT id, lower(trim(email, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS k
           FROM user_records WHERE id IS NOT NULL""",
    )
    ids = set(rows["id"])
    by_key = {}
    for rec in rows.itertuples():
        if rec.k is not None and rec.k == rec.k and rec.k != "":
            by_key.setdefault(rec.k, []).append(rec.id)
    pairs = [(members[0], m) for members in by_key.values() for m in members[1:]]
    want = _union_find_groups(pairs, ids)
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in identity.linked_identity_groups(spark, tables_dir).collect()}
    assert got == want


def test_connected_components_of_a_long_chain(spark):
    from usersnap.operators.graph import connected_components

    nodes = spark.range(300).withColumnRenamed("id", "node")
    edges = nodes.where("node > 0 AND node != 200").selectExpr("node AS u", "node - 1 AS v")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {n: 0 if n < 200 else 200 for n in range(300)}


def test_rows_of_a_hot_key_are_split(spark):
    from usersnap.workspace import stored

    # Thresholds are lowered so that a small table shows what large ones do.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 200_000, 1, 16).selectExpr("if(id % 3 = 0, id, 7) AS key", "id AS v")
        centres = stored(rows.groupBy("key").min("v"))
        joined = rows.join(centres, "key")
        joined._jdf.queryExecution().toRdd().count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_connected_components_on_a_chain(spark):
    from usersnap.operators.graph import connected_components

    # A path a-b-c-d-e written out of order, plus an isolated node z.
    edges = spark.createDataFrame([("d", "e"), ("b", "c"), ("a", "b"), ("c", "d"), ("e", "e")], "u string, v string")
    nodes = spark.createDataFrame([(n,) for n in "abcdez"], "node string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "z": "z"}


def test_person_master_equals_all_pairs_compared(spark, data_root):
    from usersnap.operators.landings import effective_records
    from usersnap.plans.identity import person_master
    from usersnap.schema import RAW_FIELDS
    from usersnap.sources.tables import landed_files, user_records

    folder = os.path.join(data_root, "odd")
    rows = effective_records(user_records(spark, folder), landed_files(spark, folder)).collect()

    def mark(*parts):
        clean = tuple((p or "").strip(" ").lower() for p in parts)
        return clean if all(clean) else None

    marks = [(mark(r.id), mark(r.email), mark(r.first_name, r.last_name)) for r in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    seen = {}
    for i, m in enumerate(marks):
        for a, b in ((0, 1), (0, 2), (1, 2)):
            if m[a] and m[b]:
                group[root(i)] = root(seen.setdefault((a, b, m[a], m[b]), i))
    people = {}
    for i in range(len(rows)):
        people.setdefault(root(i), []).append(i)
    want = []
    for members in people.values():
        new = max((rows[i] for i in members), key=lambda r: (r.snapshot_day, r.landed_at, r.landing_id, r.row_in_file))
        days = [rows[i].snapshot_day for i in members]
        counts = [len({marks[i][k] for i in members} - {None}) for k in (0, 1)]
        want.append((new.landing_id, new.row_in_file, *[new[c] for c in RAW_FIELDS], min(days), max(days), len(members), *counts))
    assert sorted(map(tuple, person_master(spark, folder).collect()), key=str) == sorted(want, key=str)
    assert len(want) < len(rows)
