"""Streaming jobs driven by files written here, one arrival at a time (records made up for the tests)."""

from __future__ import annotations

import json
import os
import time


from usersnap.streaming import jobs
from usersnap.streaming.source import landed_records, landing_stream, parsed_landings


def _land(root, day, name, ids, mtime=None, text=None):
    path = os.path.join(root, "landing", "users", day, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if text is None:
        text = json.dumps([{"country": "peru", "id": str(i), "email": f"u{i}@x.org"} for i in ids])
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    stamp = mtime if mtime is not None else time.time()
    os.utime(path, (stamp, stamp))


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_refresh_follows_the_newest_day_and_ignores_rewrites(spark, scratch):
    root, target, rejected, ckpt = (os.path.join(scratch, p) for p in ("in", "target", "rejected", "ckpt"))

    def run():
        jobs.run_snapshot_refresh(spark, root, target, rejected, ckpt)
        return _ids(jobs.read_target(spark, target))

    _land(root, "2026-10-01", "a.json", [1, 2])
    assert run() == ["1", "2"]
    _land(root, "2026-10-02", "b.json", [3])
    assert run() == ["3"]
    assert run() == ["3"]
    _land(root, "2026-10-02", "b.json", [9])
    assert run() == ["3"]
    _land(root, "2026-10-01", "late.json", [7])
    _land(root, "2026-10-02", "c.json", [4], text='[{"id": "4"')
    assert run() == ["3"]
    _land(root, "2026-10-02", "d.json", [5])
    _land(root, "2026-10-03", "none.json", [], text="")
    assert run() == ["3", "5"]
    assert run() == ["3", "5"]
    refused = jobs.rejected_files(spark, rejected).select("file_name", "reason").collect()
    assert sorted(map(tuple, refused)) == [("landing/users/2026-10-02/c.json", "malformed"), ("landing/users/2026-10-03/none.json", "empty")]


def test_history_appends_each_file_once_across_restarts(spark, scratch):
    root, history, rejected, ckpt = (os.path.join(scratch, p) for p in ("in", "history", "rejected", "ckpt"))
    _land(root, "2026-10-01", "a.json", [1, 2])
    jobs.run_snapshot_history(spark, root, history, rejected, ckpt)
    jobs.run_snapshot_history(spark, root, history, rejected, ckpt)
    _land(root, "2026-10-01", "a.json", [8])
    _land(root, "2026-10-02", "b.json", [3])
    jobs.run_snapshot_history(spark, root, history, rejected, ckpt)
    rows = jobs.read_history(spark, history)
    assert _ids(rows) == ["1", "2", "3"]
    assert sorted(str(r["snapshot_day"]) for r in rows.select("snapshot_day").distinct().collect()) == ["2026-10-01", "2026-10-02"]


def test_country_counts_survive_restarts(spark, scratch):
    root, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    _land(root, "2026-10-01", "a.json", [1, 2])
    jobs.run_country_counts(spark, root, out, ckpt)
    _land(root, "2026-10-02", "b.json", [3])
    jobs.run_country_counts(spark, root, out, ckpt)
    jobs.run_country_counts(spark, root, out, ckpt)
    assert [(r["country"], r["freq"]) for r in jobs.read_country_counts(spark, out).collect()] == [("Peru", 3)]


def test_daily_users_drop_late_files_and_emit_closed_days(spark, scratch):
    root, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    day = 86_400
    base = 1_790_812_800  # 2026-10-01 00:00 UTC
    _land(root, "2026-10-01", "a.json", [1, 2], mtime=base + 3600)
    _land(root, "2026-10-01", "b.json", [2, 3], mtime=base + 3 * day - 1)
    jobs.run_daily_users_late_cutoff(spark, root, out, ckpt)
    _land(root, "2026-10-01", "c.json", [4], mtime=base + 3 * day)
    _land(root, "2026-10-05", "d.json", [5], mtime=base + 4 * day + 60)
    jobs.run_daily_users_late_cutoff(spark, root, out, ckpt)
    result = {str(r["snapshot_day"]): (r["users"], r["files"]) for r in jobs.daily_users_result(spark, out).collect()}
    assert result == {"2026-10-01": (3, 2), "2026-10-05": (1, 1)}
    emitted = {str(r["snapshot_day"]) for r in jobs.emitted_days(spark, out).collect()}
    assert emitted == {"2026-10-01"}
    dropped = [r["file_name"] for r in spark.read.parquet(os.path.join(out, "dropped")).collect()]
    assert dropped == ["landing/users/2026-10-01/c.json"]


def test_refresh_result_does_not_depend_on_batch_size(spark, scratch):
    root = os.path.join(scratch, "in")
    stamp = time.time() - 100
    for n, (day, ids) in enumerate([("2026-10-01", [1]), ("2026-10-03", [2, 3]), ("2026-10-02", [4]), ("2026-10-03", [5])]):
        _land(root, day, f"f{n}.json", ids, mtime=stamp + n)
    results = []
    for per_batch in (1, 1000):
        out = os.path.join(scratch, f"out{per_batch}")
        jobs.run_snapshot_refresh(spark, root, f"{out}/t", f"{out}/r", f"{out}/c", max_files_per_trigger=per_batch)
        results.append(_ids(jobs.read_target(spark, f"{out}/t")))
    assert results[0] == results[1] == ["2", "3", "5"]


def test_refresh_keeps_the_report_current(spark, scratch):
    root, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def users():
        jobs.run_snapshot_refresh(spark, root, f"{out}/t", f"{out}/r", f"{out}/c", report=f"{out}/report")
        rows = jobs.read_report(spark, f"{out}/report").where("section = 'users'").collect()
        return rows[0]["value"]

    _land(root, "2026-10-01", "a.json", [1, 2, 3])
    assert users() == 3
    _land(root, "2026-10-02", "b.json", [4])
    assert users() == 1


def test_each_file_is_parsed_once(spark):
    files = spark.createDataFrame([("a", '[{"id": "1"}]')], "file_name string, content string").selectExpr("*", "date'2026-10-01' snapshot_day", "now() landed_at").repartition(2)
    counts = landed_records(parsed_landings(files)).groupBy("country").count()
    # One parse for arrays, one for lines.
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 2


def test_the_stream_lists_folders_and_takes_only_files_in_them(spark, scratch):
    root = os.path.join(scratch, "in")
    for n in range(40):
        _land(root, "2026-10-01", f"f{n}.json", [n])
    _land(root, "2026-10-01", "notes.txt", [90])
    _land(root, "2026-10-01/older", "g.json", [91])
    _land(root, ".", "h.json", [92])
    stream = landing_stream(spark, root)
    query = stream.select("file_name").writeStream.format("memory").queryName("landed_names").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {r[0] for r in spark.table("landed_names").collect()} == {f"landing/users/2026-10-01/f{n}.json" for n in range(40)}


def test_batches_are_written_without_keeping_their_records(spark, scratch, monkeypatch):
    def refuse(*_):
        raise AssertionError("the records of a batch are kept")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    root = os.path.join(scratch, "in")
    _land(root, "2026-10-01", "a.json", [1, 2])
    # A cut-off download, made up for this test.
    _land(root, "2026-10-01", "b.json", [], text='[{"id": "4"')
    for name, run, read in (("history", jobs.run_snapshot_history, jobs.read_history), ("target", jobs.run_snapshot_refresh, jobs.read_target)):
        out = os.path.join(scratch, name)
        run(spark, root, f"{out}/rows", f"{out}/rejected", f"{out}/ckpt")
        assert _ids(read(spark, f"{out}/rows")) == ["1", "2"]
        refused = jobs.rejected_files(spark, f"{out}/rejected").select("file_name", "reason", "snapshot_day").collect()
        assert [(r[0], r[1], str(r[2])) for r in refused] == [("landing/users/2026-10-01/b.json", "malformed", "2026-10-01")]
