"""Operators on small made-up tables: order, ties, empty input, partitioning, plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from usersnap.operators.clean import clean_users
from usersnap.operators.frequency import extremes, frequency, ranked, top_k


def _keys(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "k string")


def _extremes(spark, keys, partitions=1):
    df = _keys(spark, keys).repartition(partitions)
    rows = extremes(frequency(df, "k", "k", "n"), "k", "n").collect()
    return sorted((r["extreme"], r["position"], r["k"], r["n"]) for r in rows)


@pytest.mark.parametrize(
    "keys,want",
    [
        ([], []),
        (["a", "a"], [("bottom", 0, "a", 2), ("top", 0, "a", 2)]),
        (["a", "b", "c"], [("bottom", 2, "c", 1), ("top", 0, "a", 1)]),
        (["a", "a", "b", None], [("bottom", 2, None, 1), ("top", 0, "a", 2)]),
        (["b", "B", "é", "e"], [("bottom", 3, "é", 1), ("top", 0, "B", 1)]),
    ],
)
def test_extremes(spark, keys, want):
    assert _extremes(spark, keys) == want


def test_extremes_do_not_depend_on_partitioning(spark):
    keys = [f"k{i % 37}" for i in range(500)] + [None] * 3
    assert _extremes(spark, keys, 1) == _extremes(spark, keys, 7)


def test_ranked_and_top_k_agree_with_python_sort(spark):
    keys = [f"k{(i * 7) % 23}" for i in range(300)] + ["z"] * 40 + [None] * 5
    freq = frequency(_keys(spark, keys).repartition(5), "k", "k", "n")
    counts = {}
    for k in keys:
        counts[k] = counts.get(k, 0) + 1
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    want = [(i, k, n) for i, (k, n) in enumerate(order)]
    got = sorted((r["position"], r["k"], r["n"]) for r in ranked(freq, "k", "n").collect())
    assert got == want
    got_top = sorted((r["position"], r["k"], r["n"]) for r in top_k(freq, "k", "n", 10).collect())
    assert got_top == want[:10]


def test_frequencies_sum_to_row_count(spark, tables_dir):
    records = spark.read.parquet(f"{tables_dir}/user_records.parquet")
    total = frequency(records, "country", "country", "freq").agg(F.sum("freq")).first()[0]
    assert total == records.count()


def test_clean_users_keeps_rows_and_runs_in_one_stage(spark, tables_dir):
    records = spark.read.parquet(f"{tables_dir}/user_records.parquet")
    cleaned = clean_users(records)
    assert cleaned.count() == records.count()
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_country_frequency_scan_reads_only_country(spark, tables_dir):
    records = spark.read.parquet(f"{tables_dir}/user_records.parquet")
    plan = frequency(records, "country", "country", "freq")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<country:string>" in plan


def test_extremes_plan_has_no_global_sort(spark, tables_dir):
    records = spark.read.parquet(f"{tables_dir}/user_records.parquet")
    plan = extremes(frequency(records, "country", "country", "freq"), "country", "freq")._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan and "TakeOrdered" not in plan
