"""Physical plans of the jobs: JVM-only evaluation and single scans of the records table."""

from __future__ import annotations

import re

import pytest

from tests.jobs import job


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_snapshot_scans_records_once(spark, tables_dir):
    from usersnap.operators.landings import latest_snapshot
    from usersnap.sources.tables import landed_files, user_records

    plan = _plan(latest_snapshot(user_records(spark, tables_dir), landed_files(spark, tables_dir)))
    assert len(re.findall(r"FileScan parquet [^\n]*user_records", plan)) == 1


def test_record_scans_read_only_needed_columns(spark, tables_dir):
    plan = _plan(job("country_frequency_by_day")(spark, tables_dir))
    scan = next(line for line in plan.splitlines() if re.search(r"FileScan parquet [^\n]*user_records", line))
    assert "ReadSchema: struct<landing_id:bigint,country:string>" in scan


@pytest.mark.parametrize("name", ["top_k_countries", "top_k_email_domains", "preview"])
def test_top_k_jobs_use_a_per_partition_top_k(spark, tables_dir, name):
    assert "TakeOrderedAndProject" in _plan(job(name)(spark, tables_dir))


def test_extremes_jobs_sort_nothing(spark, tables_dir):
    for name in ("country_extremes", "email_domain_extremes", "daily_report_history"):
        plan = _plan(job(name)(spark, tables_dir))
        assert "Exchange rangepartitioning" not in plan and "TakeOrdered" not in plan
