"""DuckDB statements that state what some jobs return, used to test them.

Each ``sql/<job>.sql`` file is one statement over views named after the
project tables (``user_records``, ``landed_files``, ``stored_users``,
``column_rules``). They are written independently of the Spark plans, so a
match between the two is evidence that both read the rules the same way.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(job: str) -> str:
    """The reference statement of `job`."""
    return resources.files(__package__).joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")
