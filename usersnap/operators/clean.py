"""The cleaning step of the daily extract job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from usersnap.functions import ip_validity, normalize_country, parse_date


def clean_users(raw: DataFrame, date_pattern: str = "dd/MM/yyyy") -> DataFrame:
    """Title-case `country`, parse `date`, append `ip_validity`.

    One projection over the input: no rows are dropped or added, every other
    column passes through untouched, and the plan has no exchange and no
    Python evaluation.
    """
    return raw.withColumns(
        {
            "country": normalize_country("country"),
            "date": parse_date("date", date_pattern),
            "ip_validity": ip_validity("ip_address"),
        }
    )
