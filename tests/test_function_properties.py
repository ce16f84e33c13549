"""Column functions against independent pure-Python versions, on generated strings."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from usersnap import functions as UF

# Alphabets that hit the interesting characters of each rule.
IP_CHARS = st.sampled_from(list("0123456789abcdefABCDEFgx.:+-_ /\n") + ["25", "255", "256", "01", "::", "0x"])
EMAIL_CHARS = st.sampled_from(list("ab.@ \tXé") + ["@.", ".@", "@@"])
DATE_CHARS = st.sampled_from(list("0123456789/ -") + ["29/02/", "31/04/", "/2020", "/2021"])


def _ipv4(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isascii() and p.isdigit() and str(int(p)) == p and int(p) <= 255 for p in parts)


def _ipv6(text: str) -> bool:
    groups = text.split(":")
    return len(groups) == 8 and all(1 <= len(g) <= 4 and all(c in "0123456789abcdefABCDEF" for c in g) for g in groups)


def python_ip_validity(text):
    return "valid" if text is not None and (_ipv4(text) or _ipv6(text)) else "invalid"


def python_email_domain(text):
    if text is None:
        return None
    for i, ch in enumerate(text):
        if ch != "@":
            continue
        j = i + 1
        while j < len(text) and text[j] != ".":
            j += 1
        if j > i + 1 and j < len(text):
            return text[i + 1 : j]
    return ""


def python_parse_date(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    day, month, year = int(text[:2]), int(text[3:5]), int(text[6:])
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def _spark_values(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(IP_CHARS, max_size=12).map("".join)), min_size=50, max_size=200))
def test_ip_validity_matches_python(spark, values):
    valid = ["10.0.0.1", "0.0.0.0", "1:2:3:4:5:6:7:8", "abcd:EF01:0:0:0:0:0:ffff"]
    values = values + valid
    assert _spark_values(spark, UF.ip_validity, values) == [python_ip_validity(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(EMAIL_CHARS, max_size=10).map("".join)), min_size=50, max_size=200))
def test_email_domain_matches_python(spark, values):
    assert _spark_values(spark, UF.email_domain, values) == [python_email_domain(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(DATE_CHARS, max_size=6).map("".join),
                          st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: d.strftime("%d/%m/%Y"))),
                min_size=50, max_size=200))
def test_parse_date_matches_python(spark, values):
    assert _spark_values(spark, UF.parse_date, values) == [python_parse_date(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aBcÉé ß-'(", max_size=12)), min_size=20, max_size=100))
def test_normalize_country_is_idempotent_and_case_blind(spark, values):
    once = _spark_values(spark, UF.normalize_country, values)
    assert _spark_values(spark, UF.normalize_country, once) == once
    lowered = [None if v is None else v.lower() for v in values]
    assert _spark_values(spark, UF.normalize_country, lowered) == once
