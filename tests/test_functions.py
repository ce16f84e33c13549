"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usersnap import functions as UF


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["out"] for r in df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()]


COUNTRIES = [
    ("china", "China"),
    ("uNITED sTATES", "United States"),
    ("USA", "Usa"),
    ("Bosnia and Herzegovina", "Bosnia And Herzegovina"),
    ("guinea-bissau", "Guinea-bissau"),
    ("côte d'ivoire", "Côte D'ivoire"),
    ("åland islands", "Åland Islands"),
    ("cocos (keeling) islands", "Cocos (keeling) Islands"),
    (" peru ", " Peru "),
    ("a\tb", "A\tb"),
    ("", ""),
    (None, None),
]


def test_normalize_country(spark):
    assert _apply(spark, UF.normalize_country, [c for c, _ in COUNTRIES]) == [w for _, w in COUNTRIES]


def test_normalize_country_laws(spark):
    values = [c for c, _ in COUNTRIES if c is not None]
    once = _apply(spark, UF.normalize_country, values)
    assert _apply(spark, UF.normalize_country, once) == once
    assert _apply(spark, UF.normalize_country, [v.upper() for v in values]) == once
    assert [len(v) for v in once] == [len(v) for v in values]


def test_country_key_trims_white_space(spark):
    assert _apply(spark, UF.country_key, ["  cHINA\n", "\tsouth  africa ", None]) == ["China", "South  Africa", None]


DATES = [
    ("17/04/2022", dt.date(2022, 4, 17)),
    ("05/01/2021", dt.date(2021, 1, 5)),
    ("29/02/2020", dt.date(2020, 2, 29)),
    ("29/02/2021", None),
    ("31/04/2021", None),
    ("15/13/2021", None),
    ("32/01/2021", None),
    ("7/4/2022", None),
    ("2022-04-17", None),
    ("17/04/2022 ", None),
    ("17/04/2022\n", None),
    ("17/04/2022 x", None),
    ("", None),
    (None, None),
]


def test_parse_date(spark):
    assert _apply(spark, UF.parse_date, [d for d, _ in DATES]) == [w for _, w in DATES]


LEGACY = [
    ("17/04/2022", dt.date(2022, 1, 17)),
    ("05/01/2021", dt.date(2021, 1, 5)),
    ("29/02/2021", dt.date(2021, 1, 29)),
    ("31/04/2021", dt.date(2021, 1, 31)),
    ("15/13/2021", dt.date(2021, 1, 15)),
    ("15/60/2021", None),
    ("32/01/2021", None),
    ("00/01/2021", None),
    ("7/4/2022", None),
    ("2022-04-17", None),
    (None, None),
]


def test_parse_date_legacy(spark):
    assert _apply(spark, UF.parse_date_legacy, [d for d, _ in LEGACY]) == [w for _, w in LEGACY]


IPS = [
    ("192.168.0.1", "valid"),
    ("0.0.0.0", "valid"),
    ("255.255.255.255", "valid"),
    ("192.168.0.1000", "invalid"),
    ("256.1.1.1", "invalid"),
    ("01.2.3.4", "invalid"),
    ("+1.2.3.4", "invalid"),
    (" 1.2.3.4", "invalid"),
    ("1.2.3.4\n", "invalid"),
    ("1.2.3", "invalid"),
    ("1.2.3.", "invalid"),
    ("1.2.3.4/24", "invalid"),
    ("", "invalid"),
    ("2001:0db8:85a3:0:0:8A2E:0370:7334", "valid"),
    ("2001:DB8:0:0:0:0:A:1", "valid"),
    ("::1", "invalid"),
    ("1::3:4:5:6:7:8", "invalid"),
    ("::ffff:1.2.3.4", "invalid"),
    ("12345:2:3:4:5:6:7:8", "invalid"),
    ("g:2:3:4:5:6:7:8", "invalid"),
    ("0x1f:2:3:4:5:6:7:8", "invalid"),
    ("+1:2:3:4:5:6:7:8", "invalid"),
    ("1_0:2:3:4:5:6:7:8", "invalid"),
    (" 1:2:3:4:5:6:7:8", "invalid"),
    ("1:2:3:4:5:6:7:8\n", "invalid"),
    (None, "invalid"),
]


def test_ip_validity(spark):
    assert _apply(spark, UF.ip_validity, [v for v, _ in IPS]) == [w for _, w in IPS]


def test_ip_kind(spark):
    got = _apply(spark, UF.ip_kind, ["10.0.0.1", "1:2:3:4:5:6:7:8", "::1", None, ""])
    assert got == ["ipv4", "ipv6", "invalid", "missing", "invalid"]


EMAILS = [
    ("a@google.com", "google"),
    ("a@google.co.uk", "google"),
    ("a.b@mail.example.org", "mail"),
    ("a@Google.com", "Google"),
    ("a@b@c.com", "b@c"),
    ("a@.b@c.d", "c"),
    ("a@localhost", ""),
    ("nobody", ""),
    ("a@.com", ""),
    ("", ""),
    (None, None),
]


def test_email_domain(spark):
    assert _apply(spark, UF.email_domain, [e for e, _ in EMAILS]) == [w for _, w in EMAILS]


def test_email_key(spark):
    assert _apply(spark, UF.email_key, [" A@B.com\n", "", "  ", None]) == ["a@b.com", None, None, None]


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), (" 12 ", 12), ("+7", 7), ("-3", -3), ("012", 12), ("2147483647", 2147483647),
     ("2147483648", None), ("-2147483649", None), ("12.5", None), ("x12", None), ("", None), (None, None)],
)
def test_integer_id(spark, text, value):
    assert _apply(spark, UF.integer_id, [text]) == [value]


def test_id_kind(spark):
    values = ["12", " 12", "+12", "012", "-0", "99999999999", "12.5", "x12", "", "  ", None, "-7"]
    want = ["canonical", "spaced", "signed", "padded", "padded", "overflow", "fractional", "other", "blank", "blank", "missing", "canonical"]
    assert _apply(spark, UF.id_kind, values) == want
