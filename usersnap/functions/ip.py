"""IP address validation as native regular expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from usersnap.functions._cols import as_column

# One IPv4 octet: the canonical decimal spelling of 0-255, no sign, no
# leading zero.
OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"\A{OCTET}(\.{OCTET}){{3}}\z"

# Full-form IPv6: exactly eight groups of one to four ASCII hex digits. No
# `::` compression, no embedded IPv4.
HEX_GROUP = r"[0-9A-Fa-f]{1,4}"
IPV6_PATTERN = rf"\A{HEX_GROUP}(:{HEX_GROUP}){{7}}\z"


def ip_validity(c) -> Column:
    """'valid' for a full IPv4 or full-form IPv6 text, else 'invalid' (NULL too)."""
    c = as_column(c)
    ok = c.rlike(IPV4_PATTERN) | c.rlike(IPV6_PATTERN)
    return F.when(F.coalesce(ok, F.lit(False)), "valid").otherwise("invalid")


def ip_kind(c) -> Column:
    """'missing', 'ipv4', 'ipv6' or 'invalid'."""
    c = as_column(c)
    return (
        F.when(c.isNull(), "missing")
        .when(c.rlike(IPV4_PATTERN), "ipv4")
        .when(c.rlike(IPV6_PATTERN), "ipv6")
        .otherwise("invalid")
    )
