"""Column expressions used by every job.

All of them are compositions of Spark built-ins, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from usersnap.functions.country import country_key, normalize_country
from usersnap.functions.dates import parse_date, parse_date_legacy
from usersnap.functions.email import email_domain, email_key
from usersnap.functions.ids import id_kind, integer_id
from usersnap.functions.ip import ip_kind, ip_validity

__all__ = [
    "country_key",
    "normalize_country",
    "parse_date",
    "parse_date_legacy",
    "email_domain",
    "email_key",
    "id_kind",
    "integer_id",
    "ip_kind",
    "ip_validity",
]
