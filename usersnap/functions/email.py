"""E-mail derived keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from usersnap.functions._cols import as_column, strip_whitespace

# First '@' that is followed by one or more non-dot characters and a dot; the
# label is the text in between. A capture group keeps the pattern portable.
DOMAIN_LABEL_PATTERN = r"@([^.]+)\."


def email_domain(c) -> Column:
    """First domain label after '@', case kept: '' when absent, NULL for NULL."""
    return F.regexp_extract(as_column(c), DOMAIN_LABEL_PATTERN, 1)


def email_key(c) -> Column:
    """Address used to link users: trimmed and lower-cased; NULL when empty."""
    key = F.lower(strip_whitespace(c))
    return F.when(key != "", key)
