"""Day-first date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from usersnap.functions._cols import as_column

# The whole text must be dd/MM/yyyy with zero-padded fields; `\z` (not `$`)
# so that a trailing newline does not slip through.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# The legacy reader used the pattern dd/mm/yyyy, where `mm` is minutes: the
# day must be 01-31, the middle field 00-59, and the month is always January.
LEGACY_PATTERN = r"^(0[1-9]|[12][0-9]|3[01])/[0-5][0-9]/[0-9]{4}\z"


def parse_date(c, pattern: str = "dd/MM/yyyy") -> Column:
    """Parse a dd/MM/yyyy date; anything else, or an impossible date, is NULL.

    `try_to_date` never raises under ANSI mode, and the regex guard rejects
    unpadded fields and trailing text that the datetime parser would accept.
    Passing another pattern parses with that pattern and no guard.
    """
    c = as_column(c)
    if pattern != "dd/MM/yyyy":
        return F.try_to_date(c, pattern)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def parse_date_legacy(c) -> Column:
    """Reproduce the legacy `dd/mm/yyyy` reading: year-01-day, middle field ignored."""
    c = as_column(c)
    return F.when(
        c.rlike(LEGACY_PATTERN),
        F.make_date(F.substring(c, 7, 4).cast("int"), F.lit(1), F.substring(c, 1, 2).cast("int")),
    )
