"""Country name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from usersnap.functions._cols import as_column, strip_whitespace


def normalize_country(c) -> Column:
    """Title-case every space-separated word; keep the spaces, do not trim.

    `initcap` lower-cases the text and upper-cases the first character after
    each blank, which is exactly the feed's rule; NULL stays NULL.
    """
    return F.initcap(as_column(c))


def country_key(c) -> Column:
    """Grouping key for spellings of one country: trimmed, then title-cased."""
    return F.initcap(strip_whitespace(c))
