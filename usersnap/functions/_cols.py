"""Small helpers shared by the column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of the characters Spark's `\s` matches: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def as_column(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove surrounding white space (not only blanks) from a string column."""
    return F.regexp_replace(as_column(c), rf"^{WHITESPACE}+|{WHITESPACE}+$", "")
