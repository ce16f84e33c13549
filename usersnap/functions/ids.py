"""User id checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from usersnap.functions._cols import as_column

INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def integer_id(c) -> Column:
    """The id's 32-bit integer value, or NULL when it is not one.

    The text is trimmed of blanks and must be an optional sign and decimal
    digits; `try_cast` gives NULL when the value overflows an int.
    """
    t = F.trim(as_column(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def id_kind(c) -> Column:
    """What shape an id text has.

    'missing' (NULL), 'blank' (empty or only blanks), 'canonical' (an int32
    in its plain decimal spelling), 'spaced' (a canonical id inside blanks),
    'signed' (a leading '+'), 'padded' (leading zeros), 'overflow' (digits
    beyond the int32 range), 'fractional' (digits with a decimal point) or
    'other'.
    """
    c = as_column(c)
    t = F.trim(c)
    value = integer_id(c)
    canonical_text = value.cast("string")
    return (
        F.when(c.isNull(), "missing")
        .when(t == "", "blank")
        .when(value.isNotNull() & (c == canonical_text), "canonical")
        .when(value.isNotNull() & (t == canonical_text), "spaced")
        .when(value.isNotNull() & t.startswith("+"), "signed")
        .when(value.isNotNull(), "padded")
        .when(t.rlike(r"^[+-]?[0-9]+\z"), "overflow")
        .when(t.rlike(r"^[+-]?[0-9]*\.[0-9]+\z"), "fractional")
        .otherwise("other")
    )
