"""Fixed schemas of the user feed and of the target table."""

from pyspark.sql import types as T

# The eight payload fields of one user record, in the order the feed declares.
RAW_FIELDS = [
    "country",
    "date",
    "email",
    "first_name",
    "gender",
    "id",
    "ip_address",
    "last_name",
]

# The fixed read schema: every field a nullable string, nothing inferred.
RAW_USER_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

# Columns of the cleaned table, in the target's declared order.
CLEAN_FIELDS = RAW_FIELDS + ["ip_validity"]

# Raw fields that describe a user, i.e. everything but the id.
PAYLOAD_FIELDS = [c for c in RAW_FIELDS if c != "id"]

# Types the clean job writes (not the declared DDL types): only date is a date.
CLEAN_TYPES = {name: ("date" if name == "date" else "string") for name in CLEAN_FIELDS}
