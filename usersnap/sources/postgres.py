"""Bulk loads for PostgreSQL, written as files: the job itself needs no connection.

`write_bulk_load` writes the rows in COPY's text format and a psql script that creates the
table if it is absent and replaces all of its rows in one transaction. Run the script in the
folder that holds it: ``psql -f load.sql/part-....txt``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that COPY's text format writes as two; the backslash comes first.
_ESCAPED = [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]
DATA, SCRIPT = "rows", "load.sql"


def copy_line(columns: Sequence[str]) -> Column:
    """The columns as one line of COPY's text format, without its end.

    NULL is written as ``\\N``. Text cannot hold the character U+0000 in PostgreSQL: it is dropped.
    """

    def field(name: str) -> Column:
        value = F.replace(F.col(name).cast("string"), F.lit("\x00"), F.lit(""))
        for plain, written in _ESCAPED:
            value = F.replace(value, F.lit(plain), F.lit(written))
        return F.coalesce(value, F.lit("\\N"))

    return F.concat_ws("\t", *[field(c) for c in columns])


def quoted(name: str) -> str:
    """A table name, with or without a schema, as an SQL identifier."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in name.split("."))


def load_script(table: str, columns: Sequence[tuple[str, str]], files: Sequence[str]) -> str:
    """The psql script that replaces all rows of `table` by those of `files`."""
    target = quoted(table)
    names = ", ".join(quoted(c) for c, _ in columns)
    declared = ", ".join(f"{quoted(c)} {kind}" for c, kind in columns)
    copies = [f"\\copy {target} ({names}) FROM '{DATA}/{name}' WITH (FORMAT text, ENCODING 'UTF8')" for name in files]
    return "\n".join(["\\set ON_ERROR_STOP on", "BEGIN;", f"CREATE TABLE IF NOT EXISTS {target} ({declared});", f"DELETE FROM {target};", *copies, "COMMIT;"])


def write_bulk_load(lines: DataFrame, table: str, columns: Sequence[tuple[str, str]], folder: str) -> bool:
    """Write the column line of `lines` and the script below `folder`; False, and no file, without rows."""
    if lines.isEmpty():
        return False
    spark = lines.sparkSession
    lines.select("line").write.text(f"{folder}/{DATA}", lineSep="\n")
    written = spark.read.text(f"{folder}/{DATA}").select(F.col("_metadata.file_name").alias("name")).distinct()
    files = sorted(r["name"] for r in written.collect())  # one row per written file
    spark.createDataFrame([(load_script(table, columns, files),)], "script string").coalesce(1).write.text(f"{folder}/{SCRIPT}")
    return True
