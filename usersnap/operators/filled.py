"""Missing and unusable values replaced by the last usable ones of the same person."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usersnap.workspace import stored


def filled_from_history(rows: DataFrame, history: DataFrame, person: Sequence[str], usable: Mapping[str, Column], newest: Sequence[str]) -> DataFrame:
    """`rows` with each unusable value replaced by the person's newest usable one in `history`.

    `usable` says for each column when its value is one. Two rows belong to the same person if
    they agree in all columns of `person`, none of them NULL. `newest` orders the history.
    Values without a replacement stay. Adds filled: the names of replaced columns, in order.
    """
    known = history.where(F.forall(F.array(*person), lambda v: v.isNotNull()))
    last = [F.max(F.when(ok, F.struct(*newest, F.col(c).alias("value")))).getField("value").alias(f"last_{c}") for c, ok in usable.items()]
    # Stored, so that Spark can split the rows of a person who fills a whole partition.
    persons = stored(known.groupBy(*person).agg(*last), "filled")
    joined = rows.join(persons, list(person), "left")
    replaced = {c: ~F.coalesce(ok, F.lit(False)) & F.col(f"last_{c}").isNotNull() for c, ok in usable.items()}
    names = F.array_compact(F.array(*[F.when(replaced[c], F.lit(c)) for c in sorted(usable)]))
    values = {c: F.when(r, F.col(f"last_{c}")).otherwise(F.col(c)) for c, r in replaced.items()}
    return joined.select(*[values[c].alias(c) if c in values else F.col(c) for c in rows.columns], names.alias("filled"))
