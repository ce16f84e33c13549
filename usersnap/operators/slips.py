"""Values that are probably typing slips of much more common ones.

Two texts one slip apart (a character added, left out or replaced, or two neighbours swapped)
agree once the right character is left out of one or both. So texts are joined on what remains
of them without each character, and never compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usersnap.workspace import stored


def _without(c: str, place: Column) -> Column:
    """The text without the character at `place` (from 1); all of it for place 0."""
    cut = F.concat(F.substr(c, F.lit(1), place - 1), F.substr(c, place + 1))
    return F.when(place == 0, F.col(c)).otherwise(cut)


def _one_slip(a: str, b: str) -> Column:
    """True for texts one slip apart."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda k: F.concat(F.substr(a, F.lit(1), k - 1), F.substr(a, k + 1, F.lit(1)), F.substr(a, k, F.lit(1)), F.substr(a, k + 2)) == F.col(b))
    distance = F.levenshtein(a, b, 2)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def probable_slips(counts: DataFrame, value: str, weight: str, factor: int) -> DataFrame:
    """Each value with its most common near value, if that is `factor` times as common.

    `counts` has distinct texts in `value` and how common they are in `weight`. Returns both
    columns, suggestion and suggestion_<weight>; of equally common ones the first by code point.
    """
    places = F.explode(F.sequence(F.lit(0), F.length(value))).alias("place")
    keyed = stored(counts.select(value, weight, places).select(value, weight, _without(value, F.col("place")).alias("rest")).distinct(), "slips")
    theirs = keyed.select(F.col(value).alias("suggestion"), F.col(weight).alias("common"), "rest")
    # Only a much more common value can be a suggestion, which leaves few pairs.
    pairs = keyed.join(theirs, "rest").where(F.col("common") >= factor * F.col(weight)).where(F.col("suggestion") != F.col(value))
    near = pairs.select(value, weight, "suggestion", "common").distinct().where(_one_slip(value, "suggestion"))
    best = near.groupBy(value, weight).agg(F.min(F.struct((-F.col("common")).alias("n"), "suggestion")).alias("best"))
    return best.select(value, weight, F.col("best.suggestion").alias("suggestion"), (-F.col("best.n")).alias(f"suggestion_{weight}"))
