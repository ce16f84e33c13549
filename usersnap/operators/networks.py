"""IP networks that send an outstanding share of all rows.

A network of any size counts only the rows that its own heavy subnetworks do not explain.
Every heavy network holds at least the wanted share, so no more than one over that share
exist for each prefix length, and everything after the counting is small.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usersnap.functions.ip import IPV4_PATTERN, IPV6_PATTERN
from usersnap.workspace import stored

_RESULT = "network string, rows long, own_rows long"


def _ipv4_number(c: Column) -> Column:
    parts = F.split(c, r"\.")
    return sum((F.shiftleft(parts[k].cast("long"), 24 - 8 * k) for k in range(1, 4)), F.shiftleft(parts[0].cast("long"), 24))


def _own_rows(least: int):
    """Go from the longest prefixes to the shortest and take away what heavy subnetworks explain."""

    def own(networks: pd.DataFrame) -> pd.DataFrame:
        explained: dict[tuple[int, int, str], int] = {}
        found = []
        for version, length, prefix, rows in networks.sort_values("length", ascending=False)[["version", "length", "prefix", "rows"]].itertuples(index=False):
            below = explained.pop((version, length, prefix), 0)
            if rows - below >= least:
                found.append((_written(version, length, prefix), rows, rows - below))
                below = rows
            if length and below:
                parent = (4, length - 1, prefix[:-1]) if version == 4 else (6, length - 16, prefix.rpartition(":")[0])
                explained[parent] = explained.get(parent, 0) + below
        return pd.DataFrame(found, columns=["network", "rows", "own_rows"])

    return own


def _written(version: int, length: int, prefix: str) -> str:
    if version == 4:
        number = int(prefix.ljust(32, "0"), 2)
        return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0)) + f"/{length}"
    groups = prefix.split(":") if prefix else []
    return ":".join([*groups, *["0"] * (8 - len(groups))]) + f"/{length}"


def heavy_networks(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Networks with at least `share` of all rows that have a valid address in `column`.

    IPv4 networks have any prefix length, IPv6 networks a multiple of 16 bits. Returns network
    (with its length), rows (all in it) and own_rows (those in none of its heavy subnetworks).
    Without valid addresses there are no rows.
    """
    address = F.col(column)
    four = df.where(address.rlike(IPV4_PATTERN)).groupBy(F.lpad(F.bin(_ipv4_number(address)), 32, "0").alias("bits")).agg(F.count("*").alias("n"))
    groups = F.transform(F.split(F.lower(address), ":"), lambda g: F.regexp_replace(g, "^0+(?=.)", ""))
    six = df.where(address.rlike(IPV6_PATTERN)).groupBy(groups.alias("groups")).agg(F.count("*").alias("n"))
    four, six = stored(four, "networks"), stored(six, "networks")
    total = sum(t.agg(F.sum("n")).first()[0] or 0 for t in (four, six))
    least = max(1, ceil(Fraction(str(share)) * total))

    # Longer prefixes are counted only inside the heavy ones of 16 bits: at most 1 / share of them.
    half = stored(four.groupBy(F.substring("bits", 1, 16).alias("half")).agg(F.sum("n").alias("n")), "networks")
    inside = four.withColumn("half", F.substring("bits", 1, 16)).join(F.broadcast(half.where(F.col("n") >= least).select("half")), "half", "left_semi")
    lengths = {"half": (half, 0, 16), "bits": (inside, 17, 32)}
    counted = [rows.select(F.lit(4).alias("version"), F.explode(F.sequence(F.lit(low), F.lit(high))).alias("length"), c, "n").select("version", "length", F.substr(c, F.lit(1), F.col("length")).alias("prefix"), "n") for c, (rows, low, high) in lengths.items()]
    of_six = six.select(F.lit(6).alias("version"), F.explode(F.sequence(F.lit(0), F.lit(8))).alias("k"), "groups", "n")
    counted.append(of_six.select("version", (F.col("k") * 16).alias("length"), F.array_join(F.slice("groups", F.lit(1), F.col("k")), ":").alias("prefix"), "n"))
    networks = counted[0].unionByName(counted[1]).unionByName(counted[2]).groupBy("version", "length", "prefix").agg(F.sum("n").alias("rows")).where(F.col("rows") >= least)
    return networks.groupBy("version").applyInPandas(_own_rows(least), _RESULT)
