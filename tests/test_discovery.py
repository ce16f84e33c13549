"""Discovered networks, dependencies and slips, and stored summaries, against plain computations.

All records here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from usersnap.operators.networks import heavy_networks
from usersnap.operators.slips import probable_slips


def _prefixes(address: str) -> list[tuple[int, str]]:
    if ":" in address:
        groups = [f"{int(g, 16):x}" for g in address.split(":")]
        return [(16 * k, ":".join(groups[:k] + ["0"] * (8 - k)) + f"/{16 * k}") for k in range(9)]
    number = int("".join(f"{int(p):08b}" for p in address.split(".")), 2)
    kept = [(n, number >> (32 - n) << (32 - n)) for n in range(33)]
    return [(n, ".".join(str(v >> s & 255) for s in (24, 16, 8, 0)) + f"/{n}") for n, v in kept]


@pytest.mark.parametrize("share", [0.01, 0.07])
def test_heavy_networks_equal_a_count_at_every_length(spark, share):
    draw = random.Random(4)
    addresses = [f"10.{draw.choice([1, 2, 200])}.{draw.randint(0, 3)}.{int(draw.expovariate(0.05)) % 256}" for _ in range(900)]
    addresses += [f"2001:DB8:{draw.randint(0, 2):x}:00{draw.randint(0, 9)}:0:0:0:{draw.randint(0, 40):x}" for _ in range(400)] + ["9.9.9.9"] * 500
    left, heavy = list(range(len(addresses))), {}
    every = [dict(_prefixes(a)) for a in addresses]
    total = Counter(network for e in every for network in e.values())
    for length in range(128, -1, -1):
        for family in (":", "."):
            own = Counter(every[k][length] for k in left if length in every[k] and family in addresses[k])
            found = {n: c for n, c in own.items() if c >= share * len(addresses)}
            heavy |= {n: (total[n], c) for n, c in found.items()}
            left = [k for k in left if family not in addresses[k] or every[k].get(length) not in found]
    odd = [None, "", "010.1.1.1", "10.1.1.1\n", "::1", "1.2.3", "10.1.1.256"]
    rows = [(a, 1) for a in addresses + odd]
    table = spark.createDataFrame(rows, "ip string, rows int")
    assert {r.network: (r["rows"], r.own_rows) for r in heavy_networks(table, "ip", share).collect()} == heavy
    assert heavy_networks(table.where("ip is null"), "ip", share).count() == 0


def test_slips_of_every_kind(spark):
    counts = [("mail.org", 50), ("mial.org", 2), ("mai.org", 3), ("maill.org", 10), ("mall.org", 11), ("mlia.org", 1), ("nail.org", 50), ("rg", 1), ("gr", 9), ("org", 5)]
    got = {tuple(r) for r in probable_slips(spark.createDataFrame(counts, "domain string, users long"), "domain", "users", 5).collect()}
    assert got == {("mial.org", 2, "mail.org", 50), ("mai.org", 3, "mail.org", 50), ("maill.org", 10, "mail.org", 50), ("rg", 1, "gr", 9)}
