"""Repeated byte strings against a count of all strings. All texts here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from usersnap.llm import repeated_bytes
from usersnap.llm.transform import common_prefixes


def expected(texts: list[str | None]) -> list[tuple[bytes, list[tuple[int, int]]]]:
    rows = [(t or "").encode() for t in texts]
    size = repeated_bytes.LENGTH
    seen = Counter(row[k : k + size] for row in rows for k in range(len(row) - size + 1))
    out = []
    for row in rows:
        removed = np.zeros(len(row) + 2, bool)
        for k in range(len(row) - size + 1):
            if seen[row[k : k + size]] > 1:
                removed[k + 1 : k + 1 + size] = True
        edges = np.flatnonzero(removed[1:] != removed[:-1]).reshape(-1, 2).tolist()
        out.append((bytes(b for b, r in zip(row, removed[1:], strict=False) if not r), [tuple(e) for e in edges]))
    return out


def texts() -> list[str | None]:
    draw = random.Random(8)

    def prose(n: int) -> str:
        return " ".join(draw.choice(["so", "é", "thing", "over", "ßx", "under", "and"]) + str(draw.randint(0, 99)) for _ in range(n))

    base = prose(400)
    out = [base, base, None, "", "a" * 1000, "ab" * 350, "ab" * 200, "b" * 400, "c" * 399, "d" * 401]
    for _ in range(25):
        at, size = draw.randint(0, 1500), draw.choice([390, 399, 400, 401, 450, 900])
        passage = base[at : at + size]
        out.append(prose(draw.randint(0, 40)) + passage + prose(draw.randint(0, 40)))
        changed = draw.randint(0, len(passage) - 1)
        out.append(prose(3) + passage[:changed] + "#" + passage[changed:] + prose(3))
    return out


@pytest.mark.parametrize("part", [repeated_bytes.PART, 3])
def test_repeated_bytes_equal_a_count_of_all_strings(spark, monkeypatch, part):
    monkeypatch.setattr(repeated_bytes, "PART", part)
    rows = [(k, t, 1) for k, t in enumerate(texts())]
    found = repeated_bytes.repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, mark int"))
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.spans]) for r in found.collect()}
    assert got == dict(enumerate(expected([t for _, t, _ in rows])))


def test_equal_rows_and_rows_without_id(spark):
    rows = [(1, "x y" * 200), (1, "x y" * 200), (None, "z" * 450), (None, "w" * 300), (2, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in repeated_bytes.repeated_bytes(documents).collect())
    assert got == [(0, 300, 300), (0, 450, 0), (1, 600, 0), (1, 600, 0), (2, 0, 0)]
    assert repeated_bytes.repeated_bytes(documents.where("false")).count() == 0


def test_long_texts_are_read_in_stretches(spark):
    passage = "".join(random.Random(2).choices("abcdefgh ", k=700))
    other = "".join(random.Random(3).choices("ijklmnop ", k=(1 << 20) - 300))
    documents = spark.createDataFrame([(1, other + passage + "end"), (2, passage)], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in repeated_bytes.repeated_bytes(documents).collect()}
    assert got == {1: [(len(other), len(other) + 700)], 2: [(0, 700)]}


def test_transform_sorts_all_suffixes():
    draw = random.Random(1)
    for _ in range(100):
        strings = [[draw.randint(1, 3) for _ in range(draw.randint(1, 12))] for _ in range(draw.randint(1, 8))]
        ends = np.cumsum([len(s) for s in strings])
        places, common = common_prefixes(np.array(sum(strings, [])), ends)
        suffixes = sorted((int(places[e - len(s) + j]), s[j:]) for s, e in zip(strings, ends, strict=True) for j in range(len(s)))
        assert [p for p, _ in suffixes] == list(range(len(strings), len(strings) + len(suffixes)))
        for (_, a), (place, b) in zip(suffixes, suffixes[1:]):
            assert a <= b
            assert common[place] == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
