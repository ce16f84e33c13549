"""Spelling variants against a comparison of all pairs. All words here are made up for the tests."""

from __future__ import annotations

import itertools
import random

from usersnap.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[k + (len(a) == len(b)) :] == long[k + 1 :]


def changed(draw: random.Random, word: str) -> str:
    k = draw.randrange(len(word) + 1)
    return word[:k] + draw.choice(["", "a", "é", "b"]) + word[k + draw.randint(0, 1) :]


def test_near_words_equal_all_pairs(spark):
    draw = random.Random(5)
    listed = {"".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(150)}
    listed |= {changed(draw, w) for w in list(listed)} | {"a" * n for n in range(6, 12)}
    long = ["".join(draw.choices("abcdef", k=n)) for n in (38, 39, 40, 41, 90)]
    listed |= {changed(draw, w) for w in long for _ in range(4)} | set(long)
    got = {(r.word, r.near) for r in spelling.near_words(spark.createDataFrame([(w,) for w in sorted(listed)], "word string")).collect()}
    assert got == {pair for a, b in itertools.combinations(listed, 2) if one_edit(a, b) for pair in ((a, b), (b, a))}


def test_forms_lead_to_the_most_frequent_word(spark):
    counts = [("planets", 500), ("planet", 500), ("plaanet", 20), ("plaannet", 4), ("orchid", 10), ("orchiid", 2), (None, 3)]
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert got == {
        "planets": (None, "planets", 500, 1, None),
        "planet": (None, "planet", 500, 2, None),
        "plaanet": ("planet", "planet", 20, 2, 500),
        "plaannet": ("plaanet", "planet", 4, 1, 20),
        "orchid": (None, "orchid", 10, 1, None),
        "orchiid": ("orchid", "orchid", 2, 1, 10),
    }


def test_word_counts_of_odd_texts(spark):
    texts = ["Écoles ÉCOLES écoles", "garden,garden;GARDEN 7garden8", "gardenÿ short", None, "", "x" * 3_000_000, "gardenĀgarden", "Écolés"]
    documents = spark.createDataFrame([(t, "other") for t in texts], "text string, word string")
    got = {r.word: r.n for r in spelling.word_counts(documents).collect()}
    assert got == {"garden": 6}
    repeated = spark.createDataFrame([("Über-Gärten",)] * 7, "text string")
    assert {r.word: r.n for r in spelling.word_counts(repeated).collect()} == {"gärten": 7}
    assert spelling.spelling_variants(spelling.word_counts(repeated.where("false"))).count() == 0


def test_words_are_not_sent_to_every_executor(spark):
    listed = spark.createDataFrame([("planet",), ("planets",), ("orchid",)], "word string")
    plan = spelling.near_words(listed)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
