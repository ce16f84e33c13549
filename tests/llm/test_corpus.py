"""Corpus operators against plain computations, on rows that the tests build.

All documents, insults, credentials and addresses here are made up for the tests.
"""

from __future__ import annotations

import html
import itertools
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from usersnap.llm import decontamination, exact_duplicates, languages, main_text, near_duplicates, packing, personal_data, repeated_passages, secrets, toxicity

TOKENIZER = Path(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def prose(seed: int, n: int, letters: str = "aeioulnrst") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """NULLs, empty and very long texts, repeated rows and ids; the last column's name clashes with an inner one."""
    return [(1, "", "en", "x"), (2, None, "en", "x"), (None, "alone here", None, None), (3, " \n\t", "en", "x"), (4, prose(1, 60_000), "en", "x"), (5, "same row", "en", "x"), (5, "same row", "en", "x"), (6, "éè \U0001f642", None, "x")]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(odd_rows(), "doc_id long, text string, lang string, digest string")


@pytest.fixture
def none(odd):
    return odd.where("false")


def shingle_set(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def test_near_duplicates_equal_all_pairs(spark):
    texts, draw = [], random.Random(4)
    for group in range(12):
        base = prose(group, 120).split()
        for _ in range(6):
            words = list(base)
            for _ in range(draw.choice([0, 1, 2, 5, 9])):
                words[draw.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += ["two words", "Two  words", "", None]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()}
    root = list(range(len(texts)))
    sets = [shingle_set(t, 3) for t in texts]
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    assert {k: r.component_id for k, r in got.items()} == dict(enumerate(root))
    assert all(r.n_shingles == len(sets[k]) and r.kept == (root[k] == k) for k, r in got.items())


def test_links_join_across_blocks_only():
    sets = [np.arange(100, dtype=np.uint64), np.arange(1, 101, dtype=np.uint64), np.arange(2, 102, dtype=np.uint64)]
    assert len(near_duplicates.links(sets, np.array([0, 0, 0]), 85)) == 2
    assert near_duplicates.links(sets[:2], np.array([0, 1]), 99) == []


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
@pytest.mark.parametrize("apart", [False, True])
def test_links_join_what_all_pairs_join(percent, apart):
    draw = np.random.default_rng(percent)
    base = [draw.integers(0, 400, 60) for _ in range(12)]
    sets = [np.unique(np.concatenate([base[k % 12][: draw.integers(1, 61)], draw.integers(0, 400, draw.integers(0, 12))])).astype(np.uint64) for k in range(300)]
    blocks = np.arange(300) % 2 if apart else np.zeros(300, int)

    def roots(pairs):
        root = list(range(300))
        for a, b in pairs:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        return root

    plain = [set(s.tolist()) for s in sets]
    linked = [(a, b) for a, b in itertools.combinations(range(300), 2) if 100 * len(plain[a] & plain[b]) >= percent * len(plain[a] | plain[b]) and (blocks[a] != blocks[b] or not apart)]
    found = near_duplicates.links(sets, blocks, percent)
    assert {tuple(sorted(pair)) for pair in found} <= set(linked)
    assert roots(found) == roots(linked)


def test_exact_duplicates(spark):
    rows = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, "c"), (5, None), (6, " ")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (3, 3, False), 2: (3, 3, False), 3: (3, 3, True), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True)}


def test_exact_duplicates_of_earlier_documents(spark, odd, none):
    earlier = spark.createDataFrame([(1, "a b"), (2, "a  b"), (3, "c"), (4, None)], "doc_id long, text string")
    later = spark.createDataFrame([(1, "ab"), (5, "a b      "), (6, " "), (7, "d"), (8, "d "), (9, "e"), (None, "c")], "doc_id long, text string")
    history = exact_duplicates.history_index(earlier)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicates(later, history).collect()}
    assert got == {1: (2, 2, False), 5: (2, 2, False), 6: (4, 1, False), None: (3, 1, False), 7: (8, 2, False), 8: (8, 2, True), 9: (9, 1, True)}
    assert not any(r.kept for r in exact_duplicates.exact_duplicates(odd, exact_duplicates.history_index(odd)).collect())
    assert exact_duplicates.exact_duplicates(odd, exact_duplicates.history_index(none)).where("kept").count() == 5
    assert exact_duplicates.exact_duplicates(none, history).count() == 0


def test_exact_duplicates_equal_a_plain_count(spark):
    draw = random.Random(3)
    rows = [(k, " " * draw.randint(0, 2) + draw.choice("abcdefgh") * draw.randint(0, 3)) for k in range(400)]
    groups = {}
    for k, text in rows:
        groups.setdefault(text.replace(" ", ""), []).append((-len(text), k))
    want = {k: (min(same)[1], len(same), min(same)[1] == k) for same in groups.values() for _, k in same}
    got = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == want


def test_languages_on_held_out_texts(spark):
    rows = [(k, prose(k, 40, "aeioulnrst" if k % 2 else "kzwxyqjgbo"), "one" if k % 2 else "two") for k in range(120)]
    documents = spark.createDataFrame(rows + [(500, "123 !", None), (501, None, "one")], "doc_id long, text string, lang string")
    model = languages.fit_languages(documents.where("doc_id < 80"))
    got = {r.doc_id: r for r in languages.identify_languages(documents, model).collect()}
    assert all(got[k].lang_pred == lang and not got[k].rejected for k, _, lang in rows)
    assert got[500].lang_pred == got[501].lang_pred == "und" and got[500].score == 0


def test_benchmark_matches_allow_few_edits(spark):
    item = prose(7, 30)
    changed = item.upper().replace(" ", ",  ", 3)[:-1] + "x"
    rows = [(1, f"before {item} after"), (2, f"é {changed}"), (3, prose(8, 300)), (4, item[: len(item) // 2]), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(documents, benchmark).collect()}
    assert set(got) == {(1, 9), (2, 9)}
    assert rows[0][1][got[1, 9].start : got[1, 9].end] == item and got[1, 9].edits == 0
    assert got[2, 9].start == 2 and 0 < got[2, 9].edits <= 2


def test_alignment_finds_the_fewest_edits():
    draw = random.Random(2)
    for _ in range(200):
        passage = "".join(draw.choices("abcd", k=30))
        text = "zz" + passage[:10] + draw.choice(["", "x", "xy"]) + passage[10:20] + passage[20 + draw.randint(0, 1) :] + "zz"
        cost = [0] * (len(text) + 1)
        for i, a in enumerate(passage, 1):
            row = [i]
            for j, b in enumerate(text):
                row.append(min(cost[j] + (a != b), cost[j + 1] + 1, row[j] + 1))
            cost = row
        found = decontamination.align(np.frombuffer(passage.encode(), np.uint8), np.frombuffer(text.encode(), np.uint8), 4, 4)
        assert found is not None and found[0] == min(cost)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("mail a.b@c.example.org.", [("email", "a.b@c.example.org")]),
        ("jane [at] example (dot) com", [("email", "jane [at] example (dot) com")]),
        ("meet at noon at example.com", []),
        ("1.2.3.400 1.2.3.40", [("ip", "1.2.3.40")]),
        ("4111 1111 1111 1111 4111 1111 1111 1112", []),
        ("card 4111-1111-1111-1111!", [("card", "4111-1111-1111-1111")]),
        ("+1 (017) 555-7713", [("phone", "+1 (017) 555-7713")]),
        ("plus one two three four five five five one two", [("phone", "plus one two three four five five five one two")]),
        ("jаne@exаmple.com", [("email", "jаne@exаmple.com")]),
        # Made up for the test: disguises of parts of an identifier.
        ("call +1 two zero two 555 0143 now", [("phone", "+1 two zero two 555 0143")]),
        ("call +1 202 five five five 0143.", [("phone", "+1 202 five five five 0143")]),
        ("host 192 dot 168 dot 1 dot 20 is up", [("ip", "192 dot 168 dot 1 dot 20")]),
        ("ann\u200b.lee@exam\u200bple.org", [("email", "ann\u200b.lee@exam\u200bple.org")]),
        ("to ann dot lee@example.org", [("email", "ann dot lee@example.org"), ("email", "lee@example.org")]),
        ("+1 202 555 0143 \u2013 3 of them, one or two", [("phone", "+1 202 555 0143")]),
        ("mail lee@example.org \u2013 or not", [("email", "lee@example.org")]),
        ("in 2019 one of 3 or four, five 6 seven", []),
    ],
)
def test_personal_data(text, expected):
    plain = personal_data.plain_identifiers(text)
    found = sorted(plain + personal_data.disguised_identifiers(text, plain))
    assert [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in found] == expected


def test_secrets_leave_long_words_alone(spark):
    draw = random.Random(5)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(40)]
    rows = [(k, f'some words token = "{key}" more words') for k, key in enumerate(keys)]
    rows += [(100 + k, f"words {'long' * 6}{'word' * (k % 3)} end") for k in range(40)] + [(200, None)]
    got = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.value for r in got if r.secret} == set(keys)
    assert len(got) == 80


def test_secrets_that_stand_close_together(spark):
    # The keys are made up for the test.
    draw = random.Random(8)
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(6)]
    long_name = "SERVICE_ACCOUNT_SECRET_TOKEN"
    rows = [(1, f"A={keys[0]}\nB={keys[1]}\n"), (2, f'{keys[2]} ONE_TOKEN = "{keys[3]}"\nTWO_TOKEN = "{keys[4]}"'), (3, f"{long_name}={keys[5]}"), (4, "x: abcdefghijklmnopq1==")]
    got = {(r.doc_id, r.number): (r.before.strip(), r.value) for r in secrets.candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {
        (1, 0): ("A=", keys[0]),
        (1, 1): ("B=", keys[1]),
        (2, 0): ("", keys[2]),
        (2, 1): ('ONE_TOKEN = "', keys[3]),
        (2, 2): ('TWO_TOKEN = "', keys[4]),
        (3, 0): ("", long_name),
        (3, 1): (f"{long_name}=", keys[5]),
        (4, 0): ("x:", "abcdefghijklmnopq1=="),
    }


def test_copies_of_a_secret_do_not_make_its_letters_words(spark):
    # The key is made up for the test.
    key = "Qwzkx7Vbnhgt4Jkqzxw9Pkmkj2"
    for copies in (1, 30):
        rows = [(k, f"{prose(k, 20)} {key if k < copies else ''} {prose(100 + k, 20)}") for k in range(60)]
        documents = spark.createDataFrame(rows, "doc_id long, text string")
        found = secrets.described(secrets.candidates(documents), documents).collect()
        assert [r.coverage for r in found] == [0.0] * copies


def test_main_text_of_a_page():
    article = ["A heading", "The first paragraph of the article, which goes on for a while & ends here.", "The second one says a little more about the matter at hand."]
    page = f"""<html><head><title>No</title><script>var x = "<p>no</p>";</script></head><body>
      <nav><ul><li><a href="/">Home</a></li><li><a href="/a">About</a></li></ul></nav><div class="advert">Buy now</div>
      <article><h1>{article[0]}</h1><p>{html.escape(article[1])}</p><p>{article[2][:20]}<br>{article[2][20:]}</p></article>
      <section class="comments"><div><b>Ann</b><p>I like it</p></div></section><footer>&copy; nobody</footer></body></html>"""
    weights = main_text.train_labeller(500)
    expected = "\n\n".join(article).replace(article[2], article[2][:20].strip() + " " + article[2][20:].strip())
    assert main_text.main_text(page, weights) == expected
    assert main_text.main_text("", weights) == ""
    draw, right, total = np.random.default_rng(77), 0, 0
    for _ in range(60):
        found = main_text.blocks(main_text._drawn(draw))
        chance = main_text.labeller.predict(weights, [main_text.features(found)])[0]
        right += int(((chance >= 0.5) == [b.text.startswith("Q") for b in found]).sum())
        total += len(found)
    assert right >= 0.95 * total


@pytest.mark.parametrize("opening", ["<body>", "<body><div>", "<p>", "<a href='/'>", "", "</head><body>"])
def test_a_head_ends_without_its_end_tag(opening):
    page = f"<html><head><meta charset=utf-8><title>Not <b>shown</b></title>\n<style>p {{}}</style>{opening}The article."
    assert [b.text for b in main_text.blocks(page)] == ["The article."]


@pytest.mark.parametrize("tag", ["<p title=John's>", '<p title="x"">', "<p title='a > b'>", '<p title="it\'s">', '<p data-a=b="c>', "<p title = 'x' hidden=>", '<p title="never closed>'])
def test_quotes_in_tags_take_no_text_away(tag):
    page = f"<h1>Heading</h1>{tag}First one.</p><p>Don't lose this.</p><p>Nor this.</p>"
    assert [b.text for b in main_text.blocks(page)] == ["Heading", "First one.", "Don't lose this.", "Nor this."]


def test_repeated_passages_wherever_they_stand(spark):
    passage = prose(1, 51)
    rows = [(k, f"{prose(10 + k, 33 + 7 * k)} {passage.upper() if k == 2 else passage}\n{prose(50 + k, 20)}") for k in range(4)]
    rows += [(9, prose(99, 300)), (10, f"{prose(3, 60)} {prose(3, 60)}"), (11, None)]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1, 2, 3}
    assert all(dict(rows)[r.doc_id][r.start : r.end].lower() in passage for r in got)
    assert all(r.keep_id == 0 and r.removed == (r.doc_id != 0) for r in got)


def test_repeated_passages_with_a_changed_word(spark):
    rows = []
    for k in range(20):
        passage = prose(300 + k, 60).split()
        changed = [*passage[:30], "changed", *passage[31:]]
        rows += [(2 * k, f"{prose(400 + k, 40)} {' '.join(passage)}"), (2 * k + 1, f"{' '.join(changed)} {prose(500 + k, 40)}")]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(40))
    assert all(r.keep_id == r.doc_id - r.doc_id % 2 for r in got)


def test_repeated_passages_with_several_changed_words(spark):
    draw, rows = random.Random(12), []
    for k in range(150):
        passage = prose(5000 + k, 80).split()
        changed = [*passage]
        for at in draw.sample(range(80), 3):
            changed[at] = f"changed{at}"
        rows += [(2 * k, f"{prose(6000 + k, 40)} {' '.join(passage)}"), (2 * k + 1, f"{' '.join(changed)} {prose(7000 + k, 40)}")]
    got = {r.doc_id for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("removed").collect()}
    assert len(got) >= 0.9 * 150 and all(k % 2 for k in got)


def test_links_join_all_similar_paragraphs_that_start_alike(spark, monkeypatch):
    """Chains of paragraphs under one opening: each is similar to the next one only."""
    monkeypatch.setattr(repeated_passages, "BLOCK", 150)
    opening, texts = prose(8000, 5).split(), {}
    for k in range(60):
        words = prose(8001 + k, 20).split()
        for step in range(8):
            texts[len(texts)] = " ".join([*opening, *words])
            words[2 * step : 2 * step + 2] = [f"changed{k}x{step}", f"altered{k}x{step}"]
    cut = spark.createDataFrame([(k, k, 0, len(t), 1, k) for k, t in texts.items()], "doc_id long, mark long, start int, end int, first long, digest long")
    found = repeated_passages._links(cut, spark.createDataFrame([*texts.items()], "mark long, text string"))
    group = {k: k for k in texts}
    for u, v in found.collect():
        assert u // 8 == v // 8 and abs(u - v) == 1
        group = {k: group[u] if g == group[v] else g for k, g in group.items()}
    assert len({*group.values()}) == 60


@pytest.mark.skipif(not TOKENIZER.is_file(), reason="needs the tokenizer's definition")
def test_packing_is_a_round_trip(spark, odd):
    rows = odd.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    tokenizer = Tokenizer.from_file(str(TOKENIZER))
    ids = {k: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, packing.END_OF_TEXT], "<u4") for k, t in texts.items()}
    pieces = packing.pack_documents(rows, str(TOKENIZER)).toPandas()
    assert all(zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {k: len(v) for k, v in ids.items()}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum().tolist()[:-1]]
        size = int(sequence["length"].sum())
        assert size <= 2048 and size & (size - 1) == 0


def test_toxicity_on_held_out_texts():
    insults = ["blargface", "snotwig", "grumblort"]
    draw = random.Random(6)
    clean = [prose(k, 40) for k in range(400)]
    toxic = [f"{prose(1000 + k, 20)} {draw.choice(insults)} {prose(2000 + k, 20)}" for k in range(120)]
    model = toxicity.train(toxic[:90], clean[:300])
    scores = toxicity._largest([t.encode() for t in [*toxic[90:], *clean[300:], "you b l a r g f a c e", "such a snot-wig"]], model.weights)
    predicted = model.slope * scores + model.offset >= 0
    assert predicted[:30].mean() > 0.95 and predicted[30:130].mean() < 0.05 and predicted[130:].all()


def test_toxicity_learns_from_labels_with_values(spark):
    draw = random.Random(7)
    texts = [f"{prose(k, 20)} {draw.choice(['blargface', 'snotwig']) if k % 4 == 0 else 'well'} {prose(3000 + k, 9)}" for k in range(400)]
    documents = spark.createDataFrame([*enumerate(texts), (900, None), (None, "blargface")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0), 1) for k in range(300)] + [(900, 1, 1), (901, 0, 1), (302, None, 1), (None, 0, 1)], "doc_id long, toxic int, text int")
    model = toxicity.fit_toxicity(documents, labels)
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(documents, model).collect()}
    assert np.mean([got[k] == (k % 4 == 0) for k in range(300, 400)]) >= 0.98 and got[900] == 0
    assert toxicity.fit_toxicity(documents, labels.where("false")).offset < 0


def test_odd_rows_and_empty_tables(spark, odd, none):
    model = languages.fit_languages(none)
    benchmark = spark.createDataFrame([(1, None)], "item_id long, text string")
    one_row_each = [
        near_duplicates.near_duplicates,
        exact_duplicates.exact_duplicates,
        personal_data.find_personal_data,
        lambda d: languages.identify_languages(d, model),
        lambda d: toxicity.score_toxicity(d, toxicity.train([], [])),
        lambda d: main_text.extract_main_text(d.selectExpr("doc_id page_id", "lang url", "text html", "digest"), main_text.labeller.new_weights(main_text.features([]).shape[1])),
    ]
    for operator in one_row_each:
        assert operator(odd).count() == len(odd_rows())
        assert operator(none).count() == 0
    for operator in (lambda d: decontamination.benchmark_matches(d, benchmark), repeated_passages.repeated_passages, secrets.find_secrets):
        assert operator(odd).count() == 0
        assert operator(none).count() == 0
    again = [r for r in exact_duplicates.exact_duplicates(odd).collect() if r.doc_id == 5]
    assert sorted(r.kept for r in again) == [False, True]
