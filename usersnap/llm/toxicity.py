"""Toxic texts by a support vector machine with a subsequence string kernel.

Two words are similar if they share subsequences of four letters; gaps inside a
subsequence cost a factor each. So an insult stays close to itself with letters
put in, left out or drawn apart. The machine works on the Nyström features of
landmark words and learns from labelled sentences: a clean sentence has clean
words only, a toxic one has a word that makes it so.

As the learned function is linear in the subsequences, it comes down to one
weight for each of them, and a text is scored in one pass over its letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.llm.languages import held_out
from usersnap.llm.textbytes import LOWER, buffers, row_blocks, words
from usersnap.workspace import stored

GAP = 0.6
#: Steps from a subsequence's first letter to the other three.
STEPS = [(a, b, c) for c in range(3, 6) for b in range(2, c) for a in range(1, b)]
#: Labelled texts that the machine is trained on: toxic and clean ones.
SAMPLE = (1500, 3000)
LANDMARKS = 300
#: How fast a score rises with a text's largest word value.
SLOPE = 3.0

_SYMBOLS = 64
#: Subsequences have numbers of so many bits; a few share one.
_CODE_BITS = 20
#: Every word has a sign before its first letter and one after its last, which count as letters.
_START, _END = 61, 62
_symbol = np.zeros(256, np.uint32)
_symbol[97:123] = np.arange(1, 27)
_symbol[128:192] = 27 + np.arange(64) % 32
_symbol = _symbol[LOWER]


class Letters(NamedTuple):
    """Letters of texts without what stands between them in a word, and the first letter of each word."""

    symbols: np.ndarray
    word: np.ndarray
    first: np.ndarray
    #: The words of row i are those from rows[i] to rows[i + 1].
    rows: np.ndarray


def letters(data: np.ndarray, offsets: np.ndarray) -> Letters:
    """Letters by word. Neighbouring words of one letter each count as one, as in "i d i o t"."""
    found = words(data, offsets)
    base = int(offsets[0])
    part = _symbol[data[base : int(offsets[-1])]]
    total = np.concatenate([[0], np.cumsum(part > 0)])
    size = total[found.end - base] - total[found.start - base]
    row = np.searchsorted(found.rows, np.arange(len(size)), "right") - 1
    row, size = row[size > 0], size[size > 0]
    joined = np.zeros(len(size), bool)
    joined[1:] = (size[1:] == 1) & (size[:-1] == 1) & (row[1:] == row[:-1])
    number = np.repeat(np.cumsum(~joined) - 1, size)
    first = (np.cumsum(size) - size)[~joined] + 2 * np.arange((~joined).sum())
    symbols = np.full(len(number) + 2 * len(first), _END, np.uint32)
    symbols[np.arange(len(number)) + 2 * number + 1] = part[part > 0]
    symbols[first] = _START
    word = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(symbols))))
    return Letters(symbols, word, first, np.searchsorted(row[~joined], np.arange(len(offsets))))


def _subsequences(text: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Codes of four-letter subsequences, the letters they start at, and their weight."""
    x, n = text.symbols, len(text.symbols)
    for a, b, c in STEPS:
        if n > c:
            inside = np.flatnonzero(text.word[c:] == text.word[:-c])
            code = ((x[inside] * _SYMBOLS + x[inside + a]) * _SYMBOLS + x[inside + b]) * _SYMBOLS + x[inside + c]
            yield (code * np.uint32(2654435761)) >> np.uint32(32 - _CODE_BITS), inside, GAP ** (c - 3)


def _norms(text: Letters) -> np.ndarray:
    """The length of each word's vector of subsequences, if these are all different."""
    size = np.diff(np.append(text.first, len(text.symbols)))
    square = sum(np.maximum(size - c, 0) * GAP ** (2 * (c - 3)) for _, _, c in STEPS)
    return np.sqrt(np.maximum(square, 1.0))


def word_values(text: Letters, weights: np.ndarray) -> np.ndarray:
    """The machine's value for each word: the weights of its subsequences."""
    total = np.zeros(len(text.first))
    for code, at, weight in _subsequences(text):
        total += np.bincount(text.word[at], weights[code] * weight, minlength=len(total))
    return total / _norms(text)


def _vectors(listed: list[bytes], columns: np.ndarray) -> np.ndarray:
    """Kernel vectors of words, for the subsequences in `columns`."""
    data = np.frombuffer(b" ".join(listed), np.uint8)
    text = letters(data, np.array([0, len(data)]))
    out = np.zeros((len(listed), len(columns)), np.float32)
    for code, at, weight in _subsequences(text):
        place = np.minimum(np.searchsorted(columns, code), len(columns) - 1)
        known = columns[place] == code
        np.add.at(out, (text.word[at[known]], place[known]), weight)
    return out / _norms(text)[:, None].astype(np.float32)


def _kernel(listed: list[bytes], columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The kernel of words with the landmarks, a few hundred words at a time to save memory."""
    return np.concatenate([_vectors(listed[at : at + 300], columns) @ basis.T for at in range(0, len(listed), 300)])


def _machine(features: np.ndarray, wanted: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(15):
        inside = wanted * (x @ w) < 1
        xs, c = x[inside], importance[inside][:, None]
        new = np.linalg.solve(xs.T @ (xs * c) + 0.001 * np.eye(len(w)), xs.T @ (c[:, 0] * wanted[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


class ToxicityModel(NamedTuple):
    """Subsequence weights, with the slope and offset that turn a text's largest value into a probability."""

    weights: np.ndarray
    slope: float
    offset: float


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


_NOT_LETTERS = bytes(c for c in range(128) if not _symbol[c])


def _clean_word(word: bytes) -> bytes:
    return word.lower().translate(None, _NOT_LETTERS)


def _largest(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    return np.concatenate([_text_values(data, offsets[a : b + 1], weights) for a, b in row_blocks(offsets)])


def _text_values(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The largest word value of each text; -1 without words."""
    text = letters(data, offsets)
    values = np.append(word_values(text, weights), -1.0)
    out = np.full(len(offsets) - 1, -1.0)
    filled = np.diff(text.rows) > 0
    if filled.any():
        out[filled] = np.maximum.reduceat(values, text.rows[:-1][filled])
    return out


def _learned(sides: list[list[bytes]]) -> np.ndarray:
    """Subsequence weights from toxic and clean texts; all 0 if nothing sets them apart."""
    if not all(sides):
        return np.zeros(1 << _CODE_BITS)
    bad, good = (Counter(w for text in side for w in {_clean_word(w) for w in _WORD.findall(text)} if len(w) > 2) for side in sides)
    odds = {w: np.log((n + 0.1) / len(sides[0])) - np.log((good[w] + 0.1) / len(sides[1])) for w, n in bad.items() if n >= max(4, 0.008 * len(sides[0]))}
    telling = sorted((w for w in odds if odds[w] > 2.5), key=lambda w: (-odds[w] * np.log1p(bad[w]), w))[:LANDMARKS]
    if not telling:
        return np.zeros(1 << _CODE_BITS)
    common = sorted(good, key=lambda w: (-good[w], w))
    landmarks = telling + common[:LANDMARKS]

    data = np.frombuffer(b" ".join(landmarks), np.uint8)
    columns = np.unique(np.concatenate([code for code, _, _ in _subsequences(letters(data, np.array([0, len(data)])))]))
    basis = _vectors(landmarks, columns)
    values, axes = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    solid = values > 1e-4 * values.max()
    nystroem = axes[:, solid] / np.sqrt(values[solid])

    positive, negative = list(telling), common[: 20 * LANDMARKS]
    weights = np.zeros(1 << _CODE_BITS)
    for _ in range(6):
        examples = positive + negative
        wanted = np.repeat([1.0, -1.0], [len(positive), len(negative)])
        # Insults that many toxic texts have weigh more.
        importance = np.concatenate([[4 + 200 * bad[w] / len(sides[0]) for w in positive], np.ones(len(negative))])
        features = _kernel(examples, columns, basis) @ nystroem
        learned = _machine(features, wanted, importance)
        weights = np.zeros(1 << _CODE_BITS)
        weights[columns] = basis.T @ (nystroem @ learned[:-1])
        # Clean words that come out highest are the next negative examples.
        used = set(negative)
        rare = [w for w in good if w not in used]
        marks = _largest(rare, weights) if rare else np.zeros(0)
        negative += [rare[k] for k in np.argsort(-marks)[: 5 * LANDMARKS]]
    return weights


def train(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Train on toxic and clean texts. Without texts of both classes every text scores 0.

    The limit between the classes is where these texts have the fewest errors, clean
    ones counting threefold.
    """
    sides = [[t.encode() for t in side if t] for side in (toxic, clean)]
    weights = _learned(sides)
    if not weights.any():
        return ToxicityModel(weights, 0.0, -20.0)
    tops = [np.sort(_largest(side, weights)) for side in sides]
    limits = np.unique(np.concatenate(tops))
    missed = np.searchsorted(tops[0], limits) / len(tops[0])
    wrong = 1 - np.searchsorted(tops[1], limits) / len(tops[1])
    best = int(np.argmin(missed + 3 * wrong))
    middle = (limits[best] + limits[max(best - 1, 0)]) / 2
    return ToxicityModel(weights, SLOPE, float(-SLOPE * middle))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of `documents` and the column toxic (0 or 1) of `labels`.

    Takes `SAMPLE` labels of the two classes, those first in the order of a hash of
    doc_id. They are chosen by id alone, so of the texts only theirs are moved. Labels
    without a value and those of missing or NULL texts teach nothing.
    """
    chosen = [labels.where(F.col("toxic") == side).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for side, size in zip((1, 0), SAMPLE, strict=True)]
    # No more rows than `SAMPLE` names.
    few = F.broadcast(stored(chosen[0].unionByName(chosen[1]), "toxicity"))
    rows = documents.select("doc_id", "text").where("text is not null").join(few, "doc_id").select("toxic", "text").toArrow()
    toxic = rows.column("toxic").to_numpy()
    return train(*[rows.column("text").filter(pa.array(toxic == side)).to_pylist() for side in (1, 0)])


def _scored(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            tops = [_text_values(data, offsets[a : b + 1], model.weights) for a, b in row_blocks(offsets)]
            value = model.slope * np.concatenate([*tops, np.zeros(0)]) + model.offset
            chance = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return score


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """How likely each text of `documents` is toxic.

    Returns doc_id, score (0 to 1) and predicted (1 from 0.5 on). A NULL or
    empty text has no toxic word and scores low. Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scored(model), "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out(5, 0)).select("doc_id", "toxic")
    model = fit_toxicity(documents, labels)
    return score_toxicity(documents, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
