"""Languages by the nearest centroid of character-trigram vectors.

A text's vector counts hashed trigrams of its lower-cased UTF-8 letters, weighted
by inverse document frequency and scaled to length one. Each language has a few
centroids, clustered from labelled texts. A text gets the language of the
centroid with the greatest cosine; if that is far below what the language's own
texts reach, it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usersnap.llm.textbytes import LOWER, buffers, row_blocks
from usersnap.workspace import stored

DIMENSIONS = 4096
CENTROIDS = 4
#: Labelled texts per language from which its centroids are clustered.
SAMPLE = 400
#: A text is rejected below this share of the cosine that 99 % of a language's sample reach.
REACH = 0.35
#: Texts of fewer letters have small cosines by nature: the limit falls in proportion.
ENOUGH_LETTERS = 300
UNKNOWN = "und"

_LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 0).astype(np.uint32)


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed letter trigrams, one row per text; gaps between words count as one letter."""
    n, middle = len(offsets) - 1, _LETTERS[data]
    before, after = np.zeros_like(middle), np.zeros_like(middle)
    before[1:], after[:-1] = middle[:-1], middle[1:]
    filled = offsets[:-1][np.diff(offsets) > 0] - offsets[0]
    before[filled] = 0
    after[filled[1:] - 1] = 0
    at = np.flatnonzero(middle)
    code = (before[at] << 16) | (middle[at] << 8) | after[at]
    code = (code * np.uint32(2654435761)) >> np.uint32(20)
    row = np.repeat(np.arange(n), np.diff(offsets))[at]
    return np.bincount(row * DIMENSIONS + code, minlength=n * DIMENSIONS).reshape(n, DIMENSIONS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without letters has the zero vector."""
    x = np.sqrt(counts).astype(np.float32) * idf
    norm = np.sqrt((x * x).sum(axis=1, keepdims=True))
    return x / np.maximum(norm, 1e-9)


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = buffers(column)
    for first, last in row_blocks(offsets):
        for a in range(first, last, 256):
            b = min(a + 256, last)
            yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1]


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for _, _, data, offsets in _blocks(batch.column("text")):
            total += (trigram_counts(data, offsets) > 0).sum(axis=0)
        n += batch.num_rows
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.concatenate([[n], total]))], names=["dimension", "n"])


def _clustered(idf: np.ndarray):
    def cluster(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        x = np.concatenate([vectors(trigram_counts(data, offsets), idf) for _, _, data, offsets in _blocks(table.column("text").combine_chunks())])
        x = x[x.any(axis=1)]
        if not len(x):
            return pa.table({"lang": pa.array([], pa.string()), "centroid": pa.array([], pa.binary()), "reach": pa.array([], pa.float64())})
        # Start from texts far from each other, then move the centroids to the means of their texts.
        centers = x[:1]
        while len(centers) < min(CENTROIDS, len(x)):
            centers = np.vstack([centers, x[np.argmin((x @ centers.T).max(axis=1))]])
        for _ in range(12):
            nearest = np.argmax(x @ centers.T, axis=1)
            sums = np.stack([x[nearest == k].sum(axis=0) if (nearest == k).any() else centers[k] for k in range(len(centers))])
            centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        reach = float(np.quantile((x @ centers.T).max(axis=1), 0.01))
        lang = table.column("lang")[0].as_py()
        return pa.table({"lang": [lang] * len(centers), "centroid": [c.astype(np.float32).tobytes() for c in centers], "reach": [reach] * len(centers)})

    return cluster


class LanguageModel(NamedTuple):
    """Languages, centroids and reach (the cosine that a language's texts have) with the trigrams' weights."""

    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns doc_id, text and lang; rows without text or lang are left out.

    Document frequencies count all rows; the centroids come from `SAMPLE` texts
    of each language, those first in the order of a hash of doc_id.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sums = rows.select("text").mapInArrow(_document_frequencies, "dimension long, n long").groupBy("dimension").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(DIMENSIONS + 1)
    frequency[sums["dimension"].to_numpy() + 1] = sums["n"].to_numpy()
    idf = np.log1p(frequency[0] / (1 + frequency[1:])).astype(np.float32)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = stored(rows.select("doc_id", "lang").withColumn("place", place).where(F.col("place") <= SAMPLE).drop("place"), "languages")
    sample = rows.join(chosen, ["doc_id", "lang"], "left_semi")
    found = sample.groupBy("lang").applyInArrow(_clustered(idf), "lang string, centroid binary, reach double").toPandas().sort_values(["lang", "centroid"])
    centroids = np.frombuffer(b"".join(found["centroid"]), np.float32).reshape(-1, DIMENSIONS)
    return LanguageModel(found["lang"].tolist(), centroids, found["reach"].to_numpy(), idf)


def _classified(model: LanguageModel):
    names = np.array(model.languages + [UNKNOWN], dtype=object)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            best, score, letters = np.full(n, len(names) - 1), np.zeros(n), np.zeros(n)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            if len(names) > 1:
                for a, b, data, offsets in _blocks(batch.column("text")):
                    counts = trigram_counts(data, offsets)
                    letters[a:b] = counts.sum(axis=1)
                    cosines = vectors(counts, model.idf) @ model.centroids.T
                    best[a:b] = cosines.argmax(axis=1)
                    score[a:b] = cosines.max(axis=1)
                best[~lettered] = len(names) - 1
            reach = np.append(model.reach, np.inf)[best]
            score = np.where(lettered, np.clip(score, 0, 1), 0.0)
            limit = REACH * reach * np.minimum(1, (letters + 1) / ENOUGH_LETTERS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(score < limit)],
                names=["doc_id", "lang_pred", "score", "rejected"],
            )

    return classify


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each text of `documents`, by its nearest centroid.

    Returns doc_id, lang_pred, score (the cosine, 0 to 1) and rejected. A text
    that is NULL or has no letter gets `und`, a score of 0, and is rejected, as
    does every text if the model has learned no language. Other columns are
    not read.
    """
    text = F.col("text").cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), lettered.alias("lettered"))
    return rows.mapInArrow(_classified(model), "doc_id long, lang_pred string, score double, rejected boolean")


def held_out(folds: int, fold: int) -> Column:
    """True for documents kept from training: those whose checksum of doc_id leaves `fold`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of all documents, learned from two thirds of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_languages(documents.where(~held_out(3, 1)))
    return identify_languages(documents, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected")
