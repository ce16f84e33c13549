"""Benchmark passages in documents, by the q-gram lemma and banded alignment.

If a passage of m characters occurs with at most k edits, at least
m - q + 1 - k * q of its q-grams occur in the same order, on diagonals that are
at most k apart. So the q-grams that a document shares with a benchmark item are
counted in overlapping bands of diagonals. Where a band reaches the bound, the
item is aligned with that region of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.llm.textbytes import LOWER, buffers, row_blocks

#: Bytes in a q-gram: one 64-bit integer.
Q = 8
#: Edits allowed for each byte of a passage.
EDIT_RATE = 0.05
#: Bytes of benchmark text that are looked for in one pass over the documents.
PASS_BYTES = 8 << 20
_FILTER_BITS = 20
#: Bytes of text that are looked at together: their q-grams stay in the processor's cache.
_BLOCK = 1 << 18

_PLAIN = LOWER.copy()
_PLAIN[:128][~np.array([chr(c).isalnum() for c in range(128)])] = 32


def normalised(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes in lower case with runs of other than letters and digits as one space, and where each was."""
    plain = _PLAIN[data]
    keep = plain != 32
    keep[1:] |= plain[:-1] != 32
    at = np.flatnonzero(keep)
    return plain[at], at


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram that starts at each byte, as an integer."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    return four[:-4] | four[4:] << np.uint64(32)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


class Passages(NamedTuple):
    """Benchmark items and the places of their q-grams, sorted by q-gram.

    `shared`: the q-grams that any occurrence of an item shares with it.
    `window` and `fewest`: any occurrence of an item has a stretch of `window`
    bytes at which at least `fewest` known q-grams start.
    """

    ids: list[int | None]
    texts: list[np.ndarray]
    edits: np.ndarray
    shared: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray
    window: int
    fewest: int


def passages(ids: list[int | None], texts: list[str | None]) -> Passages:
    """Index benchmark items. Items with fewer bytes than a q-gram are left out."""
    kept_ids, kept, grams = [], [], []
    for item_id, text in zip(ids, texts, strict=True):
        plain = np.frombuffer(normalised(np.frombuffer((text or "").encode(), np.uint8))[0].tobytes().strip(), np.uint8)
        if len(plain) >= Q:
            kept_ids.append(item_id)
            kept.append(plain)
            grams.append(_grams(plain))
    sizes = np.array([len(t) for t in kept], np.int64)
    edits = np.minimum(sizes * EDIT_RATE, (sizes - Q) / Q).astype(np.int64)
    every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
    order = np.argsort(every, kind="stable")
    item = np.repeat(np.arange(len(kept)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64)
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[_slot(every)] = True
    spans = sizes + edits
    window = int(spans.min()) if len(spans) else 1
    # Of the windows that cover an occurrence one has its share; one window misses what is outside at most.
    shared = _fewest(sizes, edits)
    fewest = int(np.maximum(shared / np.ceil(spans / window), shared - (spans - window)).min()) if len(spans) else 1
    return Passages(kept_ids, kept, edits, shared, every[order], item[order], place[order], known, window, max(1, fewest))


def _fewest(size: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """The q-grams that an occurrence with so many edits shares with its passage, by the q-gram lemma."""
    return size - Q + 1 - edits * Q


def _dense(found: Passages, known: np.ndarray) -> np.ndarray:
    """The known q-grams near enough to a stretch that has many of them."""
    total = np.concatenate([[0], np.cumsum(known)])
    last = np.minimum(np.arange(len(known)) + found.window, len(known))
    full = np.flatnonzero(total[last] - total[:-1] >= found.fewest)
    reach = max(len(t) for t in found.texts) + int(found.edits.max()) if found.texts else 0
    edges = np.zeros(len(known) + 1, np.int64)
    np.add.at(edges, np.maximum(full - reach, 0), 1)
    np.add.at(edges, np.minimum(full + reach, len(known)), -1)
    return np.flatnonzero(known & (np.cumsum(edges[:-1]) > 0))


def align(passage: np.ndarray, region: np.ndarray, first: int, limit: int) -> tuple[int, int, int] | None:
    """The best occurrence of a passage in a region: edits, start and end, or None beyond `limit` edits.

    The occurrence starts within the first `first` bytes of the region; only
    alignments that stay within `limit` diagonals of such a start are tried.
    """
    width = first + 2 * limit + 1
    far = limit + 1
    lanes = np.arange(width)
    # Lane j of row i compares passage[i] with region[i + j - limit].
    cost = np.where((lanes >= limit) & (lanes <= limit + first), 0, far)
    origin = lanes - limit
    padded = np.concatenate([np.zeros(limit, np.uint8), region, np.zeros(width + len(passage), np.uint8)])
    for i, letter in enumerate(passage):
        same = padded[i : i + width] != letter
        step, start = cost + same, origin
        up, up_start = np.append(cost[1:], far) + 1, np.append(origin[1:], 0)
        better = up < step
        step, start = np.where(better, up, step), np.where(better, up_start, start)
        # Bytes of the region that the passage lacks: the cheapest lane to the left, one edit a lane.
        reach = np.minimum.accumulate((step - lanes) * width + lanes)
        source = reach % width
        cost, origin = (reach - source) // width + lanes, start[source]
        if cost.min() > limit:
            return None
    ends = len(passage) + lanes - limit
    cost = np.where((ends <= len(region)) & (ends > 0), cost, far)
    best = int(cost.argmin())
    return None if cost[best] > limit else (int(cost[best]), max(0, int(origin[best])), int(ends[best]))


def _matches(found: Passages, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item, edits, and first and last byte + 1 in `data` of each benchmark passage."""
    plain, source = normalised(data)
    rows = np.searchsorted(source, offsets - offsets[0])
    grams = _grams(plain)
    at = _dense(found, found.filter[_slot(grams)])
    low = np.searchsorted(found.grams, grams[at], "left")
    count = np.searchsorted(found.grams, grams[at], "right") - low
    row = np.searchsorted(rows, at, "right") - 1
    count[at + Q > rows[row + 1]] = 0
    entry = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
    at, row, item = np.repeat(at, count), np.repeat(row, count), found.item[entry]
    diagonal = at - rows[row] - found.place[entry] + (1 << 24)
    edits = found.edits[item]
    regions = {}
    for shift in (0, 1):
        # Bands are 2k + 2 wide and overlap by half, so any k + 1 neighbouring diagonals are in one.
        width = 2 * edits + 2
        band = (diagonal + shift * (edits + 1)) // width
        key = np.stack([row, item, band], axis=1)
        order = np.lexsort((band, item, row))
        key = key[order]
        edge = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1))) if len(key) else np.zeros(0, np.int64)
        hits = np.diff(np.append(edge, len(key)))
        edge = edge[hits >= found.shared[key[edge, 1]]]
        for r, i, b in key[edge].tolist():
            k = int(found.edits[i])
            regions.setdefault((r, i), []).append(b * (2 * k + 2) - shift * (k + 1) - (1 << 24))
    for (r, i), starts in regions.items():
        passage, k = found.texts[i], int(found.edits[i])
        best = None
        for start in sorted(starts):
            first = max(0, start - k)
            text = plain[rows[r] : rows[r + 1]][first : start + len(passage) + 4 * k + 4]
            exact = text.tobytes().find(passage.tobytes())
            match = (0, exact, exact + len(passage)) if exact >= 0 else align(passage, text, min(start - first + 2 * k + 2, len(text)), k)
            if match and (best is None or match[0] < best[0]):
                best = (match[0], first + match[1], first + match[2])
        if best:
            yield r, i, best[0], int(source[rows[r] + best[1]]), int(source[rows[r] + best[2] - 1]) + 1


def _scan(found: Passages):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            ids, rows = batch.column("doc_id"), []
            for a, b in row_blocks(offsets, _BLOCK):
                part = data[offsets[a] : offsets[b]]
                for row, item, edits, start, end in _matches(found, part, offsets[a : b + 1]):
                    text = part[offsets[a + row] - offsets[a] :]
                    begin = offsets[a + row] - offsets[a]
                    before = len(text[: start - begin].tobytes().decode("utf-8", "replace"))
                    inside = len(text[start - begin : end - begin].tobytes().decode("utf-8", "replace"))
                    rows.append((ids[a + row].as_py(), found.ids[item], edits, before, before + inside))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            names = ["doc_id", "item_id", "edits", "start", "end"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return scan


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the texts of `benchmark` (item_id, text) in `documents` (doc_id, text).

    Case, punctuation and white space don't count, and up to 5 % of an item's
    bytes may differ. Returns one row for each document and item it holds:
    doc_id, item_id, edits, and start and end (characters, end exclusive) of the
    occurrence with the fewest edits. NULL and empty texts match nothing, nor do
    items of fewer than 8 bytes. Other columns are not read.

    The documents are read once for every 8 MB of benchmark text.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    n_passes = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES) + 1
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for k in range(n_passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_passes)) == k).toPandas().sort_values(["item_id", "text"])
        index = passages([None if i != i else int(i) for i in part["item_id"]], part["text"].tolist())
        matches = texts.mapInArrow(_scan(index), "doc_id long, item_id long, edits long, start long, end long")
        found = matches if found is None else found.unionByName(matches)
    return found


def document_benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that all documents hold."""
    return benchmark_matches(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
