"""Byte strings of a given length that occur more than once, removed wherever they stand.

Two equal strings agree in their anchor, the place inside them where 64 bytes have
the smallest hash. So texts are cut into pieces, one for each run of places whose
strings share an anchor, and only pieces with equal anchors are compared. Equal
pieces are folded into one that counts several times.

Pieces of the same group are sorted with all their suffixes by the column-wise
Burrows-Wheeler transform of `transform`. Its symbols are words of eight bytes that
lie at the same distance from the anchor in every piece. Suffixes with enough words in common are
neighbours, and the few bytes around these words settle whether two strings are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.llm.textbytes import BLOCK, buffers, part_hashes, row_blocks
from usersnap.llm.transform import common_prefixes
from usersnap.workspace import stored

LENGTH = 400
#: Bytes whose hash chooses the anchor.
ANCHOR = 64
WORD = 8
#: Whole words inside each string, wherever it starts.
SHARED = (LENGTH - WORD + 1) // WORD
#: Bytes of pieces that are sorted together, on average.
GROUP_BYTES = 8 << 20
#: Different pieces with one anchor that are sorted together; of more, parts are sorted and then compared.
PART = 20_000

_NONE = np.iinfo(np.uint64).max
_PIECE = "doc long, mark long, anchor long, digest long, start int, size int, lead int"
_FOUND = "anchor long, digest long, first int, last int, string long"


def _windows(offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Stretches of rows: first and last row, first byte, end of the starts, end of the bytes."""
    for a, b in row_blocks(offsets):
        begin, end = int(offsets[a]), int(offsets[b])
        for at in range(begin, end, BLOCK) if b == a + 1 else [begin]:
            until = min(at + BLOCK, end) if b == a + 1 else end
            yield a, b, at, until, min(until + LENGTH - 1, end)


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the `width` values from each place on."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out, np.append(out[step:], np.full(min(step, len(out)), _NONE)))
        reach += step
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        for a, b, begin, until, end in _windows(offsets):
            part = data[begin:end]
            n = len(part)
            if n < LENGTH:
                continue
            hashed = part_hashes(part)
            at = np.arange(n - ANCHOR + 1)
            # The place in the lowest bits makes the first of equal hashes the smallest.
            bits = np.uint64(n.bit_length())
            keys = (hashed(at, at + ANCHOR) >> bits << bits) | at.astype(np.uint64)
            anchor = (_smallest_ahead(keys, LENGTH - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            ends = np.clip(offsets[a + 1 : b + 1] - begin, 0, n)
            starts = np.clip(offsets[a:b] - begin, 0, n)
            counts = np.maximum(np.minimum(ends - LENGTH + 1, until - begin) - starts, 0)
            row = np.repeat(np.arange(b - a), counts)
            if not len(row):
                continue
            place = starts[row] + np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (anchor[place[1:]] != anchor[place[:-1]])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(row)) - 1
            row, start, stop, anchor = row[first], place[first], place[last] + LENGTH, anchor[place[first]]
            columns = {
                "doc": batch.column("doc").slice(a, b - a).take(pa.array(row)),
                "mark": batch.column("mark").slice(a, b - a).take(pa.array(row)),
                "anchor": pa.array(hashed(anchor, anchor + ANCHOR).view(np.int64)),
                "digest": pa.array(hashed(start, stop).view(np.int64)),
                "start": pa.array((start + begin - offsets[a + row]).astype(np.int32)),
                "size": pa.array((stop - start).astype(np.int32)),
                "lead": pa.array((anchor - start).astype(np.int32) % WORD),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as an integer."""
    out = np.empty(len(data) // WORD * WORD - WORD, np.uint64)
    for k in range(WORD):
        out[k::WORD] = data[k : k + len(out)].view("<u8")
    return out


def repeated_strings(data: np.ndarray, ends: np.ndarray, lead: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare all strings of `LENGTH` bytes in pieces that lie end to end in `data`.

    `lead` has the place of each piece's first word, `times` how often the piece occurs. Returns
    for every string its piece, its place there, a number that equal strings share, and whether it
    occurs more than once.
    """
    begins = np.concatenate([[0], ends[:-1]])
    size = ends - begins
    eight = _eight(np.concatenate([data, np.zeros(3 * WORD, np.uint8)]))
    counts = (size - lead) // WORD
    word_ends = np.cumsum(counts)
    piece = np.repeat(np.arange(len(ends)), counts)
    number = np.arange(word_ends[-1]) - (word_ends - counts)[piece]
    _, symbols = np.unique(eight[begins[piece] + lead[piece] + WORD * number], return_inverse=True)
    places, common = common_prefixes(symbols, word_ends)
    alike = np.cumsum(common < SHARED)[places]

    strings = size - LENGTH + 1
    piece = np.repeat(np.arange(len(ends)), strings)
    at = np.arange(len(piece)) - (np.cumsum(strings) - strings)[piece]
    shift = (lead[piece] - at) % WORD
    word = (at + shift - lead[piece]) // WORD
    start = begins[piece] + at
    bits = (WORD * shift).astype(np.uint64)
    # What a string has before its first whole word and after its last one comes to eight bytes.
    around = (eight[start] & ((np.uint64(1) << bits) - np.uint64(1))) | (eight[start + shift + SHARED * WORD] << bits)
    inner = alike[(word_ends - counts)[piece] + word] * WORD + shift
    order = np.lexsort((around, inner))
    new = np.ones(len(order), bool)
    new[1:] = (inner[order[1:]] != inner[order[:-1]]) | (around[order[1:]] != around[order[:-1]])
    same = np.empty(len(order), np.int64)
    same[order] = np.cumsum(new) - 1
    return piece, at, same, (np.bincount(same, times[piece]) > 1)[same]


def _compared(table: pa.Table) -> pa.Table:
    data = np.frombuffer(b"".join(table.column("piece").to_pylist()), np.uint8)
    ends = np.cumsum(pc.binary_length(table.column("piece")).to_numpy().astype(np.int64))
    anchor, digest, times, parts = (table.column(c).to_numpy() for c in ("anchor", "digest", "times", "parts"))
    piece, at, same, repeated = repeated_strings(data, ends, table.column("lead").to_numpy().astype(np.int64), times)
    found = np.flatnonzero(repeated)
    opens = np.ones(len(found), bool)
    opens[1:] = (np.diff(found) != 1) | (piece[found[1:]] != piece[found[:-1]])
    first = found[opens]
    last = found[np.append(np.flatnonzero(opens)[1:], len(found)) - 1] if len(found) else found
    rows = [(anchor[piece[first]], digest[piece[first]], at[first], at[last], np.zeros(len(first), np.int64), np.zeros(len(first), bool))]
    # What occurs once in its part may occur in another one: one row for each string of the part.
    open_ = np.flatnonzero(parts[piece] > 1)
    if len(open_):
        open_ = open_[np.unique(same[open_], return_index=True)[1]]
        start = ends[piece[open_]] - np.diff(ends, prepend=0)[piece[open_]] + at[open_]
        rows.append((anchor[piece[open_]], digest[piece[open_]], at[open_], at[open_], part_hashes(data)(start, start + LENGTH).view(np.int64), np.ones(len(open_), bool)))
    merged = [np.concatenate(column) for column in zip(*rows, strict=True)]
    return pa.table({"anchor": merged[0], "digest": merged[1], "first": merged[2].astype(np.int32), "last": merged[3].astype(np.int32), "string": pa.array(merged[4], mask=~merged[5])})


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        kept, spans = [], []
        for k, removed in enumerate(batch.column("removed").to_pylist()):
            merged: list[list[int]] = []
            for span in sorted((r["start"], r["end"]) for r in removed or []):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            text = data[offsets[k] : offsets[k + 1]]
            borders = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(borders[::2], borders[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in merged])
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()), pa.array(spans, spans_type)], names=["doc_id", "n_bytes", "kept", "spans"])


def _varied(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Repeated strings in pieces that share an anchor but differ (anchor, digest, first, last)."""
    example = F.min(F.struct("doc", "mark", "start", "size", "lead")).alias("example")
    kinds = stored(pieces.groupBy("anchor", "digest").agg(F.count("*").alias("times"), example), "repeated-bytes")
    n_groups = int((kinds.agg(F.sum("example.size")).first()[0] or 0) // GROUP_BYTES + 1)
    crowded = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > PART).select("anchor", F.ceil(F.col("n") / PART).alias("parts")), "repeated-bytes")
    dealt = kinds.join(crowded, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    wanted = dealt.groupBy("example.doc", "example.mark").agg(F.collect_list(F.struct("anchor", "digest", "times", "parts", "example.start", "example.size", "example.lead")).alias("pieces"))
    # Rows that are equal in id and text have the same marks; one of them is enough.
    cut = stored(wanted, "repeated-bytes").hint("merge").join(texts, ["doc", "mark"]).select("text", F.explode("pieces").alias("p"))
    bytes_ = cut.select("p.*", F.expr("substring(cast(text as binary), p.start + 1, p.size)").alias("piece")).drop("start", "size")
    group = F.pmod(F.xxhash64("anchor"), F.lit(n_groups)), F.pmod("digest", "parts")
    found = stored(bytes_.groupBy(group[0].alias("group"), group[1].alias("part")).applyInArrow(_compared, _FOUND), "repeated-bytes")
    across = found.where("string is not null").select("anchor", "digest", "first", "last", "string")
    several = stored(across.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-bytes")
    return found.where("string is null").drop("string").unionByName(across.join(several, ["anchor", "string"]).drop("string"))


def repeated_bytes(documents: DataFrame) -> DataFrame:
    """Texts without what is covered by strings of `LENGTH` bytes that occur more than once.

    Texts count as UTF-8; strings lie within one document, and may overlap each other.
    Every occurrence is removed, the first too. Returns one row per row of `documents`:
    doc_id, n_bytes, kept (the bytes that remain; a character may be cut), and spans (what
    was removed: start and end in bytes, end exclusive). A NULL text is empty. A NULL
    doc_id is kept. Other columns are not read.
    """
    text = F.col("text").cast("string")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    texts = texts.withColumns({"doc": F.coalesce("doc_id", F.lit(0)), "mark": F.xxhash64("doc_id", "text")})
    pieces = stored(texts.select("doc", "mark", "text").mapInArrow(_cut, _PIECE), "repeated-bytes")
    anchors = pieces.groupBy("anchor").agg(F.min("digest").alias("a"), F.max("digest").alias("b"), F.count("*").alias("n")).where("n > 1")
    met = stored(pieces.join(stored(anchors.select("anchor", (F.col("a") != F.col("b")).alias("varied")), "repeated-bytes"), "anchor"), "repeated-bytes")
    # Where all pieces of an anchor are equal, all their strings are repeated.
    whole = met.where("not varied").select("doc", "mark", "start", (F.col("start") + F.col("size")).alias("end"))
    varied = met.where("varied").drop("varied")
    found = _varied(varied, texts.select("doc", "mark", "text"))
    partly = varied.join(found, ["anchor", "digest"]).select("doc", "mark", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + LENGTH).alias("end"))
    removed = stored(whole.unionByName(partly).groupBy("doc", "mark").agg(F.collect_set(F.struct("start", "end")).alias("removed")), "repeated-bytes")
    joined = texts.join(removed.hint("merge"), ["doc", "mark"], "left").select("doc_id", "text", "removed")
    return joined.mapInArrow(_kept, "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>")


def document_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each of all documents is repeated byte strings, with a digest of the rest."""
    found = repeated_bytes(spark.read.parquet(f"{tables}/documents.parquet"))
    n_removed = F.col("n_bytes") - F.length("kept")
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
