"""Passages that several documents share, wherever they stand in the text.

Texts are read as words, so line breaks don't matter. Paragraphs of 25 words are
laid at places that the words themselves choose: where a five-word shingle has
the smallest hash of its neighbourhood. Whatever surrounds a copied passage, its
copies get the same paragraphs; from 50 words on they get one at least.

Paragraphs with equal shingle sets are folded into one. Those that start alike
but go on differently are joined over MinHash bands of their words, each with
two representatives of the band, and verified on the full sets of words: at a
Jaccard similarity of 0.8 or more they are linked. Of all paragraphs that links
join, the document with the smallest id keeps its own. Paragraphs that overlap
in some document form a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usersnap.llm.near_duplicates import links
from usersnap.llm.textbytes import buffers, mix, row_blocks, words
from usersnap.operators.graph import component_roots
from usersnap.workspace import stored

SHINGLE = 5
PARAGRAPH = 25
#: A copied passage of PARAGRAPH + NEIGHBOURHOOD - 1 words has a whole paragraph.
NEIGHBOURHOOD = 26
#: Least similarity of linked paragraphs, in percent: 23 of their 25 words are the same.
SIMILAR = 80
#: Paragraphs that a task compares with each other, or with as many others.
BLOCK = 40_000
_NONE = np.iinfo(np.uint64).max


def _sliding(values: np.ndarray, width: int, choose: np.ufunc, fill: int) -> np.ndarray:
    """The smallest or largest of the `width` values from each place on."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = choose(out, np.append(out[step:], np.full(min(step, len(out)), fill, out.dtype)))
        reach += step
    return out


def paragraphs(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of the paragraphs in texts given as word hashes, with their first shingles and set digests."""
    n = len(hashes)
    if n < PARAGRAPH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    shingle = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        shingle[: n - k] = mix(shingle[: n - k] * np.uint64(0x9E3779B97F4A7C15) + hashes[k:])
    rank = shingle.copy()
    counts = np.diff(rows)
    place = np.arange(n) - np.repeat(rows[:-1], counts)
    rank[place > np.repeat(counts, counts) - PARAGRAPH] = _NONE
    least = _sliding(rank, NEIGHBOURHOOD, np.minimum, _NONE)
    # A place is chosen if it is the smallest of one of the neighbourhoods that hold it.
    highest = _sliding(least[::-1], NEIGHBOURHOOD, np.maximum, 0)[::-1]
    start = np.flatnonzero((rank == highest) & (rank != _NONE))
    members = shingle[start[:, None] + np.arange(PARAGRAPH - SHINGLE + 1)]
    members.sort(axis=1)
    repeated = np.zeros(members.shape, bool)
    repeated[:, 1:] = members[:, 1:] == members[:, :-1]
    digest = np.where(repeated, np.uint64(0), mix(members ^ np.uint64(0x5851F42D4C957F2D))).sum(axis=1, dtype=np.uint64)
    return start, shingle[start], digest


def word_sets(hashes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The words of each paragraph as a row of distinct integers: a word's second occurrence differs from its first."""
    members = np.sort(hashes[start[:, None] + np.arange(PARAGRAPH)], axis=1)
    place = np.arange(PARAGRAPH)
    new = np.ones(members.shape, bool)
    new[:, 1:] = members[:, 1:] != members[:, :-1]
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0), axis=1)
    return (mix(members + occurrence.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _alike(table: pa.Table) -> pa.Table:
    """Links that join all similar paragraphs among those that start alike."""
    digest = table.column("digest").to_numpy()
    members = table.column("words").combine_chunks().flatten().to_numpy().view(np.uint32).astype(np.uint64).reshape(-1, PARAGRAPH)
    # Words count as different where the paragraphs' openings are.
    sets = mix(members ^ mix(table.column("first").to_numpy().view(np.uint64))[:, None])
    pairs = np.array(links([*sets], table.column("block").to_numpy(), SIMILAR), np.int64).reshape(-1, 2)
    return pa.table({"u": digest[pairs[:, 0]], "v": digest[pairs[:, 1]]})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        for a, b in row_blocks(offsets):
            found = words(data, offsets[a : b + 1])
            start, opening, digest = paragraphs(found.hash, found.rows)
            row = np.searchsorted(found.rows, start, "right") - 1
            begin = offsets[a]
            points = np.concatenate([[0], np.cumsum((data[begin : offsets[b]] & 0xC0) != 0x80)])
            first = points[offsets[a + row] - begin]
            columns = [
                batch.column("doc_id").slice(a, b - a).take(pa.array(row)),
                batch.column("mark").slice(a, b - a).take(pa.array(row)),
                pa.array((points[found.start[start] - begin] - first).astype(np.int32)),
                pa.array((points[found.end[start + PARAGRAPH - 1] - begin] - first).astype(np.int32)),
                pa.array(opening.view(np.int64)),
                pa.array(digest.view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "mark", "start", "end", "first", "digest"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of paragraphs given as text."""
    for batch in batches:
        data, offsets = buffers(batch.column("passage"))
        sets = [np.zeros((0, PARAGRAPH), np.int32)]
        for a, b in row_blocks(offsets):
            found = words(data, offsets[a : b + 1])
            sets.append(word_sets(found.hash, found.rows[:-1]))
        ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * PARAGRAPH)
        yield pa.RecordBatch.from_arrays([batch.column("digest"), batch.column("first"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).ravel()))], names=["digest", "first", "words"])


def _links(cut: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (u, v) of digests that join all paragraphs that start alike and are similar."""
    starts = cut.groupBy("first").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a != b").select("first")
    varied = cut.join(stored(starts, "passages"), "first")
    # Only these paragraphs are read again, each in one document that has it.
    examples = varied.groupBy("digest").agg(F.min(F.struct("mark", "start", "end", "first")).alias("at"))
    wanted = stored(examples.groupBy("at.mark").agg(F.collect_list(F.struct("digest", "at.first", "at.start", "at.end")).alias("paragraphs")), "passages")
    cut_out = wanted.hint("merge").join(texts.select("mark", "text"), "mark").select("text", F.explode("paragraphs").alias("p"))
    passages = cut_out.select("p.digest", "p.first", F.expr("substring(text, p.start + 1, p.end - p.start)").alias("passage"))
    read = passages.mapInArrow(_read, "digest long, first long, words array<int>")
    distinct = stored(read.groupBy("digest").agg(F.first("first").alias("first"), F.first("words").alias("words")), "passages")
    # Openings that few paragraphs share are dealt to common groups. Those of many are cut into blocks, and each pair of blocks is a group.
    n_groups = distinct.count() // BLOCK + 1
    openings = stored(distinct.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks")), "passages")
    dealt = (
        distinct.join(openings, "first")
        .withColumn("block", F.pmod("digest", "n_blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("opening", F.when(F.col("n_blocks") > 1, F.col("first")))
        .select(F.pmod(F.xxhash64("first"), F.lit(n_groups)).alias("group"), "opening", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "digest", "first", "words", "block")
    )
    return dealt.groupBy("group", "opening", "low", "high").applyInArrow(_alike, "u long, v long")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Find passages that at least two documents share, also with a few words changed.

    A-Z count as a-z, white space doesn't count. Word-for-word passages of 50
    and more words are always found, those of 25 to 49 words often, shorter ones
    never. Of 25 words in a row, two may differ. What repeats within one
    document only is left alone.

    Returns one row per document and stretch of text: doc_id, start and end
    (characters, end exclusive), keep_id (the smallest doc_id that has it or a
    passage linked with it),
    removed (true unless keep_id is this document) and cluster_id (the same for
    passages that overlap in some document). NULL and short texts and rows
    without doc_id give no rows. Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    texts = texts.withColumn("mark", F.xxhash64("doc_id", "text"))
    cut = stored(texts.mapInArrow(_cut, "doc_id long, mark long, start int, end int, first long, digest long"), "passages")
    groups = component_roots(_links(cut, texts)).select(F.col("node").alias("digest"), F.col("component").alias("linked"))
    ends = cut.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).join(groups, "digest", "left")
    # What one document alone has, and is linked with nothing, is not looked at again.
    known = stored(ends.where("linked is not null or first_id < last_id").withColumn("passage", F.coalesce("linked", "digest")), "passages")
    kept = known.groupBy("passage").agg(F.min("first_id").alias("keep_id"), F.max("last_id").alias("last_id")).where("keep_id < last_id").drop("last_id")
    shared = stored(known.select("digest", "passage").join(stored(kept, "passages"), "passage"), "passages")
    found = stored(cut.join(shared, "digest").select("doc_id", "start", "end", "passage", "keep_id"), "passages")

    # Paragraphs of one document that touch are one stretch as long as the same document keeps them.
    in_order = Window.partitionBy("doc_id").orderBy("start", "end", "passage")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    placed = found.select("*", F.lag("passage").over(in_order).alias("previous"), F.lag("keep_id").over(in_order).alias("previous_keep"), F.max("end").over(before).alias("reach"))
    placed = stored(placed.withColumn("touches", F.coalesce(F.col("start") <= F.col("reach"), F.lit(False))), "passages")
    clusters = component_roots(placed.where("touches").select(F.col("passage").alias("u"), F.col("previous").alias("v")))
    opens = (~(F.col("touches") & (F.col("keep_id") == F.col("previous_keep")))).cast("int")
    stretches = placed.withColumn("stretch", F.sum(opens).over(in_order)).groupBy("doc_id", "stretch", "keep_id")
    merged = stretches.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("passage").alias("node"))
    labelled = merged.join(clusters, "node", "left").withColumn("cluster_id", F.coalesce("component", "node"))
    return labelled.select("doc_id", "start", "end", "keep_id", (F.col("keep_id") != F.col("doc_id")).alias("removed"), "cluster_id")


def document_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that several of all documents share."""
    return repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
