"""Near-duplicate documents: SuperMinHash, banding, exact verification, components.

1. Documents with the same set of word shingles form a class, of which one
   document goes on: thousands of copies cost no more than one.
2. Bands of the SuperMinHash signatures join classes into clusters of possible
   links. With 24 bands of 5 places, a pair at a similarity of 0.85 shares no
   band with a chance of 8 in 10 million.
3. Each cluster is looked at with the full shingle sets. Similar sets share one
   of their rarest shingles, so only sets that do are compared, and only if no
   links join them yet. Large clusters are cut into blocks, and every pair of
   blocks is a task of its own.
4. The links found join documents into groups, named by their smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.llm.superminhash import band_keys, signatures
from usersnap.llm.textbytes import buffers, row_blocks, shingles, words
from usersnap.operators.graph import component_roots
from usersnap.workspace import stored

BANDS = 24
PLACES = 120
#: Shingles in one block of a cluster; a pair of blocks fits in a task's memory.
BLOCK_SHINGLES = 1_000_000
#: 64-bit words of the filter of ids, at most; it is broadcast.
FILTER_WORDS = 1 << 18
#: Shingles that are looked at in one step of a task.
STEP = 1 << 18


def _signed(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            for a, b in row_blocks(offsets):
                sets, rows = shingles(words(data, offsets[a : b + 1]), size)
                keys = band_keys(signatures(sets, rows, PLACES), BANDS).view(np.int64)
                digests = [hashlib.blake2b(sets[s:e].tobytes(), digest_size=16).digest() for s, e in zip(rows[:-1], rows[1:], strict=True)]
                bands = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * BANDS), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(np.diff(rows)), pa.array(digests, pa.binary()), bands],
                    names=["doc_id", "n_shingles", "digest", "bands"],
                )

    return sign


def _slices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start to its end, one slice after the other."""
    sizes = ends - starts
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def links(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that join all sets linked by similarity, as few as do so.

    Sets are linked if 100 * intersection >= percent * union. If `blocks` holds
    two values, only pairs of sets of different blocks are compared.

    Linked sets have at least `percent` % of either in common, and more if no set
    is that small. So if each is sorted in the same way, rarest elements first,
    they share an element of what comes before that many last ones (the prefix
    filter of similarity joins). Only sets that share one are compared, by all
    their elements.
    """
    if len(sets) < 2:
        return []
    order = np.argsort([len(s) for s in sets], kind="stable")
    blocks = np.asarray(blocks)[order]
    apart = len(np.unique(blocks)) > 1
    sizes = np.array([len(sets[i]) for i in order])
    rows = np.concatenate([[0], np.cumsum(sizes)])
    _, elements, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)

    rarest = elements[np.lexsort((elements, counts[elements], row))]
    smallest = np.maximum((sizes * percent + 99) // 100, sizes[0])
    in_common = -(-percent * (sizes + smallest) // (100 + percent))
    early = np.arange(len(row)) - rows[row] <= (sizes - in_common)[row]
    early &= counts[rarest] > 1
    element, owner = rarest[early], row[early]
    # `holders` lists the sets of each element, small sets first; those before place[i] are smaller than the owner of i.
    by_element = np.argsort(element, kind="stable")
    holders = owner[by_element]
    place = np.empty(len(element), np.int64)
    place[by_element] = np.arange(len(element))
    first = np.searchsorted(element[by_element], element)
    own = np.searchsorted(owner, np.arange(len(sets) + 1))

    group, compared_with = np.arange(len(sets)), np.full(len(sets), -1)
    held = np.zeros(len(counts), bool)
    found = []
    for k in range(1, len(sets)):
        starts, ends = first[own[k] : own[k + 1]], place[own[k] : own[k + 1]]
        if not (ends > starts).any():
            continue
        mine = elements[rows[k] : rows[k + 1]]
        held[mine] = True
        steps = np.cumsum(ends - starts) // STEP
        for step in np.unique(steps):
            others = holders[_slices(starts[steps == step], ends[steps == step])]
            # Few at first: one link often settles all others.
            several = 16
            while len(others):
                several = max(1, int(np.searchsorted(np.cumsum(sizes[others[:several]]), STEP)))
                now, others = np.unique(others[:several]), others[several:]
                now = now[(group[now] != group[k]) & (compared_with[now] != k) & (100 * sizes[now] >= percent * sizes[k])]
                if apart:
                    now = now[blocks[now] != blocks[k]]
                several *= 8
                if len(now) == 0:
                    continue
                compared_with[now] = k
                common = np.add.reduceat(held[elements[_slices(rows[now], rows[now + 1])]], np.cumsum(sizes[now]) - sizes[now], dtype=np.int64)
                linked = now[100 * common >= percent * (sizes[k] + sizes[now] - common)]
                for other in linked:
                    if group[other] != group[k]:
                        found.append((int(order[k]), int(order[other])))
                        group[group == group[other]] = group[k]
                if len(linked):
                    others = others[group[others] != group[k]]
        held[mine] = False
    return found


def _verified(size: int, percent: int):
    def verify(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        blocks = table.column("block").to_numpy()
        data, offsets = buffers(table.column("text").combine_chunks())
        sets = []
        for a, b in row_blocks(offsets):
            found, rows = shingles(words(data, offsets[a : b + 1]), size)
            sets.extend(found[s:e] for s, e in zip(rows[:-1], rows[1:], strict=True))
        pairs = links(sets, blocks, percent)
        return pa.table({"u": pa.array([ids[i] for i, _ in pairs], pa.int64()), "v": pa.array([ids[j] for _, j in pairs], pa.int64())})

    return verify


def _likely_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of `texts` whose doc_id may be one of `members`: all of those, and few others.

    Hashed ids are marked in an array of bits of fixed size. So texts without a
    partner are left out before the join, which may have to shuffle its texts.
    """
    place = F.xxhash64("doc_id")
    word, bit = F.pmod(place, F.lit(FILTER_WORDS)).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(place, 58).cast("int"))
    marks = members.groupBy(word).agg(F.bit_or(bit).alias("marks"))
    return texts.withColumn("word", word).join(F.broadcast(marks), "word").where(F.col("marks").bitwiseAND(bit) != 0).select(texts.columns)


def near_duplicates(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Two documents are linked if 100 * intersection >= `percent` * union of
    their sets. Words are runs of characters other than ASCII white space, with
    A-Z in lower case. A document of fewer words has its whole sequence as one
    shingle; one without words (or text) has none and is linked with nothing.

    Returns one row per row of `documents`: doc_id, n_shingles, component_id
    (the smallest doc_id reachable over links) and kept (true for that
    document). Rows with the same doc_id count as one document. A row without
    doc_id is linked with nothing: its component_id is NULL and it is kept.
    Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signed(words_per_shingle), "doc_id long, n_shingles long, digest binary, bands array<long>"), "near-duplicates")
    own = signed.where("doc_id is not null and n_shingles > 0")
    classes = stored(own.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "near-duplicates")
    copies = own.select("doc_id", "digest").join(classes.select("digest", "first_id"), "digest").select(F.col("doc_id").alias("u"), F.col("first_id").alias("v"))

    banded = classes.select("first_id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("first_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"), "near-duplicates")
    near = component_roots(banded.join(shared, "band").select(F.col("first_id").alias("u"), F.col("leader").alias("v")))
    sized = near.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    totals = stored(sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks")), "near-duplicates")
    members = stored(near.join(totals, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "n_blocks"), "near-duplicates")
    compared = (
        _likely_members(texts, members).join(members, "doc_id")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "block", "text")
    )
    similar = compared.groupBy("cluster", "low", "high").applyInArrow(_verified(words_per_shingle, percent), "u long, v long")

    groups = component_roots(copies.unionByName(similar))
    joined = signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), 3, 85)
