"""Exact duplicates by a minimal perfect hash over the digests seen before.

`digest_index` builds the hash over a history of texts, in buckets of a bounded
number of digests. A slot holds the full digest and the document that stays.
`exact_duplicates` looks every document up: a byte-wise equal digest makes it a
repeat; documents that the index does not hold have a text of their own.

For a corpus that grows, `history_index` keeps the digests of all earlier
documents. Repeats of those are found by lookups alone; only what the history
does not hold is grouped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.llm import perfecthash
from usersnap.workspace import stored

#: Texts are equal if they are identical without these characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Rows per bucket, on average, and per lookup task at most (about).
BUCKET_ROWS = 50_000

_INDEX = "bucket int, n_buckets long, n_rows long, level_sizes array<int>, bits binary, digests binary, keep_id array<long>, keep_row array<long>, group_size array<long>"
_FOUND = "doc_id long, keep_id long, group_size long, kept boolean, digest binary"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space, in lowercase hex; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def _words(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(values.to_pylist()), np.uint64).reshape(-1, 4)


def _build(table: pa.Table) -> pa.Table:
    digests = _words(table.column("digest"))
    levels, slots = perfecthash.build(digests)
    order = np.argsort(slots)
    sorted_by_slot = table.take(pa.array(order))
    return pa.table(
        {
            "bucket": sorted_by_slot.column("bucket").slice(0, 1),
            "n_buckets": sorted_by_slot.column("n_buckets").slice(0, 1),
            "n_rows": pa.array([int(table.column("group_size").to_numpy().sum())], pa.int64()),
            "level_sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int32())),
            "bits": pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()),
            "digests": pa.array([digests[order].tobytes()], pa.binary()),
            **{c: pa.array([sorted_by_slot.column(c).to_pylist()], pa.list_(pa.int64())) for c in ("keep_id", "keep_row", "group_size")},
        }
    )


def digest_index(digests: DataFrame, least: int = 2) -> DataFrame:
    """A perfect-hash index of the digests that at least `least` rows hold.

    `digests` has the columns doc_id, row, n_points, digest, bucket and n_buckets. Of the
    rows with one digest, that with the most code points stays, then that with
    the smallest doc_id (NULL last).
    """
    first = F.min(F.struct((-F.col("n_points")).alias("n"), F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.col("row").alias("row")))
    groups = digests.groupBy("n_buckets", "bucket", "digest").agg(first.alias("first"), F.count("*").alias("group_size")).where(F.col("group_size") >= least)
    slots = groups.select("n_buckets", "bucket", "digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size")
    return slots.groupBy("bucket").applyInArrow(_build, _INDEX)


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    n = rows.num_rows
    ids, own = rows.column("doc_id").combine_chunks(), rows.column("row").to_numpy()
    keep_id, group_size, kept = ids.to_pylist(), np.ones(n, np.int64), np.ones(n, bool)
    if index.num_rows and n:
        entry = index.to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(entry["bits"], np.uint8)).astype(bool)
        levels = np.split(bits[: sum(entry["level_sizes"])], np.cumsum(entry["level_sizes"])[:-1])
        digests, held = _words(rows.column("digest")), np.frombuffer(entry["digests"], np.uint64).reshape(-1, 4)
        slots = perfecthash.find(levels, digests)
        repeat = np.flatnonzero((slots >= 0) & (held[slots] == digests).all(axis=1))
        group_size[repeat] = np.array(entry["group_size"])[slots[repeat]]
        kept[repeat] = np.array(entry["keep_row"])[slots[repeat]] == own[repeat]
        for k in repeat:
            keep_id[k] = entry["keep_id"][slots[k]]
    return pa.table({"doc_id": ids, "keep_id": pa.array(keep_id, pa.int64()), "group_size": group_size, "kept": kept, "digest": rows.column("digest")})


def _digests(documents: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    digests = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.length(text), F.lit(0)).alias("n_points"),
        F.unhex(text_digest(text)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    return stored(digests, "exact-duplicates")


def _in_buckets(digests: DataFrame, n_buckets: int) -> DataFrame:
    return digests.withColumns({"n_buckets": F.lit(n_buckets).cast("long"), "bucket": F.pmod(F.xxhash64("digest"), F.lit(n_buckets)).cast("int")})


def _looked_up(digests: DataFrame, index: DataFrame, held: DataFrame) -> DataFrame:
    """Look `digests` up in `index`; a bucket of which `held` says many n_rows goes to several tasks, each with the bucket's index."""
    parts = held.select("bucket", (F.floor(F.col("n_rows") / BUCKET_ROWS) + 1).cast("int").alias("n_parts"))
    dealt = digests.join(parts, "bucket", "left").withColumn("part", F.pmod(F.xxhash64("row"), F.coalesce("n_parts", F.lit(1))).cast("int")).drop("n_parts", "n_points", "n_buckets")
    indexes = index.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))).drop("n_parts")
    return dealt.groupBy("bucket", "part").cogroup(indexes.groupBy("bucket", "part")).applyInArrow(_look_up, _FOUND)


def _grouped(digests: DataFrame) -> DataFrame:
    digests = _in_buckets(digests, digests.count() // BUCKET_ROWS + 1)
    index = stored(digest_index(digests), "exact-duplicates")
    return _looked_up(digests, index, index)


def history_index(documents: DataFrame) -> DataFrame:
    """An index of all texts of `documents`, for `exact_duplicates` of later ones; store it as a table.

    Each text has the document that stays, as `exact_duplicates` chooses it.
    """
    digests = _digests(documents)
    return digest_index(_in_buckets(digests, digests.count() // BUCKET_ROWS + 1), 1)


def exact_duplicates(documents: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Find documents whose texts are equal but for white space.

    Returns one row per row of `documents`: doc_id, keep_id (the document that
    stays: most code points, then smallest doc_id), group_size, kept, and
    text_sha256 of the text without white space. A NULL text is empty; empty
    texts are equal to each other. Of rows that agree in text and doc_id, one
    is kept. A NULL doc_id comes last. Other columns are not read.

    With the `history_index` of earlier documents, a document that repeats one
    of them is not kept: keep_id is the earlier document, and group_size counts
    the earlier ones with that text. The others are compared among themselves.
    """
    digests = _digests(documents)
    known = None if history is None else history.select("n_buckets").first()
    if known:
        # Rows are numbered from 0, in the history too: below, none is taken for an earlier one.
        later = _in_buckets(digests.withColumn("row", -1 - F.col("row")), known.n_buckets)
        sizes = stored(later.groupBy("bucket").agg(F.count("*").alias("n_rows")), "exact-duplicates")
        repeats = stored(_looked_up(later, history, sizes).where("not kept"), "exact-duplicates")
        held = stored(repeats.select("digest").distinct(), "exact-duplicates")
        found = repeats.unionByName(_grouped(stored(digests.join(held, "digest", "left_anti"), "exact-duplicates")))
    else:
        found = _grouped(digests)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of those with equal texts, for all documents."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
