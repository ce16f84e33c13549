"""Packing documents into token sequences of one length, in bounded space.

Each partition keeps a fixed number of sequences open. A document's rest (what
whole sequences leave over) goes where it fits best. If it fits nowhere, the
fullest open sequence is topped up with a part of it and done, so that no
sequence is padded. What stays open at the end of the partitions is merged; the
last tokens fill sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.llm.wordtokens import WordTokens
from usersnap.workspace import stored

LENGTH = 2048
END_OF_TEXT = 1
OPEN_SEQUENCES = 32
#: Partitions whose last open sequences are merged in one task, as a power of two.
_MERGED_BITS = 8

_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"

#: A document's id, how many of its ids come before, the ids, and how many it has.
Piece = tuple[int | None, int, np.ndarray, int]


class Packer:
    """Open sequences of one partition; `done` receives the finished ones."""

    def __init__(self, length: int, keep_open: int) -> None:
        self.length, self.keep_open = length, keep_open
        self.open: list[tuple[int, list[Piece]]] = []
        self.done: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        doc, start, ids, total = piece
        while len(ids) >= self.length:
            self.done.append([(doc, start, ids[: self.length], total)])
            start, ids = start + self.length, ids[self.length :]
        if not len(ids):
            return
        fits = [(free, k) for k, (free, _) in enumerate(self.open) if free >= len(ids)]
        if fits:
            free, k = min(fits)
            self.open[k][1].append((doc, start, ids, total))
            if free == len(ids):
                self.done.append(self.open.pop(k)[1])
            else:
                self.open[k] = (free - len(ids), self.open[k][1])
        elif len(self.open) < self.keep_open:
            self.open.append((self.length - len(ids), [(doc, start, ids, total)]))
        else:
            free, k = min((free, k) for k, (free, _) in enumerate(self.open))
            sequence = self.open.pop(k)[1]
            self.done.append([*sequence, (doc, start, ids[:free], total)])
            self.add((doc, start + free, ids[free:], total))

    def merge(self) -> None:
        """Pour the open sequences together, so that one is left at most."""
        pieces = [piece for _, sequence in sorted(self.open, key=lambda x: x[0]) for piece in sequence]
        self.open, self.keep_open = [], 1
        for piece in pieces:
            self.add(piece)


def _batch(sequences: list[list[Piece]], first_id: int, with_ids: bool = False) -> pa.RecordBatch:
    rows = []
    for k, sequence in enumerate(sequences):
        offset = 0
        for doc, start, ids, total in sequence:
            raw = ids.astype("<u4").tobytes()
            rows.append((doc, start, len(ids), zlib.crc32(raw), total, first_id + k, offset, raw if with_ids else None))
            offset += len(ids)
    columns = zip(*rows, strict=True) if rows else [[] for _ in _COLUMNS]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(_COLUMNS, columns, strict=True)], names=_COLUMNS)


def _packed(definition: str, length: int, keep_open: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = WordTokens(definition), Packer(length, keep_open)
        next_id = TaskContext.get().partitionId() << 32
        end = np.array([END_OF_TEXT], np.uint32)
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), tokens.encode(batch.column("text")), strict=True):
                packer.add((doc, 0, np.concatenate([ids, end]), len(ids) + 1))
                if len(packer.done) >= 1000:
                    yield _batch(packer.done, next_id)
                    next_id += len(packer.done)
                    packer.done = []
        packer.merge()
        yield _batch(packer.done, next_id)
        yield _batch([sequence for _, sequence in packer.open], next_id + len(packer.done), with_ids=True)

    return pack


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to n, largest first."""
    return [1 << k for k in reversed(range(n.bit_length())) if n >> k & 1]


def _merged(length: int):
    def merge(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist()
        packer = Packer(length, 1)
        for r in rows:
            packer.add((r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"]))
        last = [piece for _, sequence in packer.open for piece in sequence]
        for size in powers_of_two(sum(len(piece[2]) for piece in last)):
            sequence = []
            while size:
                doc, start, ids, total = last.pop(0)
                sequence.append((doc, start, ids[:size], total))
                if len(ids) > size:
                    last.insert(0, (doc, start + size, ids[size:], total))
                size -= len(sequence[-1][2])
            packer.done.append(sequence)
        # A merged sequence has the ids of its first partition's group, from the upper half of the partition's numbers.
        first_id = (min(r["sequence_id"] for r in rows) >> 32 << 32) + (1 << 31)
        return pa.Table.from_batches([_batch(packer.done, first_id)])

    return merge


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH, keep_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack the token ids of all documents, each followed by an end-of-text id.

    `tokenizer` is the path of a tokenizer definition whose words don't reach
    over white space; the driver reads it. Documents are cut where that saves
    padding, and each id is in one piece.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens,
    sequence_id and offset (the piece's place in its sequence). Sequences have
    `length` ids or a power of two. A NULL or empty text has the end-of-text id
    alone; rows with the same or no doc_id are packed like any others.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = stored(texts.mapInArrow(_packed(definition, length, keep_open), _SCHEMA), "packing")
    rest = packed.where("ids is not null")
    merged = rest.groupBy(F.shiftright("sequence_id", 32 + _MERGED_BITS)).applyInArrow(_merged(length), _SCHEMA)
    return packed.where("ids is null").unionByName(merged).drop("ids")


def document_sequences(spark: SparkSession, tables: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens. The tokenizer's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), f"{folder}/word_bpe_49k.json")
