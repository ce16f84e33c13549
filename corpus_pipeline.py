"""From raw documents to training sequences: the stages of the corpus pipeline.

Each stage takes the documents that the one before kept, and returns those that
it keeps, with the same columns. The last one returns token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.llm.decontamination import benchmark_matches
from usersnap.llm.exact_duplicates import exact_duplicates, text_digest
from usersnap.llm.languages import fit_languages, held_out, identify_languages
from usersnap.llm.near_duplicates import near_duplicates
from usersnap.llm.packing import pack_documents
from usersnap.workspace import fresh_folder, stored


#: Tells rows apart that have no doc_id or share one.
_ROW = "_corpus_pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own for each row, stored so that every later read sees the same numbers."""
    return stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "numbered")


def _free(docs: DataFrame, name: str) -> str:
    """`name`, made longer until `docs` has no such column."""
    while name in docs.columns:
        name += "_"
    return name


def _by_row(numbered: DataFrame) -> DataFrame:
    """The rows with their numbers as doc_id."""
    return numbered.withColumn("doc_id", F.col(_ROW)).drop(_ROW)


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose numbers are not the doc_id of `dropped`, which is stored first to learn how many they are."""
    numbers = stored(dropped.select(F.col("doc_id").alias(_ROW)).distinct(), "dropped")
    return numbered.join(numbers, _ROW, "left_anti").drop(_ROW)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the languages learned from `docs`; those far from all of them go.

    Where no document says its language, none can be learned, and all documents stay.
    """
    numbered = _numbered(docs)
    model = fit_languages(docs.where(~held_out(3, 1)))
    if not model.languages:
        return numbered.drop(_ROW)
    languages = identify_languages(_by_row(numbered), model)
    return _without(numbered, languages.where("rejected"))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of those with equal texts. Of rows that repeat a doc_id and its text, one stays."""
    found_id, digest = _free(docs, "found_id"), _free(docs, "text_sha256")
    found = stored(exact_duplicates(docs).select(F.col("doc_id").alias(found_id), F.col("text_sha256").alias(digest), "kept"), "distinct-texts")
    by_id = found.groupBy(found_id).agg(F.max("kept").alias("stays"), F.count("*").alias("n"))
    changed = stored(by_id.where("not stays or n > 1"), "distinct-texts")
    same_id = F.col("doc_id").eqNullSafe(F.col(found_id))
    alone = docs.join(changed.select(found_id), same_id, "left_anti")
    shared = changed.where("stays").select(F.col(found_id).alias("doc_id"))
    if shared.isEmpty():
        return alone
    # Rows that share their doc_id are told apart by their texts.
    texts = stored(found.where("kept").join(shared, same_id, "left_semi").select(found_id, digest), "distinct-texts")
    kept = docs.join(texts, same_id & (text_digest(F.col("text")) == F.col(digest))).dropDuplicates([found_id, digest])
    return alone.unionByName(kept.select(docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, a similarity of 0.8.

    The one with the smallest doc_id stays; rows without doc_id come last.
    """
    numbered = _numbered(docs)
    found = stored(near_duplicates(_by_row(numbered)).select(F.col("doc_id").alias(_ROW), "component_id", "kept"), "near-duplicates")
    groups = stored(found.where("not kept").select("component_id").distinct(), "near-duplicates")
    members = stored(found.join(groups, "component_id").join(numbered.select(_ROW, "doc_id"), _ROW), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("id"), F.col(_ROW).alias("row")))
    stays = stored(members.groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(_ROW)), "near-duplicates")
    return _without(numbered, members.join(stays, _ROW, "left_anti").select(F.col(_ROW).alias("doc_id")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no text of the benchmark."""
    numbered = _numbered(docs)
    return _without(numbered, benchmark_matches(_by_row(numbered), spark.read.parquet(f"{tables}/benchmark.parquet")))


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of 2048. The tokenizer's folder comes from TOKENIZER_DIR."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("benchmark", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of `tables`; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
