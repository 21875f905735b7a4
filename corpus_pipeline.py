"""From raw documents to vocabulary pieces: filter by language, drop near-duplicates, cut repeats, drop benchmark items, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefeed.llm.decontamination import without_benchmark_items
from changefeed.llm.language_id import learn_languages, rows_in_a_language
from changefeed.llm.near_duplicates import without_near_duplicates
from changefeed.llm.pieces import Vocabulary, encode_pieces
from changefeed.llm.repeated_passages import without_repeats
from changefeed.llm.scratch import Scratch


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in the languages that the labels name; all of them if none is labelled."""
    return rows_in_a_language(docs, learn_languages(docs))


def near_duplicates_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its shingles."""
    return without_near_duplicates(docs)


def repeats_cut(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that stand in an earlier one."""
    return without_repeats(docs)


def benchmarks_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's best segmentations into pieces."""
    return encode_pieces(docs, Vocabulary.load())


STAGES = [
    ("language", in_a_language),
    ("near_duplicates", near_duplicates_dropped),
    ("repeated_passages", repeats_cut),
    ("benchmark_items", benchmarks_dropped),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's table is written to the session's checkpoint folder, where it stays for inspection.
    """
    tables = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
    return docs
