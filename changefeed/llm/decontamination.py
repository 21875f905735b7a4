"""Benchmark items inside training documents, by size-partitioned MinHash containment search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm import text as tx
from changefeed.llm.containment import PassageIndex

THRESHOLD = 0.8
#: Benchmark items held in memory at once; more go in further passes over the documents.
BLOCK_ITEMS = 50_000
ShortItems = dict[int, dict[int, list[int]]]


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in tx.slices(batch.column("text")):
            words, texts = tx.hash_words(data, bounds)
            hashes, ends = tx.distinct(*tx.shingles(words, texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").slice(row, len(bounds) - 1), tx.lists(tx.signed(hashes), ends), pa.array(np.diff(texts))],
                ["item_id", "shingles", "words"],
            )


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_items: int) -> Iterator[tuple[list, PassageIndex, ShortItems]]:
    """Item ids and index of each block of items, and those under five words by length and hash."""
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).distinct()
    kind = items.schema["item_id"].dataType.simpleString()
    blocks = -(-items.count() // block_items)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.mapInArrow(_item_shingles, f"item_id {kind}, shingles array<bigint>, words bigint").collect()
        passages = [np.array(r["shingles"], np.int64).view(np.uint64) for r in rows]
        short: ShortItems = {}
        for k, r in enumerate(rows):
            if 0 < r["words"] < tx.SHINGLE_WORDS:
                short.setdefault(r["words"], {}).setdefault(int(passages[k][0]), []).append(k)
        yield [r["item_id"] for r in rows], PassageIndex(passages, THRESHOLD), short


def _short_items_in(words: np.ndarray, bounds: np.ndarray, short: ShortItems) -> Iterator[tuple[int, int, int]]:
    """(text, item, 1) for each item under five words that stands in a text."""
    for size, items in short.items():
        runs = tx.runs(words, size) ^ np.uint64(size)  # as `tx.shingles` hashes a text of so many words
        at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
        texts = np.searchsorted(bounds, at, "right") - 1
        whole = at + size <= bounds[texts + 1]
        for text, run in set(zip(texts[whole].tolist(), runs[at[whole]].tolist(), strict=True)):
            yield from ((text, item, 1) for item in items[run])


def _found(column: pa.Array, index: PassageIndex) -> Iterator[tuple[int, int, list[tuple[int, int, int]]]]:
    for row, data, bounds in tx.slices(column):
        yield row, len(bounds) - 1, index.search(*tx.shingles(*tx.hash_words(data, bounds)))


def benchmark_items_in(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """One row for each document and benchmark item of which it holds at least 0.8.

    Columns: the id, `item_id`, `shared_shingles`, `item_shingles` and `containment`. Whole documents
    are searched in one pass without a shuffle for each block of items. Items of under five words count
    as one shingle, found wherever these words follow one another. Null and wordless texts and items match
    nothing; repeated documents each have their rows.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    item_type = benchmark.schema[item_col].dataType
    out = docs.sparkSession.createDataFrame([], f"id {id_type}, item_id {item_type.simpleString()}, shared_shingles bigint, item_shingles bigint")
    arrow_item = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}.get(item_type.simpleString())

    def matches(items: list, index: PassageIndex, short: ShortItems):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, data, bounds in tx.slices(batch.column("text")):
                    words, ends = tx.hash_words(data, bounds)
                    found = sorted({*index.search(*tx.shingles(words, ends)), *_short_items_in(words, ends, short)})
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id").take(pa.array([row + text for text, _, _ in found], pa.int64())),
                            pa.array([items[item] for _, item, _ in found], arrow_item),
                            pa.array([shared for _, _, shared in found], pa.int64()),
                            pa.array([len(index.passages[item]) for _, item, _ in found], pa.int64()),
                        ],
                        ["id", "item_id", "shared_shingles", "item_shingles"],
                    )

        return search

    for items, index, short in _blocks(benchmark, item_col, item_text_col, block_items):
        out = out.unionByName(source.mapInArrow(matches(items, index, short), out.schema))
    return out.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")).withColumnRenamed("id", id_col)


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item to 0.8 or more, with all their columns.

    Items of under five words only drop documents that consist of them: in a longer text, so few words
    tell of no leak.
    """
    place = docs.columns.index(text_col)

    def clean(index: PassageIndex):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, count, found in _found(batch.column(place), index):
                    good = np.ones(count, bool)
                    good[[text for text, _, _ in found]] = False
                    yield batch.slice(row, count).filter(pa.array(good))

        return keep

    for _, index, _ in _blocks(benchmark, item_col, item_text_col, BLOCK_ITEMS):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
