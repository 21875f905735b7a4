"""Passages that repeat within or across documents, by the hashes of all windows of 50 words that can repeat.

The same window has the same content-selected place (minimiser) wherever it stands. So only windows around
places whose next 15 words repeat are compared, and no repeated window is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm import text as tx
from changefeed.llm.scratch import Scratch

#: Words of the shortest passage, and of the runs whose hashes select places. Each passage holds
#: WINDOW such runs, the least of which is selected.
PASSAGE_WORDS = 50
RUN_WORDS = 15
WINDOW = PASSAGE_WORDS - RUN_WORDS + 1
#: Words to the left of a selected place that a passage may begin with.
LEFT = WINDOW - 1


def _sliding(values: np.ndarray, size: int, best: np.ufunc, fill: int) -> np.ndarray:
    """Least or greatest of the `size` values from each place on."""
    blocks = -(-len(values) // size) + 1
    padded = np.full(blocks * size, fill, np.uint64)
    padded[: len(values)] = values
    padded = padded.reshape(-1, size)
    ahead = best.accumulate(padded, 1).ravel()
    behind = best.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return best(behind[: len(values)], ahead[size - 1 : size - 1 + len(values)])


def selected_places(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words whose run has the least hash in some window of its text, and these hashes."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = tx.runs(words, RUN_WORDS)
    least = _sliding(hashes, WINDOW, np.minimum, 2**64 - 1)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
    least[left < PASSAGE_WORDS] = 0
    covering = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least])
    places = np.flatnonzero(_sliding(covering, WINDOW, np.maximum, 0)[: len(words)] == hashes)
    return places, hashes[places]


def _select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in tx.slices(batch.column("text")):
            words, ends = tx.hash_words(data, bounds)
            places, runs = selected_places(words, ends)
            texts = np.searchsorted(ends, places, "right") - 1
            keys = batch.column("key").slice(row, len(bounds) - 1).take(pa.array(texts))
            yield pa.RecordBatch.from_arrays([keys, pa.array((places - ends[texts]).astype(np.int32)), pa.array(tx.signed(runs))], ["key", "place", "run"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that hold one of a text's `places`; `again` marks those that stand earlier in the same text."""
    for batch in batches:
        for row, data, bounds in tx.slices(batch.column("text")):
            words, ends = tx.hash_words(data, bounds)
            found = batch.column("places").slice(row, len(bounds) - 1)
            texts = np.repeat(np.arange(len(found)), np.diff(np.asarray(found.offsets)))
            at = np.asarray(found.flatten()).astype(np.int64) + ends[texts]
            first, last = np.maximum(at - LEFT, ends[texts]), np.minimum(at, ends[texts + 1] - PASSAGE_WORDS)
            real = first <= last
            size = len(words) + 1
            opened = np.bincount(first[real], minlength=size) - np.bincount(last[real] + 1, minlength=size)
            starts = np.flatnonzero(np.cumsum(opened) > 0)
            hashes = tx.runs(words, PASSAGE_WORDS)[starts]
            texts = np.searchsorted(ends, starts, "right") - 1
            order = np.lexsort((starts, hashes, texts))
            again = np.zeros(len(starts), bool)
            again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(tx.signed(hashes)),
                    batch.column("doc").slice(row, len(found)).take(pa.array(texts)),
                    pa.array((starts - ends[texts]).astype(np.int32)),
                    pa.array(again),
                ],
                ["window", "doc", "place", "again"],
            )


def _joined(places: pa.Array) -> list[list[dict[str, int]]]:
    """The stretches that each text's windows cover; those that overlap or touch are one."""
    out = []
    for row in range(len(places)):
        starts = np.unique(np.asarray(places[row].values))
        gaps = np.flatnonzero(np.diff(starts) > PASSAGE_WORDS)
        begins, ends = (starts[np.append(0, gaps + 1)], starts[np.append(gaps, -1)] + PASSAGE_WORDS) if len(starts) else ((), ())
        out.append([{"begin": int(a), "end": int(b)} for a, b in zip(begins, ends, strict=True)])
    return out


_STRETCHES = "array<struct<begin int, end int>>"


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"begin": pa.int32(), "end": pa.int32()}))
    for batch in batches:
        columns = [pa.array(_joined(batch.column(name)), kind) for name in ("repeated", "copied")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("key"), *columns], ["id", "key", "passages", "cuts"])


def _repeats(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """For each document with a repeat: id, key, its `passages`, and as `cuts` what stands in an earlier place.

    Every window is judged by itself, so copies that are cut short don't matter to the others.
    docs: id, text, key.
    """
    places = scratch.save(docs.select("key", "text").mapInArrow(_select, "key bigint, place int, run bigint"))
    twice = places.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1").select("run")
    wanted = places.join(twice, "run").groupBy("key").agg(F.collect_set("place").alias("places"))
    # Numbers in the order of the ids, which aggregate faster than ids of any type.
    numbered = docs.select("id", "key").distinct().join(wanted, "key").orderBy("id", "key")
    numbered = scratch.save(numbered.withColumn("doc", F.monotonically_increasing_id()))
    texts = docs.select("key", "text").join(numbered.select("key", "doc", "places"), "key").select("doc", "text", "places")
    windows = scratch.save(texts.mapInArrow(_windows, "window bigint, doc bigint, place int, again boolean"))
    found = windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.max("again").alias("within"))
    repeated = windows.join(found.filter("first < last or within").select("window", "first"), "window")
    copied = F.when(F.col("again") | (F.col("doc") > F.col("first")), F.col("place"))
    by_doc = repeated.groupBy("doc").agg(F.collect_list("place").alias("repeated"), F.collect_list(copied).alias("copied"))
    kind = docs.schema["id"].dataType.simpleString()
    return by_doc.join(numbered.select("doc", "id", "key"), "doc").mapInArrow(_stretches, f"id {kind}, key bigint, passages {_STRETCHES}, cuts {_STRETCHES}")


def _source(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("key"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each passage of 50 words or more that also stands elsewhere.

    Columns: the id, `first_word`, `end_word` (counted from 0, the end not included) and `copied_words`,
    how many of them `without_repeats` would cut. Case doesn't matter. Passages that overlap or touch in a
    document are one row. Texts that are null or under 50 words have none. Rows that repeat both id and
    text count as one document.
    """
    with Scratch(docs.sparkSession) as scratch:
        found = _repeats(scratch, _source(docs, id_col, text_col)).select("id", "cuts", F.inline("passages"))
        copied = F.expr("aggregate(cuts, 0, (n, c) -> n + greatest(0, least(c.end, end) - greatest(c.begin, begin)))")
        return scratch.keep(
            found.select(F.col("id").alias(id_col), F.col("begin").alias("first_word"), F.col("end").alias("end_word"), copied.alias("copied_words"))
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of each text's `cuts` out, with the white space after them."""
    for batch in batches:
        names = batch.schema.names
        texts = batch.column("__text").to_pylist()
        for row, cuts in enumerate(batch.column("__cuts").to_pylist()):
            if cuts:
                data = np.frombuffer(texts[row].encode(), np.uint8)
                starts, _, _ = tx.find_words(data, np.array([0, len(data)]))
                places = np.append(starts, len(data))
                places[0] = 0
                keep, at = [], 0
                for cut in sorted(cuts, key=lambda c: c["begin"]):
                    keep.append(data[at : places[cut["begin"]]])
                    at = places[cut["end"]]
                texts[row] = np.concatenate([*keep, data[at:]]).tobytes().decode()
        columns = {name: batch.column(name) for name in names if name != "__cuts"}
        columns["__text"] = pa.array(texts, batch.column("__text").type)
        yield pa.RecordBatch.from_pydict(columns)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with each repeated passage left only where it first stands, by id and place.

    All rows and columns stay; a text of which nothing is left becomes empty. Each text loses the words of
    all its windows of 50 words that stand in an earlier place.
    """
    with Scratch(docs.sparkSession) as scratch:
        found = _repeats(scratch, _source(docs, id_col, text_col)).filter("size(cuts) > 0")
        cuts = scratch.keep(found.select("key", F.col("cuts").alias("__cuts")))
    keyed = docs.withColumnRenamed(text_col, "__text").withColumn("__key", F.xxhash64(id_col, "__text"))
    marked = keyed.join(cuts.withColumnRenamed("key", "__key"), "__key", "left").drop("__key")
    rest = marked.drop("__cuts")
    return marked.mapInArrow(_cut, rest.schema).withColumnRenamed("__text", text_col)
