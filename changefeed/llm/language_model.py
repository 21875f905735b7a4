"""Log-probabilities of texts from a log-bilinear language model over word units.

Every word that the corpus holds often enough is a unit with vectors of its own; hashing deals the others to
buckets, which are units too. The model predicts the next unit from the two before it: first its class,
then its group within the class, then the unit within the group, so that a place costs about three times the
cube root of the vocabulary. Counts over the whole corpus share a bucket's probability among its words, with a part for words never seen. All
probabilities of a place sum to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm import text as tx
from changefeed.llm.scratch import Scratch

#: Words whose counts every task holds; the others' are joined.
FREQUENT = 1 << 17
#: How often one of these must occur for vectors of its own.
OWN = 5
BUCKETS = 64
WIDTH = 16
#: Learning: units drawn as noise for each batch, units in a batch, and the size of the first steps.
NOISE = 32
BATCH = 2048
RATE = 0.1
#: Tokens that one task learns from, about, before the tasks' models are averaged. It reads the texts of a
#: smaller corpus several times, but not more than `PASSES` times.
SHARE = 1 << 22
PASSES = 8
#: How a task's model differs from the one it began with: `change` times 2 to the `power` for a row of weights.
#: That is half the size of the weights, and sums of such numbers are exact in any order.
CHANGE = np.dtype([("row", "<i4"), ("power", "i1"), ("change", "<i2", WIDTH + 1)])
#: Rows of weights that travel together.
BLOCK = 1 << 12
#: The end of a text in the tables of counts.
END_WORD = np.uint64(0)
SLICE_BYTES = 1 << 22


@dataclass
class Model:
    """Units by falling frequency, in groups of neighbours and classes of groups, and the weights that predict them.

    words: sorted hashes of the words with units of their own. unit: the unit of each, then of each bucket.
    shares: each unit's part of all tokens. groups: the first unit of each group, and the number of units.
    classes: the first group of each class, and the number of groups.
    weights: a row for each unit, and for the place before the text, as the last word but one; the same as the
    last word; a row for each unit as prediction; one for each group; and one for each class. A prediction's last weight is its bias.
    """

    words: np.ndarray
    unit: np.ndarray
    shares: np.ndarray
    groups: np.ndarray
    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def start(cls, words: np.ndarray, counts: np.ndarray, buckets: np.ndarray) -> Model:
        """A model that knows frequencies only: those of `words`, and of each bucket's words together."""
        found = np.concatenate([counts, buckets]) + 1.0
        order = np.argsort(-found, kind="stable")
        unit = np.empty(len(order), np.int64)
        unit[order] = np.arange(len(order))
        shares = found[order] / found.sum()
        # With these sizes, the three choices cost least on average.
        groups = np.unique(np.cumsum(shares ** (1 / 3)).astype(np.int64), return_index=True)[1]
        classes = np.unique(np.cumsum(shares ** (2 / 3))[groups].astype(np.int64), return_index=True)[1]
        model = cls(words, unit, shares, np.append(groups, len(order)), np.append(classes, len(groups)), np.empty(0))
        biases = np.log(np.concatenate(model.levels()))
        model.weights = np.zeros((2 * len(order) + 2 + len(biases), WIDTH + 1), np.float32)
        model.weights[: 2 * len(order) + 2, :WIDTH] = np.random.default_rng(0).normal(0, 0.1, (2 * len(order) + 2, WIDTH))
        model.weights[2 * len(order) + 2 :, WIDTH] = biases
        return model

    def levels(self) -> list[np.ndarray]:
        """The parts that units, groups and classes have of all tokens."""
        groups = np.add.reduceat(self.shares, self.groups[:-1])
        return [self.shares, groups, np.add.reduceat(groups, self.classes[:-1])]

    def paths(self, units: np.ndarray) -> list[np.ndarray]:
        """The units, their groups and their classes."""
        groups, classes = (np.repeat(np.arange(len(x) - 1), np.diff(x)) for x in (self.groups, self.classes))
        return [units, groups[units], classes[groups[units]]]

    def units(self, tokens: np.ndarray) -> np.ndarray:
        """The unit of each word, or of its bucket."""
        at = len(self.words) + (tokens % np.uint64(BUCKETS)).astype(np.int64)
        if len(self.words):
            near = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
            at = np.where(self.words[near] == tokens, near, at)
        return self.unit[at]

    def before(self, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The rows of weights for the two units before each place of its text."""
        size = len(self.shares)
        place = np.arange(len(units)) - np.repeat(bounds[:-1], np.diff(bounds))
        two, one = (np.where(place >= back, np.roll(units, back), size) for back in (2, 1))
        return np.stack([two, one + size + 1])

    def guesses(self, before: np.ndarray) -> np.ndarray:
        found = self.weights.take(before[0], 0)
        found += self.weights.take(before[1], 0)
        found[:, WIDTH] = 1
        return found

    def learn(self, units: np.ndarray, bounds: np.ndarray, speeds: np.ndarray, random: np.random.Generator) -> None:
        """Noise-contrastive estimation: tell each unit, its group and its class from `NOISE` others drawn by frequency.

        speeds: for each weight, the sum of its squared slopes so far.
        """
        shares, paths = self.levels(), self.paths(units)
        starts = 2 * len(self.shares) + 2 + np.cumsum([0, *(len(x) for x in shares[:-1])])
        before, columns = self.before(units, bounds), np.arange(WIDTH + 1)
        batches = np.array_split(random.permutation(len(units)), len(units) // BATCH + 1)
        drawn = [np.minimum(np.searchsorted(np.cumsum(x), random.random((len(batches), NOISE)), "right"), len(x) - 1) for x in shares]
        levels = [*zip(starts, (np.log(NOISE * x).astype(np.float32) for x in shares), paths, drawn, strict=True)]
        last = np.empty(len(self.weights), np.int64)
        for k, batch in enumerate(batches):
            past, guess = before[:, batch], self.guesses(before[:, batch])
            back, rows, slopes = np.zeros_like(guess), [*past], []
            for start, odds, path, draws in levels:
                true, (other, times) = path[batch], np.unique(draws[k], return_counts=True)
                target, noise = self.weights.take(start + true, 0), self.weights.take(start + other, 0)
                real = _doubt(np.einsum("ij,ij->i", guess, target) - odds[true])
                # The same for noise, with the odds as part of the bias, less sign and half of `times`.
                halves, weight = noise / -2, times[:, None].astype(np.float32) / 2
                halves[:, WIDTH] += odds[other] / 2
                false = guess @ halves.T
                np.tanh(false, out=false)
                false -= 1
                target *= real[:, None]
                back += target
                back += false @ (noise * weight)
                rows += [start + true, start + other]
                slopes += [real[:, None] * guess, false.T @ guess * weight]
            back[:, WIDTH] = 0
            row, slope = np.concatenate(rows), np.concatenate([back, back, *slopes])
            # Each row of weights moves once, by the sum of its slopes.
            last[row] = places = np.arange(len(row))
            kept = last[row] == places
            at = (np.cumsum(kept) - 1)[last[row]]
            more, row, once = np.flatnonzero(~kept), row[kept], slope[kept]
            cells = (at[more, None] * (WIDTH + 1) + columns).ravel()
            slope = once + np.bincount(cells, slope.take(more, 0).ravel(), once.size).reshape(once.shape).astype(np.float32)
            speed = speeds.take(row, 0) + slope**2
            speeds[row] = speed
            self.weights[row] = self.weights.take(row, 0) + RATE * slope / np.sqrt(speed + 1)

    def log_probabilities(self, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 of each unit's probability after the two before it."""
        guess, (_, groups, classes) = self.guesses(self.before(units, bounds)), self.paths(units)
        first = 2 * len(self.shares) + 2
        logs = _log_shares(guess, self.weights[1 - len(self.classes) :], classes)
        order = np.argsort(groups, kind="stable")  # by class too, as classes are runs of groups
        guess, units, groups, classes = guess.take(order, 0), units[order], groups[order], classes[order]
        for start, starts, true, within in ((first, self.groups, units, groups), (first + len(self.shares), self.classes, groups, classes)):
            found = np.zeros(len(order))
            for begin, end in pairwise([0, *(np.flatnonzero(np.diff(within)) + 1), len(order)]):
                if begin < end:
                    low, high = starts[within[begin] :][:2]
                    found[begin:end] = _log_shares(guess[begin:end], self.weights[start + low : start + high], true[begin:end] - low)
            logs[order] += found
        return logs / math.log(10)


def _doubt(scores: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(score)), which can't overflow in this form."""
    return 0.5 - 0.5 * np.tanh(0.5 * scores)


def _log_shares(guess: np.ndarray, targets: np.ndarray, true: np.ndarray) -> np.ndarray:
    """Logarithm of the `true` target's part in the exponentials of all targets' scores."""
    logs = np.zeros(len(guess))
    for k in range(0, len(guess) if len(targets) > 1 else 0, BATCH):
        scores = guess[k : k + BATCH] @ targets.T
        if scores.max() > 60:  # beyond about 88 a float's exponential is infinite
            scores -= scores.max(1, keepdims=True)
        found = scores[np.arange(len(scores)), true[k : k + BATCH]]
        logs[k : k + BATCH] = found - np.log(np.exp(scores, out=scores) @ np.ones(len(targets), np.float32))
    return logs


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and their bounds."""
    words, ends = tx.hash_words(data, bounds)
    return np.insert(words, ends[1:], END_WORD), ends + np.arange(len(ends))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, bounds in tx.slices(batch.column("text"), SLICE_BYTES):
            words, counts = np.unique(_tokens(data, bounds)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tx.signed(words)), pa.array(counts)], ["word", "n"])


def _train(docs: DataFrame, model: Model, total: int) -> Model:
    """Learn from all texts, of `total` tokens, each task from about `SHARE` of them.

    There are four times as many tasks by the end of each round as before it. A round starts from the mean
    of the models of the round before, so tasks agree on the units' vectors before most texts are read.
    The hash of a row decides where it is read, so the model doesn't depend on files or machines.
    """
    shares = total // SHARE + 1
    passes = min(max(SHARE // max(total, 1), 1), PASSES)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, speeds, random = replace(model, weights=model.weights.copy()), np.zeros_like(model.weights), np.random.default_rng(1)
        for batch in batches if passes == 1 else list(batches) * passes:
            for _, data, bounds in tx.slices(batch.column("text"), SLICE_BYTES):
                tokens, ends = _tokens(data, bounds)
                own.learn(own.units(tokens), ends, speeds, random)
        learned = np.flatnonzero(speeds.any(1))
        changes = _packed(learned, own.weights[learned] - model.weights[learned])
        for block in np.split(changes, np.flatnonzero(np.diff(learned // BLOCK)) + 1):
            if len(block):
                yield pa.RecordBatch.from_arrays([pa.array(block["row"][:1] // BLOCK), pa.array([block.tobytes()], pa.binary())], ["block", "changes"])

    place = F.xxhash64("id", "text")
    dealt = docs.select("text", place.alias("place"), F.pmod(place, F.lit(shares)).cast("int").alias("share"))
    ends = [shares]
    while ends[0] > 1:
        ends.insert(0, ends[0] // 4)
    for begin, end in pairwise([0, *(e for e in ends if e)]):
        # A partition for each share, whatever the session's settings, as each sends a whole model.
        texts = dealt.filter(F.col("share").between(begin, end - 1)).repartitionById(end - begin, F.col("share") - begin)
        learned = texts.sortWithinPartitions("place").select("text").mapInArrow(learn, "block int, changes binary")
        means = learned.repartition("block").mapInArrow(partial(_means, len(model.weights)), "rows array<bigint>, changes array<float>").toArrow()
        weights = model.weights.copy()
        weights[_flat(means["rows"])] += _flat(means["changes"]).reshape(-1, WIDTH + 1)
        model = replace(model, weights=weights)
    return model


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return np.asarray(lists.combine_chunks().flatten())


def _packed(rows: np.ndarray, changes: np.ndarray) -> np.ndarray:
    found = np.empty(len(rows), CHANGE)
    found["row"], found["power"] = rows, np.frexp(np.abs(changes).max(1, initial=2.0**-100))[1] - 14
    found["change"] = np.rint(np.ldexp(changes, -found["power"][:, None].astype(np.int32)))
    return found


def _means(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of each row of weights, of `size`, among the tasks that changed it."""
    sums, times = np.zeros((size, WIDTH + 1)), np.zeros(size)
    for batch in batches:
        for block in batch.column("changes"):
            found = np.frombuffer(block.as_buffer(), CHANGE)
            sums[found["row"]] += np.ldexp(found["change"].astype(float), found["power"][:, None].astype(np.int32))
            times[found["row"]] += 1
    rows = np.flatnonzero(times)
    means = (sums[rows] / times[rows, None]).astype(np.float32)
    yield pa.RecordBatch.from_arrays([tx.lists(rows, np.array([0, len(rows)])), tx.lists(means.ravel(), np.array([0, means.size]))], ["rows", "changes"])


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts by a model of those for which `learns` holds.

    Returns one row for each input row: the id, `learned`, `n_tokens` (words and the end), `n_known`
    (tokens seen in learning), `train_tokens`, `base_score` and `score`. The base is the sum of log10
    ((c + 1) / (N + V + 1)) for a token's count c among N tokens of V kinds. `score` is the model's log10
    probability. Null texts count as empty: they have only their end. Repeated rows each count.
    """
    with Scratch(docs.sparkSession) as scratch:
        source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learns, F.lit(False)).alias("learned"))
        training = source.filter("learned").select("id", "text")
        counts = scratch.save(training.select("text").mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
        frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
        words, numbers = np.asarray(frequent["word"]).astype(np.int64).view(np.uint64), np.asarray(frequent["n"]).astype(np.int64)
        order = np.argsort(words)
        words, numbers = words[order], numbers[order]
        # In a bigint, the low bits that choose the bucket are the hash's own.
        bucket = F.col("word").bitwiseAND(BUCKETS - 1).cast("int")
        rows = counts.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"), F.count_if(F.col("n") == 1).alias("once")).collect()
        total, kinds = sum(r["n"] for r in rows), sum(r["kinds"] for r in rows)
        own = numbers >= OWN
        shared = np.zeros(BUCKETS, np.int64)
        shared[[r["bucket"] for r in rows]] = [r["n"] for r in rows]
        np.subtract.at(shared, (words[own] % np.uint64(BUCKETS)).astype(np.int64), numbers[own])
        unseen = min(max((sum(r["once"] for r in rows) + 1) / (int(shared.sum()) + 2), 1e-6), 0.5)
        model = _train(training, Model.start(words[own], numbers[own], shared), total)
        partly = _score(source, model, words, numbers, shared, unseen)
        partly = scratch.save(partly.withColumn("row", F.monotonically_increasing_id()))
        rare = partly.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
        in_bucket = F.get(F.array(*(F.lit(float(max(n, 1))) for n in shared)), bucket)
        inner = F.when(F.col("n").isNull(), math.log10(unseen)).otherwise(F.log10(F.col("n") * (1 - unseen) / in_bucket))
        rare = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base"), F.sum(inner).alias("inner"))
        joined = partly.drop("rare").join(rare, "row", "left").fillna(0, ["known", "base", "inner"])
        return scratch.keep(
            joined.select(
                F.col("id").alias(id_col),
                "learned",
                "n_tokens",
                (F.col("n_known") + F.col("known")).alias("n_known"),
                F.lit(total).cast("long").alias("train_tokens"),
                (F.col("base_sum") + F.col("base") - F.col("n_tokens") * math.log10(total + kinds + 1)).alias("base_score"),
                (F.col("sum") + F.col("inner")).alias("score"),
            )
        )


def _score(docs: DataFrame, model: Model, words: np.ndarray, numbers: np.ndarray, shared: np.ndarray, unseen: float) -> DataFrame:
    """Sums over each text's tokens, complete but for the counts of its `rare` words."""
    table, counts = np.append(words, np.uint64(2**64 - 1)), np.append(numbers, 0)
    units, buckets = model.units(table), model.unit[len(model.words) :]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in tx.slices(batch.column("text"), SLICE_BYTES // 2):
                tokens, ends = _tokens(data, bounds)
                at, bucket = np.searchsorted(table, tokens), (tokens % np.uint64(BUCKETS)).astype(np.int64)
                found = table[at] == tokens
                count = np.where(found, counts[at], 0)
                known, bucketed = count > 0, count < OWN
                logs = model.log_probabilities(np.where(found, units[at], buckets[bucket]), ends)
                in_bucket = np.maximum(shared[bucket], 1)
                logs += np.where(bucketed & known, np.log10(np.maximum(count, 1) * (1 - unseen) / in_bucket), 0)
                sums = [np.add.reduceat(x, ends[:-1]) for x in (known.astype(np.int64), np.log10(count + 1.0), logs)]
                rare = np.append(0, np.cumsum(~known))[ends]
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name).slice(row, len(bounds) - 1) for name in ("id", "learned")),
                        pa.array(np.diff(ends)),
                        *(pa.array(x) for x in sums),
                        tx.lists(tx.signed(tokens[~known]), rare),
                    ],
                    ["id", "learned", "n_tokens", "n_known", "base_sum", "sum", "rare"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(score, f"id {kind}, learned boolean, n_tokens bigint, n_known bigint, base_sum double, sum double, rare array<bigint>")
