"""Language of words and documents by a linear-chain conditional random field.

A word's features are its byte trigrams, its first and last four bytes, and the word itself; learned
transitions between languages carry evidence to its neighbours. Forward-backward gives each word's
probabilities, also in text that switches languages. Scripts without spaces are cut into short runs of
characters, which serve as words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm import text as tx

#: The bound on what is learned from: passages of so many words, and so many for each language.
PASSAGE_WORDS = 64
PASSAGES = 400
#: Places in the table of feature weights.
FEATURES = 1 << 18
UNKNOWN = "und"
#: Words of more bytes that hold characters of three bytes or more are cut into runs of about RUN_BYTES.
LONG_BYTES = 24
RUN_BYTES = 12
#: Characters that a sampled passage may have.
PASSAGE_CHARACTERS = 4096

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass
class WordFeatures:
    """Places of features in the weight table; `first` is where each word's trigrams begin."""

    trigrams: np.ndarray
    first: np.ndarray
    whole: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.first):
            return np.zeros((0, weights.shape[1]), np.float32)
        return np.add.reduceat(weights[self.trigrams], self.first) + weights[self.whole].sum(1)

    def known(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many trigrams of each word are among those seen, and how many it has."""
        sizes = np.diff(np.append(self.first, len(self.trigrams)))
        return (np.add.reduceat(seen[self.trigrams].astype(np.int64), self.first) if len(sizes) else sizes), sizes

    def gradient(self, by_word: np.ndarray) -> np.ndarray:
        sizes = np.diff(np.append(self.first, len(self.trigrams)))
        places = np.concatenate([self.trigrams, self.whole.ravel()])
        values = np.concatenate([np.repeat(by_word, sizes, 0), np.repeat(by_word, self.whole.shape[1], 0)])
        return np.stack([np.bincount(places, column, FEATURES) for column in values.T], 1)


def find_units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word or run, the bounds of each text's, and the first one of each word."""
    starts, ends, words = tx.find_words(data, bounds)
    wide = np.concatenate([[0], np.cumsum(data >= 0xE0)])
    long = np.flatnonzero((ends - starts > LONG_BYTES) & (wide[ends] > wide[starts]))
    if not len(long):
        return starts, ends, words, np.arange(len(starts))
    sizes = (ends - starts)[long]
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = offset + np.repeat(starts[long], sizes)
    opens = data[at] & 0xC0 != 0x80
    at, block = at[opens], (offset // RUN_BYTES)[opens]
    cuts = at[1:][block[1:] > block[:-1]]
    all_starts = np.union1d(starts, cuts)
    return all_starts, np.union1d(ends, cuts), np.searchsorted(all_starts, bounds), np.searchsorted(all_starts, starts)


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> WordFeatures:
    """Features of words given by their bytes, already in lower case."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
    inner = data[at].astype(np.uint64)
    before, after = np.roll(inner, 1), np.roll(inner, -1)
    before[first], after[first + sizes - 1] = 32, 32
    place = lambda x, kind: (tx.mix(x + np.uint64(kind << 60)) % np.uint64(FEATURES)).astype(np.int64)
    spans = ((starts, np.minimum(starts + 4, ends)), (np.maximum(ends - 4, starts), ends), (starts, ends))
    whole = [place(tx.hash_spans(data, *span), kind) for kind, span in enumerate(spans, 1)]
    return WordFeatures(place(before << np.uint64(16) | inner << np.uint64(8) | after, 0), first, np.stack(whole, 1))


def forward_backward(likely: np.ndarray, moves: np.ndarray, enter: np.ndarray, leave: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each label in rows of equal length, and the expected count of each move.

    likely: row, word, label; enter, leave: what comes from the words before and after each row.
    """
    ahead = np.empty_like(likely)
    now = enter
    for t in range(likely.shape[1]):
        now = (now @ moves) * likely[:, t]
        now = ahead[:, t] = now / now.sum(1, keepdims=True)
    counts = np.zeros_like(moves)
    now = leave
    for t in range(likely.shape[1] - 1, -1, -1):
        both = ahead[:, t] * now
        total = both.sum(1, keepdims=True)
        now = now * likely[:, t]
        if t:
            pairs = ahead[:, t - 1].T @ (now / ((ahead[:, t - 1] @ moves) * now).sum(1, keepdims=True))
            counts += pairs * moves
        ahead[:, t] = both / total
        now = now @ moves.T
        now = now / now.sum(1, keepdims=True)
    return ahead, counts


def _chain(products: np.ndarray, rows: np.ndarray, step: int) -> np.ndarray:
    """What enters each row from the rows before it in its text (step 1) or after it (step -1)."""
    sizes = np.diff(rows)
    messages = np.full(products.shape[:2], 1 / products.shape[1], products.dtype)
    texts = np.flatnonzero(sizes > 1)
    for k in range(1, int(sizes.max(initial=0))):
        texts = texts[sizes[texts] > k]
        here = rows[texts] + k if step == 1 else rows[texts + 1] - 1 - k
        by = products[here - step]
        message = np.einsum("ri,rij->rj" if step == 1 else "rj,rij->ri", messages[here - step], by)
        messages[here] = message / message.sum(1, keepdims=True)
    return messages


@dataclass
class LanguageModel:
    """Labels, the weights of features, the scores of moves from one label to the next, and the trigrams learned from."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray
    seen: np.ndarray

    def word_probabilities(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probabilities of each label for the words of many texts.

        Texts are cut into rows. Each row's product of moves gives what it passes on to its
        neighbours, so that all rows can then run side by side with exact results.
        """
        size, n = PASSAGE_WORDS, len(self.labels)
        count = np.diff(bounds)
        rows = np.concatenate([[0], np.cumsum(-(-count // size))])
        place = np.arange(len(scores)) + np.repeat(rows[:-1] * size - bounds[:-1], count)
        likely = np.ones((rows[-1] * size, n))
        likely[place] = np.exp(scores - scores.max(1, keepdims=True)) + 1e-9
        real = np.zeros(rows[-1] * size, bool)
        real[place] = True
        likely, real = likely.reshape(-1, size, n), real.reshape(-1, size)
        moves = np.exp(self.moves)
        products = np.broadcast_to(np.eye(n), (len(likely), n, n)).copy()
        for t in range(size):
            step = (products.reshape(-1, n) @ moves).reshape(-1, n, n) * likely[:, t, None]
            products = np.where(real[:, t, None, None], step / step.sum((1, 2), keepdims=True), products)
        enter, leave = _chain(products, rows, 1), _chain(products, rows, -1)
        # Words past a text's end say nothing, but moves through them would: such rows end early.
        short = np.flatnonzero(~real[:, -1])
        out, _ = forward_backward(likely, moves, enter, leave)
        lengths = real[short].sum(1)
        for length in np.unique(lengths):
            some = short[lengths == length]
            out[some, :length], _ = forward_backward(likely[some, :length], moves, enter[some], leave[some])
        return out.reshape(-1, n)[place]


def fit(passages: list[tuple[str, str]], rounds: int = 60) -> LanguageModel:
    """Learn from (language, passage) pairs.

    Rows of 32 words are learned from: the beginnings of long passages, and short ones of a language
    joined. Each row also appears with its second half from another one, which teaches the moves
    between languages.
    """
    labels = sorted({lang for lang, _ in passages})
    column = pa.array([text for _, text in passages])
    _, data, bounds = next(tx.slices(column, 1 << 40))
    data = tx.LOWER[data]
    starts, ends, words, _ = find_units(data, bounds)
    half = PASSAGE_WORDS // 2
    full = np.diff(words) >= half
    lang_of = np.array([labels.index(lang) for lang, _ in passages])
    heads, own = [words[:-1][full][:, None] + np.arange(half)], [lang_of[full]]
    short = np.repeat(np.where(full, -1, lang_of), np.diff(words))
    for label in np.unique(short[short >= 0]):
        rest = np.flatnonzero(short == label)
        heads.append(np.resize(rest, (-(-len(rest) // half), half)))
        own.append(np.full(len(heads[-1]), label))
    head, own = np.concatenate(heads), np.concatenate(own)
    order = np.random.default_rng(0).permutation(len(head))
    tokens = np.concatenate([np.concatenate([head, head], 1), np.concatenate([head, head[order]], 1)])
    truth = np.concatenate([np.repeat(own[:, None], 2 * half, 1), np.repeat(np.stack([own, own[order]], 1), half, 1)])
    used, tokens = np.unique(tokens, return_inverse=True)
    features = word_features(data, starts[used], ends[used])
    n = len(labels)
    model = LanguageModel(labels, np.zeros((FEATURES, n), np.float32), np.eye(n), np.zeros(FEATURES, bool))
    model.seen[features.trigrams] = True
    goal = np.eye(n)[truth]
    seen = np.zeros((n, n))
    np.add.at(seen, (truth[:, :-1], truth[:, 1:]), 1)
    flat = np.full((len(truth), n), 1 / n)
    speed, move_speed = np.full(model.weights.shape, 1e-6), np.full((n, n), 1e-6)
    for _ in range(rounds):
        scores = features.scores(model.weights)[tokens.reshape(truth.shape)]
        found, counts = forward_backward(np.exp(scores - scores.max(2, keepdims=True)) + 1e-9, np.exp(model.moves), flat, flat)
        miss = (goal - found).reshape(-1, n)
        by_word = np.stack([np.bincount(tokens.ravel(), column, len(used)) for column in miss.T], 1)
        slope = features.gradient(by_word) / len(truth) - 1e-5 * model.weights
        move_slope = (seen - counts) / len(truth) - 1e-3 * model.moves
        speed += slope**2
        move_speed += move_slope**2
        model.weights += (0.1 * slope / np.sqrt(speed)).astype(np.float32)
        model.moves = model.moves + 0.1 * move_slope / np.sqrt(move_speed)
    return model


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit a model on a bounded sample: `PASSAGES` passages of `PASSAGE_WORDS` words a language.

    The passages come from anywhere in the texts. Rows without text or language teach nothing;
    without any other row there is no model.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null and text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    counts = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, 1.5 * PASSAGES / n))), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    words = F.split("text", "[\\x20\\x09-\\x0D]+")
    spread = F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(1))
    start = F.pmod(F.xxhash64("words"), spread).cast("int") + 1
    drawn = rows.filter(draw < share).select("lang", F.explode(F.array(words)).alias("words"))
    sample = drawn.select("lang", F.left(F.array_join(F.slice("words", start, PASSAGE_WORDS), " "), F.lit(PASSAGE_CHARACTERS)).alias("passage"))
    taken: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in sample.distinct().toLocalIterator():
        if len(taken[row["lang"]]) < PASSAGES:
            taken[row["lang"]].append(row["passage"])
    passages = sorted((lang, passage) for lang, found in taken.items() for passage in found)
    return fit(passages) if passages else None


def _label(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> tuple[list[str], np.ndarray, pa.Array, np.ndarray]:
    """Each text's language and score, its runs of words in one language, and the known share of its trigrams."""
    data = tx.LOWER[data]
    starts, ends, units, of_word = find_units(data, bounds)
    _, first, which = np.unique(tx.hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    features = word_features(data, starts[first], ends[first])
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    speaks = letters[ends[first]] > letters[starts[first]]
    scores = features.scores(model.weights) * speaks[:, None]
    found = model.word_probabilities(scores[which], units)
    weight = speaks[which][:, None]
    sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found * weight, 0)])
    sums = sums[units[1:]] - sums[units[:-1]]
    total = sums.sum(1)
    best = sums.argmax(1)
    langs = [model.labels[k] if n > 0 else UNKNOWN for k, n in zip(best, total, strict=True)]
    words = np.searchsorted(of_word, units)
    known, all_of = (np.append(0, np.cumsum((x * speaks)[which]))[units] for x in features.known(model.seen))
    fits = np.diff(known) / np.maximum(np.diff(all_of), 1)
    labels = (np.add.reduceat(found, of_word) if len(of_word) else found).argmax(1)
    new = np.ones(len(labels), bool)
    new[1:] = labels[1:] != labels[:-1]
    new[words[:-1][words[:-1] < words[1:]]] = True
    begins = np.flatnonzero(new)
    text_of = np.searchsorted(words, begins, "right") - 1
    stops = np.append(begins[1:], len(labels))
    run = pa.StructArray.from_arrays(
        [pa.array([model.labels[k] for k in labels[begins]], pa.string()), pa.array(begins - words[text_of]), pa.array(stops - words[text_of])],
        ["lang", "first_word", "end_word"],
    )
    return langs, np.where(total > 0, sums.max(1) / np.maximum(total, 1e-9), 0.0).clip(0, 1), tx.lists(run, np.searchsorted(begins, words)), fits


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _labelled(batch: pa.RecordBatch, model: LanguageModel | None) -> Iterator[tuple[int, list[str], np.ndarray, pa.Array, np.ndarray]]:
    for row, data, bounds in tx.slices(batch.column("text")):
        n = len(bounds) - 1
        if model is None or not len(data):
            empty = pa.array([[]] * n, pa.list_(pa.struct({"lang": pa.string(), "first_word": pa.int64(), "end_word": pa.int64()})))
            yield row, [UNKNOWN] * n, np.zeros(n), empty, np.zeros(n)
            continue
        langs, scores, runs, fits = _label(model, data, bounds)
        ascii_letters = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 128))])[bounds]
        for k in np.flatnonzero(np.diff(ascii_letters) == 0):
            if not _has_letter(batch.column("text")[row + int(k)].as_py()):
                langs[k], scores[k] = UNKNOWN, 0.0
        yield row, langs, scores, runs, fits


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: id, `lang_pred`, `score` and `runs`.

    `score` is the language's share of the words, by their probabilities. `runs` lists stretches of
    words in one language. Texts that are null or hold no letter get `und` and 0, as all texts do
    without a model. Ids are passed through as they are.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, langs, scores, runs, _ in _labelled(batch, model):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(langs)), pa.array(langs, pa.string()), pa.array(scores), runs],
                    ["id", "lang_pred", "score", "runs"],
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    runs = "array<struct<lang string, first_word bigint, end_word bigint>>"
    return source.mapInArrow(label, f"id {kind}, lang_pred string, score double, runs {runs}").withColumnRenamed("id", id_col)


def rows_in_a_language(docs: DataFrame, model: LanguageModel | None, least_known: float = 0.2, text_col: str = "text") -> DataFrame:
    """The rows whose text is in the learned languages, be it in one or in several.

    Texts without a letter go, and those of whose trigrams under `least_known` occur in any learned
    language, such as texts in another script. Without a model all rows stay, as nothing can be told.
    """
    if model is None:
        return docs
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.RecordBatch.from_arrays([batch.column(place)], ["text"])
            for row, langs, _, _, fits in _labelled(text, model):
                good = [lang != UNKNOWN and fit >= least_known for lang, fit in zip(langs, fits, strict=True)]
                yield batch.slice(row, len(langs)).filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """True for the rows set aside: the CRC-32 of the id's text leaves `part` when divided by `parts`."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))
