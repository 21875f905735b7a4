"""Language, quality, shards, scores and pieces of small texts."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rows import ODD, prose, table, words

from changefeed.llm.language_id import identify_languages, learn_languages, rows_in_a_language
from changefeed.llm.language_model import BUCKETS, WIDTH, Model, _means, _packed, score_texts
from changefeed.llm.pieces import Vocabulary, decode_pieces, encode_pieces, n_best
from changefeed.llm.quality import text_quality
from changefeed.llm.sharding import balanced_shards

SYLLABLES = {"aa": ("ka", "lo", "mi"), "bb": ("zu", "rex", "önt")}


def _speech(lang, seed, count=80):
    draw = random.Random(seed)
    return [f"{draw.choice(SYLLABLES[lang])}{draw.choice(SYLLABLES[lang])}" for _ in range(count)]


def test_languages_of_held_out_and_switching_texts(spark):
    known = spark.createDataFrame([(" ".join(_speech(lang, k)), lang) for lang in SYLLABLES for k in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = learn_languages(known)
    mixed = " ".join(_speech("aa", 1, 50) + _speech("bb", 2, 30))
    rows = [(k, " ".join(_speech("ab"[k % 2] * 2, 100 + k))) for k in range(10)] + [(50, mixed), (51, "123 --"), *ODD]
    found = identify_languages(table(spark, rows), model).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[k].lang_pred for k in range(10)] == ["aa", "bb"] * 5
    assert [(r.lang, r.first_word, r.end_word) for r in by_id[50].runs] == [("aa", 0, 50), ("bb", 50, 80)]
    assert {by_id[k].lang_pred for k in (51, 900, 901, 902)} == {"und"}
    assert rows_in_a_language(table(spark, rows), model).filter("doc_id < 51").count() == 11
    assert {r.lang_pred for r in identify_languages(table(spark, rows), None).collect()} == {"und"}


def test_languages_of_short_texts_and_without_spaces(spark):
    """Made-up languages: one known from three words at a time, one written without spaces."""
    draw = random.Random(3)
    signs = ["".join(draw.choices("山川日月木火土金水人口手目耳", k=60)) for _ in range(40)]
    brief = [" ".join(draw.choices(("fjord", "gwyn", "hafod", "nghwm", "llyn"), k=3)) for _ in range(40)]
    known = [(" ".join(_speech("aa", k)), "aa") for k in range(30)] + [(x, "cc") for x in brief[:30]] + [(x, "dd") for x in signs[:30]]
    model = learn_languages(spark.createDataFrame(known, "text string, lang string"))
    rows = [(k, x) for k, x in enumerate([*brief[30:], *signs[30:], " ".join(_speech("aa", 99)), signs[30] + " ka lo mi"])]
    found = {r.doc_id: r for r in identify_languages(table(spark, rows), model).collect()}
    assert [found[k].lang_pred for k in range(22)] == ["cc"] * 10 + ["dd"] * 10 + ["aa", "dd"]
    assert [(r.lang, r.first_word, r.end_word) for r in found[21].runs] == [("dd", 0, 1), ("aa", 1, 4)]


def test_mixed_texts_and_unlabelled_tables_stay(spark):
    speech = {"aa": ("ka", "lo", "mi"), "bb": ("zu", "rex", "önt"), "cc": ("gwy", "fjo", "had")}
    say = lambda lang, seed, count: ["".join(random.Random(f"{seed} {k}").choices(speech[lang], k=2)) for k in range(count)]
    model = learn_languages(spark.createDataFrame([(" ".join(say(lang, k, 80)), lang) for lang in speech for k in range(30)], "text string, lang string"))
    mixed = " ".join(say("aa", 91, 40) + say("bb", 92, 35) + say("cc", 93, 25))
    docs = table(spark, [(1, mixed), (2, "жшщ эюя ъыь"), (3, "123 --"), (4, None)])
    assert [r.doc_id for r in rows_in_a_language(docs, model).collect()] == [1]
    unlabelled = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert rows_in_a_language(docs, unlabelled).count() == 4


def test_quality_measures_match_brute_force(spark):
    rows = [(k, " ".join(prose(k, 60) * (1 + k % 3)) + "\nsame line\nsame line #$") for k in range(6)] + ODD
    got = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_quality(table(spark, rows)).collect()}
    want = set()
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        count = collections.Counter(zip(found, found[1:], found[2:], strict=False))
        repeated = {k + j for k in range(len(found) - 2) if count[tuple(found[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        want.add((doc_id, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)))
    assert got == want


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(k, "x" * (k * 37 % 500)) for k in range(800)] + ODD
    placed = balanced_shards(table(spark, rows), 5).collect()
    assert sorted(r.text_crc32 for r in placed) == sorted(zlib.crc32((text or "").encode()) for _, text in rows)
    sizes = [sum(r["size"] for r in placed if r.shard == k) for k in range(5)]
    assert max(sizes) - min(sizes) <= 1002
    order = sorted(placed, key=lambda r: (r.shard, r.slot))
    assert [r.doc_id or -1 for r in order] == sorted(i or -1 for i, _ in rows)
    for shard in range(5):
        assert [r.slot for r in order if r.shard == shard] == list(range(sum(r.shard == shard for r in placed)))


def test_scores_count_right_and_beat_the_base(spark):
    rows = [(k, " ".join(f"a{x} b{x} c" for x in random.Random(k).choices(range(40), k=100))) for k in range(60)] + ODD
    docs = table(spark, rows)
    got = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    count = collections.Counter(w for i, text in rows if i is not None and i % 3 for w in [*words(text), None])
    total, kinds = sum(count.values()), len(count)
    want = sorted((len(words(text)) + 1, round(sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in [*words(text), None]), 6)) for _, text in rows)
    assert sorted((r.n_tokens, round(r.base_score, 6)) for r in got) == want
    new = [r for r in got if r.doc_id is not None and r.doc_id < 60 and r.doc_id % 3 == 0]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)


def test_scores_tell_content_words_apart(spark):
    """300 words, each always followed by its own partner, which a model without their vectors can't foresee."""
    rows = [(k, " ".join(f"a{x} b{x}" for x in random.Random(k).choices(range(300), k=60))) for k in range(500)]
    new = [r for r in score_texts(table(spark, rows), F.col("doc_id") % 5 != 0).collect() if r.doc_id % 5 == 0]
    # The first word of a pair costs log10(300), and so does the partner where nothing is known of it.
    assert sum(r.score for r in new) / len(new) / 60 > -1.5 * math.log10(300)


def test_probabilities_of_a_place_sum_to_one():
    draw = np.random.default_rng(3)
    model = Model.start(np.arange(1, 201, dtype=np.uint64), draw.integers(5, 999, 200), draw.integers(0, 50, BUCKETS))
    units, bounds = draw.integers(0, len(model.shares), 6000), np.array([0, 10, 10, 6000])
    model.learn(units, bounds, np.zeros_like(model.weights), draw)
    for start in ([], [7], [7, 201]):
        texts = np.concatenate([[*start, unit] for unit in range(len(model.shares))]).astype(int)
        logs = model.log_probabilities(texts, np.arange(0, len(texts) + 1, len(start) + 1))
        assert abs((10 ** logs[len(start) :: len(start) + 1]).sum() - 1) < 1e-4


def test_a_place_costs_few_units_of_a_large_vocabulary():
    model = Model.start(np.arange(1, 100_001, dtype=np.uint64), 1_000_000 // np.arange(1, 100_001), np.zeros(BUCKETS, np.int64))
    shares, groups, classes = model.levels()
    assert len(classes) + np.diff(model.classes) @ classes + np.diff(model.groups) @ groups < 3 * len(shares) ** (1 / 3)


def test_models_travel_at_half_their_size_and_give_their_mean():
    changes = np.random.default_rng(5).normal(0, 0.3, (2, 1000, WIDTH + 1)).astype(np.float32)
    changes[:, 0] = 0
    rows = [np.arange(1000), np.arange(500, 1500)]
    sent = [_packed(row, change).tobytes() for row, change in zip(rows, changes, strict=True)]
    assert sum(map(len, sent)) < 0.6 * changes.nbytes
    batches = [pa.RecordBatch.from_pydict({"changes": [data]}) for data in sent]
    found, again = (next(_means(1500, iter(x))) for x in (batches, batches[::-1]))
    assert found.equals(again)
    want = np.concatenate([changes[0][:500], (changes[0][500:] + changes[1][:500]) / 2, changes[1][500:]])
    assert found["rows"][0].as_py() == [*range(1500)]
    assert np.abs(np.array(found["changes"][0].as_py()).reshape(want.shape) - want).max() < 1e-4


def test_pieces_round_trip_and_order(spark):
    vocabulary = Vocabulary.load()
    rows = [(1, " two  spaces\n\tand été 漢字 "), (2, "word " * 50), *ODD]
    encoded = encode_pieces(table(spark, rows), vocabulary)
    assert encoded.filter("not lossless").count() == 0
    texts = {r.doc_id: r.text for r in decode_pieces(encoded, vocabulary).filter("doc_id in (1, 2, 904)").collect()}
    assert texts == {i: text for i, text in rows if i in (1, 2, 904)}
    for row in encoded.filter("size(others) > 0").collect():
        assert [row.score, *(o.score for o in row.others)] == sorted([row.score, *(o.score for o in row.others)], reverse=True)


@pytest.mark.parametrize("text", [b" the", b" anther", "né▁".encode()])
def test_best_segmentations_match_all_of_them(text):
    vocabulary = Vocabulary.load()

    def every(at):
        if at == len(text):
            return [0]
        ends = range(at + 1, len(text) + 1)
        pieces = {j: vocabulary.pieces.get(text[at:j]) or (j == at + 1 and (0, vocabulary.unknown)) for j in ends}
        return [found[1] + rest for j, found in pieces.items() if found for rest in every(j)]

    assert [score for score, _ in n_best(vocabulary, text, 5)] == sorted(every(0), reverse=True)[:5]
