"""Text quality by weak supervision: rules vote or abstain, and how often they are right is estimated."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm.scratch import Scratch

_SPACE = "[\\x20\\x09-\\x0D]"
_SYMBOLS = "[#*$%&|<>]"

#: Rules: a measure, the value up to which it speaks for the text, and that from which on it speaks
#: against it. In between the rule abstains.
RULES = {
    "symbols": ("n_symbols / nullif(word_chars, 0)", 0.02, 0.08),
    "marks": ("(n_symbols + n_exclamations) / nullif(n_words, 0)", 0.1, 0.4),
    "capitals": ("n_capitals / nullif(word_chars, 0)", 0.15, 0.4),
    "exclamations": ("n_exclamations / nullif(n_words, 0)", 0.05, 0.3),
    "repeated_words": ("n_repeat_words / nullif(n_words, 0)", 0.1, 0.4),
    "repeated_lines": ("n_dup_lines / nullif(n_lines, 0)", 0.1, 0.4),
    "long_words": ("word_chars / nullif(n_words, 0)", 9, 14),
}
#: Steps of expectation-maximisation.
STEPS = 12


def _row(**columns: Column) -> Column:
    """One struct as a generator. Spark then computes each column once, however often later ones use it."""
    return F.inline(F.array(F.struct(*(column.alias(name) for name, column in columns.items()))))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: the id and counts of words, characters, lines and repeats.

    `n_repeat_words` counts words in three-word windows that the text holds more than once. Within a
    row, the windows' hashes are sorted with their places in the low bits, so that equal ones meet. In
    texts so long that the other bits could agree by chance, the words then decide.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = texts.select(
        "id",
        _row(
            words=F.array_remove(F.split("text", f"{_SPACE}+"), ""),
            lines=F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")),
            n_symbols=F.regexp_count("text", F.lit(_SYMBOLS)).cast("long"),
            n_capitals=F.regexp_count("text", F.lit("[A-Z]")).cast("long"),
            n_exclamations=F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit(""))),
        ),
    )
    hashed = words.select(
        "id",
        "words",
        "n_symbols",
        "n_capitals",
        "n_exclamations",
        _row(
            n_words=F.size("words").cast("long"),
            word_chars=F.length(F.array_join("words", "")).cast("long"),
            n_lines=F.size("lines"),
            n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            high=F.expr("-shiftleft(1L, length(bin(size(words))))"),
        ),
    )
    measures = ["id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_exclamations", "n_lines", "n_dup_lines"]
    windows = "transform(sequence(0, cast(n_words as int) - 3), i -> (xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) & high) | i)"
    ordered = hashed.select(*measures, "words", "high", _row(ordered=F.expr(f"if(n_words < 3, array(), sort_array({windows}))")))
    word = "get(words, cast(get(ordered, {i}) & ~high as int) + {k})"
    equal = " and ".join(f"{word.format(i='i', k=k)} = {word.format(i='i + 1', k=k)}" for k in range(3))
    pairs = f"filter(sequence(0, size(ordered) - 2), i -> ((get(ordered, i) ^ get(ordered, i + 1)) & high) = 0 and (n_words < 65536 or {equal}))"
    pairs = ordered.select(*measures, "high", "ordered", _row(pairs=F.expr(f"if(size(ordered) < 2, array(), {pairs})")))
    places = "array_union(transform(pairs, i -> get(ordered, i) & ~high), transform(pairs, i -> get(ordered, i + 1) & ~high))"
    found = pairs.select(*measures, _row(found=F.expr(f"sort_array({places})")))
    covered = "aggregate(transform(found, (p, i) -> least(3L, coalesce(get(found, i + 1) - p, 3L))), 0L, (n, x) -> n + x)"
    return found.select(*measures, F.expr(covered).alias("n_repeat_words")).withColumnRenamed("id", id_col)


#: Probability of the votes -1, 0 and 1 of any rule on good and on bad texts, before the first step.
_START = {"good": (0.02, 0.08, 0.9), "bad": (0.4, 0.2, 0.4)}

_Rates = dict[str, dict[str, tuple[float, ...]]]


def _log_odds(rates: _Rates) -> dict[str, list[float]]:
    """For each rule, what its votes -1, 0 and 1 add to the logarithm of the odds of a good text."""
    return {rule: [math.log(g / b) for g, b in zip(by_class["good"], by_class["bad"], strict=True)] for rule, by_class in rates.items()}


def _posterior(rates: _Rates, prior: float) -> Column:
    """Probability that a text is good, from the rules' votes 1 (good), -1 (bad) and 0 (abstains)."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, (against, none, for_it) in _log_odds(rates).items():
        odds += F.when(F.col(rule) < 0, against).when(F.col(rule) > 0, for_it).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def estimate_rates(votes: DataFrame, rules: list[str], steps: int = STEPS) -> tuple[_Rates, float]:
    """How often each rule votes either way on good and on bad texts, and the share of good texts.

    votes: one row for each pattern of votes, with its count `n`: 3 to the power of the rules at most. No
    labels are needed: a rule is as good as its agreement with the others. One vote is added to each count,
    so that no rate is 0.
    """
    patterns = [(row["n"], {rule: row[rule] + 1 for rule in rules}) for row in votes.collect()]
    rates, prior = {rule: dict(_START) for rule in rules}, 0.8
    for _ in range(steps if patterns else 0):
        odds = _log_odds(rates)
        total = dict.fromkeys(_START, 0.0)
        counts = {rule: {kind: [1.0] * 3 for kind in _START} for rule in rules}
        for n, pattern in patterns:
            good = n / (1 + math.exp(-math.log(prior / (1 - prior)) - sum(odds[rule][vote] for rule, vote in pattern.items())))
            for kind, share in (("good", good), ("bad", n - good)):
                total[kind] += share
                for rule, vote in pattern.items():
                    counts[rule][kind][vote] += share
        prior = (total["good"] + 1) / (total["good"] + total["bad"] + 2)
        rates = {rule: {kind: tuple(c / (total[kind] + 3) for c in by_vote) for kind, by_vote in by_class.items()} for rule, by_class in counts.items()}
    return rates, prior


def text_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: the id, the measures of its text, `base_failed`, `quality` and `kept`.

    `base_failed` marks texts under 50 words and those that repeat over half of their words. `quality` is
    the probability of a good text given all rules' votes; `kept` asks for at least 0.5 and a text that
    hasn't failed. Null and wordless texts fail. Repeated rows each have a row.
    """
    with Scratch(docs.sparkSession) as scratch:
        votes = {
            name: F.expr(f"case when {measure} <= {low} then 1 when {measure} >= {high} then -1 else 0 end") for name, (measure, low, high) in RULES.items()
        }
        judged = scratch.save(text_measures(docs, id_col, text_col).withColumns(votes))
        passed = judged.filter("n_words >= 50")
        rates, prior = estimate_rates(passed.groupBy(*RULES).agg(F.count("*").alias("n")), list(RULES))
        failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
        result = judged.withColumns({"base_failed": failed, "quality": _posterior(rates, prior)})
        return scratch.keep(result.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
