"""URL verdicts by host and path rules, and exact host lists held in Bloom filter cascades."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.llm.scratch import Scratch

#: Bits for each key of a filter, and bits that a key sets: one other key in 40 passes.
BITS_PER_KEY = 8
HASHES = 4
#: A cascade goes to every task, so its list has a limit: 100 million keys take 100 MB.
MOST_KEYS = 100_000_000


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path begins with the rule's."""

    verdict: str
    place: str
    """Host and path, such as `example.com/en/`."""

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, in lower case; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(k)), F.lit(size)) for k in range(HASHES)]


class Cascade:
    """Exact membership of any key of a universe in a list.

    The first filter holds the listed keys, the second those others that pass the first, the third the
    listed ones that pass the second, and so on until none passes. A key is listed if the first filter
    that refuses it is an even one, counted from 1.
    """

    def __init__(self, universe: DataFrame, listed: DataFrame, key_col: str = "key"):
        """universe: every key that will be asked for; listed: a part of it. Null keys don't count."""
        with Scratch(universe.sparkSession) as scratch:
            listed = scratch.save(listed.select(F.col(key_col).alias("key")).filter("key is not null").distinct())
            others = universe.select(F.col(key_col).alias("key")).filter("key is not null").distinct()
            inside, outside = listed, scratch.save(others.join(listed, "key", "left_anti"))
            self.levels: list[tuple[int, DataFrame]] = []
            while count := inside.count():
                if count > MOST_KEYS:
                    raise ValueError(f"{count} keys are too many for a filter that goes to every task")
                size = -(-count * BITS_PER_KEY // 64) * 64
                level = len(self.levels)
                bits = inside.select(F.explode(F.array(*_bits(F.col("key"), level, size))).alias("bit"))
                words = bits.groupBy(F.expr("bit div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
                all_words = universe.sparkSession.range(size // 64).withColumnRenamed("id", "word").join(words, "word", "left")
                row = all_words.agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("words"))
                self.levels.append((size, scratch.keep(row.select(F.col("words.bits").alias("bits")))))
                inside, outside = scratch.save(outside.filter(self._passes(F.col("key"), level))), inside

    def _passes(self, key: Column, level: int) -> Column:
        size, row = self.levels[level]
        filled = row.scalar()
        tests = [F.getbit(F.get(filled, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1 for bit in _bits(key, level, size)]
        return reduce(and_, tests)

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed; false for null."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return F.coalesce(key.isNotNull() & answer, F.lit(False))


def judge_urls(pages: DataFrame, rules: list[Rule], blocked_hosts: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row for each input row: the id, `host`, `path`, `rule` and `verdict`.

    The longest rule that fits decides. Where none fits, `blocked_hosts` (column host) does, by a cascade
    over all hosts of the table. A null url, or one without `://`, has an empty host and path, which no
    rule fits.
    """
    hosts = pages.select(host_of(F.col(url_col)).alias("key")).distinct()
    cascade = Cascade(hosts, blocked_hosts.select(F.col("host").alias("key")))
    urls = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.when(cascade.holds(F.col("host")), "block").otherwise("allow")
    for each in sorted(rules, key=lambda r: len(r.place)):
        fits = each.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, each.place).otherwise(rule), F.when(fits, each.verdict).otherwise(verdict)
    return urls.withColumns({"rule": rule, "verdict": verdict})
