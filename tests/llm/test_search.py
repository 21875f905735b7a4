"""Benchmark items, licenses and URL lists against brute force."""

import pytest
from pyspark.sql import functions as F
from rows import ODD, prose, shingles, table

from changefeed.llm.decontamination import benchmark_items_in, without_benchmark_items
from changefeed.llm.licenses import known_notices, license_notices
from changefeed.llm.queries import url_verdicts
from changefeed.llm.url_filter import Cascade, Rule, judge_urls


def test_benchmark_items_match_brute_force(spark):
    items = [(k, " ".join(prose(k, 4 + 3 * k))) for k in range(1, 25)] + [(90, None), (91, "")]
    rows = [(k, " ".join(prose(100 + k, 300) + text.split()[: len(text.split()) - k % 4] + prose(200 + k, 700))) for k, text in items[:24]] + ODD
    docs, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id bigint, text string")
    want = {
        (i, k) for i, text in rows for k, item in items if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))
    }
    assert {(r.doc_id, r.item_id) for r in benchmark_items_in(docs, benchmark, block_items=10).collect()} == want
    clean = without_benchmark_items(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - len({i for i, _ in want})
    assert without_benchmark_items(table(spark, []), benchmark).count() == 0


def test_short_benchmark_items_are_found_in_longer_texts(spark):
    items = spark.createDataFrame([(1, "Name the capital"), (2, "name the capital"), (3, "photosynthesis"), (4, "the capital of France")], "item_id bigint, text string")
    rows = [(1, "please name the capital of Peru"), (2, "name the"), (3, "capital photosynthesis"), (4, "name the capital"), (5, "photosynthesis " * 9)]
    found = [(r.doc_id, r.item_id, r.containment) for r in benchmark_items_in(table(spark, rows), items).collect()]
    assert sorted(found) == [(1, 1, 1.0), (1, 2, 1.0), (3, 3, 1.0), (4, 1, 1.0), (4, 2, 1.0), (5, 3, 1.0)]


def test_only_whole_parts_of_host_names_block(spark, tmp_path):
    hosts = {"alphabets.org": "allow", "antispam.org": "allow", "free-bets.org": "block", "www.spam.org": "block", "casino-win.org": "block"}
    spark.createDataFrame([(k, f"http://{host}/x") for k, host in enumerate(hosts)], "page_id bigint, url string").write.parquet(f"{tmp_path}/pages.parquet")
    assert {r.host: r.verdict for r in url_verdicts(spark, str(tmp_path)).collect()} == hosts


def test_license_notices(spark):
    rows = [(1, "x y z\n# Licensed under the Apache\n# License, Version 2.0.\nmore"), (2, "licensed to nobody under any terms at all"), *ODD]
    assert [(r.doc_id, r.license) for r in license_notices(table(spark, rows)).collect()] == [(1, "Apache-2.0")]


def test_similar_licenses_are_told_apart(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    gpl2, gpl3 = header.format("program", "General", "2"), header.format("program", "General", "3")
    cases = [
        (gpl2, {"GPL-2.0-or-later"}),
        (header.format("library", "Lesser General", "2.1"), {"LGPL-2.1-or-later"}),
        (header.format("program", "Affero General", "3"), {"AGPL-3.0-or-later"}),
        (f"{gpl2} {gpl3}", {"GPL-2.0-or-later", "GPL-3.0-or-later"}),
        *((text, {name}) for name, text in known_notices()),
    ]
    rows = [(k, " ".join([*prose(k, 30), text, *prose(k + 500, 30)])) for k, (text, _) in enumerate(cases)]
    found = {k: set() for k, _ in rows}
    for row in license_notices(table(spark, rows)).collect():
        found[row.doc_id].add(row.license)
    assert [found[k] for k, _ in rows] == [want for _, want in cases]


def test_cascade_is_exact(spark):
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = Cascade(keys, keys.filter("key % 3 = 0"))
    assert keys.filter(cascade.holds(F.col("key")) != (F.col("key") % 3 == 0)).count() == 0
    assert keys.filter(Cascade(keys, keys.limit(0)).holds(F.col("key"))).count() == 0


@pytest.mark.parametrize(
    ("url", "want"),
    [
        ("http://WWW.Example.com/en/1?q", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
        ("http://a.example.com/en/", ("a.example.com", "/en/", "example.com/en/", "block")),
        ("http://notexample.com/en/", ("notexample.com", "/en/", None, "allow")),
        ("http://bad.org?x=/en/", ("bad.org", "", None, "block")),
        ("bad.org/en/", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_url_rules(spark, url, want):
    rules = [Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/")]
    pages = spark.createDataFrame([(1, url)], "page_id int, url string")
    blocked = spark.createDataFrame([("bad.org",), (None,)], "host string")
    row = judge_urls(pages, rules, blocked).first()
    assert (row.host, row.path, row.rule, row.verdict) == want
