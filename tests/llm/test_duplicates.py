"""Near-duplicates and repeated passages against brute force."""

import random

from rows import ODD, prose, shingles, table, words

from changefeed.llm.near_duplicates import near_duplicates, without_near_duplicates
from changefeed.llm.repeated_passages import repeated_passages, without_repeats


def _variants():
    """Copies with ever more words changed, so that links form chains, and texts alone."""
    rows, draw = [], random.Random(5)
    for group in range(12):
        text = prose(group, 120)
        for copy in range(8):
            rows.append((group * 10 + copy, " ".join(text)))
            text = list(text)
            for _ in range(draw.randrange(4)):
                text[draw.randrange(len(text))] = "changed"
    return rows + [(500 + k, " ".join(prose(500 + k, 60))) for k in range(20)]


def _components(rows, percent):
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                parent[root(a)] = root(b)
    return [root(k) for k in range(len(rows))]


def test_near_duplicates_match_all_pairs(spark):
    rows = _variants() + ODD
    roots = _components(rows, 85)
    got = near_duplicates(table(spark, rows), percent=85).collect()
    assert len(got) == len(rows)
    smallest = {}
    for (doc_id, _), root in zip(rows, roots, strict=True):
        smallest[root] = min(x for x in (smallest.get(root), doc_id) if x is not None) if doc_id is not None or root in smallest else None
    want = sorted(((i, len(shingles(text)), smallest[r]) for (i, text), r in zip(rows, roots, strict=True)), key=str)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == want


def test_one_document_of_each_group_stays(spark):
    rows = _variants() + ODD
    kept = without_near_duplicates(table(spark, rows), percent=85)
    assert kept.columns == ["doc_id", "text", "id", "key"]
    assert kept.count() == len({r if shingles(text) else (i, text) for (i, text), r in zip(rows, _components(rows, 85), strict=True)})


def test_passages_are_found_and_cut_but_for_the_first(spark):
    passage, once = prose(1, 60), [prose(k, 80) for k in range(2, 8)]
    rows = [(k, " ".join(text[:40] + (passage if k < 4 else []) + text[40:])) for k, text in enumerate(once)] + ODD
    found = {(r.doc_id, r.first_word, r.end_word, r.copied_words) for r in repeated_passages(table(spark, rows)).collect()}
    assert found == {(k, 40, 100, 60 if k else 0) for k in range(4)}
    left = {r.doc_id: r.text for r in without_repeats(table(spark, rows)).filter("doc_id < 100").collect()}
    assert [words(left[k]) for k in range(6)] == [once[0][:40] + passage + once[0][40:], *once[1:]]
    assert without_repeats(table(spark, rows)).count() == len(rows)


def test_shortened_copies_leave_the_others_cut(spark):
    passage = prose(1, 60)
    copies = [passage[8:] if k in (0, 31) else passage[:-8] if k in (1, 30) else passage for k in range(60)]
    own = [prose(100 + k, 80) for k in range(60)]
    rows = [(k, " ".join(text[:40] + copy + text[40:])) for k, (text, copy) in enumerate(zip(own, copies, strict=True))]
    seen, want = set(), {}
    for k, text in rows:
        found = words(text)
        windows = [tuple(found[j : j + 50]) for j in range(len(found) - 49)]
        cut = {j + i for j, window in enumerate(windows) if window in seen for i in range(50)}
        want[k] = [word for j, word in enumerate(found) if j not in cut]
        seen.update(windows)
    assert all(len(want[k]) <= 80 for k in range(3, 60))
    assert {r.doc_id: words(r.text) for r in without_repeats(table(spark, rows)).collect()} == want


def test_empty_tables(spark):
    empty = table(spark, [])
    for operator in (near_duplicates, without_near_duplicates, repeated_passages, without_repeats):
        assert operator(empty).count() == 0
