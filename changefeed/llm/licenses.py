"""License notices in documents: MinHash over overlapping text windows, confirmed by their shingles."""

from __future__ import annotations

import pkgutil
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm import text as tx
from changefeed.llm.containment import PassageIndex

THRESHOLD = 0.8

#: Notices that public licenses ask for or that projects commonly write, by SPDX identifier.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-2.0-only",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License version 2 as published by the Free Software Foundation.",
    ),
    *(
        (
            f"{license}-or-later",
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version.",
        )
        for license, work, name, version in (
            ("GPL-2.0", "program", "General", "2"),
            ("GPL-3.0", "program", "General", "3"),
            ("LGPL-2.0", "library", "Library General", "2"),
            ("LGPL-2.1", "library", "Lesser General", "2.1"),
            ("LGPL-3.0", "library", "Lesser General", "3"),
            ("AGPL-3.0", "program", "Affero General", "3"),
        )
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions:",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: Licenses whose full texts lie in `license_texts`.
FULL_TEXTS = (
    *("Apache-2.0", "Artistic-1.0-Perl", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GFDL-1.3", "GPL-1.0", "GPL-2.0"),
    *("GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "OFL-1.1"),
)
#: What the AGPL has in place of the GPL's preamble and section 13; the other sections are the same.
AFFERO_PREAMBLE = (
    "Preamble The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
    "specifically designed to ensure cooperation with the community in the case of network server software. "
)
AFFERO_SECTION = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this "
    "License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
    "through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source "
    "of your version by providing access to the Corresponding Source from a network server at no charge, through some standard "
    "or customary means of facilitating copying of software. "
)


def known_notices() -> tuple[tuple[str, str], ...]:
    """`NOTICES` and the full texts of common licenses."""
    texts = {name: pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode() for name in FULL_TEXTS}
    gpl = texts["GPL-3.0"]
    preamble, terms, old, after = (gpl.index(x) for x in ("Preamble", "TERMS AND CONDITIONS", "13. Use with the GNU Affero", "14. Revised Versions"))
    texts["AGPL-3.0"] = "GNU AFFERO GENERAL PUBLIC LICENSE " + gpl[gpl.index("Version 3") : preamble] + AFFERO_PREAMBLE + gpl[terms:old] + AFFERO_SECTION + gpl[after:]
    return (*NOTICES, *texts.items())


def _shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of words without punctuation, which line breaks and comment marks alter."""
    return tx.shingles(*tx.hash_words(data, bounds, punctuation=True))


def _places(hits: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Where a notice of `size` shingles stands in a text: for each place the shared shingles and its bounds."""
    size = min(size, len(hits))
    total = np.append(0, np.cumsum(hits))
    count = total[size:] - total[:-size]
    starts = np.flatnonzero(count >= THRESHOLD * size)
    out, k = [], 0
    while k < len(starts):
        near = starts[k : np.searchsorted(starts, starts[k] + size)]
        best = int(near[count[near].argmax()])
        out.append((int(count[best]), best, best + size))
        k = int(np.searchsorted(starts, best + size))
    if not out:
        at = np.flatnonzero(hits)
        out.append((len(at), int(at[0]), int(at[-1]) + 1))
    return out


def _best(found: list[tuple[int, int, int]], hashes: np.ndarray, bounds: np.ndarray, passages: list[np.ndarray], sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Of notices that match the same place of a text, only the one that shares most with it.

    That is the right one also where one license's text is part of another's, which containment can't tell.
    """
    by_text: dict[int, list[tuple[int, int, int]]] = {}
    for match in found:
        by_text.setdefault(match[0], []).append(match)
    out = []
    for text, matches in by_text.items():
        if len(matches) > 1:
            own = hashes[bounds[text] : bounds[text + 1]]
            places = [(shared, shared / len(passages[k]), a, b, k) for _, k, _ in matches for shared, a, b in _places(np.isin(own, passages[k]), int(sizes[k]))]
            taken, right = np.zeros(len(own), bool), set()
            for _, _, a, b, k in sorted(places, key=lambda x: (-x[0], -x[1], x[4])):
                if 2 * taken[a:b].sum() <= b - a:
                    taken[a:b] = True
                    right.add(k)
            matches = [match for match in matches if match[1] in right]
        out += matches
    return out


def license_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: tuple[tuple[str, str], ...] | None = None
) -> DataFrame:
    """One row for each document and notice of which it holds at least 0.8 of the shingles, unless another fits the place better.

    Columns: the id, `license`, `notice` (its place in `notices`, by default `known_notices()`), `shared_shingles` and
    `containment`. Windows overlap by half and fit the notices' sizes; the number of minima keeps the
    chance to miss a notice in its window under 1 in 10,000. Words are compared without case and
    punctuation. Null and wordless texts hold no notice; repeated documents each have their rows.
    """
    notices = known_notices() if notices is None else notices
    _, data, bounds = next(tx.slices(pa.array([text for _, text in notices]), 1 << 40))
    hashes, ends = _shingles(data, bounds)
    sizes = np.diff(ends)
    hashes, ends = tx.distinct(hashes, ends)
    index = PassageIndex([hashes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], THRESHOLD)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in tx.slices(batch.column("text")):
                hashes, ends = _shingles(data, bounds)
                found = _best(index.search(hashes, ends), hashes, ends, index.passages, sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array([row + text for text, _, _ in found], pa.int64())),
                        pa.array([notices[k][0] for _, k, _ in found], pa.string()),
                        pa.array([k for _, k, _ in found], pa.int32()),
                        pa.array([shared for _, _, shared in found], pa.int64()),
                        pa.array([shared / len(index.passages[k]) for _, k, shared in found], pa.float64()),
                    ],
                    ["id", "license", "notice", "shared_shingles", "containment"],
                )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, license string, notice int, shared_shingles bigint, containment double"
    return source.mapInArrow(search, schema).withColumnRenamed("id", id_col)
