"""Tests for license detection. All files and copyright holders are fictional."""

import math
import random

import pytest

from orderflow.llm import frames
from orderflow.llm.license_templates import standard_templates
from orderflow.llm.licenses import scan_licenses
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import row_multiset

MIT_FILE = """Copyright (c) 2031 Example Makers

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software.
"""

GPL_HEADER = """# Copyright 2031 Example Makers. All rights reserved.
#
# This tool is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.

print("hello")
"""


def files(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "doc_id bigint, repo string, path string, text string"
        )
    )


def test_detects_own_and_inherited_licenses_with_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 3)
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache Licence, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        f"{random_text(1, 60_000)}\nAll rights reserved.": "proprietary",
        GPL_HEADER: "GPL-2.0",
    }
    cases = [
        (("a", "src/main.py", text), (license_id, "own", "src/main.py"))
        for text, license_id in notices.items()
    ]
    cases += [
        (("a", "LICENSE", MIT_FILE), ("MIT", "own", "LICENSE")),
        (
            ("a", "src/deep/er/x.py", "You need a license to drive."),
            ("MIT", "inherited", "LICENSE"),
        ),
        (("a", "src/license.py", None), ("MIT", "inherited", "LICENSE")),
        (("a", "lib/COPYING.txt", GPL_HEADER), ("GPL-2.0", "own", "lib/COPYING.txt")),
        (("a", "/lib//sub/y.c", ""), ("GPL-2.0", "inherited", "lib/COPYING.txt")),
        (("a", "library/z.c", ""), ("MIT", "inherited", "LICENSE")),
        (
            ("a", "odd/LICENSE.md", "Licensed under the Frobnitz License."),
            ("unknown", "own", "odd/LICENSE.md"),
        ),
        (("a", "odd/w.c", ""), ("unknown", "inherited", "odd/LICENSE.md")),
        (("a", None, "no path"), (None, "none", None)),
        (("b", "src/x.py", "other repository"), (None, "none", None)),
        ((None, "LICENSE-MIT", "MIT License"), ("MIT", "own", "LICENSE-MIT")),
        ((None, "LICENSE-ISC", "ISC License"), ("ISC", "own", "LICENSE-ISC")),
        *[((None, "tie.c", None), ("ISC", "inherited", "LICENSE-ISC"))] * 2,
    ]
    doc_ids = [*range(len(cases) - 2), None, None]
    licenses_df = scan_licenses(
        files(spark, [(doc_id, *file) for doc_id, (file, _) in zip(doc_ids, cases)])
    )
    expected = [(doc_id, *result) for doc_id, (_, result) in zip(doc_ids, cases)]
    assert row_multiset(
        licenses_df, "doc_id", "license", "origin", "license_path"
    ) == row_multiset(expected)


def test_detects_notices_on_any_line_and_ignores_unrelated_tokens(spark):
    notices = {
        "Released under GPL-3.0.": "GPL-3.0",
        "Distributed under Apache-2.0": "Apache-2.0",
        f"{random_text(1, 200)}\nDistributed under the GNU GPL v3\n{random_text(2, 200)}": "GPL-3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        "// MIT": "MIT",
        "released under mit": "MIT",
    }
    texts = [
        *notices,
        f"{random_text(1, 50)}\n- 3 -",
        "[0, 1]",
        "Version 2.0",
        "Komm mit.",
        "reserved",
    ]
    rows = [(doc_id, "a", "src/x.py", text) for doc_id, text in enumerate(texts)]
    licenses_df = scan_licenses(
        files(spark, [*rows, (-1, "a", "LICENSE", MIT_FILE)])
    ).filter("doc_id >= 0")
    expected = [
        (n, notices[text], "own") if text in notices else (n, "MIT", "inherited")
        for n, _, _, text in rows
    ]
    assert row_multiset(licenses_df, "doc_id", "license", "origin") == row_multiset(
        expected
    )


@pytest.mark.parametrize("min_cosine", [0.55, 1.0])
def test_upper_bound_pruning_matches_exhaustive_scoring(spark, monkeypatch, min_cosine):
    rng, texts = random.Random(0), []
    for _, template in standard_templates():
        texts.append(template)
        for n_words in range(1, 30, 2):
            texts.append(
                " ".join(
                    [
                        *rng.choices(template.split(), k=n_words),
                        random_text(n_words, rng.randint(0, 12)),
                    ]
                )
            )
    files_df = files(
        spark, [(doc_id, "a", "x", text) for doc_id, text in enumerate(texts)]
    )
    pruned_result = row_multiset(scan_licenses(files_df, min_cosine=min_cosine))
    monkeypatch.setattr(
        "orderflow.llm.licenses._within_reach",
        lambda *_: lambda passage: passage.isNotNull(),
    )
    assert pruned_result == row_multiset(scan_licenses(files_df, min_cosine=min_cosine))


def test_cosine_similarity_uses_tf_idf_vectors(spark):
    templates = [("red", "red license"), ("blue", "blue license")]
    (row,) = scan_licenses(
        files(spark, [(1, "a", "x", "Red red license now")]), templates
    ).collect()
    red_idf, shared_idf, unseen_idf = (
        1 + math.log(3 / (1 + doc_freq)) for doc_freq in (1, 2, 0)
    )
    red_tf_idf = (1 + math.log(2)) * red_idf
    cosine = (
        (red_tf_idf * red_idf + shared_idf**2)
        / math.hypot(red_tf_idf, shared_idf, unseen_idf)
        / math.hypot(red_idf, shared_idf)
    )
    assert (row.license, row.cosine) == ("red", pytest.approx(cosine, abs=1e-6))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).collect() == []
