"""Tests for license detection and inheritance. All repositories and owners are fictional."""

from __future__ import annotations

import math
import textwrap
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.llm.support import (
    assert_passthrough_columns_preserved,
    generate_text,
    is_jvm_only_plan,
    add_conflicting_columns,
)
from tests.support import make_df, collect_rows, collect_tuples
from tremorlake.llm.license_templates import PROPRIETARY, build_common_templates
from tremorlake.llm.licenses import (
    UNRECOGNISED,
    scan_licenses,
    compute_template_similarities,
)

FILES_SCHEMA = "repo string, path string, text string"
GPL_HEADER = """/*
 * Copyright (C) 2011 Example Widgets. All rights reserved.
 *
 * Widgets is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }
"""
MIT_FILE = """Copyright (c) 2020 Example Widgets

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software.
"""
BSD_PARAGRAPHS = [
    "Copyright (c) 1993 Example Widgets. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of Widgets Inc. nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
]
BSD_VARIANTS = {
    "BSD-3-Clause": BSD_PARAGRAPHS,
    "BSD-2-Clause": [text for text in BSD_PARAGRAPHS if not text.startswith("3.")],
}


def detect_licenses(spark, text_by_path):
    files_df = make_df(
        spark, [("r", path, text) for path, text in text_by_path.items()], FILES_SCHEMA
    )
    return dict(
        collect_tuples(
            scan_licenses(files_df, build_common_templates(spark)), "path", "license"
        )
    )


def test_cosine_similarities_match_dense_vector_reference(spark):
    templates = [
        ("a", "red fox red"),
        ("a", "old dog"),
        ("b", "red dog runs"),
        (None, "fox"),
        ("c", None),
    ]
    notices = ["Red fox, red!", "the old red dog", "nothing shared"]

    def count_terms(text):
        words = text.lower().replace(",", "").replace("!", "").split()
        return Counter([*words, *pairwise(words)])

    def vectorize(text):
        licenses_by_term = {
            term: {
                name
                for name, template in templates[:3]
                if term in count_terms(template)
            }
            for term in count_terms(text)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (len(licenses_by_term[t]) or 3)))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = Counter()
    for notice_id, notice in enumerate(notices):
        for name, text in templates[:3]:
            expected |= {
                (notice_id, name): sum(
                    weight * vectorize(text).get(term, 0)
                    for term, weight in vectorize(notice).items()
                )
            }
    similarities_df = compute_template_similarities(
        make_df(spark, enumerate(notices), "notice_id int, notice string"),
        make_df(spark, templates, "license string, text string"),
    )
    assert {
        row[:2]: row[2] for row in collect_tuples(similarities_df)
    } == pytest.approx(dict(expected), abs=1e-6)


def test_files_use_declared_license_or_inherit_from_nearest_license_file(spark):
    files = [
        ("r", "LICENSE.txt", MIT_FILE, "MIT", "LICENSE.txt"),
        ("r", "src/deep/er/a.py", "print('no licence here')", "MIT", "LICENSE.txt"),
        ("r", "src/license.py", "x = 1", "MIT", "LICENSE.txt"),
        ("r", "src/b.c", GPL_HEADER, "GPL-2.0", "src/b.c"),
        ("r", "src/c.rs", "// SPDX-License-Identifier: MPL-2.0", "MPL-2.0", "src/c.rs"),
        (
            "r",
            "long.md",
            f"{generate_text(1, 100_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "long.md",
        ),
        (
            "r",
            "both.md",
            "All rights reserved.\nReleased under the MIT License.",
            "MIT",
            "both.md",
        ),
        ("r", "closed.md", "All rights reserved.", PROPRIETARY, "closed.md"),
        (
            "r",
            "lib/COPYING",
            "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
            "GPL-3.0",
            "lib/COPYING",
        ),
        ("r", "./lib//x/d.c", None, "GPL-3.0", "lib/COPYING"),
        ("r", "library/e.c", "", "MIT", "LICENSE.txt"),
        ("r", "lib/odd/LICENCE", "Ask us first.", UNRECOGNISED, "lib/odd/LICENCE"),
        ("r", "lib/odd/f.c", "", UNRECOGNISED, "lib/odd/LICENCE"),
        ("other", "src/a.py", "", None, None),
        (None, "LICENSE-MIT", "Licensed under the MIT License", "MIT", "LICENSE-MIT"),
        (None, "LICENSE-ISC", "Licensed under the ISC License", "ISC", "LICENSE-ISC"),
        (None, "LICENSE", None, UNRECOGNISED, "LICENSE"),
        (None, None, None, "MIT", "LICENSE-MIT"),
    ]
    files_df = add_conflicting_columns(
        make_df(spark, [file[:3] for file in files] * 2, FILES_SCHEMA),
        "License",
        "folder",
        "evidence",
        "term",
    )
    scanned_df = scan_licenses(files_df, build_common_templates(spark))
    assert is_jvm_only_plan(scanned_df)
    rows = collect_rows(scanned_df)
    assert_passthrough_columns_preserved(rows)
    assert Counter(
        (row["repo"], row["path"], row["license"], row["license_path"]) for row in rows
    ) == Counter((repo, path, *expected) for repo, path, _, *expected in files * 2)
    origins = {row["path"]: row["license_origin"] for row in rows}
    assert [origins[path] for path in ("LICENSE", "src/b.c", None)] == [
        "license_file",
        "notice",
        "inherited",
    ]
    assert origins["src/a.py"] is None


def test_scores_all_clauses_of_line_wrapped_headers(spark):
    code = "\n".join(f"value{i} = step{i}()" for i in range(2000))
    # Each style is (opening delimiter, line prefix, paragraph separator, closing delimiter).
    styles = {
        "dense.c": ("/*\n", " * ", "\n", "\n */\n"),
        "spaced.c": ("/*\n", " * ", "\n *\n", "\n */\n"),
        "bare.c": ("/* ", "   ", "\n\n", " */\n"),
        "hashes.py": ("", "# ", "\n#\n", "\n"),
        "docstring.py": ('"""\r\n', "", "\r\n\r\n", '\r\n"""\r\n'),
    }
    text_by_path = {}
    for (
        (name, paragraphs),
        (file, (opening, prefix, separator, closing)),
        width,
    ) in product(BSD_VARIANTS.items(), styles.items(), (60, 76)):
        header = separator.join(
            textwrap.indent(textwrap.fill(paragraph, width), prefix)
            for paragraph in paragraphs
        )
        text_by_path[f"{name}/{width}/{file}"] = opening + header + closing + code
    assert detect_licenses(spark, text_by_path) == {
        path: path.split("/")[0] for path in text_by_path
    }


def test_detects_license_statements_in_long_paragraphs(spark):
    before, after = (
        " ".join(generate_text(seed, 2000).split()).rstrip(".,") for seed in (2, 3)
    )
    text_by_path = {
        "MIT/last": f"{before}. Released under the MIT License.",
        "MIT/quoted": f'{before}! "Released under the MIT License." {after}',
        "MIT/no full stop": f"{before}. Released under the MIT License\n{after}",
        "GPL-2.0/wrapped": f"{before}. Licensed under the GNU General Public\nLicense, version 2. {after}",
        "LGPL-2.1/abbreviated": f"{before}. Licensed under the GNU Lesser General Public License v. 2.1. {after}",
        **{
            f"{name}/whole": f"{before}. {' '.join(paragraphs)} {after}"
            for name, paragraphs in BSD_VARIANTS.items()
        },
    }
    detected = detect_licenses(
        spark, text_by_path | {"none": f"{before}. The shop lost its license. {after}"}
    )
    assert detected == {path: path.split("/")[0] for path in text_by_path} | {
        "none": None
    }


def test_empty_tables(spark):
    files_df = make_df(spark, [("r", "LICENSE", MIT_FILE)], FILES_SCHEMA)
    templates_df = build_common_templates(spark)
    assert collect_tuples(
        scan_licenses(files_df, templates_df.limit(0)), "license"
    ) == [(UNRECOGNISED,)]
    assert not collect_rows(scan_licenses(files_df.limit(0), templates_df))
