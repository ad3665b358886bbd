"""Test that license matching allows layout and spelling variants but not rewording. Copyright holders are fictional."""

import random
import re
import textwrap
from itertools import combinations

from sector_signals.llm.license_catalog import (
    RIGHTS_RESERVED,
    LICENSE_TEXTS,
    load_full_texts,
)
from sector_signals.llm.licenses import scan_licenses
from tests.llm.corpora import make_documents_df, generate_text, with_clashing_columns
from tests.support import frame, collect_sorted_rows


def matches(result_df) -> dict:
    return {
        doc_id: [tuple(match.values()) for match in doc_matches]
        for doc_id, doc_matches in collect_sorted_rows(result_df)
    }


def test_matches_at_text_paragraph_and_line_scope(spark):
    mit_variant = textwrap.fill(
        LICENSE_TEXTS["MIT"]
        .upper()
        .replace("SUBLICENSE", "SUB-LICENCE")
        .replace('"', "“"),
        50,
    )
    bsd_variant = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1. ", " * ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = [
        (
            f"The MIT Licence (MIT)\n\n© 2031 Made Up Ltd\n\n{mit_variant}",
            [(1, "text", "MIT"), (5, "paragraph", "MIT")],
        ),
        (
            f"# Copyright (c) 1999, Nobody. All rights reserved.\r\n{bsd_variant}",
            [(1, "paragraph", RIGHTS_RESERVED), (2, "text", "BSD-3-Clause")],
        ),
        (LICENSE_TEXTS["MIT"].replace("is hereby", "is not hereby"), []),
        (
            f"{generate_text(100_000, 1)}\nlicensed under CC BY-NC 4.0",
            [(2, "line", "CC-BY-NC-4.0")],
        ),
        ("Some words.\nAll rights reserved.", [(2, "line", RIGHTS_RESERVED)]),
        ("It was never released under the MIT License.", []),
        (None, []),
        ("", []),
    ]
    matches_by_doc = matches(
        scan_licenses(
            make_documents_df(spark, list(enumerate(text for text, _ in cases)))
        )
    )
    assert matches_by_doc == dict(enumerate(expected for _, expected in cases))


def test_detects_licenses_on_copyright_lines_and_in_spdx_expressions(spark):
    cases = {
        f"Copyright (c) 2020 Foo {' '.join(LICENSE_TEXTS['MIT'].split())}": {"MIT"},
        "Copyright 2020 Foo Inc. Licensed under the MIT License.": {"MIT"},
        "© 2024 Foo Ltd. All rights reserved.": {RIGHTS_RESERVED},
        "(c) 2024 A. Foo. All rights reserved. Released under GPLv3": {
            RIGHTS_RESERVED,
            "GPL-3.0-only",
        },
        "Copyright 2020 Foo, who wrote no more": set(),
        "// SPDX-License-Identifier: GPL-2.0": {"GPL-2.0-only"},
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": {"GPL-2.0-or-later"},
        "SPDX-License-Identifier: 0BSD": {"0BSD"},
        "code\n# SPDX-License-Identifier: MIT OR Apache-2.0\ncode": {
            "MIT",
            "Apache-2.0",
        },
        "SPDX-License-Identifier: (LGPL-2.1+ WITH made-up-exception) AND ISC": {
            "LGPL-2.1-or-later",
            "ISC",
        },
    }
    matches_by_doc = matches(
        scan_licenses(make_documents_df(spark, list(enumerate(cases))))
    )
    assert [
        {license_id for _, _, license_id in doc_matches}
        for doc_matches in matches_by_doc.values()
    ] == list(cases.values())


def test_scan_matches_brute_force_over_line_ranges(spark):
    rng = random.Random(1)
    entries = [
        (f"L{n}", " ".join(rng.choices(["ka", "lo"], k=n % 6 + 1))) for n in range(20)
    ]
    texts = [
        "".join(rng.choices(["Ka ", "lo, ", "\n", "\n"], k=length))
        for length in range(60)
    ]

    def compute_expected_matches(text: str) -> set:
        lines = [re.findall(r"\w+", line) for line in text.lower().split("\n")]
        spans = (
            span for span in combinations(range(len(lines) + 1), 2) if lines[span[0]]
        )
        candidates = {
            (start + 1, " ".join(sum(lines[start:stop], []))) for start, stop in spans
        }
        return {
            (line, license_id)
            for line, span_text in candidates
            for license_id, license_text in entries
            if span_text == license_text
        }

    catalog_df = frame(spark, entries, "license_id string, text string")
    matches_by_doc = matches(
        scan_licenses(make_documents_df(spark, list(enumerate(texts))), catalog_df)
    )
    assert [
        {(line, license_id) for line, _, license_id in doc_matches}
        for doc_matches in matches_by_doc.values()
    ] == list(map(compute_expected_matches, texts))


def test_non_endorsement_clause_allows_custom_holder_but_requires_prohibition(spark):
    standard_clause = (
        "Neither the name of the copyright holder nor the names of its contributors may"
    )
    clauses = [
        standard_clause.replace("the copyright holder", "Made-Up & Sons, Inc."),
        "The name of the author may not",
    ]
    clauses += ["The name of the author may"]
    docs_df = make_documents_df(
        spark,
        [
            (n, LICENSE_TEXTS["BSD-3-Clause"].replace(standard_clause, clause))
            for n, clause in enumerate(clauses)
        ],
    )
    bsd_matches = [(1, "text", "BSD-3-Clause")]
    assert matches(scan_licenses(docs_df)) == {0: bsd_matches, 1: bsd_matches, 2: []}


def test_detects_long_licenses_with_and_without_appendix(spark):
    texts = load_full_texts()
    assert {"Apache-2.0", "MPL-2.0", "GPL-3.0-only"} <= texts.keys()
    cases = [
        *texts.items(),
        ("Apache-2.0", texts["Apache-2.0"].partition("APPENDIX")[0]),
    ]
    # Include a synthetic wording change as a negative case.
    rows = [
        *enumerate(text for _, text in cases),
        (-1, texts["MPL-2.0"].replace("hereby grants", "never grants")),
    ]
    matches_by_doc = matches(scan_licenses(make_documents_df(spark, rows)))
    full_text_matches = {
        doc_id: license_id
        for doc_id, doc_matches in matches_by_doc.items()
        for _, scope, license_id in doc_matches
        if scope == "text"
    }
    assert full_text_matches == dict(enumerate(license_id for license_id, _ in cases))


def test_detects_multi_paragraph_license_embedded_in_document(spark):
    bsd_with_holder = LICENSE_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder nor", "Made-Up & Sons\n\nof Nowhere, Inc. nor"
    )
    cases = [
        (license_id, LICENSE_TEXTS[license_id])
        for license_id in ("MIT", "BSD-2-Clause", "Apache-2.0")
    ]
    cases += [
        ("BSD-3-Clause", bsd_with_holder),
        ("MIT", LICENSE_TEXTS["MIT"].replace("NONINFRINGEMENT", "NON-\nINFRINGEMENT")),
    ]
    cases += [("MPL-2.0", load_full_texts()["MPL-2.0"])]
    prefix = f"{generate_text(40, 1)} per cent sub"
    suffix = generate_text(40, 2)
    texts = [
        ("\n" * num_newlines).join([prefix, text, suffix])
        for num_newlines in (1, 2)
        for _, text in cases
    ]
    expected = [
        [(1 + num_newlines, "passage", license_id)]
        for num_newlines in (1, 2)
        for license_id, _ in cases
    ]
    # Include a synthetic wording change as a negative case.
    texts.append(texts[0].replace("is hereby", "is never"))
    assert matches(
        scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    ) == dict(enumerate([*expected, []]))


def test_custom_catalog_handles_nulls_and_duplicates(spark, either_path):
    entries = [
        ("A", "Do as you like."),
        ("A", "do as you like"),
        ("B", "DO AS YOU LIKE!"),
        ("C", None),
        (None, "x"),
    ]
    catalog_df = with_clashing_columns(
        frame(spark, entries, "license_id string, text string")
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, "Do as you like"),
            (1, "Do as you like"),
            (None, "x"),
            (None, None),
            (2, "..."),
        ],
    )
    assert matches(scan_licenses(docs_df, catalog_df)) == {
        1: [(1, "text", "A"), (1, "text", "B")],
        None: [],
        2: [],
    }


def test_empty_tables(spark):
    catalog_df = frame(spark, [], "license_id string, text string")
    assert matches(
        scan_licenses(make_documents_df(spark, [(1, "text")]), catalog_df)
    ) == {1: []}
    assert matches(scan_licenses(make_documents_df(spark, []), catalog_df)) == {}
