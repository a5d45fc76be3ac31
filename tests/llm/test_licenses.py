"""Tests for license detection. Copyright holders are fictional, and license texts are deliberately reformatted."""

import textwrap
from hashlib import sha256

from fitwright.llm.license_texts import (
    APACHE_HEADER,
    BSD,
    BSD_THIRD_CLAUSE,
    MIT,
    iter_license_texts,
)
from fitwright.llm.licenses import scan_licenses
from tests.llm import plain
from tests.llm.conftest import generate_text
from tests.support import load, collect_sorted_rows

TEXTS_SCHEMA = "doc_id long, text string"


def detect_licenses(table, texts: list[str], catalog_df=None) -> list[list[str]]:
    scanned_df = scan_licenses(table(enumerate(texts), TEXTS_SCHEMA), catalog_df)
    return [
        licenses
        for _, licenses in collect_sorted_rows(scanned_df, "doc_id", "licenses")
    ]


def test_each_known_text_matches_only_its_own_license(table):
    identifiers, _, texts = zip(*iter_license_texts())
    assert detect_licenses(table, texts) == [[identifier] for identifier in identifiers]


def test_detection_ignores_formatting(table, both_sizes):
    reformatted_texts = [
        MIT.upper(),
        "MIT License\r\n\r\nCopyright (c) 2021 Example Works\r\n"
        + MIT.replace("\n", "\r\n"),
        "© Example Works\n"
        + MIT.replace('"', "“").replace("sublicense", "sub-license"),
        MIT.replace("COPYRIGHT HOLDERS", "Copyright\nOwners").replace(
            "NONINFRINGEMENT", "NON-INFRINGEMENT"
        ),
        " * Copyright 2020 Example Works\n"
        + textwrap.indent(textwrap.fill(MIT, 12, break_long_words=False), " * "),
    ]
    assert detect_licenses(table, reformatted_texts) == [["MIT"]] * len(
        reformatted_texts
    )


def test_modified_text_or_license_mention_does_not_match(table):
    non_matching_texts = [
        MIT.replace("granted", "denied"),
        MIT + "Use it for good only.",
        "Never released under the MIT License.",
    ]
    assert detect_licenses(table, non_matching_texts) == [[]] * len(non_matching_texts)


def test_detection_ignores_list_markers_but_distinguishes_clauses(table):
    texts = [
        BSD.format(clause=clause).replace("1. ", "* ").replace("2. ", "(b) ")
        for clause in ("", BSD_THIRD_CLAUSE)
    ]
    assert detect_licenses(table, texts) == [["BSD-2-Clause"], ["BSD-3-Clause"]]


def test_detects_notices_anywhere_and_uses_most_restrictive_category(table):
    text = f"{generate_text(1, 50_000)}\n{APACHE_HEADER}\nAll rights reserved.\n{generate_text(2, 9)}\nLicenced under CC BY-NC 4.0"
    [result] = scan_licenses(table([(1, text)], TEXTS_SCHEMA)).collect()
    assert result.category == "noncommercial"
    assert result.matches == [
        ("Apache-2.0", "paragraph", 1),
        ("CC-BY-NC-4.0", "line", 7),
        ("LicenseRef-All-Rights-Reserved", "line", 5),
    ]


def test_detects_licenses_in_realistic_files(table):
    bsd_with_holder = BSD.format(clause=BSD_THIRD_CLAUSE).replace(
        "the copyright holder nor", "Example Works, Inc. nor"
    )
    bsd_with_holder = bsd_with_holder.replace(
        "THE COPYRIGHT HOLDERS AND", "E. X. AMPLE AND"
    ).replace("COPYRIGHT HOLDER OR", "AUTHOR OR")
    full_texts = {
        name: text for name, _, text in iter_license_texts() if len(text) > 5000
    }
    cases = {
        f"The MIT License (MIT)\nCopyright (c) 2020 Example Works{MIT}": ["MIT"],
        f"{textwrap.indent(MIT, '# ', bool)}\nimport os\n\nprint(os.name)": ["MIT"],
        "Copyright (c) 2020 Example Works, Inc. All rights reserved. Licensed under the MIT License.": [
            "MIT"
        ],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: (GPL-3.0-or-later WITH Some-exception) AND ISC": [
            "GPL-3.0-or-later",
            "ISC",
        ],
        f"Copyright (c) 2020, Example Works\nAll rights reserved.\n{bsd_with_holder}\nBundled:\n{MIT}": [
            "BSD-3-Clause",
            "MIT",
        ],
        f"All rights reserved.\n{BSD.format(clause='3. Send a postcard.')}": [],
        **{
            f"A title\nVersion 9\n\n{text}\nHow to apply these terms": [name]
            for name, text in full_texts.items()
        },
    }
    assert len(full_texts) == 7 and detect_licenses(table, list(cases)) == list(
        cases.values()
    )


def test_digests_match_reference_normalizer(table, data_dir):
    reformatted_texts = [
        f"(c) 2020 A. N. Other. This licence & more\n b) {MIT.upper()}",
        " * © Example\n iv. Centre-PER cent",
    ]
    texts = [
        *reformatted_texts,
        *[text for *_, text in iter_license_texts() if len(text) > 150],
        *load(data_dir, "documents").text,
    ]
    digests = [
        digest
        for _, digest in collect_sorted_rows(
            scan_licenses(table(enumerate(texts), TEXTS_SCHEMA)), "doc_id", "digest"
        )
    ]
    assert digests == [
        sha256(plain.normalize_license_text(text).encode()).hexdigest()
        for text in texts
    ]


def test_custom_catalog_replaces_default(table):
    entries = [
        ("Own-1", "permissive", "Share & enjoy."),
        ("Blank", "permissive", "..."),
        ("Null", None, None),
    ]
    catalog_df = table(entries, "license string, category string, text string")
    assert detect_licenses(table, ["share and enjoy", MIT, ""], catalog_df) == [
        ["Own-1"],
        [],
        [],
    ]


def test_edge_case_documents_match_no_license(odd_docs, no_docs):
    rows = collect_sorted_rows(
        scan_licenses(odd_docs), "doc_id", "licenses", "category"
    )
    assert rows == [(key, [], None) for key in (None, None, -7, 1, 2, 3, 3, 4, 5, 6, 8)]
    assert scan_licenses(no_docs).collect() == []
