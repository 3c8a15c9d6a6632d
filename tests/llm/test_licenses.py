"""Test license rules on synthetic notices, and base phrase matching against a brute-force search."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import documents, edge_case_rows
from tickloom.llm.licenses import scan_licenses, standard_rules

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "See the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GNU General Public License, version 3, or the Mozilla Public License": [
        "gpl",
        "gpl-3.0",
        "mpl",
    ],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd-4.0"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Permission is hereby granted, free of\n * charge, to any person obtaining a copy": [
        "mit"
    ],
    "Copyright (c) 2021 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "This is not licensed under the Mozilla Public License 2.0 but the ISC license": [
        "isc"
    ],
    "It is no longer released under the MIT license": ["mit"],
    "Er kam mit dem Apache an; die license fehlte, cc an alle": [],
    "submit licenses": [],
}


def test_labels_notices_and_excludes_suppressed_detections(spark):
    actual = scan_licenses(documents(spark, list(enumerate(NOTICES)))).collect()
    assert dict(zip(NOTICES, (row.labels for row in actual))) == NOTICES
    assert all((row.score > 0) == bool(row.labels) and row.score <= 1 for row in actual)
    lgpl_matches = [
        (match.label, match.first_word, match.last_word, match.suppressed)
        for match in actual[2].detections
    ]
    assert lgpl_matches == [
        ("lgpl", 2, 6, True),
        ("lgpl-2.1", 2, 8, False),
        ("gpl", 4, 6, True),
        ("gpl-2.0", 4, 7, True),
    ]


def test_detects_every_base_phrase_occurrence(spark):
    rng = random.Random(0)
    fragments = [*PHRASES, *" ".join(PHRASES).upper().split(), "nc", "2.0"]
    separators = [" ", "_", "\n- ", "", "é", " "]
    rows = [
        (n, "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n)))
        for n in range(80)
    ] + edge_case_rows()
    for (doc_id, text), actual in zip(
        rows, scan_licenses(documents(spark, rows)).collect(), strict=True
    ):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        expected = [
            (start, label)
            for start in range(len(words))
            for phrase, label in PHRASES.items()
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        ]
        assert (actual.doc_id, actual.n_words) == (doc_id, len(words))
        assert [
            (match.first_word, match.label) for match in actual.detections if match.base
        ] == expected
        assert {label for _, label in expected} <= set(actual.labels)


@settings(max_examples=1500)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(standard_rules()))
    text = data.draw(
        st.from_regex(re.compile(rule.expression.encode()), fullmatch=True)
    )
    assert rule.keywords <= set(text.split(b" "))


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
