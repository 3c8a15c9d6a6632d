"""Test the q-gram filter and banded alignment against brute-force alignment of all passage-document pairs."""

import random
import re

import pytest

from tests.llm.texts import (
    documents,
    edit_distance,
    add_typos,
    edge_case_rows,
    generate_text,
    sort_rows,
)
from tickloom.llm.decontamination import (
    MatchSettings,
    detect_contamination,
    drop_contaminated,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_matches(text, items, settings):
    text = " ".join(re.findall(r"[^\W_]+", text.lower()))
    for item_id, item in items:
        item = " ".join(re.findall(r"[^\W_]+", item.lower()))
        passage_len = min(len(item), settings.passage_chars)
        max_edits = min(
            int(passage_len * settings.error_rate), passage_len // settings.q - 1
        )
        starts = {
            *range(0, len(item) - passage_len, settings.stride),
            len(item) - passage_len,
        }
        distances = [
            edit_distance(item[start : start + passage_len], text, anywhere=True)
            for start in starts
        ]
        if passage_len >= settings.min_chars and min(distances) <= max_edits:
            yield item_id, sum(distance <= max_edits for distance in distances), min(
                distances
            )


@pytest.mark.parametrize(
    ("settings", "letters"),
    [
        (MatchSettings(), "abcdefgh "),
        (MatchSettings(24, 7, 10, 0.2, q=4, block_chars=200), "ab "),
    ],
)
def test_contamination_detection_matches_brute_force(spark, settings, letters):
    rng = random.Random(1)

    def random_text(max_len):
        return "".join(rng.choices(letters, k=rng.randrange(max_len)))

    items = [(n, random_text(2 * settings.passage_chars)) for n in range(12)]
    quotes = (
        add_typos(rng.choice(items)[1], rng.randrange(14), rng, letters)
        for _ in range(120)
    )
    rows = [
        (n, random_text(rng.choice([1, 30])) + text + random_text(rng.choice([1, 30])))
        for n, text in enumerate(quotes)
    ]
    expected = {
        doc_id: list(brute_force_matches(text, items, settings))
        for doc_id, text in rows
    }
    actual = detect_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA), settings
    ).collect()
    assert {
        row.doc_id: [match[:3] for match in row.matches] for row in actual
    } == expected
    assert 30 < sum(row.contaminated for row in actual) < 115


def test_detects_reformatted_and_partial_quotes_among_edge_case_rows(spark):
    item = generate_text("item", 50, "fr")
    null_id_item = generate_text("unnamed", 20)
    items = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "b" * 200),
    ]
    contaminated = [
        (1, f"{generate_text(1, 9)}\n{item.upper().replace(' ', ',  ')}!"),
        (2, item[100:205]),
        (None, null_id_item),
    ]
    contaminated += [
        (3, f"{generate_text(3, 90_000)} {item}"),
        (4, "b" * 40_000),
        contaminated[1],
    ]
    clean = [(5, item[:45]), (6, item[45:90]), *edge_case_rows()]
    docs = documents(spark, contaminated + clean)
    benchmark = documents(spark, items, BENCHMARK_SCHEMA)

    report = detect_contamination(docs, benchmark).collect()
    assert sort_rows(row[:2] for row in report) == sort_rows(
        (row[0], row in contaminated) for row in contaminated + clean
    )
    assert (
        next(row.matches[0].first_end for row in report if row.doc_id == 3)
        == len(generate_text(3, 90_000)) + 81
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sort_rows(
        row[:2] for row in clean_df.collect()
    ) == sort_rows(clean)


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, generate_text(1, 40))]
    assert detect_contamination(
        documents(spark, rows), documents(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, False, [])]
    assert (
        detect_contamination(
            documents(spark, []), documents(spark, rows, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
