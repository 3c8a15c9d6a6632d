"""Test the Levenshtein automaton against a reference edit distance, and toxicity scoring on synthetic insults."""

import random

import numpy as np
import pytest

from tests.llm.texts import documents, edit_distance, edge_case_rows, generate_text
from tickloom.llm.arrays import lengths_to_offsets
from tickloom.llm.levenshtein import NO_TERM, LexiconAutomaton
from tickloom.llm.toxicity import (
    Term,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)

LABEL_SCHEMA = "doc_id long, toxic int"
HANDWRITTEN_MODEL = ToxicityModel(
    [
        Term("idiot"),
        Term("nincompoop", max_edits=2),
        Term("idiom", weight=0, max_edits=0),
    ]
)


@pytest.mark.parametrize("seed", range(5))
def test_automaton_finds_nearest_term_within_max_edits(seed):
    rng = random.Random(seed)
    terms = sorted(
        {"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(25)}
    )
    max_edits = [rng.randint(0, 2) for _ in terms]
    words = ["".join(rng.choices("abcé語", k=rng.randint(0, 9))) for _ in range(500)]
    expected = []
    for word in words:
        distances = [
            (edit_distance(term, word), term_id) for term_id, term in enumerate(terms)
        ]
        expected.append(
            min(
                (pair for pair in distances if pair[0] <= max_edits[pair[1]]),
                default=(0, NO_TERM),
            )
        )
    code_points = np.array([ord(char) for char in "".join(words)])
    offsets = lengths_to_offsets(list(map(len, words)))
    term_ids, edit_counts = LexiconAutomaton(terms, max_edits).match(
        code_points, offsets[:-1], offsets[1:]
    )
    assert list(zip(edit_counts.tolist(), term_ids.tolist())) == expected


def test_scoring_matches_misspellings_and_distinguishes_quotation_from_abuse(spark):
    expected_evidence = {
        "what an idiot!": 1,
        "what an ID*OT": 0.8,
        "what a n1ncompop": 0.8,
        "what an idiom": 0,
        "idiot": 1,
        "you": 0,
        "you are an idiot": 2,
        "the reviewer called you an idiot": 0.25,
        'the sign read "you idiot" in red': 0.1,
        "“idiot”": 0.1,
        '"first" idiot "second"': 1,
        'one stray " before the idiot': 1,
        "you " + "and so on " * 3 + "idiot": 1,
    }
    actual = score_toxicity(
        documents(spark, list(enumerate(expected_evidence))).coalesce(1),
        HANDWRITTEN_MODEL,
    ).collect()
    assert dict(
        zip(expected_evidence, (row.evidence for row in actual))
    ) == pytest.approx(expected_evidence)
    assert [row.score >= 0.5 for row in actual] == [
        value >= 0.8 for value in expected_evidence.values()
    ]
    assert actual[2].hits == [("n1ncompop", "nincompoop", 2, 2, False, 0.8)]


def test_edge_cases_score_low_and_long_texts_are_not_truncated(spark):
    rows = [*edge_case_rows(), (1, generate_text(1, 80_000) + " idiot")]
    *clean_rows, long_row = score_toxicity(
        documents(spark, rows), HANDWRITTEN_MODEL
    ).collect()
    assert [(row.doc_id, row.hits) for row in clean_rows] == [
        (doc_id, []) for doc_id, _ in rows[:-1]
    ]
    assert (
        all(0 < row.score < 0.1 for row in clean_rows)
        and long_row.hits[0].position == 80_000
    )


def test_trained_model_flags_held_out_toxic_texts_and_ignores_similar_benign_words(
    spark,
):
    rng = random.Random(0)
    insults = ["blockhead", "dimwit", "numbskull", "oaf"]

    def make_text(seed, extra_words):
        words = generate_text(seed, 50).split() + extra_words
        return " ".join(rng.sample(words, len(words)))

    rows = [
        (
            n,
            make_text(
                n, rng.choices(insults, k=3) if n % 8 == 0 else ["dimlit"] * (n % 2)
            ),
        )
        for n in range(500)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (9001, 0), (9005, 0), (7777, 1)]
    model = train_toxicity_model(
        documents(spark, rows + edge_case_rows()),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert {term.word for term in model.terms if term.weight > 0.9} == set(insults)

    held_out = rows[400:] + [(800, make_text(800, ["bl0ckhed", "dimwitt", "numskull"]))]
    actual = score_toxicity(documents(spark, held_out), model).collect()
    assert [row.score >= 0.5 for row in actual] == [
        doc_id % 8 == 0 for doc_id, _ in held_out
    ]


def test_empty_tables(spark):
    model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        model.terms == []
        and score_toxicity(documents(spark, [(1, "idiot")]), model).first().score < 0.1
    )
    assert score_toxicity(documents(spark, []), HANDWRITTEN_MODEL).collect() == []
