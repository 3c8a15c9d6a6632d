"""Test the Hamming distances of the error-correcting output codes and the classifier's held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.texts import SYLLABLES, documents, edge_case_rows, generate_text
from tickloom.llm.language_id import (
    LanguageClassifier,
    build_codewords,
    identify_languages,
    filter_languages,
    train_language_classifier,
)

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (n, generate_text(n, 60, lang), lang)
        for lang in SYLLABLES
        for n in range(300 if lang == "en" else 20)
    ]
    edge_cases = [
        (1, None, "en"),
        (2, "123", "xx"),
        (None, generate_text(0, 9, "de"), None),
    ]
    return train_language_classifier(
        documents(spark, rows + edge_cases, LABELLED_DOCUMENT_SCHEMA),
        examples_per_language=50,
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_codewords_differ_in_over_half_their_bits(languages):
    codewords = build_codewords(languages)
    assert all(
        2 * (a != b).sum() > codewords.shape[1] for a, b in combinations(codewords, 2)
    )
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    uniform_classifier = LanguageClassifier(
        list("abcd"), np.empty(0), np.full(codewords.shape, 1 / 7)
    )
    assert (
        uniform_classifier.decode(4.0 * codewords[2] * (1 - 2 * np.eye(7))).argmax(
            axis=1
        )
        == 2
    ).all()

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    tied_margins = 4.0 * codewords[1:2]
    reliability = np.full(codewords.shape, 1 / 7)
    tied_margins[0, flipped_bits] *= -1
    reliability[1] = np.where(np.isin(np.arange(7), flipped_bits), 0.05, 0.18)
    assert uniform_classifier.decode(tied_margins)[0, 0] == pytest.approx(
        uniform_classifier.decode(tied_margins)[0, 1]
    )
    assert (
        LanguageClassifier(list("abcd"), np.empty(0), reliability)
        .decode(tied_margins)
        .argmax()
        == 1
    )


def test_identifies_language_of_held_out_texts(spark, classifier):
    rows = [
        (n, generate_text(1000 + n, 6 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(50)
    ]
    rows += [
        (0, generate_text("loud", 30, "fr").upper(), "fr"),
        (0, generate_text("stuck", 80, "es") + " the" * 300, "es"),
    ]
    actual = identify_languages(
        documents(spark, [row[:2] for row in rows]), classifier
    ).collect()
    assert classifier.languages == sorted(SYLLABLES)
    assert [(row.lang_pred, row.ambiguous) for row in actual] == [
        (lang, False) for *_, lang in rows
    ]


def test_edge_case_rows_are_classified_or_marked_undetermined(spark, classifier):
    rows = edge_case_rows()
    result = identify_languages(documents(spark, rows), classifier)
    for (doc_id, text), actual in zip(rows, result.collect(), strict=True):
        if any(map(str.isalpha, text or "")):
            assert (
                actual.doc_id == doc_id
                and actual.lang_pred in SYLLABLES
                and 0.25 <= actual.score <= 1
            )
        else:
            assert actual == (doc_id, "und", 0, True)


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, classifier):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 40, "de")),
            (2, generate_text(2, 40)),
            (3, "совсем другой язык"),
            (4, None),
        ],
    )
    assert [row.doc_id for row in filter_languages(docs, classifier).collect()] == [
        1,
        2,
    ]
    assert filter_languages(docs, classifier, ["de"]).collect() == docs.take(1)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0, True)), ([(1, "one", "en")], ("en", 1, False))],
)
def test_training_with_zero_or_one_language(spark, examples, expected):
    model = train_language_classifier(
        documents(spark, examples, LABELLED_DOCUMENT_SCHEMA)
    )
    assert (
        identify_languages(documents(spark, [(1, "text")]), model).first()[1:]
        == expected
    )
    assert (
        filter_languages(
            documents(spark, [(1, "text"), (2, "12"), (3, None)]), model
        ).count()
        == 1
    )
    assert identify_languages(documents(spark, []), model).collect() == []
