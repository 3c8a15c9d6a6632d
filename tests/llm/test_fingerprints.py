"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import documents, edge_case_rows, generate_text
from tickloom.llm.fingerprints import (
    containment,
    fingerprint_documents,
    merge,
    merge_sketches,
    resemblance,
    sketch,
)


def get_shingles(text):
    words = (text or "").lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def estimate_similarities(spark, pairs):
    sketches = spark.createDataFrame(pairs, "a string, b string").select(
        *(sketch(F.col(c)).alias(c) for c in "ab")
    )
    return sketches.select(
        resemblance(sketches.a, sketches.b), containment(sketches.a, sketches.b)
    ).collect()


@pytest.mark.parametrize(("words", "error"), [(60, 1e-12), (3000, 0.15)])
def test_estimates_are_exact_for_short_texts_and_close_for_long_texts(
    spark, words, error
):
    tokens = generate_text(1, words).split()
    pairs = [
        (" ".join(tokens[: words * 2 // 3]), " ".join(tokens[words * i // 6 :]))
        for i in range(5)
    ]
    for (left, right), actual in zip(pairs, estimate_similarities(spark, pairs)):
        a, b = get_shingles(left), get_shingles(right)
        assert tuple(actual) == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=error
        )


def test_empty_texts_are_similar_only_to_each_other(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("word", ""),
        ("Two  Words", "two\nwords"),
        ("two words", "words two"),
    ]
    assert list(map(tuple, estimate_similarities(spark, pairs))) == [
        (1, 1),
        (0, 1),
        (0, 0),
        (1, 1),
        (0, 0),
    ]


def test_computes_sketch_and_shingle_count_for_edge_case_rows(spark):
    rows = [row for row in edge_case_rows() if row[0] != 2**63 - 1]
    result = fingerprint_documents(documents(spark, rows))
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    for (doc_id, text), actual in zip(rows, result.collect(), strict=True):
        exact_count = len(get_shingles(text))
        assert (actual.doc_id, len(actual.sketch)) == (doc_id, min(exact_count, 128))
        assert actual.n_shingles == pytest.approx(
            exact_count, rel=0.25 if exact_count >= 128 else 0
        )
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(2, 2000).split()
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ]
    expected = fingerprint_documents(documents(spark, [(1, " ".join(words))])).first()
    merged = merge_sketches(
        fingerprint_documents(documents(spark, chunks * 2 + [(None, None)])), "doc_id"
    )
    assert merged.orderBy("doc_id").collect() == [(None, [], 0), expected]

    half_sketches = (
        sketch(F.lit(" ".join(half))) for half in (words[:1004], words[1000:])
    )
    assert spark.range(1).select(merge(*half_sketches)).first()[0] == expected.sketch
