"""Test the predefined queries on the sample corpus."""

import hashlib
import zlib

import pyarrow.parquet as pq
import pytest

from tests.llm.test_repeats import brute_force_repeats
from tests.llm.test_simhash import brute_force_groups
from tests.llm.texts import sort_rows
from tickloom.llm import queries


def table(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def test_simhash_groups(spark, small_dir):
    expected = brute_force_groups(table(small_dir, "documents", "doc_id", "text"))
    assert sort_rows(queries.simhash_groups(spark, small_dir).collect()) == sort_rows(
        (doc_id, f"{simhash % 2**64:016x}", group)
        for doc_id, simhash, group in expected
    )


def test_repeated_passages(spark, small_dir):
    expected = brute_force_repeats(table(small_dir, "documents", "doc_id", "text"), 400)
    assert sort_rows(
        queries.repeated_passages(spark, small_dir).collect()
    ) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in expected
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert all(row.held_out == (get_fold(row.doc_id, 7) == 2) for row in actual)
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    docs = table(sample_dir, "documents", "doc_id", "text", "lang")
    labels = {doc_id: lang if text else "und" for doc_id, text, lang in docs}
    actual = queries.document_languages(spark, sample_dir).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (doc_id, get_fold(doc_id, 4) == 2) for doc_id in labels
    )
    correct = [
        row.lang_pred == labels[row.doc_id]
        for row in actual
        if row.held_out and labels[row.doc_id]
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_toxicity_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(table(sample_dir, "labels", "doc_id", "toxic"))
    actual = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        (row.held_out, row.predicted)
        == (get_fold(row.doc_id, 5) == 0, row.score >= 0.5)
        for row in actual
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in actual
        if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert sum(correct) >= 0.95 * len(correct)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, sample_dir):
    items = [text for text, in table(sample_dir, "benchmark", "text")]
    docs = table(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in (text or "") for item in items)) for doc_id, text in docs
    ]
    assert sort_rows(
        row[:2] for row in queries.benchmark_contamination(spark, sample_dir).collect()
    ) == sort_rows(expected)


def test_license_labels_include_base_labels(spark, sample_dir):
    texts = dict(table(sample_dir, "documents", "doc_id", "text"))
    for row in queries.document_licenses(spark, sample_dir).collect():
        assert ("mit" in row.base_labels) == (
            "MIT License" in (texts[row.doc_id] or "")
        )
        assert (row.first_word is None) == (row.n_base == 0) == (row.base_labels == "")
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}


def test_packing_leaves_little_padding(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    n_tokens = sum(piece.length for piece in pieces)
    assert n_tokens == sum(piece.doc_tokens for piece in pieces if piece.start == 0)
    assert n_tokens > 0.99 * 2048 * len({piece.sequence_id for piece in pieces})
