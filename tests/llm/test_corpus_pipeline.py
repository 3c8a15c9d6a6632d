"""Test each pipeline stage on a small corpus with one injected case per filtering rule."""

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.texts import SYLLABLES, documents, edge_case_rows, generate_text
from tickloom.llm.corpus import CORPUS_TABLES
from tickloom.sources.scratch import store

ITEM = generate_text("item", 40)
PASSAGE = generate_text("passage", 100)
CLEAN_DOCS = [
    (100 * i + n, generate_text(n, 120, lang), lang)
    for i, lang in enumerate(SYLLABLES, 1)
    for n in range(8)
]
INJECTED_DOCS = [
    (1, "12345 67890", "en"),
    (2, generate_text("original", 3000), "en"),
    (3, generate_text("original", 3000), None),
    (4, generate_text("original", 3000) + " more", "en"),
    (5, f"{generate_text('five', 40)}({PASSAGE})", "en"),
    (6, f"[{PASSAGE}]{generate_text('six', 40)}", None),
    (7, f"{generate_text('seven', 40)} {ITEM}", "en"),
]


def corpus(spark, corpus_dir, rows):
    full_rows = [(*row, None, row[1] and len(row[1]) or None) for row in rows]
    docs = documents(spark, full_rows, CORPUS_TABLES["documents"])
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], CORPUS_TABLES["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return docs


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = corpus(
        spark,
        corpus_dir,
        CLEAN_DOCS + INJECTED_DOCS + [(*row, None) for row in edge_case_rows()],
    )
    outputs = {}
    columns = docs.columns
    for name, stage in STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, corpus_dir))
        outputs[name] = docs.collect()
    return outputs


@pytest.mark.parametrize(
    ("stage", "planted"),
    [
        ("language_id", {2, 3, 4, 5, 6, 7}),
        ("simhash_near_dedup", {2, 5, 6, 7}),
        ("suffix_array_dedup", {2, 5, 6, 7}),
        ("decontamination", {2, 5, 6}),
    ],
)
def test_filters_drop_injected_cases_and_preserve_clean_documents(
    results, stage, planted
):
    assert {row.doc_id for row in results[stage]} & set(range(100)) == planted
    assert set(CLEAN_DOCS) <= {row[:3] for row in results[stage]}


def test_removes_repeated_passage_from_both_documents(results):
    texts = {
        row.doc_id: (row.text, row.n_chars) for row in results["suffix_array_dedup"]
    }
    assert [texts[5], texts[6]] == [
        (text, len(text))
        for text in (f"{generate_text('five', 40)}()", f"[]{generate_text('six', 40)}")
    ]


def test_edge_case_rows_are_filtered_as_documented(results):
    assert all(any(map(str.isalpha, row.text)) for row in results["language_id"])
    ids = [row.doc_id for row in results["decontamination"]]
    assert (ids.count(None), ids.count(9005), ids.count(9006)) == (2, 2, 1)


def test_packs_all_remaining_documents(results):
    packed_ids = [piece.doc_id for piece in results["packing"] if piece.start == 0]
    assert sorted(packed_ids, key=str) == sorted(
        (row.doc_id for row in results["decontamination"]), key=str
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    corpus(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).collect() == []
