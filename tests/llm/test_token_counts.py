"""Test incrementally updated token counts against re-encoding the full edited text."""

import base64
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.texts import documents, edge_case_rows, generate_text
from tickloom.llm.token_counts import (
    SPLIT_PATTERN,
    CountSettings,
    SegmentTreeManager,
    apply_edits,
    count_tokens,
)
from tickloom.llm.tokenizing import read_vocabulary

EDITS_SCHEMA = "array<struct<start long, length int, replacement string>>"


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(CountSettings.vocabulary)


@pytest.fixture(scope="module")
def recount(ranks):
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks.splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("leaf_pieces", [1, 3, 32])
def test_incremental_count_matches_full_recount_after_random_edits(
    ranks, recount, leaf_pieces
):
    manager = SegmentTreeManager(ranks, CountSettings(leaf_pieces=leaf_pieces))
    rng = random.Random(leaf_pieces)

    def make_random_text(limit):
        return "".join(
            rng.choices(
                [*"'relsv1. \n", "  ", "the", "é", "語"], k=rng.randrange(limit)
            )
        )

    for _ in range(150):
        text = make_random_text(80)
        tree = manager.build(text)
        for _ in range(25):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 1, 2, 9, 99]), len(text))
            replacement = make_random_text(rng.choice([1, 3, 40]))
            expected = text[:start] + replacement + text[end:]
            text, tree, _ = manager.edit(text, tree, start, end, replacement)
            assert (text, tree.chars[1], tree.tokens[1]) == (
                expected,
                len(expected),
                recount(expected),
            )


def test_edit_reencodes_only_nearby_text(ranks):
    manager = SegmentTreeManager(ranks, CountSettings())
    text = generate_text(1, 50_000)
    assert manager.edit(text, manager.build(text), 100_000, 100_003, "new")[2] < 700


def test_edge_case_counts_are_correct_after_two_rounds_of_edits(spark, recount):
    rows = edge_case_rows()
    edits = F.expr(
        f"CAST(array((2, 3, ' it''s '), (1000000, 5, '!')) AS {EDITS_SCHEMA})"
    )
    edited_df = apply_edits(
        count_tokens(documents(spark, rows)).withColumn("edits", edits)
    )
    for (doc_id, text), actual in zip(
        rows, apply_edits(edited_df.withColumn("edits", edits)).collect(), strict=True
    ):
        edited_once = f"{(text or '')[:2]} it's {(text or '')[5:]}!"
        edited_twice = f"{edited_once[:2]} it's {edited_once[5:]}!"
        assert (actual.doc_id, actual.text) == (doc_id, edited_twice)
        assert (actual.tokens_before, actual.n_tokens) == (
            recount(edited_once),
            recount(edited_twice),
        )


def test_null_edits_are_ignored_and_out_of_range_edits_are_clamped(spark):
    cases = ["NULL", "array()", "array(NULL)", "array((NULL, 1, 'x'))"]
    cases += ["array((1, NULL, NULL))", "array((-2, 6, 'a '))"]
    edits = F.expr(
        f"explode(array({', '.join(f'CAST({case} AS {EDITS_SCHEMA})' for case in cases)}))"
    )
    edited_df = apply_edits(
        count_tokens(documents(spark, [(1, "one two")])).withColumn("edits", edits)
    )
    assert [(row.text, row.n_tokens) for row in edited_df.collect()] == [
        ("one two", 2)
    ] * 5 + [("a two", 2)]
    assert (
        apply_edits(
            count_tokens(documents(spark, [])).withColumn("edits", edits)
        ).collect()
        == []
    )
