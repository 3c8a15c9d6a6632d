"""Test suffix arrays against naive sorting, and repeated-substring detection against a brute-force reference."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    add_typos,
    edge_case_rows,
    generate_text,
    sort_rows,
)
from tickloom.llm.repeats import find_repeats, remove_repeats
from tickloom.llm.suffix_array import build_suffix_arrays


def brute_force_repeats(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[i : i + width] for _, data in texts for i in range(len(data) - width + 1)
    )
    for doc_id, data in texts:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if window_counts[data[i : i + width]] > 1:
                repeat_mask[i : i + width] = b"x" * width
        retained_bytes = bytes(
            byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], retained_bytes


def found(docs_df, *args):
    rows = find_repeats(docs_df, *args).collect()
    return sort_rows(
        (doc_id, size, list(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in rows
    )


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + i for _, i in sorted((text[i:], i) for i in range(len(text)))
        ]
        offset += len(text)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    assert build_suffix_arrays(data, lengths).tolist() == expected


def test_finds_all_occurrences_of_repeats_of_at_least_400_bytes(spark):
    exact, short, split_text = (
        generate_text(seed, 200)[:size]
        for seed, size in (("exact", 400), ("short", 399), ("half", 600))
    )
    rows = [
        (1, f"<{exact}>"),
        (2, f"[{exact}]"),
        (3, f"<{short}>"),
        (4, f"[{short}]"),
        (5, split_text),
        (6, split_text[:300]),
        (7, split_text[300:]),
        (8, f"{generate_text(8, 90)}#{generate_text(8, 90)}"),
        (9, "z" * 401),
        (10, "y" * 400),
        *edge_case_rows(),
    ]
    result = found(documents(spark, rows))
    assert result == sort_rows(brute_force_repeats(rows, 400))
    spans_by_doc = {doc_id: spans for doc_id, _, spans, _ in result}
    assert [spans_by_doc[doc_id] for doc_id in (1, 3, 5, 9, 10)] == [
        [(1, 401)],
        [],
        [],
        [(0, 401)],
        [],
    ]


@pytest.mark.parametrize(("width", "shard_bytes"), [(1, 4096), (33, 150)])
def test_splitting_oversized_shards_preserves_all_repeats(spark, width, shard_bytes):
    rng = random.Random(width)
    passage = generate_text("shared", 25, "de")
    rows = [
        (
            n,
            f"{generate_text(n, 8)} {add_typos(passage, n % 3, rng)} {generate_text(-n, 8)}",
        )
        for n in range(150)
    ]
    rows += [
        (200 + n, "".join(rng.choices("ab", [9, 1], k=rng.randrange(150))))
        for n in range(60)
    ]
    assert found(documents(spark, rows), width, shard_bytes) == sort_rows(
        brute_force_repeats(rows, width)
    )


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    # In UTF-8, the two characters before the passage share their last byte, and the two after it share their first.
    passage = generate_text("passage", 9)
    duplicate = generate_text("copy", 9)
    rows = [
        (1, f"1é{passage}é1"),
        (2, f"2ũ{passage}è2"),
        (3, duplicate),
        (3, duplicate),
        (4, None),
        (None, ""),
        (5, "alone"),
    ]
    docs_df = documents(
        spark, [(*row, None) for row in rows], "doc_id long, text string, n_chars long"
    )
    cleaned_df = remove_repeats(docs_df, 20)
    expected = [
        (1, "1éé1", 4),
        (2, "2ũè2", 4),
        (4, None, None),
        (None, "", None),
        (5, "alone", None),
    ]
    assert cleaned_df.columns == docs_df.columns
    assert sort_rows(cleaned_df.collect()) == sort_rows(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected
    )


def test_empty_table_has_no_repeats(spark):
    assert found(documents(spark, [])) == []
