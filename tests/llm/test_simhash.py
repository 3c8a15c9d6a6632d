"""Test the Golay key collision guarantee, and SimHash groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.texts import documents, edge_case_rows, generate_text, sort_rows
from tickloom.llm.golay import CHECK_BITS, GolayKeys, compute_syndromes
from tickloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = []
    for value in {value for _, value in fingerprints}:
        matching_groups = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= 4 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    for group in groups:
        min_id = min(
            (
                doc_id
                for doc_id, value in fingerprints
                if value in group and doc_id is not None
            ),
            default=None,
        )
        yield from (
            (doc_id, to_signed_int64(value), min_id)
            for doc_id, value in fingerprints
            if value in group
        )


def generate_near_duplicates():
    rows, rng = [], random.Random(0)
    for seed in range(4):
        words = generate_text(seed, 400).split()
        for _ in range(30):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1).upper()
            rows.append((rng.randrange(8000), " ".join(words)))
    return rows


def test_weight_distribution_matches_golay_code():
    messages = np.arange(4096) << CHECK_BITS
    weights = Counter(np.bitwise_count(messages | compute_syndromes(messages)).tolist())
    assert weights == {
        0: 1,
        7: 253,
        8: 506,
        11: 1288,
        12: 1288,
        15: 506,
        16: 253,
        23: 1,
    }


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (3, 2), (4, 1), (4, 2), (4, 3), (6, 2)]
)
def test_fingerprints_within_hamming_distance_share_a_key(distance, segments):
    rng = random.Random(distance)
    keys_by_fingerprint = defaultdict(set)
    fingerprints = [rng.getrandbits(64) for _ in range(3000)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in fingerprints
    ]
    pairs = [
        (to_signed_int64(value), to_signed_int64(value ^ mask))
        for value, mask in zip(fingerprints, flip_masks)
    ]
    for key, value in zip(
        *map(np.ndarray.tolist, GolayKeys(distance, segments)(np.array(pairs).ravel()))
    ):
        keys_by_fingerprint[value].add(key)
    assert all(
        keys_by_fingerprint[left] & keys_by_fingerprint[right] for left, right in pairs
    )


def test_random_fingerprints_have_low_key_collision_rate():
    keys, _ = GolayKeys(4)(np.random.default_rng(0).integers(-(2**63), 2**63, 20_000))
    bucket_sizes = np.unique(keys, return_counts=True)[1]
    assert (
        len(keys) <= 33 * 20_000
        and (bucket_sizes * (bucket_sizes - 1)).sum() < 1e-4 * 20_000**2
    )


@pytest.mark.parametrize(
    "settings", [SimHashSettings(), SimHashSettings(key_segments=3, block_size=2)]
)
def test_groups_match_brute_force(spark, settings):
    rows = generate_near_duplicates() + edge_case_rows()
    expected = sort_rows(brute_force_groups(rows))
    assert (
        len({group for *_, group in expected})
        < len({value for _, value, _ in expected}) / 2
    )
    assert (
        sort_rows(
            find_near_duplicate_groups(documents(spark, rows), settings).collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in "abcd")
    rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (7, b),
        (7, b),
        (7, c),
        (None, d),
        (None, d),
        (8, None),
        (9, ""),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in deduped_df.collect()) == sort_rows(
        [rows[1], (7, b), (7, c), (None, d), (8, None)]
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
