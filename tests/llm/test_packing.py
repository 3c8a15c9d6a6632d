"""Test the sum-of-squares packing rule against its definition, and check that packed sequences round-trip exactly."""

import random
import string
import struct
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.texts import documents, edge_case_rows, generate_text, sort_rows
from tickloom.llm.packing import (
    TOKENIZER,
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tickloom.llm.tokenizing import TokenEncoder, read_vocabulary
from tickloom.session import configured


def test_placement_minimises_sum_of_squared_counts():
    packer = SumOfSquaresPacker(20)
    rng = random.Random(0)
    for size in rng.choices(range(1, 21), k=600):
        candidates = []
        for level in range(21 - size):
            counts = packer.counts.copy()
            if level == 0 or counts[level]:
                counts[level] -= 1
                counts[level + size] += 1
                candidates.append(
                    ((counts[1:20] ** 2).sum(), -level, counts[1:20].tolist())
                )
        list(packer.add(Piece(1, size, 0, np.zeros(size))))
        assert packer.counts[1:20].tolist() == min(candidates)[2]


@pytest.mark.parametrize(
    ("file", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_packs_every_token_exactly_once_without_gaps(spark, file, by_word):
    rows = [
        (n, generate_text(n, 3 * n, "de").title()) for n in range(120)
    ] + edge_case_rows()
    tokenizer = Tokenizer.from_str(read_vocabulary(file))
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for piece in (
        pack_documents(documents(spark, rows), file, by_word=by_word)
        .orderBy("offset")
        .collect()
    ):
        actual.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(piece.ids, piece.start)
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece.ids)
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected and max(sequence_lengths.values()) == 2048
    underfilled_partitions = [
        sequence_id >> 32
        for sequence_id, length in sequence_lengths.items()
        if length < 2048
    ]
    assert len(underfilled_partitions) == len(set(underfilled_partitions))


def test_packing_without_fill_gaps_splits_only_long_documents_and_ignores_row_order(
    spark,
):
    rows = [(n, "a " * (n * 7 % 90)) for n in range(300)]
    inputs = (
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        pack_documents(docs, capacity=64, fill_gaps=False) for docs in inputs
    )
    pieces = forward_df.collect()
    assert sort_rows(pieces) == sort_rows(reversed_df.collect())
    assert all(
        piece.length == min(64, piece.doc_tokens - piece.start) for piece in pieces
    )
    assert sum(piece.length for piece in pieces) > 0.9 * 64 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    docs = spark.range(0, 800, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", "'a' AS text"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pieces = pack_documents(docs).collect()
    assert len(pieces) == 800 and len({piece.sequence_id >> 32 for piece in pieces}) > 1


def test_task_peak_memory_stays_below_input_batch_size(spark, monkeypatch):
    docs = documents(spark, [])
    text = generate_text(1, 2000)
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, func, schema: func)
    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    batch = pa.record_batch({"doc_id": range(1200), "text": [text] * 1200})
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    n_tokens = 0
    for pieces in pack_documents(docs)(iter([batch])):
        peak_bytes = max(
            peak_bytes, pa.total_allocated_bytes() - baseline_bytes + pieces.nbytes
        )
        n_tokens += len(pieces["ids"].flatten())
    ids = (
        Tokenizer.from_str(read_vocabulary(TOKENIZER))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert n_tokens == 1200 * (len(ids) + 1)
    assert peak_bytes < batch.nbytes


@pytest.mark.parametrize(("words", "padded"), [(3, 4), (4, 16)])
def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, words, padded):
    sequence = assemble_sequences(
        pack_documents(documents(spark, [(1, "a " * words)]), capacity=16), 16
    ).first()
    assert (sequence.n_tokens, sequence.input_ids[words:]) == (
        words + 1,
        [1] + [0] * (padded - words - 1),
    )


def test_encoding_by_word_matches_full_text_encoding():
    rng = random.Random(0)
    tokenizer_json = read_vocabulary(TOKENIZER)
    fragments = [
        *"AbÉİßΣ'.!1 \n\xa0\u0301\x1c\x85",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = pa.array(
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    )
    actual, expected = (
        TokenEncoder(tokenizer_json, by_word)(texts) for by_word in (True, False)
    )
    assert list(map(list, actual)) == list(map(list, expected))


@pytest.mark.parametrize("memory_bytes", [0, 2000, 1 << 20])
def test_word_cache_preserves_token_ids(memory_bytes):
    tokenizer_json = read_vocabulary(TOKENIZER)
    word_encoder = TokenEncoder(tokenizer_json, True, memory_bytes)
    text_encoder = TokenEncoder(tokenizer_json, False)
    for text in (
        generate_text(1, 40),
        generate_text(1, 40),
        "",
        generate_text(2, 400),
        generate_text(1, 80).title(),
    ):
        assert (
            word_encoder(pa.array([text]))[0].tolist()
            == text_encoder(pa.array([text]))[0].tolist()
        )


def test_latin_words_use_fast_path_and_preserve_token_ids():
    tokenizer_json = read_vocabulary(TOKENIZER)
    letters = [
        letter
        for letter in map(chr, [*range(128), *range(192, 256)])
        if letter.isalpha()
    ]
    text = " ".join(
        [
            "x86",
            *letters,
            *(f"{first}{second}." for first in letters for second in letters),
            "語彙",
        ]
    )
    word_encoder = TokenEncoder(tokenizer_json, by_word=True)
    word_encoder._tokenizer = tokenizer_spy = Mock(
        wraps=word_encoder._tokenizer, model=word_encoder._tokenizer.model
    )
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert word_encoder(pa.array([text]))[0].tolist() == expected
    assert [
        word for call in tokenizer_spy.encode.call_args_list for word in call.args[0]
    ] == ["x86", ".", "語彙"]


def test_encoding_by_word_handles_trailing_punctuation():
    rng = random.Random(0)
    tokenizer_json = read_vocabulary(TOKENIZER)
    suffixes = [
        *string.punctuation,
        "'s",
        "1",
        "\u0338",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    stems = rng.choices(["", "a", "It", "Été", "x2"], k=10_000)
    texts = pa.array(
        stem + "".join(rng.choices(suffixes, k=rng.randrange(4))) for stem in stems
    )
    actual, expected = (
        TokenEncoder(tokenizer_json, by_word)(texts) for by_word in (True, False)
    )
    assert list(map(list, actual)) == list(map(list, expected))


@pytest.mark.parametrize("step", ["added token", "normalizer", "pre-tokenizer"])
def test_encoding_by_word_applies_intra_word_tokenizer_steps(step):
    tokenizer = Tokenizer.from_str(read_vocabulary(TOKENIZER))
    text = "another brother"
    if step == "added token":
        tokenizer.add_tokens(["the"])
    elif step == "normalizer":
        tokenizer.normalizer = normalizers.Sequence(
            [tokenizer.normalizer, normalizers.Replace("the", "x")]
        )
    else:
        split = pre_tokenizers.Split("the", "isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [split, tokenizer.pre_tokenizer]
        )
    actual = TokenEncoder(tokenizer.to_str(), by_word=True)(pa.array([text]))[0]
    assert actual.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder(read_vocabulary("byte_bpe_50k.json"), by_word=True)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).collect() == []
