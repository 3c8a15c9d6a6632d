"""Incremental token counting that avoids re-encoding whole documents after an edit.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each one independently. Each document has a
segment tree whose leaves cover short runs of pre-tokens and whose nodes store character and token counts. The
character counts locate the leaves affected by an edit. Only those leaves are re-tokenized, from just before the edit
until the new pre-token boundaries realign with the old ones, and their ancestors' counts are then updated.

The tree is an ordinary column, so it can be stored with the text and reused across revisions.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import chunk_slices, map_texts
from tickloom.llm.corpus import sanitize_text
from tickloom.llm.tokenizing import read_vocabulary

# Pre-tokenization regex for the 50k byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TREE_SCHEMA = "struct<chars array<int>, tokens array<int>>"
_ARROW_TREE_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_ARROW_REVISION_TYPE = pa.struct(
    {"text": pa.string(), "tree": _ARROW_TREE_TYPE, "reencoded_chars": pa.int64()}
)
_PIECE_CACHE_SIZE = 1 << 18
_MAX_LEAF_GROWTH = 4


@dataclass(frozen=True)
class CountSettings:
    """The tiktoken ranks file, pre-tokenization ``pattern`` and target pre-tokens per leaf (``leaf_pieces``).

    The pattern must cover any input fully, use no lookbehind, and look at most ``context_chars`` past a pre-token.
    """

    vocabulary: str = "byte_bpe_50k.tiktoken"
    pattern: str = SPLIT_PATTERN
    context_chars: int = 3
    leaf_pieces: int = 32


class SegmentTree:
    """Sums of ``chars`` and ``tokens`` in heap order: node 1 is the root, and node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "SegmentTree":
        """Build a tree from ``(chars, tokens)`` leaves, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        tree.assign(0, leaves)
        return tree

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def leaves(self) -> list[tuple[int, int]]:
        return list(zip(self.chars[self.width :], self.tokens[self.width :]))

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``position``, which is clamped to the text."""
        position = min(max(position, 0), self.chars[1] - 1)
        node = 1
        start = 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start, start + self.chars[node]

    def assign(self, first_leaf: int, leaves: list[tuple[int, int]]) -> None:
        """Overwrite consecutive leaves starting at ``first_leaf`` and update their ancestors' sums."""
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            low, high = self.width + first_leaf, self.width + first_leaf + len(values)
            sums[low:high] = values
            while low > 1:
                low, high = low // 2, (high + 1) // 2
                sums[low:high] = [
                    sums[2 * node] + sums[2 * node + 1] for node in range(low, high)
                ]


class _TokenCountCache(dict):
    """Lazily populated cache of the token count for each pre-token."""

    def __init__(self, ranks: str):
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks.splitlines())
        }
        self._encode = tiktoken.Encoding(
            "piece", pat_str=r"(?s).+", mergeable_ranks=merges, special_tokens={}
        )

    def __missing__(self, piece: str) -> int:
        if len(self) >= _PIECE_CACHE_SIZE:
            self.clear()
        self[piece] = count = len(self._encode.encode_ordinary(piece))
        return count


class SegmentTreeManager:
    """Builds segment trees for texts and updates them incrementally after edits."""

    def __init__(self, ranks: str, settings: CountSettings):
        self._count = _TokenCountCache(ranks).__getitem__
        self._pattern = regex.compile(settings.pattern)
        self._context = settings.context_chars
        self._leaf_pieces = settings.leaf_pieces

    def build(self, text: str) -> SegmentTree:
        """Tokenize the full text and build its segment tree."""
        return SegmentTree.over(self._leaves(self._pattern.findall(text)))

    def edit(
        self, text: str, tree: SegmentTree, start: int, end: int, replacement: str
    ) -> tuple[str, SegmentTree, int]:
        """Replace ``text[start:end]`` and return the new text, its tree and the number of re-encoded characters."""
        text = text[:start] + replacement + text[end:]
        length_delta = len(replacement) - (end - start)
        first_leaf, region_start, _ = tree.locate(start - self._context - 1)
        last_leaf, _, old_end = tree.locate(end)
        pieces, offset = [], region_start
        while offset < old_end + length_delta:
            pieces.append(self._pattern.match(text, offset)[0])
            offset += len(pieces[-1])
            if offset > old_end + length_delta:
                last_leaf, _, old_end = tree.locate(offset - length_delta - 1)

        n_affected_leaves = last_leaf - first_leaf + 1
        if len(pieces) <= _MAX_LEAF_GROWTH * self._leaf_pieces * n_affected_leaves:
            tree.assign(first_leaf, self._leaves(pieces, n_affected_leaves))
        else:
            leaves = tree.leaves()
            leaves[first_leaf : last_leaf + 1] = self._leaves(pieces)
            tree = SegmentTree.over(
                [(chars, tokens) for chars, tokens in leaves if chars]
            )
        return text, tree, offset - region_start

    def _leaves(
        self, pieces: list[str], n_leaves: int | None = None
    ) -> list[tuple[int, int]]:
        n_leaves = n_leaves or len(pieces) // self._leaf_pieces + 1
        chars = list(map(len, pieces))
        tokens = list(map(self._count, pieces))
        leaf_bounds = pairwise(
            len(pieces) * leaf // n_leaves for leaf in range(n_leaves + 1)
        )
        return [
            (sum(chars[start:end]), sum(tokens[start:end]))
            for start, end in leaf_bounds
        ]


def count_tokens(
    docs: DataFrame, settings: CountSettings = CountSettings()
) -> DataFrame:
    """Return ``doc_id``, ``text``, the segment ``tree`` and ``n_tokens`` for each row.

    Null text is treated as empty (zero tokens), and long text is never truncated. Special tokens are encoded as plain
    text. Rows are processed independently, so null IDs and duplicates are preserved and empty input returns no rows.
    """
    ranks = read_vocabulary(settings.vocabulary)

    def create_tree_builder():
        manager = SegmentTreeManager(ranks, settings)
        return lambda texts: pa.array(
            [vars(manager.build(text)) for text in texts.to_pylist()], _ARROW_TREE_TYPE
        )

    counted_docs = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        map_texts(sanitize_text(), create_tree_builder, _TREE_SCHEMA).alias("tree"),
    )
    return counted_docs.withColumn("n_tokens", F.expr("bigint(tree.tokens[1])"))


def apply_edits(
    counted_docs: DataFrame, settings: CountSettings = CountSettings()
) -> DataFrame:
    """Apply ``edits`` and return the :func:`count_tokens` columns plus ``tokens_before`` and ``reencoded_chars``.

    ``counted_docs`` must be the output of either function with the same settings, plus an ``edits`` column: an array
    of ``start``, ``length`` and ``replacement`` structs. Offsets are in code points, and each edit applies to the
    result of the previous one. Out-of-range edits are clamped to the text. A null ``length`` is treated as 0 and a
    null ``replacement`` as an empty string. A null array, edit or ``start`` is a no-op.
    """
    ranks = read_vocabulary(settings.vocabulary)

    @F.arrow_udf(f"text string, tree {_TREE_SCHEMA}, reencoded_chars long")
    def apply_edits_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        manager = SegmentTreeManager(ranks, settings)
        for batch in filter(len, batches):
            row_chunks = (
                batch[chunk].to_pylist() for chunk in chunk_slices(batch.field("text"))
            )
            edited_chunks = (
                [_apply_text_edits(manager, **row) for row in rows]
                for rows in row_chunks
            )
            yield pa.concat_arrays(
                [pa.array(rows, _ARROW_REVISION_TYPE) for rows in edited_chunks]
            )

    return counted_docs.select(
        "doc_id",
        "tree",
        apply_edits_udf(F.struct("text", "tree", "edits")).alias("new"),
    ).selectExpr(
        "doc_id",
        "new.text",
        "new.tree",
        "bigint(new.tree.tokens[1]) AS n_tokens",
        "bigint(tree.tokens[1]) AS tokens_before",
        "new.reencoded_chars",
    )


def _apply_text_edits(
    manager: SegmentTreeManager, text: str, tree: dict, edits: list[dict | None] | None
) -> tuple[str, dict, int]:
    segment_tree = SegmentTree(**tree)
    reencoded_chars = 0
    for edit in edits or ():
        if edit is not None and edit["start"] is not None:
            bounds = (edit["start"], edit["start"] + max(edit["length"] or 0, 0))
            start, end = (min(max(bound, 0), len(text)) for bound in bounds)
            text, segment_tree, n_chars = manager.edit(
                text, segment_tree, start, end, edit["replacement"] or ""
            )
            reencoded_chars += n_chars
    return text, vars(segment_tree), reencoded_chars
