"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

The algorithm is online (Csirik et al., "On the sum-of-squares algorithm for bin packing", JACM 2006). It counts the
partially filled windows (bins) at every fill level, and places each document to minimize the sum of squared counts.
This keeps gaps of all sizes available, so later documents tend to find an exact fit.

Documents are hash-partitioned by row key and input partition id, and each task packs its partition in key order.
This mixes the sources, distributes even exact duplicate rows, and makes task retries deterministic.
"""

import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.llm.batches import chunk_slices, list_array
from tickloom.llm.corpus import row_key, sanitize_text
from tickloom.llm.tokenizing import ID_TYPE, TokenEncoder, read_vocabulary

CAPACITY = 2048
END_ID = 1
TOKENIZER = "word_bpe_49k.json"

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

_MAX_OPEN_WINDOWS = 1 << 13
# Limits memory use: splitting, encoding and converting texts to rows takes over ten times their size.
_ENCODE_BATCH_SIZE = 1 << 21


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token index ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer for one task. ``counts[level]`` is the number of open windows holding ``level`` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the lowest-cost fill level for ``size`` tokens. 0 means a new window; ties go to the fullest."""
        source_counts = self.counts[: self.capacity - size + 1]
        cost = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        cost[0] = 0
        cost[:-1] += 2 * self.counts[size:-1] + 1
        return len(cost) - 1 - int(cost[::-1].argmin())

    def add(self, document: Piece) -> Iterator[Window]:
        """Add a document, splitting it only if it exceeds the capacity, and yield any windows that become full."""
        while len(document.ids):
            piece, document = document.cut(self.capacity)
            level = self.best_level(len(piece.ids))
            window = [*self._take(level), piece] if level else [piece]
            level += len(piece.ids)
            if level == self.capacity:
                yield window
            else:
                self.counts[level] += 1
                self._windows[level].append(window)

    def close(self, fill_gaps: bool) -> Iterator[Window]:
        """Flush all open windows. With ``fill_gaps``, split the emptiest windows to fill the fullest."""
        windows = deque(
            self._take(level)
            for level in np.arange(self.capacity + 1).repeat(self.counts)
        )
        source_window: Window = []
        while windows:
            window = windows.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while fill_gaps and gap and (source_window or windows):
                source_window = source_window or windows.popleft()
                piece, remainder = source_window.pop().cut(gap)
                window.append(piece)
                gap -= len(piece.ids)
                if len(remainder.ids):
                    source_window.append(remainder)
            yield window
        if source_window:
            yield source_window

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        return self._windows[level].pop()


def pack_documents(
    docs: DataFrame,
    tokenizer: str = TOKENIZER,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    fill_gaps: bool = True,
    by_word: bool = True,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``. A piece's ``ids``
    are ``length`` of those tokens from index ``start``, placed at ``offset`` in sequence ``sequence_id``.
    ``ids_crc32`` is their checksum as little-endian 32-bit integers. With ``fill_gaps``, the windows still open at the
    end of a task are compacted, which splits a few more documents and leaves one short sequence. ``by_word`` requires
    a tokenizer that drops whitespace.

    Null or empty text is encoded as just ``end_id``, and long text spans several sequences. Every row is packed,
    including duplicates and rows with a null id. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    vocabulary = read_vocabulary(tokenizer)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(vocabulary, by_word)
        packer = SumOfSquaresPacker(capacity)
        eos = np.array([end_id], ID_TYPE)
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], _ENCODE_BATCH_SIZE)
        ):
            windows = []
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), encoder(rows["text"])):
                windows += packer.add(
                    Piece(doc_id, len(ids) + 1, 0, np.concatenate((ids, eos)))
                )
            if packer.counts.sum() > _MAX_OPEN_WINDOWS:
                windows += packer.close(fill_gaps)
            yield from _to_piece_batches(zip(windows, sequence_ids))
        yield from _to_piece_batches(zip(packer.close(fill_gaps), sequence_ids))
        # Python workers are reused across tasks, and Arrow would otherwise retain freed memory during later jobs.
        del encoder
        pa.default_memory_pool().release_unused()

    return (
        docs.select(row_key().alias("key"), "doc_id", sanitize_text().alias("text"))
        .repartition("key", F.spark_partition_id())
        .sortWithinPartitions("key")
        .drop("key")
        .mapInArrow(
            pack_partition,
            ", ".join([*(f"{name} long" for name in PIECE_COLUMNS), "ids array<int>"]),
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Aggregate :func:`pack_documents` output to one row per sequence: ``n_tokens``, piece ``offsets``, ``input_ids``.

    Sequences are padded to ``capacity``, unless their length is a power of two.
    """
    pad_length_expr = f"if(bit_count(size(ids)) = 1, 0, {capacity} - size(ids))"
    return (
        pieces.groupBy("sequence_id")
        .agg(*alias_columns(pieces="sort_array(collect_list(struct(offset, ids)))"))
        .select(
            "sequence_id",
            F.col("pieces.offset").alias("offsets"),
            F.flatten("pieces.ids").alias("ids"),
        )
        .selectExpr(
            "sequence_id",
            "size(ids) AS n_tokens",
            "offsets",
            f"ids || array_repeat({pad_id}, {pad_length_expr}) AS input_ids",
        )
    )


def _to_piece_batches(
    sequences: Iterable[tuple[Window, int]],
) -> Iterator[pa.RecordBatch]:
    rows, ids = [], []
    for window, sequence_id in sequences:
        offset = 0
        for doc_id, doc_tokens, start, piece_ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(piece_ids),
                    zlib.crc32(piece_ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            ids.append(piece_ids)
            offset += len(piece_ids)
    if rows:
        columns = {
            name: pa.array(values, pa.int64())
            for name, values in zip(PIECE_COLUMNS, zip(*rows))
        }
        columns["ids"] = list_array(
            columns["length"].to_numpy(), np.concatenate(ids).astype(np.int32)
        )
        yield pa.record_batch(columns)
