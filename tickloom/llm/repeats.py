"""Exact substring deduplication with suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Every byte of a window that also occurs elsewhere in the corpus is
removed. A single task cannot sort the suffixes of a whole corpus, so the work is sharded:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings, so equal windows have equal
   anchors. Consecutive windows with the same anchor form a *fragment*. At first, only fragment locations and hashes
   are shuffled.
2. An anchor that occurs once cannot be part of a repeat. For the others, each distinct fragment is fetched once,
   with its occurrence count, and the fragments that share an anchor form a shard.
3. Each shard gets a suffix array, in which equal windows are adjacent; adjacent windows are compared byte by byte.

An oversized shard, such as at the edge of a passage that many texts share, is split recursively with longer anchors.
The last level uses the whole window as its anchor, so shard size is bounded however often a passage repeats.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.llm.arrays import (
    slice_by_size,
    concat_ranges,
    find_runs,
    segments_from_boundaries,
    window_hashes,
    window_minima,
)
from tickloom.llm.batches import chunk_slices, flatten_bytes, rebatch_by_key
from tickloom.llm.corpus import to_keyed_rows, row_key, sanitize_text
from tickloom.llm.suffix_array import build_suffix_arrays
from tickloom.sources.scratch import Materializer, store, workspace

MIN_BYTES = 400
SHARD_BYTES = 4096

_SORT_BATCH_SIZE = 1 << 19
_COMPARE_BATCH_SIZE = 1 << 11


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return the ``key`` and maximal repeated byte ``spans`` (end-exclusive) of each document with repeats."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(
        row_key().alias("key"),
        sanitize_text().cast("binary").alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )
    anchor_lengths = sorted(
        {max(min_bytes // 2, 1), min_bytes - min_bytes // 16, min_bytes}
    )
    with workspace(docs.sparkSession, "repeats") as materialize:
        return store(
            _find_repeated_windows(
                texts, min_bytes, anchor_lengths, shard_bytes, materialize
            )
            .groupBy("key")
            .agg(
                *alias_columns(
                    runs=f"sort_array(collect_set(struct(first AS start, last + {min_bytes} AS end)))"
                )
            )
            .selectExpr(
                "key",
                "filter(runs, (run, i) -> i = 0 OR get(runs, i - 1).end < run.start).start AS start",
                "filter(runs, (run, i) -> i = size(runs) - 1 OR run.end < get(runs, i + 1).start).end AS end",
            )
            .select("key", F.arrays_zip("start", "end").alias("spans"))
        )


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` and the remaining bytes (``kept``) for every row.

    All occurrences of a repeat are removed, including overlapping ones and those within one document. Null text is
    treated as empty, and text shorter than ``min_bytes`` is kept. Duplicate rows count as repeats of each other; null
    or duplicate ids do not affect the result. Texts of any length are split into fragments, and empty input returns
    no rows.
    """
    return _remove_spans(
        docs, find_repeated_spans(docs, min_bytes, shard_bytes), whole_characters=False
    ).selectExpr(
        "row.doc_id", "bigint(length(data)) AS n_bytes", "spans", "binary(kept) AS kept"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document, updating ``n_chars`` if the column exists.

    Characters only partially covered by a span are kept, so texts remain valid UTF-8. Documents that lose all their
    text are dropped; documents without repeats are unchanged, even if their text is null or empty.
    """
    deduplicated = _remove_spans(
        docs, find_repeated_spans(docs, min_bytes, shard_bytes), whole_characters=True
    )
    updated_row = F.col("row").withField("text", F.col("kept"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept").cast(docs.schema["n_chars"].dataType)
        )
    return (
        deduplicated.filter(
            "size(spans) != 1 OR get(spans, 0).end - get(spans, 0).start < length(data)"
        )
        .select(
            F.when(F.size("spans") > 0, updated_row)
            .otherwise(F.col("row"))
            .alias("row")
        )
        .select("row.*")
    )


def _remove_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    """Return each ``row`` with its text bytes (``data``), its ``spans`` and the text outside them (``kept``)."""
    spans_expr = "coalesce(spans, array())"
    if whole_characters:

        def align_to_char(offset: str, sign: str) -> str:
            is_continuation_byte = (
                f"substring(data, {offset} {sign} step + 1, 1) BETWEEN X'80' AND X'BF'"
            )
            return f"{offset} {sign} filter(array(0, 1, 2, 3), step -> NOT {is_continuation_byte})[0]"

        aligned_span_expr = f"struct({align_to_char('span.start', '+')} AS start, {align_to_char('span.end', '-')} AS end)"
        spans_expr = f"filter(transform({spans_expr}, span -> {aligned_span_expr}), span -> span.start < span.end)"
    gaps_expr = """zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(data)),
                       (start, end) -> string(substring(data, start + 1, end - start)))"""
    return (
        to_keyed_rows(docs)
        .join(spans, "key", "left")
        .withColumn("data", sanitize_text("row.text").cast("binary"))
        .withColumn("spans", F.expr(spans_expr))
        .withColumn("kept", F.expr(f"concat_ws('', {gaps_expr})"))
    )


def _find_repeated_windows(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return each run of repeated windows as its text's ``key`` and its ``first`` and ``last`` start offsets."""
    anchor_length, *remaining_lengths = anchor_lengths
    fragments = materialize(
        texts.mapInArrow(
            partial(_split_into_fragments, window=window, anchor_length=anchor_length),
            "key binary, copies long, start int, length int, anchor long, recurs boolean, digest binary",
        )
    )
    # Materialize aggregates before joining them back; otherwise Spark cannot split a skewed join.
    shared_anchors = materialize(
        fragments.groupBy("anchor")
        .agg(*alias_columns(shared="sum(copies) > 1 OR bool_or(recurs)"))
        .filter("shared")
    )
    candidates = materialize(fragments.join(shared_anchors, "anchor", "left_semi"))
    distinct_fragments = materialize(
        candidates.groupBy("anchor", "digest", "length").agg(
            *alias_columns(copies="sum(copies)", place="min(struct(key, start))")
        )
    )
    shard_sizes = materialize(
        distinct_fragments.groupBy("anchor").agg(
            *alias_columns(shard_size="sum(length)")
        )
    )
    shard_fragments = distinct_fragments.join(
        shard_sizes.filter(F.col("shard_size") > window), "anchor"
    )
    shards = materialize(
        shard_fragments.join(
            texts.select("key", "data").dropDuplicates(["key"]),
            F.col("place.key") == F.col("key"),
        ).selectExpr(
            "digest AS key",
            "substring(data, place.start + 1, length) data",
            "copies",
            "anchor",
            "shard_size",
        )
    )

    is_oversized = (
        F.col("shard_size") > shard_bytes if remaining_lengths else F.lit(False)
    )
    # A single-window shard has only one suffix to sort, so its bytes are never fetched.
    singleton_shards = distinct_fragments.join(
        shard_sizes.filter(F.col("shard_size") == window), "anchor"
    ).filter("copies > 1")
    matches = materialize(
        shards.filter(~is_oversized)
        .repartition("anchor")
        .sortWithinPartitions("shard_size", "anchor")
        .mapInArrow(
            partial(_search_shards, window=window), "key binary, first int, last int"
        )
        .union(singleton_shards.selectExpr("digest", "0", "0"))
    )
    if not (
        oversized := shards.filter(is_oversized).select("key", "data", "copies")
    ).isEmpty():
        matches = matches.unionByName(
            _find_repeated_windows(
                oversized, window, remaining_lengths, shard_bytes, materialize
            )
        )
    return candidates.join(
        matches.withColumnRenamed("key", "digest"), "digest"
    ).selectExpr("key", "start + first AS first", "start + last AS last")


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments. ``recurs`` flags those that contain their anchor twice and may repeat internally."""
    hashes_per_window = window - anchor_length + 1
    for texts in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["data"])
    ):
        data, offsets = flatten_bytes(texts["data"])
        if len(data) < window:
            continue
        hashes = window_hashes(data, anchor_length)
        anchors = window_minima(hashes, hashes_per_window)
        anchor_changed = anchors[1:] != anchors[:-1]
        recurring_positions = np.flatnonzero(
            (hashes[: len(anchor_changed)] == anchors[:-1]) & ~anchor_changed
        )

        text_bounds = np.concatenate((offsets, offsets - window + 1)).clip(
            0, len(anchors)
        )
        run_bounds = np.union1d(np.flatnonzero(anchor_changed) + 1, text_bounds)
        # Periodic text can keep the same anchor indefinitely, so split long runs as well.
        fragments_per_run = -(-np.diff(run_bounds) // hashes_per_window)
        starts = run_bounds[:-1].repeat(
            fragments_per_run
        ) + hashes_per_window * concat_ranges(0, fragments_per_run)
        stops = np.minimum(
            starts + hashes_per_window, run_bounds[1:].repeat(fragments_per_run)
        )
        text_indices = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + window <= offsets[text_indices + 1]
        starts, stops, text_indices = (
            starts[in_bounds],
            stops[in_bounds],
            text_indices[in_bounds],
        )

        view, ends = memoryview(data), stops + window - 1
        digests = [
            xxhash.xxh3_128_digest(view[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "key": texts["key"].take(text_indices),
                "copies": texts["copies"].take(text_indices),
                "start": (starts - offsets[text_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
                "recurs": recurring_positions.searchsorted(starts)
                < recurring_positions.searchsorted(stops - 1),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in batches of shards. Shards arrive ordered by size, so a batch's sorts finish together."""
    for batch in rebatch_by_key(batches, "anchor"):
        shard_starts, fragment_counts = find_runs(batch["anchor"].to_numpy())
        shard_sizes = batch["shard_size"].to_numpy()[shard_starts]
        for shard_slice in slice_by_size(shard_sizes, _SORT_BATCH_SIZE):
            fragments = batch.slice(
                shard_starts[shard_slice.start], fragment_counts[shard_slice].sum()
            )
            data, offsets = flatten_bytes(fragments["data"])
            n_windows = np.diff(offsets) - window + 1
            copy_counts = np.zeros(len(data), np.int64)
            copy_counts[concat_ranges(offsets[:-1], n_windows)] = (
                fragments["copies"].to_numpy().repeat(n_windows)
            )

            repeated_starts = _find_repeated_starts(
                data, shard_sizes[shard_slice], copy_counts, window
            )
            if len(repeated_starts):
                fragment_indices = offsets.searchsorted(repeated_starts, "right") - 1
                starts, lengths = segments_from_boundaries(
                    (np.diff(repeated_starts) > 1) | (np.diff(fragment_indices) > 0)
                )
                first = (repeated_starts - offsets[fragment_indices])[starts].astype(
                    np.int32
                )
                last = first + lengths.astype(np.int32) - 1
                yield pa.record_batch(
                    {
                        "key": fragments["key"].take(fragment_indices[starts]),
                        "first": first,
                        "last": last,
                    }
                )


def _find_repeated_starts(
    data: np.ndarray, shard_sizes: np.ndarray, copy_counts: np.ndarray, window: int
) -> np.ndarray:
    """Return the sorted start offsets of windows that occur more than once, weighting positions by ``copy_counts``."""
    suffixes = build_suffix_arrays(data, shard_sizes)
    suffixes = suffixes[copy_counts[suffixes] > 0]
    windows = sliding_window_view(data, window)
    differs_from_next = np.empty(len(suffixes) - 1, bool)
    for start in range(0, len(differs_from_next), _COMPARE_BATCH_SIZE):
        sorted_windows = windows[suffixes[start : start + _COMPARE_BATCH_SIZE + 1]]
        differs_from_next[start : start + _COMPARE_BATCH_SIZE] = (
            sorted_windows[1:] != sorted_windows[:-1]
        ).any(axis=1)
    starts, lengths = segments_from_boundaries(differs_from_next)
    occurrences = np.add.reduceat(copy_counts[suffixes], starts).repeat(lengths)
    return np.sort(suffixes[occurrences > 1])
