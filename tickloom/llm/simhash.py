"""Near-duplicate detection with SimHash fingerprints, bucketed by locality-sensitive Golay keys.

Fingerprints are deduplicated before keys are generated. Candidate pairs in a bucket are verified by Hamming
distance, and each task emits only a spanning forest of its matches, never all pairs. A skewed bucket is split into
blocks, and each pair of blocks forms a separate tile, so that no match is lost and no task gets an unbounded group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.llm.arrays import find_runs
from tickloom.llm.batches import map_texts, rebatch_by_key
from tickloom.llm.corpus import to_keyed_rows, row_key, sanitize_text
from tickloom.llm.golay import GolayKeys
from tickloom.operators.graphs import connected_components
from tickloom.sources.scratch import Materializer, store, workspace

SHINGLE_SEED = 42

# Above this many fingerprints, a typical bucket with two-segment keys exceeds the block size.
_SHORT_KEY_THRESHOLD = 1 << 28


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters: ``shingle_words`` words per shingle, matching up to a Hamming distance of ``max_distance``.

    ``key_segments`` (see :class:`GolayKeys`) and ``block_size``, the fingerprints per block of a skewed bucket,
    affect performance but never the result. By default the key length is chosen from the number of fingerprints.
    """

    shingle_words: int = 4
    max_distance: int = 4
    key_segments: int | None = None
    block_size: int = 1024


def simhash(text: Column, shingle_words: int = SimHashSettings.shingle_words) -> Column:
    """Compute a text's 64-bit fingerprint, where each bit is the majority vote over its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words is a single shingle,
    and a text with no words has fingerprint zero. Tied bits are zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprint_bits = np.zeros((len(texts), 64), bool)
        for row_bits, data in zip(
            fingerprint_bits, texts.cast(pa.binary()).to_pylist()
        ):
            if words := data.lower().split():
                shingles = map(
                    b" ".join,
                    zip(
                        *(
                            words[start:]
                            for start in range(min(shingle_words, len(words)))
                        )
                    ),
                )
                hashes = np.fromiter(
                    map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
                    np.uint64,
                )
                hash_bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
                row_bits[:] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
        return pa.array(np.packbits(fingerprint_bits).view(np.int64))

    return map_texts(text, lambda: compute_fingerprints, "long")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved. A row
    with a null id can connect other rows but never supplies the group's id, so a group with only null ids has a null
    ``component_id``. Texts are never truncated, and empty input returns no rows.
    """
    fingerprints, groups = _group_fingerprints(docs, settings)
    return fingerprints.join(groups, "fingerprint").selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group: the first by id (nulls last), then by key."""
    _, groups = _group_fingerprints(docs, settings)
    tiebreakers = [
        F.col("row")[name]
        for name, dtype in docs.dtypes
        if name != "text" and dtype in ("string", "bigint", "int")
    ]
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("key", *tiebreakers)
    )
    return (
        to_keyed_rows(docs)
        .withColumn("copy_number", row_number)
        .filter("copy_number = 1")
        .join(groups.filter("leads").select("leader.key"), "key", "left_semi")
        .select("row.*")
    )


def _group_fingerprints(
    docs: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and the group assignment of each distinct fingerprint.

    ``leader`` is the group's representative row, and ``leads`` is true for that row's fingerprint.
    """
    fingerprint_col = simhash(sanitize_text(), settings.shingle_words)
    fingerprints = store(
        docs.select(
            "doc_id", row_key().alias("key"), fingerprint_col.alias("fingerprint")
        )
    )
    with workspace(docs.sparkSession, "simhash") as materialize:
        first_row_expr = "min(struct(doc_id IS NULL AS unnamed, doc_id, key))"
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(
                *alias_columns(first=first_row_expr)
            )
        )
        components = connected_components(
            _build_edges(nodes.select("fingerprint"), settings, materialize),
            materialize,
        )
        connected_nodes = materialize(
            nodes.join(components.toDF("fingerprint", "component"), "fingerprint")
        )
        representatives = materialize(
            connected_nodes.groupBy("component").agg(
                *alias_columns(leader="min(first)")
            )
        )
        groups = nodes.join(
            connected_nodes.drop("first").join(representatives, "component"),
            "fingerprint",
            "left",
        )
        return fingerprints, store(
            groups.selectExpr(
                "fingerprint",
                "nvl(leader, first) AS leader",
                "nvl(leader, first) = first AS leads",
            )
        )


def _build_edges(
    fingerprints: DataFrame, settings: SimHashSettings, materialize: Materializer
) -> DataFrame:
    """Build a symmetric edge list with the same connected components as the full set of near-duplicate pairs."""
    key_segments = settings.key_segments or (
        2 if fingerprints.count() <= _SHORT_KEY_THRESHOLD else 3
    )
    golay_keys = GolayKeys(settings.max_distance, key_segments)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(golay_keys(batch["fingerprint"].to_numpy())),
                names=["bucket", "fingerprint"],
            )

    bucketed = fingerprints.mapInArrow(assign_buckets, "bucket long, fingerprint long")
    skewed_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(*alias_columns(blocks=f"ceil(count(*) / {settings.block_size})"))
        .filter("blocks > 1")
    )
    return materialize(
        bucketed.join(skewed_buckets, "bucket", "left")
        .selectExpr(
            "bucket",
            "fingerprint",
            "pmod(xxhash64(fingerprint), nvl(blocks, 1)) AS block",
            "explode(sequence(0, nvl(blocks, 1) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "fingerprint",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(
            partial(_verify_tiles, max_distance=settings.max_distance),
            "member long, root long",
        )
        .distinct()
        .selectExpr("stack(2, member, root, root, member) AS (node, neighbour)")
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check pairwise Hamming distances within each tile, and map each matched fingerprint to its component root."""
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        starts, sizes = find_runs(batch["tile"].to_numpy())
        rows = np.arange(len(fingerprints))
        tile_ends = (starts + sizes).repeat(sizes)
        roots = np.arange(len(nodes))
        for offset in range(1, sizes.max()):
            rows = rows[rows + offset < tile_ends[rows]]
            matched_rows = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
                <= max_distance
            ]
            roots = _union_components(
                roots, node_indices[matched_rows], node_indices[matched_rows + offset]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"member": nodes[has_parent], "root": nodes[roots[has_parent]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (``left``, ``right``) pair with union-find, and return every node's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
