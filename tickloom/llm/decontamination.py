"""Detect benchmark items in documents, including reformatted, misspelled or partially quoted copies.

Texts are lowercased, and each run of whitespace and punctuation is collapsed to one separator. Items are split into
overlapping passages, and a passage matches if a document contains it within a maximum edit distance.

By the q-gram lemma, a passage of ``m`` characters found with ``k`` edits shares at least ``m + 1 - (k + 1) q``
q-grams with the document, all on ``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in overlapping
bands of diagonals (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a
given length", 2006), and only the bands that reach this threshold are aligned. The filter has no false negatives.

The passage index is shipped to the executors, so the search does not shuffle document texts. A large benchmark is
searched in blocks of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.llm.arrays import slice_by_size, concat_ranges, find_runs, window_hashes
from tickloom.llm.batches import chunk_slices
from tickloom.llm.characters import SEPARATOR, CaseFolder, to_code_points
from tickloom.llm.corpus import to_keyed_rows, row_key, sanitize_text
from tickloom.sources.scratch import store

_MATCH_SCHEMA = "key binary, item_id long, item_start int, edits int, end int"
_FILTER_BITS = 22
_HIT_BATCH_SIZE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 1 << 12
_SEARCH_BATCH_SIZE = 1 << 19
_BLOCK_BUCKETS = 1 << 16


@dataclass(frozen=True)
class MatchSettings:
    """Settings for fuzzy passage matching.

    Each item yields a passage of ``passage_chars`` every ``stride`` characters, plus one at its end. A shorter item is
    a single passage, and items under ``min_chars`` are skipped because they could match by chance. A match allows up
    to ``error_rate`` edits per character, and fewer than one edit per ``q`` characters. Each index block holds about
    ``block_chars`` characters of items.
    """

    passage_chars: int = 80
    stride: int = 20
    min_chars: int = 32
    error_rate: float = 0.075
    q: int = 10
    block_chars: int = 1 << 20

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and self.stride >= 1
            and self.error_rate >= 0
        ):
            raise ValueError(
                "Settings need 1 <= q <= min_chars <= passage_chars, a stride and an error rate"
            )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``matches`` sorted by item id for each input row.

    ``benchmark`` must have ``item_id`` and ``text``. Each match holds the ``item_id``, the number of matched
    ``passages``, their minimum ``edits``, and ``first_end``, the earliest end offset in the document, in code points.

    Null and empty documents or items never match, and texts are not truncated. Duplicate documents and null ids each
    keep their own row; items with the same id, including null, are treated as one item. An empty benchmark flags no
    documents, and an empty input returns no rows.
    """
    matches = store(
        _find_passage_matches(docs, benchmark, settings)
        .groupBy("key", "item_id")
        .agg(
            *alias_columns(
                passages="count(DISTINCT item_start)",
                edits="min(edits)",
                first_end="min(end)",
            )
        )
        .groupBy("key")
        .agg(
            *alias_columns(
                matches="sort_array(collect_list(struct(item_id, passages, edits, first_end)))"
            )
        )
    )
    return (
        docs.select("doc_id", row_key().alias("key"))
        .join(matches, "key", "left")
        .selectExpr(
            "doc_id",
            "matches IS NOT NULL AS contaminated",
            "coalesce(matches, array()) AS matches",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the documents that :func:`detect_contamination` would flag and return the rest unchanged."""
    contaminated_keys = store(
        _find_passage_matches(docs, benchmark, settings).select("key").distinct()
    )
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )


def _find_passage_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return all verified passage matches, scanning the documents once per benchmark block."""
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    case_folder = CaseFolder()
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(_BLOCK_BUCKETS))
    bucket_sizes = sorted(
        items.groupBy(bucket).agg(F.sum(F.length("text") + 1)).collect()
    ) or [(0, 0)]
    block_matches = []
    for block in slice_by_size(
        np.array([size for _, size in bucket_sizes]), settings.block_chars
    ):
        block_items = items.filter(
            bucket.between(bucket_sizes[block][0][0], bucket_sizes[block][-1][0])
        ).toArrow()
        block_matches.append(
            texts.mapInArrow(
                PassageIndex(block_items, settings, case_folder).search, _MATCH_SCHEMA
            )
        )
    return reduce(DataFrame.unionByName, block_matches)


class PassageIndex:
    """An inverted index from q-grams to benchmark passages, sorted by q-gram hash."""

    def __init__(
        self, items: pa.Table, settings: MatchSettings, case_folder: CaseFolder
    ):
        self.q, self.fold = settings.q, case_folder
        self.letters, offsets, _ = self._normalise(items["text"])
        # Exclude the trailing separator that follows every non-empty normalised item.
        item_chars = np.diff(offsets) - 1
        last_start = (item_chars - settings.passage_chars).clip(0)
        n_passages = np.where(
            item_chars >= settings.min_chars, -(-last_start // settings.stride) + 1, 0
        )
        item_idx = np.arange(len(items)).repeat(n_passages)

        self.item_id = items["item_id"].take(item_idx).combine_chunks()
        self.item_start = np.minimum(
            concat_ranges(0, n_passages) * settings.stride, last_start[item_idx]
        )
        self.start = offsets[item_idx] + self.item_start
        self.length = np.minimum(item_chars[item_idx], settings.passage_chars)
        self.budget = np.minimum(
            (self.length * settings.error_rate).astype(np.int64),
            self.length // self.q - 1,
        )
        self.needed = self.length + 1 - (self.budget + 1) * self.q
        self.slack = int(self.budget.max(initial=0))
        self.longest = settings.passage_chars

        n_grams = self.length - self.q + 1
        hashes = window_hashes(self.letters, self.q)[concat_ranges(self.start, n_grams)]
        order = hashes.argsort()
        self.gram_passage = np.arange(len(item_idx), dtype=np.int32).repeat(n_grams)[
            order
        ]
        self.gram_offset = concat_ranges(0, n_grams).astype(np.int32)[order]
        self.first_gram, self.n_grams = find_runs(hashes[order])
        self.hashes = hashes[order][self.first_gram]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._filter_slots(self.hashes)] = True

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified matches for batches with ``key`` and ``text`` columns."""
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], _SEARCH_BATCH_SIZE)
        ):
            chars, offsets, to_source_offset = self._normalise(docs["text"])
            for candidates in self._regions(chars, offsets):
                for start in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                    doc_idx, passage_idx, diagonal = candidates[
                        :, start : start + _ALIGNMENT_BATCH_SIZE
                    ]
                    edits, last_pos = self._align(
                        chars,
                        offsets[doc_idx],
                        offsets[doc_idx + 1] - 1,
                        passage_idx,
                        diagonal,
                    )
                    matches = {
                        "key": docs["key"].take(doc_idx),
                        "item_id": self.item_id.take(passage_idx),
                        "item_start": self.item_start[passage_idx].astype(np.int32),
                        "edits": edits,
                        "end": (to_source_offset(doc_idx, last_pos) + 1).astype(
                            np.int32
                        ),
                    }
                    yield pa.record_batch(matches).filter(
                        edits <= self.budget[passage_idx]
                    )

    def _normalise(self, texts: pa.Array):
        """Return concatenated case-folded texts, their offsets, and a function mapping positions to source offsets."""
        code_points, offsets = to_code_points(texts)
        folded = self.fold(code_points)
        is_word_char = folded != SEPARATOR
        source_idx = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
        return (
            folded[source_idx],
            source_idx.searchsorted(offsets),
            lambda text_idx, pos: source_idx[pos] - offsets[text_idx],
        )

    @staticmethod
    def _filter_slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def _regions(self, chars: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the document index, passage index and lowest diagonal of bands that meet the q-gram threshold.

        A band spans two adjacent cells of ``slack + 1`` diagonals, so consecutive bands overlap by half.
        """
        hashes = window_hashes(chars, self.q)
        positions = np.flatnonzero(self.filter.take(self._filter_slots(hashes)))
        gram_idx = self.hashes[:-1].searchsorted(hashes[positions])
        is_hit = self.hashes[gram_idx] == hashes[positions]
        positions = positions[is_hit]
        gram_idx = gram_idx[is_hit]

        cell_width = self.slack + 1
        shape = (
            len(offsets),
            len(self.start),
            (len(chars) + self.longest) // cell_width + 2,
        )
        for chunk in slice_by_size(self.n_grams[gram_idx], _HIT_BATCH_SIZE):
            # Extend the chunk to fully cover any match that starts inside it.
            window = slice(
                chunk.start,
                positions.searchsorted(
                    positions[chunk][-1] + self.longest + self.slack
                ),
            )
            n_hits = self.n_grams[gram_idx[window]]
            hits = concat_ranges(self.first_gram[gram_idx[window]], n_hits)
            doc_idx = (offsets.searchsorted(positions[window], "right") - 1).repeat(
                n_hits
            )
            cell = (
                positions[window].repeat(n_hits) - self.gram_offset[hits] + self.longest
            ) // cell_width
            cell_keys, counts = np.unique(
                (doc_idx * shape[1] + self.gram_passage[hits]) * shape[2] + cell,
                return_counts=True,
            )
            counts[:-1] += counts[1:] * (np.diff(cell_keys) == 1)
            doc_idx, passage_idx, cell = np.unravel_index(cell_keys, shape)
            yield np.stack((doc_idx, passage_idx, cell * cell_width - self.longest))[
                :, counts >= self.needed[passage_idx]
            ]

    def _align(
        self,
        chars: np.ndarray,
        doc_start: np.ndarray,
        doc_end: np.ndarray,
        passage_idx: np.ndarray,
        diagonal: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's minimum edit distance and match end within its band, widened by the edit budget."""
        band = np.arange(4 * self.slack + 2, dtype=np.int32)[:, None]
        positions = diagonal - self.slack + np.arange(len(band) + self.longest)[:, None]
        in_bounds = (doc_start <= positions) & (positions < doc_end)
        text = np.where(
            in_bounds, chars.take(positions, mode="clip").view(np.int32), -1
        )
        pattern = self.letters.take(
            self.start[passage_idx] + np.arange(self.longest)[:, None], mode="clip"
        ).view(np.int32)
        length = self.length[passage_idx]
        cost = np.zeros((len(band), len(passage_idx)), np.int32)
        for row in range(length.max()):
            next_cost = cost + (text[row : row + len(band)] != pattern[row])
            np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
            cost = np.where(
                row < length, np.minimum.accumulate(next_cost - band) + band, cost
            )
        return cost.min(axis=0), (positions[0] + cost.argmin(axis=0) + length - 1).clip(
            doc_start, doc_end - 1
        )
