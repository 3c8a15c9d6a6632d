"""Score documents with a hashed maximum-entropy language model.

Text is tokenized by lowercasing A to Z, splitting on ASCII whitespace and appending an end token. The model predicts
each token's *slot* (output class) from n-gram and skip-gram features of the preceding tokens. The most frequent words
get dedicated slots. All other words are hashed into the remaining slots and share each slot's probability according
to their counts, so the softmax size is independent of the vocabulary size.

Exact counts for all words are stored in a table. A bounded set of the most frequent words (the head) is sent to each
task, and rarer words are looked up with a join, so frequent words cannot skew the join key. Training uses iterative
parameter mixing (McDonald, Hall and Mann, 2010): each task runs gradient descent on its partition, and the weight
updates are shuffled and averaged.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from tickloom.llm.batches import (
    Kernel,
    chunk_slices,
    flatten_bytes,
    list_array,
    map_texts,
    lookup_indices,
    struct_array,
)
from tickloom.llm.corpus import sanitize_text
from tickloom.llm.maxent import ClassFactoredSoftmax
from tickloom.sources.scratch import store, workspace

# Words never contain spaces, so a space is a safe end-of-text marker.
END_TOKEN = " "

# Matches Spark's xxhash64 seed so that Python and SQL assign each word the same slot.
_HASH_SEED = 42
_MAX_HEAD_WORD_LENGTH = 64
_CHUNK_BYTES = 4 << 20
_BATCH_TOKENS = 2048
_BLOCK_ROWS = 64


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    Each entry in ``features`` lists the distances of the preceding tokens it combines. The defaults are a bigram, a
    trigram and a skip-gram. The model has ``branching ** levels`` slots and ``2 ** table_bits`` weight rows. At most
    ``head_words`` word counts are sent to each task. Each training document is used once, in one of ``mixes`` rounds.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    branching: int = 16
    levels: int = 3
    table_bits: int = 18
    head_words: int = 1 << 18
    mixes: int = 2
    learning_rate: float = 0.3

    @property
    def slots(self) -> int:
        return self.branching**self.levels


class _Tokens:
    """Dictionary-encoded tokens: ``index`` points into the distinct ``words``; ``lengths`` counts tokens per text."""

    def __init__(self, texts: pa.Array):
        split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = split_texts.flatten()
        offsets = split_texts.offsets.to_numpy()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = (
            words if is_word.all() else words.filter(is_word)
        ).dictionary_encode()
        word_offsets = offsets - np.flatnonzero(~is_word).searchsorted(offsets)
        self.words = pa.concat_arrays(
            [encoded.dictionary.cast(pa.string()), pa.array([END_TOKEN])]
        )
        self.index = np.insert(
            encoded.indices.to_numpy(), word_offsets[1:], len(self.words) - 1
        )
        self.lengths = np.diff(word_offsets) + 1

    def earlier(self, word_values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value of the word ``distance`` positions before each token in the same text, or zero if none."""
        values = word_values.take(np.roll(self.index, distance))
        values[
            concat_ranges(
                lengths_to_offsets(self.lengths)[:-1], self.lengths.clip(0, distance)
            )
        ] = 0
        return values

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(_HASH_SEED)), np.uint64, len(words)
    )


@dataclass(frozen=True)
class Predictor:
    """Model state sent to each task. Its size is bounded by the settings, regardless of corpus size.

    ``head`` lists the frequent words by descending count, and the first ``own_slots`` of them have dedicated slots.
    ``mass`` holds each slot's add-one smoothed count, with one extra count per shared slot for unseen words.
    ``weights`` and weight updates are serialized in half precision.
    """

    settings: ModelSettings
    head: pa.Array
    head_counts: np.ndarray
    own_slots: int
    mass: np.ndarray
    weights: np.ndarray
    uses: np.ndarray

    def scorer(self) -> Kernel:
        """Build a scoring kernel, unpacking the weights once per task."""
        return partial(self._score, self._softmax())

    def _score(self, softmax: ClassFactoredSoftmax, texts: pa.Array) -> pa.Array:
        """Return each text's partial scores from head counts and features, plus the ``rare`` words to look up."""
        tokens = _Tokens(texts)
        ranks = lookup_indices(tokens.words, self.head)
        gain = np.empty(len(tokens.index))
        is_rare = (ranks < 0).take(tokens.index)
        for token_slice, features, slots in self._batches(tokens, ranks):
            gain[token_slice] = softmax.log_gain(features, slots)
        n_head_tokens = tokens.sum_by_text(~is_rare)
        return struct_array(
            n_tokens=tokens.lengths,
            n_known=n_head_tokens,
            log_counts=tokens.sum_by_text(
                np.log10(np.append(self.head_counts, 0)[ranks] + 1).take(tokens.index)
            ),
            gain=tokens.sum_by_text(gain) / math.log(10),
            rare=list_array(
                tokens.lengths - n_head_tokens, tokens.words.take(tokens.index[is_rare])
            ),
        )

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run gradient descent on one partition and yield updates for the weight blocks it used."""
        softmax = self._softmax()
        usage_counts = self.uses.astype(np.float64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES)
        ):
            tokens = _Tokens(texts)
            ranks = (
                pc.index_in(tokens.words, self.head[: self.own_slots])
                .fill_null(-1)
                .to_numpy()
            )
            for _, features, slots in self._batches(tokens, ranks):
                softmax.learn(
                    features, slots, usage_counts, self.settings.learning_rate
                )
        blocks = _pack_update_blocks(
            usage_counts - self.uses, softmax.weights - self.weights
        )
        yield _blocks_to_record_batch(
            {
                block_id: blocks[block_id]
                for block_id in np.flatnonzero(blocks["uses"].any(axis=1)).tolist()
            }
        )

    def _softmax(self) -> ClassFactoredSoftmax:
        return ClassFactoredSoftmax(self.mass, self.weights)

    def _batches(
        self, tokens: _Tokens, ranks: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (token slice, hashed features, target slots) batches, given each distinct word's rank or -1."""
        hashes = _hash_words(tokens.words)
        shared_slots = self.own_slots + hashes.view(np.int64) % (
            self.settings.slots - self.own_slots
        )
        slots = np.where((0 <= ranks) & (ranks < self.own_slots), ranks, shared_slots)
        lagged_hashes = {
            distance: tokens.earlier(hashes, distance)
            for distance in set().union(*self.settings.features)
        }
        for start in range(0, len(tokens.index), _BATCH_TOKENS):
            token_slice = slice(start, start + _BATCH_TOKENS)
            targets = slots.take(tokens.index[token_slice])
            features = np.empty((len(self.settings.features), len(targets)), np.int64)
            for feature_id, distances in enumerate(self.settings.features):
                feature_hash = np.uint64(feature_id + 1)
                for distance in distances:
                    feature_hash = mix64(
                        feature_hash + lagged_hashes[distance][token_slice]
                    )
                features[feature_id] = feature_hash >> np.uint64(32)
            yield token_slice, features, targets


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` has ``n_words`` rows, one per word, and its ``count`` column sums to ``n_tokens``."""

    counts: DataFrame
    n_tokens: int
    n_words: int
    predictor: Predictor


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model on every token in ``docs``. Null text is treated as empty, and rows are not deduplicated."""
    texts = docs.select(sanitize_text().alias("text"))
    counts = store(
        texts.mapInArrow(_count_words, "word string, n long")
        .groupBy("word")
        .agg(*alias_columns(count="sum(n)"))
    )
    # Safe to collect: n tokens produce at most sqrt(2n) distinct word counts.
    count_histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    cumulative_words = accumulate(n for _, n in count_histogram)
    count_cutoff = next(
        (
            count
            for (count, _), n in zip(count_histogram, cumulative_words)
            if n > settings.head_words
        ),
        0,
    )
    head = counts.filter(
        f"count > {count_cutoff} AND octet_length(word) <= {_MAX_HEAD_WORD_LENGTH}"
    ).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])

    predictor = _init_predictor(
        counts,
        head["word"].combine_chunks().cast(pa.string()),
        head["count"].to_numpy(),
        settings,
    )
    for round_id in range(settings.mixes):
        predictor = _train_and_average(
            predictor,
            texts.filter(F.pmod(F.xxhash64("text"), F.lit(settings.mixes)) == round_id),
        )
    n_tokens = sum(count * n for count, n in count_histogram)
    n_words = sum(n for _, n in count_histogram)
    return LanguageModel(counts, n_tokens, n_words, predictor)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``n_known`` counts the tokens seen in training. Both scores are log10 probabilities of the whole text:
    ``base_score`` uses only add-one smoothed unigram counts, while ``score`` uses the full model. ``perplexity`` is
    the model's per-token perplexity.

    Null or empty text is scored as a single end token. Null IDs and duplicate rows are preserved, and empty input
    returns no rows. A model trained on an empty corpus assigns equal probability to all slots.
    """
    schema = "n_tokens long, n_known long, log_counts double, gain double, rare array<string>"
    predictor = model.predictor
    scores_col = map_texts(sanitize_text(), predictor.scorer, schema, _CHUNK_BYTES)
    # Materialize the row IDs before using them as join keys so that task retries cannot change them.
    scored = store(
        docs.select("doc_id", scores_col.alias("found")).selectExpr(
            "monotonically_increasing_id() row", "doc_id", "found.*"
        )
    )
    rare_word_stats = (
        scored.selectExpr("row", "explode(rare) AS word")
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            *alias_columns(
                rare_known="count(*)", rare_log_counts="sum(log10(count + 1))"
            )
        )
    )
    log_counts_sql = "log_counts + nvl(rare_log_counts, 0)"
    log_mass = math.log10(predictor.mass.sum())
    return (
        scored.join(rare_word_stats, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + nvl(rare_known, 0) AS n_known",
            f"{log_counts_sql} - n_tokens * log10({model.n_tokens + model.n_words + 1}) AS base_score",
            f"{log_counts_sql} - n_tokens * {log_mass!r}D + gain AS score",
        )
        .withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], 2 * _CHUNK_BYTES)
    ):
        tokens = _Tokens(texts)
        yield pa.record_batch({"word": tokens.words, "n": np.bincount(tokens.index)})


def _init_predictor(
    counts: DataFrame, head: pa.Array, head_counts: np.ndarray, settings: ModelSettings
) -> Predictor:
    n_dedicated = min(len(head), settings.slots // 2)
    shared_mass = np.ones(settings.slots - n_dedicated)
    for slot, mass in (
        counts.groupBy(F.pmod(F.xxhash64("word"), len(shared_mass)))
        .agg(F.expr("sum(count + 1)"))
        .collect()
    ):
        shared_mass[slot] += mass
    np.subtract.at(
        shared_mass,
        _hash_words(head[:n_dedicated]).view(np.int64) % len(shared_mass),
        head_counts[:n_dedicated] + 1,
    )
    mass = np.concatenate((head_counts[:n_dedicated] + 1, shared_mass))
    n_rows = max(1 << settings.table_bits, _BLOCK_ROWS)
    weights = np.zeros((n_rows, settings.branching), np.float16)
    return Predictor(
        settings,
        head,
        head_counts,
        n_dedicated,
        mass,
        weights,
        np.zeros(n_rows, np.float32),
    )


def _train_and_average(predictor: Predictor, texts: DataFrame) -> Predictor:
    """Train on each partition independently, then apply the usage-weighted mean update to each weight row."""
    schema = "block long, values binary"
    updates = _pack_update_blocks(
        np.zeros_like(predictor.uses), np.zeros_like(predictor.weights)
    )
    block_dtype = updates.dtype

    def average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_usage = defaultdict(float)
        weighted_sums = defaultdict(float)
        for batch in batches:
            for block_id, block in zip(
                batch["block"].to_pylist(),
                flatten_bytes(batch["values"])[0].view(block_dtype),
            ):
                usage = block["uses"].astype(np.float64)[:, None]
                total_usage[block_id] += usage
                weighted_sums[block_id] += usage * block["change"]
        yield _blocks_to_record_batch(
            {
                block_id: _pack_update_blocks(
                    usage, weighted_sums[block_id] / usage.clip(1)
                )
                for block_id, usage in total_usage.items()
            }
        )

    with workspace(texts.sparkSession, "mixing") as materialize:
        mean_updates = materialize(
            texts.mapInArrow(predictor.descend, schema)
            .repartition("block")
            .mapInArrow(average_updates, schema)
        )
        for batch in mean_updates.toArrow().to_batches():
            updates[batch["block"].to_numpy()] = flatten_bytes(batch["values"])[0].view(
                block_dtype
            )
    weights = predictor.weights + updates["change"].reshape(predictor.weights.shape)
    return replace(
        predictor, weights=weights, uses=predictor.uses + updates["uses"].ravel()
    )


def _pack_update_blocks(usage_counts: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Pack per-row usage counts and weight deltas into blocks, each of which is shuffled as a single value."""
    block_dtype = np.dtype(
        [
            ("uses", np.float32, (_BLOCK_ROWS,)),
            ("change", np.float16, (_BLOCK_ROWS, deltas.shape[1])),
        ]
    )
    blocks = np.empty(len(usage_counts) // _BLOCK_ROWS, block_dtype)
    blocks["uses"], blocks["change"] = usage_counts.reshape(
        blocks["uses"].shape
    ), deltas.reshape(blocks["change"].shape)
    return blocks


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = pa.array((block.tobytes() for block in blocks.values()), pa.binary())
    return pa.record_batch(
        {"block": pa.array(list(blocks), pa.int64()), "values": values}
    )
