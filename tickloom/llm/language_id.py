"""Language identification with error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language is assigned a codeword, and each bit is predicted by a binary naive Bayes classifier over hashed n-grams
of UTF-8 bytes. Codewords are far apart in Hamming distance, so decoding tolerates a few bit errors. Decoding is
loss-weighted (Escalera, Pujol and Radeva, 2008): a text's distance from a codeword is the sum of the per-bit losses,
each weighted by that classifier's accuracy on the language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.llm.arrays import find_runs, window_hashes
from tickloom.llm.batches import (
    chunk_slices,
    flatten_bytes,
    list_array,
    map_texts,
    struct_array,
)
from tickloom.llm.corpus import sanitize_text
from tickloom.sources.scratch import workspace

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 4000
MIN_SCORE_GAP = 0.1
MAX_LANGUAGES = 512

NGRAM_BYTES = (2, 3, 4)
FEATURE_BITS = 17

_HAS_LETTER = r"text RLIKE '\\p{L}'"
_MAX_EXHAUSTIVE_LANGUAGES = 6
_SMOOTHING = 0.5 / (1 << FEATURE_BITS)
# Pseudocount added to each text's feature total to shrink the margins of very short texts towards zero.
_NEUTRAL_EVIDENCE = 10.0
_TYPICAL_MARGIN = 4.0
_SHARPNESS = 4.0
_SPACE = ord(" ")
_LETTERS = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword for each language, such that any two differ in more than half their bits.

    Small language sets use an exhaustive code with one bit per binary split. Larger sets use Hadamard matrix rows.
    """
    lang_idx = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, max(2**n_languages // 2, 2)) >> lang_idx
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & lang_idx
        ).astype(np.int64)
    return 2 * (bits & 1) - 1


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained model. ``weights`` has shape (bits, features) and ``reliability`` has shape (languages, bits)."""

    languages: list[str]
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the signed margin of each binary classifier for each text."""
        text_idx, feature_idx, values = _extract_features(texts)
        starts, _ = find_runs(text_idx)
        totals = np.stack(
            [
                np.add.reduceat(weights[feature_idx] * values, starts)
                for weights in self.weights
            ],
            axis=1,
        )
        return totals / (np.add.reduceat(values, starts) + _NEUTRAL_EVIDENCE)[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language scores as a softmax over negative loss-weighted codeword distances."""
        codewords = build_codewords(len(self.languages))
        distance = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (codewords == sign)).T
            for sign in (1, -1)
        )
        exp_scores = np.exp(
            _SHARPNESS
            * (distance.min(axis=1, keepdims=True, initial=np.inf) - distance)
        )
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def predict(self, text: Column, min_score_gap: float = MIN_SCORE_GAP) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``ambiguous``. ``text`` must be non-null."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            # Prepend two zero columns: one is the fallback if no language scores, the other guarantees a runner-up.
            scores = np.pad(
                self.decode(self.margins(texts)) * has_letter[:, None], ((0, 0), (2, 0))
            )
            runner_up, best = np.sort(scores, axis=1)[:, -2:].T
            labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1)
            )
            return struct_array(
                lang_pred=labels,
                score=best,
                ambiguous=(best == 0) | (best - runner_up < min_score_gap),
            )

        return map_texts(
            text,
            lambda: predict_batch,
            "lang_pred string, score double, ambiguous boolean",
            1 << 16,
        )


def train_language_classifier(
    docs: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageClassifier:
    """Train on ``text`` and ``lang``, hash-sampling up to about ``examples_per_language`` distinct texts per language.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the classifier has no languages.
    """
    labelled = docs.select("lang", sanitize_text().alias("text")).filter(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(lang for lang, _ in lang_counts)
    codewords = build_codewords(len(languages))
    if not languages:
        return LanguageClassifier(
            [],
            np.zeros((codewords.shape[1], 1 << FEATURE_BITS), np.float32),
            np.ones(codewords.shape),
        )

    sample_rates = F.lit(
        [examples_per_language / count for _, count in sorted(lang_counts)]
    )
    with workspace(docs.sparkSession, "language") as checkpoint:
        examples = checkpoint(
            labelled.select(
                (F.array_position(F.lit(languages), F.col("lang")) - 1).alias(
                    "language"
                ),
                "text",
            )
            .filter(
                F.pmod(F.xxhash64("text"), F.lit(1 << 50))
                < sample_rates[F.col("language")] * (1 << 50)
            )
            .distinct()
        )
        classifier = LanguageClassifier(
            languages,
            _fit_bit_classifiers(examples, codewords),
            np.ones(codewords.shape),
        )
        return _calibrate(classifier, examples, codewords)


def identify_languages(
    docs: DataFrame,
    classifier: LanguageClassifier,
    min_score_gap: float = MIN_SCORE_GAP,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and an ``ambiguous`` flag for each input row.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``; ties go to the language that
    sorts first. If a text is null or has no letters, or the classifier has no languages, the result is ``und``,
    ambiguous, with a score of 0. Texts are not truncated. Rows are processed independently, so null ids and duplicates
    are preserved, and an empty input returns no rows.
    """
    return docs.select(
        "doc_id", classifier.predict(sanitize_text(), min_score_gap).alias("found")
    ).select("doc_id", "found.*")


def filter_languages(
    docs: DataFrame,
    classifier: LanguageClassifier,
    languages: list[str] | None = None,
    min_score_gap: float = MIN_SCORE_GAP,
) -> DataFrame:
    """Keep documents that :func:`identify_languages` unambiguously assigns to one of ``languages`` (default: any).

    If the classifier has no languages and ``languages`` is not set, only texts without letters are dropped.
    """
    if languages is None and not classifier.languages:
        return docs.filter(_HAS_LETTER)
    prediction = classifier.predict(sanitize_text(), min_score_gap)
    return docs.filter(
        ~prediction["ambiguous"]
        & prediction["lang_pred"].isin(
            classifier.languages if languages is None else languages
        )
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, feature indices and values, sorted by text. Values are sqrt(count) to dampen repeats."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    padded_bytes = np.insert(_LETTERS[data], offsets.repeat(2)[1:-1], _SPACE)
    text_keys = (
        np.arange(len(texts), dtype=np.uint64) << np.uint64(FEATURE_BITS)
    ).repeat(np.diff(offsets) + 2)
    keys = []
    for width in NGRAM_BYTES:
        features = window_hashes(padded_bytes, width) >> np.uint64(64 - FEATURE_BITS)
        start_text_keys = text_keys[: len(features)]
        keys.append(
            (start_text_keys | features)[start_text_keys == text_keys[width - 1 :]]
        )
    keys, counts = np.unique(np.concatenate(keys).view(np.int64), return_counts=True)
    return keys >> FEATURE_BITS, keys & (1 << FEATURE_BITS) - 1, np.sqrt(counts)


def _fit_bit_classifiers(examples: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Compute per-feature log-likelihood ratios between each bit's two classes, weighting languages equally."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_idx in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], lang_idx))
                totals = np.zeros(1 << FEATURE_BITS)
                for chunk in chunk_slices(texts):
                    np.add.at(totals, *_extract_features(texts[chunk])[1:])
                nonzero = np.flatnonzero(totals)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(lang_idx, len(nonzero)),
                        "feature": nonzero,
                        "n": totals[nonzero],
                    }
                )

    partial_counts = examples.mapInArrow(
        count_features, "language long, feature long, n double"
    )
    totals = partial_counts.groupBy("language", "feature").sum("n").toArrow()
    lang_idx, feature_idx, values = (column.to_numpy() for column in totals.columns)
    freqs = np.zeros((len(codewords), 1 << FEATURE_BITS), np.float32)
    freqs[lang_idx, feature_idx] = values / np.bincount(lang_idx, values)[lang_idx]
    pos_freqs, neg_freqs = (
        (mask / mask.sum(axis=0).clip(1)).T.astype(np.float32) @ freqs
        for mask in (codewords > 0, codewords < 0)
    )
    return np.log((pos_freqs + _SMOOTHING) / (neg_freqs + _SMOOTHING))


def _calibrate(
    classifier: LanguageClassifier, examples: DataFrame, codewords: np.ndarray
) -> LanguageClassifier:
    """Normalise the margins to a common scale and estimate each bit classifier's accuracy per language."""

    def compute_margins(texts: pa.Array) -> pa.Array:
        return list_array(
            np.full(len(texts), codewords.shape[1]), classifier.margins(texts).ravel()
        )

    margin_stats = (
        examples.select(
            "language",
            map_texts(F.col("text"), lambda: compute_margins, "array<double>").alias(
                "margins"
            ),
        )
        .selectExpr("language", "posexplode_outer(margins) AS (bit, margin)")
        .groupBy("language", "bit")
        .agg(
            *alias_columns(
                positive="(count_if(margin > 0) + 1) / (count(*) + 2)",
                size="avg(abs(margin))",
            )
        )
    )
    accuracy = np.full(codewords.shape, 0.5)
    abs_margins = np.zeros(codewords.shape, np.float32)
    for lang_idx, bit, positive_rate, mean_abs_margin in margin_stats.collect():
        accuracy[lang_idx, bit] = (
            positive_rate if codewords[lang_idx, bit] > 0 else 1 - positive_rate
        )
        abs_margins[lang_idx, bit] = mean_abs_margin
    scale = _TYPICAL_MARGIN / abs_margins.mean(axis=0).clip(1e-6)
    reliability = accuracy / accuracy.sum(axis=1, keepdims=True)
    return replace(
        classifier, weights=classifier.weights * scale[:, None], reliability=reliability
    )
