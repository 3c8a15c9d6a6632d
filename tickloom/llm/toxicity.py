"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Words are matched against the lexicon with a Levenshtein automaton. Each hit contributes its term's weight, reduced
for quoted or reported speech and increased when it addresses the reader. The weights sum to the text's evidence, and
a logistic model converts the evidence and its density into a score.

The lexicon can be handwritten or learned from labels, for any language with space-delimited words.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.llm.batches import list_array, map_texts, struct_array
from tickloom.llm.characters import SEPARATOR, CaseFolder, to_code_points
from tickloom.llm.corpus import sanitize_text
from tickloom.llm.fingerprints import sketch
from tickloom.llm.levenshtein import NO_TERM, LexiconAutomaton
from tickloom.sources.scratch import workspace

MAX_EXAMPLES = 20_000
MAX_TERMS = 2000

# Cue words indicating that an insult is directed at the reader, or is only being reported.
ADDRESSING_WORDS = ("u", "ur", "you", "your", "youre", "yourself", "yourselves")
REPORTING_WORDS = (
    "called",
    "calling",
    "insult",
    "quote",
    "quoted",
    "said",
    "says",
    "shouted",
    "slur",
    "term",
    "word",
    "wrote",
)

# Characters treated as a masked letter when they appear between two letters, and quotation marks.
MASK_CHARS = "!$*@"
QUOTATION_MARKS = '"«»“”„'

_WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}]++(?:[{MASK_CHARS}][\p{{L}}\p{{M}}\p{{N}}]++)*+"
)
_MAX_TERM_LENGTH = 40
_HIT_SCHEMA = "struct<word string, term string, edits int, position long, quoted boolean, weight double>"

# Training priors: the odds that an arbitrary word is abusive, the odds for a spelling variant of an abusive word,
# the probability that a text with an abusive word is toxic, and the confidence in an unseen misspelling.
_ODDS_OF_ANY_WORD = 1e-3
_ODDS_OF_A_VARIANT = 0.2
_TOXIC_IF_ABUSIVE = 0.9
_TRUST_IN_MISSPELLINGS = 0.8
_MIN_WEIGHT = 0.05


class Term(NamedTuple):
    """A lowercase ``word`` with its exact-match ``weight`` and its weight for fuzzy matches within ``max_edits``.

    A zero-weight term allowlists a harmless word so it is not matched as a misspelling of another term.
    """

    word: str
    weight: float = 1.0
    max_edits: int = 1
    misspelt_weight: float = _TRUST_IN_MISSPELLINGS


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers for cues within ``window`` words of a hit. Precedence is quoted, then reported, then addressed."""

    window: int = 8
    quoted: float = 0.1
    reported: float = 0.25
    addressed: float = 2.0
    reporting_words: Sequence[str] = REPORTING_WORDS
    addressing_words: Sequence[str] = ADDRESSING_WORDS


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic ``coefficients``: intercept, log(1 + evidence) and log(1 + evidence per 100 words)."""

    terms: Sequence[Term]
    context: ContextWeights = ContextWeights()
    coefficients: tuple[float, float, float] = (-3.5, 3.0, 1.0)

    def assess(self, text: Column) -> Column:
        """Return a struct of ``n_words``, ``evidence``, ``score`` and ``hits`` for a non-null text column."""
        case_folder = CaseFolder()
        result_schema = (
            f"n_words long, evidence double, score double, hits array<{_HIT_SCHEMA}>"
        )
        return map_texts(text, lambda: _HitScorer(self, case_folder), result_schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``evidence``, a ``score`` from 0 to 1 and the lexicon ``hits`` for each row.

    Each hit contains the ``word``, matched ``term``, edit distance (``edits``), word ``position``, ``quoted`` flag and
    context-adjusted ``weight``. Edit distance ties resolve to the first term. Null and empty texts get the score for
    zero evidence, and long text is never truncated. Rows are processed independently, so null IDs and duplicates are
    preserved and empty input returns no rows.
    """
    return docs.select("doc_id", model.assess(sanitize_text()).alias("found")).select(
        "doc_id", "found.*"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    context: ContextWeights = ContextWeights(),
) -> ToxicityModel:
    """Learn a lexicon and fit its coefficients on a hash-based sample of at most ``max_examples`` labels.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and conflicting labels
    resolve to toxic. Each ID contributes its lexicographically smallest text, and most near-duplicates are removed.
    The ``max_terms`` words most predictive of toxicity become terms. Up to ``max_terms`` spelling variants are then
    weighted individually, which identifies both additional insults and false positives. With no examples, every
    text gets a low score.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*alias_columns(toxic="max(int(toxic)) > 0"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with workspace(docs.sparkSession, "toxicity") as materialize:
        examples = materialize(
            docs.select("doc_id", sanitize_text().alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(*alias_columns(text="min(text)"))
            .groupBy(F.get(sketch(F.col("text"), k=2), 0).alias("family"), "toxic")
            .agg(*alias_columns(text="min(text)"))
        )
        word_counts = materialize(
            _count_labels_by_word(
                examples, F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
            )
        )
        build_lexicon = _learn_lexicon(examples, word_counts, max_terms)

        # Use leave-one-out term weights so that target leakage does not inflate the evidence relative to unseen text.
        def score_leave_one_out(label: bool) -> list[tuple]:
            assessment = (
                ToxicityModel(build_lexicon(label), context)
                .assess(F.col("text"))
                .alias("found")
            )
            scored_examples = examples.filter(F.col("toxic") == label).select(
                "toxic", assessment
            )
            return scored_examples.select(
                "found.evidence", "found.n_words", "toxic"
            ).collect()

        evidence, n_words, targets = (
            np.array(
                sorted(score_leave_one_out(True) + score_leave_one_out(False)), float
            )
            .reshape(-1, 3)
            .T
        )
    model = ToxicityModel(build_lexicon(None), context)
    return replace(
        model,
        coefficients=_fit_logistic(
            _build_features(evidence, n_words), targets, np.array(model.coefficients)
        ),
    )


def _count_labels_by_word(examples: DataFrame, words: Column) -> DataFrame:
    """Count the toxic and clean examples containing each ``word``."""
    return (
        examples.select("toxic", F.explode_outer(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(*alias_columns(n_toxic="count_if(toxic)", n_clean="count_if(NOT toxic)"))
        .filter("word IS NOT NULL")
    )


def _learn_lexicon(
    examples: DataFrame, word_counts: DataFrame, max_terms: int
) -> Callable[[bool | None], list[Term]]:
    """Return a lexicon builder that optionally holds out one toxic (True) or clean (False) occurrence of each word."""
    base_toxic_rate = word_counts.selectExpr(
        "(nvl(sum(n_toxic), 0) + 1) / (nvl(sum(n_toxic + n_clean), 0) + 2)"
    ).first()[0]
    abusive_toxic_rate = max(_TOXIC_IF_ABUSIVE, (1 + base_toxic_rate) / 2)
    toxic_llr = math.log(abusive_toxic_rate / base_toxic_rate)
    clean_llr = math.log((1 - abusive_toxic_rate) / (1 - base_toxic_rate))

    def compute_posterior(
        prior_odds: float,
        n_toxic: int,
        n_clean: int,
        held_out_label: bool | None = None,
    ) -> float:
        log_likelihood_ratio = (
            max(n_toxic - (held_out_label is True), 0) * toxic_llr
            + max(n_clean - (held_out_label is False), 0) * clean_llr
        )
        return float(_logistic(math.log(prior_odds) + log_likelihood_ratio))

    log_likelihood_ratio = (
        F.col("n_toxic") * toxic_llr
        + F.greatest(F.col("n_clean") - 1, F.lit(0)) * clean_llr
    )
    candidates = word_counts.filter(
        log_likelihood_ratio > math.log(_MIN_WEIGHT / _ODDS_OF_ANY_WORD)
    )
    candidates = (
        candidates.filter(F.length("word") <= _MAX_TERM_LENGTH)
        .orderBy(log_likelihood_ratio.desc(), "word")
        .take(max_terms)
    )
    word_stats = {
        word: (_ODDS_OF_ANY_WORD, n_toxic, n_clean)
        for word, n_toxic, n_clean in candidates
    }
    # Maximum edit distance: 0 for words of up to three letters, 1 for up to seven, and 2 for longer words.
    edit_limits = {
        word: min(len(word) // 4, 2)
        for word in word_stats
        if compute_posterior(*word_stats[word]) >= 0.5
    }

    hits = ToxicityModel(
        [Term(word, max_edits=edits) for word, edits in edit_limits.items()]
    ).assess(F.col("text"))["hits"]
    fuzzy_matches = F.transform(
        F.filter("hits", lambda hit: hit["edits"] > 0),
        lambda hit: F.array(hit.word, hit.term),
    )
    variant_counts = _count_labels_by_word(
        examples.withColumn("hits", hits), fuzzy_matches
    )
    variant_probs = {word: [_TRUST_IN_MISSPELLINGS] for word in edit_limits}
    for (word, term), *label_counts in variant_counts.orderBy(
        F.expr("-n_toxic - n_clean"), "word"
    ).take(max_terms):
        word_stats[word] = (_ODDS_OF_A_VARIANT, *label_counts)
        variant_probs[term].append(compute_posterior(*word_stats[word]))

    def build_lexicon(held_out_label: bool | None) -> list[Term]:
        weights = {
            word: compute_posterior(*word_stats[word], held_out_label)
            for word in word_stats
        }
        return [
            Term(
                word,
                weight,
                edit_limits.get(word, 0),
                weight * float(np.mean(variant_probs.get(word, 0))),
            )
            for word, weight in weights.items()
        ]

    return build_lexicon


def _logistic(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return np.stack(
        (
            np.ones(len(evidence)),
            np.log1p(evidence),
            np.log1p(100 * evidence / n_words.clip(1)),
        ),
        axis=1,
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior_mean: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with an N(``prior_mean``, I) prior, using damped Newton steps until convergence."""
    coefficients = prior_mean
    while True:
        probs = _logistic(features @ coefficients)
        gradient = features.T @ (probs - targets) + coefficients - prior_mean
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + np.eye(len(prior_mean)),
            gradient,
        )
        if (decrement := math.sqrt(max(gradient @ step, 0))) < 1e-6:
            return tuple(coefficients.tolist())
        coefficients = coefficients - step / (
            1 + max(decrement, np.abs(features @ step).max(initial=0))
        )


class _HitScorer:
    """Finds and scores lexicon hits in chunks of texts. The same automaton also matches context cue words."""

    def __init__(self, model: ToxicityModel, case_folder: CaseFolder):
        self.model, self.fold = model, case_folder
        cues = [*model.context.reporting_words, *model.context.addressing_words]
        entries = [*model.terms, *(Term(cue, max_edits=0) for cue in cues)]
        self.automaton = LexiconAutomaton(
            [entry.word for entry in entries], [entry.max_edits for entry in entries]
        )
        self.words = pa.array([entry.word for entry in entries], pa.string())
        self.weights = np.array(
            [(entry.weight, entry.misspelt_weight) for entry in entries]
        ).reshape(-1, 2)

    def __call__(self, texts: pa.Array) -> pa.Array:
        code_points, offsets = to_code_points(texts)
        folded_chars = self.fold(code_points)
        mask_positions = _find_char_positions(MASK_CHARS, code_points)
        mask_positions = mask_positions[
            (folded_chars[mask_positions - 1] != SEPARATOR)
            & (folded_chars[mask_positions + 1] != SEPARATOR)
        ]
        folded_chars[mask_positions] = code_points[mask_positions]
        starts, ends = (
            np.flatnonzero(np.diff(folded_chars != SEPARATOR, prepend=False))
            .reshape(-1, 2)
            .T
        )
        entry_idx, edits = self.automaton.match(folded_chars, starts, ends)

        context = self.model.context
        n_terms = len(self.model.terms)
        word_offsets = starts.searchsorted(offsets)
        hit_idx = np.flatnonzero((entry_idx != NO_TERM) & (entry_idx < n_terms))
        text_idx = word_offsets.searchsorted(hit_idx, "right") - 1
        low = np.maximum(hit_idx - context.window, word_offsets[text_idx])
        high = np.minimum(hit_idx + context.window + 1, word_offsets[text_idx + 1])

        def has_cue_in_window(is_cue: np.ndarray) -> np.ndarray:
            cue_idx = np.flatnonzero(is_cue)
            return cue_idx.searchsorted(low) < cue_idx.searchsorted(high)

        # A hit is quoted if a quote opens before it and closes after it, both within or bordering its context window.
        count_quotes_before = _find_char_positions(
            QUOTATION_MARKS, code_points
        ).searchsorted
        window_start = np.maximum(np.append(0, ends)[low], offsets[text_idx])
        window_end = np.minimum(
            np.append(starts, len(code_points))[high], offsets[text_idx + 1]
        )
        quotes_before_hit = count_quotes_before(starts[hit_idx])
        is_quote_open = (
            quotes_before_hit - count_quotes_before(offsets[text_idx])
        ) % 2 == 1
        is_quoted = (
            is_quote_open
            & (count_quotes_before(window_start) < quotes_before_hit)
            & (quotes_before_hit < count_quotes_before(window_end))
        )
        is_addressing = entry_idx >= n_terms + len(context.reporting_words)
        conditions = [
            is_quoted,
            has_cue_in_window((entry_idx >= n_terms) & ~is_addressing),
            has_cue_in_window(is_addressing),
        ]
        multipliers = np.select(
            conditions, [context.quoted, context.reported, context.addressed], 1.0
        )
        hit_weights = (
            self.weights[entry_idx[hit_idx], edits[hit_idx].clip(0, 1)] * multipliers
        )

        matched_words = [
            folded_chars[start:end].tobytes().decode("utf-32-le")
            for start, end in zip(starts[hit_idx], ends[hit_idx])
        ]
        hits = struct_array(
            word=pa.array(matched_words, pa.string()),
            term=self.words.take(entry_idx[hit_idx]),
            edits=edits[hit_idx],
            position=hit_idx - word_offsets[text_idx],
            quoted=is_quoted,
            weight=hit_weights,
        )
        n_words = np.diff(word_offsets)
        evidence = np.bincount(text_idx, hit_weights, len(texts)).astype(float)
        score = _logistic(_build_features(evidence, n_words) @ self.model.coefficients)
        hits = list_array(np.bincount(text_idx, minlength=len(texts)), hits)
        return struct_array(n_words=n_words, evidence=evidence, score=score, hits=hits)


def _find_char_positions(characters: str, code_points: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.logical_or.reduce(
            [code_points == ord(character) for character in characters]
        )
    )
