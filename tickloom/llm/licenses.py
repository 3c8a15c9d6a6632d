"""Detect licenses in text using prioritized rules.

Each text is tokenized into words and checked for keywords in a single pass. A rule runs only if all its keywords are
present, so most texts skip regex matching entirely. Detections are then accepted in order of priority and length. A
detection is suppressed if it overlaps an accepted detection of higher priority or is contained in one of equal
priority. For example, "GNU Lesser General Public License" suppresses the nested "General Public License" match.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.batches import map_texts
from tickloom.llm.corpus import sanitize_text
from tickloom.llm.license_rules import BASE_RULES, CONFIDENCE, RULES, Priority

NO_LABEL = "-"

# ASCII letters, digits and all non-ASCII bytes count as word characters.
_WORD_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_DETECTION_SCHEMA = "label string, first_word long, last_word long, confidence double, base boolean, suppressed boolean"
_ARROW_DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "confidence": pa.float64(),
        "base": pa.bool_(),
        "suppressed": pa.bool_(),
    }
)


class Rule(NamedTuple):
    """A rule that assigns ``label`` to matches of ``expression``. Runs only on texts containing all ``keywords``."""

    label: str
    keywords: frozenset[bytes]
    expression: str
    priority: Priority
    base: bool


def parse_rules(table: str, priority: Priority, base: bool = False) -> list[Rule]:
    """Parse a rule table in the format described in :mod:`tickloom.llm.license_rules`."""
    rules = []
    for label, keywords, expression in (
        line.split(maxsplit=2) for line in table.strip().splitlines()
    ):
        expression = re.sub(
            "<(.*?)>", r"(?:version |ver |v ?)?(?P<version>\1)", expression
        )
        rules.append(
            Rule(
                label,
                frozenset(keywords.encode().split(b"+")),
                expression,
                priority,
                base,
            )
        )
    return rules


def standard_rules() -> list[Rule]:
    """Return the built-in rules. For detections with the same priority and span, the earlier rule takes precedence."""
    additional_rules = [
        rule
        for priority, table in RULES.items()
        for rule in parse_rules(table, priority)
    ]
    return parse_rules(BASE_RULES, Priority.NAME, base=True) + additional_rules


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections`` in text order, sorted ``labels`` and ``score`` for each row.

    Each detection has a ``label``, zero-based ``first_word`` and ``last_word`` indices, a ``confidence``, and ``base``
    and ``suppressed`` flags. Unsuppressed detections and all base-rule detections contribute to ``labels``; ``score``
    is their maximum confidence, or 0 if there are none.

    Null or empty text has no words, and long text is never truncated. Rows are processed independently, so null IDs
    and duplicate rows are preserved, and empty input returns no rows.
    """
    rules = standard_rules() if rules is None else rules
    scan_col = map_texts(
        sanitize_text(),
        lambda: _Scanner(rules),
        f"n_words long, detections array<struct<{_DETECTION_SCHEMA}>>",
    )
    valid_detections_sql = "filter(found.detections, detection -> detection.base OR NOT detection.suppressed)"
    return docs.select("doc_id", scan_col.alias("found")).selectExpr(
        "doc_id",
        "found.*",
        f"sort_array(array_distinct({valid_detections_sql}.label)) AS labels",
        f"coalesce(array_max({valid_detections_sql}.confidence), 0) AS score",
    )


class _Scanner:
    """Applies rules with a keyword prefilter. Each rule is indexed by its longest keyword, usually its rarest."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.expression})(?= )".encode()) for rule in rules
        ]
        self._keywords = frozenset().union(*(rule.keywords for rule in rules))
        self._filed = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            self._filed[max(rule.keywords, key=len)].append(rule_id)

    def __call__(self, texts: pa.Array) -> pa.Array:
        tokenized = (
            text.translate(_WORD_BYTES).split()
            for text in texts.cast(pa.binary()).to_pylist()
        )
        result_type = pa.struct(
            {"n_words": pa.int64(), "detections": pa.list_(_ARROW_DETECTION_TYPE)}
        )
        return pa.array(
            [(len(words), self._detect(words)) for words in tokenized], result_type
        )

    def _detect(self, words: list[bytes]) -> list[tuple]:
        matched_keywords = self._keywords.intersection(words)
        candidate_ids = (
            rule_id for word in matched_keywords for rule_id in self._filed[word]
        )
        applicable_ids = [
            rule_id
            for rule_id in candidate_ids
            if self._rules[rule_id].keywords <= matched_keywords
        ]
        if not applicable_ids:
            return []
        normalized_text = b" ".join([b"", *words, b""])
        to_word_indices = np.flatnonzero(
            np.frombuffer(normalized_text, np.uint8) == ord(" ")
        ).searchsorted
        matches = []
        for rule_id in applicable_ids:
            for match in self._patterns[rule_id].finditer(normalized_text):
                start, end = to_word_indices(match.span()).tolist()
                version = match.groupdict().get("version")
                matches.append(
                    (
                        -self._rules[rule_id].priority,
                        start - end,
                        start,
                        rule_id,
                        version,
                    )
                )

        # Track the maximum priority and end index of the accepted matches covering each word.
        detections = []
        max_priority = [0] * len(words)
        max_end = [0] * len(words)
        for _, neg_length, start, rule_id, version in sorted(matches):
            rule, end = self._rules[rule_id], start - neg_length
            suppressed = (
                max(max_priority[start:end]) > rule.priority or max_end[start] >= end
            )
            if not suppressed:
                max_priority[start:end] = [rule.priority] * (end - start)
                max_end[start:end] = [
                    max(prev_end, end) for prev_end in max_end[start:end]
                ]
            if rule.label != NO_LABEL:
                label = (
                    f"{rule.label}-{'.'.join([*version.decode().split(), '0'][:2])}"
                    if version
                    else rule.label
                )
                detections.append(
                    (
                        label,
                        start,
                        end - 1,
                        CONFIDENCE[rule.priority],
                        rule.base,
                        suppressed,
                    )
                )
        return sorted(detections, key=lambda detection: detection[1:3])
