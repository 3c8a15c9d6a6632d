"""Synthetic documents and text helpers for tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "data",
    "found",
    "score",
    "spans",
    "kept",
    "fingerprint",
    "tree",
    "hits",
    "toxic",
    "a.b",
)

SYLLABLES = {
    "en": "th he in er an ing ed or wh ly".split(),
    "de": "sch ung keit ü ei ach lich ß ver tz".split(),
    "fr": "eau é ou ment que ê oi eux ç aire".split(),
    "es": "ción ñ os ado ue rr ez ja ó ll".split(),
}


def generate_text(seed, num_words: int, lang: str = "en") -> str:
    """Generate synthetic words, deterministically for a given seed and language."""
    rng = random.Random(f"{seed}{lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def add_typos(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "xyz"
) -> str:
    """Corrupt the text with random character insertions, deletions and substitutions."""
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(
            len(text) + 1
        ), rng.choice([(0, 1), (1, 0), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def edge_case_rows() -> list[tuple]:
    """Return edge cases: null, empty, non-Latin and very long texts; null, reused and extreme IDs; duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "1234 ... 5678"),
        (None, generate_text("no id", 90)),
        (None, generate_text("no id either", 5)),
        (None, None),
        (9005, generate_text("repeated", 90)),
        (9005, generate_text("repeated", 90)),
        (9005, generate_text("reused id", 90)),
        (-(2**63), "One"),
        (
            2**63 - 1,
            "Ünï cödé İİ ΣΑΣ 語彙、語彙。 \U0001f642 é \x00 \x1c <|endoftext|> it's",
        ),
        (9006, generate_text("long", 60_000, "fr")),
        (9007, "a" * 30_000),
    ]


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame from the rows, adding every column in ``CONFLICTING_COLUMNS``."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(rows, schema).coalesce(3).selectExpr("*", *extra_columns)
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, preserving duplicates and nulls."""
    return sorted(map(tuple, rows), key=repr)


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance from the pattern to the text or, with ``anywhere``, to its closest substring."""
    costs = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for row, pattern_char in enumerate(pattern, 1):
        previous_costs, costs = costs, [row]
        for diagonal, vertical, text_char in zip(
            previous_costs, previous_costs[1:], text
        ):
            costs.append(
                min(diagonal + (text_char != pattern_char), vertical + 1, costs[-1] + 1)
            )
    return min(costs) if anywhere else costs[-1]
