"""Convert texts to code point arrays for matching that ignores case, whitespace and punctuation."""

import unicodedata

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import lengths_to_offsets

SEPARATOR = 0

# Letters and digits are in the first four Unicode planes. Higher code points clip to the last entry, a non-letter.
_FOLDED_CODE_POINTS = 4 << 16


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a space after each text, and the offsets of the texts."""
    strings = texts.to_pylist()
    encoded = " ".join([*strings, ""]).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4"), lengths_to_offsets(
        np.array([len(string) + 1 for string in strings], np.int64)
    )


class CaseFolder:
    """Lowercases letters, marks and digits, and maps everything else to ``SEPARATOR``."""

    def __init__(self):
        word_chars = [
            code
            for code in range(_FOLDED_CODE_POINTS)
            if unicodedata.category(chr(code))[0] in "LMN"
        ]
        self._table = np.full(_FOLDED_CODE_POINTS, SEPARATOR, np.uint32)
        self._table[word_chars] = [ord(chr(code).lower()[0]) for code in word_chars]

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        return self._table.take(code_points, mode="clip")
