"""Load tokenizers from vocabulary files and encode text.

Vocabulary files are read on the driver and serialized with the tasks, so executors do not need a local copy.
"""

import os
import pickle
import string
from collections.abc import Callable
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from tickloom.llm.batches import list_array, lookup_indices

ID_TYPE = np.dtype("<u4")

MEMORY_BYTES = 32 << 20

_WORDS_PER_CALL = 256
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(ord("À"), ord("ÿ") + 1)))
)
_SENTENCE_MARKS = "!,.?"
# Every special token contains this character, so a word without it cannot contain a special token.
_SPECIAL_MARK = "<"
_OTHER_MARKS = string.punctuation.replace(_SPECIAL_MARK, "")
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file, resolving a relative path against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class TokenEncoder:
    """Encodes texts with the ``tokenizers`` library, without adding special tokens.

    If the tokenizer discards whitespace, lowercases and splits on punctuation, a text's token IDs are the concatenated
    IDs of its words. In that case, ``by_word`` encodes each distinct word once, which is several times faster. Word
    encodings are cached across calls, up to ``memory_bytes``; frequent words appear early, before the cache fills.
    Latin-letter words go directly to the tokenizer's model if its preprocessing steps are known not to split them.
    """

    def __init__(
        self, tokenizer_json: str, by_word: bool, memory_bytes: int = MEMORY_BYTES
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._spelling = _build_normalization_map(self._tokenizer)
        if by_word and self._encode(" Ab,\n\tcd!?\r\n") != sum(
            map(self._encode, ("ab", ",", "cd", "!?")), []
        ):
            raise ValueError(
                "This tokenizer keeps white space or case, so it cannot encode word by word"
            )

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs for each text in a non-empty array."""
        if not self._by_word:
            return [np.array(self._encode(text), ID_TYPE) for text in texts.to_pylist()]
        punctuation = _OTHER_MARKS if self._spelling else _SENTENCE_MARKS
        ids = _encode_distinct_words(
            texts,
            lambda words: _encode_distinct_words(
                _normalize_words(words, punctuation), self._recall_words
            ),
        )
        return np.split(ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.string())
        cache_indices = lookup_indices(words, self._words)
        ids = self._ids
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            new_words = words.take(cache_misses)
            cache_indices[cache_misses] = len(ids) + np.arange(len(new_words))
            ids = pa.concat_arrays([ids, self._encode_words(new_words)])
            if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._memory_bytes:
                self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_latin = pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        if not (self._spelling and is_latin.any()):
            return self._by_all_steps(words)
        ids = [
            self._by_model(words.filter(is_latin)),
            self._by_all_steps(words.filter(~is_latin)),
        ]
        reorder_indices = (
            np.where(is_latin, is_latin.cumsum(), is_latin.sum() + (~is_latin).cumsum())
            - 1
        )
        return pa.concat_arrays(ids).take(reorder_indices)

    def _by_model(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        lengths = []
        ids = []
        word_list = pc.ascii_lower(words).to_numpy(zero_copy_only=False).tolist()
        normalized_words = [
            word if word.isascii() else word.translate(self._spelling)
            for word in word_list
        ]
        for start in range(0, len(normalized_words), _WORDS_PER_CALL):
            tokens = list(
                map(tokenize, normalized_words[start : start + _WORDS_PER_CALL])
            )
            lengths += map(len, tokens)
            ids += map(attrgetter("id"), chain.from_iterable(tokens))
        return list_array(np.array(lengths), np.array(ids, ID_TYPE))

    def _by_all_steps(self, words: pa.Array) -> pa.ListArray:
        if not len(words):
            return pa.array([], self._ids.type)
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        lengths = []
        ids = []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
            ids.append(np.array(encoded.ids, ID_TYPE))
        return list_array(np.concatenate(lengths), np.concatenate(ids))


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter to its model input form, or return ``{}`` unless preprocessing is known to be per-letter."""
    normalizer = normalizers.Sequence(
        [
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        ]
    )
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(_PRE_TOKEN_PATTERN), "removed", invert=True),
            byte_level,
        ]
    )
    # Pipeline components do not implement equality, so compare their serialized settings.
    if pickle.dumps((tokenizer.normalizer, tokenizer.pre_tokenizer)) != pickle.dumps(
        (normalizer, pre_tokenizer)
    ):
        return {}
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        _SPECIAL_MARK not in normalizer.normalize_str(token.content)
        for token in added_tokens
    ):
        return {}
    return {
        ord(letter): byte_level.pre_tokenize_str(normalizer.normalize_str(letter))[0][0]
        for letter in _LETTERS
    }


def _encode_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(word_lists.offsets), ids.flatten())


def _normalize_words(words: pa.Array, punctuation: str) -> pa.Array:
    """ASCII-lowercase Latin-letter words and split off trailing ``punctuation`` to greatly reduce cardinality."""
    stems = pc.ascii_rtrim(words, punctuation)
    suffixes = pc.utf8_ltrim(words, _LETTERS)
    word_len, stem_len, suffix_len = (
        pc.binary_length(part).to_numpy() for part in (words, stems, suffixes)
    )
    separators = pa.array(["", " "], words.type).take((suffix_len > 0).view(np.uint8))
    normalized_words = pc.binary_join_element_wise(
        pc.ascii_lower(stems), suffixes, separators
    )
    return pc.if_else(
        (stem_len > 0) & (stem_len + suffix_len == word_len), normalized_words, words
    )
