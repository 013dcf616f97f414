"""Encode texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tidewright.llm.kernels.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from tidewright.llm.kernels.text import (
    WordBatch,
    build_byte_class_table,
    classify_bytes,
    split_into_words,
    to_utf8_bytes,
)

MAX_REMEMBERED_WORDS = 1_500_000

_WORDS_PER_CALL = 200
_LATIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_LETTER = 1
_MARK = 2
_LATIN_LEAD = 3
_LATIN_END = 4

# Non-ASCII Latin-1 letters take two bytes in UTF-8. The multiplication and division signs share their lead byte.
_KINDS = build_byte_class_table(
    rb"[A-Za-z]",
    rb"[!#$%&*,.:;?]",
    rb"\xC3",
    rb"[\x80-\x96\x98-\xB6\xB8-\xBF]",
    rb"[^\x20\x09-\x0D]",
)
_PROBE = " A's\tb,\n\nc1.\r\n \x0b\x0c(é) e.g., it's... a!b#c$d%e&f*g:h;i? é, ß."


def get_word_end_ids(tokenizer_json: str) -> list[int]:
    """Return the end-of-word token ids, or an empty list if the tokenizer does not encode words independently."""
    model = json.loads(tokenizer_json)["model"]
    if not (suffix := model.get("end_of_word_suffix")) or model.get("dropout"):
        return []
    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = _split(pa.array([_PROBE]))
    word_list = words.vocabulary.take(words.ids).tolist()
    encoding = tokenizer.encode(
        word_list, is_pretokenized=True, add_special_tokens=False
    )
    added_tokens = pa.array(
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
        pa.string(),
    )
    if (
        encoding.ids != tokenizer.encode(_PROBE, add_special_tokens=False).ids
        or (_split(added_tokens).counts != 1).any()
    ):
        return []
    return [
        token_id for token, token_id in model["vocab"].items() if token.endswith(suffix)
    ]


class BatchTokenizer:
    """Encodes texts without adding special tokens.

    A tokenizer that has ``word_end_ids`` and discards whitespace encodes each word independently of its context, so
    each distinct word is encoded once and cached. Any other tokenizer is given the full texts.
    """

    def __init__(self, tokenizer_json: str, word_end_ids: list[int]) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._made_from = tokenizer_json, word_end_ids
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ends_word = np.isin(
            np.arange(self.tokenizer.get_vocab_size()), word_end_ids
        )
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.pre_tokenizer = CharDelimiterSplit(" ")
        self.spelling = (
            _build_latin1_normalization_map(self.tokenizer, self.bare)
            if word_end_ids
            else {}
        )
        self.folds_case = ascii_uppercase.translate(
            self.spelling
        ) == ascii_lowercase.translate(self.spelling)
        self._forget()

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments, so each deserialized copy starts with its own empty cache."""
        return BatchTokenizer, self._made_from

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and their offsets. Nulls are treated as empty strings."""
        return next(self.encode_slices([texts]))

    def encode_slices(
        self, slices: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and offsets of each array, looking up all their words in one pass over the cache."""
        if not self.ends_word.any():
            yield from map(self._encode_whole, slices)
            return
        batches = list(map(_split, slices))
        combined = pa.concat_arrays(
            [self._folded(words.vocabulary) for words in batches]
        ).dictionary_encode()
        all_indices = self._entries(combined.dictionary)[combined.indices.to_numpy()]
        for words, cache_indices in zip(
            batches,
            np.split(
                all_indices, np.cumsum([len(words.vocabulary) for words in batches])
            ),
        ):
            starts = self.offsets[cache_indices]
            lengths = self.offsets[cache_indices + 1] - starts
            ids_per_word = to_list_array(
                self.ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            ).take(words.ids)
            yield ids_per_word.values.to_numpy(), ids_per_word.offsets.to_numpy()[
                words.offsets
            ].astype(np.int64)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return from_list_array(pa.array(encoded, pa.list_(pa.uint32())))

    def _folded(self, words: pa.Array) -> pa.Array:
        """Lowercase words of ASCII letters if the tokenizer is case-insensitive, so case variants are encoded once."""
        return (
            pc.if_else(pc.ascii_is_alpha(words), pc.ascii_lower(words), words)
            if self.folds_case
            else words
        )

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any words that are not yet cached."""
        if len(self.words) > MAX_REMEMBERED_WORDS:
            self._forget()
        vocab_indices = (
            pc.index_in(self.words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = self._add(vocabulary.take(misses))
        return cache_indices

    def _add(self, words: pa.Array) -> np.ndarray:
        """Encode and cache new words, each with the cheapest applicable strategy, and return their cache indices."""
        is_alpha = pc.utf8_is_alpha(words)
        is_latin = pc.match_substring_regex(words, _LATIN_WORD)
        cache_indices = np.full(len(words), -1)

        # Batch ASCII words separately, since str.translate is much faster on pure ASCII text.
        strategies = [
            (pc.ascii_is_alpha(words), self._encode_latin_words),
            (is_latin, self._encode_latin_words),
        ]
        strategies = [
            *(strategies if self.spelling else []),
            (is_alpha, self._encode_plain_words),
        ]
        for mask, encode in (*strategies, (pc.invert(is_alpha), self._encode_words)):
            pending = np.flatnonzero(
                mask.to_numpy(zero_copy_only=False) & (cache_indices < 0)
            )
            cache_indices[pending] = len(self.words) + np.arange(len(pending))
            self._remember(words.take(pending), encode)
        return cache_indices

    def _remember(
        self,
        words: pa.Array,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = [
            encode(word_list[start : start + _WORDS_PER_CALL])
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        ]
        ids, lengths = map(
            np.concatenate, zip((self.ids, np.diff(self.offsets)), *batches)
        )
        self.words, self.ids, self.offsets = (
            pa.concat_arrays([self.words, words]),
            ids,
            lengths_to_offsets(lengths),
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _encode_plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one text and split at end-of-word ids, at half the cost of ``_encode_words``."""
        return self._encode_joined(self.tokenizer, " ".join(words), words)

    def _encode_latin_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Normalize Latin-1 words with a lookup table and pass them directly to the model. This is the fastest path."""
        return self._encode_joined(
            self.bare, " ".join(words).translate(self.spelling), words
        )

    def _encode_joined(
        self, tokenizer: Tokenizer, text: str, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids])
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._encode_words(words)
        )

    def _forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def _build_latin1_normalization_map(
    tokenizer: Tokenizer, bare_tokenizer: Tokenizer
) -> dict[int, str]:
    """Map each Latin-1 letter to its normalized, pre-tokenized form. Empty unless those steps work per character."""

    def preprocess(letter: str) -> str:
        letter = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    letters = "".join(filter(str.isalpha, map(chr, range(256))))
    char_map = {ord(" "): " "} | {ord(letter): preprocess(letter) for letter in letters}
    probe = " ".join([letters, letters[::-1], *letters])
    is_equivalent = (
        bare_tokenizer.encode(probe.translate(char_map)).ids
        == tokenizer.encode(probe, add_special_tokens=False).ids
    )
    return char_map if is_equivalent else {}


def _split(texts: pa.Array) -> WordBatch:
    """Split at ASCII whitespace, and before a common punctuation mark that follows a letter.

    Each word is extracted with its leading whitespace, which is trimmed only after dictionary encoding. The vocabulary
    may therefore contain duplicates, and trailing whitespace in a text becomes an empty word.
    """
    data, offsets = to_utf8_bytes(texts)
    classes = classify_bytes(data, _KINDS)
    before, after = classes[:-1], classes[1:]
    split_after = (before != 0) & (after == 0)
    before_punct = np.flatnonzero(after == _MARK)
    split_after[before_punct] = (classes[before_punct] == _LETTER) | (
        (classes[before_punct] == _LATIN_END)
        & (classes[before_punct - 1] == _LATIN_LEAD)
    )
    words = split_into_words(data, offsets, split_after)
    return WordBatch(
        words.ids.astype(np.int32),
        words.offsets,
        pc.ascii_ltrim_whitespace(words.vocabulary),
    )
