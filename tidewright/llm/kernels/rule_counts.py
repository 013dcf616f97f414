"""Per-text counts used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewright.llm.kernels.arrays import (
    offsets_to_row_indices,
    row_sums,
    flag_run_starts,
    to_struct_array,
)
from tidewright.llm.kernels.text import (
    NON_SPACE,
    WordBatch,
    build_byte_class_table,
    classify_bytes,
    split_words,
    to_utf8_bytes,
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_marks",
    "n_marked_words",
    "n_capital_words",
    "n_mark_only_words",
)

# Features for the forest model, as (numerator, denominator). Ratios prevent length alone from looking anomalous.
# Duplicate lines are deliberately excluded: they are as common in good documents as in bad, and line dedup removes them.
RATIO_FIELDS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_marked_words", "n_words"),
    ("n_mark_only_words", "n_words"),
    ("n_capital_words", "n_words"),
    ("n_repeat_words", "n_words"),
)

_LINE = build_byte_class_table(rb"[^\n]")
_CHARACTER_START = build_byte_class_table(rb"[^\x80-\xBF]")
_SYMBOL = build_byte_class_table(rb"[#*$%&|<>]")
_UPPERCASE = build_byte_class_table(rb"[A-Z]")
_LOWERCASE = build_byte_class_table(rb"[a-z]")
_PUNCTUATION = build_byte_class_table(rb"[^0-9A-Za-z\x80-\xFF]")
_REPEAT_WINDOW = 3


def compute_rule_counts(texts: pa.Array) -> pa.StructArray:
    """Compute the :data:`COUNT_FIELDS` for each text."""
    words = split_words(texts, NON_SPACE)
    n_chars, n_symbols, n_punctuation, n_uppercase, n_lowercase = (
        _count_matching_bytes(words.vocabulary, class_table)
        for class_table in (
            _CHARACTER_START,
            _SYMBOL,
            _PUNCTUATION,
            _UPPERCASE,
            _LOWERCASE,
        )
    )

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return row_sums(vocab_values[words.ids], words.offsets)

    return to_struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(n_chars),
        n_symbols=sum_per_text(n_symbols),
        n_dup_lines=_count_repeated_lines(split_words(texts, _LINE)),
        n_repeat_words=row_sums(_flag_repeated_windows(words), words.offsets),
        n_marks=sum_per_text(n_punctuation),
        n_marked_words=sum_per_text(n_punctuation > 0),
        n_capital_words=sum_per_text((n_uppercase > 1) & (n_lowercase == 0)),
        n_mark_only_words=sum_per_text(n_punctuation == n_chars),
    )


def compute_ratios(counts: pa.StructArray) -> np.ndarray:
    """Compute the :data:`RATIO_FIELDS` from the counts, with one row per text."""
    values = {name: counts.field(name).to_numpy() for name in COUNT_FIELDS}
    return np.column_stack(
        [
            values[numerator] / np.maximum(values[denominator], 1)
            for numerator, denominator in RATIO_FIELDS
        ]
    )


def _count_matching_bytes(strings: pa.Array, class_table: bytes) -> np.ndarray:
    data, offsets = to_utf8_bytes(strings)
    return row_sums(classify_bytes(data, class_table), offsets)


def _count_repeated_lines(lines: WordBatch) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    has_word = (_count_matching_bytes(lines.vocabulary, NON_SPACE) > 0)[lines.ids]
    stride = max(len(lines.vocabulary), 1)
    keys = np.sort(
        (offsets_to_row_indices(lines.offsets) * stride + lines.ids)[has_word]
    )
    return np.bincount(
        keys[~flag_run_starts(keys)] // stride, minlength=len(lines.counts)
    )


def _flag_repeated_windows(words: WordBatch) -> np.ndarray:
    """Flag each word that is part of a trigram occurring more than once in the same text."""
    text_indices = offsets_to_row_indices(words.offsets)
    starts = np.flatnonzero(
        text_indices[: 1 - _REPEAT_WINDOW] == text_indices[_REPEAT_WINDOW - 1 :]
    )
    keys = text_indices[starts]
    stride = len(words.vocabulary)
    for offset in range(_REPEAT_WINDOW):
        if (int(keys.max(initial=0)) + 1) * stride >= 1 << 63:
            keys = _dictionary_encode(keys)
        keys = keys * stride + words.ids[starts + offset]
    window_ids = _dictionary_encode(keys)
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
