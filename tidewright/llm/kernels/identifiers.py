"""Detection and redaction of personal identifiers (PII) and the terms that co-occur with them.

Offsets are in code points, with exclusive ends. A *term* is either a lower-cased word or a *stem*, which represents all
longer words with the same prefix.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewright.llm.kernels.arrays import offsets_to_row_indices, flag_run_starts
from tidewright.llm.kernels.text import ALPHANUMERIC, split_words

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
TERM_KIND = "term"
STEM_LENGTH = 3
STEM_SUFFIX = "*"

# The optional domain and the lookbehind do not affect the results. They stop the regex engine from retrying a long
# non-matching run at each of its characters.
_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_REQUIRED_CHARACTER = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

# Parts of an identifier that are identifying on their own, such as a name or the last four digits of a card.
_IDENTIFYING_PART = re.compile(r"[a-z]{3,}|[0-9]{4,}")

# Replaces each character of an identifier. It is upper-case, so it cannot otherwise occur in lower-cased text.
_MASK_CHARACTER = "X"


class IdentifierSpan(NamedTuple):
    """The location of an identifier in a text, with its normalised ``value``."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> Iterator[IdentifierSpan]:
    """Yield each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    for kind in IDENTIFIER_KINDS:
        if _REQUIRED_CHARACTER[kind] in text:
            for match in _PATTERNS[kind].finditer(text):
                if value := _normalise_identifier(kind, match[0]):
                    yield IdentifierSpan(kind, *match.span(), f"{kind}:{value}")


def extract_entities(texts: pa.Array) -> pa.Array:
    """Return the distinct identifier values in each text."""
    candidates = pc.if_else(
        pc.match_substring_regex(texts, "[0-9@]"), texts, ""
    ).fill_null("")
    values = [
        sorted({span.value for span in find_identifiers(text)}) if text else []
        for text in candidates.to_pylist()
    ]
    return pa.array(values, pa.list_(pa.string()))


def extract_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct terms in each text, excluding those inside identifiers."""
    terms = [
        list(
            _words_to_terms(
                _WORD.findall(_lowercase_and_mask(text, find_identifiers(text)))
            )
        )
        for text in texts.to_pylist()
    ]
    return pa.array(terms, pa.list_(pa.string()))


def count_terms(texts: pa.Array) -> pa.RecordBatch:
    """Return each ``term`` with its document frequency as ``n_term``."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    vocabulary = words.vocabulary.cast(pa.string())
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH), STEM_SUFFIX, ""
    )
    stems = stems.dictionary_encode()
    has_stem = pc.utf8_length(vocabulary).to_numpy() > STEM_LENGTH

    text_ids, word_ids = _deduplicate_pairs(
        offsets_to_row_indices(words.offsets), words.ids
    )
    _, stem_ids = _deduplicate_pairs(
        text_ids[has_stem[word_ids]],
        stems.indices.to_numpy()[word_ids[has_stem[word_ids]]],
    )
    counts = np.concatenate(
        [np.bincount(word_ids), np.bincount(stem_ids, minlength=len(stems.dictionary))]
    )
    terms = pa.concat_arrays([vocabulary, stems.dictionary])
    return pa.record_batch({"term": terms, "n_term": counts}).filter(counts > 0)


def sanitise(
    text: str, risky_terms: set[str]
) -> tuple[str, list[tuple[str, int, int, str]]]:
    """Redact identifiers, their identifying parts and risky terms.

    Return the redacted text and the redactions as ``(kind, start, end, replacement)`` tuples.
    """
    spans = list(find_identifiers(text))
    redactions = [
        (span.kind, span.start, span.end, f"[{span.kind.upper()}]") for span in spans
    ]
    pii_words = {
        word
        for span in spans
        for word in _extract_identifying_words(text[span.start : span.end])
    }
    for word in (
        _WORD.finditer(_lowercase_and_mask(text, spans))
        if risky_terms or pii_words
        else []
    ):
        stem = _stem(word[0])
        if (
            word[0] in pii_words or word[0] in risky_terms or stem in risky_terms
        ) and _MASK_CHARACTER not in word[0]:
            is_stem_safe = (
                stem is not None
                and stem not in risky_terms
                and word[0] not in pii_words
            )
            redactions.append(
                (
                    TERM_KIND,
                    *word.span(),
                    stem if is_stem_safe else f"[{TERM_KIND.upper()}]",
                )
            )

    parts, cursor = [], 0
    for _, start, end, replacement in sorted(
        redactions, key=lambda redaction: redaction[1]
    ):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]), redactions


def _extract_identifying_words(identifier: str) -> set[str]:
    """Return an identifier's identifying words and word parts. Email domains are widely shared, so they are ignored."""
    local_part = identifier.partition("@")[0].lower()
    return {
        *_IDENTIFYING_PART.findall(local_part),
        *filter(_IDENTIFYING_PART.search, _WORD.findall(local_part)),
    }


def _normalise_identifier(kind: str, match: str) -> str | None:
    """Return the canonical form shared by all mentions of an entity, or None if the match fails validation."""
    if kind == "email":
        return match.lower() if "@" in match else None
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
        return (
            ".".join(octets)
            if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            else None
        )
    digits = re.sub(r"[^0-9]", "", match)
    if kind == "card":
        return digits if 16 <= len(digits) <= 19 and _passes_luhn(digits) else None
    return digits if 8 <= len(digits) <= 15 else None


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << (index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _lowercase_and_mask(text: str, spans: Iterable[IdentifierSpan]) -> str:
    """Lower-case ASCII letters and mask identifiers, preserving all character offsets."""
    lowered = text.encode().lower().decode()
    parts = []
    cursor = 0
    for span in sorted(spans, key=lambda span: span.start):
        parts += [
            lowered[cursor : span.start],
            _MASK_CHARACTER * (span.end - max(cursor, span.start)),
        ]
        cursor = max(cursor, span.end)
    return "".join([*parts, lowered[cursor:]])


def _stem(word: str) -> str | None:
    return word[:STEM_LENGTH] + STEM_SUFFIX if len(word) > STEM_LENGTH else None


def _words_to_terms(words: list[str]) -> set[str]:
    return {
        term
        for word in set(words)
        if _MASK_CHARACTER not in word
        for term in (word, _stem(word))
        if term
    }


def _deduplicate_pairs(
    text_ids: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((text_ids << 32) | term_ids)
    pairs = pairs[flag_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
