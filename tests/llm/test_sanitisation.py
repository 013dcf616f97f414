"""Tests for redacting PII and terms that risk disclosing it. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, sort_rows, random_text, with_edge_case_rows
from tidewright.llm import jobs, sanitisation
from tidewright.llm.kernels.identifiers import find_identifiers, sanitise
from tidewright.llm.sanitisation import DisclosureRule
from tidewright.operators.salting import SaltedJoinSide

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_valid_card_number(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return 16 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@._+- (é٣0",
    "a@b.c",
    "1.2",
    ".255",
    ".0256",
    ".007",
    "+1 (555",
    "0100",
    CARD_NUMBER,
]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_identifiers_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [span[:3] for span in find_identifiers(text)] == expected


def test_long_non_matching_input_is_scanned_in_linear_time():
    assert not list(
        find_identifiers(
            "@ " + "a" * 1_000_000 + " " + "7" * 1_000_000 + ".1.1 +1" + " " * 1_000_000
        )
    )
    assert not list(find_identifiers("7" * 10_000 + ".1.1.1"))


def test_overlapping_identifiers_are_all_reported_and_masked_once():
    text, spans = sanitise("🌊 +1.22.133.144 or x@10.0.0.1!", set())
    assert text == "🌊 [PHONE] or [EMAIL]!"
    assert [span[:3] for span in spans] == [
        ("email", 19, 29),
        ("ip", 3, 15),
        ("ip", 21, 29),
        ("phone", 2, 15),
    ]


@pytest.fixture(scope="module")
def letters() -> list[str]:
    return [
        "Write to Marlowick of Zyx at mw@example.org today",
        "Marlowick from Zyx, qqqa, reads MW@example.org today",
        "Marlowick " + random_text(1, 30) + " qqqb mw@example.org",
        "Quenby has +1 (555) 010-0199 and knows Marlowick today",
        "Quenby has +1 (555) 010-0199 and knows Marlowick today",
        *(
            f"Write today to and from the market of {random_text(seed, 30)} at which one reads"
            for seed in range(1, 96)
        ),
    ]


def test_risky_terms_are_generalised_or_redacted(spark, letters):
    # Of 100 texts, 3 contain the email, 5 the surname and 3 both: ln(100 / 3 * 2 / 4) / ln(100 / 3) = 0.802.
    docs_df = documents(spark, enumerate(letters))
    strict, lenient = (
        [
            row.text
            for row in sorted(sanitisation.sanitise_documents(docs_df, rule).collect())
        ]
        for rule in (DisclosureRule(0.80), DisclosureRule(0.81))
    )
    assert strict[:3] == [
        "Write to mar* of [TERM] at [EMAIL] today",
        "mar* from [TERM], [TERM], reads [EMAIL] today",
        "mar* " + random_text(1, 30) + " [TERM] [EMAIL]",
    ]
    assert (
        strict[3:] == ["Quenby has [PHONE] and knows Marlowick today"] * 2 + letters[5:]
    )
    assert lenient == [text.replace("mar*", "Marlowick") for text in strict]


def test_redacts_name_in_header_that_cooccurs_with_email_in_signature(spark):
    bodies = [random_text(seed, 40, 10) for seed in range(50)]
    texts = [f"Marlowick {body} mw@example.org" for body in bodies[:2]] + bodies[2:]
    actual = sorted(
        sanitisation.sanitise_documents(documents(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in actual] == [
        f"[TERM] {body} [EMAIL]" for body in bodies[:2]
    ] + bodies[2:]


@pytest.mark.parametrize("rule", [DisclosureRule(), DisclosureRule(0.3, min_texts=3)])
def test_risky_terms_match_brute_force_reference(spark, monkeypatch, rule):
    monkeypatch.setattr(sanitisation, "BROADCAST_TERMS", 1000)
    rng = random.Random(0)
    ips_per_doc = [
        [f"10.0.0.{int(rng.expovariate(0.1))}" for _ in range(rng.randrange(4))]
        for _ in range(120)
    ]
    rows = [
        (random_text(seed, 50, 2000).split(), set(ips))
        for seed, ips in enumerate(ips_per_doc)
    ]
    rows += rows[:10] + [
        (random_text(seed, 50, 2000).split(), {"10.1.1.1", "10.1.1.2"})
        for seed in (200, 201)
    ]
    texts = [" ".join([*words, *sorted(entities)]) for words, entities in rows]
    parsed_docs = [
        ({*words, *(word[:3] + "*" for word in words if len(word) > 3)}, entities)
        for words, entities in rows
    ]
    doc_freq = Counter(
        key for terms, entities in parsed_docs for key in terms | entities
    )
    pair_freq = Counter(
        (entity, term)
        for terms, entities in parsed_docs
        for entity in entities
        for term in terms
    )
    n_distinct_texts = Counter(
        (e, t)
        for terms, entities in dict(zip(texts, parsed_docs)).values()
        for e in entities
        for t in terms
    )

    def is_risky(entity: str, term: str) -> bool:
        if n_distinct_texts[entity, term] < rule.min_texts:
            return False
        held_out = pair_freq[entity, term] / n_distinct_texts[entity, term]
        pmi = math.log(
            len(rows)
            / doc_freq[entity]
            * (pair_freq[entity, term] - held_out)
            / (doc_freq[term] - held_out)
        )
        return pmi / math.log(len(rows) / doc_freq[entity]) > rule.max_disclosure

    risky_terms = [
        {term for entity in entities for term in terms if is_risky(entity, term)}
        for terms, entities in parsed_docs
    ]
    actual = sorted(
        sanitisation.sanitise_documents(
            documents(spark, enumerate(texts)), rule
        ).collect()
    )
    assert any(risky_terms)
    assert [row.text for row in actual] == [
        sanitise(text, terms)[0] for text, terms in zip(texts, risky_terms)
    ]


def test_redacts_rare_terms_contained_in_identifiers_and_keeps_unrelated_ones(spark):
    pii_text = f"Dr Marlowick, for example, studies zymurgy: j.marlowick7@example.org pays {CARD_NUMBER}, ending 1111"
    texts = [pii_text, pii_text, *(random_text(seed, 30) for seed in range(50))]
    first, *_ = sorted(
        sanitisation.sanitise_documents(documents(spark, enumerate(texts))).collect()
    )
    assert (
        first.text
        == "Dr [TERM], for example, studies zymurgy: [EMAIL] pays [CARD], ending [TERM]"
    )


def test_pair_count_is_linear_in_directory_page_size(spark, monkeypatch):
    pair_counts = []
    original_multiply = SaltedJoinSide.multiply

    def count_and_multiply(side, other):
        pair_counts.append(original_multiply(side, other).count())
        return original_multiply(side, other)

    monkeypatch.setattr(SaltedJoinSide, "multiply", count_and_multiply)
    entries = [f"surname{index} u{index}@example.org" for index in range(900)]
    docs_df = documents(spark, enumerate(["\n".join(entries), *entries]))
    actual = sorted(sanitisation.sanitise_documents(docs_df).collect())
    assert [row.text for row in actual] == [
        "\n".join(["sur* [EMAIL]"] * 900),
        *["sur* [EMAIL]"] * 900,
    ]
    assert pair_counts == [900]


def test_preserves_edge_case_rows_and_texts_without_pii(spark):
    rows = with_edge_case_rows(
        [f"pay {CARD_NUMBER}.", "version 1.2.3.400 costs 4111 1111 1111 1112"]
    ) + [(None, f"pay {CARD_NUMBER}.")]
    actual = sanitisation.sanitise_documents(documents(spark, rows)).collect()
    masked = ("pay [CARD].", [("card", 4, 23, "[CARD]")])
    expected = [
        (doc_id, *(masked if text == rows[0][1] else (text, [])))
        for doc_id, text in rows
    ]
    assert sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert sanitisation.sanitise_documents(documents(spark, [])).collect() == []


def test_job_lists_identifier_spans_before_term_spans(spark, tmp_path, letters):
    documents(spark, enumerate([*letters, None])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first, *_, last = sorted(jobs.redact_pii(spark, str(tmp_path)).collect())
    assert first[:7] == (
        0,
        1,
        0,
        0,
        0,
        hashlib.sha256(b"email:29:43").hexdigest(),
        "email:29:43,term:22:25",
    )
    assert last[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", None)
