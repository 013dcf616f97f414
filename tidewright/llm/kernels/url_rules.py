"""Compile URL rules into regular expressions and literal tokens, and build an inverted index of rules by token.

Rules are matched against a URL's *address*: its lowercased host and everything after it. The expressions behave the
same in Python and Java, and run in time linear in the address length regardless of the number of wildcards.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa

RULE_KINDS = ("site", "host", "path")

# A token is a lowercased run of ASCII letters and digits. A rule with no complete token falls back to trigrams, which
# are marked with a prefix. Every address also has the empty token, to cover rules that have neither.
TOKEN_PATTERN = "[a-z0-9]+"
TRIGRAM_PATTERN = "(?=([a-z0-9]{3}))"
TRIGRAM_PREFIX = "*"
EMPTY_TOKEN = ""

_HOST_CHAR_PATTERN = "[^/?#]"
_WHOLE_TOKEN_RE = re.compile(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![a-z0-9])|(?![a-z0-9]))"
_NEVER_MATCH_PATTERN = "(?!)"


def rule_to_regex(kind: str, text: str) -> str:
    """Build the regular expression for the addresses that a rule matches."""
    if kind == "site":
        host, slash, path = text.partition("/")
        return rf"\A(?:{_HOST_CHAR_PATTERN}*\.)?{re.escape(_ascii_lower(host))}(?!{_HOST_CHAR_PATTERN}){re.escape(slash + path)}"
    if kind == "host" and not re.fullmatch(f"{_HOST_CHAR_PATTERN}*", text):
        return _NEVER_MATCH_PATTERN
    prefix, any_char = (
        ("", _HOST_CHAR_PATTERN) if kind == "host" else (f"{_HOST_CHAR_PATTERN}*+", ".")
    )
    parts = list(map(re.escape, text.split("*")))
    parts[0] = _TOKEN_BOUNDARY_PATTERN + parts[0]
    parts[-1] += _TOKEN_BOUNDARY_PATTERN
    # The earliest match of each part leaves the most room for the rest, so no backtracking is needed.
    return rf"(?is)\A{prefix}" + "".join(f"(?>{any_char}*?{part})" for part in parts)


def extract_literal_tokens(kind: str, text: str) -> list[str]:
    """Return tokens that every matching address contains. Partial tokens, e.g. before a ``*``, only give trigrams."""
    is_prefix_match = kind == "site" and "/" in text
    return sorted(
        set(_WHOLE_TOKEN_RE.findall(_ascii_lower(text) + "*" * is_prefix_match))
        or _extract_trigrams(text)
    ) or [EMPTY_TOKEN]


def compile_rules(kinds: pa.Array, texts: pa.Array) -> pa.Array:
    """Return the regex ``expression`` and literal ``tokens`` of each rule."""
    rules = list(zip(kinds.to_pylist(), texts.to_pylist()))
    compiled = [(rule_to_regex(*rule), extract_literal_tokens(*rule)) for rule in rules]
    return pa.array(
        compiled,
        pa.struct({"expression": pa.string(), "tokens": pa.list_(pa.string())}),
    )


class RuleIndex:
    """An inverted index of rules by ``token``. Each ``expression`` is compiled lazily on first use."""

    def __init__(self, rule_table: pa.Table) -> None:
        rule_table = rule_table.sort_by("rule")
        self.rules = rule_table["rule"].combine_chunks()
        self.expressions = rule_table["expression"].to_pylist()
        self.compiled: dict[int, re.Pattern] = {}
        self.by_token = defaultdict(list)
        for index, token in enumerate(rule_table["token"].to_pylist()):
            self.by_token[token].append(index)
        self.has_fragments = any(
            token.startswith(TRIGRAM_PREFIX) for token in self.by_token
        )

    def candidates(self, address: str) -> list[int]:
        """Return the indices of the rules indexed under any token of ``address``, highest priority first."""
        tokens = {EMPTY_TOKEN, *re.findall(TOKEN_PATTERN, _ascii_lower(address))}
        if self.has_fragments:
            tokens |= _extract_trigrams(address)
        return sorted(
            index for token in tokens for index in self.by_token.get(token, ())
        )

    def strongest(self, addresses: pa.Array) -> pa.Array:
        """Return the highest-priority matching ``rule`` for each address, or null if none matches."""
        indices = [
            next(
                (
                    index
                    for index in self.candidates(address)
                    if self._fits(index, address)
                ),
                None,
            )
            for address in addresses.to_pylist()
        ]
        return self.rules.take(pa.array(indices, pa.int32()))

    def _fits(self, index: int, address: str) -> bool:
        if index not in self.compiled:
            self.compiled[index] = re.compile(self.expressions[index], re.ASCII)
        return self.compiled[index].match(address) is not None


def _extract_trigrams(text: str) -> set[str]:
    return {
        TRIGRAM_PREFIX + trigram
        for trigram in re.findall(TRIGRAM_PATTERN, _ascii_lower(text))
    }


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
