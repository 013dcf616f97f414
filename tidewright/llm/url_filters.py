"""Filter pages by URL against allow and block lists of any size.

A URL's *host* runs from its first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased. Its *path*
runs from there to the next ``?`` or ``#``. A rule has a ``kind``, a ``text`` and a ``verdict``, ``allow`` or ``block``:

- ``site``: a host and a path prefix, such as ``example.org/es/``. It also matches all subdomains of that host.
- ``host``: a pattern anywhere in the host, such as ``casino`` or ``ads*.cdn``.
- ``path``: a pattern anywhere after the host, including the query string, such as ``/wp-admin/`` or ``sessionid=``.

Patterns are ASCII case-insensitive, and ``*`` is a wildcard for any characters. A match cannot start or end inside an
alphanumeric run unless the pattern has a ``*`` there. When several rules match, site rules take precedence over
patterns, then longer rules over shorter ones, then ``block`` over ``allow``.

An inverted index avoids testing each URL against every rule. Each rule is indexed by the one of its literal tokens that
occurs in the fewest input URLs. A rule without a complete token, such as ``*track*``, is indexed by a trigram instead.
A URL's tokens are used to look up a few candidate rules, and only their regular expressions are evaluated. If the
index's measured size is small enough, it is broadcast and the pages are not shuffled. A larger index is joined on the
token, with the same result.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    rlike,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tidewright.llm.kernels.url_rules import (
    EMPTY_TOKEN,
    TRIGRAM_PATTERN,
    TRIGRAM_PREFIX,
    RULE_KINDS,
    TOKEN_PATTERN,
    RuleIndex,
    compile_rules,
)
from tidewright.llm.runtime import broadcast_kernel
from tidewright.sizing import fits_broadcast
from tidewright.sources.staging import stage, stage_with_metrics, stage_for_join

VERDICTS = ("allow", "block")
MAX_BROADCAST_BYTES = 32 << 20


class Rule(NamedTuple):
    """One row of the rules table."""

    kind: str
    text: str
    verdict: str


# Host keywords for adult, gambling, pharmacy spam, advertising and link-farm sites.
UNWANTED_HOSTS = (
    *("adult", "porn", "xxx", "escort"),
    *("casino", "poker", "bets", "betting"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "spam", "warez"),
)
# Path patterns for pages without prose: logins, shopping carts, session links and tag listings.
UNWANTED_PATHS = (
    "/wp-admin/",
    "/wp-login.php",
    "/login?",
    "/cart/",
    "/checkout/",
    "sessionid=",
    "/tag/*/page/",
)

COMMON_RULES = (
    *(Rule("host", text, "block") for text in UNWANTED_HOSTS),
    *(Rule("path", text, "block") for text in UNWANTED_PATHS),
)


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from ``Rule`` tuples."""
    schema = pa.schema(dict.fromkeys(Rule._fields, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist([Rule(*rule)._asdict() for rule in rules], schema)
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching rule (``kind``, ``rule``) and ``verdict``.

    ``rule`` holds the rule's text. If no rule matches, ``kind`` and ``rule`` are null and the verdict is ``default``.
    A URL that is null or has no ``://`` has an empty host and path, and URLs are never truncated. Each input row
    produces one output row, including duplicates and rows with a null id, so an empty input gives an empty result.
    Extra columns are ignored regardless of their names. Rules with null or empty text are ignored, duplicate rules
    count once, and an unknown kind or verdict raises an error.
    """
    evaluated = _with_best_rule(pages.select("page_id", "url"), rules)
    return evaluated.select(
        "page_id",
        _extract_host().alias("host"),
        regexp_extract(_extract_url_suffix(), r"\A[^?#]*", 0).alias("path"),
        "rule.kind",
        col("rule.text").alias("rule"),
        _verdict(default).alias("verdict"),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the rows of ``pages`` that :func:`evaluate_urls` allows, keeping all columns regardless of their names."""
    aliases = [
        name if name == "url" else f"carried{i}" for i, name in enumerate(pages.columns)
    ]
    evaluated = _with_best_rule(pages.toDF(*aliases), rules)
    return (
        evaluated.filter(_verdict(default) == "allow")
        .select(aliases)
        .toDF(*pages.columns)
    )


def index_rules_by_token(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``rule`` with its regex ``expression`` and index ``token``. Rules sort highest priority first.

    The index token is the one found in the fewest URLs. Ties go to the token found in the fewest rules.
    """
    compiled = arrow_udf(compile_rules, "expression string, tokens array<string>")(
        "rule.kind", "rule.text"
    )
    rule_tokens = _with_rule_priority(rules).withColumn("compiled", compiled)
    rule_tokens = rule_tokens.select(
        "rule", "compiled.expression", explode("compiled.tokens").alias("token")
    )
    rule_tokens, metrics = stage_with_metrics(rule_tokens, fragments=_count_trigrams())

    vocab = stage_for_join(
        rule_tokens.groupBy("token").agg(count("*").alias("n_rules"))
    )
    hits = pages.select(
        _explode_tokens(_normalise_url(), metrics["fragments"] > 0)
    ).join(vocab, "token", "left_semi")
    token_counts = vocab.join(
        hits.groupBy("token").agg(count("*").alias("n_urls")), "token", "left"
    ).fillna(0)
    rarest_token = F.min(struct("n_urls", "n_rules", "token"))["token"].alias("token")
    return (
        rule_tokens.join(stage_for_join(token_counts), "token")
        .groupBy("rule", "expression")
        .agg(rarest_token)
    )


def _with_best_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``rule`` column with the highest-priority rule that matches each ``url``."""
    agg_exprs = {
        "rules": count("*"),
        "bytes": F.sum(octet_length("expression")),
        "fragments": _count_trigrams(),
    }
    index_df, metrics = stage_with_metrics(
        index_rules_by_token(pages, rules), **agg_exprs
    )
    if fits_broadcast(metrics["rules"]) and metrics["bytes"] <= MAX_BROADCAST_BYTES:
        broadcast_index = broadcast_kernel(
            pages.sparkSession, RuleIndex(index_df.toArrow())
        )

        def find_best_rule(url_batch: pa.Array) -> pa.Array:
            return broadcast_index.value.strongest(url_batch)

        return pages.withColumn(
            "rule",
            arrow_udf(find_best_rule, index_df.schema["rule"].dataType)(
                _normalise_url()
            ),
        )

    normalised = pages.withColumn("address", _normalise_url())
    urls = stage(
        normalised.select("address")
        .distinct()
        .withColumn("digest", xxhash64("address"))
    )
    return normalised.join(
        stage(_find_best_rules_by_join(urls, index_df, metrics["fragments"] > 0)),
        "address",
        "left",
    )


def _find_best_rules_by_join(
    urls: DataFrame, index_df: DataFrame, include_trigrams: bool
) -> DataFrame:
    """Return the highest-priority ``rule`` for each ``address`` that matches at least one rule.

    Tokens are shuffled with the URL's hash (``digest``), so a long URL is not shuffled once per token. A hash collision
    only adds extra candidates. Spark can split the skewed partition of a very common token because both sides of that
    join are plain scans.
    """
    candidates = urls.select(
        "digest", _explode_tokens(col("address"), include_trigrams)
    ).join(index_df, "token")
    matches = candidates.join(urls, "digest").filter(rlike("address", "expression"))
    return (
        matches.groupBy("digest", "address")
        .agg(F.min("rule").alias("rule"))
        .drop("digest")
    )


def _with_rule_priority(rules: DataFrame) -> DataFrame:
    is_valid = col("kind").isin(*RULE_KINDS) & col("verdict").isin(*VERDICTS)
    rule = struct(
        (col("kind") != "site").alias("is_pattern"),
        (-length("text")).alias("shortness"),
        (col("verdict") == "allow").alias("allows"),
        *Rule._fields,
    )
    error_msg = format_string(
        "the rule %s has an unknown kind or verdict: %s, %s", "text", "kind", "verdict"
    )
    return rules.filter("text != ''").select(
        when(is_valid, rule).otherwise(raise_error(error_msg)).alias("rule")
    )


def _verdict(default: str) -> Column:
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    return coalesce("rule.verdict", lit(default))


def _extract_host() -> Column:
    return _ascii_lower(regexp_extract(coalesce("url", lit("")), r"://([^/?#]*)", 1))


def _extract_url_suffix() -> Column:
    return regexp_extract(coalesce("url", lit("")), r"(?s)://[^/?#]*(.*)", 1)


def _normalise_url() -> Column:
    return concat(_extract_host(), _extract_url_suffix())


def _explode_tokens(url: Column, include_trigrams: bool) -> Column:
    tokens = array_union(
        regexp_extract_all(_ascii_lower(url), lit(TOKEN_PATTERN), 0), lit([EMPTY_TOKEN])
    )
    if include_trigrams:
        trigrams = regexp_extract_all(_ascii_lower(url), lit(TRIGRAM_PATTERN), 1)
        tokens = array_union(
            tokens,
            transform(trigrams, lambda trigram: concat(lit(TRIGRAM_PREFIX), trigram)),
        )
    return explode(tokens).alias("token")


def _count_trigrams() -> Column:
    return count_if(col("token").startswith(TRIGRAM_PREFIX))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
