"""Tests for token-indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import fnmatch
import itertools
import random
import re
import time

import pyarrow as pa
import pytest

from tests.comparison import get_physical_plan
from tests.llm.corpora import sort_rows, run_sql, table
from tidewright.llm import jobs, statements, url_filters
from tidewright.llm.kernels.url_rules import RuleIndex, rule_to_regex
from tidewright.llm.url_filters import (
    Rule,
    index_rules_by_token,
    evaluate_urls,
    filter_allowed_pages,
    create_rules_df,
)

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "://",
        "example.org/es/",
        "http://",
        "x:///es/",
        "http://example.org",
        "http://example.org?/es/",
    ),
    *(
        "HTTP://WWW.EXAMPLE.ORG/ES/",
        "http://example.org:80/es/",
        "http://a@example.org/es/",
        "http://.org/",
    ),
    *(
        "http://badexample.org/es/",
        "http://İ.Éxample.org/es/",
        "http://a\n.org/\n#\n",
        "http://example.org./es/",
    ),
    *(
        "a?b://com/de/",
        "http://a.net/?u=http://b.com/de/",
        "http://a.net/example.org/es/",
        "http://poKer.net/",
    ),
]


@pytest.fixture(params=["broadcast", "joined"])
def either_route(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(url_filters, "MAX_BROADCAST_BYTES", -1)


def pages(spark, rows):
    df = table(spark, rows, page_id=pa.int64(), url=pa.string())
    return df.selectExpr(
        "*",
        *(
            f"'{name}' AS {name}"
            for name in ("host", "rule", "address", "token", "verdict")
        ),
    )


def ascii_lower(text: str) -> str:
    return "".join(char.lower() if char.isascii() else char for char in text)


def matches_pattern(text: str, pattern: str) -> bool:
    mid_token_offsets = {
        i
        for i in range(1, len(text))
        if text[i - 1 : i + 1].isascii() and text[i - 1 : i + 1].isalnum()
    }
    spans = itertools.combinations_with_replacement(
        [i for i in range(len(text) + 1) if i not in mid_token_offsets], 2
    )
    return any(
        fnmatch.fnmatchcase(text[start:end], pattern.replace("?", "[?]"))
        for start, end in spans
    )


def reference_url_filter(url: str | None, rules: list[Rule]) -> tuple:
    address = (url or "").partition("://")[2]
    host = ascii_lower(
        "".join(itertools.takewhile(lambda char: char not in "/?#", address))
    )
    path = address[len(host) :].partition("?")[0].partition("#")[0]

    def matches_url(rule: Rule) -> bool:
        if rule.kind != "site":
            return matches_pattern(
                host if rule.kind == "host" else ascii_lower(address[len(host) :]),
                ascii_lower(rule.text),
            )
        domain, slash, path_prefix = rule.text.partition("/")
        return f".{host}".endswith(f".{ascii_lower(domain)}") and path.startswith(
            slash + path_prefix
        )

    matching_rules = sorted(
        filter(matches_url, rules),
        key=lambda r: (r.kind != "site", -len(r.text), r.verdict != "block", r),
    )
    return host, path, *(matching_rules[0] if matching_rules else (None, None, "allow"))


def test_verdicts_match_brute_force(spark, either_route):
    rng = random.Random(3)

    def random_string(parts: str, max_parts: int) -> str:
        return "".join(rng.choices(parts.split(), k=rng.randint(1, max_parts)))

    def random_site() -> str:
        return (
            random_string("a. b. ab. A.", 2)
            + random_string("org net", 1)
            + rng.choice(["", "/", "/" + random_string("a B / 1 * .", 3)])
        )

    patterns = [("site", random_site()) for _ in range(20)]
    patterns += [
        (kind, "a" * rng.randrange(2) + random_string("a b 1 * . - / ? é", 4) + "b")
        for kind in ("host", "path") * 30
    ]
    patterns += [("path", "*11*"), ("host", "b-*"), ("path", "?a"), ("host", "poker")]
    rules = [
        *jobs.SITE_RULES,
        *(Rule(*rule, rng.choice(url_filters.VERDICTS)) for rule in patterns * 2),
    ]
    urls = [
        f"http://{random_string('a B 1 . - é', 5)}{random_site()}{random_string('a b B 1 / ? # . * é', 7)}"
        for _ in range(500)
    ]
    rows = list(enumerate(urls + EDGE_CASE_URLS))
    rows += [rows[0], (1, urls[2]), (None, urls[3]), (None, None)]

    verdicts_df = evaluate_urls(
        pages(spark, rows),
        create_rules_df(spark, [*rules, ("site", None, None), ("host", "", "block")]),
    )

    expected = [(page_id, *reference_url_filter(url, rules)) for page_id, url in rows]
    assert sort_rows(verdicts_df.collect()) == sort_rows(expected)
    assert {row[3] for row in expected} == {"site", "host", "path", None}


def test_rule_is_indexed_and_looked_up_by_rarest_whole_token(spark):
    rows = enumerate(
        [
            "http://example.org/en/12",
            "http://example.net/en/",
            "http://other.org/en/",
            "http://a.org/",
        ]
    )
    rules = [("site", "example.org/en/1", "block"), ("host", "*track*", "block")]
    rules += [("site", f"shop{i}.example.org/", "block") for i in range(2000)]

    index_df = index_rules_by_token(pages(spark, rows), create_rules_df(spark, rules))

    tokens = {row.rule.text: row.token for row in index_df.collect()}
    assert (
        tokens["example.org/en/1"],
        tokens["*track*"],
        tokens["shop7.example.org/"],
    ) == ("example", "*ack", "shop7")
    assert len(RuleIndex(index_df.toArrow()).candidates("shop7.example.org/en/")) == 2


def test_rule_without_whole_token_is_indexed_by_rarest_ngram(spark):
    rows = enumerate(["http://back.net/", "http://Extra.net/", "http://a.net/stack"])
    rules_df = create_rules_df(
        spark, [("host", "*TRACK*", "block"), ("path", "*a*", "block")]
    )
    tokens = {
        row.rule.text: row.token
        for row in index_rules_by_token(pages(spark, rows), rules_df).collect()
    }
    assert tokens == {"*TRACK*": "*rac", "*a*": ""}


def test_ngram_indexed_rules_have_no_false_negatives(spark, either_route):
    rng = random.Random(4)

    def random_string(min_length: int, max_length: int) -> str:
        return "".join(rng.choices("abB1", k=rng.randint(min_length, max_length)))

    templates = [("host", "*{}*"), ("host", "{}*"), ("path", "*{}"), ("path", "/{}*1*")]
    rules = [
        Rule(
            kind, template.format(random_string(3, 5)), rng.choice(url_filters.VERDICTS)
        )
        for kind, template in templates * 8
    ]
    rows = list(
        enumerate(
            f"http://{random_string(2, 8)}.net/{random_string(2, 8)}"
            for _ in range(300)
        )
    )

    actual = evaluate_urls(pages(spark, rows), create_rules_df(spark, rules)).collect()

    assert sorted(actual) == [
        (page_id, *reference_url_filter(url, rules)) for page_id, url in rows
    ]
    assert len({row.rule for row in actual}) > 15


def test_explode_does_not_copy_long_url_per_token(spark, monkeypatch):
    monkeypatch.setattr(url_filters, "MAX_BROADCAST_BYTES", -1)
    plans, original_stage = [], url_filters.stage
    monkeypatch.setattr(
        url_filters,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or original_stage(df),
    )
    long_url = "http://a.net/" + "/".join(map(str, range(150_000))) + "/cart/"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        verdicts_df = evaluate_urls(
            pages(spark, [(1, long_url)] * 2),
            create_rules_df(spark, url_filters.COMMON_RULES),
        )
        assert verdicts_df.select("rule").collect() == [("/cart/",)] * 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"Generate explode.*, \[digest#\d+L\], false, \[token#", plans[-1])


def test_filter_preserves_columns_and_duplicate_rows(spark, either_route):
    rows = [
        (1, "http://casino.net/"),
        (2, "http://casinos.net/"),
        (2, "http://casinos.net/"),
        (3, None),
    ]
    pages_df = pages(spark, [*rows, (4, "http://a.net/" + "x/" * 500_000 + "cart/")])
    allowed_df = filter_allowed_pages(
        pages_df, create_rules_df(spark, url_filters.COMMON_RULES)
    )
    assert allowed_df.columns == pages_df.columns
    assert sorted(allowed_df.collect()) == sorted(
        pages_df.filter("page_id IN (2, 3)").collect()
    )


def test_small_index_avoids_shuffling_pages(spark):
    allowed_df = filter_allowed_pages(
        pages(spark, [(1, "http://a.net/")]),
        create_rules_df(spark, url_filters.COMMON_RULES),
    )
    assert "Exchange" not in get_physical_plan(allowed_df)


def test_many_wildcards_avoid_catastrophic_backtracking():
    start_time = time.process_time()
    assert not re.match(rule_to_regex("path", "/*/*/*/*/*/end"), "host" + "/" * 200_000)
    assert time.process_time() - start_time < 2


def test_handles_empty_pages_and_empty_rules(spark, either_route):
    assert (
        evaluate_urls(
            pages(spark, []), create_rules_df(spark, jobs.SITE_RULES)
        ).collect()
        == []
    )
    verdicts_df = evaluate_urls(
        pages(spark, [(1, "a://b/c")]), create_rules_df(spark, []), default="block"
    )
    assert verdicts_df.collect() == [(1, "b", "/c", None, None, "block")]


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="unknown kind or verdict"):
        evaluate_urls(
            pages(spark, []), create_rules_df(spark, [("site", "org/", "deny")])
        )


def test_job_matches_reference_sql(spark, data_dir):
    actual = sort_rows(jobs.evaluate_url_filters(spark, data_dir).collect())
    assert actual == run_sql(statements.URL_VERDICTS_SQL, data_dir)
    assert {row[3] for row in actual} == {
        None,
        *(rule.text for rule in jobs.SITE_RULES),
    }
