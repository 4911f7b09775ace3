"""The hosts and rules in this file are synthetic test data."""

from __future__ import annotations

import itertools
import random

import pytest

from moodwire.llm import queries, queries_sql
from moodwire.llm.url_rules import RULES_SCHEMA, apply_url_rules
from tests.comparison import assert_matches_sql, assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string"


def test_longest_matching_rule_takes_precedence(wide_frame, frame):
    deep_host = "a." * 5000 + "net"
    cases = [
        (
            "http://example.com/en/x?y=/z",
            "example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        (
            "HTTPS://A.WWW.Example.COM/en/#/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?to=http://b.net/fr/", "example.com", "", None, "allow"),
        ("://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", "block"),
        (f"x://{deep_host}{'/es' * 5000}", deep_host, "/es" * 5000, "net/es/", "block"),
        *((url, "", "", None, "allow") for url in ("example.com/en/", "", None)),
    ]
    rows = [*enumerate(cases), (0, cases[0]), (None, cases[1]), (None, cases[1])]
    rules = frame(queries.URL_RULES, RULES_SCHEMA)
    actual = apply_url_rules(
        wide_frame([(page_id, case[0]) for page_id, case in rows], PAGES_SCHEMA), rules
    )
    assert_same_rows(actual, [(page_id, *case[1:]) for page_id, case in rows])
    assert apply_url_rules(wide_frame([], PAGES_SCHEMA), rules).collect() == []


def test_default_action_applies_without_valid_rules(frame):
    rules = frame(
        [(None, "org", "/"), ("allow", None, "/"), ("perhaps", "org", None)],
        RULES_SCHEMA,
    )
    actual = apply_url_rules(
        frame([(1, "http://a.org/")], PAGES_SCHEMA), rules, default="block"
    )
    assert_same_rows(actual, [(1, "a.org", "/", None, "block")])


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_hash_prefix_collisions_do_not_change_verdicts(
    frame, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("moodwire.runtime.MAX_BROADCAST_ROWS", max_broadcast_rows)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product(["a", "b", "ab"], repeat=n)
    ]
    host_paths = list(
        itertools.product(hosts, ["", "/", "/x", "/x/", "/xy", "/x/y", "/x/y/"])
    )
    rng = random.Random(0)
    rules = [
        (rng.choice(["allow", "block"]), *rng.choice(host_paths)) for _ in range(150)
    ]

    def get_expected_verdict(host, path):
        matches = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, action)
            for action, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    pages = frame(
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(host_paths)],
        PAGES_SCHEMA,
    )
    actual = apply_url_rules(pages, frame(rules, RULES_SCHEMA), prefix_bytes=1)
    assert_same_rows(
        actual,
        [(n, *pair, *get_expected_verdict(*pair)) for n, pair in enumerate(host_paths)],
    )


def test_sample_verdicts_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), queries_sql.URL_VERDICTS, sample_dir
    )
