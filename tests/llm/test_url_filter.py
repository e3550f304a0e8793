"""Tests for the URL rule trie against a linear scan of all rules. All URLs are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from caretier.llm.jobs import URL_RULES
from caretier.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, apply_url_rules
from caretier.operators.frames import create_local_df
from tests.support import collect_sorted_tuples

hosts = st.text("a.", min_size=1, max_size=4)
paths = st.just("") | st.text("b/", max_size=3).map("/".__add__)

CASES = {
    "https://Blog.EXAMPLE.org/es/x?q=/en/1": (
        "blog.example.org",
        "/es/x",
        "example.org/es/",
    ),
    "http://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/"),
    "http://example.org/es": ("example.org", "/es", "org/"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/"),
    "http://example.org?x=/es/": ("example.org", "", None),
    "http://example.com:80/de/": ("example.com:80", "/de/", None),
    "://É.com/de/a\nb://c.org/": ("É.com", "/de/a\nb://c.org/", "com/de/"),
    "x://com/fr/" + "a/" * 50_000: ("com", "/fr/" + "a/" * 50_000, "com/fr/"),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


@given(
    st.lists(st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), hosts, paths)),
    hosts,
    paths,
)
def test_trie_returns_longest_matching_rule(rules, host, path):
    matches = [
        (len(rule.host + rule.path), rule.verdict, len(rule.host), rule)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert RuleTrie(rules).match(host, path) == max(matches, default=[None])[-1]


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    pages_df = create_local_df(spark, zip([*CASES] * 2), "url string")
    pages_df = pages_df.selectExpr(
        "url", "1 AS host", "2 AS rule", "3 AS verdict", "4 AS other"
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    result_rows = apply_url_rules(pages_df, URL_RULES).collect()
    assert len(result_rows) == 2 * len(CASES)
    for row in result_rows:
        assert (row.host, row.path, row.rule) == CASES[row.url]
        assert (row.verdict, row.other) == (verdicts.get(row.rule, ALLOW), 4)
    assert apply_url_rules(pages_df.limit(0), URL_RULES).isEmpty()
    assert set(
        collect_sorted_tuples(
            apply_url_rules(pages_df, [], default=BLOCK), "rule", "verdict"
        )
    ) == {(None, BLOCK)}


def test_rejects_invalid_or_too_many_rules(spark):
    with pytest.raises(ValueError, match="not a rule"):
        RuleTrie([Rule("deny", "org")])
    with pytest.raises(ValueError, match="max_rules=4"):
        apply_url_rules(
            create_local_df(spark, [], "url string"), URL_RULES, max_rules=4
        )
