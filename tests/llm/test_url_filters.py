"""Test the URL rule trie against a linear scan of the rules. Hosts and credentials are synthetic test data."""

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.errors import SizeLimitError, ValidationError
from stayline.llm import queries, url_filters
from stayline.llm.url_filters import UrlRule, RuleTrie, apply_url_rules
from stayline.operators.bounded import create_literal_df
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

RULES = [UrlRule.parse(line) for line in queries.URL_RULES]
HOSTS = st.text("ab.", max_size=4)
PATHS = st.text("ab/", max_size=4).map(lambda path: path and f"/{path[1:]}")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.builds(UrlRule, st.sampled_from(["allow", "block"]), HOSTS, PATHS),
        max_size=25,
    ),
    HOSTS,
    PATHS,
)
def test_longest_matching_rule_takes_precedence(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if (not r.host or f".{host}".endswith(f".{r.host}")) and path.startswith(r.path)
    ]
    best_match = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        default=None,
    )
    assert RuleTrie(rules).longest_match(host, path) == (
        (best_match.host + best_match.path, best_match.verdict)
        if best_match
        else (None, None)
    )


def test_handles_edge_case_urls(spark):
    long_path = "/en" + "/x" * 100_000
    cases = [
        (
            "HTTP://WWW.Example.COM/en/1?x=/#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, "allow"),
        ("://É.net/fr/\nx", "É.net", "/fr/\nx", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (
            f"http://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "a.net/es/")],
    ]
    pages = with_conflicting_columns(
        create_literal_df(
            spark, [(None, case[0]) for case in cases], "page_id long, url string"
        )
    )
    assert_same_rows(
        apply_url_rules(pages, RULES, bare_hosts=False),
        [(None, *case[1:]) for case in cases],
    )
    assert apply_url_rules(pages.limit(0), []).isEmpty()


def test_credentials_ports_and_trailing_dots_do_not_bypass_rules(spark):
    urls = ["http://user:secret@a.net.:8080/es/", "http://www.example.com@b.org/en/"]
    result_df = apply_url_rules(
        create_literal_df(spark, enumerate(urls), "page_id long, url string"),
        RULES,
        default="block",
    )
    assert_same_rows(
        result_df,
        [(0, "a.net", "/es/", "net/es/", "block"), (1, "b.org", "/en/", None, "block")],
    )


def test_rejects_invalid_rules_and_oversized_rule_sets(monkeypatch):
    with pytest.raises(ValidationError):
        RuleTrie([UrlRule.parse("permit com/")])
    monkeypatch.setattr(url_filters, "MAX_RULE_CHARACTERS", 20)
    with pytest.raises(SizeLimitError):
        RuleTrie(RULES)


def test_url_verdicts_match_reference_sql_on_sample_pages(spark, each_data_dir):
    result_df = queries.url_verdicts(spark, each_data_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{each_data_dir}/pages.parquet").create_view("pages")
        assert_same_rows(result_df, pa.table(connection.sql(queries.URL_VERDICTS_SQL)))
    assert "Exchange" not in get_physical_plan(result_df)
