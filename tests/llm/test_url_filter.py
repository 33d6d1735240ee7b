"""Tests for the Bloom filter cascade and URL filtering. All hostnames are synthetic."""

from __future__ import annotations

import pytest

from tests.llm.support import (
    assert_passthrough_columns_preserved,
    add_conflicting_columns,
)
from tests.support import make_df, get_query_plan, collect_rows, collect_tuples
from tremorlake.llm import queries, sql
from tremorlake.llm.bloom_cascade import build_cascade, filter_listed_keys
from tremorlake.llm.url_filter import evaluate_urls

RULES_SCHEMA = "verdict string, host string, path string"


def test_verdicts_match_reference_sql(corpus):
    corpus.check(queries.filter_urls, sql.URL_VERDICTS)


def test_cascade_uses_multiple_levels_and_few_bits_per_key(spark):
    all_keys_df = spark.range(200_000).selectExpr("string(id) as key")
    cascade = build_cascade(all_keys_df.filter("key like '%0'"), all_keys_df)
    assert len(cascade.levels) >= 3 and cascade.n_bytes < 1.5 * 20_000


@pytest.mark.parametrize(
    "cascade_keys", [10**6, 15_000], ids=["one cascade", "two cascades"]
)
def test_membership_is_exact_for_all_input_keys(spark, cascade_keys):
    df = spark.range(100_000).selectExpr("id", "array(string(id), null, 'hot') as keys")
    listed_keys_df = spark.range(0, 200_000, 10).selectExpr("string(id) as key")
    filtered_df = filter_listed_keys(df, "keys", listed_keys_df, cascade_keys)
    assert "Join" not in get_query_plan(filtered_df)
    assert collect_tuples(filtered_df.filter("size(keys) > 0")) == [
        (i, [str(i)]) for i in range(0, 100_000, 10)
    ]


def test_applies_rule_precedence_with_nulls_duplicates_and_conflicting_columns(spark):
    rules = [
        *[("allow", "A.test", None)] * 2,
        ("block", "test", "/xy"),
        ("allow", "a.test", "/"),
        ("allow", "b.test", "/tie"),
        ("block", "b.test", "/tie"),
        ("allow", "bad.example", "/ok"),
        (None, "c.test", ""),
        ("block", None, "/"),
    ]
    expected = {
        "http://a.test": ("a.test", "allow"),
        "http://a.test/xyz": ("a.test/", "allow"),
        "http://c.test/xyz" + "z" * 100_000: ("test/xy", "block"),
        "http://" + "w." * 50_000 + "b.test/tied": ("b.test/tie", "block"),
        "http://www.bad.example/ok": ("bad.example/ok", "allow"),
        "http://www.bad.example/o": (None, "block"),
        "http://notbad.example/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages_df = add_conflicting_columns(
        make_df(spark, [(url,) for url in expected] * 2, "url string"),
        "host",
        "Rule",
        "key",
        "kind",
    )
    blocklist_df = make_df(
        spark, [("Bad.example",), ("bad.example",), ("",), (None,)], "domain string"
    )
    results = collect_rows(
        evaluate_urls(pages_df, make_df(spark, rules, RULES_SCHEMA), blocklist_df)
    )
    assert [(row["rule"], row["verdict"]) for row in results] == [
        *expected.values()
    ] * 2
    assert_passthrough_columns_preserved(results)


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    pages_df = make_df(spark, [("http://a.test/",)], "url string")
    blocklist_df = make_df(spark, [("a.test",)], "domain string")
    assert collect_tuples(
        evaluate_urls(
            pages_df, make_df(spark, [], RULES_SCHEMA), blocklist_df.limit(0)
        ),
        "verdict",
    ) == [("allow",)]
    assert not collect_rows(
        evaluate_urls(pages_df.limit(0), make_df(spark, [], RULES_SCHEMA), blocklist_df)
    )
    with pytest.raises(ValueError, match="maybe a.test/"):
        evaluate_urls(
            pages_df,
            make_df(spark, [("maybe", "a.test", "/")], RULES_SCHEMA),
            blocklist_df,
        )
