"""Tests for URL rules and Bloom filter cascades. All URLs are synthetic."""

import pyarrow as pa
import pytest

from tests.builders import make_df, sorted_rows
from tests.comparison import assert_matches_sql
from tests.llm.corpus import with_conflicting_columns
from yardledger.llm import queries
from yardledger.llm.bloom_cascade import build_cascade
from yardledger.llm.url_filter import apply_url_rules

RULE_DDL = "verdict string, host string, path string"
RULES = [
    *(tuple(rule.values()) for rule in queries.URL_RULES),
    *[
        ("allow", "Both.test", None),
        ("block", "both.test", ""),
        ("block", "both.test", ""),
    ],
    *[("allow", "a.tie.test", "/"), ("block", "tie.test", "/ab")],
    *[(None, "org", "/"), ("block", None, "/"), ("block", "org/x", "/")],
]

# Each case is an input URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "HTTP://WWW.Example.NET/en/a?b#c",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net?to=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("x://É.org/fr/y://z.net/", "É.org", "/fr/y://z.net/", "org/fr/", "allow"),
    ("http://a.org/x/", "a.org", "/x/", None, "allow"),
    ("http://m.both.test", "m.both.test", "", "both.test", "block"),
    ("http://m.both.test", "m.both.test", "", "both.test", "block"),
    ("http://a.tie.test/abc", "a.tie.test", "/abc", "a.tie.test/", "allow"),
    (f"http://{'a.' * 50_000}net/", f"{'a.' * 50_000}net", "/", "net/", "block"),
    *[(url, "", "", None, "allow") for url in (None, "", "example.net/")],
]


def test_cascade_is_exact_within_size_limit(spark):
    universe_df = spark.range(200_000).selectExpr("string(id % 100000) AS key")
    members_df = spark.range(0, 120_000, 7).selectExpr("string(id) AS key")
    cascade = build_cascade(
        members_df, universe_df, 100_000, max_bytes=2 * members_df.count()
    )
    is_member = cascade.contains(pa.array(map(str, range(100_000))))
    assert is_member.tolist() == [key % 7 == 0 for key in range(100_000)]
    assert len(cascade.levels) > 2


@pytest.mark.parametrize("max_filter_bytes", [1024, 0], ids=["cascade", "join"])
def test_longest_matching_rule_takes_precedence(spark, max_filter_bytes):
    pages_df = make_df(
        spark, "id bigint, url string", enumerate(case[0] for case in CASES)
    )
    conflicting_df = with_conflicting_columns(
        pages_df, "host", "rule", "verdict", "key", "blocks"
    )
    result_df = apply_url_rules(
        conflicting_df,
        make_df(spark, RULE_DDL, RULES),
        max_filter_bytes=max_filter_bytes,
    )
    rows = sorted_rows(result_df, "id", "url", "host", "path", "rule", "verdict", "key")
    assert [row[1:] for row in rows] == [(*case, "clash") for case in CASES]


def test_handles_empty_inputs_and_avoids_shuffles(spark, capsys):
    pages_df = make_df(spark, "url string", [("http://a.net/",)])
    rules_df = make_df(spark, RULE_DDL, RULES)
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    unmatched_df = apply_url_rules(pages_df, rules_df.limit(0), default="block")
    assert sorted_rows(unmatched_df, "rule", "verdict") == [(None, "block")]
    unmatched_df.explain()
    assert not {"Exchange", "Join"} & set(capsys.readouterr().out.split())


def test_full_table_matches_reference_sql(spark, small_tables):
    result_df = queries.url_verdicts(spark, small_tables)
    assert_matches_sql(result_df, small_tables, queries.URL_VERDICTS_SQL)
