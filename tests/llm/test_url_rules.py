"""Tests for the URL rule token index against brute-force matching of every rule and URL. The URLs are synthetic."""

import random
import re

import pytest

from tapmart.llm.jobs import url_verdicts
from tapmart.llm.url_rules import (
    find_candidate_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tapmart.specs import spec_sql
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    CONFLICTING_COLUMNS,
    query_duckdb,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.support import make_df, collect_rows, settings

PATTERNS = "pattern string, verdict string"
SITES = "host string, path string, verdict string"
# Each URL with its expected host, path, site rule and verdict.
CASES = (
    (None, "", "", None, "allow"),
    ("example.net/casino", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.NET/en/A?b=/c#d",
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?x=/", "a.net", "", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://İnternet/", "İnternet", "/", None, "allow"),
    ("http://a.com/r/http://b.net/", "a.com", "/r/http://b.net/", None, "allow"),
    ("http://casino.org/fr/1", "casino.org", "/fr/1", "org/fr/", "allow"),
    ("http://Casino.org/de/1", "casino.org", "/de/1", None, "block"),
    ("http://occasinos.org/\n#casino", "occasinos.org", "/\n", None, "allow"),
    (
        "http://a.com/download/" + "x/" * 9000 + "y.EXE",
        "a.com",
        "/download/" + "x/" * 9000 + "y.EXE",
        None,
        "block",
    ),
)


def test_sample_verdicts_match_reference_sql(spark, sample):
    assert collect_rows(url_verdicts(spark, sample)) == query_duckdb(
        spec_sql("url_verdicts"), sample
    )


def test_edge_case_urls_match_expected_values_and_sql_with_broadcast_disabled(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, pages=[(n, case[0]) for n, case in enumerate(CASES)] * 2
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        verdicts = collect_rows(url_verdicts(spark, data_dir))
    assert [row[1:5] for row in verdicts[::2]] == [case[1:] for case in CASES]
    assert verdicts == query_duckdb(spec_sql("url_verdicts"), data_dir)


@pytest.mark.parametrize("seed", [0, 1])
def test_token_index_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    addresses = [
        "".join(rng.choices(["a", "b", "ab", "1", ".", "/", "-", "("], k=9))
        for _ in range(300)
    ]
    patterns = {
        "".join(rng.choices(["a", "B", "ab", "1", ".", "/", "(", "*"], k=n % 5 + 2))
        for n in range(200)
    }

    def match_pattern(pattern, address):
        boundary = r"(?!(?<=\w)\w)"
        return re.search(
            boundary + ".*".join(map(re.escape, pattern.split("*"))) + boundary,
            address,
            re.IGNORECASE,
        )

    def find_best_pattern(address):
        return max(
            (p for p in patterns if match_pattern(p, address)),
            key=lambda p: (len(p), p),
            default=None,
        )

    pages_df = table(
        spark,
        "pages",
        [(n, f"http://{address}") for n, address in enumerate(addresses)],
    )
    verdicts_df = apply_url_rules(
        pages_df,
        compile_pattern_rules(
            make_df(spark, PATTERNS, [(pattern, "block") for pattern in patterns])
        ),
    )
    assert collect_rows(verdicts_df, "page_id", "rule") == list(
        enumerate(map(find_best_pattern, addresses))
    )


def test_wildcard_near_match_on_long_url_avoids_catastrophic_backtracking(spark):
    long_path = "/a/b" * 20_000
    pages_df = table(
        spark,
        "pages",
        [
            (1, f"http://end.com{long_path}/ending"),
            (2, f"http://end.com{long_path}/ending/end"),
        ],
    )
    rules_df = compile_pattern_rules(
        make_df(spark, PATTERNS, [("/a/*/b/*/a/*/b/*/end", "block")])
    )
    assert collect_rows(apply_url_rules(pages_df, rules_df), "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
    ]


def test_rule_is_candidate_only_for_urls_with_its_rarest_token(spark):
    pages_df = table(
        spark,
        "pages",
        [(n, f"http://www.example.com/shop{n}/item") for n in range(200)],
    )
    rules_df = compile_site_rules(
        make_df(
            spark,
            SITES,
            [("www.example.com", f"/shop{n}/", "block") for n in range(100, 300)],
        )
    )
    assert find_candidate_rules(pages_df, rules_df).count() == 100


def test_ignores_incomplete_rules_blocks_on_ties_and_preserves_extra_columns(spark):
    sites = [
        ("A.com", None, "allow"),
        ("a.com", "", "block"),
        ("b.com", "/ne", "allow"),
        (None, "/", "allow"),
    ]
    patterns = [(None, "allow"), ("", "allow"), ("com", None)]
    rules_df = compile_site_rules(make_df(spark, SITES, sites * 2)).union(
        compile_pattern_rules(make_df(spark, PATTERNS, patterns))
    )
    pages_df = with_conflicting_columns(
        table(
            spark,
            "pages",
            [(1, "x://a.com"), (2, "x://b.com/news"), (None, "x://c.com/")],
        )
    )
    verdicts_df = apply_url_rules(
        pages_df.withColumnRenamed("key", "verdict"), rules_df, default="review"
    )
    assert collect_rows(verdicts_df, "page_id", "verdict") == [
        (None, "review"),
        (1, "block"),
        (2, "allow"),
    ]
    assert verdicts_df.columns == [
        "page_id",
        "url",
        *CONFLICTING_COLUMNS[1:],
        "host",
        "path",
        "rule",
        "rule_kind",
        "verdict",
    ]
