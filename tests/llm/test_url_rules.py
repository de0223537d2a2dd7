"""Tests that sweep-based URL rule matching returns the same verdicts as brute-force matching."""

import random

from emotally.llm import queries, statements
from emotally.llm.__main__ import main
from emotally.llm.url_rules import apply_url_rules
from tests.compare import assert_same, physical_plan, rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    run_corpus_sql,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_query_matches_sql_without_python_udfs_or_cross_joins(spark, data_dir):
    result = queries.url_verdicts(spark, data_dir)
    assert not any(
        operator in physical_plan(result)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
    assert_same(result, run_corpus_sql(statements.URL_VERDICTS_SQL, data_dir))


def test_cli_writes_query_result(spark, data_dir, tmp_path):
    main(["url_verdicts", data_dir, f"{tmp_path}/out"])
    assert_same(
        spark.read.parquet(f"{tmp_path}/out"),
        run_corpus_sql(statements.URL_VERDICTS_SQL, data_dir),
    )


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?next=http://org/fr/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("://net/\n", "net", "/\n", "net/", "block"),
        ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        (
            f"ftp://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [(None, case[0]) for case in cases]),
        "host",
        "verdict",
        "stack",
    )
    result_rows = apply_url_rules(
        pages, table(spark, RULES_SCHEMA, queries.URL_RULES)
    ).collect()
    assert_conflicting_columns_preserved(result_rows)
    actual = [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(cases, key=str)


def test_deeply_nested_rules_and_skewed_host_match_brute_force(spark):
    rng = random.Random(1)

    def random_address(max_depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_depth))
        )
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, max_depth)))

    rules = [(*random_address(3), rng.choice(["allow", "block"])) for _ in range(150)]
    addresses = [random_address(5) for _ in range(600)] + [("a.b.a", "/xx")] * 400

    def brute_force_match(host, path):
        matches = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matches, default=(0, 0, "block", None))[2:]

    pages = table(
        spark,
        PAGES_SCHEMA,
        [(i, f"https://{host}{path}") for i, (host, path) in enumerate(addresses)],
    )
    result = apply_url_rules(pages, table(spark, RULES_SCHEMA, rules), default="block")
    expected = [
        (i, *brute_force_match(*address)) for i, address in enumerate(addresses)
    ]
    assert rows(result.select("page_id", "verdict", "rule")) == expected


def test_empty_tables_and_incomplete_rules(spark):
    pages = table(spark, PAGES_SCHEMA, [(1, "http://a.com"), (2, "http://b.org/")])
    incomplete_rules = table(
        spark,
        RULES_SCHEMA,
        [("A.com", None, "block"), (None, "/", "block"), ("org", "/", None)],
    )
    assert rows(apply_url_rules(pages, incomplete_rules).select("page_id", "rule")) == [
        (1, "a.com"),
        (2, None),
    ]
    assert (
        rows(apply_url_rules(pages, incomplete_rules.limit(0)).select("verdict"))
        == [("allow",)] * 2
    )
    assert apply_url_rules(pages.limit(0), incomplete_rules).count() == 0
