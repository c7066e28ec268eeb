import random
import re

import pytest

from areapulse.llm.queries import URL_RULES, run_url_verdicts
from areapulse.llm.queries_sql import URL_VERDICTS
from areapulse.llm.url_filter import apply_url_rules
from tests.llm.corpora import assert_equals_sql, with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, collect_row_counts


def evaluate_urls(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        "host",
        "rule",
        "digest",
    )
    result_df = apply_url_rules(
        pages_df,
        spark.createDataFrame(rules, "action string, host string, path string"),
        **options,
    )
    return result_df.select("url", "host", "path", "rule", "verdict")


def test_example_urls_get_expected_verdicts(spark):
    expected = [
        (
            "https://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        ("://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        (
            "x://com/de/" + "a" * 100_000,
            "com",
            "/de/" + "a" * 100_000,
            "com/de/",
            "block",
        ),
        *[("http://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow")] * 2,
        *((url, "", "", None, "allow") for url in (None, "", "example.org/es/")),
    ]
    assert collect_row_counts(
        evaluate_urls(spark, [row[0] for row in expected], URL_RULES)
    ) == to_multiset(*expected)


def test_matches_brute_force_with_hash_prefix_collisions_and_ties(spark):
    rng = random.Random(2)

    def random_host_and_path():
        return (
            ".".join(rng.choices("abc", k=rng.randint(1, 4))),
            "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5))),
        )

    def build_expected_row(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), rule[0], len(rule[1])),
            default=None,
        )
        return (
            f"s://{host}{path}",
            host,
            path,
            best and best[1] + best[2],
            best[0] if best else "block",
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(300)
    ]
    expected = [build_expected_row(*random_host_and_path()) for _ in range(500)]
    assert collect_row_counts(
        evaluate_urls(
            spark, [row[0] for row in expected], rules, default="block", prefix_bytes=1
        )
    ) == to_multiset(*expected)


def test_malformed_rules_and_empty_tables(spark):
    rules = [("block", "A", None), ("block", None, "/"), ("block", "", "")]
    assert collect_row_counts(
        evaluate_urls(spark, ["s://a", "s:///"], rules), "rule"
    ) == to_multiset(("a",), (None,))
    assert collect_row_counts(
        evaluate_urls(spark, ["s://a/"], []), "rule", "verdict"
    ) == to_multiset((None, "allow"))
    assert evaluate_urls(spark, [], URL_RULES).collect() == []
    with pytest.raises(Exception, match="allow or block"):
        evaluate_urls(spark, [], [("deny", "a", "/")])


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    verdicts_df = run_url_verdicts(spark, sample_dir)
    assert_equals_sql(verdicts_df, URL_VERDICTS, sample_dir, "pages")
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_executed_plan(verdicts_df)
    )
