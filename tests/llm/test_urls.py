"""Compare trie-based URL rule matching with a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from millwright.llm import reports
from millwright.llm.urls import apply_url_rules
from tests.llm.corpora import get_physical_plan, with_extra_columns

RULES_SCHEMA = "host string, path string, verdict string"


def compute_expected_verdict(url: str | None, rules) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return host, path, rule, verdict


def test_sample_verdicts_match_reference_without_shuffle(spark, sample_dir):
    urls = (
        reports.read_corpus_table(spark, sample_dir, "pages")
        .select("page_id", "url")
        .collect()
    )
    report_df = reports.url_verdicts(spark, sample_dir)
    expected = {
        page_id: compute_expected_verdict(url, reports.URL_RULES)
        for page_id, url in urls
    }
    assert {row[0]: row[1:] for row in report_df.collect()} == expected
    assert "Exchange" not in get_physical_plan(report_df)


@pytest.mark.parametrize("max_trie_bytes", [10**6, 0])
def test_random_and_edge_case_urls_match_reference(spark, either_plan, max_trie_bytes):
    rng = random.Random(0)

    def make_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )

    def make_path(max_segments: int) -> str:
        return "".join(
            rng.choices(["/", "/x", "/y", "/xy"], k=rng.randint(0, max_segments))
        )

    rules = [
        (make_host(3), make_path(3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    urls = [
        f"http://{make_host(4)}{make_path(4)}{rng.choice(['', '?q=/x', '#/y'])}"
        for _ in range(400)
    ]
    urls += [
        None,
        None,
        "",
        "a/x",
        "://",
        "x://A.B",
        "x://É/x",
        "x://a:80/x",
        "x://a?u=y://b/",
        "x://a/x\n/y",
    ]
    urls += ["x://a/" + "x" * 10**5, *["x://a/x"] * 30]
    pages_df = with_extra_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"),
        "rule",
        "host",
        "node",
    )
    rows = apply_url_rules(
        pages_df,
        spark.createDataFrame(rules, RULES_SCHEMA),
        max_trie_bytes=max_trie_bytes,
    ).collect()
    assert len(rows) == len(urls) and {row.node for row in rows} == {"node"}
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == compute_expected_verdict(
            row.url, rules
        )


def test_precedence_defaults_and_edge_case_rules(spark):
    rules = [
        ("ORG", None, "allow"),
        ("b.org", "/en/1", None),
        ("b.org", "/en/12", "allow"),
        (None, "/", "allow"),
    ]
    rules += [("c.org", "/", "allow"), ("c.org", "/", "block")]
    expected = {
        "http://a.b.org/en/19": ("b.org/en/1", "block"),
        "http://a.b.org/en/123/4": ("b.org/en/12", "allow"),
        "http://ab.org/en/19": ("org", "allow"),
        "http://c.org/": ("c.org/", "block"),
        "http://org.net/": (None, "block"),
    }
    pages_df = spark.createDataFrame([(url,) for url in expected], "url string")
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    )
    assert {
        row.url: (row.rule, row.verdict) for row in verdicts_df.collect()
    } == expected


def test_empty_tables(spark):
    pages_df = spark.createDataFrame([("x://a/",)], "url string")
    empty_rules_df = spark.createDataFrame([], RULES_SCHEMA)
    assert apply_url_rules(pages_df, empty_rules_df).first()[1:] == (
        "a",
        "/",
        None,
        "allow",
    )
    assert apply_url_rules(pages_df.limit(0), empty_rules_df).collect() == []
