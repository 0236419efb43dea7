"""Tests for rule-based and vocabulary-based URL filtering. All URLs are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regionfeed.llm import queries
from regionfeed.llm.url_filter import Vocabulary, classify_urls
from tests.llm import brute_force
from tests.llm.corpus import read_table, add_text_columns
from tests.support import create_df, collect_sorted_rows


def collect_url_verdicts(spark, urls, *columns, **options) -> dict:
    pages_df = add_text_columns(
        create_df(spark, "url string", [(url,) for url in urls]), "host", "rule"
    )
    return {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            classify_urls(pages_df, **options), "url", *columns
        )
    }


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.COM/en/x?q=/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://www.example.com/en/xxx": (
            "www.example.com",
            "/en/xxx",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/#x": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://É.net/fr/\nhttp://b/": ("É.net", "/fr/\nhttp://b/", "net/fr/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    columns = "host", "path", "rule", "verdict"
    assert (
        collect_url_verdicts(spark, expected, *columns, rules=queries.URL_RULES)
        == expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.example/XXX1": ("block",),
        "http://a.example/?q=%78xx": ("block",),
        "http://casino-win.example/": ("block",),
        "http://casino.example/casino/casino": ("allow",),
        "http://free-farm.example/": ("allow",),
        "http://essex-alphabet.example/xxxl/specialist": ("allow",),
        "http://" + "a." * 100_000 + "porn": ("block",),
    }
    assert collect_url_verdicts(spark, expected, "verdict") == expected


def test_supports_custom_vocabulary(spark):
    vocabulary = Vocabulary(
        strict=(), soft={"a": 5.0, "a-b": 0.5, "c": 0.1}, threshold=5.5
    )
    expected = {"a": (5.0, "allow"), "a.c": (5.1, "allow"), "a-b": (5.5, "block")}
    assert (
        collect_url_verdicts(
            spark, expected, "soft_weight", "verdict", vocabulary=vocabulary
        )
        == expected
    )
    assert collect_url_verdicts(
        spark, ["xxx"], "verdict", vocabulary=Vocabulary((), {})
    ) == {"xxx": ("allow",)}


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    assert collect_url_verdicts(spark, []) == {}
    with pytest.raises(ValueError, match="allow or block"):
        collect_url_verdicts(spark, [], rules={"com/": "maybe"})


def test_longer_host_breaks_tie_between_equal_length_rules(spark):
    rules = {"org/docs/": "block", "docs.org/": "allow"}
    verdicts = collect_url_verdicts(
        spark, ["http://docs.org/docs/"], "rule", "verdict", rules=rules
    )
    assert list(verdicts.values()) == [("docs.org/", "allow")]


def test_loads_vocabulary_from_file(tmp_path):
    (tmp_path / "terms.csv").write_text(
        "terms,innocent_use\nA b,none\nc,rare\nd,0.25\n"
    )
    expected = Vocabulary(("a", "b"), {"c": 1.5, "d": 0.25})
    assert Vocabulary.from_file(tmp_path / "terms.csv") == expected


def test_query_matches_brute_force_for_rules_strict_terms_and_soft_terms(
    spark, sample_dir, tmp_path
):
    vocabulary = Vocabulary.from_file()
    rng = random.Random(1)
    path_parts = [
        *vocabulary.strict[:3],
        *list(vocabulary.soft)[::4],
        "essex",
        "%78xx",
        "BONUS",
        "/en/",
    ]
    hosts = [
        "www.example.com",
        "a.example.com",
        "b.example.net",
        "c.example.org",
        "example",
    ]
    urls = [row["url"] for row in read_table(sample_dir, "pages")] + [
        None,
        "",
        "xxx",
    ] * 2
    for _ in range(600):
        path = rng.choice(["-", "/", "", "?"]).join(
            rng.choices(path_parts, k=rng.randrange(4))
        )
        urls.append(
            f"https://{rng.choice(hosts)}{rng.choice(['/en/', '/es/', '/'])}{path}"
        )
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )

    expected = [
        brute_force.classify_url(url, queries.URL_RULES, vocabulary) for url in urls
    ]
    result_rows = sorted(
        collect_sorted_rows(queries.url_verdicts(spark, str(tmp_path)))
    )
    assert [row[1:] for row in result_rows] == expected
    assert {row[-1] >= 2 for row in result_rows if row[3:5] == (None, "block")} == {
        True,
        False,
    }
    assert {row[3] for row in result_rows} >= {
        None,
        "com/",
        "net/es/",
        "example.com/en/",
    }
