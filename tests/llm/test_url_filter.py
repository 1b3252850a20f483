"""Tests for URL rules and learned URL templates. All URLs are synthetic."""

import re

from pyspark.sql import functions as F

from tests.support import frame, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.url_filter import filter_urls, label_by_content

PAGE_SCHEMA = "page_id long, url string, bad boolean"


def expected_rule_verdict(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else "allow"


def test_sample_page_verdicts_match_url_rules(spark, medium_dir):
    urls = dict(
        collect_sorted_rows(
            queries.read_table(spark, medium_dir, "pages"), "page_id", "url"
        )
    )
    verdicts = queries.url_verdicts(spark, medium_dir).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(urls)
    for row in verdicts:
        *expected_fields, verdict = expected_rule_verdict(urls[row.page_id])
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == verdict or row.rule is None


def test_handles_edge_case_urls_and_rows(at_scale):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://COM/",
            "http://com",
            "http://telecom/",
        ),
        *(
            "http://a.EXAMPLE.com/en/1",
            "x://m.www.example.com/en/?q",
            "http://badexample.com/en/",
        ),
        "a://net/es/",
        *("http://example.com/EN/", "http://example.com:80/en/", "http://a.net?/es/"),
        *(
            "http://É.net/fr/#x",
            "a?b://x.net/es/\nc://d",
            "http://x.org" + "/deep" * 50_000,
        ),
    ]
    rows = [
        *((n, url, None) for n, url in enumerate(urls)),
        (4, urls[4], None),
        (None, None, None),
    ]
    conflicting_columns = dict.fromkeys(
        ["host", "shape", "purity", "template"], F.lit("extra")
    )
    pages_df = frame(at_scale, rows, PAGE_SCHEMA).withColumns(conflicting_columns)
    verdicts_df = filter_urls(pages_df, URL_RULES)
    actual = collect_sorted_rows(
        verdicts_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert sorted(actual, key=repr) == sorted(
        ((n, *expected_rule_verdict(url)) for n, url, _ in rows), key=repr
    )


def test_templates_are_generalised_merged_and_classified(spark):
    names = [a + b for a in "abcdef" for b in "uvwxyz"]
    url_patterns = {
        "a.org/news/{number}": (False, "/{any}/{n}"),
        "a.org/blog/{number}/": (False, "/{any}/{n}"),
        "a.org/user/{name}/ads": (True, "/user/*/ads"),
        "a.org/user/{name}/posts": (False, "/user/*/posts"),
        "b.org/news/{number}": (True, "/news/{n}"),
        "b.org/blog/{number}": (False, "/blog/{n}"),
        "b.org/f/{number:016x}abcd.html": (True, "/f/{id}.html"),
    }
    rows = [(0, "http://a.org/once", True)]
    expected = [(0, "/*", "allow")]
    for pattern, (is_bad, template) in url_patterns.items():
        for number, name in enumerate(names):
            url = "http://" + pattern.format(number=number, name=name)
            expected.append((len(rows), template, "block" if is_bad else "allow"))
            # Hold out two thirds of the labels and flip one label per pattern.
            rows.append(
                (len(rows), url, None if number % 3 else is_bad == (number > 0))
            )
    verdicts_df = filter_urls(frame(spark, rows, PAGE_SCHEMA))
    assert (
        collect_sorted_rows(verdicts_df, "page_id", "template", "verdict") == expected
    )


def test_labels_are_derived_from_visible_text(spark):
    pages = [
        "<script>$$$ {{}} ###</script><p>A plain &amp; short page.</p>",
        "WIN!! " * 40,
        None,
    ]
    pages_df = frame(spark, enumerate(pages), "page_id long, html string").withColumn(
        "url", F.lit("")
    )
    assert dict(collect_sorted_rows(label_by_content(pages_df), "page_id", "bad")) == {
        0: False,
        1: True,
        2: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(frame(spark, [], PAGE_SCHEMA), URL_RULES).collect() == []
