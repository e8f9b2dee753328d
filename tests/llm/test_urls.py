"""Tests for URL classification. All URLs and pages are synthetic."""

import pytest
from pyspark.sql.functions import col

from orderflow.llm import frames, queries, urls
from orderflow.llm.statements import RULED_URLS
from orderflow.llm.urls import ALLOW, BLOCK, Rule, content_label, classify_urls
from tests.llm.corpus import random_text, sql_rows, with_clashing_columns
from tests.support import row_multiset


def pages(spark, labelled_urls):
    rows = [
        (page_id, url, is_good) for page_id, (url, is_good) in enumerate(labelled_urls)
    ]
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, is_good boolean")
    )


def test_rule_verdicts_match_reference_sql_on_sample(spark, sample_folder):
    classified_rows = queries.url_verdicts(spark, sample_folder).collect()
    rule_verdicts = [
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in classified_rows
    ]
    assert row_multiset(rule_verdicts) == row_multiset(
        sql_rows(sample_folder, "pages", RULED_URLS)
    )
    assert {row.verdict for row in classified_rows if row.rule is None} == {
        ALLOW,
        BLOCK,
    }


def test_classification_handles_templates_rules_and_edge_case_urls(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 25)
    site = "https://site.test"
    labelled_urls = [
        (f"{site}/{section}/{n}.html", n > 0)
        for section in ("news", "sport")
        for n in range(30)
    ]
    labelled_urls += [(f"{site}/tag/{random_text(n, 1)}", False) for n in range(20)] + [
        (f"{site}/about/{n}", None) for n in range(5)
    ]
    labelled_urls += [(f"{site}/about/9", False)] + [
        (f"http://other.test/tag/{n}", True) for n in range(9)
    ]
    expected = {
        f"{site}/sport/777.html?tag=1": (
            "site.test",
            "/sport/777.html",
            None,
            ALLOW,
            "/{alike}/{n}.html",
        ),
        "HTTP://Site.TEST/tag/unseen#x": (
            "site.test",
            "/tag/unseen",
            None,
            BLOCK,
            "/tag/*",
        ),
        f"{site}/tag/keep-me": (
            "site.test",
            "/tag/keep-me",
            "site.test/tag/keep",
            ALLOW,
            "/tag/*",
        ),
        f"{site}/about/6": ("site.test", "/about/6", None, ALLOW, "/about/{n}"),
        "http://other.test/tag/99/": (
            "other.test",
            "/tag/99/",
            None,
            ALLOW,
            "/tag/{n}",
        ),
        "http://a.bad.test/x://y/z": (
            "a.bad.test",
            "/x://y/z",
            "bad.test/",
            BLOCK,
            "/*/*/*",
        ),
        "http://bad.test/tie": ("bad.test", "/tie", "bad.test/tie", BLOCK, "/*"),
        "http://notbad.test/": ("notbad.test", "/", None, ALLOW, ""),
        "http://bad.test?/": ("bad.test", "", None, ALLOW, ""),
        "http://É.test:80"
        + "/a" * 20_000: ("É.test:80", "/a" * 20_000, None, ALLOW, "/*" * 20_000),
        "bad.test/": ("", "", None, ALLOW, ""),
        "": ("", "", None, ALLOW, ""),
        None: ("", "", None, ALLOW, ""),
    }
    rules = [Rule(BLOCK, "bad.test"), Rule(ALLOW, "site.test", "/tag/keep")]
    rules += [Rule(ALLOW, "bad.test", "/tie"), Rule(BLOCK, "bad.test", "/tie")]
    pages_df = pages(spark, [(url, None) for url in expected] + labelled_urls)
    classified_rows = classify_urls(
        pages_df.union(pages_df.filter("page_id = 0")), rules
    ).collect()
    assert len(classified_rows) == len(expected) + len(labelled_urls) + 1
    rows_by_id = {row.page_id: row for row in classified_rows}
    assert [
        tuple(rows_by_id[page_id][1:6]) for page_id in range(len(expected))
    ] == list(expected.values())

    expected_purity = (67 + 4) / (90 + 4)
    for n_good, n_labelled in ((58, 61), (0, 20)):
        expected_purity = (n_good + 4 * expected_purity) / (n_labelled + 4)
    assert rows_by_id[1].purity == pytest.approx(expected_purity)


def test_distinguishes_path_branches_at_any_depth(spark):
    labelled_urls, expected = [], []
    for depth, n_good, n_bad in ((8, 100, 50), (9, 50, 100), (3000, 20, 10)):
        prefix = "/a" * depth
        for branch, count, verdict in (
            ("docs", n_good, ALLOW),
            ("casino", n_bad, BLOCK),
        ):
            labelled_urls += [
                (f"http://deep{depth}.test{prefix}/{branch}/{n}", verdict == ALLOW)
                for n in range(count)
            ]
            expected += [(f"{prefix}/{branch}/{{n}}", verdict)] * count
    classified_df = classify_urls(pages(spark, labelled_urls))
    assert row_multiset(
        classified_df, "page_id", "template", "verdict"
    ) == row_multiset((page_id, *row) for page_id, row in enumerate(expected))


def test_path_compression_matches_level_by_level_traversal(spark, monkeypatch):
    labelled_urls = [
        ("http://ends.test" + "/a" * (n % 7), n % 3 > 0) for n in range(17)
    ]
    labelled_urls += [
        ("http://rare.test/" + random_text(n, 3 + n % 4).replace(" ", "/"), n % 2 > 0)
        for n in range(9)
    ]
    labelled_urls += [
        (f"http://forks.test/{section}/b/c/{n % 2 * 'x'}y/z", n % 2 > 0)
        for section in "pq"
        for n in range(12)
    ]
    labelled_urls += [
        ("http://forks.test/p", False),
        ("http://forks.test/q/b", True),
        ("http://forks.test/q/b/c", None),
    ]
    compressed_rows = sorted(classify_urls(pages(spark, labelled_urls)).collect())
    monkeypatch.setattr(urls, "FEW_LEVELS", 99)
    baseline_rows = sorted(classify_urls(pages(spark, labelled_urls)).collect())
    assert [row.template for row in compressed_rows] == [
        row.template for row in baseline_rows
    ]
    assert [row.purity for row in compressed_rows] == pytest.approx(
        [row.purity for row in baseline_rows]
    )


def test_content_labels(spark):
    bodies = [
        "<p>Alphabets for adults!!</p>",
        "<h1>Best CASINO</h1>",
        "buy!! it!! now!! or!! never!!",
        None,
    ]
    labels_df = spark.createDataFrame(
        [(body,) for body in bodies], "html string"
    ).select(content_label(col("html")))
    assert [label for (label,) in labels_df.collect()] == [True, False, False, None]


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, [])).collect() == []
