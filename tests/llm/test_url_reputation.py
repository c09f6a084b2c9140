"""Tests for URL rules and host reputation. All hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetgen.llm.queries import URL_RULES
from fleetgen.llm.url_reputation import (
    UrlRule,
    beta_lower_bound,
    compute_host_reputation,
    is_junk_page,
    is_spam_or_junk_page,
    classify_urls,
    estimate_prior_strength,
)
from tests.llm.corpora import TextGenerator, make_df, with_extra_columns

PAGES_SCHEMA = "page_id long, url string, spam boolean"


def crawl(spark, host_counts: dict[str, tuple[int, int]]):
    """Build a pages DataFrame from (good, bad) page counts, plus one unlabeled page per host."""
    rows = [
        (f"https://{host}/", is_spam)
        for host, (n_good, n_bad) in host_counts.items()
        for is_spam in [False] * n_good + [True] * n_bad + [None]
    ]
    return make_df(spark, [(n, *row) for n, row in enumerate(rows)], PAGES_SCHEMA)


def empty_reputation_df(spark):
    return make_df(spark, [], "host string, bad_share double, bad_share_floor double")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/Page?x=/y#z": (
            "a.example.net",
            "/en/Page",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/english": ("example.net", "/english", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://planet/#x://net/": ("planet", "/", None, "allow"),
        "x://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df(
        spark, [(n, url, None) for n, url in enumerate(expected)], PAGES_SCHEMA
    )
    classified_rows = sorted(
        classify_urls(pages_df, empty_reputation_df(spark), URL_RULES).collect()
    )
    assert [row[1:5] for row in classified_rows] == list(expected.values())


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = [UrlRule("allow", "a.b", "/"), UrlRule("block", "b", "/cd")]
    pages_df = make_df(spark, [(1, "http://a.b/cd", None)], PAGES_SCHEMA)
    assert (
        classify_urls(pages_df, empty_reputation_df(spark), rules).first().rule
        == "b/cd"
    )


def test_host_reputation_shrinks_toward_domain_prior(spark, as_if_huge):
    host_counts = {f"h{n}.good.test": (38, 2) for n in range(8)}
    host_counts |= {f"h{n}.farm.co.uk": (2, 38) for n in range(8)}
    host_counts |= {
        "unlucky.good.test": (0, 1),
        "hacked.good.test": (0, 600),
        "new.farm.co.uk": (0, 0),
    }
    host_counts |= {"shop.honest.co.uk": (40, 0), "me@192.0.2.1:80": (1, 0)}
    pages_df = crawl(spark, host_counts)
    reputation_df = compute_host_reputation(pages_df, col("spam"))
    rows_by_host = {row.host: row for row in reputation_df.collect()}
    assert rows_by_host["new.farm.co.uk"][1:5] == ("farm.co.uk", "co.uk", 0, 0)
    assert rows_by_host["me@192.0.2.1:80"][1:5] == ("192.0.2.1", "", 1, 0)
    assert all(row.bad_share_floor < row.bad_share for row in rows_by_host.values())
    assert (
        rows_by_host["new.farm.co.uk"].bad_share > 0.8
        and rows_by_host["h0.good.test"].bad_share < 0.1
    )

    blocked_hosts = {
        row.host
        for row in classify_urls(pages_df, reputation_df).collect()
        if row.verdict == "block"
    }
    assert blocked_hosts == {
        "hacked.good.test",
        *(f"h{n}.farm.co.uk" for n in range(8)),
    }


def test_strong_domain_prior_blocks_unlabeled_host(spark):
    host_counts = {f"h{n}.good.test": (38, 2) for n in range(4)} | {
        "new.good.test": (0, 2)
    }
    host_counts |= {f"h{n}.farm.test": (2, 38) for n in range(4)} | {
        "new.farm.test": (0, 0)
    }
    pages_df = crawl(spark, host_counts)
    classified_rows = classify_urls(
        pages_df, compute_host_reputation(pages_df, col("spam"))
    ).collect()
    assert {row.host for row in classified_rows if row.verdict == "block"} == {
        host for host in host_counts if "farm" in host
    }


@pytest.mark.parametrize("strength", [3, 40])
def test_recovers_known_prior_strength(spark, strength):
    rng = np.random.default_rng(0)
    means = np.repeat([0.2, 0.6], 1500)
    n_pages = rng.integers(1, 80, 3000)
    n_bad = rng.binomial(n_pages, rng.beta(strength * means, strength * (1 - means)))
    rows = list(zip(means.tolist(), n_pages.tolist(), n_bad.tolist(), strict=True))
    hosts_df = make_df(spark, rows, "domain double, n double, bad double")
    assert estimate_prior_strength(hosts_df, "domain") == pytest.approx(
        strength, rel=0.15
    )


def test_beta_lower_bound_approximates_true_quantile(spark):
    def compute_reference_quantile(a: float, b: float) -> float:
        """Return the 5% quantile of Beta(a, b): closed form if a == 1, otherwise from a large sample."""
        if a == 1:
            return 1 - 0.95 ** (1 / b)
        return np.quantile(np.random.default_rng(0).beta(a, b, 2_000_000), 0.05)

    shapes = [(a, b) for a in (0.01, 1.0, 4.0, 900.0) for b in (1.0, 7.0, 900.0)]
    lower_bound_col = beta_lower_bound(col("a"), col("b"), 0.95)
    lower_bounds = [
        value
        for (value,) in make_df(spark, shapes, "a double, b double")
        .select(lower_bound_col)
        .collect()
    ]
    assert lower_bounds == pytest.approx(
        [compute_reference_quantile(*shape) for shape in shapes], abs=0.01
    )


def test_junk_page_detection_uses_visible_text(spark):
    generator = TextGenerator()
    hidden_html = (
        "<script>a = '</p>' $$$ %%% ### &&&</script><!-- *** *** --><style>* {}</style>"
    )
    pages = [
        f"{hidden_html}<p>{generator.text(40)}</p>",
        f"<p>{' &amp; '.join(generator.words(40))}</p>",
    ]
    pages += [None, "", "<script" * 50_000, "<" * 200_000]
    junk_flags_df = make_df(spark, [(html,) for html in pages], "html string").select(
        is_junk_page(col("html"))
    )
    assert [value for (value,) in junk_flags_df.collect()] == [
        False,
        True,
        None,
        True,
        True,
        True,
    ]


def test_blocks_host_with_many_spam_urls_but_not_a_single_match(spark):
    urls = [f"http://shop.test/Cheap_Pills/{n}" for n in range(20)]
    urls += [f"http://news.test/downloads/{n}" for n in range(20)] + [
        "http://news.test/casino-law"
    ]
    rows = [(n, url, TextGenerator(n).text(20)) for n, url in enumerate(urls)]
    pages_df = make_df(spark, rows, "page_id long, url string, html string")
    reputation_df = compute_host_reputation(
        pages_df, is_spam_or_junk_page(col("url"), col("html"))
    )
    assert {row.host: row.n_bad for row in reputation_df.collect()} == {
        "shop.test": 20,
        "news.test": 1,
    }
    verdicts = [
        row.verdict for row in sorted(classify_urls(pages_df, reputation_df).collect())
    ]
    assert verdicts == ["block"] * 20 + ["allow"] * 21


def test_preserves_edge_case_rows(spark):
    long_url = "http://" + "a." * 100_000 + "test/" + "b" * 100_000
    rows = [(1, None, True), (1, None, True), (None, "", None), (2, long_url, False)]
    pages_df = with_extra_columns(
        make_df(spark, rows, PAGES_SCHEMA), "host path salt bad verdict count"
    )
    classified_rows = classify_urls(
        pages_df, compute_host_reputation(pages_df, col("spam")), URL_RULES
    ).collect()
    assert sorted(
        (row.page_id or 0, len(row.host), row.verdict) for row in classified_rows
    ) == [
        *((0, 0, "allow"), (1, 0, "allow"), (1, 0, "allow"), (2, 200_004, "allow")),
    ]


def test_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, [], PAGES_SCHEMA)
    assert (
        classify_urls(
            pages_df, compute_host_reputation(pages_df, col("spam")), URL_RULES
        ).collect()
        == []
    )
