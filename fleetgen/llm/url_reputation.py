"""URL filters: explicit rules first, then the empirical-Bayes reputation of the host.

A host's bad-page rate is drawn from a beta distribution centred on the rate of its registered
domain, a domain's on that of its suffix, and a suffix's on that of the whole crawl. The prior
strength at each level is estimated from the data. A host is blocked only when the posterior lower
bound on its rate is too high, so one bad page is not enough to block a host, while a new host on a
consistently bad domain can be blocked without any labelled pages of its own.
"""

import string
from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from fleetgen.llm.quality_rules import failed_rules, measures_of
from fleetgen.llm.tables import let, salted_left_join, materialize

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For a real crawl, pass the full public suffix list.
PUBLIC_SUFFIXES = frozenset(
    "ac.uk co.in co.jp co.nz co.uk co.za com.au com.br com.cn com.mx com.tr gov.uk org.uk".split()
)

# URL keywords that usually indicate gambling, adult content, pharmaceutical spam or advertising.
SPAM_WORDS = frozenset("""
    bets betting casino jackpot lottery poker roulette slots
    adult escort escorts nude porn xxx
    cialis pills steroids viagra
    ads adserver payday popunder spam warez
    """.split())

# The (child, parent) column pairs of the hierarchy, from the bottom up.
LEVELS = (("host", "domain"), ("domain", "suffix"), ("suffix", "crawl"))

# Minimum, default and maximum prior strength, as pseudo-counts of pages.
WEAKEST = 1.0
DEFAULT_STRENGTH = 10.0
STRONGEST = 1000.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def is_spam_or_junk_page(
    url: Column, html: Column, spam_words: Collection[str] = SPAM_WORDS
) -> Column:
    """Heuristically label a page as bad if its URL contains a spam word or its text is junk.

    Both checks can mislabel individual pages, such as an article about casinos. Aggregating into a
    host reputation smooths out that noise.
    """
    url_tokens = split(lower(coalesce(url, lit(""))), "[^a-z]+")
    spam_tokens = lit(sorted(spam_words)).cast("array<string>")
    return arrays_overlap(url_tokens, spam_tokens) | is_junk_page(html)


def is_junk_page(html: Column) -> Column:
    """Return whether the visible text fails a quality rule, or null if ``html`` is null."""
    markup_pattern = (
        r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)"
    )
    text = regexp_replace(html, markup_pattern, " ")
    text = regexp_replace(
        regexp_replace(text, "&(?:amp|lt|gt);", "&"), r"&#?\w{1,8};", " "
    )
    return when(html.isNotNull(), size(let(let(text, measures_of), failed_rules)) > 0)


def compute_host_reputation(
    pages: DataFrame,
    is_bad: Column,
    confidence: float = 0.95,
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate of each host in ``url`` from the per-page label ``is_bad``.

    Returns one row per host with ``host``, ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, the
    posterior mean ``bad_share`` and the lower bound ``bad_share_floor`` at ``confidence``.

    Pages with a null label are not counted, but their host still gets a row. URLs that are null or
    have no ``://`` are grouped under the empty host. Input rows are not deduplicated.
    """
    labels = pages.select(
        url_host(col("url")).alias("host"), is_bad.cast("int").alias("bad")
    )
    counts = labels.groupBy("host", "bad").count()
    hosts = counts.groupBy("host").agg(
        expr("double(sum(IF(bad IS NULL, 0, count))) AS n"),
        expr("double(sum(IF(bad = 1, count, 0))) AS bad"),
    )
    hosts = materialize(_with_domain_and_suffix(hosts, public_suffixes))
    posterior = _with_priors(hosts, LEVELS).withColumns(
        {
            "alpha": expr("prior_bad + bad"),
            "beta": expr("prior_n + n - prior_bad - bad"),
        }
    )
    return posterior.select(
        "host",
        "domain",
        "suffix",
        col("n").cast("long").alias("n_labelled"),
        col("bad").cast("long").alias("n_bad"),
        expr("alpha / (alpha + beta) AS bad_share"),
        beta_lower_bound(col("alpha"), col("beta"), confidence).alias(
            "bad_share_floor"
        ),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and
    ``bad_share_floor`` for each input row. If no rule matches, a page is blocked when
    ``bad_share_floor`` exceeds ``max_bad_share``.

    Block rules win ties on length. A null URL, or one without ``://``, has an empty host and path.
    Hosts missing from ``reputation`` are allowed by default. Duplicate rows and null ids are
    preserved, empty input gives empty output, and other columns are ignored.
    """
    url = col("url")
    url_parts = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    host_scores = reputation.select("host", "bad_share", "bad_share_floor")
    scored_pages = salted_left_join(
        url_parts, host_scores, "host", struct("page_id", "path")
    )
    rule = _longest_matching_rule(col("host"), col("path"), rules)
    host_verdict = when(col("bad_share_floor") > max_bad_share, BLOCK).otherwise(ALLOW)
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], host_verdict).alias("verdict"),
        "bad_share",
        "bad_share_floor",
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value that a beta-distributed variable exceeds with probability ``confidence``.

    Uses the cube-root approximation of Paulson (1942), which requires ``beta`` to be at least 0.5.
    Smaller values are clamped to 0.5, which makes the bound more conservative.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    constant_term = mean_a**2 - z**2 * var_a
    cube_root = constant_term / (
        mean_a * mean_b + z * sqrt(var_b * constant_term + mean_b**2 * var_a)
    )
    odds = alpha / beta * cube_root**3
    return when(mean_a > z * sqrt(var_a), odds / (1 + odds)).otherwise(0.0)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        result = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(is_match, result)

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, ranked), no_match)


def _with_domain_and_suffix(
    hosts: DataFrame, public_suffixes: Collection[str]
) -> DataFrame:
    """Add the registered domain and public suffix. An IP address is a domain without a suffix."""
    hostname = regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")

    def last_labels(n_labels: int) -> Column:
        return substring_index(hostname, ".", -n_labels)

    suffix, domain = last_labels(1), last_labels(2)
    for n_labels in sorted(
        {public_suffix.count(".") + 1 for public_suffix in public_suffixes}
    ):
        is_public_suffix = last_labels(n_labels).isin(sorted(public_suffixes))
        suffix = when(is_public_suffix, last_labels(n_labels)).otherwise(suffix)
        domain = when(is_public_suffix, last_labels(n_labels + 1)).otherwise(domain)
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])$")
    return hosts.withColumns(
        {
            "domain": when(is_ip_address, hostname).otherwise(domain),
            "suffix": when(is_ip_address, "").otherwise(suffix),
            "crawl": lit(""),
        }
    )


def _with_priors(children: DataFrame, levels: Sequence[tuple[str, str]]) -> DataFrame:
    """Add each row's leave-one-out prior as the pseudo-counts ``prior_n`` and ``prior_bad``.

    A child with ``n`` pages contributes an effective sample size of at most ``strength + 1`` to its
    parent, so one very large host cannot dominate the reputation of its siblings.
    """
    if not levels:
        return children.withColumns({"prior_n": lit(1.0), "prior_bad": lit(0.5)})
    (child_key, parent_key), *upper_levels = levels
    strength = estimate_prior_strength(children, parent_key)
    discount = (strength + 1) / (strength + col("n"))
    effective_n = discount * col("n")
    effective_bad = discount * col("bad")
    parents = children.groupBy(*(ancestor for _, ancestor in levels)).agg(
        F.sum(effective_n).alias("n"), F.sum(effective_bad).alias("bad")
    )
    parent_posteriors = _with_priors(materialize(parents), upper_levels).selectExpr(
        parent_key, "prior_n + n AS parent_n", "prior_bad + bad AS parent_bad"
    )
    others_n = col("parent_n") - effective_n
    others_bad = col("parent_bad") - effective_bad
    scale = strength / (strength + others_n + 1)
    priors = {
        "prior_n": scale * others_n,
        "prior_bad": greatest(scale * others_bad, lit(1e-9)),
    }
    joined = salted_left_join(children, parent_posteriors, parent_key, col(child_key))
    return joined.withColumns(priors).drop("parent_n", "parent_bad")


def estimate_prior_strength(children: DataFrame, parent_key: str) -> float:
    """Estimate prior strength from the intraclass correlation of siblings (method of moments)."""
    parent_stats = (
        children.filter("n > 0")
        .groupBy(parent_key)
        .agg(
            count("*").alias("size"),
            F.sum("n").alias("n"),
            F.sum("bad").alias("bad"),
            expr("sum(bad * bad / n) AS squares"),
            expr("sum(n * n) AS n_squares"),
        )
    )
    between_ss, between_dof, within_ss, within_dof, weight = parent_stats.selectExpr(
        "sum(squares - bad * bad / n)",
        "sum(size - 1)",
        "sum(bad - squares)",
        "sum(n - size)",
        "sum(n - n_squares / n)",
    ).first()
    if not between_dof or within_dof < 1:
        return DEFAULT_STRENGTH
    within_var = within_ss / within_dof
    between_var = (between_ss - between_dof * within_var) / weight
    return (
        min(max(within_var / between_var, WEAKEST), STRONGEST)
        if between_var > 1e-12
        else STRONGEST
    )
