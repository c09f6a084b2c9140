"""Detect secrets and classify them by how many repositories and owners share the same value.

An example key from documentation appears under many unrelated owners, while a leaked key belongs to
one. Candidate hashes are therefore counted across the corpus, and the counts determine the verdict.
"""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetgen.frames import prevent_inlining
from fleetgen.llm.spans import Coverage, extract_spans, with_masked_text
from fleetgen.llm.tables import salted_left_join, materialize, unique_column_name

EXAMPLE, LIVE, WEAK = "example", "live", "weak"

CANDIDATE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "base": pa.bool_(),
        "looks_random": pa.bool_(),
        "value_hash": pa.string(),
    }
)


class SharingConfig(NamedTuple):
    """Owner and repository columns, and the minimum counts to classify a value as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


class Detector(NamedTuple):
    """A regex detector whose findings end where the ``value`` capture group ends.

    Matches of a ``base`` detector bypass the randomness and overlap filters.
    """

    kind: str
    pattern: str
    min_length: int
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
        base=True,
    ),
    Detector("access", r"(?P<value>AKIA[A-Z0-9]{16,})", min_length=20, base=True),
    Detector("hex", r"(?P<value>[0-9a-f]{24,})", min_length=24, base=True),
    Detector(
        "private_key",
        r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----(?P<value>(?:-?[^-])+)-----END",
        min_length=40,
    ),
    Detector("url_password", r"://[^\s/:@]*:(?P<value>[^\s/?#@]+)@", min_length=10),
    Detector("jwt", r"\b(?P<value>eyJ\w+\.eyJ[\w-]+\.[\w-]+)", min_length=40),
    # Documented token prefixes of some common services.
    Detector(
        "prefixed",
        r"\b(?P<value>(?:AIza|gh[opsu]_|sk_live_|xox[abp]-)[\w-]+)",
        min_length=20,
    ),
    Detector("bearer", r"\bBearer +(?P<value>[\w.~+/=-]+)", min_length=16),
    Detector("opaque", r"(?P<value>[\w+-]{24,}={0,2})", min_length=24),
)

MIN_RANDOM_LENGTH = 10
MIN_BITS_PER_CHAR = 3.0

# Longer values, such as private key bodies, may contain a placeholder word by chance.
MAX_PLACEHOLDER_LENGTH = 200

_PATTERNS = [re.compile(detector.pattern, re.ASCII) for detector in DETECTORS]
_PREFILTER_PATTERN = "|".join(
    detector.pattern.replace("?P<value>", "?:") for detector in DETECTORS
)
_PLACEHOLDER = re.compile(
    "changeme|dummy|example|placeholder|sample|xxxx|your", re.IGNORECASE
)
_RUN = re.compile("[a-z]+|[A-Z]+[a-z]*|[0-9]+")


def looks_random(value: str) -> bool:
    """Return whether ``value`` looks machine-generated: high entropy and no long word-like runs."""
    is_placeholder = len(value) <= MAX_PLACEHOLDER_LENGTH and _PLACEHOLDER.search(value)
    if len(value) < MIN_RANDOM_LENGTH or is_placeholder:
        return False
    char_probs = [count / len(value) for count in Counter(value).values()]
    is_high_entropy = -sum(p * math.log2(p) for p in char_probs) >= MIN_BITS_PER_CHAR
    return is_high_entropy and (
        value.startswith("AKIA") or 4 * len(_RUN.findall(value)) > len(value)
    )


def secret_candidates(text: str) -> list[tuple]:
    """Return the ``CANDIDATE`` rows for ``text``, sorted by start and then by ``DETECTORS`` order.

    Whitespace in a value is ignored, so wrapping or indenting a key does not change its hash.
    """
    candidates, coverage = [], Coverage(text)
    for (kind, _, min_length, is_base), pattern in zip(
        DETECTORS, _PATTERNS, strict=True
    ):
        for match in pattern.finditer(text):
            value, (value_start, end) = "".join(match["value"].split()), match.span(
                "value"
            )
            if len(value) < min_length:
                continue
            is_random = looks_random(value)
            if is_base or (is_random and not coverage.includes(value_start, end)):
                digest = hashlib.sha256(value.encode()).hexdigest()[:32]
                candidates.append(
                    (kind, match.start(), end, value_start, is_base, is_random, digest)
                )
                coverage.add(value_start, end)
    return sorted(candidates, key=lambda candidate: candidate[1])


def count_owners_and_repos(occurrences: DataFrame) -> DataFrame:
    """Count the distinct owners and repositories of each ``value_hash``.

    Each step aggregates map-side before the shuffle, so a value in every document causes no skew.
    """
    repositories = occurrences.select("value_hash", "owner", "repository").distinct()
    owners = repositories.groupBy("value_hash", "owner").count()
    return owners.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def scan_secrets(
    docs: DataFrame,
    config: SharingConfig = SharingConfig(),
    output_col: str = "findings",
) -> DataFrame:
    """Add ``output_col`` with each text's findings, sorted by start and then by detector order.

    A finding has ``kind``, ``start``, ``end``, ``value_start``, ``base``, ``value_hash``,
    ``n_owners``, ``n_repositories`` and a ``verdict``. The verdict is ``example`` if the value
    meets both thresholds in ``config``, else ``live`` if it looks random, else ``weak``. Base
    detector matches are reported with any verdict, other matches only if they are live.

    Null and empty texts have no findings, and long texts are scanned in full. A null owner or
    repository counts as one distinct value. Duplicate rows are preserved but counted once, and
    empty input gives empty output. Other columns pass through, but an existing ``output_col`` is
    replaced.

    Only documents with a candidate are materialized and shuffled.
    """
    flagged, clean = _split_flagged_and_clean(docs, config, output_col)
    all_docs = flagged.union(clean.withColumn(output_col, lit(None)))
    return all_docs.withColumn(output_col, coalesce(output_col, array()))


def mask_secrets(docs: DataFrame, config: SharingConfig = SharingConfig()) -> DataFrame:
    """Replace each detected non-example value with ``[SECRET]``, keeping all rows and columns."""
    findings_col = unique_column_name(docs, "findings")
    mask_spans = transform(
        F.filter(findings_col, lambda finding: finding.verdict != EXAMPLE),
        lambda f: struct(
            f.value_start.alias("start"), f.end, lit("SECRET").alias("label")
        ),
    )
    flagged, clean = _split_flagged_and_clean(docs, config, findings_col)
    return with_masked_text(flagged, mask_spans).drop(findings_col).union(clean)


def _split_flagged_and_clean(
    docs: DataFrame, config: SharingConfig, output_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into those with candidates (plus their findings, or null) and the rest."""
    owner_col, repo_col, min_owners, min_repos = config
    candidates_col = unique_column_name(docs, f"{output_col}_candidates")
    row_id_col = unique_column_name(docs, f"{output_col}_row")
    scanned = docs.withColumn(
        candidates_col,
        prevent_inlining(
            extract_spans(secret_candidates, _PREFILTER_PATTERN, CANDIDATE)
        ),
    )
    candidate_docs = materialize(
        scanned.filter(size(candidates_col) > 0).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    occurrences = candidate_docs.select(
        row_id_col,
        col(owner_col).alias("owner"),
        col(repo_col).alias("repository"),
        posexplode(candidates_col).alias("place", "candidate"),
    ).select(row_id_col, "owner", "repository", "place", "candidate.*")
    with_counts = salted_left_join(
        occurrences, count_owners_and_repos(occurrences), "value_hash", col(row_id_col)
    )

    is_example = (col("n_owners") >= min_owners) & (col("n_repositories") >= min_repos)
    verdict = when(is_example, EXAMPLE).when(col("looks_random"), LIVE).otherwise(WEAK)
    classified = with_counts.withColumn("verdict", verdict).filter(
        col("base") | (verdict == LIVE)
    )
    finding = struct(
        *("kind", "start", "end", "value_start", "base", "value_hash"),
        *("n_owners", "n_repositories", "verdict"),
    )
    sorted_findings = sort_array(
        collect_list(struct("place", finding.alias("finding")))
    ).finding
    findings = classified.groupBy(row_id_col).agg(sorted_findings.alias(output_col))

    flagged = (
        candidate_docs.drop(candidates_col, output_col)
        .join(findings, row_id_col, "left")
        .drop(row_id_col)
    )
    return flagged, scanned.filter(size(candidates_col) == 0).drop(
        candidates_col, output_col
    )
