"""Tests for secret scanning and masking. All credentials are synthetic."""

import base64
import hashlib
import random
import textwrap

from hypothesis import given
from hypothesis import strategies as st

from fleetgen.llm.secret_scan import (
    looks_random,
    mask_secrets,
    scan_secrets,
    secret_candidates,
)
from tests.llm import plain
from tests.llm.corpora import collect_sorted_by_id, documents, with_extra_columns

LEAKED_SECRET = hashlib.sha1(b"leaked").hexdigest()
DOCS_EXAMPLE_SECRET = hashlib.sha1(b"manual").hexdigest()
OPAQUE_TOKEN = "Zq7Lm2Xv9Rt4Kp8Wn3Hs6Jd1Gb5Y"
COMMON_OPAQUE_TOKEN = "Tk3Pz8Qw1Nv6Mx9Lr2Hj7Gs4Dc5V"

FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "to\u212aen",
    "AKIA",
    "=",
    ":",
    " ",
    '"',
    "'",
    "é",
]
FRAGMENTS += ["abc123", "0123456789abcdef", "QWERTYUI", "\n", "-"]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_candidates_match_reference(text):
    base_spans = [
        candidate[:3] for candidate in secret_candidates(text) if candidate[4]
    ]
    assert base_spans == plain.find_secret_spans(text)


def test_too_short_match_still_consumes_its_characters():
    assert secret_candidates("token=token = abcdefgh") == []


def test_only_machine_generated_values_look_random():
    assert looks_random(LEAKED_SECRET) and looks_random(OPAQUE_TOKEN)
    for value in (
        "hunter2",
        "YOUR_KEY_4a7f9c2e",
        "a" * 40,
        "AbstractSingletonProxyFactoryBean",
    ):
        assert not looks_random(value)


def private_key(seed: int, width: int = 64) -> str:
    """Return random bytes formatted as a PEM private key. The result is not a usable key."""
    body = textwrap.fill(
        base64.b64encode(random.Random(seed).randbytes(1200)).decode(), width
    )
    return f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"


def test_private_key_is_one_candidate_regardless_of_line_width():
    for seed in range(500):
        (narrow,), (wide,) = (
            secret_candidates(private_key(seed, width)) for width in (64, 76)
        )
        assert narrow[0] == "private_key" and narrow[-1] == wide[-1]


def test_fully_masks_private_keys_and_url_passwords(spark):
    benign_text = "db://app:your-password@host and https://host:8443/@someone12345"
    texts = [private_key(0), "db://app:x7!Kq2$mZ9wT@host/orders", benign_text]
    assert [
        row.text for row in collect_sorted_by_id(mask_secrets(documents(spark, texts)))
    ] == [
        "-----BEGIN RSA PRIVATE KEY-----[SECRET]-----END RSA PRIVATE KEY-----",
        "db://app:[SECRET]@host/orders",
        benign_text,
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark, as_if_huge):
    example_texts = [f"secret: {DOCS_EXAMPLE_SECRET} and {COMMON_OPAQUE_TOKEN}"] * 6
    leaked_texts = [f"secret: {LEAKED_SECRET} and {OPAQUE_TOKEN}"] * 6
    sources = ["a", "a", "b", "b", None, None, *["c"] * 6, "d"]
    docs_df = documents(
        spark, [*example_texts, *leaked_texts, "password = hunter2"], sources=sources
    )
    findings = [
        [(f.kind, f.n_owners, f.n_repositories, f.verdict) for f in row.findings]
        for row in collect_sorted_by_id(scan_secrets(docs_df))
    ]
    assert findings[:6] == [[("assign", 3, 6, "example"), ("hex", 3, 6, "example")]] * 6
    assert (
        findings[6:12]
        == [[(kind, 1, 6, "live") for kind in ("assign", "hex", "opaque")]] * 6
    )
    assert findings[12] == [("assign", 1, 1, "weak")]

    masked_rows = collect_sorted_by_id(mask_secrets(docs_df))
    assert [masked_rows[n].text for n in (0, 6, 12)] == [
        example_texts[0],
        "secret: [SECRET] and [SECRET]",
        "password = [SECRET]",
    ]
    assert all(row.n_chars == len(row.text) for row in masked_rows)


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "wörd 😀 " * 200_000 + LEAKED_SECRET
    texts = [None, "", long_text, OPAQUE_TOKEN, OPAQUE_TOKEN, "plain"]
    ids = [0, 1, 2, 3, 3, None]
    extra_columns = (
        "findings findings_row findings_candidates owner salt value_hash place"
    )
    docs_df = with_extra_columns(documents(spark, texts, ids), extra_columns)
    rows = collect_sorted_by_id(scan_secrets(docs_df))
    assert [[(f.start, f.n_repositories) for f in row.findings] for row in rows] == [
        *([], [], [(1_400_000, 1)], [(0, 1)], [(0, 1)], []),
    ]
    assert {row.findings_row for row in rows} == {"mine"}

    masked_df = mask_secrets(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert [
        (row.text and row.text[-8:], row.findings)
        for row in collect_sorted_by_id(masked_df)
    ] == [(text, "mine") for text in (None, "", *["[SECRET]"] * 3, "plain")]


def test_empty_input_returns_no_rows(spark):
    assert mask_secrets(documents(spark, [])).collect() == []
