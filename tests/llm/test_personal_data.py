"""Tests for PII detection and masking. All addresses and numbers are synthetic or published examples."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgen.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    find_pii_spans,
)
from tests.llm import plain
from tests.llm.corpora import collect_sorted_by_id, documents, with_extra_columns

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    ")",
    "1",
    "25",
    "300",
    "007",
    "é",
    "٣",
]
FRAGMENTS += ["4111", "1111", "4111111111111111", "1.2.3"]


def kinds(text: str) -> list[str]:
    return [span[0] for span in find_pii_spans(text)]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference(text):
    assert [
        span[:3] for span in find_pii_spans(text) if span[4]
    ] == plain.personal_spans(text)


def test_detects_adjacent_email_addresses():
    assert [span[:3] for span in find_pii_spans("a@b.c_d@e.f")] == [
        ("email", 0, 5),
        ("email", 5, 11),
    ]


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        ("card", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("card_among_digits", "4111 1111 1111 1111 12 27", "4111 1111 1111 1112 12 27"),
        ("iban", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("iban", "BE68 5390 0754 7034 BIC", "BE69 5390 0754 7034 BIC"),
        ("ip", "192.0.2.255", "192.0.2.256"),
        ("ipv6", "2001:db8::1", "2001::db8::1"),
        ("phone", "+1 (202) 555-0143", "+1 555-0143"),
        ("ssn", "ssn 078-05-1120", "ssn 666-05-1120"),
    ],
)
def test_validators_accept_only_valid_pattern_matches(kind, valid, invalid):
    assert (kinds(valid), kinds(invalid)) == ([kind], [])


def test_context_words_adjust_score_without_dropping_base_spans():
    assert kinds("call 030 555 0143") == ["local_phone"]
    assert kinds("about 030 555 0143") == kinds("call on order 030 555 0143") == []
    assert kinds("call" + " " * 50 + "030 555 0143") == []
    scores = [
        find_pii_spans(f"{word} 10.2.0.1")[0][3]
        for word in ("version", "and", "server")
    ]
    assert scores == [0.25, 0.6, 0.95]


@pytest.mark.parametrize("unit", ["a", "7", "7.", "a@", "+1 ", "1 ", "GB82"])
def test_repetitive_input_does_not_cause_quadratic_runtime(unit):
    assert set(kinds(unit * 200_000)) <= {"ip"}


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "wörd 😀 " * 100_000 + "me@example.org"
    texts = [None, "", long_text, "192.0.2.1", "192.0.2.1", "plain"]
    ids = [0, 1, 2, 3, 3, None]
    docs_df = with_extra_columns(documents(spark, texts, ids), "spans kind")
    spans = [
        [(s.kind, s.start) for s in row.spans]
        for row in collect_sorted_by_id(find_personal_data(docs_df))
    ]
    assert spans == [[], [], [("email", 700_000)], [("ip", 0)], [("ip", 0)], []]

    masked_df = mask_personal_data(docs_df)
    assert masked_df.dtypes == docs_df.dtypes
    assert [
        (row.text and row.text[-7:], row.spans)
        for row in collect_sorted_by_id(masked_df)
    ] == [(text, "mine") for text in (None, "", "[EMAIL]", "[IP]", "[IP]", "plain")]


def test_merges_overlapping_spans_into_one_mask(spark):
    (row,) = mask_personal_data(documents(spark, ["to me@192.0.2.1 now"])).collect()
    assert (row.text, row.n_chars) == ("to [EMAIL] now", 14)


def test_empty_input_returns_no_rows(spark):
    assert mask_personal_data(documents(spark, [])).collect() == []
