"""Tests for pattern-based personal data (PII) detection and redaction. All values are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regionfeed.llm import queries
from regionfeed.llm.personal_data import (
    BASE_KINDS,
    Scanner,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_texts,
    add_text_columns,
)
from tests.support import collect_column, collect_sorted_rows

CARD_NUMBER = "4000 0000 0000 0002"
FRAGMENTS = [
    *"a_@.-+ ()019é٣",
    "a@b.c",
    "255",
    "256",
    "1.2.3",
    "+1 555",
    "0000",
    CARD_NUMBER,
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_anchor_scan_matches_brute_force(text):
    assert Scanner(BASE_KINDS).scan(text) == brute_force.personal_data(text)


@pytest.mark.parametrize(
    "text, found",
    [
        ("a@b.c_x@d.e", [("email", "a@b.c"), ("email", "_x@d.e")]),
        ("999.1.2.3.4 and 0001.2.3.4", [("ip", "0001.2.3.4")]),
        (f"{CARD_NUMBER} 1", []),
        ("+1 (555) 010-0000.", [("phone", "+1 (555) 010-0000")]),
        (
            "jo [at] mail (dot) example!",
            [("spelled_email", "jo [at] mail (dot) example")],
        ),
        ("ftp://jo:pw@host/", [("url_credentials", "jo:pw")]),
        ("at 12 Made Up Street, not 3 Big Streets", [("address", "12 Made Up Street")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: GB83 WEST 1234 5698 7654 32.", []),
        ("Account no. 12-345678, discount 123456", [("account", "12-345678")]),
        ("SSN 123-45-6789, SSN 000-45-6789", [("ssn", "123-45-6789")]),
        (
            'my_token = "0123abcd4567", password: forgotten',
            [("secret", "0123abcd4567")],
        ),
    ],
)
def test_match_boundaries_and_validation(text, found):
    assert [
        (kind, text[start:end]) for kind, start, end in Scanner().scan(text)
    ] == found


@pytest.mark.parametrize(
    "unit", ["1", "1.", "a", "@", "a@", "+1 ", "1 ", "://", "[at]"]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    ip_spans = [("ip", start, start + 7) for start in range(0, 400_000, 8)]
    assert Scanner().scan(unit * 200_000 + "@") == (ip_spans if unit == "1." else [])


def test_uses_code_point_offsets_and_preserves_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "😀 a@b.c"), (None, "😀 a@b.c")]
    docs_df = add_text_columns(create_documents_df(spark, rows), "spans")
    expected = [
        (doc_id, (("email", 2, 7),) if doc_id is None else ()) for doc_id, _ in rows
    ]
    assert collect_sorted_rows(
        find_personal_data(docs_df), "doc_id", "spans"
    ) == sorted(expected, key=repr)
    assert collect_sorted_rows(find_personal_data(create_documents_df(spark, []))) == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [f"é +15550100000@b.c, {CARD_NUMBER}!", *EDGE_CASE_TEXTS]
    redacted_df = redact_personal_data(create_documents_df(spark, texts))
    assert collect_column(redacted_df, "text", "doc_id") == [
        "é [EMAIL], [CARD]!",
        *EDGE_CASE_TEXTS,
    ]


def test_query_counts_and_hashes_base_kind_spans(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_texts(sample_dir).items():
        spans = brute_force.personal_data(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert collect_sorted_rows(result_df.drop("spans")) == sorted(expected, key=repr)


def test_redacts_url_credentials_of_any_length(spark):
    texts = [f"postgres://{'u' * 500}:{'p' * 2000}@dbhost/a", "://a:" + "b" * 300_000]
    redacted_df = redact_personal_data(create_documents_df(spark, texts))
    assert collect_column(redacted_df, "text", "doc_id") == [
        "postgres://[URL_CREDENTIALS]@dbhost/a",
        texts[1],
    ]
