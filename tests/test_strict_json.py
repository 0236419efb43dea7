"""Only complete, valid JSON documents are accepted, and decoding is lossless.

All inputs are synthetic, and most are deliberately malformed.
"""

import json
import random

import pytest
from pyspark.sql.types import StructType

from regionfeed.analytics.feeds import detect_schema_drift
from regionfeed.operators.encoding import decode_timeline
from regionfeed.operators.pages import decode_pages
from regionfeed.operators.records import parse_record_lines, parse_typed_lines
from regionfeed.schema import JSON_ALERT, RECORD_LINES_SCHEMA
from tests.support import (
    collect_column,
    create_df,
    freeze,
    create_api_pages_df,
    make_page,
    collect_sorted_rows,
)

# Injection suffixes that try to close, or close and reopen, the JSON wrapper used for parsing.
MALICIOUS_SUFFIXES = [
    ",null]} junk",
    "]}}",
    '],"value":[{}',
    '],"other":[]}} junk',
    '],"\ufdd0z":[]}} junk',
    '],"\\uFdD0z":[]}} junk',
    '],"\\ufdd0\\u007a":[]}} junk',
    ']},"\ufdd0z":{"value":[{}',
    ']},"other":{"value":[{}',
]
# Strings that resemble the decoder's internal sentinels.
SENTINEL_LIKE_STRINGS = [
    "a\ufdd0s﷑b",
    "\ufdd0",
    "\ufdd0o",
    '"\ufdd0n1.5\ufdd0e"',
    "\\\ufdd0s",
    "\\ufdd0s",
]


class RawNumber(str):
    """A JSON number stored as its original literal."""


class OrderedPairs(list):
    """A JSON object stored as ordered key-value pairs, including duplicate keys."""


def parse_strict_json(text: str):
    def reject_constant(name: str):
        raise ValueError(name)

    try:
        number_hooks = {
            "parse_int": RawNumber,
            "parse_float": RawNumber,
            "parse_constant": reject_constant,
        }
        return json.loads(text, object_pairs_hook=OrderedPairs, **number_hooks)
    except ValueError:
        return None


def compact(value) -> str:
    if isinstance(value, OrderedPairs):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def extract_alert_fields(record: list) -> tuple:
    values = (
        map(dict(record).get, JSON_ALERT.names)
        if isinstance(record, OrderedPairs)
        else record
    )
    return tuple(v if v is None or type(v) is str else compact(v) for v in values)


def generate_json_value(rng: random.Random, depth: int) -> str:
    kind = rng.randrange(4 if depth else 2)
    if kind == 0:
        text = rng.choice([*SENTINEL_LIKE_STRINGS, "", "가:1.0", "x"])
        return json.dumps(text, ensure_ascii=rng.random() < 0.5)
    if kind == 1:
        return rng.choice(
            ["7", "-0", "1.50", "2E+3", "9" * 25, "true", "null", '"plain"']
        )
    if kind == 2:
        return f"[{', '.join(generate_json_value(rng, depth - 1) for _ in range(rng.randrange(3)))}]"
    return generate_json_object(rng, depth - 1)


def generate_json_object(rng: random.Random, depth: int) -> str:
    keys = rng.choices(["SN", "MSG_CN", "sn", "value", "\ufdd0z"], k=rng.randrange(4))
    return (
        "{"
        + ",".join(f'"{key}" :{generate_json_value(rng, depth)}' for key in keys)
        + "}"
    )


def maybe_corrupt_json(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text))
    fragment = rng.choice([*'{}[]",:\\ \t0e', *MALICIOUS_SUFFIXES])
    truncated = text[:pos]
    with_deletion = text[:pos] + text[pos + 1 :]
    with_insertion = text[:pos] + fragment + text[pos:]
    return rng.choice(
        [text, text, text, truncated, with_deletion, with_insertion, text + fragment]
    )


def is_valid_unicode(text: str) -> bool:
    """Check that corruption left no unpaired surrogate escapes, which tables cannot store."""
    return not any(
        "\ud800" <= character <= "\udfff"
        for character in compact(parse_strict_json(text))
    )


def create_record_lines_df(spark, texts):
    return create_df(
        spark,
        RECORD_LINES_SCHEMA,
        [(n, "a.jsonl", text) for n, text in enumerate(texts)],
    )


def create_pages_df(spark, payloads):
    return create_api_pages_df(
        spark, *(make_page(payload, n) for n, payload in enumerate(payloads))
    )


def test_malicious_suffixes_are_rejected(spark):
    texts = [
        '{"SN":"a","body":[],"data":[]}' + suffix
        for suffix in [" \n", *MALICIOUS_SUFFIXES]
    ]
    expected_valid = [True] + [False] * len(MALICIOUS_SUFFIXES)
    typed_df = parse_typed_lines(
        create_record_lines_df(spark, texts), StructType.fromDDL("SN string, N int")
    )
    for parsed_df in (
        parse_record_lines(create_record_lines_df(spark, texts)),
        typed_df,
    ):
        assert [
            outcome != "malformed"
            for outcome in collect_column(parsed_df, "outcome", "line_id")
        ] == expected_valid
    for fields in ((), ["sn"]):
        faults = collect_column(
            decode_pages(create_pages_df(spark, texts), fields), "fault", "fetch_id"
        )
        assert [fault is None for fault in faults] == expected_valid

    wrapped_lines = [json.dumps({"json_data": text}) for text in texts]
    lines_df = create_record_lines_df(
        spark,
        wrapped_lines + [wrapped_lines[0] + suffix for suffix in MALICIOUS_SUFFIXES],
    )
    decoded_df = lines_df.withColumn(
        "readable", decode_timeline("raw_line").isNotNull()
    )
    assert (
        collect_column(decoded_df, "readable", "line_id")
        == expected_valid + expected_valid[1:]
    )


@pytest.mark.parametrize("neighbour", [7, 1.5])
def test_sentinel_like_strings_are_preserved(spark, neighbour):
    records = [
        json.dumps({"MSG_CN": text, "X": neighbour}, ensure_ascii=escaped)
        for escaped in (False, True)
        for text in SENTINEL_LIKE_STRINGS
    ]
    assert (
        collect_column(
            parse_record_lines(create_record_lines_df(spark, records)),
            "msg_cn",
            "line_id",
        )
        == SENTINEL_LIKE_STRINGS * 2
    )
    decoded_df = decode_pages(
        create_pages_df(spark, [f'{{"body":[{record}]}}' for record in records])
    )
    assert [
        page_records[0]["msg_cn"]
        for page_records in collect_column(decoded_df, "records", "fetch_id")
    ] == SENTINEL_LIKE_STRINGS * 2


def test_fuzzed_line_parsing_matches_stdlib_json(spark):
    rng, expected = random.Random(1), {}
    for _ in range(3000):
        array_json = f"[{','.join(generate_json_value(rng, 1) for _ in range(6))}]"
        text = maybe_corrupt_json(
            rng, rng.choice([generate_json_object(rng, 2), array_json])
        )
        value = parse_strict_json(text)
        outcome = {OrderedPairs: "object", list: "array"}.get(type(value))
        if outcome == "object" or (outcome and len(value) == 6):
            expected[text] = (outcome, *extract_alert_fields(value))
        else:
            expected[text] = ("malformed" if text.strip(" ") else "blank", *[None] * 6)
    expected = {
        text: outcome for text, outcome in expected.items() if is_valid_unicode(text)
    }
    parsed_df = parse_record_lines(create_record_lines_df(spark, expected)).drop(
        "line_id", "file_name"
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(parsed_df)} == expected


def test_fuzzed_page_decoding_matches_stdlib_json(spark):
    rng, expected = random.Random(2), {}
    for _ in range(3000):
        body = f"[{generate_json_object(rng, 1)},{generate_json_value(rng, 2)}]"
        total = rng.choice(["2", "2", generate_json_value(rng, 0)])
        text = maybe_corrupt_json(
            rng, f'{{"totalCount":{total},"body":{rng.choice([body, body, "{}"])}}}'
        )
        value = parse_strict_json(text)
        envelope = (
            dict(value)
            if isinstance(value, OrderedPairs)
            else {"totalCount": "no object"}
        )
        total, body = envelope.get("totalCount"), envelope.get("body")
        if total is None or (
            isinstance(total, RawNumber) and total.lstrip("-").isdigit()
        ):
            records = (
                [item for item in body if isinstance(item, OrderedPairs)]
                if type(body) is list
                else []
            )
            expected[text] = (
                None,
                freeze([extract_alert_fields(record) for record in records]),
            )
        else:
            expected[text] = ("bad_payload", ())
    expected = {
        text: outcome for text, outcome in expected.items() if is_valid_unicode(text)
    }
    decoded_rows = collect_sorted_rows(
        decode_pages(create_pages_df(spark, expected)), "payload", "fault", "records"
    )
    assert {row[0]: row[1:] for row in decoded_rows} == expected


def test_duplicate_key_counts_once_and_keeps_last_value(spark):
    records = ['{"SN":"a","X":{"k":1,"k":2}}', '{"SN":"a","SN":"b"}']
    records += ['{"X":1,"\ufdd0s":1.0,"X":[]}']
    drift_df = detect_schema_drift(
        create_pages_df(spark, [f'{{"body":[{record},7]}}' for record in records])
    )
    assert collect_sorted_rows(drift_df, "field_name", "json_type", "n_records") == [
        ("SN", "string", 2),
        ("X", "array", 1),
        ("X", "object", 1),
        ("\ufdd0s", "number", 1),
    ]
    schema = StructType.fromDDL("X map<string, int>")
    parsed_df = parse_typed_lines(create_record_lines_df(spark, records[:1]), schema)
    assert collect_sorted_rows(parsed_df, "record.x") == [((("k", 2),),)]
