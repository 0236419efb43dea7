"""Tests for the timestamp, text and JSON column functions."""

import json
import unicodedata
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionfeed.functions.json_text import escape_json, parse_object, unescape_json
from regionfeed.functions.text import (
    collapse_blanks,
    count_occurrences,
    hash_columns,
    nfc,
    split_terms,
)
from regionfeed.functions.times import (
    HOUR,
    floor_to_period,
    from_seconds,
    parse_seconds,
    parse_time,
)
from tests.odd_tables import INVALID_TIMESTAMPS, TEXTS
from tests.support import freeze, create_df


def apply(spark, column_fn, texts) -> dict:
    result_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        "text", column_fn(F.col("text"))
    )
    return dict(map(freeze, result_df.toArrow().to_pylist()))


def test_parses_timestamps_with_or_without_zero_padding(spark):
    expected = {
        "2024/9/4 1:2:3": datetime(2024, 9, 4, 1, 2, 3),
        "2024/02/29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025/03/09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "0001/1/1 0:0:0": datetime(1, 1, 1),
    }
    assert apply(spark, parse_time, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        *INVALID_TIMESTAMPS,
        "0000/01/01 00:00:00",
        "25/1/1 0:0:0",
        "2025/1/1  0:0:0",
        "2025/1/1 0:0:0.5",
    ]
    assert set(apply(spark, parse_time, texts).values()) == {None}


def test_parse_time_accepts_custom_format(spark):
    parsed = apply(
        spark, lambda text: parse_time(text, "yyyy-MM-dd"), ["2024-09-04", "soon"]
    )
    assert parsed == {"2024-09-04": datetime(2024, 9, 4), "soon": None}


def test_floors_to_hour_before_epoch_and_in_dst_gap(spark):
    expected = {
        "1969/12/31 23:59:59": datetime(1969, 12, 31, 23),
        "2025/03/09 02:30:00": datetime(2025, 3, 9, 2),
        "9999/12/31 23:59:59": datetime(9999, 12, 31, 23),
    }
    assert (
        apply(
            spark,
            lambda text: from_seconds(floor_to_period(parse_seconds(text), HOUR)),
            expected,
        )
        == expected
    )


def test_nfc_matches_python_normalization(spark):
    texts = [text for text in TEXTS if text is not None] + ["e\u0301", "ﬁ", "\u212b"]
    assert apply(spark, nfc, [*texts, None]) == {None: None} | {
        t: unicodedata.normalize("NFC", t) for t in texts
    }


def test_only_spaces_tabs_and_line_breaks_count_as_whitespace(spark):
    text = " a\t\r\n b\u00a0c "
    assert apply(spark, collapse_blanks, [text]) == {text: "a b\u00a0c"}
    assert apply(spark, split_terms, [text]) == {text: ("a", "b\u00a0c")}


def test_term_matching_is_literal_and_ignores_only_ascii_case(spark):
    counts = apply(
        spark, lambda text: count_occurrences(text, "s.s"), ["S.s.s.S", "sxs", "ſ.s"]
    )
    assert counts == {"S.s.s.S": 2, "sxs": 0, "ſ.s": 0}


def test_hash_distinguishes_null_from_empty_and_preserves_field_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("null", "a"),
        ('a","', ""),
    ]
    assert create_df(spark, "x string, y string", pairs).select(
        hash_columns("x", "y")
    ).distinct().count() == len(pairs)


def test_parse_object_accepts_only_a_single_complete_json_object(spark):
    schema = StructType.fromDDL("A string, list array<struct<B:string>>")
    expected = {
        ' {"A":"\\uac00"}\n': ("가", None),
        '{"a":1,"A":7}': ("7", None),
        '{"A":1,"A":2}': ("2", None),
        '{"A":{"z":1, "y":[true]}}': ('{"z":1,"y":[true]}', None),
        '{"list":[{"B":1},2,"{}",{}],"A":"after"}': (
            "after",
            (("1",), None, None, (None,)),
        ),
        '{"list":{"B":1}}': (None, None),
    }
    invalid_inputs = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        "{",
        "{} x",
        "{},{}",
        "{}]",
        "{'A':1}",
        '{"A":NaN}',
        '{"A":1,}',
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert apply(spark, lambda text: parse_object(text, schema), expected) == expected


def test_parses_values_exceeding_default_parser_length_limit(spark):
    text = F.concat(F.lit('{"A":"'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}'))
    parsed = parse_object(
        F.concat(text, F.repeat(F.lit(" "), F.col("id").cast("int"))),
        StructType.fromDDL("A string"),
    )
    assert spark.range(1).select(F.length(parsed["A"])).first()[0] == 21_000_000


def test_escape_json_matches_json_encoder_and_round_trips(spark):
    documents = [json.dumps([text], ensure_ascii=False) for text in TEXTS]
    escaped = apply(spark, escape_json, documents)
    assert escaped == {
        text: json.dumps(text, ensure_ascii=False)[1:-1] for text in documents
    }
    assert apply(spark, unescape_json, escaped.values()) == {
        encoded: original for original, encoded in escaped.items()
    }
