"""Tests for the token and path rules that parse a recipient list into region pairs."""

from collections import defaultdict

from regionfeed.functions.regions import split_address
from regionfeed.operators.regions import (
    explode_regions,
    explode_distinct_addresses,
    with_token_region_pair,
    with_path_region_pair,
)
from tests.support import create_df, collect_sorted_rows

ALL_REGIONS = "전체"
# Recipient list -> (expected token-rule pairs, expected path-rule pairs)
CASES = {
    "A B": ([("A", "B")], [("A", "B")]),
    "A 전체": ([("A", ALL_REGIONS)], [("A", ALL_REGIONS)]),
    "전체": ([(ALL_REGIONS, ALL_REGIONS)], [(ALL_REGIONS, ALL_REGIONS)]),
    "A": ([("A", ALL_REGIONS)], [("A", "A")]),
    "A B C": ([("A", "B")], [("A", "B C")]),
    "A B 전체": ([("A", "B")], [("A", ALL_REGIONS)]),
    " A B ,C D ": ([("A", "B"), ("C", "D")], [("A", "B"), ("C", "D")]),
    "A B, C D": ([("A", "B"), ("", "C")], [("A", "B"), ("C", "D")]),
    "A ,C D": ([("A", ""), ("C", "D")], [("A", "A"), ("C", "D")]),
    "A  B": ([("A", "")], [("A", " B")]),
    "A B X,A B Y": ([("A", "B"), ("A", "B")], [("A", "B X"), ("A", "B Y")]),
    "A B,": ([("A", "B"), ("", ALL_REGIONS)], [("A", "B"), ("", "")]),
    "": ([("", ALL_REGIONS)], [("", "")]),
    "\tA B\u3000": ([("\tA", "B\u3000")], [("A", "B")]),
}


def create_region_lists_df(spark):
    return create_df(
        spark,
        "list string, rcptn_rgn_nm string",
        [(text, text) for text in [*CASES, None]],
    )


def collect_region_pairs_by_list(deliveries_df) -> dict:
    pairs_by_list = defaultdict(list)
    for text, _, *pair in collect_sorted_rows(
        deliveries_df, "list", "piece_no", "primary_region", "secondary_region"
    ):
        pairs_by_list[text].append(tuple(pair))
    return pairs_by_list


def test_token_rule(spark):
    pairs_df = with_token_region_pair(
        explode_regions(create_region_lists_df(spark), position="piece_no")
    )
    assert collect_region_pairs_by_list(pairs_df) == {
        text: token_pairs for text, (token_pairs, _) in CASES.items()
    }


def test_path_rule(spark):
    pairs_df = with_path_region_pair(
        explode_regions(create_region_lists_df(spark), position="piece_no")
    )
    assert collect_region_pairs_by_list(pairs_df) == {
        text: path_pairs for text, (_, path_pairs) in CASES.items()
    }


def test_addresses_match_distinct_token_pairs(spark):
    expected = {
        (text, *pair)
        for text, (token_pairs, _) in CASES.items()
        for pair in token_pairs
    }
    assert collect_sorted_rows(
        explode_distinct_addresses(create_region_lists_df(spark)),
        "list",
        *split_address("address")
    ) == sorted(expected, key=repr)


def test_recipient_list_column_is_replaced_by_region_columns(spark):
    pairs_df = with_token_region_pair(
        explode_regions(
            create_df(spark, "sn string, rcptn_rgn_nm string", [("1", "경기도 광주시")])
        )
    )
    assert collect_sorted_rows(pairs_df) == [("1", "경기도 광주시", "경기도", "광주시")]
    nullable = {field.name: field.nullable for field in pairs_df.schema}
    assert nullable == {
        "sn": True,
        "regions": False,
        "primary_region": True,
        "secondary_region": False,
    }


def test_source_column_separator_and_label_are_configurable(spark):
    exploded_df = explode_regions(
        create_df(spark, "to string", [("A|B C",)]), source="to", separator="|"
    )
    assert collect_sorted_rows(
        with_token_region_pair(exploded_df, all_label="all")
    ) == [("A", "A", "all"), ("B C", "B", "C")]
