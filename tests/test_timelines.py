"""Tests for grouping, sorting and encoding message timelines."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regionfeed.operators.alerts import filter_since_date
from regionfeed.operators.encoding import decode_timeline, rows_to_json, tree_to_json
from regionfeed.operators.regions import explode_deliveries
from regionfeed.operators.timelines import (
    collect_by_region,
    count_deliveries,
    with_timeline_position,
    sort_by_region,
    pack_message,
    paginate_timelines,
    build_region_tree,
    sort_timeline,
)
from regionfeed.schema import MESSAGE_FIELDS, TIMELINE_CHUNKS_SCHEMA
from tests.odd_tables import TEXTS
from tests.support import (
    DAY,
    alert,
    at,
    collect_column,
    create_df,
    freeze,
    create_landed_alerts_df,
    message,
    collect_sorted_rows,
)


def chunks(spark, *message_lists):
    return create_df(
        spark,
        TIMELINE_CHUNKS_SCHEMA,
        [(n, DAY, "A", f"B{n}", messages) for n, messages in enumerate(message_lists)],
    )


def collect_serial_numbers(timelines_df) -> list:
    return collect_column(
        timelines_df.withColumn("sns", F.col("messages.sn")),
        "sns",
        order_by="secondary_region",
    )


def test_filter_since_date_starts_at_midnight_and_uses_parsed_timestamp(spark):
    timestamps = [
        "2025/09/14 23:59:59",
        "2025/9/15 0:0:0",
        "2025/9/4 1:2:3",
        "2025/10/01 00:00:00",
        "later",
    ]
    assert collect_column(
        filter_since_date(
            create_landed_alerts_df(spark, *(alert(t, t) for t in timestamps)),
            "20250915",
        ),
        "sn",
    ) == [
        timestamps[3],
        timestamps[1],
    ]


def test_pack_message_builds_struct_in_field_order(spark):
    packed_df = pack_message(create_landed_alerts_df(spark, alert("1")))
    assert packed_df.schema["message"].dataType.names == list(MESSAGE_FIELDS)
    assert not set(MESSAGE_FIELDS) & set(packed_df.columns)


def test_regions_are_grouped_and_sorted_without_parsing_timestamps(spark):
    regions_by_sn = {
        "1": "R1 A",
        "2": "R1 A",
        "3": "R2 B",
        "4": "R1 A,R1 A",
        "5": "R2 C",
    }
    alerts_df = create_landed_alerts_df(
        spark,
        *(
            alert(sn, "2024-09-04", regions)
            for sn, regions in reversed(regions_by_sn.items())
        ),
    )
    timelines_df = sort_by_region(collect_by_region(explode_deliveries(alerts_df)))
    assert [
        (primary, secondary, [m.sn for m in messages])
        for primary, secondary, messages in timelines_df.collect()
    ] == [
        ("R1", "A", ["1", "2", "4", "4"]),
        ("R2", "B", ["3"]),
        ("R2", "C", ["5"]),
    ]
    assert collect_sorted_rows(count_deliveries(timelines_df)) == [(6,)]


def test_count_deliveries_is_zero_for_empty_or_null_input(spark):
    assert (
        collect_sorted_rows(count_deliveries(chunks(spark)))
        == collect_sorted_rows(count_deliveries(chunks(spark, None, [])))
        == [(0,)]
    )


def test_sort_timeline_orders_by_parsed_timestamp_then_lexicographically(spark):
    mixed_formats = [
        message("oct", "2024/10/01 00:00:00"),
        message("sep", "2024/9/4 1:2:3"),
    ]
    tied_timestamps = [message("9"), message("10"), message(None)]
    sorted_df = sort_timeline(chunks(spark, mixed_formats, tied_timestamps, [], None))
    assert collect_serial_numbers(sorted_df) == [
        ["sep", "oct"],
        [None, "10", "9"],
        [],
        None,
    ]


@pytest.mark.parametrize(
    "bad", [message("x", None), message("x", "2024/02/30 00:00:00"), None]
)
def test_invalid_timestamp_raises_or_sorts_last(spark, bad):
    timelines_df = chunks(spark, [bad, message("y")])
    with pytest.raises(PySparkException, match="invalid creation time"):
        sort_timeline(timelines_df).count()
    assert collect_serial_numbers(sort_timeline(timelines_df, on_bad_time="last")) == [
        ["y", bad and "x"]
    ]


def test_sort_timeline_is_idempotent(spark):
    sorted_df = sort_timeline(
        chunks(spark, [None, message("2", "?"), message("1", at(5)), message("3")]),
        "last",
    )
    assert collect_sorted_rows(sort_timeline(sorted_df, "last")) == collect_sorted_rows(
        sorted_df
    )


def test_pagination_matches_timeline_positions(spark, small_groups_are_hot):
    deliveries_df = explode_deliveries(
        create_landed_alerts_df(spark, *(alert(str(n), at(-n)) for n in range(7)))
    )
    pages_df = paginate_timelines(deliveries_df, page_size=3).withColumn(
        "sns", F.col("messages.sn")
    )
    assert collect_sorted_rows(pages_df, "page_no", "n_pages", "sns") == [
        (1, 3, ("6", "5", "4")),
        (2, 3, ("3", "2", "1")),
        (3, 3, ("0",)),
    ]
    assert collect_column(
        with_timeline_position(deliveries_df), "sn", order_by="pos"
    ) == list("6543210")


def test_row_json_omits_nulls_and_tree_json_keeps_them(spark):
    timelines_df = chunks(spark, [message("1", None, '가 "/" 🚨', None, None)])
    assert collect_column(rows_to_json(timelines_df), "json_data") == [
        '{"primary_region":"A","secondary_region":"B0",'
        '"data":[{"SN":"1","MSG_CN":"가 \\"/\\" 🚨"}]}'
    ]
    assert collect_column(
        tree_to_json(build_region_tree(timelines_df)), "tree_json"
    ) == [
        '{"A":{"B0":[{"SN":"1","CRT_DT":null,"MSG_CN":"가 \\"/\\" 🚨",'
        '"EMRG_STEP_NM":null,"DST_SE_NM":null}]}}'
    ]


def test_timeline_json_round_trip(spark):
    messages = [None, *(message(text, text, text) for text in TEXTS)]
    encoded_df = rows_to_json(chunks(spark, messages))
    assert collect_sorted_rows(encoded_df, decode_timeline("wrapped_line")) == [
        (("A", "B0", freeze(messages)),)
    ]
    json_data, wrapped_line = encoded_df.select("json_data", "wrapped_line").first()
    assert json.loads(wrapped_line) == {"json_data": json_data}
