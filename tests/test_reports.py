"""Edge-case tests for each report, using small inputs and hand-computed expected results.

All alert texts, links and malformed payloads here are synthetic test data.
"""

import json
import unicodedata
from datetime import date, datetime, timedelta

import pytest

from regionfeed.queries import get_query
from tests.support import (
    DAY,
    NOON,
    append_parquet_file,
    alert,
    at,
    make_payload,
    freeze,
    make_page,
    collect_sorted_rows,
)

SECONDS_PER_HOUR = 3600
DISTRICTS = [
    {
        "district_id": 1,
        "primary_region": "A",
        "secondary_region": "B",
        "population": 10,
    },
    {
        "district_id": 2,
        "primary_region": "A",
        "secondary_region": "C",
        "population": None,
    },
    {"district_id": 3, "primary_region": "X", "secondary_region": "B", "population": 5},
    {"district_id": 4, "primary_region": "X", "secondary_region": "Y", "population": 1},
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and assert its rows, optionally on selected columns only."""

    def assert_query_result(
        name: str, expected: list[tuple], columns: str = "", **tables
    ) -> None:
        for table_name, records in {"districts": DISTRICTS, **tables}.items():
            append_parquet_file(tmp_path, table_name, records)
        result_df = get_query(name)(spark, str(tmp_path))
        assert collect_sorted_rows(result_df, *columns.split()) == sorted(
            map(freeze, expected), key=repr
        )

    return assert_query_result


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_archive_line(
    run_id: int, line_no: int, *messages, pair=("A", "B"), feed_id: int = 1
) -> dict:
    data = [
        {"SN": sn, "CRT_DT": created_at, "MSG_CN": f"run {run_id}"}
        for sn, created_at in messages
    ]
    timeline = {"primary_region": pair[0], "secondary_region": pair[1], "data": data}
    line_key = {
        "feed_id": feed_id,
        "snapshot_date": DAY,
        "run_id": run_id,
        "line_no": line_no,
    }
    return {**line_key, "raw_line": json.dumps({"json_data": json.dumps(timeline)})}


def truncate_line(line: dict) -> dict:
    return {**line, "raw_line": line["raw_line"][:-5]}


def entry(
    day: str, link: str | None, run_id: int = 1, seconds: int = 0, feed_id: int = 1
) -> dict:
    key = {"feed_id": feed_id, "snapshot_date": day}
    return {
        **key,
        "link": link,
        "updated_at": seconds_after_noon(seconds),
        "run_id": run_id,
    }


def make_file_url(day: str) -> str:
    return f"https://host.example/data/{day}/file.json"


def test_latest_alerts_are_limited_to_ten_with_tied_timestamps(run):
    alerts = [alert(f"{n:02}", to="A B,A B") for n in range(11)]
    alerts += [alert("00", at(1), to="A B"), alert(None, at(9)), alert("bad", "never")]
    expected = [(1, "00"), *((12 - n, f"{n:02}") for n in range(2, 11))]
    run("latest_alerts_per_region", expected, "recency sn", alerts=alerts)


def test_keyword_search_matches_substrings_ignoring_case_and_unicode_form(run):
    decomposed = unicodedata.normalize("NFD", "대피소")
    alerts = [
        alert("1", msg_cn=f"SHELTERs shelter {decomposed}", to="X Y,A B,A C"),
        alert("2", msg_cn="대피", to=None),
        alert("3", msg_cn=None),
        alert("4", msg_cn="shelte r"),
    ]
    expected = [
        ("1", NOON, ["대피", "shelter"], 3, ["A", "X"]),
        ("2", NOON, ["대피"], 1, []),
    ]
    run("keyword_search", expected, alerts=alerts)


def test_hourly_board_breaks_ties_and_resets_running_total_at_midnight(run):
    alerts = [
        alert("1", dst_se_nm="b", emrg_step_nm="긴급", to="A B,X Y"),
        alert("2", at(SECONDS_PER_HOUR - 1), dst_se_nm="a", emrg_step_nm=" 긴급"),
        alert("3", at(SECONDS_PER_HOUR), dst_se_nm=None, to=None),
        alert("4", at(12 * SECONDS_PER_HOUR), dst_se_nm="a", emrg_step_nm="위급"),
    ]
    expected = [
        (NOON, 2, 1, 2, "a", 2),
        (seconds_after_noon(SECONDS_PER_HOUR), 1, 0, 0, None, 3),
        (seconds_after_noon(12 * SECONDS_PER_HOUR), 1, 1, 1, "a", 1),
    ]
    run("nationwide_hourly_board", expected, alerts=alerts)


def test_rollup_counts_each_alert_once_per_level(run):
    alerts = [
        alert("1", dst_se_nm=None, to="A B,A B,A 전체"),
        alert("2", dst_se_nm=None, emrg_step_nm=None),
        alert("3", dst_se_nm=None, to=None),
    ]
    expected = [
        ("202509", None, "secondary", "A", "B", 2, 1, 0, 0, 1),
        ("202509", None, "secondary", "A", "전체", 1, 1, 0, 0, 0),
        ("202509", None, "primary", "A", None, 2, 1, 0, 0, 1),
        ("202509", None, "nation", None, None, 2, 1, 0, 0, 1),
    ]
    run("region_category_rollup", expected, alerts=alerts)


def test_burst_requires_five_alerts_and_three_times_the_168_hour_baseline(run):
    hourly_counts = {
        "A": [(0, 2), (168, 6)],
        "B": [(0, 1), (169, 9)],
        "C": [(0, 1), (1, 4)],
    }
    hourly_counts["D"] = [(0, 2), (1, 5)]
    alerts = [
        alert(
            f"{region}-{hour}-{n}",
            at(hour * SECONDS_PER_HOUR),
            to=f"{region} x,{region} y",
        )
        for region, counts in hourly_counts.items()
        for hour, count in counts
        for n in range(count)
    ]
    run(
        "alert_bursts",
        [("A", seconds_after_noon(168 * SECONDS_PER_HOUR), 6, 2.0, 3.0)],
        alerts=alerts,
    )


def test_peak_hour_window_is_end_exclusive_and_picks_earliest_on_tie(run):
    seconds = [
        0,
        SECONDS_PER_HOUR,
        SECONDS_PER_HOUR,
        2 * SECONDS_PER_HOUR - 1,
        5 * SECONDS_PER_HOUR,
        5 * SECONDS_PER_HOUR,
        5 * SECONDS_PER_HOUR,
    ]
    alerts = [alert(str(n), at(second)) for n, second in enumerate(seconds)]
    run(
        "peak_hour_load",
        [("A", "B", seconds_after_noon(SECONDS_PER_HOUR), 3, 7)],
        alerts=alerts,
    )


def test_gap_of_exactly_one_hour_does_not_end_episode(run):
    alerts = [
        alert("b", dst_se_nm=None, emrg_step_nm="긴급"),
        alert("a", dst_se_nm=None),
        alert("c", at(SECONDS_PER_HOUR), dst_se_nm=None, emrg_step_nm="unknown"),
        alert("d", at(2 * SECONDS_PER_HOUR + 1), dst_se_nm=None, emrg_step_nm=None),
    ]
    next_episode_start = seconds_after_noon(2 * SECONDS_PER_HOUR + 1)
    expected = [
        (
            "A",
            "B",
            None,
            NOON,
            seconds_after_noon(SECONDS_PER_HOUR),
            "a",
            "c",
            3,
            "긴급",
        ),
        ("A", "B", None, next_episode_start, next_episode_start, "d", "d", 1, None),
    ]
    run("region_episodes", expected, alerts=alerts)


def test_escalation_uses_inclusive_six_hour_lookback_and_skips_unknown_levels(run):
    levels = [
        (0, "안내"),
        (1, "?"),
        (6 * SECONDS_PER_HOUR, "긴급"),
        (6 * SECONDS_PER_HOUR, "위급"),
        (7 * SECONDS_PER_HOUR, "안내"),
    ]
    levels.append((13 * SECONDS_PER_HOUR + 1, "위급"))
    alerts = [
        alert(str(n), at(s), emrg_step_nm=level) for n, (s, level) in enumerate(levels)
    ]
    expected = [
        ("2", "0", "안내", "긴급", 6 * SECONDS_PER_HOUR),
        ("3", "2", "긴급", "위급", 0),
    ]
    columns = "sn previous_sn from_level to_level gap_seconds"
    run("level_escalations", expected, columns, alerts=alerts)


def test_repeat_sends_normalize_whitespace_and_unicode_but_not_case(run):
    texts = [
        (0, "비 a"),
        (SECONDS_PER_HOUR, unicodedata.normalize("NFD", " 비\t\n a ")),
        (SECONDS_PER_HOUR, "비 A"),
        (2 * SECONDS_PER_HOUR + 1, "비 a"),
        (0, " "),
        (0, " "),
    ]
    alerts = [alert(str(n), at(s), msg_cn=text) for n, (s, text) in enumerate(texts)]
    run(
        "repeat_sends",
        [("A", "B", "1", seconds_after_noon(SECONDS_PER_HOUR), "0", SECONDS_PER_HOUR)],
        alerts=alerts,
    )


def test_follow_up_is_strictly_later_and_counted_once(run):
    alerts = [
        alert("1", dst_se_nm="rain", to="A B,A C"),
        alert("2", dst_se_nm="wind"),
        alert("3", at(6 * SECONDS_PER_HOUR), dst_se_nm="slide"),
        alert("4", at(6 * SECONDS_PER_HOUR), dst_se_nm="slide"),
        alert("5", at(6 * SECONDS_PER_HOUR + 1), dst_se_nm="slide", to="A C"),
        alert("6", at(1), dst_se_nm=None),
    ]
    expected = [("rain", "slide", 1, 2, 0.5), ("wind", "slide", 1, 1, 1.0)]
    run("category_follow_ups", expected, alerts=alerts)


def test_incident_clusters_span_regions_but_not_categories(run):
    alerts = [
        alert("5"),
        alert("3", at(SECONDS_PER_HOUR), to="A B,X Y"),
        alert("10", at(2 * SECONDS_PER_HOUR), to="X Y"),
        alert("7", at(3 * SECONDS_PER_HOUR + 1), to="X Y"),
        alert("8", dst_se_nm=None),
        alert("9", to="A 전체"),
    ]
    expected = [
        (sn, "10", 3, NOON, seconds_after_noon(2 * SECONDS_PER_HOUR))
        for sn in ("5", "3", "10")
    ]
    expected += [
        (
            "7",
            "7",
            1,
            seconds_after_noon(3 * SECONDS_PER_HOUR + 1),
            seconds_after_noon(3 * SECONDS_PER_HOUR + 1),
        )
    ]
    expected += [(sn, sn, 1, NOON, NOON) for sn in "89"]
    run("incident_clusters", expected, alerts=alerts)


def test_district_inbox_deduplicates_overlapping_recipients(run):
    alerts = [
        alert("1", to="A B,A 전체,전체 전체", emrg_step_nm="위급"),
        alert("2", to="A,Z Z"),
    ]
    day = NOON.date()
    expected = [
        (1, day, 2, 1, 1, 1),
        (2, day, 2, 0, 2, 1),
        (3, day, 1, 0, 1, 1),
        (4, day, 1, 0, 1, 1),
    ]
    run("district_inbox_daily", expected, alerts=alerts)


def test_population_reach_deduplicates_overlapping_recipients(run):
    alerts = [
        alert("1", to="A B,A 전체,X B,Z Z,Z Z, A B"),
        alert("2", to="전체,A B"),
        alert("3", to=None),
    ]
    expected = [("1", 3, 2, 15, 2), ("2", 4, 2, 16, 0), ("3", 0, 0, 0, 0)]
    run("alert_population_reach", expected, alerts=alerts)


def test_quiet_spells_pick_earliest_longest_gap(run):
    alerts = [alert(str(second), at(second)) for second in (0, 5, 15, 25)]
    alerts += [alert("c", to="A C,X B,X 전체"), alert("d", to="A C")]
    expected = [
        (1, 4, seconds_after_noon(25), 10, seconds_after_noon(5)),
        (2, 2, NOON, 0, NOON),
        (3, 1, NOON, None, None),
        (4, 0, None, None, None),
    ]
    run("district_quiet_spells", expected, alerts=alerts)


def test_district_co_occurrence_is_counted_once_per_alert(run):
    alerts = [alert("1", to="A C,A B,A B"), alert("2"), alert("3", to="A 전체,X B")]
    run("co_alerted_districts", [(1, 2, 1, 2, 1, 0.5)], alerts=alerts)


def test_co_alert_zones_link_districts_at_exactly_ten_percent_overlap(run):
    recipient_lists = ["A B,A C", *["A B"] * 9, "X B,X Y", *["X B"] * 10]
    alerts = [
        alert(str(n), to=recipients) for n, recipients in enumerate(recipient_lists)
    ]
    run("co_alert_zones", [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1)], alerts=alerts)


def test_reverting_to_earlier_content_creates_new_version(run):
    original = alert("1", landed_at=seconds_after_noon(0))
    alerts = [
        original,
        original,
        alert("1", landed_at=seconds_after_noon(1)),
        alert(None),
    ]
    alerts += [
        alert("1", msg_cn=None, to="X", landed_at=seconds_after_noon(2)),
        alert("1", landed_at=seconds_after_noon(3)),
    ]
    changed_fields = ["msg_cn", "rcptn_rgn_nm"]
    expected = [
        (1, seconds_after_noon(0), seconds_after_noon(2), 2, []),
        (2, seconds_after_noon(2), seconds_after_noon(3), 1, changed_fields),
        (3, seconds_after_noon(3), None, 1, changed_fields),
    ]
    columns = "version valid_from valid_to n_landings changed_fields"
    run("alert_revision_history", expected, columns, alerts=alerts)


def test_serial_gaps_ignore_zero_padding_and_invalid_serials(run):
    serial_numbers = ["007", "7", "8", "11", "A9", " 10", None, "1" * 19, "9" * 18]
    expected = [(9, 10, 2), (12, 10**18 - 2, 10**18 - 13)]
    run("serial_gaps", expected, alerts=[alert(sn) for sn in serial_numbers])


def test_alert_is_missed_when_first_landed_at_or_after_midnight(run):
    midnight = datetime(2025, 9, 2)
    alerts = [
        alert("1", landed_at=midnight - timedelta(seconds=1)),
        alert("1", landed_at=midnight + timedelta(days=9)),
        alert("2", landed_at=midnight, emrg_step_nm="긴급"),
        alert("3", landed_at=midnight + timedelta(days=2)),
        alert("4", landed_at=NOON - timedelta(days=1)),
    ]
    run(
        "alerts_missed_by_day_end", [(date(2025, 9, 1), 4, 2, 1, 0.5, 3)], alerts=alerts
    )


def test_region_rules_disagree_on_whitespace_and_token_count(run):
    duplicated_alert = alert("1", to="A B,A, A B,A")
    expected = [
        ("A", "A", "전체", "A", "A", 3, 2),
        (" A B", "", "A", "A", "B", 1, 1),
        ("A B C", "A", "B", "A", "B C", 1, 1),
    ]
    run(
        "region_rule_disagreements",
        expected,
        alerts=[duplicated_alert, duplicated_alert, alert("2", to="A B C,A")],
    )


def test_region_repair_limits_edit_distance_to_two_and_picks_smallest_on_tie(run):
    alerts = [alert("1", to="A D,A D,X Yzz,X Yzzz,A 전체,전체")]
    expected = [
        ("A", "D", 2, "A", "B", 1),
        ("X", "Yzz", 1, "X", "Y", 2),
        ("X", "Yzzz", 1, None, None, None),
    ]
    run("unknown_region_repair", expected, alerts=alerts)


def test_link_audit_reports_problems_across_month_boundary(run):
    catalog = [
        entry("20250830", make_file_url("20250830")),
        entry("20250901", None),
        entry("20250902", make_file_url("20250902") + "\n"),
        entry("20250903", make_file_url("20250904")),
    ]
    expected = [
        ("20250831", "missing_entry", None),
        ("20250901", "null_link", None),
        ("20250902", "bad_link", None),
        ("20250903", "wrong_date", "20250904"),
    ]
    run(
        "catalog_link_audit",
        expected,
        "snapshot_date problem link_date",
        link_catalog=catalog,
    )


def test_refresh_after_exactly_twenty_minutes_is_not_overdue(run):
    updates = [entry(DAY, None, 2), entry(DAY, None, 1), entry(DAY, None, 1)]
    updates += [entry(DAY, "a", 3, 1200), entry(DAY, "a", 4, 2401)]
    expected = [
        (1, 1, NOON, False, False),
        (2, 2, seconds_after_noon(1200), False, False),
        (3, 3, seconds_after_noon(2401), True, True),
        (4, 4, None, False, False),
    ]
    columns = "version run_id valid_to overdue link_changed"
    run("catalog_history", expected, columns, link_updates=updates)


def test_archive_audit_allows_tied_timestamps_and_messages_from_other_days(run):
    valid_line = make_archive_line(
        1, 1, ("1", at(0)), ("2", at(0)), ("3", at(12 * SECONDS_PER_HOUR))
    )
    lines = [
        valid_line,
        valid_line,
        make_archive_line(2, 1, ("1", at(5)), ("2", "never"), ("3", at(4))),
        make_archive_line(2, 2),
    ]
    expected = [
        (1, DAY, 1, 1, 0, 0, 3, 0, 1, 0, True),
        (1, DAY, 2, 3, 1, 1, 3, 1, 0, 1, False),
    ]
    run(
        "snapshot_archive_audit",
        expected,
        snapshot_lines=[*lines, truncate_line(make_archive_line(2, 3))],
    )


def test_lost_messages_are_detected_per_region_and_for_malformed_files(run):
    lines = [
        make_archive_line(1, 1, ("kept", at(0)), ("moved", at(0)), (None, at(0))),
        make_archive_line(2, 1, ("moved", at(1))),
        make_archive_line(3, 1, ("kept", at(9))),
        make_archive_line(3, 2, ("moved", at(1)), pair=(None, "B")),
        make_archive_line(4, 1, ("gone", at(2)), feed_id=2),
        truncate_line(make_archive_line(5, 1, ("gone", at(2)), feed_id=2)),
    ]
    expected = [
        (1, DAY, "A", "B", "moved", 2, 3, at(1), "run 2"),
        (2, DAY, "A", "B", "gone", 4, 5, at(2), "run 4"),
    ]
    run("snapshot_lost_messages", expected, snapshot_lines=lines)


def test_region_lookup_uses_catalog_run_id_and_ignores_stored_order(run):
    catalog = [
        entry(DAY, "x", 1),
        entry(DAY, "x", 3, feed_id=2),
        entry(DAY, None, 4, feed_id=3),
    ]
    lines = [
        make_archive_line(1, 1, ("b", at(5)), ("a", at(5)), ("z", "never")),
        make_archive_line(2, 1, ("newer run", at(9))),
        make_archive_line(3, 1, ("c", at(0)), feed_id=2),
        make_archive_line(4, 1, ("no link", at(9)), feed_id=3),
    ]
    columns = "n_feeds n_messages sn"
    run(
        "catalog_region_lookup",
        [(2, 3, "b")],
        columns,
        link_catalog=catalog,
        snapshot_lines=lines,
    )


def test_count_audit_detects_total_count_change_between_pages(run):
    pages = [
        make_page(make_payload([alert(str(n)) for n in range(30)], 31)),
        make_page('{"totalCount":32,"body":[{"SN":7},{"SN":null}]}', page_no=2),
        make_page(make_payload([alert("1")]), 2),
        make_page(make_payload([alert("1")], 31), 3),
    ]
    expected = [(1, DAY, 1, 31, 32, 32, 1, 1, False), (1, DAY, 2, 1, 1, 1, 0, 0, True)]
    run("fetch_count_audit", expected, api_pages=pages)


def test_feed_health_counts_page_under_first_matching_failure_reason(run):
    pages = [
        make_page(None, status=None),
        make_page("oops", page_no=2, status=500),
        make_page('{"totalCount":1.0,"body":[]}', page_no=3),
        make_page('{"body":{}}', page_no=4),
        make_page('{"body":[]}', 2, feed_id=2),
    ]
    run(
        "feed_health_daily",
        [(NOON.date(), 2, 2, 5, 1, 1, 1, 1, 0.8)],
        api_pages=pages + pages,
    )


def test_poll_gaps_use_first_polling_interval_of_each_fetch(run):
    fetch_minutes = [(1, 9), (1, 25), (2, 10), (3, 19), (4, 40), (5, 12 * 60)]
    pages = [
        make_page("", fetch_id, page_no, fetched_at=seconds_after_noon(60 * minute))
        for page_no, (fetch_id, minute) in enumerate(fetch_minutes, 1)
    ]
    run(
        "poll_gaps",
        [(1, DAY, seconds_after_noon(1200), seconds_after_noon(2400), 2)],
        api_pages=pages,
    )


def test_poll_changes_skip_incomplete_fetches(run):
    pages = [
        make_page(
            make_payload([alert("same"), alert("revised"), alert("gone"), alert(None)])
        ),
        make_page(make_payload([], 99), 2),
        make_page(
            make_payload(
                [alert("same", to="X"), alert("revised", to=None), alert("same")]
            ),
            3,
        ),
        make_page(
            make_payload([alert("same"), alert("revised", to=None), alert("new")]), 4
        ),
    ]
    expected = [
        (3, 1, "revised", "revised"),
        (3, 1, "gone", "withdrawn"),
        (4, 3, "new", "added"),
    ]
    run(
        "poll_changes",
        expected,
        "fetch_id previous_fetch_id sn change",
        api_pages=pages,
    )


def test_field_drift_distinguishes_key_case_and_value_types(run):
    pages = [
        make_page('{"body":[{"SN":"1","sn":[]},{"SN":null},7,{"SN":1.50}]}'),
        make_page('{"body":[{"SN":2}]}', 2, feed_id=2, start_date="20250902"),
        make_page('{"body":[{"SN":true}]}', 3, status=500),
    ]
    expected = [
        ("SN", "string", 1, 1, DAY, DAY, True),
        ("SN", "null", 1, 1, DAY, DAY, True),
        ("SN", "number", 2, 2, DAY, "20250902", False),
        ("sn", "array", 1, 1, DAY, DAY, False),
    ]
    run("payload_field_drift", expected, api_pages=pages)


def test_restore_reverses_region_fan_out_and_recovers_overwritten_alerts(run):
    lines = [
        make_archive_line(
            1, 1, ("1", at(0)), ("2", at(0)), (None, at(0)), pair=("A B", "C")
        ),
        make_archive_line(
            1, 2, ("2", at(0)), (None, at(0)), (None, at(1)), pair=("A", "Z")
        ),
        make_archive_line(2, 1, ("1", at(7)), ("1", at(5)), pair=(None, "B")),
    ]
    expected = [
        ("1", at(5), "run 2", " B,A B C", False),
        ("2", at(0), "run 1", "A Z,A B C", True),
        (None, at(0), "run 1", "A Z,A B C", True),
        (None, at(1), "run 1", "A Z", True),
    ]
    columns = "sn crt_dt msg_cn rcptn_rgn_nm overwritten"
    run("archive_restore_job", expected, columns, snapshot_lines=lines)


def test_reconcile_points_catalog_to_latest_intact_file(run):
    lines = [
        make_archive_line(10 * feed_id, 1, feed_id=feed_id) for feed_id in (1, 2, 3, 4)
    ]
    lines += [
        make_archive_line(11, 2),
        truncate_line(make_archive_line(50, 1, feed_id=5)),
        make_archive_line(60, 0, feed_id=6),
    ]
    catalog = [
        entry(DAY, make_file_url(DAY), 11),
        entry(DAY, make_file_url(DAY), 20, feed_id=2),
        entry(DAY, make_file_url("20250902"), 30, feed_id=3),
        entry(DAY, None, 50, feed_id=5),
        entry(DAY, "x", 70, feed_id=7),
    ]
    expected = [
        (1, DAY, make_file_url(DAY), 10, 11, "repaired"),
        (2, DAY, make_file_url(DAY), 20, 20, "kept"),
        (3, DAY, f"https://alerts.example/3/data/{DAY}/file.json", 30, 30, "repaired"),
        (
            4,
            DAY,
            f"https://alerts.example/4/data/{DAY}/file.json",
            40,
            None,
            "inserted",
        ),
        (5, DAY, None, 50, 50, "damaged"),
        (6, DAY, None, None, None, "damaged"),
        (7, DAY, "x", 70, 70, "no_file"),
    ]
    run("catalog_reconcile_job", expected, link_catalog=catalog, snapshot_lines=lines)
