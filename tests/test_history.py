"""Tests for alert history partitioned by creation day: incremental loads and partition pruning."""

import json
import re
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from regionfeed.cli import main
from regionfeed.plans.history import history_report_table, load_history, read_history
from regionfeed.plans.ingest import write_by_created_day
from regionfeed.queries.timelines import alerts_since_date
from regionfeed.schema import ALERT_FIELDS, RECORD_LINES_SCHEMA
from regionfeed.sinks.table import Table
from regionfeed.sources.tables import load_table
from regionfeed.storage import Storage
from tests.support import (
    append_parquet_file,
    alert,
    collect_column,
    make_payload,
    create_df,
    create_landed_alerts_df,
    create_api_pages_df,
    make_page,
    collect_sorted_rows,
    settings,
)


def corrupt_partitions_before(folder: str, first_day: str) -> int:
    """Corrupt files in earlier and invalid-timestamp partitions so that reading them fails."""
    files = Path(folder).rglob("created_day=*/*.parquet")
    files_to_corrupt = [
        file for file in files if not first_day <= file.parent.name.split("=")[1] < "A"
    ]
    for file in files_to_corrupt:
        file.write_text("not Parquet")
    return len(files_to_corrupt)


def test_start_date_prunes_partitions_without_changing_results(
    spark, sample_dir, tmp_path
):
    partitioned_storage = Storage(spark, str(tmp_path / "alerts.parquet"))
    write_by_created_day(load_table(spark, sample_dir, "alerts"), partitioned_storage)
    assert corrupt_partitions_before(partitioned_storage.root, "2025-09-15") > 45

    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pruned_df = alerts_since_date(spark, str(tmp_path))
        plan = pruned_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*created_day#\d+ >= 2025-09-15", plan)
    assert "GreaterThanOrEqual(crt_dt,2025/09/15)" in plan
    assert collect_sorted_rows(pruned_df) == collect_sorted_rows(
        alerts_since_date(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "first", [date(2025, 1, 1), date(2025, 9, 9), date(2025, 10, 10)]
)
def test_date_string_filter_handles_any_zero_padding(spark, tmp_path, first):
    month_day_values = ["1", "01", "9", "09", "10", "11"]
    date_parts = product(["2024", "2025", "2026"], month_day_values, month_day_values)
    cases = [
        (date(*map(int, parts)), f"{'/'.join(parts)} 0:0:0") for parts in date_parts
    ]
    append_parquet_file(tmp_path, "alerts", [alert("1", text) for _, text in cases])
    actual = collect_column(
        alerts_since_date(spark, str(tmp_path), f"{first:%Y%m%d}"), "crt_dt"
    )
    assert actual == sorted(text for day, text in cases if day >= first)


def test_incremental_and_repeated_loads_produce_deduplicated_history(
    spark, storage, monkeypatch
):
    shared, undated = alert("1"), alert(None, "never")
    revised = alert("1", msg_cn="revised")
    old = alert("2", "2024/9/1 1:2:3")
    pages_df = create_api_pages_df(
        spark,
        make_page(make_payload([shared, revised, undated]), page_no=9),
        make_page("<html>", 2),
    )
    raw_lines = [
        json.dumps([shared[name] for name in ALERT_FIELDS]),
        '{"SN":"1"} junk',
        "",
    ]
    lines_df = create_df(
        spark,
        RECORD_LINES_SCHEMA,
        [(n, "a.jsonl", text) for n, text in enumerate(raw_lines)],
    )
    alerts_df = create_landed_alerts_df(spark, shared, shared, undated, old)

    assert collect_sorted_rows(read_history(storage)) == []
    load_history(storage, record_lines=lines_df, run_id=1)
    rows_before = collect_sorted_rows(read_history(storage))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "_commit", None)
        load_history(storage, alerts=alerts_df)
    assert collect_sorted_rows(read_history(storage)) == rows_before

    load_history(storage, alerts=alerts_df)
    load_history(storage, alerts=alerts_df, api_pages=pages_df, run_id=2)
    assert collect_sorted_rows(
        read_history(storage), "sn", "msg_cn", "created_day", "sources"
    ) == [
        ("1", "revised", date(2025, 9, 1), ("api_pages",)),
        ("1", "text", date(2025, 9, 1), ("alerts", "api_pages", "record_lines")),
        ("2", "text", date(2024, 9, 1), ("alerts",)),
        (None, "text", None, ("alerts", "api_pages")),
    ]
    assert collect_sorted_rows(
        history_report_table(storage, 1, "malformed_lines").read()
    ) == [(1, "a.jsonl", raw_lines[1])]
    failed_pages_df = history_report_table(storage, 2, "failed_pages").read()
    assert collect_sorted_rows(failed_pages_df, "fetch_id", "payload") == [
        (2, "<html>")
    ]

    assert corrupt_partitions_before(storage.root, "2025-09-01")
    assert collect_column(read_history(storage, "20250901"), "msg_cn") == [
        "revised",
        "text",
    ]
    assert collect_sorted_rows(read_history(storage, "20250902")) == []


def test_history_command_loads_selected_sources(spark, storage, tmp_path):
    append_parquet_file(tmp_path, "alerts", [alert("1")])
    main(
        [
            "history",
            "--data-dir",
            str(tmp_path),
            "--root",
            storage.root,
            "--sources",
            "alerts",
        ]
    )
    assert collect_sorted_rows(read_history(storage), "sn", "sources") == [
        ("1", ("alerts",))
    ]
