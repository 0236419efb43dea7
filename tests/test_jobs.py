"""Tests for batch job side outputs, idempotency and failure handling."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from regionfeed.operators.merges import chunks_to_entries, to_alert_store
from regionfeed.plans.archive import (
    apply_link_updates,
    compact_by_month,
    look_up_latest_messages,
    read_archive,
    reconcile_catalog,
    restore_alerts,
)
from regionfeed.plans.ingest import (
    load_lines,
    merge_into_timelines,
    merge_pages_into_store,
    validate_records,
)
from regionfeed.plans.tree import run_region_trees
from regionfeed.queries import get_query
from regionfeed.schema import (
    ALERT_FIELDS,
    FEED_LINKS_SCHEMA,
    SNAPSHOT_LINES_SCHEMA,
    TIMELINE_CHUNKS_SCHEMA,
)
from regionfeed.scratch import get_checkpoint_root
from regionfeed.sinks.table import Table
from regionfeed.sources.records import load_records
from tests.support import (
    BASE_URL,
    DAY,
    NOON,
    alert,
    at,
    make_payload,
    create_df,
    create_landed_alerts_df,
    create_api_pages_df,
    message,
    make_page,
    collect_sorted_rows,
)

NEXT_DAY = "20250902"


def table(storage, name: str):
    return Table(storage.child(name)).read()


def test_trees_are_written_by_date_and_preserve_feed_order(spark, storage):
    pages_df = create_api_pages_df(
        spark,
        make_page(
            make_payload([alert("9", to=" A B C"), alert("1", to="A B C,A")], total=31)
        ),
        make_page("", page_no=2),
    )
    assert collect_sorted_rows(
        run_region_trees(pages_df, storage), "n_deliveries", "date_total"
    ) == [(3, 3)]
    (output_file,) = Path(storage.path(f"data/{DAY}")).iterdir()
    tree = json.loads(output_file.read_text())
    assert {
        district: [m["SN"] for m in messages]
        for district, messages in tree["A"].items()
    } == {
        "A": ["1"],
        "B C": ["9", "1"],
    }
    assert collect_sorted_rows(table(storage, "failed_pages"), "page_no", "reason") == [
        (2, "bad_payload")
    ]


def test_records_load_by_position_and_by_name(spark):
    values = ("SN001", "2024-09-04", "text", "High", "TypeA", "Region1")
    loaded_df = load_records(spark, [values, {"SN": "2", "EXTRA": 1}, {"msg_cn": "3"}])
    assert loaded_df.dtypes == [(name, "string") for name in ALERT_FIELDS]
    assert set(collect_sorted_rows(loaded_df)) == {
        values,
        ("2", *[None] * 5),
        (None, None, "3", *[None] * 3),
    }


def test_load_lines_reads_directory_and_quarantines_malformed_lines(
    spark, storage, tmp_path
):
    landing_dir = tmp_path / "landing"
    (landing_dir / DAY).mkdir(parents=True)
    # The third line is intentionally truncated.
    (landing_dir / DAY / "a.jsonl").write_text(
        '{"SN":1}\n\n{"SN":\n[2,null,null,null,null,"A"]\n'
    )
    outcomes_df = load_lines(str(landing_dir), storage)
    assert collect_sorted_rows(outcomes_df, "outcome") == [
        ("array",),
        ("blank",),
        ("malformed",),
        ("object",),
    ]
    assert (
        collect_sorted_rows(table(storage, "alerts"), "sn")
        == collect_sorted_rows(load_records(spark, str(landing_dir)), "sn")
        == [("1",), ("2",)]
    )
    assert collect_sorted_rows(
        table(storage, "quarantine"), F.right("file_name", F.lit(7)), "raw_line"
    ) == [("a.jsonl", '{"SN":')]


def test_validation_routes_each_record_to_clean_or_quarantine(spark, storage):
    records = [
        alert("1", msg_cn=" "),
        alert("2", "never", msg_cn="kept"),
        alert("3", to=" , "),
    ]
    validate_records(create_landed_alerts_df(spark, *records, *records), storage)
    assert collect_sorted_rows(table(storage, "clean"), "sn", "problems") == [
        ("1", ("no_text",))
    ]
    quarantined_rows = collect_sorted_rows(
        table(storage, "quarantine"), "sn", "msg_cn", "problems"
    )
    assert quarantined_rows == [
        ("2", "kept", ("bad_time",)),
        ("3", "text", ("no_recipient",)),
    ]


def test_validation_rejects_missing_or_non_string_columns(spark, storage):
    with pytest.raises(ValueError, match=r"sn \(int\), msg_cn \(missing\)"):
        validate_records(
            create_landed_alerts_df(spark).drop("msg_cn").withColumn("sn", F.lit(1)),
            storage,
        )


def test_merge_pages_into_store_is_idempotent(spark, storage):
    store_df = to_alert_store(create_landed_alerts_df(spark, alert("1"), alert("2")))
    payload = make_payload(
        [alert("1", msg_cn="revised"), alert("2"), alert("3"), alert(None), alert(None)]
    )
    pages_df = create_api_pages_df(
        spark, *[make_page(payload, fetched_at=NOON + timedelta(hours=2))] * 2
    )
    merged_df = merge_pages_into_store(store_df, pages_df, storage)
    assert collect_sorted_rows(merged_df, "sn", "action") == [
        ("1", "updated"),
        ("2", "kept"),
        ("3", "inserted"),
    ]
    assert collect_sorted_rows(table(storage, "unnumbered"), "pos") == [(4,), (5,)]
    assert collect_sorted_rows(
        merge_pages_into_store(merged_df, pages_df, storage)
    ) == collect_sorted_rows(merged_df.withColumn("action", F.lit("kept")))


def test_merge_into_timelines_is_idempotent(spark, storage):
    entries_df = chunks_to_entries(
        create_df(
            spark,
            TIMELINE_CHUNKS_SCHEMA,
            [(1, DAY, "A", "B", [message("1"), message("2", at(9))])],
        )
    )
    alerts_df = create_landed_alerts_df(spark, alert("late", at(5)), alert("1", at(10)))
    merged_df = merge_into_timelines(alerts_df, storage, entries_df)
    expected = [(1, "late", "added"), (2, "2", "kept"), (3, "1", "revised")]
    assert collect_sorted_rows(merged_df, "pos", "sn", "action") == expected
    unchanged_rows = collect_sorted_rows(merged_df.withColumn("action", F.lit("kept")))
    assert (
        collect_sorted_rows(merge_into_timelines(alerts_df, storage)) == unchanged_rows
    )


def test_merge_into_timelines_rewrites_only_affected_partitions(spark, storage):
    initial_files = merge_into_timelines(
        create_landed_alerts_df(spark, alert("1")), storage
    ).inputFiles()
    merged_df = merge_into_timelines(
        create_landed_alerts_df(spark, alert("2", start_date=NEXT_DAY)), storage
    )
    assert collect_sorted_rows(merged_df, "start_date", "sn") == [
        (DAY, "1"),
        (NEXT_DAY, "2"),
    ]
    assert set(initial_files) < set(merged_df.inputFiles())


def test_apply_link_updates_is_idempotent(spark, storage):
    catalog_df = create_df(
        spark,
        FEED_LINKS_SCHEMA,
        [(1, DAY, "good", None, None), (2, DAY, "stored", NOON, 5)],
    )
    updates_df = create_df(
        spark, FEED_LINKS_SCHEMA, [(1, DAY, None, NOON, 4), (2, DAY, "tie", NOON, 5)]
    )
    merged_df = apply_link_updates(catalog_df, updates_df, storage)
    assert collect_sorted_rows(merged_df, "feed_id", "link", "action") == [
        (1, None, "replaced"),
        (2, "stored", "kept"),
    ]
    assert collect_sorted_rows(
        apply_link_updates(merged_df, updates_df, storage)
    ) == collect_sorted_rows(merged_df.withColumn("action", F.lit("kept")))


def create_archive_df(spark, *lines):
    """Build archive lines from ``(date, run_id, sn)`` tuples; ``sn=None`` gives a malformed line."""

    def make_raw_line(sn) -> str:
        timeline = {
            "primary_region": "A",
            "secondary_region": "B",
            "data": [{"SN": sn, "CRT_DT": at(0)}],
        }
        return json.dumps({"json_data": json.dumps(timeline)}) if sn else "cut"

    return create_df(
        spark,
        SNAPSHOT_LINES_SCHEMA,
        [
            (1, date, run_id, line_no, make_raw_line(sn))
            for line_no, (date, run_id, sn) in enumerate(lines, 1)
        ],
    )


def test_malformed_lines_are_quarantined_with_source_location(spark, storage):
    assert collect_sorted_rows(
        read_archive(create_archive_df(spark, (DAY, 3, "1"), (DAY, 3, None)), storage),
        "sn",
    ) == [("1",)]
    assert collect_sorted_rows(table(storage, "quarantine")) == [(1, DAY, 3, 2, "cut")]


def test_compaction_overwrites_only_input_months(spark, storage):
    compact_by_month(
        create_archive_df(
            spark, ("20250701", 1, "july"), ("20250801", 2, "august"), (DAY, 3, "old")
        ),
        storage,
    )
    compacted_df = compact_by_month(
        create_archive_df(
            spark, ("20250801", 4, None), (DAY, 5, "new"), (NEXT_DAY, 6, "new")
        ),
        storage,
    )
    assert collect_sorted_rows(compacted_df, "snapshot_month", "sn", "first_date") == [
        ("202507", "july", "20250701"),
        ("202509", "new", DAY),
    ]
    assert collect_sorted_rows(table(storage, "skipped_lines"), "run_id") == [(4,)]


def test_dangling_catalog_entries_are_reported(spark, storage):
    catalog_df = create_df(
        spark,
        FEED_LINKS_SCHEMA,
        [(1, DAY, "x", NOON, 1), (1, NEXT_DAY, "x", NOON, 9), (2, DAY, None, NOON, 1)],
    )
    assert collect_sorted_rows(
        look_up_latest_messages(
            catalog_df, create_archive_df(spark, (DAY, 1, "1"), (DAY, 2, "2")), storage
        ),
        "sn",
    ) == [("1",)]
    assert collect_sorted_rows(
        table(storage, "dangling_entries"), "feed_id", "problem"
    ) == [
        (1, "no_file"),
        (2, "null_link"),
    ]


def test_tree_file_matches_returned_documents(spark, storage):
    alerts = [alert(str(n), at(n % 7), f'A {n % 3 and n},"{n % 2}') for n in range(30)]
    documents = collect_sorted_rows(
        run_region_trees(
            create_api_pages_df(spark, make_page(make_payload(alerts))), storage
        ),
        "tree_json",
    )
    file_content = Path(storage.path(f"data/{DAY}/file.json")).read_text()
    sorted_by_province = sorted(documents, key=lambda row: list(json.loads(row[0])))
    assert file_content == "".join(f"{text}\n" for (text,) in sorted_by_province)


def test_restore_alerts_is_idempotent_and_partitions_by_date(spark, storage):
    lines_df = create_archive_df(
        spark, (DAY, 1, "1"), (NEXT_DAY, 2, "2"), (NEXT_DAY, 2, None)
    )
    first_run_rows = collect_sorted_rows(restore_alerts(lines_df, storage))
    assert collect_sorted_rows(restore_alerts(lines_df, storage)) == first_run_rows
    alerts_table = Table(storage.child("alerts"), partition_by="start_date")
    assert collect_sorted_rows(alerts_table.read([NEXT_DAY]), "sn") == [("2",)]
    assert collect_sorted_rows(table(storage, "quarantine"), "run_id", "line_no") == [
        (2, 3)
    ]


def test_reconcile_catalog_is_idempotent(spark, storage):
    lines_df = create_archive_df(spark, (DAY, 1, "1"), (NEXT_DAY, 2, "2"))
    catalog_df = create_df(spark, FEED_LINKS_SCHEMA, [(1, "20250801", "old", NOON, 7)])
    reconciled_at = NOON + timedelta(days=1)
    reconcile_catalog(catalog_df, lines_df, storage, BASE_URL, now=reconciled_at)
    repaired_df = table(storage, "catalog")
    assert collect_sorted_rows(repaired_df, "snapshot_date", "updated_at") == [
        ("20250801", NOON),
        (DAY, reconciled_at),
    ]
    assert collect_sorted_rows(
        table(storage, "damaged_files"), "run_id", "n_missing"
    ) == [(2, 1)]

    actions_df = reconcile_catalog(repaired_df, lines_df, storage, BASE_URL)
    assert collect_sorted_rows(actions_df, "action") == [
        ("damaged",),
        ("kept",),
        ("no_file",),
    ]
    assert collect_sorted_rows(table(storage, "catalog")) == collect_sorted_rows(
        repaired_df
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_record_lines",
        "read_snapshot_archive",
        "incident_clusters",
        "repeat_sends",
        "archive_restore_job",
    ],
)
def test_jobs_clean_up_scratch_tables(spark, odd_dir, name):
    def list_scratch_tables() -> set[Path]:
        return set(Path(get_checkpoint_root(spark)).glob("**/table-*"))

    tables_before = list_scratch_tables()
    assert get_query(name)(spark, odd_dir).count() > 0
    assert list_scratch_tables() == tables_before
