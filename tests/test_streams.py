"""Streaming output matches batch output across micro-batches, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regionfeed.limits import BATCH_BYTES
from regionfeed.scratch import materialize
from regionfeed.sinks.table import Table
from regionfeed.sources.tables import stream_table
from regionfeed.storage import Storage
from regionfeed.streaming import catalog, landing, snapshots
from regionfeed.streaming.runtime import Schedule, process_available_and_stop
from tests.support import (
    DAY,
    append_parquet_file,
    alert,
    make_payload,
    create_landed_alerts_df,
    make_page,
    collect_sorted_rows,
    settings,
    shuffles,
)

NEXT_DAY = "20250902"


class StreamSourceTable:
    """An append-only source table for restarting a stream from the same checkpoint."""

    def __init__(self, spark, base_dir: Path, table: str):
        self.spark = spark
        self.folder = base_dir
        self.table = table
        self.schedule = Schedule(str(base_dir / "checkpoint"), interval=None)

    def run(self, start_query, *files) -> None:
        """Append the files and run ``start_query(stream, config)``, one file per micro-batch."""
        for records in files:
            append_parquet_file(self.folder, self.table, records)
        queries = start_query(
            stream_table(self.spark, str(self.folder), self.table, files_per_batch=1),
            self.schedule,
        )
        process_available_and_stop(
            *(queries if isinstance(queries, list) else [queries])
        )

    def forget_last_batch(self) -> None:
        """Delete the last commit to simulate a crash between writing output and committing."""
        for commits_dir in (self.folder / "checkpoint").glob("*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for path in commits_dir.glob(f"*{last_batch_id}*"):
                path.unlink()


def test_default_trigger_interval_is_ten_minutes():
    assert Schedule("checkpoint").interval == "10 minutes"


def test_failed_pages_are_quarantined_with_status_and_payload(spark, storage, tmp_path):
    pages = [
        make_page("busy", status=503),
        make_page("<html>", 2),
        make_page('{"body":null}', 3),
    ]
    StreamSourceTable(spark, tmp_path, "api_pages").run(
        lambda stream, config: landing.land_new_alerts(stream, storage, config), pages
    )
    failed_df = landing.read_failed_pages(storage)
    assert collect_sorted_rows(failed_df, "status", "payload") == [
        (200, "<html>"),
        (503, "busy"),
    ]


def test_records_are_deduplicated_before_shuffle(spark, storage, tmp_path):
    duplicate = alert("copy")
    for file_index in range(4):
        bodies = [
            [duplicate, alert(f"{file_index}-{n}"), alert(f"{file_index}+{n}")]
            for n in range(100)
        ]
        append_parquet_file(
            tmp_path,
            "api_pages",
            [make_page(make_payload(b), file_index, n) for n, b in enumerate(bodies)],
        )
    pages_df = stream_table(spark, str(tmp_path), "api_pages")
    with shuffles(spark) as shuffle_sizes:
        process_available_and_stop(
            landing.land_new_alerts(
                pages_df, storage, Schedule(str(tmp_path / "checkpoint"), None)
            )
        )
    assert landing.read_alerts(storage).count() == 801
    assert 801 <= max(shuffle_sizes) <= 804


def test_partial_landing_completes_on_restart(spark, storage, tmp_path, monkeypatch):
    alerts = [alert("1"), alert("2", "2025/9/2 0:0:0"), alert(None, None)]
    source_table = StreamSourceTable(spark, tmp_path, "api_pages")
    original_move = Storage.move

    def start_landing(stream, config):
        return landing.land_new_alerts(stream, storage, config)

    def fail_move_for_next_day(self, source: str, target: str) -> None:
        if target.startswith(NEXT_DAY):
            raise OSError("stopped")
        original_move(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Storage, "move", fail_move_for_next_day)
        source_table.run(start_landing, [make_page(make_payload(alerts))])
    assert collect_sorted_rows(landing.read_alerts(storage), "sn") == [("1",), (None,)]
    source_table.run(start_landing)
    assert collect_sorted_rows(landing.read_alerts(storage), "sn") == [
        ("1",),
        ("2",),
        (None,),
    ]


def test_backlog_is_processed_in_bounded_batches(spark, storage, tmp_path):
    for file_index in range(3):
        append_parquet_file(
            tmp_path,
            "api_pages",
            [make_page(make_payload([alert(str(file_index))]), file_index)],
        )
    with settings(spark, {BATCH_BYTES.setting: "1"}):
        pages_df = stream_table(spark, str(tmp_path), "api_pages")
    query = landing.land_new_alerts(
        pages_df, storage, Schedule(str(tmp_path / "checkpoint"), None)
    )
    process_available_and_stop(query)
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]
    assert collect_sorted_rows(landing.read_alerts(storage), "sn") == [
        ("0",),
        ("1",),
        ("2",),
    ]


def test_get_latest_versions_shuffles_batch_once(spark):
    original = [alert(str(n), msg_cn="first") for n in range(200)]
    revised = [alert(str(n), msg_cn="revised") for n in range(50)]

    def create_versions_df(records):
        columns = {"identity": F.col("sn"), "snapshot_date": F.lit(DAY)}
        return create_landed_alerts_df(spark, *records).withColumns(columns)

    state_df = snapshots.aggregate_alert_state(create_versions_df(original + revised))
    batch_df = create_versions_df(original + revised[:20]).unionByName(
        state_df, allowMissingColumns=True
    )
    batch_df = materialize(batch_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffles(
        spark
    ) as shuffle_sizes:
        latest_rows = collect_sorted_rows(
            snapshots._get_latest_versions(batch_df), "sn", "msg_cn"
        )
    assert set(latest_rows) == {
        (a["sn"], a["msg_cn"]) for a in revised[:20] + original[50:]
    }
    # One shuffle for the batch rows and one for the state.
    assert len([size for size in shuffle_sizes if size]) == 2
