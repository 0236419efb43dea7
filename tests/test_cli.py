"""Tests for the command-line interface."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from regionfeed import cli
from regionfeed.sources.feed_client import FeedClient
from tests.fakes import SERVICE_KEY, URL, FakeFeed
from tests.support import DAY, alert


def test_query_writes_parquet_output(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "delivery_total",
            "--data-dir",
            odd_dir,
            "--output",
            str(tmp_path / "total"),
        ]
    )
    assert pq.read_table(tmp_path / "total").column_names == ["total"]


def test_fetch_writes_only_dates_matching_filter(tmp_path, spark, monkeypatch):
    monkeypatch.setenv(cli.SERVICE_KEY_ENV_VAR, SERVICE_KEY)
    monkeypatch.setattr(
        cli, "FeedClient", partial(FeedClient, transport=FakeFeed([alert("1")]))
    )
    date_args = [
        "--first",
        "20250815",
        "--last",
        "20251015",
        "--where",
        "start_date LIKE '%01'",
    ]
    cli.main(["fetch", "--url", URL, "--data-dir", str(tmp_path), *date_args])
    fetched_dates = pq.read_table(tmp_path / "api_pages.parquet")[
        "start_date"
    ].to_pylist()
    assert sorted(fetched_dates) == [DAY, "20251001"]
