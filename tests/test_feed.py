"""Tests for requesting, scanning and polling a paginated feed."""

import io
import json
from datetime import datetime, timedelta
from email.message import Message
from urllib import error, request, response
from urllib.parse import parse_qs, urlsplit

import pytest

from regionfeed.operators.pages import FailedFetchError, extract_page_records
from regionfeed.sources.feed import read_listings, scan_listings, scan_paged_api
from regionfeed.sources.feed_client import FeedClient
from regionfeed.sources.polling import Poller, ScriptedClock, WallClock, poll_paged_api
from regionfeed.streaming.fetches import refresh_snapshots
from regionfeed.streaming.landing import land_new_alerts, read_alerts
from regionfeed.streaming.runtime import Schedule, process_available_and_stop
from tests.fakes import SERVICE_KEY, URL, FakeFeed, FileClock
from tests.support import (
    DAY,
    NOON,
    alert,
    collect_column,
    make_payload,
    create_df,
    collect_sorted_rows,
)

TEN_MINUTES = timedelta(minutes=10)


def create_listings_df(spark, *dates):
    return create_df(
        spark,
        "feed_id long, url string, start_date string",
        [(1, URL, date) for date in dates],
    )


def mock_http_responses(monkeypatch, *responses) -> list[str]:
    """Patch ``urlopen`` to replay the responses in order and return a list recording request URLs."""
    requested_urls, pending = [], list(responses)

    def urlopen(url, timeout):
        requested_urls.append(url)
        next_response = pending.pop(0)
        if isinstance(next_response, Exception):
            raise next_response
        status = next_response[0]
        body = io.BytesIO(next_response[1].encode())
        if status >= 400:
            raise error.HTTPError(url, status, "refused", Message(), body)
        return response.addinfourl(body, Message(), url, status)

    monkeypatch.setattr(request, "urlopen", urlopen)
    return requested_urls


def test_request_includes_service_key_pagination_and_date(monkeypatch):
    requested_urls = mock_http_responses(
        monkeypatch, (200, make_payload([alert("1")], total=61))
    )
    client = FeedClient("made/up+key==")
    page = client.get(URL + "?format=json", DAY, 2)
    assert parse_qs(urlsplit(requested_urls[0]).query) == {
        "format": ["json"],
        "serviceKey": ["made/up+key=="],
        "numOfRows": ["30"],
        "pageNo": ["2"],
        "crtDt": [DAY],
    }
    assert (
        page.status,
        page.pages_listed,
        json.loads(page.payload)["body"][0]["SN"],
    ) == (200, 3, "1")
    assert "key==" not in repr(client)


def test_invalid_url_error_does_not_leak_service_key():
    with pytest.raises(ValueError, match="Not an HTTP address: feed.example$"):
        FeedClient(SERVICE_KEY).get("feed.example", DAY, 1)


@pytest.mark.parametrize(
    "answers, outcome",
    [
        ([(404, "Not Found")], (404, "Not Found")),
        ([TimeoutError(), (429, "slow down"), (200, "{}")], (200, "{}")),
        ([(500, "a"), (503, "b"), (502, "c")], (502, "c")),
        ([error.URLError("no route")] * 3, (None, None)),
    ],
)
def test_retries_only_transient_failures(monkeypatch, answers, outcome):
    requested_urls = mock_http_responses(monkeypatch, *answers)
    page = FeedClient(SERVICE_KEY, backoff_seconds=0).get(URL, DAY, 1)
    assert ((page.status, page.payload), page.pages_listed, len(requested_urls)) == (
        outcome,
        0,
        len(answers),
    )


@pytest.mark.parametrize("pages_listed", [0, 1, 2, 3, 9, 10, 1000])
def test_ranges_cover_each_page_once(pages_listed):
    ranges = FeedClient(SERVICE_KEY, max_connections=4).page_ranges(2, pages_listed)
    assert [
        n for first, last in ranges for n in range(first, (last or pages_listed) + 1)
    ] == list(range(2, pages_listed + 1))
    assert min(4, pages_listed - 1) <= len(ranges) <= 16


def test_scan_requests_only_required_pages(spark):
    alert_counts = {"20250901": 0, "20250902": 30, "20250903": 31, "20250904": 200}
    feed = FakeFeed(
        [
            alert(str(n), start_date=date)
            for date, count in alert_counts.items()
            for n in range(count)
        ]
    )
    pages_df = scan_paged_api(
        spark, URL, SERVICE_KEY, list(alert_counts), transport=feed, max_connections=3
    )
    assert dict(collect_sorted_rows(pages_df.groupBy("start_date").count())) == dict(
        zip(alert_counts, [1, 1, 2, 7])
    )
    assert collect_sorted_rows(
        extract_page_records(pages_df), "start_date", "sn"
    ) == sorted(((a["start_date"], a["sn"]) for a in feed.alerts), key=repr)


def test_scan_fetches_additional_pages_when_total_count_grows(spark):
    feed = FakeFeed([alert(f"{n:03}") for n in range(100)], first_page_total=31)
    assert collect_column(
        read_listings(create_listings_df(spark, DAY, DAY), feed.client()), "sn"
    ) == [a["sn"] for a in feed.alerts]


def test_failed_page_is_logged_by_scan_and_raises_on_read(spark, caplog):
    client = FakeFeed(
        [alert(str(n)) for n in range(90)], failing_pages={2: 503}
    ).client()
    assert collect_sorted_rows(
        scan_listings(create_listings_df(spark, DAY), client), "page_no", "status"
    ) == [
        (1, 200),
        (2, 503),
        (3, 200),
    ]
    assert "1 pages" in caplog.text
    with pytest.raises(FailedFetchError, match="page 2"):
        read_listings(create_listings_df(spark, DAY), client)


def get_planned_poll_times(clock, after: datetime) -> list[datetime]:
    poller = Poller(URL, FakeFeed([]).client(), TEN_MINUTES, clock, feed_id=1)
    partitions = poller.partitions({"tick": after.isoformat()}, poller.latestOffset())
    return sorted(
        page_range.as_of for partition in partitions for page_range in partition.value
    )


def test_wall_clock_polls_only_current_tick():
    clock = WallClock("Pacific/Kiritimati")
    (tick,) = get_planned_poll_times(clock, after=NOON)
    assert tick.minute % 10 == tick.second == 0
    assert timedelta(0) <= clock.now() - tick < 2 * TEN_MINUTES
    assert clock.now() - WallClock("UTC").now() > timedelta(hours=13)


def test_scripted_clock_polls_each_new_tick_once():
    timestamps = [NOON + timedelta(minutes=minutes) for minutes in (0, 11, 19, 45)]
    assert get_planned_poll_times(ScriptedClock(timestamps), after=NOON) == [
        NOON + TEN_MINUTES,
        NOON + 4 * TEN_MINUTES,
    ]


def test_polling_rolls_over_at_midnight_without_backfilling_downtime(
    spark, storage, tmp_path
):
    midnight = datetime(2025, 9, 2)
    early_alerts = [alert(f"early-{n:02}", landed_at=NOON) for n in range(70)]
    feed = FakeFeed(
        [
            *early_alerts,
            alert("evening", landed_at=midnight - timedelta(hours=2)),
            alert("while-down", landed_at=midnight - timedelta(minutes=30)),
            alert("next-day", start_date="20250902", landed_at=midnight),
        ]
    )
    clock = FileClock(tmp_path / "now")
    stream_config = Schedule(str(tmp_path / "checkpoint"), "0 seconds")

    def start_query():
        return land_new_alerts(
            poll_paged_api(spark, URL, feed.client(), clock=clock),
            storage,
            stream_config,
        )

    clock.set(NOON)
    query = start_query()
    query.processAllAvailable()
    clock.set(midnight - timedelta(hours=1))
    process_available_and_stop(query)
    clock.set(midnight + timedelta(minutes=5))
    restarted_query = start_query()
    process_available_and_stop(restarted_query)

    assert collect_column(read_alerts(storage), "sn") == [
        *(a["sn"] for a in early_alerts),
        "evening",
        "next-day",
    ]
    assert (
        sum(progress.numInputRows for progress in restarted_query.recentProgress) == 1
    )
