"""Offline test doubles for the feed and the clock. All keys and URLs are dummy values."""

import json
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path
from regionfeed.sources.feed_client import FeedClient, PageRequest
from tests.support import make_payload

URL = "https://feed.example/alerts"
SERVICE_KEY = "made-up-service-key"


@dataclass
class FakeFeed:
    """Fake transport that serves the requested date's alerts that have landed by the poll time."""

    alerts: list[dict]
    failing_pages: dict[int, int] = field(default_factory=dict)
    first_page_total: int | None = None

    def __call__(self, request: PageRequest) -> tuple[int, str]:
        params = request.params
        if params["serviceKey"] != SERVICE_KEY:
            return 401, "unknown key"
        page_no = params["pageNo"]
        page_size = params["numOfRows"]
        if page_no in self.failing_pages:
            return self.failing_pages[page_no], "out of order"
        now = request.as_of or datetime.max
        visible_alerts = [
            a
            for a in self.alerts
            if a["start_date"] == params["crtDt"] and a["landed_at"] <= now
        ]
        total = (
            self.first_page_total
            if page_no == 1 and self.first_page_total
            else len(visible_alerts)
        )
        return 200, make_payload(
            visible_alerts[(page_no - 1) * page_size : page_no * page_size], total
        )

    def client(self, **settings) -> FeedClient:
        return FeedClient(
            SERVICE_KEY,
            transport=self,
            backoff_seconds=0,
            max_connections=2,
            **settings
        )


@dataclass(frozen=True)
class FileClock:
    """Fake wall clock, backed by a file so that a stream's polling process sees the same time."""

    path: Path

    def set(self, now: datetime) -> None:
        temp_path = self.path.with_suffix(".new")
        temp_path.write_text(now.isoformat())
        temp_path.replace(self.path)

    def now(self) -> datetime:
        return datetime.fromisoformat(self.path.read_text())

    def moments_awake(self, until: datetime) -> list[datetime]:
        return [until]
