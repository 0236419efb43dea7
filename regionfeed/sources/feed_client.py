"""HTTP client for paginated JSON feeds, used inside executor tasks during a scan."""

import json
import math
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from itertools import count
from typing import NamedTuple
from urllib import error, parse, request
from zoneinfo import ZoneInfo

from regionfeed.schema import FEED_TIME_ZONE, PAGE_SIZE

# Use more ranges than tasks to limit skew when one task gets two ranges of a long listing.
_RANGES_PER_CONNECTION = 4
_MAX_PAGE_NO = 2**31 - 1


@dataclass(frozen=True)
class PageRequest:
    """A GET request. ``as_of`` is the poll tick, for transports that replay feed history."""

    url: str
    params: dict[str, str | int] = field(repr=False)
    timeout_seconds: float
    as_of: datetime | None = None


class Page(NamedTuple):
    """A page response. ``pages_listed`` is the reported page count, or 0 if failed or malformed."""

    page_no: int
    fetched_at: datetime
    status: int | None
    payload: str | None
    pages_listed: int


class PageRange(NamedTuple):
    """A range of pages to fetch with :meth:`FeedClient.read`."""

    start_date: str
    first: int
    last: int | None
    as_of: datetime | None


Transport = Callable[[PageRequest], tuple[int, str | None]]


def http_get(page: PageRequest) -> tuple[int, str]:
    """Send a GET request and return the status code and body. This is the default transport."""
    url_parts = parse.urlsplit(page.url)
    # Validate here because urllib's own error message would leak the service key.
    if url_parts.scheme not in ("http", "https"):
        raise ValueError(f"Not an HTTP address: {page.url}")
    separator = "&" if url_parts.query else "?"
    try:
        response = request.urlopen(
            page.url + separator + parse.urlencode(page.params),
            timeout=page.timeout_seconds,
        )
    except error.HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset() or "utf-8"
        return response.status, response.read().decode(charset, errors="replace")


@dataclass(frozen=True)
class FeedClient:
    """Client for a paginated feed. The service key never appears in query plans, tables or logs.

    A request that gets no response, a 429 or a server error is tried up to ``attempts`` times.
    ``max_connections`` limits the number of tasks sending requests concurrently.
    """

    service_key: str = field(repr=False)
    page_size: int = PAGE_SIZE
    timeout_seconds: float = 30.0
    attempts: int = 3
    backoff_seconds: float = 1.0
    max_connections: int = 8
    time_zone: str = FEED_TIME_ZONE
    transport: Transport = http_get

    def get(
        self, url: str, start_date: str, page_no: int, as_of: datetime | None = None
    ) -> Page:
        params = {
            "serviceKey": self.service_key,
            "numOfRows": self.page_size,
            "pageNo": page_no,
            "crtDt": start_date,
        }
        status, payload = self._send(
            PageRequest(url, params, self.timeout_seconds, as_of)
        )
        now = datetime.now(ZoneInfo(self.time_zone)).replace(tzinfo=None)
        return Page(page_no, now, status, payload, self._pages_listed(status, payload))

    def read(
        self,
        url: str,
        start_date: str,
        first: int,
        last: int | None,
        as_of: datetime | None = None,
    ) -> Iterator[Page]:
        """Yield pages ``first`` to ``last``, stopping early at a failed or final page.

        If ``last`` is None, continue for as long as each response reports more pages. This
        handles listings that grow during pagination.
        """
        for page_no in count(first):
            page = self.get(url, start_date, page_no, as_of)
            yield page
            if page_no == last or page_no >= page.pages_listed:
                return

    def page_ranges(self, first: int, page_count: int) -> list[tuple[int, int | None]]:
        """Split pages from ``first`` into a few ranges per connection; the last is open-ended."""
        n_ranges = _RANGES_PER_CONNECTION * self.max_connections
        step = max(1, math.ceil((page_count - first + 1) / n_ranges))
        return [
            (start, start + step - 1 if start + step <= page_count else None)
            for start in range(first, page_count + 1, step)
        ]

    def share_out(
        self, url: str, listings: Iterable[tuple[str, datetime | None]]
    ) -> list[list[PageRange]]:
        """Get each ``(start_date, as_of)`` page count and assign ranges to tasks round-robin."""

        def plan_ranges(listing: tuple[str, datetime | None]) -> list[PageRange]:
            start_date, as_of = listing
            n_pages = max(1, self.get(url, start_date, 1, as_of).pages_listed)
            return [
                PageRange(start_date, *bounds, as_of)
                for bounds in self.page_ranges(1, n_pages)
            ]

        with ThreadPoolExecutor(self.max_connections) as pool:
            ranges = [
                page_range
                for listing_ranges in pool.map(plan_ranges, listings)
                for page_range in listing_ranges
            ]
        n_tasks = max(1, min(len(ranges), self.max_connections))
        return [ranges[task::n_tasks] for task in range(n_tasks)]

    def _send(self, page: PageRequest) -> tuple[int | None, str | None]:
        status = payload = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, payload = self.transport(page)
            except (OSError, HTTPException):
                status = payload = None
            if status is not None and status != 429 and status < 500:
                break
        return status, payload

    def _pages_listed(self, status: int | None, payload: str | None) -> int:
        try:
            envelope = json.loads(payload) if status == 200 else None
        except (TypeError, ValueError):
            return 0
        if not isinstance(envelope, dict) or envelope.get("body") is None:
            return 0
        total_count = envelope.get("totalCount")
        if type(total_count) is not int:
            return 0
        return min(max(1, (total_count - 1) // self.page_size + 1), _MAX_PAGE_NO)
