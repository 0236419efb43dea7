"""Structured Streaming source that polls a feed's current-day listing at a fixed interval."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Protocol
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regionfeed.schema import API_PAGES_SCHEMA, FEED_TIME_ZONE, POLL_MINUTES
from regionfeed.sources.feed import to_batches
from regionfeed.sources.feed_client import FeedClient

_INITIAL_TICK = datetime(1970, 1, 1)


class Clock(Protocol):
    """Provides wall-clock time as naive datetimes."""

    def now(self) -> datetime: ...

    def moments_awake(self, until: datetime) -> Sequence[datetime]:
        """Return the times the poller was active, up to ``until``. Only those ticks are polled."""


@dataclass(frozen=True)
class WallClock:
    """System clock. Only the current tick can be polled, so missed ticks are never backfilled."""

    time_zone: str = FEED_TIME_ZONE

    def now(self) -> datetime:
        return datetime.now(ZoneInfo(self.time_zone)).replace(tzinfo=None)

    def moments_awake(self, until: datetime) -> Sequence[datetime]:
        return [until]


@dataclass(frozen=True)
class ScriptedClock:
    """Replays polls at the given timestamps, for feeds that support point-in-time reads."""

    moments: Sequence[datetime]

    def now(self) -> datetime:
        return max(self.moments, default=_INITIAL_TICK)

    def moments_awake(self, until: datetime) -> Sequence[datetime]:
        return self.moments


def poll_paged_api(
    spark: SparkSession,
    url: str,
    client: FeedClient,
    interval: timedelta = timedelta(minutes=POLL_MINUTES),
    clock: Clock | None = None,
    feed_id: int = 0,
) -> DataFrame:
    """Return a stream of page responses, fetching all pages for each tick's date.

    The stream offset is the last tick, so polling resumes after a restart. ``fetch_id`` is the tick
    as ``yyyyMMddHHmmss``. Each poll refetches the whole day, so consumers must deduplicate.
    ``clock`` defaults to the system clock in the client's time zone.
    """
    poller = Poller(
        url, client, interval, clock or WallClock(client.time_zone), feed_id
    )
    source_name = f"paged_feed_{uuid.uuid4().hex}"

    # Capture the settings in a closure, because options would be exposed in query plans.
    class PagedFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return API_PAGES_SCHEMA

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return poller

    spark.dataSource.register(PagedFeed)
    return spark.readStream.format(source_name).load()


@dataclass(frozen=True)
class Poller(DataSourceStreamReader):
    """Plans partitions from each poll's first page; executors then read all pages."""

    url: str
    client: FeedClient
    interval: timedelta
    clock: Clock
    feed_id: int

    def initialOffset(self) -> dict:
        return {"tick": _INITIAL_TICK.isoformat()}

    def latestOffset(self) -> dict:
        return {"tick": self._tick(self.clock.now()).isoformat()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        start_tick, end_tick = (
            datetime.fromisoformat(offset["tick"]) for offset in (start, end)
        )
        active_ticks = {
            self._tick(timestamp) for timestamp in self.clock.moments_awake(end_tick)
        }
        ticks = sorted(tick for tick in active_ticks if start_tick < tick <= end_tick)
        ranges_by_task = self.client.share_out(
            self.url, [(f"{tick:%Y%m%d}", tick) for tick in ticks]
        )
        return [InputPartition(ranges) for ranges in ranges_by_task]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        rows = (
            {
                "feed_id": self.feed_id,
                "start_date": page_range.start_date,
                "fetch_id": int(f"{page_range.as_of:%Y%m%d%H%M%S}"),
                **page._asdict(),
            }
            for page_range in partition.value
            for page in self.client.read(self.url, *page_range)
        )
        return to_batches(rows, to_arrow_schema(API_PAGES_SCHEMA))

    def _tick(self, timestamp: datetime) -> datetime:
        return timestamp - (timestamp - _INITIAL_TICK) % self.interval
