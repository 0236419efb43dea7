"""Batch data source for a paginated feed, with filter pushdown on the start date."""

import operator
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regionfeed.operators.dates import date_range
from regionfeed.schema import API_PAGES_SCHEMA
from regionfeed.scratch import materialize
from regionfeed.sources.feed import new_fetch_id, to_batches
from regionfeed.sources.feed_client import FeedClient

_FILTER_PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"
# Maps each supported filter type to a predicate of (date, filter value).
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.EqualNullSafe: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda date, values: date in values,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def query_feed(
    spark: SparkSession,
    url: str,
    client: FeedClient,
    first_date: str,
    last_date: str,
    where: Column | str = "true",
    feed_id: int = 0,
) -> DataFrame:
    """Fetch the pages matching ``where`` from a feed covering ``first_date`` to ``last_date``.

    Predicates on ``start_date`` are pushed down and determine which ``crtDt`` values are requested.
    Other predicates are applied to the responses. The result is materialized because the feed
    changes over time, so downstream actions must not trigger a refetch.
    """
    scan = FeedScan(
        url, client, date_range(first_date, last_date), feed_id, new_fetch_id()
    )
    source_name = f"paged_feed_{uuid.uuid4().hex}"

    # Capture the settings in a closure, because options would be exposed in query plans.
    class PagedFeed(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return API_PAGES_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return replace(scan)

    spark.conf.set(_FILTER_PUSHDOWN_CONF, "true")
    spark.dataSource.register(PagedFeed)
    return materialize(spark.read.format(source_name).load().where(where))


@dataclass
class FeedScan(DataSourceReader):
    """Plans partitions from each unpruned date's first page; executors then read all pages."""

    url: str
    client: FeedClient
    dates: Sequence[str]
    feed_id: int
    fetch_id: int

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        """Prune dates using the pushed filters, and return all filters for Spark to reapply."""
        for predicate in filter(None, map(_build_date_predicate, filters)):
            self.dates = list(filter(predicate, self.dates))
        return filters

    def partitions(self) -> Sequence[InputPartition]:
        ranges_by_task = self.client.share_out(
            self.url, [(date, None) for date in self.dates]
        )
        return [InputPartition(ranges) for ranges in ranges_by_task]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fetch_metadata = {"feed_id": self.feed_id, "fetch_id": self.fetch_id}
        rows = (
            {**fetch_metadata, "start_date": page_range.start_date, **page._asdict()}
            for page_range in partition.value
            for page in self.client.read(self.url, *page_range)
        )
        return to_batches(rows, to_arrow_schema(API_PAGES_SCHEMA))


def _build_date_predicate(pushed_filter: Filter) -> Callable[[str], bool] | None:
    if isinstance(pushed_filter, datasource.Not):
        predicate = _build_date_predicate(pushed_filter.child)
        return predicate and (lambda date: not predicate(date))
    if type(pushed_filter) in _FILTER_OPERATORS and pushed_filter.attribute == (
        "start_date",
    ):
        return lambda date: _FILTER_OPERATORS[type(pushed_filter)](
            date, pushed_filter.value
        )
    return None
