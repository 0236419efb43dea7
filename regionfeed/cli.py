"""Run the jobs from a shell or a scheduler. Secrets are taken from the environment only."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionfeed.operators.dates import between_dates
from regionfeed.plans.adoption import backfill_snapshot_metadata
from regionfeed.plans.backfill import catch_up, run_backfill
from regionfeed.plans.bundles import bundle_archive, read_bundle_index
from regionfeed.plans.daily import run_daily, run_guarded_daily
from regionfeed.plans.history import SOURCES, load_history, read_history
from regionfeed.plans.live import run_live
from regionfeed.plans.retention import expire_files
from regionfeed.plans.tree import run_region_trees
from regionfeed.queries import get_query, query_names
from regionfeed.schema import FEED_TIME_ZONE, PAGE_SIZE, POLL_MINUTES, Dialect
from regionfeed.scratch import scratch_scope
from regionfeed.session import build_session
from regionfeed.sinks.key_value import DynamoDbWriter, FolderWriter
from regionfeed.sinks.snapshot_store import SnapshotStore, s3_options
from regionfeed.sources.feed import build_listings
from regionfeed.sources.feed_client import FeedClient
from regionfeed.sources.feed_table import query_feed
from regionfeed.sources.polling import WallClock, poll_paged_api
from regionfeed.sources.tables import load_table
from regionfeed.storage import Storage
from regionfeed.streaming.fetches import refresh_snapshots
from regionfeed.streaming.runtime import Schedule

SERVICE_KEY_ENV_VAR = "REGIONFEED_SERVICE_KEY"
_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("regionfeed").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=80)


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    dates = args.dates or [f"{WallClock(args.time_zone).now():%Y%m%d}"]
    summary = run_live(
        build_listings(spark, args.url, dates),
        _create_client(args),
        _create_snapshot_store(spark, args),
    )
    unpublished = [
        row.snapshot_date for row in summary.filter("link IS NULL").collect()
    ]
    if unpublished:
        raise SystemExit(
            f"No complete fetch, so not published: {', '.join(sorted(unpublished))}"
        )
    return summary


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    with scratch_scope(spark):
        pages = query_feed(
            spark, args.url, _create_client(args), args.first, args.last, args.where
        )
        pages.write.mode("append").parquet(f"{args.data_dir}/api_pages.parquet")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    pages = poll_paged_api(
        spark, args.url, _create_client(args), timedelta(minutes=args.minutes)
    )
    schedule = Schedule(args.checkpoint, f"{args.minutes} minutes")
    refresh_snapshots(
        pages, _create_snapshot_store(spark, args), schedule, args.page_size
    ).awaitTermination()


def _daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = run_guarded_daily if args.guarded else run_daily
    return job(
        load_table(spark, args.data_dir, "api_pages"),
        _create_snapshot_store(spark, args),
        args.dates,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = _create_snapshot_store(spark, args)
    alerts = load_table(spark, args.data_dir, "alerts")
    if args.landed_since:
        is_new = F.col("landed_at") >= F.lit(args.landed_since).cast("timestamp_ntz")
        catch_up(
            between_dates(alerts, args.first, args.last), is_new, store, args.run_id
        )
    else:
        run_backfill(alerts, store, args.run_id, args.first, args.last)
    return store.catalog()


def _adopt(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return backfill_snapshot_metadata(_create_snapshot_store(spark, args), args.dates)


def _tree(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pages = load_table(spark, args.data_dir, "api_pages")
    return run_region_trees(
        pages, _create_storage(spark, args), args.dates, dialect=_create_dialect(args)
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    storage = _create_storage(spark, args)
    load_history(
        storage,
        **{name: load_table(spark, args.data_dir, name) for name in args.sources},
    )
    return read_history(storage, args.since)


def _bundle(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    storage = _create_storage(spark, args)
    lines = load_table(spark, args.data_dir, "snapshot_lines")
    return read_bundle_index(storage, bundle_archive(lines, storage, args.dates))


def _expire(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    lines = load_table(spark, args.data_dir, "snapshot_lines")
    catalog = load_table(spark, args.data_dir, "link_catalog")
    return (
        expire_files(lines, catalog, _create_storage(spark, args))
        .groupBy("action")
        .sum("n_bytes")
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    result = get_query(args.name)(spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def _create_client(args: argparse.Namespace) -> FeedClient:
    service_key = os.environ.get(SERVICE_KEY_ENV_VAR)
    if not service_key:
        raise SystemExit(f"Set {SERVICE_KEY_ENV_VAR} to the feed's service key")
    return FeedClient(
        service_key,
        args.page_size,
        max_connections=args.connections,
        time_zone=args.time_zone,
    )


def _create_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(args.separator, args.all_label, args.time_pattern)


def _get_aws_credentials() -> tuple[str, str] | None:
    """The keys in the environment, unless they are temporary and so left to the cluster."""
    keys = os.environ.get("AWS_ACCESS_KEY_ID"), os.environ.get("AWS_SECRET_ACCESS_KEY")
    return keys if all(keys) and "AWS_SESSION_TOKEN" not in os.environ else None


def _get_storage_options(args: argparse.Namespace) -> dict[str, str]:
    keys = _get_aws_credentials()
    return (
        s3_options(*keys, args.aws_region)
        if keys and args.root.startswith("s3a://")
        else {}
    )


def _create_storage(spark: SparkSession, args: argparse.Namespace) -> Storage:
    return Storage(spark, args.root, _get_storage_options(args))


def _create_snapshot_store(
    spark: SparkSession, args: argparse.Namespace
) -> SnapshotStore:
    open_writer = None
    if args.items_folder:
        open_writer = partial(FolderWriter, Storage(spark, args.items_folder).uri())
    if args.dynamodb_table:
        keys = dict(
            zip(
                ["aws_access_key_id", "aws_secret_access_key"],
                _get_aws_credentials() or (),
            )
        )
        names = dict(pair.split("=", 1) for pair in args.attribute)
        open_writer = partial(
            DynamoDbWriter,
            args.dynamodb_table,
            names,
            region_name=args.aws_region,
            **keys,
        )
    return SnapshotStore(
        spark,
        args.root,
        args.base_url,
        _get_storage_options(args),
        open_writer,
        wrap=not args.plain_json,
        time_zone=args.time_zone,
        dialect=_create_dialect(args),
    )


def _build_parser() -> argparse.ArgumentParser:
    shared = partial(argparse.ArgumentParser, add_help=False)
    tables = shared()
    dates = shared()
    root = shared()
    feed = shared()
    tables.add_argument("--data-dir", required=True, help="folder of the landed tables")
    dates.add_argument(
        "--dates", nargs="+", metavar="yyyyMMdd", help="default: all, or today if live"
    )
    root.add_argument(
        "--root", required=True, help="output folder, such as s3a://bucket"
    )
    root.add_argument("--aws-region", default="ap-northeast-2")
    output = shared(parents=[root])
    output.add_argument(
        "--separator", default=Dialect.separator, help="between recipients"
    )
    output.add_argument(
        "--all-label", default=Dialect.all_label, help="a whole region's name"
    )
    output.add_argument(
        "--time-pattern", help="of creation times, such as dd.MM.yyyy HH:mm"
    )
    feed.add_argument("--url", required=True, help="address of the paged feed")
    feed.add_argument("--page-size", type=int, default=PAGE_SIZE)
    feed.add_argument(
        "--connections", type=int, default=8, help="requests at the same time"
    )

    store = shared(parents=[output])
    store.add_argument(
        "--base-url", required=True, help="where readers find the output folder"
    )
    store.add_argument(
        "--plain-json", action="store_true", help="encode lines once, not twice"
    )
    store.add_argument("--time-zone", default=FEED_TIME_ZONE)
    announce = store.add_mutually_exclusive_group()
    announce.add_argument("--dynamodb-table", help="also put the links into this table")
    announce.add_argument(
        "--items-folder", help="also put the links into this shared folder"
    )
    store.add_argument(
        "--attribute",
        action="append",
        default=[],
        metavar="COLUMN=NAME",
        help="rename for DynamoDB",
    )

    parser = argparse.ArgumentParser(prog="regionfeed", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, summary: str, *parents) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=summary, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_live, "fetch a feed once and publish it", feed, store, dates)
    fetch = command(
        _fetch, "add a feed's responses to the landed api_pages", feed, tables
    )
    fetch.add_argument("--first", required=True, metavar="yyyyMMdd")
    fetch.add_argument("--last", required=True, metavar="yyyyMMdd")
    fetch.add_argument("--time-zone", default=FEED_TIME_ZONE)
    fetch.add_argument(
        "--where", default="true", help="such as \"start_date LIKE '%%01'\""
    )
    refresh = command(
        _refresh, "poll a feed and keep today's snapshot current", feed, store
    )
    refresh.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's position"
    )
    refresh.add_argument("--minutes", type=int, default=POLL_MINUTES)
    daily = command(
        _daily, "publish snapshots from logged responses", tables, store, dates
    )
    daily.add_argument(
        "--guarded", action="store_true", help="use complete fetches only"
    )
    backfill = command(
        _backfill, "rebuild snapshots from landed records", tables, store
    )
    backfill.add_argument(
        "--run-id", type=int, required=True, help="repeat it to resume"
    )
    backfill.add_argument("--first", metavar="yyyyMMdd")
    backfill.add_argument("--last", metavar="yyyyMMdd")
    backfill.add_argument(
        "--landed-since", metavar="TIME", help="only merge in what landed since"
    )
    command(
        _adopt, "index and link the snapshots that another program wrote", store, dates
    )
    command(_tree, "write JSON trees from logged responses", tables, output, dates)
    history = command(
        _history, "add landed records to the history by creation day", tables, root
    )
    history.add_argument("--sources", nargs="+", choices=SOURCES, default=SOURCES)
    history.add_argument(
        "--since", metavar="yyyyMMdd", help="show the records from this day on"
    )
    command(
        _bundle,
        "bundle archived files and index them by byte range",
        tables,
        root,
        dates,
    )
    command(_expire, "write the archive without its expired files", tables, root)
    query = command(_query, "run a ready-made query", tables)
    query.add_argument(
        "name", choices=query_names(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output", help="new Parquet folder for the result; default: show it"
    )
    return parser
