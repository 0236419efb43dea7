"""Unique output locations for the built-in queries."""

import logging

from pyspark.sql import SparkSession

from regionfeed.scratch import new_scratch_path
from regionfeed.sinks.snapshot_store import SnapshotStore
from regionfeed.storage import Storage
from regionfeed.streaming.runtime import Schedule

BASE_URL = "https://alerts.example"
_LOG = logging.getLogger(__name__)


def new_storage(spark: SparkSession) -> Storage:
    return Storage(spark, _new_folder(spark, "output"))


def new_snapshot_store(spark: SparkSession) -> SnapshotStore:
    return SnapshotStore(spark, _new_folder(spark, "snapshots"), BASE_URL)


def available_now_schedule(spark: SparkSession) -> Schedule:
    """Return a stream config that processes all available input and then stops."""
    return Schedule(new_scratch_path(spark, "checkpoint"), interval=None)


def _new_folder(spark: SparkSession, prefix: str) -> str:
    output_dir = new_scratch_path(spark, prefix)
    _LOG.info("Tables, files and reports go to %s", output_dir)
    return output_dir
