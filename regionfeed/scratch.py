"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results survive executor loss because they are not stored on executor-local disks.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regionfeed.storage import Storage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_writers: dict[SparkSession, list[str]] = {}
_writers_lock = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="regionfeed-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, inside the active :func:`scratch_scope` if there is one."""
    parent = _scope_folder.get() or f"{get_checkpoint_root(spark)}/regionfeed"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes the tables written by :func:`materialize` on exit.

    Jobs and micro-batches run in a scope so that long-running applications do not accumulate
    temporary tables. Yields a function that saves a result outside the scope, so that it can
    still be read after cleanup.
    """
    storage = Storage(spark, f"{get_checkpoint_root(spark)}/regionfeed")
    result_prefix = new_scratch_path(spark, "result")

    def save_result(rows: DataFrame) -> DataFrame:
        return _save(rows, rows.sparkSession, f"{result_prefix}-{uuid.uuid4().hex[:8]}")

    with storage.staging() as staging_dir:
        token = _scope_folder.set(storage.path(staging_dir))
        try:
            yield save_result
        finally:
            _scope_folder.reset(token)


def in_scratch_scope(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to run in a scratch scope, retaining only its result."""

    @wraps(func)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with scratch_scope(rows.sparkSession) as save_result:
            return save_result(func(rows, *args, **kwargs))

    return wrapper


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, using the ``spark`` session if given.

    The input is computed once. Downstream steps benefit from column pruning, and the optimizer
    gets accurate size statistics.
    """
    spark = spark or rows.sparkSession
    return _save(rows, spark, new_scratch_path(spark, "table"))


def materialize_and_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count all rows, or those matching ``where``, in the same pass.

    Task retries may double-count rows, so rely only on whether the count is zero.
    """
    observation = Observation()
    count_expr = F.count_if(F.lit(True) if where is None else where).alias("rows")
    return materialize(rows.observe(observation, count_expr)), observation.get["rows"]


def _save(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup to free executor disk once a table is written.

    Streams write tables concurrently, so the session's original setting is restored only when
    the last writer finishes.
    """
    with _writers_lock:
        settings_stack = _writers.setdefault(spark, [])
        settings_stack.append(
            settings_stack[0]
            if settings_stack
            else spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            original_setting = settings_stack.pop()
            if not settings_stack:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
                del _writers[spark]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order within partitions."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
