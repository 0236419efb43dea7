"""A versioned Parquet table with atomic commits and snapshot isolation for readers.

Each write goes to a new ``version=<id>`` directory. A numbered manifest under ``_commits`` then
lists the directories that make up the table. A job that fails before committing leaves the
previous version intact, and a job may read the table it is overwriting. Assumes a single writer.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from regionfeed.operators.relational import collect_distinct_values, empty_dataframe
from regionfeed.storage import Storage

# Spark's partition name for rows with a null partition key.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMITS_DIR = "_commits"
_UNPARTITIONED_KEY = ""


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: StructType | None
    folders: dict[str, str]


class Table:
    """A table at ``storage``, optionally partitioned by the date or month key ``partition_by``.

    ``partition_value`` is the expression that derives the key if it is not an input column.
    """

    def __init__(
        self,
        storage: Storage,
        partition_by: str | None = None,
        partition_value: Column | None = None,
    ):
        self.storage = storage
        self.partition_by = partition_by
        self.partition_value = partition_value

    def exists(self) -> bool:
        return self.storage.exists(_commit_path(1))

    def partitions(self) -> list[str]:
        return sorted(self._last_commit().folders)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it is readable before the first write."""
        base_commit = self._last_commit()
        if base_commit.schema is None:
            self._commit(base_commit, schema, {})

    def read(
        self,
        partitions: Collection[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``.

        If the table does not exist and ``schema`` is given, return an empty DataFrame.
        """
        commit = self._last_commit()
        schema = commit.schema or schema
        if schema is None:
            raise FileNotFoundError(f"No table at {self.storage.root}")
        paths = [
            self.storage.path(folder)
            for partition, folder in commit.folders.items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty_dataframe(self.storage.spark, schema)
        if list(commit.folders) == [_UNPARTITIONED_KEY]:
            return self.storage.reader().schema(schema).parquet(*paths)
        read_schema = StructType(list(schema.fields)).add("version", StringType())
        if self.partition_value is not None:
            read_schema.add(self.partition_by, StringType())
        reader = (
            self.storage.reader()
            .option("basePath", self.storage.root)
            .schema(read_schema)
        )
        return reader.parquet(*paths).select(*schema.names)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new version."""
        base_commit = self._last_commit()
        self._commit(base_commit, df.schema, self._write(df))
        return self.read()

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] = (), regroup: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``partitions``.

        Pass ``regroup=False`` to skip a shuffle if ``df`` is already clustered by partition key.
        """
        base_commit = self._last_commit()
        retained = {
            key: folder
            for key, folder in base_commit.folders.items()
            if key not in partitions
        }
        self._commit(base_commit, df.schema, retained | self._write(df, regroup))

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``updates`` as ``merge_fn(existing, updates)``."""
        affected_partitions = [_UNPARTITIONED_KEY]
        if self.partition_by:
            key = F.coalesce(
                F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
            )
            affected_partitions = collect_distinct_values(
                self._with_partition(updates), key
            )
        if affected_partitions:
            existing = self.read(affected_partitions, updates.schema)
            self.replace_partitions(merge_fn(existing, updates), affected_partitions)

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates``, which must have one row per key. Null keys never match."""
        self.merge(
            updates,
            lambda target, source: target.join(source, list(keys), "anti").unionByName(
                source
            ),
        )

    def unused_folders(self) -> list[str]:
        """List directories that the current version does not reference, for a retention job.

        Call this only while no write is in progress, and delete the directories only once no
        reader is using an earlier version.
        """
        referenced = set(self._last_commit().folders.values())
        unreferenced = []
        for version in self.storage.list():
            if not any(folder.split("/")[0] == version for folder in referenced):
                unreferenced.append(version)
            elif self.partition_by:
                partitions = (
                    f"{version}/{name}" for name in self.storage.list(version)
                )
                unreferenced += [
                    folder for folder in partitions if folder not in referenced
                ]
        return [self.storage.path(folder) for folder in unreferenced]

    def _with_partition(self, df: DataFrame) -> DataFrame:
        if self.partition_value is None:
            return df
        return df.withColumn(self.partition_by, self.partition_value)

    def _write(self, df: DataFrame, regroup: bool = True) -> dict[str, str]:
        version_dir = f"version={uuid.uuid4().hex}"
        if not self.partition_by:
            self.storage.writer(df).parquet(self.storage.path(version_dir))
            return {_UNPARTITIONED_KEY: version_dir}
        output_df = self._with_partition(df)
        if regroup:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df = output_df.hint("rebalance", F.col(self.partition_by))
        writer = self.storage.writer(output_df).partitionBy(self.partition_by)
        writer.parquet(self.storage.path(version_dir))
        return {
            name.split("=", 1)[1]: f"{version_dir}/{name}"
            for name in self.storage.list(version_dir)
        }

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search to avoid listing the whole commit log.

        This relies on commit numbers being contiguous.
        """

        def is_missing(commit_number: int) -> bool:
            return not self.storage.exists(_commit_path(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if latest == 0:
            return _Commit(0, None, {})
        manifest = json.loads(self.storage.read_text(_commit_path(latest)))
        return _Commit(
            latest, StructType.fromJson(manifest["schema"]), manifest["folders"]
        )

    def _commit(
        self, base_commit: _Commit, schema: StructType, folders: dict[str, str]
    ) -> None:
        """Write the manifest for the next version.

        Raises ``FileExistsError`` if another writer has committed since ``base_commit``.
        """
        temp_path = f"{_COMMITS_DIR}/draft-{uuid.uuid4().hex}"
        manifest = {"schema": schema.jsonValue(), "folders": folders}
        self.storage.write_text(temp_path, json.dumps(manifest))
        self.storage.move(temp_path, _commit_path(base_commit.number + 1))


def _commit_path(commit_number: int) -> str:
    return f"{_COMMITS_DIR}/{commit_number:012d}.json"
