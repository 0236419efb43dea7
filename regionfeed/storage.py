"""File operations on any Hadoop-compatible file system, such as HDFS, S3A or a shared mount."""

import copy
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_PARALLEL_FILE_OPERATIONS = 16
_HIDDEN_PREFIXES = (".", "_")
# Maps Hadoop S3A options to boto3 client arguments.
_S3_CLIENT_SETTINGS = {
    "fs.s3a.access.key": "aws_access_key_id",
    "fs.s3a.secret.key": "aws_secret_access_key",
    "fs.s3a.session.token": "aws_session_token",
    "fs.s3a.endpoint": "endpoint_url",
    "fs.s3a.endpoint.region": "region_name",
}


def map_in_parallel(func: Callable[[str], object], names: Iterable[str]) -> list:
    """Apply ``func`` to each name in a thread pool, since file operations are I/O-bound."""
    with ThreadPoolExecutor(_PARALLEL_FILE_OPERATIONS) as pool:
        return list(pool.map(func, names))


class Storage:
    """A root folder and the Hadoop options, such as credentials, needed to access it.

    The options apply only to this folder's reads and writes and are never set on the
    Spark session. Methods take paths relative to the root.
    """

    def __init__(
        self, spark: SparkSession, root: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.options = dict(options or {})
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in self.options.items():
            self._conf.set(key, value)
        self._fs = self._path_class(self.root).getFileSystem(self._conf)
        self._is_local = self._fs.getUri().getScheme() == "file"
        if self._is_local and self._fs.getChildFileSystems():
            # Use the raw file system: .crc files cannot be replaced atomically with their data.
            self._fs = self._fs.getChildFileSystems()[0]

    def child(self, name: str) -> "Storage":
        child_storage = copy.copy(self)
        child_storage.root = self.path(name)
        return child_storage

    def path(self, name: str = "") -> str:
        return f"{self.root}/{name}" if name else self.root

    def uri(self) -> str:
        """Return the fully qualified root URI, for libraries unaware of the default file system."""
        return self._fs.makeQualified(self._locate("")).toUri().toString()

    def reader(self) -> DataFrameReader:
        return self.spark.read.options(**self.options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**self.options)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def list(self, folder: str = "") -> list[str]:
        """Return the sorted non-hidden names in a folder; empty if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(folder))
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def size(self, name: str) -> int:
        if not self.exists(name):
            raise FileNotFoundError(self.path(name))
        return self._fs.getFileStatus(self._locate(name)).getLen()

    def file_sizes(self, folder: str) -> dict[str, int]:
        """Map each non-hidden file's path to its size in bytes; empty if the folder is missing."""
        files = self._fs.listStatus(self._locate(folder)) if self.exists(folder) else []
        sizes = {file.getPath().getName(): file.getLen() for file in files}
        return {
            f"{folder}/{name}": sizes[name]
            for name in sizes
            if not name.startswith(_HIDDEN_PREFIXES)
        }

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._locate(name))) as stream:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small new file; fails if it exists."""
        with closing(self._fs.create(self._locate(name), False)) as stream:
            stream.write(bytearray(text.encode()))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; fails if the target exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        target_path = self._locate(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._locate(source), target_path):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}")

    def put_file(self, source: str, target: str) -> None:
        """Rename a finished file, overwriting ``target``. Atomic on HDFS and mounts, not on S3."""
        source_path = self._locate(source)
        target_path = self._locate(target)
        self._fs.mkdirs(target_path.getParent())
        if self._is_local or not self.exists(target):
            if not self._fs.rename(source_path, target_path):
                raise OSError(
                    f"Could not move {self.path(source)} to {self.path(target)}"
                )
            return
        hadoop = self._jvm.org.apache.hadoop.fs
        rename_options = self._array(
            hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
        )
        context = hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(source_path, target_path, rename_options)

    def is_mount(self) -> bool:
        return urlsplit(self.uri()).scheme == "file"

    def renames_in_one_step(self) -> bool:
        """Return whether renames are atomic, as on mounts and HDFS. Object stores copy instead."""
        return self.is_mount() or self.can_relink()

    def can_relink(self) -> bool:
        return self._fs.hasPathCapability(self._locate(""), _CONCAT_CAPABILITY)

    def relink_together(self, parts: Sequence[str], target: str) -> None:
        """Concatenate files into a new file in the same folder using native concat, as on HDFS."""
        self.write_text(target, "")
        sources = self._array(self._path_class, [self._locate(part) for part in parts])
        self._fs.concat(self._locate(target), sources)

    @contextmanager
    def staging(self, keep_if: Callable[[str], bool] | None = None) -> Iterator[str]:
        """Yield a unique staging folder, deleted on exit unless ``keep_if`` returns true."""
        name = f"_staging/{uuid.uuid4().hex}"
        self.make_folder(name)
        try:
            yield name
        finally:
            if not (keep_if and keep_if(name)):
                self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_class(self.path(name))

    def _array(self, element_class, items):
        array = self.spark.sparkContext._gateway.new_array(element_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array


def to_boto3_settings(options: Mapping[str, str]) -> dict[str, str]:
    """Convert Hadoop S3A options to boto3 client arguments."""
    settings = {
        name: options[key]
        for key, name in _S3_CLIENT_SETTINGS.items()
        if key in options
    }
    if "://" not in settings.get("endpoint_url", "://"):
        settings["endpoint_url"] = f"https://{settings['endpoint_url']}"
    return settings


def get_arrow_file_system(
    root: str, options: Mapping[str, str]
) -> tuple[FileSystem, str]:
    """Return the PyArrow file system for ``root`` and the root's path within it."""
    url_parts = urlsplit(root)
    settings = to_boto3_settings(options)
    if url_parts.scheme != "s3a":
        fs, path = FileSystem.from_uri(root)
        return fs, path.rstrip("/")
    fs = S3FileSystem(
        access_key=settings.get("aws_access_key_id"),
        secret_key=settings.get("aws_secret_access_key"),
        session_token=settings.get("aws_session_token"),
        region=settings.get("region_name"),
        endpoint_override=settings.get("endpoint_url"),
    )
    return fs, url_parts.netloc + unquote(url_parts.path).rstrip("/")
