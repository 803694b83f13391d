"""Shared storage utilities for small control files, scratch space and file system access from executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from varloom.errors import ConfigurationError, MissingInputError

# Holds an output's staged and superseded versions. Spark and Hive ignore names that start with an underscore.
UNPUBLISHED_DIR = "_unpublished"


class Location:
    """A file or directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.hadoop_path = self._path_type(path)
        self.filesystem = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically on every node."""
        return self.filesystem.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def require(self, description: str) -> "Location":
        """Return this location if it exists; otherwise raise ``MissingInputError`` with the input's ``description``."""
        if not self.exists():
            raise MissingInputError(f"{description} not found: {self.path}")
        return self

    def is_file(self) -> bool:
        return self.filesystem.getFileStatus(self.hadoop_path).isFile()

    def size(self) -> int:
        return self.filesystem.getFileStatus(self.hadoop_path).getLen()

    def children(self) -> list[str]:
        """Return the sorted names of this directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self.filesystem.listStatus(self.hadoop_path)
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        statuses = (
            self.filesystem.globStatus(self._path_type(f"{escaped_path}/{pattern}"))
            or []
        )
        return [
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in statuses
        ]

    def make_folder(self) -> "Location":
        self.filesystem.mkdirs(self.hadoop_path)
        return self

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        self.filesystem.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.filesystem.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(target.path)

    def read_text(self) -> str:
        stream = self.filesystem.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing to a temporary path and renaming it."""
        temp_path = self.hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self.filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self.filesystem.rename(temp_path, self.hadoop_path):
            raise FileExistsError(self.path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="varloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A path that nothing has used yet, in this application's part of ``spark.checkpoint.dir``."""
    checkpoint_dir = _get_checkpoint_dir(spark).rstrip("/")
    return f"{checkpoint_dir}/varloom-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[Location]:
    """Create a temporary directory in scratch space and delete it on exit."""
    temp_dir = Location(spark, new_scratch_path(spark, name)).make_folder()
    try:
        yield temp_dir
    finally:
        temp_dir.filesystem.delete(temp_dir.hadoop_path, True)


def task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Location.uri`` to a PyArrow file system and path for tasks, which cannot use JVM file systems."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
