"""Utilities for the cluster's file system and its shared scratch space."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

# Exceptions that Hadoop throws when reading a partially written file.
_CORRUPT_FILE_ERRORS = ("ChecksumException", "EOFException")


class Folder:
    """A path on any file system that Spark can access: HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def is_local(self) -> bool:
        """Whether the path is on the local disk or a mounted share."""
        return self._files.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def exists(self, child: str = ".") -> bool:
        return self._files.exists(self._as_path(self._path, child))

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def move(self, child: str, new_child: str) -> None:
        source = self._as_path(self._path, child)
        target = self._as_path(self._path, new_child)
        if not self._files.rename(source, target):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, child: str) -> None:
        self._files.delete(self._as_path(self._path, child), True)

    def read_bytes(self, child: str) -> bytes:
        stream = self._files.open(self._as_path(self._path, child))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, child: str, content: bytes) -> None:
        stream = self._files.create(self._as_path(self._path, child), True)
        try:
            stream.write(content)
        finally:
            stream.close()


class MetadataStore:
    """A single-writer store for a small JSON object, kept in files that Parquet readers ignore.

    Writes alternate between two files. If a write is interrupted, the other file still holds the previous revision.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._folder = Folder(spark, folder)
        self._name = name

    def read(self) -> dict:
        """Return the content of the latest complete revision, or an empty dict if there is none."""
        return self._latest()["content"]

    def write(self, content: dict) -> None:
        revision_number = self._latest()["edition"] + 1
        self._folder.write_bytes(
            self._file(revision_number),
            json.dumps({"edition": revision_number, "content": content}).encode(),
        )

    def _latest(self) -> dict:
        revisions = [{"edition": -1, "content": {}}]
        for file_name in filter(self._folder.exists, map(self._file, range(2))):
            try:
                revisions.append(json.loads(self._folder.read_bytes(file_name)))
            except json.JSONDecodeError:
                continue
            except Py4JJavaError as error:
                if (
                    error.java_exception.getClass().getSimpleName()
                    not in _CORRUPT_FILE_ERRORS
                ):
                    raise
        return max(revisions, key=lambda revision: revision["edition"])

    def _file(self, revision_number: int) -> str:
        return f"_{self._name}-{revision_number % 2}.json"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, `spark.checkpoint.dir`.

    Only local mode, which runs on a single machine, may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="flightlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/flightlake/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_and_count(rows: DataFrame) -> int:
    """Count `rows` while populating their underlying cache, avoiding the extra scan and shuffle of `count`."""
    observation = Observation()
    rows.select(lit(1)).observe(observation, count("*").alias("rows")).write.format(
        "noop"
    ).mode("append").save()
    return observation.get["rows"]
