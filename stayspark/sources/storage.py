"""Shared storage paths, default output directories, and DataFrame materialization helpers."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"


class SharedPath:
    """A path on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._text.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        parent_dir, separator, _ = self._text.rstrip("/").rpartition("/")
        return SharedPath(self.spark, parent_dir or separator or ".")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_unused(self) -> bool:
        """Return whether this path does not exist or is an empty directory."""
        return not self.exists() or len(self._system.listStatus(self._path)) == 0

    def glob(self, pattern: str) -> list["SharedPath"]:
        """Return the paths under this one that match the pattern, sorted by name."""
        matches = self._system.globStatus((self / pattern)._path) or []
        uris = sorted(match.getPath().toString() for match in matches)
        return [SharedPath(self.spark, uri) for uri in uris]

    def last_match(self, pattern: str) -> "SharedPath | None":
        """Return the last ``glob`` match, if any, without fetching the others from the JVM."""
        matches = self._system.globStatus((self / pattern)._path)
        return (
            SharedPath(self.spark, matches[-1].getPath().toString())
            if matches
            else None
        )

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def new_child(self, prefix: str) -> "OwnPath":
        """Return a unique child path named ``<prefix>-<uuid>``."""
        return OwnPath(self.spark, self / f"{prefix}-{uuid.uuid4().hex}")

    def rename(self, target: "SharedPath") -> bool:
        """Move this path to ``target``, or into it if it is a directory. Return True on success."""
        return self._system.rename(self._path, target._path)

    def publish(self, content: bytes) -> "OwnPath":
        """Atomically write a small new file. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        temp_path = self.parent.new_child("_draft")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not temp_path.rename(self):
            raise OSError(f"Could not publish {self}")
        return OwnPath(self.spark, self)


class OwnPath(SharedPath):
    """A file or directory created by this process. Only these paths may be deleted."""

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def get_shared_root(spark: SparkSession) -> SharedPath:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayspark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def resolve_output_dir(
    spark: SparkSession, path: object | None, prefix: str
) -> SharedPath:
    """Return ``path`` if given; otherwise log and return a unique path under the shared root."""
    if path is not None:
        return SharedPath(spark, path)
    output_dir = get_shared_root(spark).new_child(prefix)
    logger.warning("No folder was named, so this job saves to %s", output_dir)
    return output_dir


def write_table(
    frame: DataFrame, path: SharedPath, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write Parquet with a success marker to a new or empty directory, and read it back."""
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer = writer.options(**options or {})
    writer.parquet(str(path), mode="append" if path.is_unused() else "error")
    return frame.sparkSession.read.schema(frame.schema).parquet(str(path))


def is_complete(folder: SharedPath) -> bool:
    """Return whether the directory has the success marker of a finished ``write_table``."""
    return (folder / SUCCESS_MARKER).exists()


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage, which is deleted on application exit.

    Downstream queries benefit from column pruning and accurate size statistics, and the data
    survives executor loss.
    """
    scratch_dir = get_shared_root(frame.sparkSession).new_child("scratch")
    materialized_df = write_table(frame, scratch_dir)
    scratch_dir.remove_on_exit()
    return materialized_df


@contextmanager
def held(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame within a ``with`` block, so join planning uses its actual size."""
    frame.persist().count()
    try:
        yield frame
    finally:
        frame.unpersist()
