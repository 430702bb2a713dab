"""Utilities for small metadata files on any file system that Spark writes to."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

# Each size lookup is a file system round trip, so larger inputs are estimated from a sample of at most this many files.
SIZE_SAMPLE_FILES = 64


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every file under ``path``, without opening any file."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}"


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the input files of ``df``, or return 0 if it has none."""
    files = sorted(df.inputFiles())
    sample = files[:: 1 + len(files) // SIZE_SAMPLE_FILES]
    return (
        sum(Folder(df.sparkSession, unquote(file)).size() for file in sample)
        * len(files)
        // max(len(sample), 1)
    )


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self._path, name))

    @contextmanager
    def temporarily(self) -> Iterator[None]:
        """Create the folder, which must not already exist, and delete it recursively on exit."""
        if self._files.exists(self._path) or not self._files.mkdirs(self._path):
            raise FileExistsError(f"{self.uri} could not be made anew")
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and subfolders directly in this folder that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._hadoop_path(self._path, pattern))
        ]

    def file_count(self) -> int:
        """Count the Spark part files directly in this folder."""
        return len(self._files.globStatus(self._hadoop_path(self._path, "part-*")))

    def size(self) -> int:
        """Return the total size in bytes stored at this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path, target_path = (
            self._hadoop_path(self._path, child)
            for child in (f"_draft-{uuid.uuid4().hex}", name)
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )


class Journal:
    """An append-only log of versioned JSON entries in a folder. The latest entry defines the current state.

    Jobs write their data to new folders and then commit an entry that references them. If a job fails
    before committing, none of its changes are visible to readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._seen = 0
        self._entry: dict | None = None

    def latest(self) -> dict | None:
        """Return the latest entry, using exponential search to avoid listing a long log."""
        latest_version, step = self._seen, 1
        while step:
            if self._folder.has(self._name(latest_version + step)):
                latest_version = latest_version + step
                step = 2 * step
            else:
                step //= 2
        if latest_version > self._seen:
            self._seen, self._entry = latest_version, json.loads(
                self._folder.read_text(self._name(latest_version))
            )
        return self._entry

    def append(self, entry: dict) -> None:
        """Commit ``entry`` after the last version read. Fails if another job has committed in the meantime."""
        self._folder.create_text(self._name(self._seen + 1), json.dumps(entry))
        self._seen, self._entry = self._seen + 1, entry

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"
