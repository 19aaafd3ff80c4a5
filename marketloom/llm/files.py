"""Scratch tables and binary file storage on any file system that Spark supports."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from marketloom.runtime import new_scratch_path, eager_shuffle_cleanup

# Each rename is a round trip to the file system, so run many concurrently.
_MAX_CONCURRENT_RENAMES = 16
_FILE_BATCH_SIZE = 1_024


def stored(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as compressed Parquet in shared scratch storage until the application exits.

    Like a checkpoint, it survives executor loss, but it also supports column pruning.
    """
    spark = df.sparkSession
    scratch = BinaryFileStore(spark, new_scratch_path(spark, "table"))
    with eager_shuffle_cleanup(spark):
        df.write.options(
            **{"compression": "zstd", "parquet.block.size": 16 << 20}
        ).parquet(scratch.path)
    scratch.files.deleteOnExit(scratch.locate())
    return spark.read.schema(df.schema).parquet(scratch.path)


class BinaryFileStore:
    """A directory of binary files written through Spark's commit protocol, so task retries leave no orphaned files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.files = self.locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def locate(self, *names: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            "/".join([self.path, *names])
        )

    def create(self) -> BinaryFileStore:
        """Create the directory. Raise ``FileExistsError`` if it is not empty, so two runs never mix their files."""
        self.files.mkdirs(self.locate())
        if self.files.listStatusIterator(self.locate()).hasNext():
            raise FileExistsError(f"{self.path} is not empty")
        return self

    def add(self, files_df: DataFrame) -> None:
        """Write one file per row of ``name`` and binary ``content``. The content must end in a zero byte.

        Spark's text writer passes bytes through unchanged but appends a line separator, which supplies that last byte.
        """
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        body_sql = "string(substr(content, 1, length(content) - 1))"
        value_sql = f"IF(endswith(content, X'00'), {body_sql}, raise_error('a file does not end in a zero byte')) AS value"
        with eager_shuffle_cleanup(self.spark):
            writer = files_df.selectExpr("name", value_sql).write.partitionBy("name")
            writer.text(f"{self.path}/{staging_dir}", compression="none", lineSep="\0")
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            for staged_paths in itertools.batched(
                self._listed(staging_dir), _FILE_BATCH_SIZE
            ):
                list(pool.map(self._commit, staged_paths))
        self.files.delete(self.locate(staging_dir), True)

    def _listed(self, name: str) -> Iterator:
        entries = self.files.listStatusIterator(self.locate(name))
        while entries.hasNext():
            yield entries.next().getPath()

    def _commit(self, staged_path) -> None:
        """Rename the single part file in a staged ``name=...`` partition directory to its final name."""
        key, _, name = staged_path.getName().partition("=")
        if key == "name":
            (part_file,) = self.files.listStatus(staged_path)
            if not self.files.rename(part_file.getPath(), self.locate(name)):
                raise OSError(f"could not commit {self.path}/{name}")

    def read(self, pattern: str) -> DataFrame:
        """Read ``path`` and ``content`` of the files matching a glob. Tasks load each file fully into memory."""
        return self.spark.read.load(
            self.path, "binaryFile", pathGlobFilter=pattern
        ).select("path", "content")

    def write_note(self, name: str, text: str) -> None:
        stream = self.files.create(self.locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self.files.open(self.locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
