"""Versioned output tables with atomic overwrites and upserts on any Hadoop file system.

A table is a directory of numbered versions, each a regular Parquet or CSV directory. A version is committed only once
its manifest exists, so an interrupted write leaves the table unchanged, and readers of an earlier version are never
affected. This module deletes nothing: ``superseded`` lists the versions that a retention policy may remove. Concurrent
writers to the same table are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, struct
from pyspark.sql.types import StructType

from marketloom.operators.joins import union_all
from marketloom.operators.ranking import get_latest_records
from marketloom.runtime import SizedDataFrame, measure

_MANIFEST = "_manifest.json"
# Version kinds: a full snapshot, the compacted deltas since the last snapshot, or the delta from one upsert.
_FULL = "full"
_FOLDED = "folded"
_CHANGES = "changes"
_MAX_DELTAS_BEFORE_COMPACTION = 16
_REWRITE_CHANGE_RATIO = 0.25
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS}
# With a nullValue that never occurs, an unquoted empty field still reads as null but a quoted one as an empty string.
_READ_OPTIONS = {"csv": _CSV_OPTIONS | {"multiLine": True, "nullValue": "\0"}}


class TableVersion(NamedTuple):
    number: int
    kind: str
    folder: str


class Table:
    """A versioned table that is overwritten in full, along with a small metadata dictionary (``notes``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return bool(self._versions())

    def replace(
        self,
        df: DataFrame | None,
        metadata: dict | None = None,
        file_format: str = "parquet",
    ) -> Table:
        """Overwrite the table with ``df``. If ``df`` is None, write only the metadata."""
        self._commit(df, _FULL, metadata, file_format)
        return self

    def read(self) -> DataFrame:
        return self.read_with_notes()[0]

    def read_with_notes(self) -> tuple[DataFrame, dict]:
        """Return the current rows and the metadata committed with them."""
        active_versions = self._current()
        return (
            self._merged(active_versions),
            self._manifest(active_versions[-1])["notes"],
        )

    def notes(self) -> dict:
        return self._manifest(self._current()[-1])["notes"]

    def location(self) -> str:
        """Return the directory of the latest full snapshot, for tools that read the files directly."""
        return self._current()[0].folder

    def superseded(self) -> list[str]:
        """Return the directories of versions that are no longer needed to read the table."""
        active = self._current()
        return [
            version.folder
            for version in self._versions()
            if version < active[-1] and version not in active
        ]

    def _merged(self, active_versions: list[TableVersion]) -> DataFrame:
        if len(active_versions) > 1:
            raise ValueError(f"{self.path} has been upserted: open it as a KeyedTable")
        return self._load(active_versions[0])

    def _versions(self) -> list[TableVersion]:
        pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path) + f"/v*/{_MANIFEST}"
        versions = []
        for status in self._files.globStatus(self._to_path(pattern)) or []:
            version_dir = status.getPath().getParent().toString()
            number, kind, _ = version_dir.rsplit("/v", 1)[1].split("-")
            versions.append(TableVersion(int(number), kind, version_dir))
        return sorted(versions)

    def _current(self) -> list[TableVersion]:
        """Return the active versions: the latest full snapshot and the deltas to apply on top of it."""
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        active: list[TableVersion] = []
        for version in versions:
            active = [
                *{_FULL: [], _FOLDED: active[:1], _CHANGES: active}[version.kind],
                version,
            ]
        return active

    def _manifest(self, version: TableVersion) -> dict:
        stream = self._files.open(self._to_path(f"{version.folder}/{_MANIFEST}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _load(self, version: TableVersion) -> DataFrame:
        manifest = self._manifest(version)
        file_format = manifest["format"]
        schema = StructType.fromJson(manifest["schema"])
        return self.spark.read.load(
            version.folder, file_format, schema, **_READ_OPTIONS.get(file_format, {})
        )

    def _commit(
        self,
        df: DataFrame | None,
        kind: str,
        metadata: dict | None,
        file_format: str = "parquet",
    ) -> None:
        next_version = (
            max((version.number for version in self._versions()), default=0) + 1
        )
        version_dir = f"{self.path}/v{next_version:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        manifest = {"notes": metadata or {}}
        if df is not None:
            df.write.save(
                version_dir, file_format, **_WRITE_OPTIONS.get(file_format, {})
            )
            manifest |= {"format": file_format, "schema": df.schema.jsonValue()}

        temp_path = self._to_path(f"{version_dir}/{_MANIFEST}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if not self._files.rename(
            temp_path, self._to_path(f"{version_dir}/{_MANIFEST}")
        ):
            raise OSError(f"could not commit {version_dir}")


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write deltas, which reads apply to the base snapshot."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Skip it if ``batch`` is the last committed batch ID."""
        metadata = {"batch": batch}
        if not self.exists():
            self.replace(df, metadata)
            return
        if batch is not None and self.notes().get("batch") == batch:
            return
        self._commit(df, _CHANGES, metadata)
        if len(self._current()) > _MAX_DELTAS_BEFORE_COMPACTION:
            self.compact()

    def compact(self) -> None:
        """Merge the deltas into one to keep reads fast, or rewrite the table if they are large relative to the base."""
        base, *deltas = self._current()
        sizes = [
            self._files.getContentSummary(self._to_path(v.folder)).getLength()
            for v in (base, *deltas)
        ]
        if sum(sizes[1:]) > _REWRITE_CHANGE_RATIO * sizes[0]:
            self.replace(*self.read_with_notes())
        elif len(deltas) > 1:
            self._commit(self._newest(deltas), _FOLDED, self.notes())

    def beside_stored(self, updates: DataFrame | SizedDataFrame) -> DataFrame:
        """Left join ``updates`` to the table, adding the existing row for each key as the struct column ``stored``.

        ``updates`` must have one row per key and use the table's columns. If it is small enough to broadcast, the
        table is scanned but not shuffled.
        """
        updates = measure(updates)
        if not self.exists():
            return updates.df.selectExpr("*", "IF(false, struct(*), NULL) AS stored")
        stored_df = self._history(self._current())
        if updates.fits_broadcast:
            stored_df = stored_df.join(
                broadcast(updates.df.select(*self.keys)), self.keys, "left_semi"
            )
        stored_df = get_latest_records(stored_df, self.keys, ["_version"]).select(
            *self.keys, struct(*updates.df.columns).alias("stored")
        )
        return updates.df.join(stored_df, self.keys, "left")

    def newer_than_stored(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return the latest row per key by ``order_by``, if the key is new or the row is newer than ``stored``."""
        incoming_cols, stored_cols = (
            ", ".join(prefix + column for column in order_by)
            for prefix in ("", "stored.")
        )
        joined_df = self.beside_stored(get_latest_records(df, self.keys, order_by))
        return joined_df.filter(
            f"stored IS NULL OR struct({incoming_cols}) > struct({stored_cols})"
        )

    def merge(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Upsert the rows that are newer than the stored ones. Merges are idempotent and order-independent."""
        self.upsert(self.newer_than_stored(df, order_by).drop("stored"))

    def _history(self, versions: list[TableVersion]) -> DataFrame:
        return union_all(
            self._load(version).selectExpr("*", f"{version.number} AS _version")
            for version in versions
        )

    def _merged(self, active_versions: list[TableVersion]) -> DataFrame:
        base_df = self._load(active_versions[0])
        if len(active_versions) == 1:
            return base_df
        unchanged_df = base_df.join(
            self._history(active_versions[1:]).select(*self.keys),
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(self._newest(active_versions[1:])).select(
            *base_df.columns
        )

    def _newest(self, versions: list[TableVersion]) -> DataFrame:
        df = self._history(versions)
        return (
            df
            if len(versions) == 1
            else get_latest_records(df, self.keys, ["_version"])
        ).drop("_version")


class FittedParams:
    """Base class for dataclasses that persist a few fitted parameters, such as medians, for reuse in later runs."""

    def save(self, spark: SparkSession, path: str) -> None:
        Table(spark, path).replace(None, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**Table(spark, path).notes())
