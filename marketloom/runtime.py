"""Checkpointing, DataFrame size estimation and other runtime utilities shared by all jobs."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from marketloom.functions.expressions import to_columns, quoted
from marketloom.settings import BROADCAST_BYTES, TASK_ROWS, WINDOW_ROWS

_MAX_CONCURRENT_ACTIONS = 6
_SESSION_LOCK = threading.Lock()
_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_THREAD_STATE = threading.local()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _SESSION_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="marketloom-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for use when the caller gives no output path."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def briefly_set(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply config defaults for keys that are not already set on the session.

    Contexts may overlap across threads, so keys are reference-counted and unset when the last context exits.
    """
    with _SESSION_LOCK:
        managed_keys = [
            key
            for key in defaults
            if _REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, defaults[key])
            _REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _SESSION_LOCK:
            for key in managed_keys:
                _REF_COUNTS[spark, key] -= 1
                if not _REF_COUNTS[spark, key]:
                    del _REF_COUNTS[spark, key]
                    spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete the shuffle files of queries planned in this context as soon as they finish.

    If cleanup were left to garbage collection, iterative jobs would fill the executors' disks.
    """
    return briefly_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory. The result has no lineage and survives executor loss."""
    get_shared_dir(df.sparkSession)
    with eager_shuffle_cleanup(df.sparkSession):
        replanned_df = df.selectExpr("*")
    checkpointed_df = replanned_df.checkpoint()
    if (checkpoint_paths := getattr(_THREAD_STATE, "checkpoints", None)) is not None:
        checkpoint_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that the current thread created inside this context."""
    outer_paths, _THREAD_STATE.checkpoints = (
        getattr(_THREAD_STATE, "checkpoints", None),
        [],
    )
    try:
        yield
    finally:
        checkpoint_paths, _THREAD_STATE.checkpoints = (
            _THREAD_STATE.checkpoints,
            outer_paths,
        )
        for path in map(
            getattr(spark._jvm, "org.apache.hadoop.fs.Path"), checkpoint_paths
        ):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame that is cheap to re-read, with upper bounds on its row count and size in bytes."""

    df: DataFrame
    rows: int
    bytes: int
    observed: dict = field(default_factory=dict)

    @property
    def fits_window(self) -> bool:
        return self.rows <= WINDOW_ROWS.of(self.df.sparkSession)

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_BYTES.of(self.df.sparkSession)

    def bounding(self, df: DataFrame, factor: int = 1) -> SizedDataFrame:
        """Propagate the size bounds to a DataFrame that is at most ``factor`` times as large as this one."""
        return SizedDataFrame(df, self.rows * factor, self.bytes * factor)


def measure(df: DataFrame | SizedDataFrame, **aggregates: str) -> SizedDataFrame:
    """Materialize a DataFrame, computing its size and any additional named aggregates in the same pass."""
    if isinstance(df, SizedDataFrame):
        return df
    exprs = {
        "_rows": "count(*)",
        "_bytes": f"sum({_row_bytes_sql(df.schema)})",
        **aggregates,
    }
    observation = Observation()
    result_df = materialize(
        df.observe(
            observation,
            *to_columns(*(f"{sql} AS {name}" for name, sql in exprs.items())),
        )
    )
    metrics = observation.get
    return SizedDataFrame(
        result_df, metrics.pop("_rows"), metrics.pop("_bytes") or 0, metrics
    )


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    terms = [f"{16 + 8 * len(schema)}L"]
    for column in schema:
        name = prefix + quoted(column.name)
        if isinstance(column.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(column.dataType, ArrayType):
            terms.append(f"8L * coalesce(array_size({name}), 0)")
        elif isinstance(column.dataType, StructType):
            terms.append(_row_bytes_sql(column.dataType, f"{name}."))
    return " + ".join(terms)


def task_count(
    spark: SparkSession, total_work: float, work_per_task: float | None = None
) -> int:
    """Return a task count that uses every core and gives each task at most ``work_per_task`` units of work."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        1, math.ceil(total_work / (work_per_task or TASK_ROWS.of(spark)) / cores)
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect ``df`` to the driver, raising an error instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or fitted parameters, that Spark plans as a local relation."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` in executor memory or on disk for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently, so that short stages do not leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
