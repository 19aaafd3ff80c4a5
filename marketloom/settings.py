"""Size thresholds that select physical execution strategies, and a SparkSession builder with suitable defaults.

Every threshold is a Spark config, so it can be tuned per cluster with ``--conf``. Thresholds control how work is
partitioned. They never drop rows, and affect results only through floating-point summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured row count for ordering with a plain window; larger tables are range-partitioned.
WINDOW_ROWS = IntSetting("spark.marketloom.windowRows", 250_000)
# Target number of narrow rows per task. A join key with more rows than this is salted.
TASK_ROWS = IntSetting("spark.marketloom.taskRows", 2_000_000)
# Maximum measured size of a broadcast table.
BROADCAST_BYTES = IntSetting("spark.marketloom.broadcastBytes", 32 << 20)
# Size of the matrix block or model shard that one Python task holds in memory at a time.
BLOCK_BYTES = IntSetting("spark.marketloom.blockBytes", 96 << 20)
# Rows per side of a tile in a many-to-many join.
TILE_ROWS = IntSetting("spark.marketloom.tileRows", 1_000)
# A product or user with more ratings than this is a hub (hot key): neighbour searches skip its pairwise self-join.
HUB_ROWS = IntSetting("spark.marketloom.hubRows", 5_000)


def build_session(
    app_name: str = "marketloom", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for these jobs. The library also works with any existing session."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # The jobs run many short stages; these three settings reduce the per-stage overhead.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(map=defaults | (conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()
