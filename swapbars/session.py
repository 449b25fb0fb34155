"""Spark session setup and the configuration settings that the library reads."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Threshold:
    """A configurable size at which a job switches execution strategy. It never affects results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

MAX_BROADCAST_BYTES = Threshold("spark.swapbars.maxBroadcastBytes", 128 * 1024 * 1024)
MAX_LIST_ROWS = Threshold("spark.swapbars.maxListRows", 100_000)
MAX_WINDOW_ROWS = Threshold("spark.swapbars.maxWindowRows", 500_000)
MAX_TASK_ROWS = Threshold("spark.swapbars.maxTaskRows", 250_000)

# These affect only how Spark executes a plan, never its results or output.
_PLANNING_DEFAULTS = {
    # Split a skewed join even when the next operator could have reused its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A single batch of a write job compiles more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # These features add startup or per-plan overhead, and the library does not use them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. ``master`` defaults to the one given to spark-submit."""
    builder = SparkSession.builder.appName("swapbars").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    apply_planning_defaults(spark)
    return spark


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or zstd, which halves hashes and amounts that Spark's default barely compresses."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so a small one does not leave the cluster idle. Return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def apply_planning_defaults(spark: SparkSession) -> None:
    """Enable the adaptive query execution features that the jobs rely on, unless already set in the session."""
    for key, value in _filter_unset_settings(spark, _PLANNING_DEFAULTS).items():
        spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings for the duration of the block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like ``temporary_settings``, but only for settings that are unset in the session."""
    return temporary_settings(spark, _filter_unset_settings(spark, defaults))


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
