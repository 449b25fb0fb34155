"""Repartitioning that scales the partition count with the row count, so that rows per task stay bounded."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession

from swapbars.session import MAX_TASK_ROWS


def repartition_by_hash(df: DataFrame, n_rows: int, *keys: Column | str) -> DataFrame:
    """Hash-partition a DataFrame of about ``n_rows`` rows by ``keys``."""
    return df.repartition(*_n_tasks(df.sparkSession, n_rows), *keys)


def repartition_by_range(df: DataFrame, n_rows: int, *order: Column | str) -> DataFrame:
    """Range-partition a DataFrame of about ``n_rows`` rows by ``order`` and sort within partitions."""
    return df.repartitionByRange(
        *_n_tasks(df.sparkSession, n_rows), *order
    ).sortWithinPartitions(*order)


def _n_tasks(spark: SparkSession, n_rows: int) -> list[int]:
    """Return ``[partition count]``, a multiple of the core count, or ``[]`` to let Spark coalesce small inputs."""
    min_tasks = n_rows / MAX_TASK_ROWS.of(spark)
    cores = spark.sparkContext.defaultParallelism
    return [math.ceil(min_tasks / cores) * cores] if min_tasks > 1 else []
