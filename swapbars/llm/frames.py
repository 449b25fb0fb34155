"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swapbars.scale.scratch import StagingSlot, stage, stage_and_measure
from swapbars.session import (
    SHUFFLE_PARTITIONS,
    apply_planning_defaults,
    temporary_defaults,
)

_STAGING_WRITE_CONF = {
    # Data staged on shared storage is never recomputed, so its upstream shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``<name>.parquet`` from ``folder``."""
    apply_planning_defaults(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Spark does not coalesce a shuffle with an explicit count."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


class RowKeys:
    """A non-null long join key, named ``key``, for joining results back to the rows of ``docs``.

    The key is ``doc_id`` if that is unique and non-null. Otherwise it is a hash of the id and text, which only
    duplicate rows share.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.docs = docs
        self.are_ids = (
            docs.groupBy("doc_id")
            .count()
            .filter("count > 1 OR doc_id IS NULL")
            .isEmpty()
        )
        self.column = (
            F.col("doc_id").cast("long")
            if self.are_ids
            else F.xxhash64("doc_id", "text")
        ).alias("key")

    def texts(self) -> DataFrame:
        """Return one ``key, doc_id, text, copies`` row per key. The text is never null."""
        keyed_docs = self.docs.select(
            self.column, F.col("doc_id").cast("long"), text_or_empty()
        )
        if self.are_ids:
            return keyed_docs.withColumn("copies", F.lit(1).cast("long"))
        return keyed_docs.groupBy(*keyed_docs.columns).agg(F.count("*").alias("copies"))


def materialize(df: DataFrame, slot: StagingSlot | None = None) -> DataFrame:
    """Write the DataFrame to shared storage with ``stage`` and clean up its upstream shuffle files."""
    with temporary_defaults(df.sparkSession, _STAGING_WRITE_CONF):
        return stage(df, slot)


def materialize_and_aggregate(
    df: DataFrame, agg_expr: str, slot: StagingSlot | None = None
) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also evaluate a SQL aggregate expression in the same pass."""
    with temporary_defaults(df.sparkSession, _STAGING_WRITE_CONF):
        return stage_and_measure(df, agg_expr, slot)
