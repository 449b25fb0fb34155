"""Staging and caching of intermediate results that are read repeatedly and must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from swapbars.filesystem import TemporaryFolder
from swapbars.session import is_local, parquet_codec, temporary_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder in the cluster's shared checkpoint directory and return its path.

    The folder lives until the enclosing ``scratch_scope`` exits or, without one, until the application ends.
    """
    return _create_folder_in_scope(_current_scope.get(), spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, so they don't accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


class StagingSlot:
    """Storage for one staged table, owned by the scope in which the slot was created.

    Staging into a slot deletes its previous table, so an iterative job retains only its latest state. A slot
    created outside a ``scratch_scope`` also lets a result outlive that scope.
    """

    def __init__(self) -> None:
        self._scope = _current_scope.get()
        self._folder: TemporaryFolder | None = None

    def fill(self, rows: DataFrame) -> str:
        """Replace the slot's table with ``rows``, which may be derived from it, and return the new path."""
        folder = _create_folder_in_scope(self._scope, rows.sparkSession, "stage")
        rows.write.parquet(
            path := f"{folder.path}/rows", compression=parquet_codec(rows.sparkSession)
        )
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return path


def stage(rows: DataFrame, slot: StagingSlot | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared checkpoint directory and read them back.

    This truncates the lineage and gives Spark accurate size statistics. A later join then broadcasts the data
    only if it is small and otherwise reshuffles both sides, which lets Spark split skewed partitions.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        (slot or StagingSlot()).fill(rows)
    )


def stage_and_measure(
    rows: DataFrame, aggregate: str, slot: StagingSlot | None = None
) -> tuple[DataFrame, Any]:
    """``stage`` the rows and compute a SQL aggregate over them in the same pass."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, F.expr(aggregate).alias("value")), slot)
    return staged_df, observation.get["value"]


@contextmanager
def cached(
    rows: DataFrame, planning: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Persist ``rows`` and apply the ``planning`` config defaults for the duration of the block.

    Lost partitions are recomputed.
    """
    # Hashes and amounts have high cardinality, so the cache's dictionary encoding would only add overhead.
    defaults = {
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        **(planning or {}),
    }
    with temporary_defaults(rows.sparkSession, defaults):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


def _create_folder_in_scope(
    scope: ExitStack | None, spark: SparkSession, purpose: str
) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark), f"swapbars-{purpose}")
    if scope:
        scope.callback(folder.remove)
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
