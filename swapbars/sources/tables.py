"""Partitioned Parquet tables that jobs write to repeatedly. Each table assumes a single writer at a time.

Writes never modify or delete files. They append rows tagged with a ``batch_no``, and readers skip rows from uncommitted
batches. A job that fails midway therefore leaves the table's contents unchanged, and a DataFrame remains a consistent
snapshot of the table as of when it was read.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass, field
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swapbars import filesystem
from swapbars.functions import aliased_exprs, times
from swapbars.scale.spreading import repartition_by_hash
from swapbars.session import parquet_codec
from swapbars.sources.batches import Batch, BatchLog

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class UnknownLayoutError(RuntimeError):
    """Raised when a table directory contains data but no batch log."""


@dataclass(frozen=True)
class Table:
    """Base class for all table types.

    Attributes:
        partitions: Partition columns, each mapped to the SQL expression that derives its value.
        order: Sort columns within each file, so that filters on them can skip row groups and pages.
        tallies: Named SQL predicates. The batch metadata (``notes``) keeps a cumulative count of the written rows that
            match each one, alongside the total in ``rows``.
    """

    spark: SparkSession
    path: str
    schema: str
    _: KW_ONLY
    partitions: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    tallies: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return list(_get_field_names(self.schema))

    @property
    def log(self) -> BatchLog:
        """The table's batch commit log."""
        return BatchLog(self.spark, f"{self.path}/_batches")

    def last_batch(self) -> Batch:
        """The latest write that finished. A folder that something else has filled is an error, not an empty table."""
        last = self.log.last()
        if (
            not last.number
            and filesystem.glob(self.spark, f"{self.path}/[^_.]*")
            and not self.log.exists()
        ):
            raise UnknownLayoutError(
                f"{self.path} was not written by this version of the library; use another folder"
            )
        return last

    def noted(self, name: str) -> int:
        """Return a counter or watermark from the latest batch's metadata, or 0 if it was never set."""
        return self.last_batch().notes.get(name, 0)

    def exists(self) -> bool:
        """Return whether any rows have ever been committed."""
        return self.noted("rows") > 0

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._read_folders([], Batch()).drop("batch_no")

    def place(self, rows: DataFrame) -> DataFrame:
        """Rebalance the rows by the table's partition columns, as a write would."""
        with_partitions = rows.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in self.partitions.items())
        )
        return with_partitions.hint("rebalance", *self.partitions).drop(
            *self.partitions
        )

    def _read_folders(self, folders: Collection[str], last: Batch) -> DataFrame:
        schema = f"{self.schema}, batch_no BIGINT"
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
            )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(*folders)
            .filter(last.shows)
        )

    def _folder_for(self, batch: Batch) -> str:
        return self.path

    def _write(
        self, rows: DataFrame, is_placed: bool, metadata: Mapping[str, Any]
    ) -> int:
        self.last_batch()
        partition_exprs = (f"{sql} AS {name}" for name, sql in self.partitions.items())
        count_exprs = {
            name: f"count_if({condition})"
            for name, condition in {"rows": "true", **self.tallies}.items()
        }
        with self.log.new_batch(metadata) as batch:
            batch_rows = rows.selectExpr(
                *self.columns, f"{batch.number}L AS batch_no", *partition_exprs
            )
            # Rebalancing coalesces small partitions and splits large ones, which keeps file sizes reasonable.
            balanced = (
                batch_rows
                if is_placed
                else batch_rows.hint("rebalance", *self.partitions)
            )
            observation = Observation()
            touched_sql = f"CAST(collect_set({next(iter(self.partitions), 'NULL')}) AS ARRAY<STRING>)"
            observed = balanced.observe(
                observation, *aliased_exprs(**count_exprs, touched=touched_sql)
            )
            ordered = (
                observed.sortWithinPartitions(*self.partitions, *self.order)
                if self.order
                else observed
            )
            writer = ordered.write.mode("append").partitionBy(*self.partitions)
            writer.option("compression", parquet_codec(self.spark))
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).parquet(self._folder_for(batch))
            metrics = observation.get
            batch.notes["touched"] = metrics.pop("touched")
            for name, count in {**metrics, "writes": min(metrics["rows"], 1)}.items():
                batch.notes[name] = batch.notes.get(name, 0) + count
        return metrics["rows"]


@dataclass(frozen=True)
class AppendOnlyTable(Table):
    """A table whose rows are never updated or deleted.

    Attributes:
        keys: Non-null key columns used to deduplicate new rows against stored ones.
    """

    keys: Sequence[str] = ()

    def read(self, **wanted: Collection[object]) -> DataFrame:
        """Read the table, or no rows if it doesn't exist. Pass partition values to list and scan only those."""
        return self.read_batches(**wanted).drop("batch_no")

    def read_batches(self, **wanted: Collection[object]) -> DataFrame:
        """Read the rows of all committed batches, including their ``batch_no``."""
        last = self.last_batch()
        return self._read_folders(
            self.folders(**wanted) if last.notes.get("rows") else [], last
        )

    def folders(self, **wanted: Collection[object]) -> list[str]:
        """Return the highest-level existing directories that contain only partitions with the given values."""
        if any(not values for values in wanted.values()):
            return []
        levels = [
            f"{name}={_build_glob_alternation(wanted[name]) if name in wanted else '*'}"
            for name in self.partitions
        ]
        depth = max(
            (list(self.partitions).index(name) + 1 for name in wanted), default=0
        )
        return filesystem.glob(self.spark, "/".join([self.path, *levels[:depth]]))

    def touched_since(self, batch_no: int) -> list[str] | None:
        """Return a superset of the top-level partition values written after ``batch_no``.

        Returns None if the metadata for those batches is no longer available.
        """
        last = self.last_batch()
        n_later = (
            last.number - batch_no - sum(number > batch_no for number in last.abandoned)
        )
        if n_later <= 1:
            return last.notes.get("touched", []) * n_later
        values = self.log.read("touched ARRAY<STRING>", batch_no).select(
            "batch_no", F.explode_outer("touched")
        )
        n_found, touched = values.selectExpr(
            "count(DISTINCT batch_no)", "collect_set(col)"
        ).first()
        return touched if n_found == n_later else None

    def append(self, rows: DataFrame, is_placed: bool = False, **metadata: Any) -> int:
        """Append the rows as one batch and return the row count.

        Set ``is_placed`` to skip the shuffle if the rows are already distributed by partition.
        """
        return self._write(rows, is_placed, metadata)

    def append_new(
        self, rows: DataFrame, existing_subset: DataFrame | None = None
    ) -> int:
        """Append only the rows whose keys are not already stored, and return how many were appended.

        ``existing_subset`` optionally limits the anti-join to the part of the table that could contain these keys.
        """
        existing = self.read() if existing_subset is None else existing_subset
        return self.append(
            rows.join(existing.select(*self.keys), list(self.keys), "left_anti")
        )


@dataclass(frozen=True)
class DailyTable(AppendOnlyTable):
    """A merge-on-read table of bars, partitioned by the UTC date of ``start_ts`` and upserted on ``keys``.

    Writes append without reading existing data; readers deduplicate to the latest version of each bar. Null keys
    compare as equal.

    Attributes:
        precedence: Columns whose highest values determine the latest version. Ties are broken by write order.
    """

    _: KW_ONLY
    partitions: Mapping[str, str] = field(
        default_factory=lambda: {"day": times.utc_date("start_ts")}
    )
    precedence: Sequence[str] = ()

    def read(self, **wanted: Collection[object]) -> DataFrame:
        """Read the latest version of each bar. Filters on the keys are still pushed down to the scan."""
        versions = self.read_batches(**wanted)
        if self.noted("writes") > 1:
            # Repartition first: empty bars compress so well that a single scan task could have millions to sort.
            versions = self._newest(
                repartition_by_hash(
                    versions, 0 if wanted else self.noted("rows"), *self.keys
                )
            )
        return versions.selectExpr(*self.columns)

    def upsert(self, rows: DataFrame, is_placed: bool = False) -> int:
        """Upsert the rows, which must have unique keys, and return the row count."""
        return self.append(rows, is_placed)

    def compact(self, **wanted: Collection[object]) -> int:
        """Rewrite the selected days into a few large files, superseding all earlier files for those days."""
        return self.upsert(self.read(**wanted))

    def superseded(self, **wanted: Collection[object]) -> DataFrame:
        """Return each ``file`` that contains only superseded bars, for the owner's retention policy to remove."""
        versions = self.read_batches(**wanted).withColumn("file", F.input_file_name())
        return versions.select("file").subtract(self._newest(versions).select("file"))

    def _newest(self, versions: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in versions.columns if name not in self.keys))
        latest = F.max_by(values, F.struct(*self.precedence, "batch_no")).alias(
            "newest"
        )
        return versions.groupBy(*self.keys).agg(latest).select(*self.keys, "newest.*")


@dataclass(frozen=True)
class SnapshotTable(Table):
    """A table that is fully replaced on every write. Each batch has its own directory, and readers use the latest."""

    def read(self) -> DataFrame:
        """Read the latest snapshot, or no rows if there is none."""
        last = self.last_batch()
        return self._read_folders(
            [self._folder_for(last)] if last.number else [], last
        ).drop("batch_no")

    def replace(self, rows: DataFrame, is_placed: bool = False, **metadata: Any) -> int:
        """Write the rows as a new snapshot and return the row count. They may be derived from the table itself.

        Set ``is_placed`` to skip rebalancing if an upstream shuffle already distributed the rows evenly.
        """
        return self._write(rows, is_placed, metadata)

    def superseded(self) -> list[str]:
        """Return the snapshot directories new readers no longer use, for the owner's retention policy to remove."""
        batch_folders = filesystem.glob(self.spark, f"{self.path}/batch=*")
        last = self.last_batch()
        return [
            folder
            for folder in batch_folders
            if int(folder.rpartition("=")[2]) < last.number
        ]

    def _folder_for(self, batch: Batch) -> str:
        return f"{self.path}/batch={batch.number}"


@cache
def _get_field_names(schema: str) -> tuple[str, ...]:
    return tuple(StructType.fromDDL(schema).fieldNames())


def _build_glob_alternation(values: Collection[object]) -> str:
    names = [_NULL_PARTITION if value is None else str(value) for value in values]
    return "{" + ",".join(names) + "}" if len(names) > 1 else names[0]
