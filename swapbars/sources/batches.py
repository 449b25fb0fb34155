"""A commit log that numbers the writes to a table and distinguishes committed batches from abandoned ones."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swapbars import filesystem

_BATCHES_PER_FOLDER = 500


@dataclass(frozen=True)
class Batch:
    """A single write to a table. The default instance means that nothing has been committed.

    Attributes:
        abandoned: The numbers of earlier batches that were never committed.
        notes: Metadata such as counts and watermarks. Each value carries over to later batches until overwritten.
    """

    number: int = 0
    abandoned: Sequence[int] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def shows(self) -> str:
        """SQL predicate for rows whose ``batch_no`` is that of this batch or of an earlier committed one."""
        return f"batch_no <= {self.number} AND batch_no NOT IN ({', '.join(map(str, [0, *self.abandoned]))})"


@dataclass(frozen=True)
class BatchLog:
    """A commit log folder with an empty ``N.begun`` marker for each batch, and ``N.json`` once it is committed.

    Only the latest files are needed, and they are stored in small subfolders, so old batches add no overhead.
    """

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether any batch was ever started."""
        return filesystem.exists(self.spark, self.folder)

    def last(self) -> Batch:
        """Return the latest committed batch."""
        commit_file = self._newest("json")
        return (
            Batch(**json.loads(filesystem.read_text(self.spark, commit_file)))
            if commit_file
            else Batch()
        )

    @contextmanager
    def new_batch(self, metadata: Mapping[str, Any]) -> Iterator[Batch]:
        """Start a batch and commit it if the block exits without error. The block may update its ``notes``."""
        batch = self._next(metadata)
        filesystem.write_text_atomic(self.spark, self._file(batch.number, "begun"))
        yield batch
        self._finish(batch)

    def note(self, **metadata: Any) -> None:
        """Commit a metadata-only batch."""
        self._finish(self._next(metadata))

    def read(self, notes_schema: str, after: int = 0) -> DataFrame:
        """Return a row per committed batch numbered above ``after``, with ``batch_no`` and the ``notes_schema`` fields."""
        first_folder = self._file(after + 1, "json").split("/")[-2]
        folders = [
            folder
            for folder in filesystem.glob(self.spark, f"{self.folder}/*")
            if folder.rpartition("/")[2] >= first_folder
        ]
        reader = self.spark.read.schema(
            f"number BIGINT, notes STRUCT<{notes_schema}>"
        ).option("pathGlobFilter", "*.json")
        return (
            reader.json(folders)
            .filter(f"number > {after}")
            .selectExpr("number AS batch_no", "notes.*")
        )

    def _next(self, metadata: Mapping[str, Any]) -> Batch:
        last_batch = self.last()
        start_marker = self._newest("begun") or "0"
        number = (
            max(
                last_batch.number,
                int(start_marker.rpartition("/")[2].partition(".")[0]),
            )
            + 1
        )
        return Batch(
            number,
            [*last_batch.abandoned, *range(last_batch.number + 1, number)],
            {**last_batch.notes, **metadata},
        )

    def _finish(self, batch: Batch) -> None:
        filesystem.write_text_atomic(
            self.spark, self._file(batch.number, "json"), json.dumps(asdict(batch))
        )

    def _file(self, number: int, state: str) -> str:
        return (
            f"{self.folder}/{number // _BATCHES_PER_FOLDER:07d}/{number:010d}.{state}"
        )

    def _newest(self, state: str) -> str | None:
        folders = filesystem.glob_reversed(self.spark, f"{self.folder}/*")
        return next(
            (
                file
                for folder in folders
                for file in filesystem.glob_reversed(self.spark, f"{folder}/*.{state}")
            ),
            None,
        )
