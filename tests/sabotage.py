"""Fault injection helpers for testing file skipping and crash recovery."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swapbars.sources.batches import BatchLog
from swapbars.sources.tables import Table


def list_data_files(folder: str | Path) -> set[Path]:
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


def count_rows(files: Collection[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@contextmanager
def unreadable(files: Collection[Path]) -> Iterator[None]:
    """Corrupt the files for the duration of the ``with`` block, so that a job fails if it opens one."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"unreadable")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@contextmanager
def dying_before_finish(table: Table, after: int = 0) -> Iterator[None]:
    """Let ``after`` batches of the table commit, then inject and expect a crash between the next write and its commit."""
    original_finish = BatchLog._finish
    allowed_commits = iter(range(after))

    def finish_or_fail(log: BatchLog, batch) -> None:
        if log.folder == table.log.folder and next(allowed_commits, None) is None:
            raise InterruptedError
        original_finish(log, batch)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "_finish", finish_or_fail)
        yield
