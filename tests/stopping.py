"""Fault injection helpers that crash a job after any given write to test recovery on restart."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from hailgrid.storage import StoragePath
from tests.samples import list_data_files, count_parquet_rows


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@dataclass
class WriteProgress:
    """How many writes a job has completed, and whether a crash was injected."""

    writes: int = 0
    stopped: bool = False


@contextmanager
def stopped_after(writes: int) -> Iterator[WriteProgress]:
    """Abort the block if its total number of Parquet writes and file moves reaches ``writes``."""
    progress = WriteProgress()

    def with_crash_injection(write_fn: Callable) -> Callable:
        def write_and_count(*args, **kwargs) -> None:
            write_fn(*args, **kwargs)
            progress.writes += 1
            if progress.writes == writes:
                progress.stopped = True
                raise SimulatedCrash

        return write_and_count

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", with_crash_injection(DataFrameWriter.parquet)
        )
        patch.setattr(StoragePath, "move_to", with_crash_injection(StoragePath.move_to))
        try:
            yield progress
        except (SimulatedCrash, StreamingQueryException):
            if not progress.stopped:
                raise


@contextmanager
def written_rows() -> Iterator[list[int]]:
    """Record the row count of each Parquet write in the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_rows(writer: DataFrameWriter, path: str) -> None:
        existing_files = set(list_data_files(path))
        original_write(writer, path)
        row_counts.append(
            count_parquet_rows(set(list_data_files(path)) - existing_files)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_count_rows)
        yield row_counts
