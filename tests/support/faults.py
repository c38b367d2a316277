"""Fault injection for simulating a job failure mid-write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stopped_while_writing(
    target: str, writes_before: int = 0, kind: str = "parquet"
) -> Iterator[None]:
    """Fail a write in format ``kind`` to a path containing ``target`` and expect the job to raise.

    The failed write leaves its data files behind without a ``_SUCCESS`` marker.
    """
    original_write = getattr(DataFrameWriter, kind)
    remaining_writes = iter(range(writes_before, -1, -1))

    def write_and_maybe_fail(
        writer: DataFrameWriter, path: str, *args, **kwargs
    ) -> None:
        original_write(writer, path, *args, **kwargs)
        if target in path and next(remaining_writes, None) == 0:
            Path(path, "_SUCCESS").unlink()
            raise RuntimeError("stopped on purpose")

    with patch.object(DataFrameWriter, kind, write_and_maybe_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
