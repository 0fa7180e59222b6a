"""Fault injection helpers: fail a job just before it commits, or corrupt files it must not read."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barlake.sources import folders, keyed_table

INTERRUPT_MESSAGE = "stopped for the test"


@contextmanager
def stop_before_commit(table: str = "") -> Iterator[None]:
    """Fail commits to keyed tables whose path ends in ``table``, and expect the block to raise."""

    def create_marker_or_fail(spark, path):
        if f"{table}/_commits/" in path:
            raise OSError(INTERRUPT_MESSAGE)
        folders.create_marker(spark, path)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=INTERRUPT_MESSAGE
    ):
        monkeypatch.setattr(keyed_table, "create_marker", create_marker_or_fail)
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Zero out the files so that reading them fails within the block. Requires at least one."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def list_other_shard_files(root_dir: Path, symbol: str) -> list[Path]:
    """List the keyed table files under ``root_dir`` that are outside the symbol's shard."""
    files = list(root_dir.rglob("key_shard=*/*.parquet"))
    symbol_shards = {
        f.parent.name
        for f in files
        if symbol in pq.ParquetFile(f).read()["symbol"].to_pylist()
    }
    assert len(symbol_shards) == 1
    return [file for file in files if file.parent.name not in symbol_shards]
