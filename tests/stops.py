"""Fault injection helpers that fail a job after a given write, or when it opens a file it should skip."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from fleetlens import Table


@contextmanager
def stopped_after(writes: int) -> Iterator[None]:
    """Inject a failure right after the `writes`-th table write commits, and assert that the block raises it."""
    write_counter = count(1)

    def inject_failure(write: Callable) -> Callable:
        def wrapper(*args, **kwargs) -> None:
            write(*args, **kwargs)
            if next(write_counter) == writes:
                raise InterruptedError("stopped by the test")

        return wrapper

    patcher = patch.multiple(
        Table,
        commit=inject_failure(Table.commit),
        append_new=inject_failure(Table.append_new),
    )
    with patcher, pytest.raises(Exception, match="stopped by the test"):
        yield


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with junk bytes, preserving size and timestamps so that a job fails only if it opens one."""
    for file in (files := list(files)):
        original_stat = file.stat()
        file.write_bytes(b"x" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert files
