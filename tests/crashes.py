"""Fault injection helpers for crash recovery tests."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from kerbside.sources.batch_log import BatchLog
from kerbside.sources.files import Folder
from kerbside.sources.snapshots import SnapshotTable
from kerbside.streaming.run import StreamRun

CRASH_MESSAGE = "simulated crash"


def crash(*_: object) -> None:
    """Raise a simulated crash, ignoring any arguments."""
    raise RuntimeError(CRASH_MESSAGE)


@contextmanager
def after_write(number: int) -> Iterator[None]:
    """Crash the job in the ``with`` block right after write ``number`` (1-based), counted across tables and logs."""
    write_counter = count(1)

    def inject_crash(write_fn: Callable) -> Callable:
        def wrapper(*args: object, **kwargs: object) -> object:
            result = write_fn(*args, **kwargs)
            return crash() if next(write_counter) == number else result

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        patch.setattr(BatchLog, "append", inject_crash(BatchLog.append))
        patch.setattr(SnapshotTable, "rewrite", inject_crash(SnapshotTable.rewrite))
        yield


@contextmanager
def at_rename(number: int) -> Iterator[None]:
    """Crash the job in the ``with`` block after its files are written, just before rename ``number`` (1-based)."""
    rename_counter = count(1)
    original_rename = Folder.rename

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        patch.setattr(
            Folder,
            "rename",
            lambda *args: (
                crash() if next(rename_counter) == number else original_rename(*args)
            ),
        )
        yield


@contextmanager
def after_batch() -> Iterator[None]:
    """Crash the stream in the ``with`` block after all of a batch's writes, before Spark commits the batch."""
    original_for_each_batch = StreamRun.for_each_batch

    def for_each_batch_with_crash(run, stream, batch_fn, *args, **kwargs):
        return original_for_each_batch(
            run, stream, lambda df, batch: crash(batch_fn(df, batch)), *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=CRASH_MESSAGE
    ):
        patch.setattr(StreamRun, "for_each_batch", for_each_batch_with_crash)
        yield
