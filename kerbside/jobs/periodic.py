"""Periodic jobs scheduled on the system clock: the TTL sweep and the board refresh."""

import logging
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from time import sleep

from pyspark.sql import DataFrame

from kerbside.feed.board import TRACKED_BOARD, BoardRules, build_live_board
from kerbside.functions.clock import utc_now
from kerbside.jobs.maintenance import archive_expired, sweep
from kerbside.model import LOCAL_ZONE, REFRESH_INTERVAL_SECONDS, SWEEP_INTERVAL_SECONDS
from kerbside.sources.arrivals import INSERTION_ORDER
from kerbside.sources.snapshots import SnapshotTable

MAX_FAILURES_IN_A_ROW = 5

logger = logging.getLogger(__name__)


def every(seconds: float, *, wait_first: bool) -> Iterator[datetime]:
    """Yield the current UTC time indefinitely, with a fixed delay between the end of one iteration and the next."""
    if not wait_first:
        yield utc_now()
    while True:
        sleep(seconds)
        yield utc_now()


def run_on_schedule(
    task: Callable[[datetime], None], run_times: Iterable[datetime]
) -> None:
    """Run ``task`` for each of ``run_times``, logging failures and retrying on the next run.

    The last error is raised after ``MAX_FAILURES_IN_A_ROW`` consecutive failures, or if the final run fails.
    """
    failures: list[Exception] = []
    for run_time in run_times:
        try:
            task(run_time)
            failures.clear()
        except Exception as error:
            logger.exception("The turn at %s failed", run_time)
            failures.append(error)
            if len(failures) == MAX_FAILURES_IN_A_ROW:
                break
    if failures:
        raise failures[-1]


def run_sweep_loop(
    table: SnapshotTable,
    archive: str | None = None,
    clock: str = LOCAL_ZONE,
    run_times: Iterable[datetime] | None = None,
) -> None:
    """Delete expired rows in a loop, waiting 300 seconds before each sweep, or at the given ``run_times``.

    If ``archive`` is set, the rows are archived there first.
    """

    def sweep_once(as_of: datetime) -> None:
        if archive:
            archive_expired(table, archive, as_of, clock)
        else:
            sweep(table, as_of, clock)

    run_on_schedule(
        sweep_once,
        (
            every(SWEEP_INTERVAL_SECONDS, wait_first=True)
            if run_times is None
            else run_times
        ),
    )


def run_refresh_loop(
    table: SnapshotTable,
    on_refresh: Callable[[DataFrame, datetime], None],
    rules: BoardRules = TRACKED_BOARD,
    run_times: Iterable[datetime] | None = None,
) -> None:
    """Call ``on_refresh`` with the live board every 15 seconds, or at the given ``run_times``.

    All lines in a refresh use the same table snapshot and the same as-of timestamp.
    """

    def refresh(as_of: datetime) -> None:
        on_refresh(build_live_board(table.read(), as_of, INSERTION_ORDER, rules), as_of)

    run_on_schedule(
        refresh,
        (
            every(REFRESH_INTERVAL_SECONDS, wait_first=False)
            if run_times is None
            else run_times
        ),
    )
