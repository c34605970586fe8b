"""Parquet tables with atomic commits.

Each change is written to a new folder and committed with a versioned JSON manifest listing the table's
folders. Readers use the latest manifest, so they never see a partial write, and a job that fails
before writing its manifest leaves the table unchanged.
"""

import json
import logging
import time
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when
from pyspark.sql.types import StructType

from kerbside.functions.clock import time_literal
from kerbside.sources.batch_log import Batch
from kerbside.sources.files import Folder

# When a day exceeds this many folders in one generation, they are compacted into one folder of the next generation.
MAX_FOLDERS_PER_DAY = 32

# Retention period for replaced folders, so that in-flight reads can finish.
GRACE_SECONDS = 3600

TableTransform = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and the timestamp column whose UTC date partitions it into ``<day_name>=<date>`` folders."""

    schema: str
    day_of: str | None = None
    day_name: str = "day"


@dataclass(frozen=True)
class Snapshot:
    """A table version, recording each folder's partition date and each writer's last committed batch."""

    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def folders_of(self, days: Collection[str] | None) -> list[str]:
        """Return the folders in the ``days`` partitions, or all folders if ``days`` is None."""
        return [
            name for name, day in self.folders.items() if days is None or day in days
        ]

    def crowded_folders(self, generation: int) -> list[str]:
        """Return the folders of ``generation`` in partitions where their count exceeds the compaction threshold."""
        folder_days = {
            name: day
            for name, day in self.folders.items()
            if name.startswith(_data_path_prefix(generation))
        }
        folder_counts = Counter(folder_days.values())
        return [
            name
            for name, day in folder_days.items()
            if folder_counts[day] > MAX_FOLDERS_PER_DAY
        ]

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has been committed."""
        return (
            batch is not None
            and batch.writer in self.batches
            and batch.number <= self.batches[batch.writer]
        )


class SnapshotTable:
    """A table that supports concurrent writers. Writes that specify a batch are idempotent."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(layout.schema)
        self._day_name = layout.day_name
        self._time = col(layout.day_of) if layout.day_of else lit(None)
        self._day = coalesce(self._time.cast("date").cast("string"), lit("none"))
        self._own_folders: set[str] = set()
        self._replaced_at: dict[str, float] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so an exponential search avoids listing them."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the ``days`` partitions."""
        return self._load(self.snapshot().folders_of(days))

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the date partitions that ``rows`` fall in, filtered to the time range of ``rows``."""
        days, min_time, max_time = self._extent_of(rows)
        if not days or min_time is None:
            return self._load([])
        return self.read(days).where(
            self._time.between(time_literal(min_time), time_literal(max_time))
        )

    def read_since(self, start: datetime) -> DataFrame:
        """Read the current rows with a timestamp at or after ``start``."""
        days = {
            day
            for day in self.snapshot().folders.values()
            if day >= start.date().isoformat()
        }
        return self.read(days).where(self._time >= time_literal(start))

    def days_of(self, rows: DataFrame) -> set[str]:
        """Return the dates of the existing partitions that ``rows`` fall in."""
        return set(self._extent_of(rows)[0])

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` to the table."""
        self.rewrite(lambda _: rows, days=(), batch=batch)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self.rewrite(lambda _: rows, batch=batch)

    def rewrite(
        self,
        transform: TableTransform,
        days: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the ``days`` partitions (all by default) using ``transform``. Other partitions are not rewritten.

        Concurrently appended rows are preserved. If another job rewrites the same folders, ``transform``
        is retried on that job's result.
        """
        while not (snapshot := self.snapshot()).holds(batch):
            replaced = snapshot.folders_of(days)
            if self._commit(
                self._write(transform(self._load(replaced))), set(replaced), batch
            ):
                break
        self._remove_own_replaced_folders()

    def compact(self, merge: TableTransform = lambda rows: rows) -> None:
        """Compact the small folders created by appends. Over n appends, a row is rewritten about log n times."""
        generation = 0
        while to_compact := self.snapshot().crowded_folders(generation):
            generation += 1
            self._commit(
                self._write(merge(self._load(to_compact)), generation),
                set(to_compact),
                batch=None,
            )
            self._remove_own_replaced_folders()

    def replaced_folders(self, grace_seconds: float = GRACE_SECONDS) -> list[str]:
        """Return the paths of folders that were replaced at least ``grace_seconds`` ago and still exist.

        They are safe to delete: no read started since then uses them, and none belongs to an in-progress write.
        """
        ever_referenced, live_at_cutoff, cutoff = (
            set(),
            set(),
            time.time() - grace_seconds,
        )
        for version in range(1, self.snapshot().version + 1):
            if self._folder.modified_at(_manifest_path(version)) > cutoff:
                break
            live_at_cutoff = self._version(version).folders.keys()
            ever_referenced |= live_at_cutoff
        return [
            self._folder.path_of(name)
            for name in sorted(ever_referenced - live_at_cutoff)
            if self._folder.exists(name)
        ]

    def _version(self, version: int) -> Snapshot:
        return (
            Snapshot(**json.loads(self._folder.read_text(_manifest_path(version))))
            if version
            else Snapshot()
        )

    def _extent_of(
        self, rows: DataFrame
    ) -> tuple[list[str], datetime | None, datetime | None]:
        """Return the existing partition dates that ``rows`` fall on, and the min and max timestamps of ``rows``.

        Skips the scan if the table has no partitions.
        """
        days = sorted(set(self.snapshot().folders.values()))
        if not days:
            return [], None, None
        matching_days = collect_set(when(self._day.isin(days), self._day))
        return tuple(
            rows.agg(matching_days, F.min(self._time), F.max(self._time)).first()
        )

    def _load(self, folders: list[str]) -> DataFrame:
        rows = self.spark.read.schema(self._schema).parquet(
            *map(self._folder.path_of, folders)
        )
        # limit(0) lets the optimiser eliminate joins against an empty table.
        return rows if folders else rows.limit(0)

    def _write(self, rows: DataFrame, generation: int = 0) -> dict[str, str]:
        """Stage ``rows`` in uncommitted folders and return the partition date of each new folder."""
        name = _data_path_prefix(generation) + uuid.uuid4().hex
        rows_with_day = rows.select(
            *self._schema.names, self._day.alias(self._day_name)
        )
        rows_with_day.write.partitionBy(self._day_name).parquet(
            self._folder.path_of(name)
        )
        self._own_folders.add(name)
        return {
            f"{name}/{subdir}": subdir.partition("=")[2]
            for subdir in self._folder.subfolders(name)
            if "=" in subdir
        }

    def _commit(
        self, added: dict[str, str], replaced: set[str], batch: Batch | None
    ) -> bool:
        """Commit the next version. Return False if another job replaced the same folders or committed the batch."""
        while True:
            current = self.snapshot()
            if current.holds(batch) or not replaced <= current.folders.keys():
                return False
            retained = {
                name: day
                for name, day in current.folders.items()
                if name not in replaced
            }
            batches = (
                {**current.batches, batch.writer: batch.number}
                if batch
                else current.batches
            )
            updated = Snapshot(current.version + 1, retained | added, batches)
            if self._folder.write_once(
                _manifest_path(updated.version), json.dumps(asdict(updated))
            ):
                logger.info(
                    "%s is at version %d, with %d folders",
                    self._folder.path,
                    updated.version,
                    len(updated.folders),
                )
                return True

    def _remove_own_replaced_folders(self) -> None:
        """Delete unreferenced folders after the grace period. Only folders written by this instance are deleted."""
        referenced = {name.rpartition("/")[0] for name in self.snapshot().folders}
        now = time.monotonic()
        for name in self._own_folders - referenced:
            if now - self._replaced_at.setdefault(name, now) >= GRACE_SECONDS:
                self._folder.remove(name)
                self._own_folders.remove(name)
                del self._replaced_at[name]


def _data_path_prefix(generation: int) -> str:
    return f"data/{generation}-"


def _manifest_path(version: int) -> str:
    return f"versions/{version:010d}.json"


class MergeOnReadTable:
    """A keyed table whose upsert cost scales with the incoming rows rather than the table size.

    New rows are appended, and ``merge`` combines them with existing rows on read or during compaction.
    ``merge`` must give the same result regardless of how the rows are batched.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, merge: TableTransform
    ):
        self._table = SnapshotTable(spark, path, layout)
        self._merge = merge

    def upsert(self, merged_rows: DataFrame, batch: Batch) -> None:
        """Upsert rows that have already been merged within their batch."""
        self._table.append(merged_rows, batch)
        self._table.compact(self._merge)

    def holds(self, batch: Batch) -> bool:
        """Return whether ``batch`` has been committed."""
        return self._table.snapshot().holds(batch)

    def read(
        self, read_fn: Callable[[SnapshotTable], DataFrame] = SnapshotTable.read
    ) -> DataFrame:
        """Return the merged rows. ``read_fn`` selects which unmerged rows to read, all by default."""
        rows = read_fn(self._table)
        return self._merge(rows) if self._table.snapshot().version > 1 else rows
