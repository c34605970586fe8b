"""Batch and streaming Parquet reads with an explicit schema."""

import math
import re
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import read_with_settings
from kerbside.sources.files import Folder

# Typical size of a row group, the smallest unit a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024

# The feed compresses about 30x. With Spark's default 128 MB splits, a task that sorts or caches would hold gigabytes.
SCAN_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 256 * 1024,
}


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or a folder read recursively. ``<column>=<value>`` folders become partition columns.

    ``files_per_batch`` limits the size of each micro-batch. Files are processed oldest first, which matches
    row order for the logs and history written by this library.

    Each task reads about 8 MB or one row group, regardless of the size of the source.
    """

    spark: SparkSession
    path: str
    schema: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all currently available rows as a batch DataFrame."""
        return read_with_settings(
            self.spark, _get_scan_settings(self.spark), self._open
        )

    def stream(self) -> DataFrame:
        """Stream the existing rows and, for a folder, rows from any files added later."""
        return read_with_settings(
            self.spark, _get_scan_settings(self.spark), self._open_stream
        )

    def read_for_parsing(self) -> DataFrame:
        """Read all rows, repartitioning across all cores if the scan would leave at least half of them idle.

        Parsing JSON costs far more than shuffling it. Large sources are never repartitioned.
        """
        cores = self.spark.sparkContext.defaultParallelism
        file_sizes = islice(Folder(self.spark, self.path).file_sizes(".parquet"), cores)
        estimated_tasks = sum(math.ceil(size / ROW_GROUP_BYTES) for size in file_sizes)
        return (
            self.read().repartition(cores)
            if 0 < estimated_tasks <= cores // 2
            else self.read()
        )

    def _open(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.schema).options(**self._options()).parquet(self.path)
        )

    def _open_stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(**self._options())
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming reader rejects a single file path but accepts a glob that matches it.
        is_file = Folder(self.spark, self.path).is_file()
        return reader.parquet(
            f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path
        )

    def _options(self) -> dict[str, bool]:
        return {
            "recursiveFileLookup": not Folder(self.spark, self.path).has_match("*=*")
        }


def _get_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's scan settings, capped at ``SCAN_LIMITS``."""
    return {
        name: str(min(limit, _parse_byte_size(spark.conf.get(name))))
        for name, limit in SCAN_LIMITS.items()
    }


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``16m`` or ``128MB``, to a number of bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
