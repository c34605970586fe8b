"""Idempotent, append-only output for jobs that may retry a batch after a failure."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.sources.files import Folder


class Batch(NamedTuple):
    """Identifies a writer's batch. Numbers increase monotonically, and a retry reuses the same number."""

    writer: str
    number: int

    @classmethod
    def unique(cls, prefix: str) -> "Batch":
        """Create a batch with a unique writer ID, so that it is not treated as a retry of another batch."""
        return cls(f"{prefix}-{uuid.uuid4().hex}", 0)

    @property
    def name(self) -> str:
        """The name of the batch's directory."""
        return f"{self.writer}-{self.number:010d}"


class BatchLog:
    """A directory with one Parquet subdirectory per batch, each committed atomically and exactly once.

    A stream reading the directory receives the files in batch and partition order.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema)

    def holds(self, batch: Batch) -> bool:
        """Return whether ``batch`` has been committed."""
        return self._folder.exists(batch.name)

    def append(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Write ``df`` as ``batch`` unless it is already committed, and return the committed rows."""
        if not self.holds(batch):
            self._publish(self._draft(df), batch.name)
        return self._spark.read.schema(self._schema).parquet(
            self._folder.path_of(batch.name)
        )

    def append_by(self, partition_col: str, df: DataFrame, batch: Batch) -> None:
        """Write ``df`` as ``batch`` to one log per partition, each in a ``<partition_col>=<value>`` subdirectory.

        Each partition is committed separately and can be read independently. A retry commits only the missing ones.
        """
        staging_dir = self._draft(df, partition_col)
        for partition_dir in self._folder.subfolders(staging_dir):
            if not self._folder.exists(f"{partition_dir}/{batch.name}"):
                self._folder.create(partition_dir)
                self._publish(
                    f"{staging_dir}/{partition_dir}", f"{partition_dir}/{batch.name}"
                )
        self._folder.remove(staging_dir)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", not self._folder.has_match("*=*")
        )
        return (
            reader.parquet(self._folder.path)
            if self._folder.exists()
            else reader.parquet()
        )

    def _draft(self, df: DataFrame, *partition_by: str) -> str:
        # Spark's readers skip names that start with an underscore.
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        df.select(self._schema.names).write.partitionBy(*partition_by).parquet(
            self._folder.path_of(staging_dir)
        )
        return staging_dir

    def _publish(self, staging_dir: str, target_dir: str) -> None:
        self._folder.date_in_name_order(f"{staging_dir}/part-*")
        self._folder.rename(staging_dir, target_dir)
