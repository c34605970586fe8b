"""Helpers for running NumPy code on texts in Spark tasks, in size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.worker_memory import task_memory
from kerbside.session import get_shared_dir, get_shuffle_partitions
from kerbside.sources.files import Folder

# Target amount of text a task processes at once. A larger text gets its own slice.
SLICE_BYTES = 4 * 1024 * 1024

Batches = Iterator[pa.RecordBatch]
# Maps the batches of a partition or group to output batches, each with one array or list per column.
BatchTransform = Callable[[Batches], Iterator[Sequence]]

_ARCHIVE = "kerbside-workers.zip"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors via the shared directory. Subsequent calls are no-ops."""
    folder = Folder(spark, get_shared_dir(spark))
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    # If the package was submitted as an archive, no files are found here, but the executors already have it.
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder.write_once(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path_of(_ARCHIVE))


def split_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split items into (start, end) ranges that hold a single item or total at most twice ``target_size``."""
    is_large = sizes > target_size
    is_first = (np.diff(np.cumsum(sizes) // target_size, prepend=-1) > 0) | np.roll(
        is_large, 1
    )
    return list(pairwise([*np.flatnonzero(is_first).tolist(), len(sizes)]))


def iter_text_slices(
    batches: Batches, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices of about ``SLICE_BYTES``, each with its UTF-8 encoded texts. Null texts are treated as empty."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_size(sizes, SLICE_BYTES):
            batch_slice = batch.slice(start, end - start)
            yield batch_slice, _as_utf8(batch_slice[column])


def to_column_batches(rows: Iterator[tuple], batch_size: int) -> Iterator[Sequence]:
    """Convert ``rows`` to columnar batches of up to ``batch_size``, the output format of :data:`BatchTransform`."""
    while batch := list(islice(rows, batch_size)):
        yield list(zip(*batch, strict=True))


def map_partitions(
    rows: DataFrame, compute: BatchTransform, schema: str | StructType
) -> DataFrame:
    """Apply ``compute`` to the batches of each partition."""
    # mapInArrow would interpret a dot in a column name as struct field access.
    sanitized_df = rows.toDF(
        *(
            name if name.isidentifier() else f"{i}"
            for i, name in enumerate(rows.columns)
        )
    )
    return sanitized_df.mapInArrow(
        _wrap_for_executors(rows.sparkSession, compute, schema), schema
    )


def map_groups(
    rows: DataFrame, keys: Sequence[str], compute: BatchTransform, schema: str
) -> DataFrame:
    """Group ``rows`` by ``keys`` and apply ``compute`` to the batches of each group."""
    return rows.groupBy(*keys).applyInArrow(
        _wrap_for_executors(rows.sparkSession, compute, schema), schema
    )


def map_groups_in_turn(
    rows: DataFrame,
    keys: Sequence[str],
    turn: Column,
    compute: BatchTransform,
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but assign groups to partitions round-robin by the index ``turn``.

    Hash partitioning would cause skew, giving some tasks several large groups and others none.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned_df = rows.withColumn(
        "task", pmod(turn, lit(n_partitions)).cast("int")
    ).repartitionById(n_partitions, "task")
    return map_groups(partitioned_df, ["task", *keys], compute, schema)


def add_columns_from_texts(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of texts, without a shuffle."""
    added_schema = StructType.fromDDL(schema)
    input_df = docs.drop(*added_schema.names).withColumns(
        {name: col(name).cast("string") for name in columns}
    )

    def append_columns(batches: Batches) -> Iterator[Sequence]:
        for batch, texts in iter_text_slices(batches, columns[0]):
            yield *batch.columns, *compute(
                texts, *(_as_utf8(batch[name]) for name in columns[1:])
            )

    return map_partitions(
        input_df, append_columns, StructType([*input_df.schema, *added_schema])
    )


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def _as_utf8(texts: pa.Array) -> list[bytes]:
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def _wrap_for_executors(
    spark: SparkSession, compute: BatchTransform, schema: str | StructType
) -> Callable[[Batches], Batches]:
    ship_library(spark)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def run(batches: Batches) -> Batches:
        with task_memory():
            yield from (
                pa.record_batch(list(columns), schema=arrow_schema)
                for columns in compute(batches)
            )

    return run
