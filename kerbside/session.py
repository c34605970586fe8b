"""Spark session helpers and checkpointing to a shared directory that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

BROADCAST_BYTES = 16 * 1024 * 1024
# The optimiser's default size estimate for a table without statistics.
UNKNOWN_SIZE_BYTES = 2**63 - 1

# These settings do not affect results; the library runs on any session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The feed compresses about 30x, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Recording the call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long-running streams would otherwise accumulate checkpointed intermediate results indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("kerbside").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None) or _get_local_dir(sc.master)
        )
    return sc.getCheckpointDir()


def _get_local_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="kerbside-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    return (
        checkpointed_df
        if estimate_size_bytes(checkpointed_df) <= UNKNOWN_SIZE_BYTES
        else _drop_size_estimate(checkpointed_df)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for ``rows``, in bytes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _drop_size_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Return the checkpointed DataFrame with its size estimate reset to unknown.

    A checkpoint inherits its plan's estimate, which for a join is the product of both sides. In iterative joins
    the estimate's digit count grows exponentially, until planning takes longer than execution.
    """
    spark = checkpointed_df.sparkSession
    java_rdd = checkpointed_df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            java_rdd, checkpointed_df._jdf.schema(), False
        ),
        spark,
    )


def checkpoint_with_total(rows: DataFrame, value_col: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and sum ``value_col`` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_dataframe(
        rows.observe(observation, F.sum(value_col.cast("long")).alias("total"))
    )
    return checkpointed_df, observation.get["total"] or 0


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and measure their JSON-serialised size in bytes in the same pass."""
    return checkpoint_with_total(rows, octet_length(to_json(struct(*rows.columns))))


def prepare_lookup(
    rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Prepare a lookup table with one row per key for a join whose keys may be skewed.

    The table is broadcast only if its measured size is at most ``broadcast_bytes``. A larger table is
    reshuffled from its checkpoint, giving a plan in which adaptive query execution can split skewed partitions.
    """
    checkpointed_df, size_bytes = checkpoint_with_size(rows)
    return (
        broadcast(checkpointed_df) if size_bytes <= broadcast_bytes else checkpointed_df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` for the duration of a ``with`` block. Streams started in the block retain them."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read files or a stream using ``read_fn`` with extra ``settings``, leaving the config of ``spark`` unchanged.

    A scan reads its config at execution time from the session that created it, so :func:`configured` would not
    affect it. Instead, the source is opened in a separate session and shared through a global temp view.
    """
    scan_session = spark.newSession()
    view_name = f"scan_{uuid.uuid4().hex}"
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    # Dropping a view uncaches equivalent plans, so make this plan unique with an always-true predicate.
    read_fn(scan_session).where(f"'{view_name}' IS NOT NULL").createGlobalTempView(
        view_name
    )
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
