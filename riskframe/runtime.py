"""Spark session utilities for configuration, shared storage, checkpoints and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from types import SimpleNamespace
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same stages, so let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20
_SMALL_SPLIT_BYTES = 16 << 20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. Any other session is also supported."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("riskframe").config(map=config).getOrCreate()


@contextmanager
def preferring(
    spark: SparkSession, setting: str, value: int, default: str
) -> Iterator[None]:
    """Temporarily override a Spark setting if it is still at its ``default``.

    The override is session-wide, as Spark has no narrower scope. A non-default value set by the
    user is preserved. The override is reference-counted and unset when the last context exits.
    """
    # Store the state on the session, because this module's globals may be pickled into tasks.
    initial_state = SimpleNamespace(lock=threading.Lock(), running=0)
    state = vars(spark).setdefault(f"_riskframe_{setting}", initial_state)
    with state.lock:
        should_override = (
            state.running > 0 or spark.conf.get(setting, default) == default
        )
        if should_override:
            spark.conf.set(setting, value)
            state.running += 1
    try:
        yield
    finally:
        if should_override:
            with state.lock:
                state.running -= 1
                if not state.running:
                    spark.conf.unset(setting)


def without_arrow_byte_limit(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python by row count only.

    To enforce a byte limit, Spark recomputes all column sizes after every row, which costs more
    than converting a row of features. It skips this check when the limit is ``Int.MaxValue``.
    """
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 0:
        return nullcontext()
    return preferring(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", 2**31 - 1, "67108864b"
    )


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the maximum partition size of file scans.

    Use this for steps that write more data than they read. A checkpoint is read back with the
    partitions it was written with, so this scan also sets the task size of every later pass.
    """
    return preferring(
        spark, "spark.sql.files.maxPartitionBytes", _SMALL_SPLIT_BYTES, "134217728b"
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskframe-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive work. Large scans are not shuffled."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    paths = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(paths) < parallelism:
        return df
    total_bytes = sum(files.size_in_bytes(spark, unquote(path)) for path in paths)
    return (
        df.repartition(parallelism)
        if total_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records, such as a model or a log entry."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
