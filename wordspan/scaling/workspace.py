"""Checkpointing and staging of intermediate results on shared storage, so they survive executor loss."""

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wordspan.sources.filesystem import ManagedDirectories
from wordspan.sources.tables import write_table

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "WORDSPAN_WORK_DIR"

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers and their input buffers retain the memory allocated for the largest batch they have processed.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_owned_dirs = ManagedDirectories()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Per session: the number of threads currently staging, and the config keys set by the first of them.
_staging_state: dict[SparkSession, tuple[int, list[str]]] = {}
_staging_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A session without separate executors may name one in the environment variable ``WORDSPAN_WORK_DIR`` instead.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_checkpoint_dir
    if not shared_dir and sc.master.partition("[")[0] == "local":
        shared_dir = os.environ.get(WORK_DIR_ENV_VAR)
    if not shared_dir:
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
        )
    if not current_checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/wordspan-{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame and return a reliable checkpoint of it."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but backed by a compressed Parquet table.

    A checkpoint inherits its plan's size estimate, which grows without bound across iterative joins. A written
    table has accurate size statistics, so Spark picks the right join strategy in every iteration. Nothing depends
    on the upstream shuffles, so Spark can clean them up immediately and a loop retains only one iteration's worth.
    """
    path = new_temp_path(frame.sparkSession, "stage")
    with _apply_staging_settings(frame.sparkSession):
        staged = write_table(frame, path, compression="zstd")
    _owned_dirs.add(path)
    _staged_paths[staged] = path
    return staged


def release(*frames: DataFrame) -> None:
    """Delete the tables behind :func:`stage` results that will not be read again. Other DataFrames are ignored."""
    for frame in frames:
        if frame in _staged_paths:
            _owned_dirs.remove_among(frame.sparkSession, [_staged_paths.pop(frame)])


@contextmanager
def _apply_staging_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the staging settings not already set on the session, and unset them when the last staging thread exits."""
    with _staging_lock:
        active_threads, applied_keys = _staging_state.get(spark, (0, []))
        if not active_threads:
            applied_keys = [
                key for key in _STAGING_CONF if spark.conf.get(key, None) is None
            ]
            for key in applied_keys:
                spark.conf.set(key, _STAGING_CONF[key])
        _staging_state[spark] = active_threads + 1, applied_keys
    try:
        yield
    finally:
        with _staging_lock:
            active_threads, _ = _staging_state.pop(spark)
            if active_threads > 1:
                _staging_state[spark] = active_threads - 1, applied_keys
            else:
                for key in applied_keys:
                    spark.conf.unset(key)
