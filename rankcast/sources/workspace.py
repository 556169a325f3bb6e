"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``.

A result that is read more than once is written there as Parquet. That cuts its lineage, survives
the loss of executors, lets later passes read single columns, and tells the planner its true size,
so that it is broadcast only when it really is small.
"""

import io
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rankcast.errors import RankcastError
from rankcast.sources.files import StoragePath, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_shipped: set[str] = set()
_ship_lock = Lock()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when its scope or the application ends."""
    return f"{_scope.get() or _run_folder(spark, _shared_folder(spark))}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so they do not accumulate in long runs."""
    scope_dir = ManagedFolder(spark, scratch_path(spark, "scope"))
    token = _scope.set(str(scope_dir))
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back in ``spark`` (default: same session)."""
    spark = spark or rows.sparkSession
    return _written(rows, scratch_path(spark, "table"), spark)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it creates."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _written(build_df(), path, spark)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    Otherwise they remain until garbage collection, and a multi-step job needs disk for all of them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so they can import it without installing it."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped:
            return
        package = Path(__file__).parent.parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{_run_folder(spark, _shared_folder(spark))}/code-{uuid4().hex}.zip"
        StoragePath(spark, path).write(buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped.add(spark.sparkContext.applicationId)


def _written(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RankcastError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _run_folder(spark: SparkSession, shared: str) -> str:
    run_dir = ManagedFolder(spark, f"{shared}/rankcast-{uuid4().hex}")
    run_dir.remove_on_exit()
    return str(run_dir)
