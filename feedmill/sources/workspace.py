"""Working folders on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from feedmill.sources.filesystem import delete_owned_folder, make_folder, qualify_path
from feedmill.sources.parquet import store, store_with_metrics

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_work_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A path that nothing uses yet, under the folder that the session names in ``spark.checkpoint.dir``."""
    folder = qualify_path(
        spark, f"{_get_checkpoint_dir(spark)}/feedmill-{purpose}-{uuid.uuid4().hex}"
    )
    if (scoped_folders := _scoped_work_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a working folder and read them back. This truncates lineage and gives Spark size statistics."""
    return store(rows, work_folder(rows.sparkSession, purpose))


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also collect aggregate metrics during the write."""
    return store_with_metrics(
        rows, work_folder(rows.sparkSession, purpose), **aggregates
    )


@contextmanager
def working_data(spark: SparkSession) -> Iterator[None]:
    """On exit, including on failure, delete only the working folders that this thread created inside the block.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    scoped_folders: list[str] = []
    token = _scoped_work_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_work_folders.reset(token)
        for folder in scoped_folders:
            delete_owned_folder(spark, folder)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new, empty working folder and delete it on exit, including on failure."""
    folder = work_folder(spark, purpose)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        delete_owned_folder(spark, folder)


@contextmanager
def result_only(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like :func:`working_data`, but yield a function that writes a single result table, which is kept on exit."""
    folder = work_folder(spark, purpose)
    with working_data(spark):
        yield lambda rows: store(rows, folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedmill-"))
    return sc.getCheckpointDir()
