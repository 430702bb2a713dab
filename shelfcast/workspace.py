"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is stored there outlives the executor that computed it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/shelfcast/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder under the shared folder and delete it on exit."""
    path = new_run_folder(spark, "scratch")
    with Folder(spark, path).temporarily():
        yield path


def new_table_name() -> str:
    """Return a sales table name in a unique namespace."""
    return f"shelfcast_{uuid.uuid4().hex}.sales"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and return the checkpointed DataFrame."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, parent_folder: str | None = None) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so the optimizer has accurate size statistics.

    A checkpoint inherits the size estimate of its source plan. In iterative joins those estimates multiply
    until query planning stalls. The table is written under ``parent_folder`` if given, or else the shared folder.
    """
    folder = (
        f"{parent_folder}/{uuid.uuid4().hex}"
        if parent_folder
        else new_run_folder(rows.sparkSession, "stash")
    )
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
