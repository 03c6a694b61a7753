"""Where jobs keep durable state: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared, reliable folder; jobs
that need scratch or progress state place it there unless the caller passes
an explicit location.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: Folders that this process made, and those of them that the running job needs no longer than itself.
_made: set[str] = set()
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When ``spark.checkpoint.dir`` is unset, a folder under the catalog's
    warehouse is used and a warning names the setting: the default warehouse is
    a local folder, which other machines cannot see.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        logging.getLogger(__name__).warning(
            "spark.checkpoint.dir is not set; keeping intermediate results under %s", warehouse)
        sc.setCheckpointDir(f"{warehouse}/_sentinela_checkpoints")
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    folder = f"{checkpoint_root(spark)}/sentinela/{purpose}/{uuid.uuid4().hex}"
    _made.add(folder)
    return folder


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A folder for what only the result's computation reads; ``scratch_deleted`` removes it."""
    folder = fresh_dir(spark, purpose)
    if (held := _scratch.get()) is not None:
        held.append(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that ``fresh_dir`` named in this process; any other is refused."""
    if folder not in _made:
        raise ValueError(f"not a folder of this run: {folder}")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _made.remove(folder)


@contextmanager
def scratch_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete at the end of the block, also after a failure, what jobs inside it stored for themselves.

    DataFrames are computed when they are written, so write results inside the
    block.  Without such a block these folders stay.
    """
    outer = _scratch.set([])
    try:
        yield
    finally:
        folders = _scratch.get()
        _scratch.reset(outer)
        for folder in folders:
            discard(spark, folder)


def materialize(df, purpose: str):
    """Compute ``df`` once and cut its lineage at the session's checkpoint folder.

    An eager reliable ``checkpoint()`` alone computes its input twice (once to
    count, once to write the files); persisting first lets the write read the
    cached blocks, and the cache is released once the files exist.  A lost
    executor then recomputes nothing upstream of this point.  ``purpose``
    names the step for logs.
    """
    from pyspark import StorageLevel
    checkpoint_root(df.sparkSession)
    df.sparkSession.sparkContext.setJobDescription(f"sentinela: {purpose}")
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
        df.sparkSession.sparkContext.setJobDescription(None)
