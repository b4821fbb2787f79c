"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kinmart.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinmart-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.create_application_folder(
            spark, get_checkpoint_folder(spark)
        )
    return _application_folders[cache_key]


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage. By default, its contents are kept until the application ends."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Scope this thread's scratch paths to a ``with`` block, so that long-running jobs don't accumulate files."""
    with files.temporary_folder(spark, _get_application_folder(spark)) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space as Parquet and return a DataFrame that reads it back.

    Besides truncating the lineage, this enables column pruning on later reads and gives Spark the accurate
    size statistics it needs to choose a join strategy.
    """
    spark = rows.sparkSession
    path = new_path(spark, "step")
    files.write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and the row order within each partition."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    return rows.checkpoint()
