"""Helpers for reading binary files from shared storage in blocks and writing them from Spark tasks."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.session import get_shuffle_partitions


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within that filesystem."""
    if path.startswith("file:"):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme, is_remote, rest = path.partition("://")
    if not is_remote:
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def task_file_name(suffix: str) -> str:
    """Return the name of the current task's single output file, which is stable across retries."""
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retry overwrites it, and a failed attempt leaves only a hidden temporary file."""
    fs, fs_path = resolve_filesystem(folder)
    fs.create_dir(fs_path)
    tmp_path = f"{fs_path}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(
        tmp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(tmp_path, f"{fs_path}/{name}")


def list_file_blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Split the files at ``path`` into byte ranges ``[start, end)``, partitioned across tasks.

    Each row includes the file's ``path`` and ``size``. Hidden and empty files are skipped.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    files = listing.select("path", F.col("length").alias("size")).where(
        F.col("size") > 0
    )
    starts = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_bytes)))
    )
    blocks = starts.withColumn("end", F.least(F.col("start") + block_bytes, "size"))
    return blocks.repartition(get_shuffle_partitions(spark), "path", "start")
