"""File operations for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows of a hot key compress very well, so without a row limit a single small file, read by a single task,
# could hold billions of them.
MAX_ROWS_PER_FILE = 4_000_000
# Skip the unused _SUCCESS marker. Reads must fail on corrupt or missing files regardless of session settings.
WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def write_parquet(
    rows: DataFrame,
    folder: str,
    rows_per_file: int = MAX_ROWS_PER_FILE,
    partition_by: str | None = None,
) -> None:
    """Write ``rows`` as Parquet to a folder that must not exist yet."""
    writer = rows.write.options(
        maxRecordsPerFile=min(rows_per_file, MAX_ROWS_PER_FILE), **WRITE_OPTIONS
    )
    writer.parquet(folder, partitionBy=partition_by)


def get_scan_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files Spark listed when it opened ``df``."""
    return (
        df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .relation()
        .location()
        .sizeInBytes()
    )


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the name and size of each non-hidden entry, or an empty dict if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    entries = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        name: size for name, size in entries.items() if not name.startswith(("_", "."))
    }


def get_total_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the total size of all files under ``path``, or None if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve_path(spark, f"{folder}/_{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _resolve_path(spark, f"{folder}/{name}")[1]):
        raise OSError(f"could not create {folder}/{name}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or folder. Only use this on paths the caller created in the current run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")
    return fs.makeQualified(hadoop_path).toString()


def _create_unique_folder(spark: SparkSession, parent: str):
    fs, hadoop_path = _resolve_path(spark, f"{parent}/kinmart-{uuid.uuid4().hex}")
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create a new folder in {parent}")
    return fs, fs.makeQualified(hadoop_path)


def create_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a new folder in ``parent``. It is removed when the application ends."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a new folder in ``parent``. It is removed when the context exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)
