"""Versioned Parquet tables that support overwrite, append and upsert with concurrent readers.

Overwriting a Parquet directory empties it first, so a failed job would destroy state that cannot be rebuilt, such as
the id registry. Instead, each write is a plain Spark job into a new directory (``stored_version=7``) and becomes visible
only once a commit manifest (``stored_version=7.json``) references it. A single writer per table is assumed.

Updates are copy-on-write: affected partitions are rewritten, and the new manifest references the rest unchanged. Spark
can therefore discover and prune partitions as usual, and no merge-on-read is needed.
"""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinmart.operators.bloom import split_by_possible_match
from kinmart.operators.rows import anti_join
from kinmart.operators.skew import is_small
from kinmart.sources import files
from kinmart.sources.buckets import read_buckets, write_buckets
from kinmart.sources.files import MAX_ROWS_PER_FILE
from kinmart.sources.layouts import PARTITION_COLUMN, Layout
from kinmart.sources.scratch import materialize

log = logging.getLogger(__name__)

_VERSION_COLUMN = "stored_version"
_VERSION_ENTRY_PATTERN = re.compile(rf"{_VERSION_COLUMN}=(\d+)(\.json)?")
# Compaction threshold: this many files per partition, plus one for each full file's worth of bytes.
_FILES_PER_PARTITION = 8
_FULL_FILE_BYTES = 32 * 1024 * 1024
# Directories and manifests created by this process, keyed by table path. Cleanup never deletes any others.
_made: dict[str, set[str]] = defaultdict(set)


class CorruptTableError(RuntimeError):
    """Raised when a stored table exists but does not match its committed state."""


@dataclass(frozen=True)
class _CommitManifest:
    """Metadata for one table version, including its data directories and their sizes in bytes."""

    schema: dict
    layout: Layout
    folders: dict[str, int]
    label: str | None

    def columns(self) -> StructType:
        return StructType.fromJson(self.schema).toNullable()


class StoredTable:
    """A versioned Parquet table stored in its own directory.

    A write may carry a ``label``, such as a run name or batch id. Repeating the latest labelled write is a no-op,
    which makes restarts idempotent. A ``layout`` takes effect on a full rewrite and is persisted with the table.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout | None = None):
        self.spark = spark
        self.path = path
        self.layout = layout

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._marker() is not None

    def label(self) -> str | None:
        """Return the label of the latest commit."""
        manifest = self._marker()
        return manifest.label if manifest else None

    def folders(self) -> list[str]:
        """Return the current version's data directories. All others belong to older versions or uncommitted writes."""
        manifest = self._marker()
        return [f"{self.path}/{name}" for name in manifest.folders] if manifest else []

    def read(
        self, default: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or return ``default`` if the table is missing. Later writes don't affect it.

        If ``near`` is given, dynamic partition pruning limits the scan to the partitions that its rows map to.
        """
        manifest = self._marker(required=default is None)
        if manifest is None:
            return default
        df = self._scan(manifest)
        if near is not None and manifest.layout.rule:
            # At most one row per partition. Dynamic partition pruning requires a filter on this side of the join.
            partitions_df = _count_rows_per_partition(near, manifest).where(
                F.col("count") > 0
            )
            df = df.join(F.broadcast(partitions_df), PARTITION_COLUMN, "left_semi")
        return df.drop(PARTITION_COLUMN)

    def between(
        self,
        time_column: str,
        since: date | str | None = None,
        until: date | str | None = None,
    ) -> DataFrame:
        """Read rows where ``since <= time_column < until``, pruning partitions if partitioned by that column."""
        manifest = self._marker(required=True)
        df, layout = self._scan(manifest), manifest.layout
        if since is not None:
            lower_bound = f"TIMESTAMP_NTZ '{since}'"
            df = df.where(F.col(time_column) >= F.expr(lower_bound))
            df = (
                df.where(F.col(PARTITION_COLUMN) >= layout.partition(lower_bound))
                if layout.column == time_column
                else df
            )
        if until is not None:
            upper_bound = f"TIMESTAMP_NTZ '{until}' - INTERVAL 1 MICROSECOND"
            df = df.where(F.col(time_column) <= F.expr(upper_bound))
            df = (
                df.where(F.col(PARTITION_COLUMN) <= layout.partition(upper_bound))
                if layout.column == time_column
                else df
            )
        return df.drop(PARTITION_COLUMN)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> None:
        """Overwrite the table with ``df``."""
        if label is None or label != self.label():
            self._write_whole(df, label, rows_per_file)

    def correct(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, keeping the current label to preserve the writing job's progress."""
        self._write_whole(df, self.label())

    def replace_arranged(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` without a shuffle. Each partition's rows must already be in one task."""
        layout = self._layout_for(df)
        self._commit(
            _CommitManifest(
                df.schema.jsonValue(),
                layout,
                self._write(df, replace(layout, gathers=False)),
                None,
            )
        )

    def relabel(self, label: str | None) -> None:
        """Commit a new label without changing the data."""
        self._commit(replace(self._marker(required=True), label=label))

    def arrange(self) -> None:
        """Rewrite the table using its ``layout``, unless it is missing or already partitioned."""
        manifest = self._marker()
        if manifest and not manifest.layout.rule:
            self.correct(self.read())

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        near: DataFrame,
        label: str | None = None,
        reach: DataFrame | None = None,
    ) -> None:
        """Apply ``transform`` to the partitions that the rows of ``near`` map to, and overwrite them with the result.

        ``reach`` has a subset of the table's columns and declares that ``transform`` affects only rows matching its
        values. A Bloom filter lets nearly all other rows bypass ``transform`` and be copied without a shuffle.

        An unpartitioned table is fully rewritten. A missing table is created, starting empty with ``near``'s schema.
        """
        manifest = self._marker()
        if manifest is None or not manifest.layout.rule:
            self.replace(transform(self.read(default=near.limit(0))), label)
        elif label is None or label != manifest.label:
            # Collect the affected partition numbers to the driver, which needs them to build the manifest.
            partitions = {
                number
                for number, _ in _count_rows_per_partition(near, manifest).collect()
            }
            scan_df = self._scan(manifest)
            df = scan_df.where(F.col(PARTITION_COLUMN).isin(partitions)).drop(
                PARTITION_COLUMN
            )
            passthrough_df = None
            if reach is not None and not _needs_compaction(
                scan_df, manifest, partitions
            ):
                df, passthrough_df = split_by_possible_match(df, reach, reach.columns)
            written = self._write(
                transform(df).to(manifest.columns()),
                manifest.layout,
                staying=passthrough_df,
            )
            unchanged = {
                name: size
                for name, size in manifest.folders.items()
                if _parse_partition_number(name) not in partitions
            }
            self._commit(replace(manifest, folders=unchanged | written, label=label))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, creating the table if needed. For a table without a layout, this only adds a directory."""
        manifest = self._marker()
        if manifest is None:
            self.replace(df, label)
        elif label is None or label != manifest.label:
            if manifest.layout == Layout() == self._layout_for(self._scan(manifest)):
                added = self._write(df.to(manifest.columns()), manifest.layout)
                self._commit(
                    replace(manifest, folders=manifest.folders | added, label=label)
                )
            else:
                added = materialize(df)
                empty_keys_df = added.select(manifest.layout.column or []).limit(0)
                self.update(
                    lambda existing_df: existing_df.unionByName(
                        _align_to_buckets(added, manifest.layout)
                    ),
                    added,
                    label,
                    empty_keys_df,
                )

    def tidy(self, versions: int = 1) -> None:
        """Vacuum files written by this process that the latest ``versions`` commits don't reference."""
        manifest_names = [entry[0] for entry in self._entries() if entry[2]][-versions:]
        folders = {
            name
            for manifest in map(self._read_marker, manifest_names)
            for name in manifest.folders
        }
        unreferenced = _made[self.path] - {
            *manifest_names,
            *folders,
            *(name.partition("/")[0] for name in folders),
        }
        for name in sorted(unreferenced, reverse=True):
            files.delete_path(self.spark, f"{self.path}/{name}")
        _made[self.path] -= unreferenced

    def leftovers(self) -> list[str]:
        """List unused directories. Any left after :meth:`tidy` are from earlier runs, for their owner to delete."""
        used = set(self.folders())
        version_folders = [
            f"{self.path}/{entry[0]}" for entry in self._entries() if not entry[2]
        ]
        partly_used = {folder.rpartition("/")[0] for folder in used}.intersection(
            version_folders
        )
        subfolders = [
            f"{version}/{name}"
            for version in sorted(partly_used)
            for name in files.list_folder(self.spark, version)
        ]
        return [
            folder
            for folder in (*version_folders, *subfolders)
            if folder not in used | partly_used
        ]

    def _scan(self, manifest: _CommitManifest) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in manifest.folders]
        layout = manifest.layout
        reader = self.spark.read.options(**files.READ_OPTIONS)
        try:
            if layout.buckets:
                df = read_buckets(
                    self.spark,
                    *paths,
                    manifest.columns(),
                    layout.column,
                    layout.buckets,
                )
            elif layout.rule:
                reader = reader.schema(
                    manifest.columns().add(PARTITION_COLUMN, "long")
                ).option("basePath", self.path)
                df = reader.parquet(*paths).drop(_VERSION_COLUMN)
            else:
                df = reader.schema(manifest.columns()).parquet(*paths)
        except AnalysisException as error:
            raise CorruptTableError(
                f"cannot open the folders of {self.path}"
            ) from error
        if files.get_scan_size_bytes(df) != sum(manifest.folders.values()):
            raise CorruptTableError(
                f"files in {self.path} were lost or changed after saving"
            )
        return df

    def _entries(self) -> list[re.Match]:
        entries = {
            name: _VERSION_ENTRY_PATTERN.fullmatch(name)
            for name in files.list_folder(self.spark, self.path)
        }
        if unexpected := [name for name, entry in entries.items() if entry is None]:
            raise CorruptTableError(
                f"{self.path} is not a stored table: it holds {min(unexpected)}"
            )
        return sorted(entries.values(), key=lambda entry: int(entry[1]))

    def _marker(self, required: bool = False) -> _CommitManifest | None:
        manifest_names = [entry[0] for entry in self._entries() if entry[2]]
        if required and not manifest_names:
            raise FileNotFoundError(f"no table has been saved at {self.path}")
        return self._read_marker(manifest_names[-1]) if manifest_names else None

    def _read_marker(self, name: str) -> _CommitManifest:
        try:
            manifest = _CommitManifest(
                **json.loads(files.read_text(self.spark, f"{self.path}/{name}"))
            )
            return replace(manifest, layout=Layout(**manifest.layout))
        except (ValueError, TypeError, Py4JJavaError) as error:
            raise CorruptTableError(f"cannot read {self.path}/{name}") from error

    def _layout_for(self, df: DataFrame) -> Layout:
        layout = self.layout or getattr(self._marker(), "layout", Layout())
        return Layout() if layout.buckets and is_small(df) else layout

    def _write(
        self,
        df: DataFrame,
        layout: Layout,
        rows_per_file: int = MAX_ROWS_PER_FILE,
        staying: DataFrame | None = None,
    ) -> dict[str, int]:
        version = f"{_VERSION_COLUMN}={max((int(entry[1]) for entry in self._entries()), default=0) + 1}"
        folder, names = f"{self.path}/{version}", [version]
        _made[self.path].add(version)
        if layout.buckets:
            write_buckets(df, folder, layout.column, layout.buckets)
        elif layout.rule:
            df = df.withColumn(PARTITION_COLUMN, layout.partition())
            df = (
                df.hint("rebalance", PARTITION_COLUMN)
                if layout.gathers or is_small(df)
                else df
            )
            if staying is not None:
                df = df.unionByName(
                    staying.withColumn(PARTITION_COLUMN, layout.partition())
                )
            files.write_parquet(df, folder, rows_per_file, PARTITION_COLUMN)
            names = [
                f"{version}/{name}"
                for name in files.list_folder(self.spark, folder)
                if name.startswith(PARTITION_COLUMN)
            ]
        else:
            files.write_parquet(df, folder, rows_per_file)
        _made[self.path].update(names)
        return {
            name: files.get_total_bytes(self.spark, f"{self.path}/{name}")
            for name in names
        }

    def _write_whole(
        self, df: DataFrame, label: str | None, rows_per_file: int = MAX_ROWS_PER_FILE
    ) -> None:
        layout = self._layout_for(df)
        self._commit(
            _CommitManifest(
                df.schema.jsonValue(),
                layout,
                self._write(df, layout, rows_per_file),
                label,
            )
        )

    def _commit(self, manifest: _CommitManifest) -> None:
        # Use the version of the directory just written, or the next one if there is none (e.g. an empty partitioned write).
        name = f"{_VERSION_COLUMN}={max((int(entry[1]) + bool(entry[2]) for entry in self._entries()), default=1)}.json"
        files.write_text_atomically(
            self.spark, self.path, name, json.dumps(asdict(manifest))
        )
        _made[self.path].add(name)
        log.info("committed %s/%s", self.path, name)


class KeyedTable(StoredTable):
    """A stored table with one row per ``key``. Key comparison is null-safe."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        layout: Layout | None = None,
    ):
        super().__init__(spark, path, layout)
        self.key = list(key)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert or overwrite rows by key. ``df`` must have one row per key and is evaluated several times.

        Keys in ``replacing`` are deleted unless they are also in ``df``. If the table's partitioning is not derived
        from its key, ``replacing`` must contain the existing version of every changed row.
        """
        affected_df = (
            df
            if replacing is None
            else replacing.unionByName(df.select(replacing.columns))
        )
        keys_df = (
            df.select(self.key)
            if replacing is None
            else affected_df.select(self.key).distinct()
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            return anti_join(existing_df, keys_df, self.key).unionByName(df)

        if self.exists():
            self.update(merge, affected_df, label, keys_df)
        else:
            self.replace(df, label)


def is_stored_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a stored table, even a partially written one."""
    return any(map(_VERSION_ENTRY_PATTERN.fullmatch, files.list_folder(spark, path)))


def _count_rows_per_partition(df: DataFrame, manifest: _CommitManifest) -> DataFrame:
    return df.groupBy(manifest.layout.partition().alias(PARTITION_COLUMN)).count()


def _parse_partition_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _needs_compaction(
    scan_df: DataFrame, manifest: _CommitManifest, partitions: set[int]
) -> bool:
    file_count = sum(
        _parse_partition_number(file.rpartition("/")[0]) in partitions
        for file in scan_df.inputFiles()
    )
    total_bytes = sum(
        size
        for name, size in manifest.folders.items()
        if _parse_partition_number(name) in partitions
    )
    return (
        file_count
        > _FILES_PER_PARTITION * len(partitions) + total_bytes // _FULL_FILE_BYTES
    )


def _align_to_buckets(df: DataFrame, layout: Layout) -> DataFrame:
    """Repartition ``df`` to match the layout's buckets, if any, so a union with stored rows needs no further shuffle."""
    return df.repartition(layout.buckets, layout.column) if layout.buckets else df
