"""A common interface for reading input tables from a directory or a database."""

from collections.abc import Callable, Iterable, Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.operators.rows import literal_table
from kinmart.session import run_concurrently
from kinmart.sources import default_rules, files, schemas


class MissingInputError(ValueError):
    """Raised when an input table or one of its required columns is missing."""


def empty_registry(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the registry schema (``id``, ``userid``)."""
    return literal_table(spark, schemas.SCHEMAS[schemas.REGISTRY], [])


# Fallbacks for optional tables that are missing from the source.
_DEFAULT_TABLE_BUILDERS = {
    schemas.REGISTRY: empty_registry,
    schemas.CROSSWALK: empty_registry,
    schemas.FIRST_NAMES: default_rules.first_names,
    schemas.EMAIL_RULES: default_rules.email_rules,
    schemas.NUMBERING_PLAN: default_rules.numbering_plan,
}


def require_columns(df: DataFrame, table: str, required: Iterable[str]) -> None:
    """Raise ``MissingInputError``, naming the table and columns, if ``df`` lacks any required column."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in required if name not in present]:
        raise MissingInputError(
            f"table {table} lacks the required column {', '.join(missing)}"
        )


class Staging:
    """A job's input tables, keyed by name. Each is loaded once and validated for required columns.

    ``read_fn`` loads a table, or returns None if it does not exist. Only a missing table falls back to
    a default; read errors propagate.
    """

    def __init__(self, spark: SparkSession, read_fn: Callable[[str], DataFrame | None]):
        self.spark = spark
        self._read = read_fn
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def tables(self, *names: str) -> list[DataFrame]:
        """Load and validate several tables concurrently."""
        dfs_by_name = run_concurrently(
            self.spark, self.__getitem__, dict.fromkeys(names)
        )
        return [dfs_by_name[name] for name in names]

    def replacing(self, overrides: Mapping[str, DataFrame | None]) -> "Staging":
        """Return a new ``Staging`` with some tables overridden. A value of None marks a table as missing."""
        return Staging(
            self.spark,
            lambda table: overrides[table] if table in overrides else self[table],
        )

    def _open(self, table: str) -> DataFrame:
        df = self._read(table)
        if df is None:
            if table not in _DEFAULT_TABLE_BUILDERS:
                raise MissingInputError(f"table {table} is missing")
            return _DEFAULT_TABLE_BUILDERS[table](self.spark)
        require_columns(df, table, schemas.get_required_columns(table))
        ntz_casts = {
            name: F.col(f"`{name}`").cast("timestamp_ntz")
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
        return df.withColumns(ntz_casts) if ntz_casts else df


# A job's input: a directory of ``<table>.parquet`` files or directories, or an existing ``Staging`` instance.
Source = str | PathLike | Staging


def get_table_path(folder: str | PathLike, table: str) -> str:
    """Return the path of ``table`` within a source directory."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


def open_staging(spark: SparkSession, source: Source) -> Staging:
    """Return a ``Staging`` for the tables in ``source``."""
    if isinstance(source, Staging):
        return source

    def read_if_exists(table: str) -> DataFrame | None:
        path = get_table_path(source, table)
        return (
            spark.read.option("ignoreCorruptFiles", False).parquet(path)
            if files.exists(spark, path)
            else None
        )

    return Staging(spark, read_if_exists)


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read one table from ``source``."""
    return open_staging(spark, source)[table]


def read_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Read several tables from ``source`` and return them in the requested order."""
    return open_staging(spark, source).tables(*tables)
