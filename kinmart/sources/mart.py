"""The published data mart: a directory containing the id registry and seven tables."""

from collections.abc import Sequence
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from kinmart.session import run_concurrently, get_shuffle_partitions
from kinmart.sources import files, scratch
from kinmart.sources.layouts import Layout, partition_by_year, bucket_by_key
from kinmart.sources.schemas import CROSSWALK, REGISTRY
from kinmart.sources.staging import Staging
from kinmart.sources.tables import KeyedTable, StoredTable, is_stored_table

CUSTOMER_DIMENSION = "d_clientes"
TRANSACTION_FACT = "f_transacoes"
INTEREST_TABLE = "d_interesses"
SIGNUP_FACT = "f_cadastros"
WIFI_SESSION_FACT = "f_historico_acessos_individuais_wifi"
WIFI_BEHAVIOR_TABLE = "d_comportamento_wifi"

# Activity tables, keyed by the name used in reports.
ACTIVITY_TABLES = {
    "transactions": TRANSACTION_FACT,
    "interests": INTEREST_TABLE,
    "signups": SIGNUP_FACT,
    "wifi_sessions": WIFI_SESSION_FACT,
    "wifi_profiles": WIFI_BEHAVIOR_TABLE,
}
FULL_REFRESH_TABLES = (CUSTOMER_DIMENSION, *ACTIVITY_TABLES.values())
MART_TABLES = (*FULL_REFRESH_TABLES, CROSSWALK)
IDENTITY_TABLES = (REGISTRY, CROSSWALK)
# State that persists across refreshes: tombstones for erased ids, redirects from merged to surviving user ids, and
# source ids split off from a user that was matched on a placeholder value.
ERASURES = "erasures"
REDIRECTS = "userid_redirects"
SPLITS = "userid_splits"
TRIAL_FOLDER = "trial"
REPLAY_FOLDER = "_replays"

# A job's output location. None means a new directory in shared scratch space.
Destination = str | PathLike | None


class Mart:
    """The stored tables under one destination directory."""

    def __init__(self, spark: SparkSession, destination: Destination = None):
        self.spark = spark
        self.path = (
            scratch.new_path(spark, "mart")
            if destination is None
            else str(destination).rstrip("/")
        )

    def table(self, name: str, layout: Layout | None = None) -> StoredTable:
        """Return a handle to the table ``name``, which need not exist yet.

        Unless ``layout`` is given, the transaction fact is partitioned by year, and the registry and crosswalk are
        bucketed by ``id`` so that refresh joins don't shuffle them.
        """
        if layout is None and name == TRANSACTION_FACT:
            layout = partition_by_year("data", gathers=False)
        elif layout is None and name in IDENTITY_TABLES:
            layout = bucket_by_key("id", get_shuffle_partitions(self.spark))
        return StoredTable(self.spark, f"{self.path}/{name}", layout)

    def table_names(self) -> list[str]:
        """List all tables in the mart, committed or not, including trial tables and replay snapshots."""
        subfolders = (TRIAL_FOLDER, REPLAY_FOLDER)
        names = [
            f"{folder}/{name}"
            for folder in subfolders
            for name in files.list_folder(self.spark, f"{self.path}/{folder}")
        ]
        names += files.list_folder(self.spark, self.path)
        return sorted(
            name for name in names if is_stored_table(self.spark, f"{self.path}/{name}")
        )

    def keyed_table(
        self, name: str, *key_columns: str, layout: Layout | None = None
    ) -> KeyedTable:
        """Return a handle to the table ``name`` that supports upserts on ``key_columns``."""
        return KeyedTable(self.spark, f"{self.path}/{name}", key_columns, layout)

    def transactions(
        self, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read published transactions from ``since`` (inclusive) to ``until`` (exclusive), pruning year partitions."""
        return self.table(TRANSACTION_FACT).between("data", since, until)

    def trial(self) -> "Mart":
        """Return the separate mart that trial runs publish to."""
        return Mart(self.spark, f"{self.path}/{TRIAL_FOLDER}")

    def adopt(self, staging: Staging, tables: Sequence[str] = IDENTITY_TABLES) -> None:
        """Seed missing identity tables from the state that earlier runs left in the source. Existing tables are kept."""
        self.reset(staging, [name for name in tables if not self.table(name).exists()])

    def reset(self, staging: Staging, tables: Sequence[str] = IDENTITY_TABLES) -> None:
        """Overwrite the mart's identity tables with those from the source."""
        staging.tables(*tables)
        run_concurrently(
            self.spark,
            lambda name: self.table(name).replace(staging[name].select("id", "userid")),
            tables,
        )
