"""Tables that support lookups by any of several key columns without a full scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.operators.bloom import semi_join_on_key
from kinmart.operators.rows import join_on
from kinmart.operators.skew import lookup
from kinmart.sources.layouts import Layout
from kinmart.sources.scratch import materialize
from kinmart.sources.tables import StoredTable

_SLOT_COLUMN = "lookup_slot"
_PRIMARY_SLOT_COLUMN = "lookup_home"
# Salt a hot key's otherwise identical pointers to avoid skew when some of them are deleted.
_SALT, _SALTS = "lookup_salt", 256


class LookupTables:
    """Distinct rows, stored once per non-null column in ``keys`` and hash-partitioned by that column's value.

    ``partitions`` is the partition count per key; if omitted, an existing table keeps its partitioning. All
    partitions belong to one stored table, so the copies are updated atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partitions: int | None = None,
    ):
        self.keys = list(keys)
        layout = partitions and Layout(
            _SLOT_COLUMN, f"{{0}} % {len(self.keys) * partitions}"
        )
        self.table = StoredTable(spark, path, layout)

    def copies(self, df: DataFrame) -> DataFrame:
        """Expand ``df`` to the storage format, with one copy of each row per non-null key."""
        slots = F.array_compact(
            F.array(*(F.when(F.isnotnull(key), self._slot(key)) for key in self.keys))
        )
        return df.withColumn(_SLOT_COLUMN, F.explode(slots))

    def read(self) -> DataFrame:
        """Return one copy of each stored row."""
        first_slot = F.coalesce(
            *(F.when(F.isnotnull(key), self._slot(key)) for key in self.keys)
        )
        return (
            self.table.read()
            .where(F.col(_SLOT_COLUMN) == first_slot)
            .drop(_SLOT_COLUMN)
        )

    def having(self, key: str, df: DataFrame) -> DataFrame:
        """Return the stored rows whose ``key`` value appears in ``df``, reading only those values' partitions."""
        key_values = (
            df.select(key).dropna().distinct().withColumn(_SLOT_COLUMN, self._slot(key))
        )
        stored = self.table.read(near=key_values)
        return lookup(stored, key_values, [key, _SLOT_COLUMN], "left_semi").select(
            stored.drop(_SLOT_COLUMN).columns
        )

    def exchange(
        self, going: DataFrame, coming: DataFrame, label: str | None = None
    ) -> None:
        """Delete the rows in ``going`` and insert those in ``coming``, rewriting only the affected partitions."""
        going, coming = self.copies(going), self.copies(coming)

        def apply_changes(stored: DataFrame) -> DataFrame:
            return join_on(
                stored, going, stored.columns, "left_anti", null_safe=True
            ).unionByName(coming)

        self.table.update(apply_changes, going.unionByName(coming), label)

    def _slot(self, key: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(key), 32) * len(
            self.keys
        ) + self.keys.index(key)


class IndexedLookupTables(LookupTables):
    """Lookup tables that store each row only once, under its first non-null column in ``keys``.

    The other keys act as secondary indexes that point to the row's primary slot. A lookup therefore takes two steps,
    but an update rewrites far less data. The ``derived`` columns are computed on read instead of being stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partitions: int | None = None,
        derived: Mapping[str, Column] | None = None,
    ):
        super().__init__(spark, path, keys, partitions)
        self.derived = dict(derived or {})

    def copies(self, df: DataFrame) -> DataFrame:
        """Expand ``df`` to the storage format, with each row plus a pointer for each additional non-null key."""
        slots = F.array_compact(
            F.array(*(F.when(F.isnotnull(key), self._slot(key)) for key in self.keys))
        )
        with_slots = df.withColumns(
            {"_slots": slots, _SALT: F.pmod(F.hash(*self.keys), F.lit(_SALTS))}
        )
        is_primary = F.col("_place") == 0
        return with_slots.select(
            "*", F.posexplode("_slots").alias("_place", _SLOT_COLUMN)
        ).select(
            *(
                F.when(is_primary, F.col(name)).alias(name)
                for name in df.drop(*self.derived).columns
            ),
            _SLOT_COLUMN,
            F.when(~is_primary, F.col("_slots")[0]).alias(_PRIMARY_SLOT_COLUMN),
            F.when(~is_primary, F.col(_SALT)).alias(_SALT),
        )

    def convert(self) -> None:
        """Migrate a table that stores a full copy of each row per key to the indexed format."""
        if (
            self.table.exists()
            and _PRIMARY_SLOT_COLUMN not in (stored := self.table.read()).columns
        ):
            self.table.correct(self.copies(self.rows_in(stored)))

    def rows_in(self, stored: DataFrame) -> DataFrame:
        """Return the data rows in ``stored``, without pointers or duplicate copies."""
        if _PRIMARY_SLOT_COLUMN not in stored.columns:
            return stored.drop(_SLOT_COLUMN).distinct()
        return (
            stored.where(F.isnull(_PRIMARY_SLOT_COLUMN))
            .drop(_SLOT_COLUMN, _PRIMARY_SLOT_COLUMN, _SALT)
            .withColumns(self.derived)
        )

    def read(self) -> DataFrame:
        """Return one copy of each stored row."""
        return self.rows_in(self.table.read())

    def having(self, key: str, df: DataFrame) -> DataFrame:
        """Return the stored rows whose ``key`` value appears in ``df``, using pointers to prune partitions."""
        slots = df.where(F.isnotnull(key)).select(self._slot(key).alias(_SLOT_COLUMN))
        if key != self.keys[0]:
            matches = semi_join_on_key(
                self.table.read(near=slots).select(_SLOT_COLUMN, _PRIMARY_SLOT_COLUMN),
                slots,
                _SLOT_COLUMN,
            )
            slots = materialize(
                matches.select(
                    F.coalesce(_PRIMARY_SLOT_COLUMN, _SLOT_COLUMN).alias(_SLOT_COLUMN)
                )
            )
        return semi_join_on_key(self.rows_in(self.table.read(near=slots)), df, key)

    def exchange(
        self, going: DataFrame, coming: DataFrame, label: str | None = None
    ) -> None:
        """Delete the stored rows in ``going`` and insert those in ``coming``, shuffling few unaffected rows."""
        going, coming = self.copies(going), self.copies(coming)

        def apply_changes(stored: DataFrame) -> DataFrame:
            return stored.exceptAll(going.select(stored.columns)).unionByName(coming)

        self.table.update(
            apply_changes,
            going.unionByName(coming),
            label,
            going.select(_SLOT_COLUMN, _SALT),
        )
