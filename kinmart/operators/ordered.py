"""Skew-tolerant window functions over ordered groups of any size.

A window function processes each group in a single task, which adaptive query execution cannot split. Here only
non-skewed groups use a plain window. Groups with hot keys are range-partitioned into consecutive slices. The
window runs within each slice, and a one-row summary per slice propagates values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kinmart.operators.rows import join_on, literal_table
from kinmart.operators.skew import hot_key_condition
from kinmart.session import get_shuffle_partitions
from kinmart.sources.scratch import checkpoint, materialize

_SLICE = "_slice"
_POSITION = "_position"
# Part files are numbered with five digits, so beyond this many their names no longer sort in order.
_MAX_SLICES = 100_000


@dataclass(frozen=True)
class Scan:
    """A window computation over the rows preceding or following each row."""

    # A column name or an expression. An expression is passed through the shuffle as a temporary column.
    value: str | Column
    # Builds the window expression over the other rows, given the name of the input column.
    over: Callable[[str, WindowSpec], Column]
    # Aggregates a whole slice to a single value.
    summary: Callable[[str], Column]
    # Merges the result from the row's own slice with the result from the other slices.
    combine: Callable[[Column, Column], Column]


def _position_if_present(name: str) -> Column:
    return F.when(F.col(name).isNotNull(), F.col(_POSITION))


def previous(value: str | Column) -> Scan:
    """Build a scan for the last non-null ``value`` before the current row."""
    return Scan(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda name: F.max_by(name, _position_if_present(name)),
        F.coalesce,
    )


def following(value: str | Column) -> Scan:
    """Build a scan for the first non-null ``value`` after the current row."""
    # ``first`` over the remaining rows would take quadratic time; ``lead`` supports IGNORE NULLS only in SQL.
    return Scan(
        value,
        lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        lambda name: F.min_by(name, _position_if_present(name)),
        F.coalesce,
    )


def exclusive_running_sum(value: str | Column) -> Scan:
    """Build a scan for the sum of ``value`` over the preceding rows. The first row gets 0."""
    return Scan(
        value,
        lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_rows_frame(window)), F.lit(0)
        ),
        F.sum,
        lambda local_sum, offset: local_sum + offset,
    )


def exclusive_running_max(value: str | Column) -> Scan:
    """Build a scan for the maximum ``value`` over the preceding rows."""
    return Scan(
        value,
        lambda name, window: F.max(name).over(_preceding_rows_frame(window)),
        F.max,
        F.greatest,
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_count(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df.sparkSession), _MAX_SLICES)


def _sort_into_slices(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Range-partition ``df`` into sorted, numbered slices of similar size, and add an increasing row position.

    The input partition id breaks ties, so even duplicate rows spread over several slices and task retries
    assign rows deterministically. The checkpoint freezes the range boundaries, which come from a sample.
    """
    tagged_df = df.withColumn(_SLICE, F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        _slice_count(df), *order, F.col(_SLICE)
    )
    slice_columns = {
        _SLICE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return checkpoint(
        partitioned_df.sortWithinPartitions(*order).withColumns(slice_columns)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered within each group. Successive scans share one shuffle."""

    keys: list[str]
    order: list[Column]
    ordinary: DataFrame
    sliced: DataFrame | None
    scanned: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> "OrderedGroups":
        """Group ``df`` by ``keys``, slicing any groups that are too large for one task."""
        is_hot = hot_key_condition(df, keys)
        if is_hot is None:
            return cls(list(keys), list(order), df, None)
        sliced = _sort_into_slices(df.where(is_hot), [*map(F.col, keys), *order])
        return cls(list(keys), list(order), df.where(~is_hot), sliced)

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column for each scan."""
        inputs = {
            name: scan.value if isinstance(scan.value, str) else f"_for_{name}"
            for name, scan in scans.items()
        }
        temp_columns = {
            inputs[name]: scan.value
            for name, scan in scans.items()
            if not isinstance(scan.value, str)
        }
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        results = {
            name: scan.over(inputs[name], window) for name, scan in scans.items()
        }
        ordinary = (
            self.ordinary.withColumns(temp_columns)
            .withColumns(results)
            .drop(*temp_columns)
        )
        sliced = self.sliced
        if sliced is not None:
            sliced = materialize(sliced) if self.scanned else sliced
            sliced = self._scan_slices(
                sliced.withColumns(temp_columns), scans, inputs
            ).drop(*temp_columns)
        return replace(self, ordinary=ordinary, sliced=sliced, scanned=True)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``. Later scans see only the remaining rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return the rows of all groups as a single DataFrame."""
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE, _POSITION))

    def _scan_slices(
        self, sliced: DataFrame, scans: dict[str, Scan], inputs: dict[str, str]
    ) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        slice_window = Window.partitionBy(*slice_keys).orderBy(_POSITION)
        summaries = sliced.groupBy(slice_keys).agg(
            *(scan.summary(inputs[name]).alias(name) for name, scan in scans.items())
        )
        carryover_df = summaries.withColumns(
            {name: scan.over(name, group_window) for name, scan in scans.items()}
        )
        partitioned_df = sliced.repartitionById(_slice_count(sliced), _SLICE)
        # Safe to broadcast: slices are consecutive, so there are fewer summary rows than slices plus hot keys.
        return join_on(
            partitioned_df, F.broadcast(carryover_df), slice_keys, null_safe=True
        ).withColumns(
            {
                name: scan.combine(scan.over(inputs[name], slice_window), F.col(name))
                for name, scan in scans.items()
            }
        )


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Prepend a 1-based row number column ``name``, sorted by ``order``, without moving all rows to one partition.

    The output partitions follow the same order, as do files written directly from the result.
    """
    sliced = _sort_into_slices(df, order)
    slice_stats = sorted(
        sliced.groupBy(_SLICE).agg(F.min(_POSITION), F.count("*")).collect()
    )
    first_row_numbers = accumulate((size for _, _, size in slice_stats), initial=1)
    offsets = [
        (slice_id, first_row - start)
        for (slice_id, start, _), first_row in zip(slice_stats, first_row_numbers)
    ]
    # Safe to broadcast: the offset table has one row per slice.
    joined_df = sliced.join(
        F.broadcast(
            literal_table(df.sparkSession, f"{_SLICE} int, _shift long", offsets)
        ),
        _SLICE,
    )
    return joined_df.select(
        (F.col(_POSITION) + F.col("_shift")).alias(name), *df.columns
    )
