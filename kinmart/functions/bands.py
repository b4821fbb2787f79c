"""Age and amount bands."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "desconhecido"

# Band labels used by dashboards, in ascending order, and the edges between the bands.
AGE_LABELS = ("< 18", "18 a 29", "30 a 39", "40 a 49", "50 a 59", "60 a 69", "70+")
AGE_EDGES = (18, 30, 40, 50, 60, 70)
AMOUNT_LABELS = (
    "< R$100",
    "R$101 a R$300",
    "R$301 a R$500",
    "R$501 a R$750",
    "R$751 a R$1000",
    "R$1000+",
)
AMOUNT_EDGES = (100, 300, 500, 750, 1000)


def assign_band(edge_conditions: Iterable[Column], labels: Iterable[str]) -> Column:
    """Return the label indexed by the number of true edge conditions, or ``UNKNOWN`` if any is null."""
    band_index = sum(condition.cast("int") for condition in edge_conditions)
    return F.coalesce(F.get(F.lit(list(labels)), band_index), F.lit(UNKNOWN))


def age_band(age: Column) -> Column:
    """Return the band for an age in years. An age equal to an edge falls in the upper band."""
    return assign_band((age >= edge for edge in AGE_EDGES), AGE_LABELS)


def nan_to_null(amount: Column) -> Column:
    """Replace NaN with null. Spark would otherwise treat NaN as greater than every number."""
    return F.when(~F.isnan(amount), amount)


def amount_band(amount: Column) -> Column:
    """Return the band for an amount in reais. An amount equal to an edge falls in the lower band, except for 100."""
    amount = nan_to_null(amount)
    first_edge, *other_edges = AMOUNT_EDGES
    return assign_band(
        [amount >= first_edge, *(amount > edge for edge in other_edges)], AMOUNT_LABELS
    )


def amount_band_rank(label: Column) -> Column:
    """Return the sort rank (1 to 6) of an amount band, or 0 for any other label."""
    return F.coalesce(
        F.array_position(F.lit(list(AMOUNT_LABELS)), label), F.lit(0)
    ).cast("int")
