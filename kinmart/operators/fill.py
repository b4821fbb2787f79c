"""Completing missing values from related records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.ids import contact_key
from kinmart.operators.ordered import OrderedGroups, Scan, following, previous
from kinmart.operators.rows import ascending
from kinmart.operators.skew import lookup, materialize_if_large

ATTRIBUTES = ("nome", "nascimento", "genero", "email", "telefone", "cep")


def fill_nulls_by_key(
    rows: DataFrame,
    key: str,
    order: Sequence[Column],
    columns: Sequence[str],
    donors: Sequence[Callable[[str], Scan]] = (following, previous),
) -> DataFrame:
    """Replace the nulls in each of ``columns`` by the nearest value among the rows with the same ``key``.

    ``donors`` says where to look, in order of preference: by default later rows, then earlier ones. Rows
    with a null key are strangers to each other. They neither give nor take, and are not shuffled.
    """
    offers = {
        name: [f"_offer_{i}_{j}" for j in range(len(donors))]
        for i, name in enumerate(columns)
    }
    scans = {
        offer: donor(name)
        for name in columns
        for offer, donor in zip(offers[name], donors)
    }
    offered = (
        OrderedGroups.of(rows.where(F.col(key).isNotNull()), [key], order)
        .scan(**scans)
        .rows()
    )
    filled = offered.withColumns(
        {name: F.coalesce(name, *offers[name]) for name in columns}
    ).drop(*scans)
    return filled.unionByName(rows.where(F.col(key).isNull()))


def with_contact_key(records: DataFrame) -> DataFrame:
    """Add ``nomeemail``, by which records without a tax id are recognised."""
    return records.withColumn("nomeemail", contact_key(F.col("email"), F.col("nome")))


def tax_id_order() -> list[Column]:
    """The order in which records lend tax ids. Undated ones count as the latest.

    Records that tie on time, id and tax id give and take alike, so the other columns can stay out of the order,
    and out of the shuffle if the caller doesn't need them.
    """
    return ascending("atualizado", "id", "cpf")


def attribute_order() -> list[Column]:
    """The order in which the records of one tax id lend their other values."""
    return ascending("atualizado", "id", *ATTRIBUTES)


def fill_tax_ids(records: DataFrame) -> DataFrame:
    """Add ``nomeemail``, and fill ``cpf`` among the customer records that share it."""
    return fill_nulls_by_key(
        with_contact_key(records), "nomeemail", tax_id_order(), ["cpf"]
    )


def spread_attributes(
    records: DataFrame, donors: Sequence[Callable[[str], Scan]] = (following, previous)
) -> DataFrame:
    """Fill name, birth date, gender and contact details, each on its own, among records with one ``cpf``."""
    return fill_nulls_by_key(records, "cpf", attribute_order(), ATTRIBUTES, donors)


def overwrite_with_group_min(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Overwrite ``column`` with its least value among the rows with the same ``key``; null without a key."""
    rows = materialize_if_large(rows)
    least = materialize_if_large(
        rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(column).alias(column))
    )
    return lookup(rows.drop(column), least, [key], "left").select(rows.columns)
