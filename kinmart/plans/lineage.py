"""Trace each value in the customer dimension back to its source record.

Nulls are filled as in a refresh, but each value is wrapped in a struct with its source record's id and timestamp.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.operators.fill import (
    ATTRIBUTES,
    attribute_order,
    fill_nulls_by_key,
    tax_id_order,
    with_contact_key,
)
from kinmart.operators.identity import (
    extend_registry,
    is_identifiable,
    latest_record_order,
    with_userid,
)
from kinmart.operators.rows import ascending, keep_first_per_key
from kinmart.operators.skew import materialize_if_large
from kinmart.plans.builders import clean_customers, is_recent
from kinmart.plans.defaults import AS_OF
from kinmart.sources import schemas
from kinmart.sources.schemas import CUSTOMERS, REGISTRY, RULE_TABLES
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_tables

TRACED_COLUMNS = ("cpf", *ATTRIBUTES)


def _fill_with_lineage(
    records: DataFrame, key: str, order: list[Column], columns: tuple[str, ...]
) -> DataFrame:
    """Fill nulls in ``columns``, adding ``stored_*`` (original value) and ``held_*`` (filled value and its source)."""
    provenance_cols = {
        f"held_{name}": F.when(
            F.isnotnull(name), F.struct(F.col(name).alias("value"), "id", "atualizado")
        )
        for name in columns
    }
    filled = fill_nulls_by_key(
        records.withColumns(provenance_cols), key, order, list(provenance_cols)
    )
    original_cols = {f"stored_{name}": F.col(name) for name in columns}
    return filled.withColumns(
        original_cols | {name: F.col(f"held_{name}.value") for name in columns}
    )


def _lineage_struct(name: str) -> Column:
    provenance = F.col(f"held_{name}")
    has_own_value = F.isnotnull(f"stored_{name}")
    return F.struct(
        F.lit(name).alias("attribute"),
        F.col("id").alias("record_id"),
        provenance["value"].alias("raw_value"),
        F.when(has_own_value, "own")
        .when(provenance.isNull(), "none")
        .otherwise("borrowed")
        .alias("origin"),
        F.when(~has_own_value, provenance["id"]).alias("donor_id"),
        F.when(~has_own_value, provenance["atualizado"]).alias("donor_atualizado"),
        F.col(name).cast("string").alias("value"),
    )


def customer_lineage(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Return the raw value, cleaned value and source record for each user and attribute in the dimension.

    ``record_id`` identifies the user's latest record. ``origin`` is ``own`` if that record stores the value,
    ``borrowed`` if it was filled from the record in ``donor_id`` and ``donor_atualizado``, and ``none`` if missing.
    """
    records, registry, *rules = read_tables(
        spark, source, CUSTOMERS, REGISTRY, *RULE_TABLES
    )
    keyed = with_contact_key(records.select(schemas.columns(CUSTOMERS)))
    with_tax_ids = materialize(
        _fill_with_lineage(keyed, "nomeemail", tax_id_order(), ("cpf",)).where(
            is_identifiable()
        )
    )
    filled = _fill_with_lineage(
        with_tax_ids.drop("nomeemail"), "cpf", attribute_order(), ATTRIBUTES
    )
    resolved = with_userid(
        materialize_if_large(filled.where(is_recent())),
        materialize_if_large(extend_registry(with_tax_ids, registry)),
    )
    latest = keep_first_per_key(
        resolved,
        ["userid"],
        [
            *latest_record_order(),
            *ascending(*(f"stored_{name}" for name in TRACED_COLUMNS)),
        ],
    )
    return clean_customers(latest, *rules, as_of=as_of).select(
        "userid", F.inline(F.array(*map(_lineage_struct, TRACED_COLUMNS)))
    )
