"""DuckDB SQL for the lineage of each customer dimension value, over views named after the input tables."""

from kinmart.plans.cleansing_sql import ATTRIBUTES, fill_nulls_sql
from kinmart.plans.mart_sql import NEWEST_FIRST, mart_ctes

_TRACED_COLUMNS = ("cpf", *ATTRIBUTES)
_PROVENANCE_COLUMNS = ", ".join(
    f"{name} AS stored_{name}, CASE WHEN {name} IS NOT NULL THEN {{'id': id, 'at': atualizado}} END AS from_{name}"
    for name in _TRACED_COLUMNS
)
_RECORDS = (
    f"(SELECT *, email || nome AS nomeemail, {_PROVENANCE_COLUMNS} FROM stg_clientes)"
)
_WITH_TAX_IDS = fill_nulls_sql(_RECORDS, "nomeemail", ("cpf", "from_cpf"))
_FILLED = fill_nulls_sql(
    f"({_WITH_TAX_IDS})", "cpf", (*ATTRIBUTES, *(f"from_{name}" for name in ATTRIBUTES))
)
_LINEAGE_ROWS = " UNION ALL ".join(
    f"""SELECT userid, '{name}' AS attribute, k.id AS record_id, k.{name} AS raw_value,
        CASE WHEN k.{name} IS NULL THEN 'none' WHEN stored_{name} IS NULL THEN 'borrowed' ELSE 'own' END AS origin,
        CASE WHEN origin = 'borrowed' THEN from_{name}['id'] END AS donor_id,
        CASE WHEN origin = 'borrowed' THEN from_{name}['at'] END AS donor_atualizado, d.{name}::VARCHAR AS value
    FROM kept k JOIN d_clientes d USING (userid)""" for name in _TRACED_COLUMNS
)
VALUE_ORIGINS = f"""
{mart_ctes()}, kept AS (
    SELECT userid, f.* FROM ({_FILLED}) f JOIN updated USING (id) WHERE coalesce(email, cpf) IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY userid ORDER BY {NEWEST_FIRST}, {", ".join(f"stored_{name}" for name in _TRACED_COLUMNS)}
    )
)
{_LINEAGE_ROWS}
"""
