"""DuckDB SQL equivalents of the audit jobs, over views named after the input tables."""

from kinmart.plans.cleansing_sql import ATTRIBUTES, FILLED_TAX_IDS, fill_nulls_sql
from kinmart.plans.mart_sql import (
    ACTIVITY_COUNTS,
    ACTIVITY_TABLES,
    NEWEST_FIRST,
    RECEIPTS,
    UPDATED_REGISTRY,
    mart_ctes,
)
from kinmart.sources.schemas import SCHEMAS, SOURCE_TABLES


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    value = (
        f"CASE WHEN NOT isnan({column}) THEN {column} END"
        if data_type == "double"
        else column
    )
    is_blank = (
        f"regexp_full_match({column}, '[[:space:]]*')"
        if data_type == "string"
        else "false"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({value}) AS null_count, count(*) FILTER ({is_blank}) AS blank_count,
           count(DISTINCT {value}) AS distinct_count
    FROM {table}"""


COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile_sql(table, *field.split())
    for table in SOURCE_TABLES
    for field in SCHEMAS[table].split(", ")
)

_FULLY_FILLED = fill_nulls_sql(f"({FILLED_TAX_IDS})", "cpf", ATTRIBUTES)

RECORD_FUNNEL = f"""
SELECT split_part(id, '-', 1) AS source, outcome, count(*) AS records
FROM (
    SELECT id, CASE
        WHEN id IS NULL THEN 'no_id'
        WHEN coalesce(email, cpf) IS NULL THEN 'unidentifiable'
        WHEN row_number() OVER (PARTITION BY userid, coalesce(email, cpf) IS NULL ORDER BY {NEWEST_FIRST}) > 1
        THEN 'superseded'
        WHEN atualizado > TIMESTAMP '2016-01-01' THEN 'published' ELSE 'stale' END AS outcome
    FROM ({_FULLY_FILLED}) LEFT JOIN ({UPDATED_REGISTRY}) USING (id)
) GROUP BY ALL
"""

FILL_YIELD = f"""
WITH stages AS (
    SELECT 'before' AS stage, * FROM stg_clientes UNION ALL SELECT 'after', * EXCLUDE (nomeemail) FROM ({_FULLY_FILLED})
)
""" + " UNION ALL ".join(
    f"""
    SELECT split_part(id, '-', 1) AS source, '{name}' AS attribute, count(*) FILTER (stage = 'before') AS records,
           count(*) FILTER (stage = 'before' AND {name} IS NULL) AS missing_before,
           count(*) FILTER (stage = 'after' AND {name} IS NULL) AS missing_after
    FROM stages GROUP BY source""" for name in ("cpf", *ATTRIBUTES)
)

_REMAINDERS = ", ".join(
    f"list_sum([try_cast(digits[i] AS INTEGER) * ({count} + 2 - i) FOR i IN range(1, {count} + 1)]) % 11 AS rest{count}"
    for count in (9, 10)
)
TAX_ID_VERDICTS = f"""
SELECT split_part(id, '-', 1) AS source, CASE
           WHEN coalesce(trim(cpf, ' '), '') = '' THEN 'missing'
           WHEN length(digits) <> 11 THEN 'wrong_length'
           WHEN digits = repeat(digits[1], 11) THEN 'placeholder'
           WHEN digits[10:] <> if(rest9 < 2, 0, 11 - rest9) || if(rest10 < 2, 0, 11 - rest10) THEN 'wrong_check_digits'
           WHEN digits <> cpf THEN 'punctuated' ELSE 'sound' END AS verdict,
       count(*) AS records
FROM (SELECT *, {_REMAINDERS} FROM (SELECT *, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM stg_clientes))
GROUP BY ALL
"""

CONFLICTING_TAX_IDS = """
SELECT nomeemail, sum(uses)::BIGINT AS records, count(cpf) AS cpf_count,
       coalesce(sum(uses) FILTER (cpf IS NULL), 0)::BIGINT AS records_without_cpf,
       first(cpf ORDER BY uses DESC, cpf) FILTER (cpf IS NOT NULL) AS top_cpf,
       max(uses) FILTER (cpf IS NOT NULL) AS top_cpf_records
FROM (SELECT email || nome AS nomeemail, cpf, count(*) AS uses FROM stg_clientes GROUP BY ALL)
WHERE nomeemail IS NOT NULL GROUP BY nomeemail HAVING cpf_count > 1
"""

SHARED_CONTACT_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, {field} AS value, count(DISTINCT nullif(lower(trim(nome, ' ')), '')) AS name_count,
           count(*) AS records, count(DISTINCT id) AS id_count
    FROM stg_clientes WHERE {field} IS NOT NULL GROUP BY {field} HAVING name_count >= 5"""
    for field in ("cpf", "email", "telefone")
)

_ACTIVITY_IDS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {source_id} AS id FROM {table}"
    for table, source_id in {
        "stg_transacoes": "id",
        "stg_interesses": "id",
        "stg_cadastros": "id",
        "historico_acessos_individuais_wifi": "'WIFI-' || id",
        "stg_agregacoes_acessos_individuais_wifi": "'WIFI-' || id",
    }.items()
)
ACTIVITY_BY_STATUS = f"""
SELECT table_name, status, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM (
    SELECT *, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN id IN (SELECT id FROM userid_registry) THEN 'registered'
        WHEN id IN (SELECT id FROM stg_clientes WHERE coalesce(email, cpf) IS NOT NULL) THEN 'new'
        WHEN id IN (SELECT id FROM stg_clientes) THEN 'unidentifiable' ELSE 'unknown' END AS status
    FROM ({_ACTIVITY_IDS})
) GROUP BY table_name, status
"""

USERS_MISSING_FROM_DIMENSION = f"""
{mart_ctes()}
SELECT userid,
       CASE WHEN userid IN (
                SELECT userid FROM stg_clientes JOIN updated USING (id) WHERE coalesce(email, cpf) IS NOT NULL)
            THEN 'stale' ELSE 'no_record' END AS reason,
       {ACTIVITY_COUNTS}
FROM ({" UNION ".join(f"SELECT userid FROM {table}" for table in ACTIVITY_TABLES.values())}) u
WHERE userid NOT IN (SELECT userid FROM d_clientes)
"""

LEASE_COVERAGE = """
SELECT empreendimento, t.contrato, receipt_rows, coalesce(sum(copies), 0)::BIGINT AS contract_rows,
       count(copies) AS tenants, CASE tenants WHEN 0 THEN 'missing' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status
FROM (
    SELECT empreendimento, contrato, count(*) AS receipt_rows
    FROM stg_transacoes WHERE data >= TIMESTAMP '2017-01-01' GROUP BY ALL
) t
LEFT JOIN (SELECT ue, contrato, rede, categoria, ramo, count(*) AS copies FROM d_contratos GROUP BY ALL) c
  ON empreendimento IS NOT DISTINCT FROM ue AND t.contrato IS NOT DISTINCT FROM c.contrato
GROUP BY empreendimento, t.contrato, receipt_rows
"""

REPEATED_RECEIPTS = f"""
SELECT transacaoid, count(*) AS row_count, count(DISTINCT t) AS versions, count(DISTINCT userid) AS user_count,
       min(valor) AS min_valor, max(valor) AS max_valor, min(data) AS first_data, max(data) AS last_data
FROM {RECEIPTS} t LEFT JOIN userid_registry r ON t.id = r.id
WHERE transacaoid IS NOT NULL GROUP BY transacaoid HAVING row_count > 1
"""
