"""Expected results of the individual refresh steps, as DuckDB SQL over views named after the input tables."""

from kinmart.plans.cleansing_sql import (
    ATTRIBUTES,
    FORWARD_FILL,
    BACKWARD_FILL,
    fill_nulls_sql,
    gendered,
)
from kinmart.plans.mart_sql import (
    AMOUNT_BAND,
    AMOUNT_RANK,
    NEWEST_FIRST,
    RECEIPT_ORDER,
    RECEIPTS,
)

CUSTOMER_RECORDS = "SELECT * FROM stg_clientes"
DISTINCT_RECORDS = "SELECT DISTINCT * FROM stg_clientes"
RECORDS_BY_RECENCY = f"SELECT * FROM stg_clientes ORDER BY {NEWEST_FIRST}"
IDENTIFIABLE_RECORDS = (
    "SELECT * FROM stg_clientes WHERE email IS NOT NULL OR cpf IS NOT NULL"
)
RECENT_RECORDS = "SELECT * FROM stg_clientes WHERE atualizado > TIMESTAMP '2016-01-01'"
UNREGISTERED_RECORDS = "SELECT * FROM stg_clientes WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM userid_registry)"
BACKFILLED_RECORDS = fill_nulls_sql("stg_clientes", "cpf", ATTRIBUTES, (BACKWARD_FILL,))
FORWARD_FILLED_RECORDS = fill_nulls_sql(
    "stg_clientes", "cpf", ATTRIBUTES, (FORWARD_FILL,)
)

REGISTRY_ENTRIES = "SELECT id, userid FROM userid_registry"
SYNCED_CROSSWALK = """
SELECT id, coalesce(r.userid, d.userid) AS userid FROM userid_registry r FULL JOIN d_userid d USING (id)
"""
PER_RECORD_CANDIDATE_IDS = """
SELECT id, cpf, email || nome AS nomeemail, substr(sha256(coalesce(cpf, email || nome, id)), 1, 20) AS userid
FROM stg_clientes
"""
LATEST_PER_USER = f"""
SELECT * FROM stg_clientes JOIN userid_registry USING (id)
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY {NEWEST_FIRST}) = 1
"""

INFERRED_GENDERS = f"SELECT id, nome, coalesce(genero, guess) AS genero FROM ({gendered('stg_clientes')})"
OVERRIDDEN_GENDERS = f"SELECT id, nome, coalesce(forced, genero) AS genero FROM ({gendered('stg_clientes')})"
STATED_GENDERS = """
SELECT id, genero AS genero_raw,
       CASE WHEN genero IN ('MASCULINO', 'FEMININO') THEN genero ELSE 'NÃO INFORMADO' END AS genero
FROM stg_clientes
"""

RECENT_RECEIPTS = f"SELECT * FROM {RECEIPTS} WHERE data >= TIMESTAMP '2017-01-01'"
REKEYED_RECEIPTS = f"SELECT id, t.* EXCLUDE (id), userid FROM ({RECENT_RECEIPTS}) t JOIN userid_registry USING (id)"
RECEIPTS_WITH_LEASES = f"""
SELECT t.*, rede, categoria, ramo FROM ({RECENT_RECEIPTS}) t
LEFT JOIN d_contratos c ON empreendimento IS NOT DISTINCT FROM ue AND t.contrato IS NOT DISTINCT FROM c.contrato
"""
FIRST_RECEIPT_VERSIONS = f"""
SELECT * FROM {RECEIPTS} t QUALIFY row_number() OVER (PARTITION BY transacaoid ORDER BY {RECEIPT_ORDER}) = 1
"""
RECEIPT_AMOUNT_BANDS = (
    f"SELECT transacaoid, valor, {AMOUNT_BAND} AS faixa_valor FROM {RECEIPTS}"
)
AMOUNT_BAND_COUNTS = f"""
SELECT {AMOUNT_BAND} AS faixa_valor, {AMOUNT_RANK} AS ordem_faixa_valor, count(*) AS receipts
FROM {RECEIPTS} GROUP BY ALL
"""
