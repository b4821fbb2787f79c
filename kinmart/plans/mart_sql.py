"""Expected results of the mart jobs, as DuckDB SQL over views named after the input tables.

The functions are SQL templates parameterized by a run's input relations.
"""

from kinmart.plans.cleansing_sql import (
    ATTRIBUTES,
    aged,
    fill_nulls_sql,
    gendered,
    phoned,
    repaired,
    fill_tax_ids_sql,
)

EMPTY_REGISTRY = "(SELECT '' AS id, '' AS userid WHERE false)"
RECEIPTS = "(SELECT * REPLACE (CASE WHEN NOT isnan(valor) THEN valor END AS valor) FROM stg_transacoes)"
RECEIPT_ORDER = "data, id, loja, origem, valor, empreendimento, t.contrato, campanhaid"
NEWEST_FIRST = (
    "atualizado DESC, id, cpf, nome, nascimento, genero, email, telefone, cep"
)
AMOUNT_RANK = """CASE WHEN valor IS NULL THEN 0 WHEN valor < 100 THEN 1 WHEN valor <= 300 THEN 2
    WHEN valor <= 500 THEN 3 WHEN valor <= 750 THEN 4 WHEN valor <= 1000 THEN 5 ELSE 6 END"""
AMOUNT_BAND = f"""['desconhecido', '< R$100', 'R$101 a R$300', 'R$301 a R$500', 'R$501 a R$750', 'R$751 a R$1000',
    'R$1000+'][1 + {AMOUNT_RANK}]"""


def updated_registry_sql(records: str, registry: str) -> str:
    """Return SQL for the registry after processing ``records``, with an ``is_new`` flag."""
    return f"""
    SELECT id, userid, false AS is_new FROM {registry}
    UNION ALL
    SELECT id, userid, true
    FROM (SELECT *, substr(sha256(coalesce(cpf, nomeemail, id)), 1, 20) AS userid FROM ({fill_tax_ids_sql(records)}))
    WHERE id IS NOT NULL AND coalesce(email, cpf) IS NOT NULL AND id NOT IN (SELECT id FROM {registry})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cpf IS NOT NULL, atualizado DESC NULLS FIRST, userid) = 1"""


def surviving_records_sql(records: str, registry: str) -> str:
    """Return SQL for each user's latest record after filling nulls, without the recency cutoff."""
    return f"""
    SELECT userid, f.* FROM ({fill_nulls_sql(f"({fill_tax_ids_sql(records)})", "cpf", ATTRIBUTES)}) f JOIN {registry} USING (id)
    WHERE coalesce(email, cpf) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY {NEWEST_FIRST}) = 1"""


def dimension_sql(records: str, registry: str) -> str:
    """Return SQL that builds the customer dimension from ``records`` and an updated ``registry``."""
    query = f"SELECT * FROM ({surviving_records_sql(records, registry)}) WHERE atualizado > TIMESTAMP '2016-01-01'"
    for step in (gendered, repaired, phoned, aged):
        query = step(f"({query})")
    return f"""
    SELECT userid, cpf, nome, new_nascimento AS nascimento, new_genero AS genero, new_email AS email,
           new_telefone AS telefone, cep, faixa_etaria, atualizado
    FROM ({query})"""


def mart_ctes(registry: str = "userid_registry") -> str:
    """Return a ``WITH`` clause defining ``updated`` and the six overwritten tables, starting from ``registry``."""
    return f"""
    WITH updated AS ({updated_registry_sql("stg_clientes", registry)}),
    d_clientes AS ({dimension_sql("stg_clientes", "updated")}),
    f_transacoes AS (
        SELECT transacaoid, userid, loja, data, origem, valor, {AMOUNT_BAND} AS faixa_valor,
               {AMOUNT_RANK} AS ordem_faixa_valor, empreendimento, t.contrato, campanhaid, rede, categoria, ramo
        FROM {RECEIPTS} t JOIN updated USING (id)
        LEFT JOIN d_contratos c ON empreendimento IS NOT DISTINCT FROM ue AND t.contrato IS NOT DISTINCT FROM c.contrato
        WHERE data >= TIMESTAMP '2017-01-01'
        QUALIFY row_number() OVER (PARTITION BY transacaoid ORDER BY {RECEIPT_ORDER}, rede, categoria, ramo) = 1
    ),
    d_interesses AS (SELECT userid, marca, origem FROM stg_interesses JOIN updated USING (id)),
    f_cadastros AS (SELECT s.* EXCLUDE (id), userid FROM stg_cadastros s JOIN updated USING (id)),
    f_historico_acessos_individuais_wifi AS (
        SELECT userid, w.* EXCLUDE (id)
        FROM historico_acessos_individuais_wifi w JOIN updated u ON u.id = 'WIFI-' || w.id
    ),
    d_comportamento_wifi AS (
        SELECT userid, w.* EXCLUDE (id)
        FROM stg_agregacoes_acessos_individuais_wifi w JOIN updated u ON u.id = 'WIFI-' || w.id
    )"""


ACTIVITY_TABLES = {
    "transactions": "f_transacoes",
    "interests": "d_interesses",
    "signups": "f_cadastros",
    "wifi_sessions": "f_historico_acessos_individuais_wifi",
    "wifi_profiles": "d_comportamento_wifi",
}
ACTIVITY_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {table} a WHERE a.userid = u.userid) AS {name}"
    for name, table in ACTIVITY_TABLES.items()
)

UPDATED_REGISTRY = updated_registry_sql("stg_clientes", "userid_registry")
CUSTOMER_DIMENSION = f"{mart_ctes()} SELECT * FROM d_clientes"
TRANSACTION_FACT = f"{mart_ctes()} SELECT * FROM f_transacoes"
INTEREST_TABLE = f"{mart_ctes()} SELECT * FROM d_interesses"
SIGNUP_FACT = f"{mart_ctes()} SELECT * FROM f_cadastros"
WIFI_SESSION_FACT = f"{mart_ctes()} SELECT * FROM f_historico_acessos_individuais_wifi"
WIFI_BEHAVIOR_TABLE = f"{mart_ctes()} SELECT * FROM d_comportamento_wifi"

UPSERTED_CROSSWALK = f"""
SELECT id, coalesce(r.userid, d.userid) AS userid,
       CASE WHEN d.userid IS NULL THEN 'inserted' WHEN r.userid IS NULL THEN 'kept'
            WHEN r.userid = d.userid THEN 'unchanged' ELSE 'updated' END AS action
FROM ({UPDATED_REGISTRY}) r FULL JOIN d_userid d USING (id)
"""

TABLE_SIZES = mart_ctes() + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT userid) AS user_count FROM {relation}"
    for name, relation in [
        *((table, table) for table in ("d_clientes", *ACTIVITY_TABLES.values())),
        ("d_userid", f"({UPSERTED_CROSSWALK})"),
    ]
)

FIRST_LOAD_ROWS_PER_USER = f"""
{mart_ctes(EMPTY_REGISTRY)}
SELECT userid, id_count, userid IN (SELECT userid FROM d_clientes) AS in_dimension, {ACTIVITY_COUNTS}
FROM (SELECT userid, count(*) AS id_count FROM updated GROUP BY userid) u
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in sorted(("cpf", *ATTRIBUTES, "faixa_etaria", "atualizado"))
)
DIMENSION_CHANGES = f"""
WITH earlier AS (SELECT * FROM stg_clientes WHERE atualizado < TIMESTAMP '2024-01-01'),
first_registry AS ({updated_registry_sql("earlier", EMPTY_REGISTRY)}),
second_registry AS ({updated_registry_sql("stg_clientes", "first_registry")})
SELECT userid,
       CASE WHEN a.userid IS NULL THEN 'added' WHEN b.userid IS NULL THEN 'removed'
            WHEN concat_ws(',', {_CHANGED_COLUMNS}) = '' THEN 'same' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM ({dimension_sql("earlier", "first_registry")}) a
FULL JOIN ({dimension_sql("stg_clientes", "second_registry")}) b USING (userid)
"""
