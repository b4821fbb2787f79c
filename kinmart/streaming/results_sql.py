"""Expected final results of the streaming jobs, as DuckDB SQL over views named after the input tables."""

from kinmart.plans.marketing_sql import PURCHASES
from kinmart.plans.mart_sql import AMOUNT_BAND, AMOUNT_RANK, NEWEST_FIRST
from kinmart.plans.wifi_sql import VISITS

LATEST_CUSTOMER_RECORDS = f"""
SELECT userid, c.* FROM stg_clientes c JOIN userid_registry USING (id)
WHERE coalesce(email, cpf) IS NOT NULL AND atualizado > TIMESTAMP '2016-01-01'
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY {NEWEST_FIRST}) = 1
"""

MAINTAINED_TRANSACTIONS = f"""
SELECT transacaoid, userid, loja, data, origem, valor, {AMOUNT_BAND} AS faixa_valor, {AMOUNT_RANK} AS ordem_faixa_valor,
       empreendimento, p.contrato, campanhaid, rede, categoria, ramo
FROM ({PURCHASES}) p
LEFT JOIN d_contratos c ON empreendimento IS NOT DISTINCT FROM ue AND p.contrato IS NOT DISTINCT FROM c.contrato
QUALIFY row_number() OVER (PARTITION BY transacaoid ORDER BY rede, categoria, ramo) = 1
"""

SIGNUPS_BY_STATUS = """
SELECT id, cadastro, origem, userid,
       CASE WHEN userid IS NOT NULL THEN 'released' WHEN id IS NULL THEN 'rejected' ELSE 'waiting' END AS status
FROM stg_cadastros LEFT JOIN userid_registry USING (id)
"""

HOURLY_TRAFFIC = """
SELECT empreendimento, date_trunc('hour', started) AS hour_start,
       count(*) AS sessions, count(userid) AS known_sessions, count(DISTINCT userid) AS users
FROM (SELECT DISTINCT * FROM historico_acessos_individuais_wifi) w LEFT JOIN userid_registry r ON r.id = 'WIFI-' || w.id
WHERE started IS NOT NULL AND empreendimento IS NOT NULL GROUP BY ALL
"""

SESSIONIZED_VISITS = (
    f"SELECT userid, empreendimento, visit_start, visit_end, sessions FROM ({VISITS})"
)
