"""DuckDB SQL for the marketing reports, over views named after the input tables."""

from kinmart.plans.brands_sql import clean_name_sql
from kinmart.plans.mart_sql import RECEIPT_ORDER, RECEIPTS, mart_ctes

PURCHASES = f"""
SELECT t.*, userid FROM {RECEIPTS} t JOIN userid_registry USING (id) WHERE data >= TIMESTAMP '2017-01-01'
QUALIFY row_number() OVER (PARTITION BY transacaoid ORDER BY {RECEIPT_ORDER}) = 1
"""

_CHAIN_PURCHASES = f"""
SELECT *, (
    SELECT min(rede) FROM d_contratos c
    WHERE c.ue IS NOT DISTINCT FROM p.empreendimento AND c.contrato IS NOT DISTINCT FROM p.contrato
) AS rede
FROM ({PURCHASES}) p
"""

CUSTOMER_OVERVIEW = f"""
{mart_ctes()}
SELECT userid, genero, faixa_etaria,
       (SELECT min(cadastro) FROM f_cadastros WHERE userid = c.userid) AS first_signup,
       (SELECT count(DISTINCT marca) FROM d_interesses WHERE userid = c.userid) AS brands,
       (SELECT count(*) FROM f_transacoes WHERE userid = c.userid) AS purchases,
       (SELECT coalesce(sum(valor), 0) FROM f_transacoes WHERE userid = c.userid) AS spend,
       (SELECT max(data) FROM f_transacoes WHERE userid = c.userid) AS last_purchase,
       (SELECT count(*) FROM f_historico_acessos_individuais_wifi WHERE userid = c.userid) AS wifi_sessions,
       (SELECT max(started) FROM f_historico_acessos_individuais_wifi WHERE userid = c.userid) AS last_wifi
FROM d_clientes c
"""

SPEND_BY_SEGMENT = f"""
{mart_ctes()}
SELECT coalesce(gender, 'ALL') AS genero, coalesce(age, 'ALL') AS faixa_etaria, coalesce(amount, 'ALL') AS faixa_valor,
       count(*) AS purchases, count(DISTINCT userid) AS buyers, coalesce(sum(valor), 0) AS spend
FROM (
    SELECT userid, valor, faixa_valor AS amount,
           coalesce(genero, 'NÃO INFORMADO') AS gender, coalesce(faixa_etaria, 'desconhecido') AS age
    FROM f_transacoes LEFT JOIN d_clientes USING (userid)
) GROUP BY CUBE (gender, age, amount) HAVING purchases > 0
"""

CHAIN_MONTHLY_SALES = f"""
WITH monthly AS (
    SELECT empreendimento, rede, date_trunc('month', data)::DATE AS month,
           count(*) AS purchases, count(DISTINCT userid) AS buyers, coalesce(sum(valor), 0) AS spend
    FROM ({_CHAIN_PURCHASES}) GROUP BY ALL
)
SELECT a.*, b.spend AS spend_year_before
FROM monthly a LEFT JOIN monthly b
  ON a.empreendimento IS NOT DISTINCT FROM b.empreendimento AND a.rede IS NOT DISTINCT FROM b.rede
 AND b.month = a.month - INTERVAL 12 MONTH
"""

CAMPAIGN_RESULTS = f"""
WITH bought AS ({PURCHASES}),
buyers AS (
    SELECT campanhaid, userid, count(*) AS purchases, sum(valor) AS spend, min(data) AS earliest, max(data) AS latest
    FROM bought WHERE campanhaid IS NOT NULL GROUP BY ALL
)
SELECT campanhaid, sum(purchases)::BIGINT AS purchases, count(*) AS buyers, coalesce(sum(spend), 0) AS spend,
       count(*) FILTER (is_new) AS new_buyers, count(*) FILTER (returned) AS returned_buyers
FROM (
    SELECT *,
           NOT EXISTS (SELECT 1 FROM bought p WHERE p.userid = b.userid AND data < earliest) AS is_new,
           EXISTS (
               SELECT 1 FROM bought p WHERE p.userid = b.userid AND data > latest AND data <= latest + INTERVAL 90 DAY
           ) AS returned
    FROM buyers b
) GROUP BY campanhaid
"""

RFM_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT userid, (DATE '2025-01-01' - max(data)::DATE)::INTEGER AS recency_days, count(*) AS frequency,
           round(coalesce(sum(valor::DECIMAL(30, 6)), 0), 2)::DOUBLE AS spend
    FROM ({PURCHASES}) GROUP BY userid
)
"""

SIGNUP_COHORTS = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT userid, date_trunc('month', min(cadastro))::DATE AS cohort
        FROM stg_cadastros JOIN userid_registry USING (id) WHERE cadastro IS NOT NULL GROUP BY userid
    )
)
SELECT cohort, date_diff('month', cohort, date_trunc('month', data))::INTEGER AS months_since,
       count(DISTINCT userid) AS buyers, cohort_size, buyers / cohort_size AS share
FROM cohorts JOIN ({PURCHASES}) USING (userid) WHERE data >= cohort GROUP BY cohort, months_since, cohort_size
"""

INTEREST_AND_PURCHASE = f"""
WITH chains AS (SELECT DISTINCT upper({clean_name_sql("rede")}) AS chain FROM d_contratos),
fans AS (
    SELECT DISTINCT upper({clean_name_sql("marca")}) AS chain, userid FROM stg_interesses JOIN userid_registry USING (id)
),
shoppers AS (SELECT DISTINCT upper({clean_name_sql("rede")}) AS chain, userid FROM ({_CHAIN_PURCHASES}))
SELECT chain,
       (SELECT count(*) FROM fans WHERE chain = c.chain) AS interested,
       (SELECT count(*) FROM shoppers WHERE chain = c.chain) AS buyers,
       (SELECT count(*) FROM fans JOIN shoppers USING (chain, userid) WHERE chain = c.chain) AS interested_buyers
FROM chains c WHERE chain <> ''
"""

CHAIN_AFFINITY = f"""
WITH shoppers AS (
    SELECT *, count(*) OVER (PARTITION BY rede) AS buyers
    FROM (SELECT DISTINCT rede, userid FROM ({_CHAIN_PURCHASES}) WHERE rede IS NOT NULL)
)
SELECT a.rede AS rede_a, b.rede AS rede_b, count(*) AS shared_buyers, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT userid) FROM shoppers) / (a.buyers * b.buyers) AS lift
FROM shoppers a JOIN shoppers b ON a.userid = b.userid AND a.rede < b.rede
GROUP BY a.rede, b.rede, a.buyers, b.buyers HAVING count(*) >= 5
"""
