"""The proposed repairs, as DuckDB SQL over views named like the input tables."""

from kinmart.plans.cleansing_sql import FIRST_NAME, REPAIRED_EMAILS

# DuckDB measures edit distance in bytes, so this holds where the hosts concerned are ASCII.
SUGGESTED_HOSTS = f"""
WITH emails AS MATERIALIZED ({REPAIRED_EMAILS}),
hosts AS (
    SELECT lower(trim(split_part(email, '@', -1), ' ')) AS host, count(*) AS uses
    FROM emails WHERE contains(email, '@') GROUP BY host HAVING host <> ''
)
SELECT a.host, a.uses AS host_rows, b.host AS suggestion, b.uses AS suggestion_rows,
       levenshtein(a.host, b.host)::INTEGER AS distance
FROM hosts a JOIN hosts b ON b.uses >= 20 * a.uses
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY a.host ORDER BY distance, b.uses DESC, b.host) = 1
"""

EXTENDED_FIRST_NAMES = f"""
SELECT first_name, label, forced, NULL::BIGINT AS answers FROM first_names
UNION ALL
SELECT name, CASE WHEN tenths >= 9 THEN 'female' WHEN tenths >= 7 THEN 'mostly_female' WHEN tenths > 3 THEN 'either'
                  WHEN tenths > 1 THEN 'mostly_male' ELSE 'male' END, NULL, answers
FROM (
    SELECT name, count(*) AS answers, 10 * count(*) FILTER (genero = 'FEMININO') / count(*) AS tenths
    FROM (SELECT DISTINCT {FIRST_NAME} AS name, id, genero FROM stg_clientes)
    WHERE id IS NOT NULL AND genero IN ('MASCULINO', 'FEMININO') AND name <> '' GROUP BY name
)
WHERE answers >= 3 AND name NOT IN (SELECT first_name FROM first_names)
"""

RECOVERED_IDS = """
SELECT a.id, row_count, r.id AS registered_id, userid
FROM (
    SELECT id, count(*) AS row_count
    FROM (SELECT id FROM stg_transacoes UNION ALL SELECT id FROM stg_interesses UNION ALL SELECT id FROM stg_cadastros)
    WHERE id NOT IN (SELECT id FROM userid_registry) GROUP BY id
) a JOIN userid_registry r
  ON upper(regexp_replace(a.id, '[[:space:]]', '', 'g')) = upper(regexp_replace(r.id, '[[:space:]]', '', 'g'))
QUALIFY count(*) OVER (PARTITION BY a.id) = 1
"""

RECOVERED_LEASES = """
SELECT empreendimento, t.contrato, receipt_rows, c.contrato AS listed_contrato, rede
FROM (
    SELECT empreendimento, contrato, count(*) AS receipt_rows
    FROM stg_transacoes GROUP BY ALL
) t JOIN (SELECT ue, contrato, min(rede) AS rede FROM d_contratos GROUP BY ALL) c
  ON empreendimento IS NOT DISTINCT FROM ue
 AND nullif(ltrim(trim(t.contrato, ' '), '0'), '') = ltrim(trim(c.contrato, ' '), '0')
QUALIFY count(*) OVER (PARTITION BY empreendimento, t.contrato) = 1 AND t.contrato <> c.contrato
"""
