"""Reconciliation outcomes for staged receipts, as DuckDB SQL over views named after the input tables."""

from kinmart.plans.mart_sql import RECEIPT_ORDER, RECEIPTS, UPDATED_REGISTRY

RECEIPT_OUTCOMES = f"""
WITH excluded AS (
    SELECT t.*, CASE WHEN data IS NULL THEN 'undated' WHEN data < TIMESTAMP '2017-01-01' THEN 'before_cut'
                     WHEN userid IS NULL THEN 'unresolved' END AS reason
    FROM {RECEIPTS} t LEFT JOIN ({UPDATED_REGISTRY}) USING (id)
), followed AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN reason
                   WHEN row_number() OVER (PARTITION BY reason, transacaoid ORDER BY {RECEIPT_ORDER}) = 1
                   THEN 'published'
                   WHEN transacaoid IS NULL THEN 'no_number' ELSE 'duplicate' END AS outcome
    FROM excluded t
)
SELECT empreendimento, date_trunc('month', data)::DATE AS month, outcome, count(*) AS row_count,
       coalesce(sum(valor), 0) AS amount
FROM followed GROUP BY ALL
"""
