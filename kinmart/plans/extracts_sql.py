"""DuckDB SQL equivalent of the export job, run against views named after the input tables."""

from kinmart.plans.mart_sql import NEWEST_FIRST

NUMBERED_RECENT_RECORDS = f"""
SELECT row_number() OVER (ORDER BY {NEWEST_FIRST}) AS row_no, *
FROM (SELECT DISTINCT * FROM stg_clientes WHERE atualizado > TIMESTAMP '2016-01-01')
"""
