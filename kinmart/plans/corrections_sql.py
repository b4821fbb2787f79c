"""DuckDB SQL equivalents of the erasure, merge and split jobs, run against views named after the input tables."""

from kinmart.plans.identity_sql import merge_map_sql
from kinmart.plans.mart_sql import (
    ACTIVITY_TABLES,
    EMPTY_REGISTRY,
    UPSERTED_CROSSWALK,
    updated_registry_sql,
    dimension_sql,
    mart_ctes,
)

_TABLES = {name: name for name in ("d_clientes", *ACTIVITY_TABLES.values())}
_ERASED_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(e.userid) AS rows_erased, count(DISTINCT e.userid) AS users_erased,
        count(*) - count(e.userid) AS row_count, count(DISTINCT t.userid) FILTER (e.userid IS NULL) AS user_count
    FROM {relation} t LEFT JOIN erased e ON t.userid = e.userid"""
    for name, relation in (
        _TABLES | {"d_userid": "crosswalk", "userid_registry": "updated"}
    ).items()
)
ERASURE_COUNTS = f"""
{mart_ctes()}, crosswalk AS ({UPSERTED_CROSSWALK}),
erased AS (SELECT DISTINCT userid FROM crosswalk JOIN erasure_requests USING (id))
{_ERASED_ROW_COUNTS}
"""

_ACTIVITY = " UNION ALL ".join(
    f"SELECT userid FROM {table}" for table in ACTIVITY_TABLES.values()
)
MERGED_USERS = f"""
{mart_ctes()}, merges AS ({merge_map_sql("updated")}),
merged AS (SELECT id, merged_userid AS userid FROM updated JOIN merges USING (userid)),
activity AS (SELECT merged_userid AS userid, count(*) AS n FROM ({_ACTIVITY}) JOIN merges USING (userid) GROUP BY 1)
SELECT userid, former_users, id_count, nome, atualizado, coalesce(n, 0) AS activity_rows
FROM (
    SELECT coalesce(merged_userid, c.userid) AS userid, count(DISTINCT c.userid) AS former_users, count(*) AS id_count
    FROM ({UPSERTED_CROSSWALK}) c LEFT JOIN merges USING (userid) GROUP BY 1
) LEFT JOIN ({dimension_sql("stg_clientes", "merged")}) USING (userid) LEFT JOIN activity USING (userid)
"""

_IS_PLACEHOLDER = "len(list_distinct(regexp_extract_all(cpf, '[0-9]'))) < 2"
SPLIT_USERS = f"""
WITH cleaned AS (SELECT * REPLACE (CASE WHEN NOT {_IS_PLACEHOLDER} THEN cpf END AS cpf) FROM stg_clientes),
moves AS (
    SELECT id, c.userid AS former_userid, coalesce(n.userid, substr(sha256(id), 1, 20)) AS userid
    FROM ({UPSERTED_CROSSWALK}) c LEFT JOIN ({updated_registry_sql("cleaned", EMPTY_REGISTRY)}) n USING (id)
    WHERE c.userid IN (SELECT substr(sha256(cpf), 1, 20) FROM stg_clientes WHERE {_IS_PLACEHOLDER})
),
corrected AS (
    SELECT id, coalesce(m.userid, r.userid) AS userid
    FROM ({updated_registry_sql("stg_clientes", "userid_registry")}) r LEFT JOIN moves m USING (id)
),
activity AS ({mart_ctes("corrected")} SELECT userid, count(*) AS n FROM ({_ACTIVITY}) GROUP BY 1)
SELECT id, former_userid, userid, cpf, nome, coalesce(n, 0) AS activity_rows
FROM moves LEFT JOIN ({dimension_sql("cleaned", "corrected")}) USING (userid) LEFT JOIN activity USING (userid)
"""
