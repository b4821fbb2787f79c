"""DuckDB SQL for the customer dimension after three change batches, using a full refresh per batch."""

from kinmart.plans.mart_sql import UPDATED_REGISTRY, updated_registry_sql, dimension_sql

_REFRESHES = ", ".join(
    f"""records_{batch_no} AS (
        SELECT * FROM records_{batch_no - 1} r
        WHERE NOT EXISTS (SELECT 1 FROM customer_changes c WHERE batch_no = {batch_no} AND c.id = r.id)
        UNION ALL
        SELECT * EXCLUDE (batch_no, deleted) FROM customer_changes WHERE batch_no = {batch_no} AND deleted IS NOT TRUE
    ), registry_{batch_no} AS ({updated_registry_sql(f"records_{batch_no}", f"registry_{batch_no - 1}")})"""
    for batch_no in (1, 2, 3)
)
CHANGED_DIMENSION = f"""
WITH records_0 AS (SELECT * FROM stg_clientes), registry_0 AS ({UPDATED_REGISTRY}), {_REFRESHES}
{dimension_sql("records_3", "registry_3")}
"""
