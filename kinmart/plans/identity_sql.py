"""DuckDB SQL equivalents of the identity jobs, run against views named after the input tables."""

from kinmart.plans.cleansing_sql import ATTRIBUTES, FILLED_TAX_IDS, phoned
from kinmart.plans.mart_sql import (
    EMPTY_REGISTRY,
    UPDATED_REGISTRY,
    updated_registry_sql,
)

SPLIT_IDENTITIES = f"""
SELECT cpf, userid, count(DISTINCT id) AS id_count, count(*) OVER (PARTITION BY cpf) AS user_count,
       userid = substr(sha256(cpf), 1, 20) AS is_current
FROM ({FILLED_TAX_IDS}) JOIN ({UPDATED_REGISTRY}) USING (id)
WHERE cpf IS NOT NULL GROUP BY cpf, userid QUALIFY user_count > 1
"""

REGISTRY_DRIFT = f"""
SELECT id, r.userid, f.userid AS fresh_userid, CASE WHEN f.userid IS NULL THEN 'lost' ELSE 'changed' END AS drift
FROM userid_registry r LEFT JOIN ({updated_registry_sql("stg_clientes", EMPTY_REGISTRY)}) f USING (id)
WHERE r.userid IS DISTINCT FROM f.userid
"""

_RUN_INPUTS = [
    *(
        f"(SELECT * FROM stg_clientes WHERE atualizado < TIMESTAMP '{year}-01-01')"
        for year in range(2021, 2025)
    ),
    "stg_clientes",
]
_RUNS = " UNION ALL ".join(
    f"SELECT id, userid, {run} AS run FROM ({updated_registry_sql(view, EMPTY_REGISTRY)})"
    for run, view in enumerate(_RUN_INPUTS, 1)
)
REPLAYED_REGISTRY = f"SELECT id, arg_min(userid, run) AS userid, min(run) AS first_run FROM ({_RUNS}) GROUP BY id"

SOURCE_OVERLAP = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS users
    FROM (SELECT DISTINCT split_part(id, '-', 1) AS source, userid FROM userid_registry)
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_users, a.users AS users_a, b.users AS users_b,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members a JOIN members b ON a.userid = b.userid AND a.source < b.source
GROUP BY a.source, b.source, a.users, b.users
"""

_TAX_KEYS = """
    SELECT id, digits AS link FROM (SELECT id, regexp_replace(cpf, '[^0-9]', '', 'g') AS digits FROM stg_clientes)
    WHERE id IS NOT NULL AND length(digits) = 11 AND digits <> repeat(digits[1], 11)"""
# Transitive closure: all pairs of connected nodes. Requires the ``nodes`` and ``holdings`` relations.
_REACHABILITY_CTES = """
    edges AS (SELECT DISTINCT a.node AS a, b.node AS b FROM holdings a JOIN holdings b USING (link)),
    reach(node, other) AS (SELECT node, node FROM nodes UNION SELECT node, b FROM reach JOIN edges ON other = a)"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE nodes AS (SELECT DISTINCT id AS node FROM stg_clientes WHERE id IS NOT NULL),
holdings AS (
    SELECT id AS node, [link] AS link FROM ({_TAX_KEYS})
    UNION SELECT id, [lower(trim(email, ' ')), lower(trim(nome, ' '))] FROM stg_clientes
    WHERE id IS NOT NULL AND trim(email, ' ') <> '' AND trim(nome, ' ') <> ''
), {_REACHABILITY_CTES}
SELECT node AS id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY node
"""


def merge_map_sql(registry: str) -> str:
    """Return SQL that maps each user id in ``registry`` to the user id its group is merged into."""
    return f"""
    WITH RECURSIVE nodes AS (SELECT userid AS node, count(*) AS entries FROM {registry} GROUP BY userid),
    holdings AS (SELECT DISTINCT userid AS node, link FROM ({_TAX_KEYS}) JOIN {registry} USING (id)), {_REACHABILITY_CTES}
    SELECT r.node AS userid, first(other ORDER BY entries DESC, other) AS merged_userid, count(*) AS group_size
    FROM reach r JOIN nodes n ON n.node = r.other GROUP BY r.node"""


USER_MERGE_MAP = merge_map_sql("userid_registry")

HOUSEHOLDS = f"""
WITH RECURSIVE nodes AS (SELECT DISTINCT userid AS node FROM userid_registry),
contacts AS (
    SELECT DISTINCT userid AS node, unnest([
        CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END,
        CASE WHEN NOT ends_with(new_telefone, repeat(new_telefone[-1], 8)) THEN new_telefone END
    ]) AS link
    FROM ({phoned("stg_clientes")}) JOIN userid_registry USING (id)
), overused AS (SELECT link FROM contacts WHERE link IS NOT NULL GROUP BY link HAVING count(*) > 25),
dummy_keys AS (
    SELECT cpf AS key FROM stg_clientes WHERE len(list_distinct(regexp_extract_all(cpf, '[0-9]'))) < 2
    UNION SELECT email || nome FROM stg_clientes JOIN overused ON link = lower(trim(email, ' '))
), holdings AS (
    SELECT * FROM contacts ANTI JOIN overused USING (link) ANTI JOIN dummy_keys ON node = substr(sha256(key), 1, 20)
), {_REACHABILITY_CTES}
SELECT node AS userid, min(other) AS household_id, count(*) AS household_size FROM reach GROUP BY node
"""

_LATEST_VALUES = ", ".join(
    f"first({column} ORDER BY atualizado DESC, {column}) FILTER (trim({column}, ' ') <> '') AS {column}"
    for column in ("cpf", *ATTRIBUTES)
)
GOLDEN_RECORDS = f"""
SELECT userid, {_LATEST_VALUES}, max(atualizado) AS atualizado, count(*) AS records
FROM stg_clientes JOIN userid_registry USING (id) GROUP BY userid
"""

CONTACT_HISTORY = """
WITH states AS (
    SELECT userid, email, telefone, cep, atualizado AS valid_from
    FROM stg_clientes JOIN userid_registry USING (id) WHERE atualizado IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, atualizado ORDER BY email, telefone, cep) = 1
), openers AS (
    SELECT * FROM states
    QUALIFY [email, telefone, cep]
        IS DISTINCT FROM lag([email, telefone, cep]) OVER (PARTITION BY userid ORDER BY valid_from)
)
SELECT userid, (row_number() OVER same)::INTEGER AS version_no, email, telefone, cep, valid_from,
       lead(valid_from) OVER same AS valid_to
FROM openers WINDOW same AS (PARTITION BY userid ORDER BY valid_from)
"""
