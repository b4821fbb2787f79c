"""DuckDB SQL that profiles the columns of a refreshed mart, run against views named after the input tables."""

from kinmart.plans.builders import DIMENSION_COLUMNS, FACT_COLUMNS
from kinmart.plans.mart_sql import UPSERTED_CROSSWALK, mart_ctes
from kinmart.sources.schemas import SIGNUPS, WIFI_COUNTERS, WIFI_SESSIONS, columns

_PUBLISHED = {
    "d_clientes": DIMENSION_COLUMNS,
    "f_transacoes": FACT_COLUMNS,
    "d_interesses": ("userid", "marca", "origem"),
    "f_cadastros": ("userid", *columns(SIGNUPS)[1:]),
    "f_historico_acessos_individuais_wifi": ("userid", *columns(WIFI_SESSIONS)[1:]),
    "d_comportamento_wifi": ("userid", *columns(WIFI_COUNTERS)[1:]),
    "d_userid": ("id", "userid"),
}
# NaN values in the files are stored as null in the database.
_STORED_EXPRESSIONS = {
    "tempo_medio_conexao_minutos": "nullif(tempo_medio_conexao_minutos, 'NaN'::DOUBLE)"
}
PUBLISHED_COLUMNS = f"{mart_ctes()}, crosswalk AS ({UPSERTED_CROSSWALK}) " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count
    FROM (SELECT {_STORED_EXPRESSIONS.get(column, column)} AS cell FROM {"crosswalk" if table == "d_userid" else table})"""
    for table, column_names in _PUBLISHED.items()
    for column in column_names
)
