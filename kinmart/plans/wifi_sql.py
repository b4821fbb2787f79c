"""DuckDB SQL versions of the Wi-Fi reports, run against views named after the input tables."""

from kinmart.plans.marketing_sql import PURCHASES

REGISTERED_SESSIONS = """
SELECT userid, w.*, CASE WHEN closed >= started THEN closed ELSE started END AS ended
FROM (SELECT DISTINCT * FROM historico_acessos_individuais_wifi) w JOIN userid_registry r ON r.id = 'WIFI-' || w.id
WHERE started IS NOT NULL AND empreendimento IS NOT NULL
"""

COUNTERS_PER_USER = """
SELECT userid, empreendimento, count(DISTINCT w.id) AS accounts,
       first(dia_favorito ORDER BY w.visitas DESC, dia_favorito) FILTER (dia_favorito IS NOT NULL) AS dia_favorito,
       max(ultima_visita) AS ultima_visita,
       coalesce(sum(w.visitas), 0)::BIGINT AS visitas,
       coalesce(sum(visitas_l30), 0)::BIGINT AS visitas_l30,
       coalesce(sum(visitas_l365), 0)::BIGINT AS visitas_l365,
       sum(w.visitas * tempo_medio_conexao_minutos) FILTER (weighs) / sum(w.visitas) FILTER (weighs)
           AS tempo_medio_conexao_minutos,
       coalesce(bool_or(cliente_lojista), false) AS cliente_lojista
FROM (
    SELECT DISTINCT *, visitas > 0 AND NOT isnan(tempo_medio_conexao_minutos) AS weighs
    FROM stg_agregacoes_acessos_individuais_wifi
) w JOIN userid_registry r ON r.id = 'WIFI-' || w.id
GROUP BY userid, empreendimento
"""

BEHAVIOR_FROM_SESSIONS = f"""
WITH sessions AS (SELECT *, started::DATE AS visit FROM ({REGISTERED_SESSIONS}) WHERE started < TIMESTAMP '2025-01-01'),
favourites AS (
    SELECT userid, empreendimento, isodow(visit) AS weekday FROM sessions GROUP BY userid, empreendimento, weekday
    QUALIFY row_number() OVER (PARTITION BY userid, empreendimento ORDER BY count(DISTINCT visit) DESC, weekday) = 1
)
SELECT userid, empreendimento,
       ['segunda', 'terça', 'quarta', 'quinta', 'sexta', 'sábado', 'domingo'][min(weekday)] AS dia_favorito,
       max(started) AS ultima_visita, count(DISTINCT visit) AS visitas,
       count(DISTINCT visit) FILTER (DATE '2025-01-01' - visit <= 30) AS visitas_l30,
       count(DISTINCT visit) FILTER (DATE '2025-01-01' - visit <= 365) AS visitas_l365,
       avg((epoch_us(closed) - epoch_us(started)) / 6e7) FILTER (closed >= started) AS tempo_medio_conexao_minutos
FROM sessions JOIN favourites USING (userid, empreendimento) GROUP BY userid, empreendimento
"""

PURCHASE_CONVERSION = f"""
WITH bought AS ({PURCHASES})
SELECT empreendimento, date_trunc('month', started)::DATE AS month,
       count(*) AS sessions, count(*) FILTER (converts) AS converted, converted / sessions AS rate
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM bought p
        WHERE p.userid = s.userid AND p.empreendimento = s.empreendimento
          AND data BETWEEN started AND ended + INTERVAL 60 MINUTE
    ) AS converts
    FROM ({REGISTERED_SESSIONS}) s
) GROUP BY empreendimento, month
"""

VISITS = f"""
WITH marked AS (
    SELECT *, coalesce(started >= INTERVAL 30 MINUTE + max(ended) OVER (
        PARTITION BY userid, empreendimento ORDER BY started ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM ({REGISTERED_SESSIONS})
)
SELECT userid, empreendimento, min(started) AS visit_start, max(ended) AS visit_end, count(*) AS sessions
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY userid, empreendimento ORDER BY started) AS visit FROM marked)
GROUP BY userid, empreendimento, visit
"""

PEAK_OCCUPANCY = f"""
WITH visits AS ({VISITS}), moments AS (
    SELECT empreendimento, greatest(visit_start, month) AS moment, visit_start >= month AS arrives
    FROM visits, generate_series(date_trunc('month', visit_start), visit_end, INTERVAL 1 MONTH) months(month)
)
SELECT empreendimento, date_trunc('month', moment)::DATE AS month, count(*) FILTER (arrives) AS visits,
       max(people) AS peak_people, first(moment ORDER BY people DESC, moment) AS peak_at
FROM (
    SELECT *, (
        SELECT count(*) FROM visits b
        WHERE b.empreendimento = a.empreendimento AND moment BETWEEN b.visit_start AND b.visit_end
    ) AS people
    FROM moments a
) GROUP BY empreendimento, month
"""
