"""DuckDB SQL equivalents of the cleansing jobs, run against views named after the input tables.

The lowercase template functions accept any relation of customer records, so the dimension query can reuse them.
"""

RECORD_ORDER = "atualizado, id, cpf, nome, nascimento, genero, email, telefone, cep"
ATTRIBUTES = ("nome", "nascimento", "genero", "email", "telefone", "cep")
FIRST_NAME = "upper(substr(split_part(nome, ' ', 1), 1, 1)) || lower(substr(split_part(nome, ' ', 1), 2))"
BACKWARD_FILL = "first_value({} IGNORE NULLS) OVER (same ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
FORWARD_FILL = "last_value({} IGNORE NULLS) OVER (same ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def fill_nulls_sql(
    records: str,
    key: str,
    columns: tuple[str, ...],
    fill_templates: tuple[str, ...] = (BACKWARD_FILL, FORWARD_FILL),
) -> str:
    """Return SQL that fills nulls in ``columns`` from other rows of ``records`` with the same ``key``."""
    fill_exprs = (
        f"CASE WHEN {key} IS NULL THEN {column} ELSE coalesce({', '.join(t.format(column) for t in fill_templates)}) END AS {column}"
        for column in columns
    )
    window = f"PARTITION BY {key} ORDER BY {RECORD_ORDER}"
    return f"SELECT * REPLACE ({', '.join(fill_exprs)}) FROM {records} WINDOW same AS ({window})"


def gendered(records: str) -> str:
    """Return SQL that adds ``forced``, ``guess`` and ``new_genero``. Only single-word name overrides are supported."""
    override_match = (
        r"list_has_any(regexp_extract_all(lower(nome), '[\pL\pN_]+'),"
        " (SELECT list(lower(first_name)) FROM first_names WHERE forced = '{0}')) THEN '{0}'"
    )
    return f"""
    SELECT *, CASE WHEN coalesce(forced, genero, guess) IN ('MASCULINO', 'FEMININO')
                   THEN coalesce(forced, genero, guess) ELSE 'NÃO INFORMADO' END AS new_genero
    FROM (
        SELECT r.*,
               CASE WHEN {override_match.format("FEMININO")} WHEN {override_match.format("MASCULINO")} END AS forced,
               CASE f.label WHEN 'male' THEN 'MASCULINO' WHEN 'female' THEN 'FEMININO' END AS guess
        FROM {records} r LEFT JOIN first_names f ON f.first_name = {FIRST_NAME}
    )"""


def repaired(records: str) -> str:
    """Return SQL that adds ``new_email``, the email address with known typos corrected."""
    return rf"""
    SELECT r.*, list_reduce(
        rules,
        lambda text, rule: if(contains(text[1], rule[3]), [regexp_replace(text[1], rule[1], rule[2], 'g')], text),
        [regexp_replace(email, '\.com\.com$', '.com')]
    )[1] AS new_email
    FROM {records} r, (
        SELECT coalesce(list(
            [replace(regexp_escape(typo), '\.', '.'), replace(correction, '\', '\\'), split_part(typo, '.', 1)]
            ORDER BY rule_no
        ), []) AS rules
        FROM email_rules
    )"""


def phoned(records: str) -> str:
    """Return SQL that adds ``new_telefone``, the normalized phone number (null if invalid)."""
    return rf"""
    SELECT *, CASE WHEN EXISTS (
        SELECT 1 FROM numbering_plan
        WHERE starts_with(number, country_code || national_prefix)
          AND length(number) = length(country_code) + national_length
    ) THEN number END AS new_telefone
    FROM (
        SELECT *, CASE
            WHEN NOT regexp_full_match(dialled, '\+?[0-9]+') THEN NULL
            WHEN dialled LIKE '+%' THEN substr(dialled, 2)
            WHEN dialled LIKE '00%' THEN substr(dialled, 5)
            WHEN dialled LIKE '0%' AND length(dialled) IN (13, 14) THEN '55' || substr(dialled, 4)
            WHEN dialled LIKE '0%' THEN '55' || substr(dialled, 2)
            WHEN dialled LIKE '55%' AND length(dialled) IN (12, 13) THEN dialled
            ELSE '55' || dialled END AS number
        FROM (SELECT *, regexp_replace(telefone, '[[:space:]()./-]', '', 'g') AS dialled FROM {records})
    )"""


def aged(records: str) -> str:
    """Return SQL that adds ``new_nascimento`` (parsed birth date), ``idade`` (age) and ``faixa_etaria`` (age band)."""
    return rf"""
    SELECT *,
           CASE WHEN parsed BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN parsed END AS new_nascimento,
           floor((DATE '2025-01-01' - new_nascimento) / 365)::INTEGER AS idade,
           CASE WHEN idade IS NULL THEN 'desconhecido' WHEN idade < 18 THEN '< 18' WHEN idade < 30 THEN '18 a 29'
                WHEN idade >= 70 THEN '70+' ELSE (idade // 10) || '0 a ' || (idade // 10) || '9' END AS faixa_etaria
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(nascimento, ' *\d\d/\d\d/\d\d\d\d *')
            THEN try_strptime(trim(nascimento, ' '), '%d/%m/%Y')
            WHEN regexp_full_match(nascimento, ' *\d\d\d\d-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
            THEN try_strptime(substr(trim(nascimento, ' '), 1, 10), '%Y-%m-%d')
            END::DATE AS parsed
        FROM {records}
    )"""


def fill_tax_ids_sql(records: str) -> str:
    """Return SQL that adds the ``nomeemail`` contact key and fills missing tax ids within each key."""
    return fill_nulls_sql(
        f"(SELECT *, email || nome AS nomeemail FROM {records})", "nomeemail", ("cpf",)
    )


FILLED_TAX_IDS = fill_tax_ids_sql("stg_clientes")

FILLED_ATTRIBUTES = fill_nulls_sql("stg_clientes", "cpf", ATTRIBUTES)

RESOLVED_GENDERS = f"""
SELECT id, nome, genero AS genero_raw, new_genero AS genero,
       CASE WHEN forced IS NOT NULL THEN 'forced' WHEN g.genero IS NOT NULL THEN 'stored'
            WHEN guess IS NOT NULL THEN 'first_name' ELSE 'none' END AS decided_by
FROM ({gendered("stg_clientes")}) g
"""

REPAIRED_EMAILS = f"""
SELECT id, r.email AS email_raw, new_email AS email, new_email IS DISTINCT FROM r.email AS changed
FROM ({repaired("stg_clientes")}) r
"""

STANDARD_PHONES = f"SELECT id, telefone AS telefone_raw, new_telefone AS telefone FROM ({phoned('stg_clientes')})"

AGE_BANDS = f"""
SELECT id, nascimento AS nascimento_raw, new_nascimento AS nascimento, idade, faixa_etaria
FROM ({aged("stg_clientes")})
"""

FIRST_SIGNUPS = """
SELECT id, origem, userid,
       CASE WHEN userid IS NOT NULL
            THEN strftime(min(cadastro) OVER (PARTITION BY userid), '%Y-%m-%d %H:%M:%S') END AS cadastro
FROM stg_cadastros LEFT JOIN userid_registry USING (id)
"""
