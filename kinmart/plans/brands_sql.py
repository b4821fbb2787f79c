"""Name cleaning as DuckDB SQL over views named after the input tables. The similarity score has no SQL equivalent."""


def clean_name_sql(text: str) -> str:
    """Return a SQL expression that normalizes ``text`` to ASCII letters and single spaces."""
    for char, replacement in zip(
        "ßæÆœŒøØ\N{NO-BREAK SPACE}", ("ss", "ae", "AE", "oe", "OE", "o", "O", " ")
    ):
        text = f"replace({text}, '{char}', '{replacement}')"
    letters = f"regexp_replace(strip_accents({text}), '[^A-Za-z[:space:]]', '', 'g')"
    return f"trim(regexp_replace({letters}, '[[:space:]]+', ' ', 'g'), ' ')"


CLEANED_BRAND_NAMES = f"""
SELECT marca, {clean_name_sql("marca")} AS name, count(*) AS row_count
FROM stg_interesses WHERE marca IS NOT NULL GROUP BY marca
"""
