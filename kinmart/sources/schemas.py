"""Names and schemas of the input tables. Column names come from the source systems and are in Portuguese."""

CUSTOMERS = "stg_clientes"
RECEIPTS = "stg_transacoes"
LEASES = "d_contratos"
INTERESTS = "stg_interesses"
SIGNUPS = "stg_cadastros"
WIFI_SESSIONS = "historico_acessos_individuais_wifi"
WIFI_COUNTERS = "stg_agregacoes_acessos_individuais_wifi"
SOURCE_TABLES = (
    CUSTOMERS,
    RECEIPTS,
    LEASES,
    INTERESTS,
    SIGNUPS,
    WIFI_SESSIONS,
    WIFI_COUNTERS,
)

CUSTOMER_CHANGES = "customer_changes"
ERASURE_REQUESTS = "erasure_requests"

REGISTRY = "userid_registry"
CROSSWALK = "d_userid"

FIRST_NAMES = "first_names"
EMAIL_RULES = "email_rules"
NUMBERING_PLAN = "numbering_plan"
RULE_TABLES = (FIRST_NAMES, EMAIL_RULES, NUMBERING_PLAN)

SCHEMAS = {
    CUSTOMERS: (
        "id string, cpf string, nome string, nascimento string, genero string, email string, "
        "telefone string, cep string, atualizado timestamp_ntz"
    ),
    RECEIPTS: (
        "transacaoid string, id string, loja string, data timestamp_ntz, origem string, valor double, "
        "empreendimento string, contrato string, campanhaid string"
    ),
    LEASES: "ue string, contrato string, rede string, categoria string, ramo string",
    INTERESTS: "id string, marca string, origem string, criado timestamp_ntz",
    SIGNUPS: "id string, cadastro timestamp_ntz, origem string",
    WIFI_SESSIONS: "id bigint, empreendimento string, started timestamp_ntz, closed timestamp_ntz",
    WIFI_COUNTERS: (
        "id bigint, empreendimento string, dia_favorito string, ultima_visita timestamp_ntz, visitas bigint, "
        "visitas_l30 bigint, visitas_l365 bigint, tempo_medio_conexao_minutos double, cliente_lojista boolean"
    ),
    REGISTRY: "id string, userid string",
    CROSSWALK: "id string, userid string",
    FIRST_NAMES: "first_name string, label string, forced string",
    EMAIL_RULES: "rule_no bigint, typo string, correction string",
    NUMBERING_PLAN: "country_code string, national_prefix string, national_length int",
    ERASURE_REQUESTS: "id string, requested_at timestamp_ntz",
}
SCHEMAS[CUSTOMER_CHANGES] = f"{SCHEMAS[CUSTOMERS]}, batch_no int, deleted boolean"

# Columns used only by reports; a refresh does not require them.
_OPTIONAL_COLUMNS = {
    INTERESTS: ("criado",),
    SIGNUPS: ("cadastro", "origem"),
    ERASURE_REQUESTS: ("requested_at",),
}


def columns(table: str) -> list[str]:
    """Return the column names of ``table`` in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


def get_required_columns(table: str) -> list[str]:
    """Return the columns of ``table`` that a refresh requires."""
    return [
        name for name in columns(table) if name not in _OPTIONAL_COLUMNS.get(table, ())
    ]
