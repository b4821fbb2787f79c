"""Generators for messy, empty and edge-case variants of a dataset. All added values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kinmart.sources import schemas

# Each set of overrides is applied to an independently sampled third of the table's rows.
HOT_KEY_VALUES = {
    schemas.CUSTOMERS: [
        {"cpf": "12345678900"},
        {"email": "nobody@shop.example", "nome": "Cliente Anônimo"},
        {"atualizado": datetime(2018, 11, 4, 0, 30)},
    ],
    schemas.RECEIPTS: [{"id": "WIFI-1"}, {"empreendimento": "UE01", "contrato": None}],
    schemas.INTERESTS: [{"id": "WIFI-1"}],
    schemas.SIGNUPS: [{"id": "WIFI-1"}],
    schemas.WIFI_SESSIONS: [{"id": 1, "empreendimento": "UE01"}],
    schemas.WIFI_COUNTERS: [{"id": 1}],
    schemas.REGISTRY: [{"userid": "f" * 20}],
    schemas.CUSTOMER_CHANGES: [
        {"email": "nobody@shop.example", "nome": "Cliente Anônimo"}
    ],
}
EDGE_IDS = [f"{system}-{n}" for system in ("WIFI", "APP", "app") for n in range(25)]
EDGE_IDS += ["", "-", "X", "WIFI--1", "APP-1 ", "🌸-1"]
EDGE_CASE_ROW_COUNTS = {
    schemas.RECEIPTS: 2_000,
    schemas.WIFI_SESSIONS: 1_000,
    schemas.LEASES: 30,
}
EDGE_CASE_ROW_COUNTS |= {schemas.CUSTOMER_CHANGES: 24, schemas.ERASURE_REQUESTS: 16}


def write_messy_dataset(source_dir: str, target_dir: Path) -> str:
    """Write the tables with hot keys, nulls in every column, duplicate rows and one heavily duplicated row."""
    rng = random.Random(7)
    for name in schemas.SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for overrides in HOT_KEY_VALUES.get(name, []):
            for row in rng.sample(rows, len(rows) // 3):
                row.update(overrides)
        if name in schemas.SOURCE_TABLES:
            duplicate_rows = [rows[-1]] * (len(rows) // 4)
            rows = [
                {
                    column: None if rng.random() < 0.04 else value
                    for column, value in row.items()
                }
                for row in rows
            ]
            rows += rng.sample(rows, len(rows) // 10) + (
                [] if name == schemas.LEASES else duplicate_rows
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_dataset(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    for name in schemas.SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _get_boundary_values(source_dir: str) -> dict[str, dict[str, list]]:
    """Return values on or near business rule boundaries for each column of each source table."""
    first_name_rows = pq.read_table(
        f"{source_dir}/{schemas.FIRST_NAMES}.parquet"
    ).to_pylist()
    known_names = [row["first_name"] for row in first_name_rows[:8]]
    forced_names = [row["first_name"] for row in first_name_rows if row["forced"]]
    days = [
        "2016-01-01",
        "2017-01-01",
        "2021-01-01",
        "2023-01-31",
        "2024-01-01",
        "2024-01-02",
        "2024-07-01",
    ]
    days += ["2024-12-02", "2025-01-01"]
    epsilon = timedelta(microseconds=1)
    offsets = [
        0 * epsilon,
        epsilon,
        -epsilon,
        timedelta(minutes=30),
        timedelta(hours=1),
        timedelta(90),
        timedelta(90) + epsilon,
    ]
    timestamps = [
        datetime.fromisoformat(day) + offset for day in days for offset in offsets
    ]
    # The last two values sort in opposite orders by code point and by UTF-16 code unit.
    texts = [
        "",
        " ",
        "a",
        "a ",
        "A",
        "\t",
        "é",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "🌸",
    ]
    brands = [
        "Zolla",
        "Zola",
        "ZOLA",
        "Zóla 1",
        "123",
        "",
        "Bravolta Modas",
        "Bravota Modas",
        "C&A",
        "Жар",
    ]
    venues = ["UE01", "UE02", "", "ue01"]
    leases = ["1", "01", "", "2", "3", " 4"]
    accounts = list(range(-1, 28))
    amounts = [
        0.0,
        1.005,
        99.99,
        100.0,
        300.0,
        300.005,
        500.0,
        750.0,
        1000.0,
        1000.01,
        -5.125,
        1e9,
        float("nan"),
    ]
    values_by_table = {
        schemas.CUSTOMERS: [
            EDGE_IDS,
            [None, None, "", " ", "0" * 11, "123.456.789-09", "12345678909"] * 40
            + [f"{n:011d}" for n in range(120)],
            [
                "",
                " ",
                "b",
                "ab",
                "B ",
                *known_names,
                f"{known_names[0]} {forced_names[0].upper()}",
                f"{forced_names[1]}_",
                forced_names[2],
            ],
            [
                "1990-01-01",
                " 01/02/2003 ",
                "2007-01-06",
                "2007-01-07",
                "2030-01-01T23:59:59",
                "29/02/2023",
                "",
            ],
            ["MASCULINO", "FEMININO", "F", "", " "],
            ["", "a", "aa", " ", "a@b@", "x@zumai.example.com.com"] * 20
            + [f"{n}@mail.example" for n in range(99)],
            [
                "",
                "+",
                "00",
                "0",
                "(11) 90595-3004",
                "0 47 11 90595 3004",
                "5511905953004",
                "0047 83 21331831",
            ],
            texts,
            timestamps,
        ],
        schemas.RECEIPTS: [
            *(
                [f"T{n}{space}" for n in range(600) for space in ("", " ")],
                EDGE_IDS,
                brands,
                timestamps,
                texts,
            ),
            *(amounts, venues, leases, ["A", "a", "B", ""]),
        ],
        schemas.LEASES: [venues, leases, brands, texts, texts],
        schemas.INTERESTS: [EDGE_IDS, brands, texts, timestamps],
        schemas.SIGNUPS: [EDGE_IDS, timestamps, texts],
        schemas.WIFI_SESSIONS: [accounts, venues, timestamps, timestamps],
        schemas.WIFI_COUNTERS: [
            *(
                accounts,
                venues,
                texts,
                timestamps,
                [0, 1, -3, 5, 2**40],
                [0, 1],
                [0, 2],
            ),
            *([0.0, 1.5, -2.0, float("nan")], [True, False]),
        ],
        schemas.ERASURE_REQUESTS: [EDGE_IDS, timestamps],
    }
    changed_ids = EDGE_IDS + [f"NEW-{n}" for n in range(40)]
    values_by_table[schemas.CUSTOMER_CHANGES] = [
        changed_ids,
        *values_by_table[schemas.CUSTOMERS][1:],
        [1, 2, 3],
        [True, False, False],
    ]
    return {
        name: dict(zip(schemas.columns(name), values, strict=True))
        for name, values in values_by_table.items()
    }


def write_edge_case_dataset(source_dir: str, target_dir: Path) -> str:
    """Write low-cardinality tables in which ties, nulls and boundary values often coincide. Rule tables are unchanged."""
    rng = random.Random(11)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in schemas.RULE_TABLES
    }
    for name, values_by_column in _get_boundary_values(source_dir).items():
        rows = [
            {
                column: None if rng.random() < 0.15 else rng.choice(values)
                for column, values in values_by_column.items()
            }
            for _ in range(EDGE_CASE_ROW_COUNTS.get(name, 300))
        ]
        near_duplicates = [
            row | {rng.choice(list(values_by_column)): None}
            for row in rng.sample(rows, len(rows) // 4)
        ]
        tables[name] = rows + near_duplicates + rng.sample(rows, len(rows) // 8)
    for change in tables[schemas.CUSTOMER_CHANGES]:
        change["batch_no"] = change["batch_no"] or 1
    for name in (schemas.REGISTRY, schemas.CROSSWALK):
        known_ids = rng.sample(EDGE_IDS, len(EDGE_IDS) * 3 // 4)
        tables[name] = [
            {"id": source_id, "userid": f"{rng.randrange(45):020x}"}
            for source_id in known_ids
        ]
    for name, rows in tables.items():
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
