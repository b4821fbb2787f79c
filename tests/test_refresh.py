"""End-to-end refresh tests on a dataset small enough to verify by hand. All customer data is synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinmart.plans import mart as jobs
from kinmart.plans import mart_sql
from kinmart.sources import schemas
from kinmart.sources.mart import MART_TABLES, Mart
from kinmart.sources.staging import MissingInputError, open_staging
from kinmart.sources.tables import CorruptTableError
from tests.support import (
    assert_same_rows,
    at,
    run_duckdb_query,
    collect_rows,
    make_staging,
    table,
)

ANA = "f6e0a1e2ac41945a9aa7"
BIA = "0150cdd9d3be76fbd280"
JOAO = "9b871512327c09ce91dd"
NAMELESS = "7f227a386798a99b4dff"
MARIA = "556d7dc3a115356350f1"
LATER_BIA = "3538a1ef2e113da64249"
RECORDS = [
    (
        "APP-1",
        "111",
        "Ana Lima",
        "1990-05-01",
        None,
        "ana@gmai.com",
        "(11) 98765-4321",
        "01001000",
        at("2020-01-01"),
    ),
    (
        "WIFI-2",
        None,
        "Ana Lima",
        None,
        None,
        "ana@gmai.com",
        None,
        None,
        at("2023-01-01"),
    ),
    (
        "APP-3",
        None,
        "Bia Reis",
        "2000-01-01",
        "FEMININO",
        "bia@x.com",
        None,
        "20040002",
        at("2019-01-01"),
    ),
    (
        "WIFI-4",
        None,
        "Bia Reis",
        None,
        "OUTRO",
        "bia@x.com",
        "123",
        None,
        at("2022-01-01"),
    ),
    ("APP-5", None, "Sem Contato", None, None, None, None, None, at("2021-01-01")),
    (
        "APP-6",
        "222",
        "Joao Velho",
        "1950-01-01",
        "MASCULINO",
        None,
        None,
        None,
        at("2016-01-01"),
    ),
    (
        "APP-7",
        None,
        None,
        "junk",
        None,
        "z@hotmail.com.com",
        None,
        None,
        at("2021-06-01"),
    ),
    (
        "APP-8",
        "333",
        "Maria Junior",
        "2007-01-06",
        "FEMININO",
        None,
        None,
        None,
        at("2018-01-01"),
    ),
]
RECEIPTS = [
    ("T1", "APP-1", at("2017-01-01"), 100.0, "V1", "C1"),
    ("T1", "APP-8", at("2017-01-02"), 100.0, "V1", "C1"),
    ("T2", "APP-1", at("2016-12-31"), 50.0, "V1", "C1"),
    ("T3", "APP-5", at("2020-01-01"), 50.0, "V1", "C1"),
    ("T4", "APP-6", at("2020-01-01"), 1000.0, "V2", "C9"),
    ("T5", "WIFI-4", at("2020-01-01"), float("nan"), "V1", None),
]
LEASES = [("C1", "Beta"), ("C1", "Alfa"), (None, "Gama")]
REGISTRY = {
    "APP-1": ANA,
    "WIFI-2": ANA,
    "APP-3": BIA,
    "WIFI-4": BIA,
    "APP-6": JOAO,
    "APP-7": NAMELESS,
    "APP-8": MARIA,
}


def make_example_staging(spark, records=RECORDS):
    receipt_columns = (
        "transacaoid",
        "id",
        "data",
        "valor",
        "empreendimento",
        "contrato",
    )
    return make_staging(
        spark,
        stg_clientes=[
            dict(zip(schemas.columns(schemas.CUSTOMERS), record)) for record in records
        ],
        stg_transacoes=[dict(zip(receipt_columns, receipt)) for receipt in RECEIPTS],
        d_contratos=[
            {"ue": "V1", "contrato": lease, "rede": chain} for lease, chain in LEASES
        ],
        stg_interesses=[
            {"id": source_id, "marca": "Zola!"}
            for source_id in ("APP-1", "APP-1", "APP-5", None)
        ],
        stg_cadastros=[{"id": source_id} for source_id in ("APP-1", "APP-1", "app-1")],
        historico_acessos_individuais_wifi=[
            {"id": account} for account in (1, 2, 4, None)
        ],
        stg_agregacoes_acessos_individuais_wifi=[
            {"id": account} for account in (1, 2, 4)
        ],
        first_names=[
            {"first_name": "Ana", "label": "female"},
            {"first_name": "Junior", "forced": "MASCULINO"},
        ],
    )


def collect_mart_tables(mart):
    return {
        name: collect_rows(mart.table(name).read())
        for name in (*MART_TABLES, schemas.REGISTRY)
    }


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    destination = tmp_path_factory.mktemp("mart")
    jobs.mart_refresh(spark, make_example_staging(spark), destination)
    return Mart(spark, destination)


def test_registry_and_crosswalk(published):
    for name in (schemas.REGISTRY, schemas.CROSSWALK):
        assert_same_rows(published.table(name).read(), REGISTRY.items())


def test_customer_dimension(published):
    unknown_gender = "NÃO INFORMADO"
    unknown_age_band = "desconhecido"
    ana_contacts = ("ana@gmail.com", "5511987654321", "01001000")
    expected = [
        (
            ANA,
            "111",
            "Ana Lima",
            date(1990, 5, 1),
            "FEMININO",
            *ana_contacts,
            "30 a 39",
            at("2023-01-01"),
        ),
        (
            BIA,
            None,
            "Bia Reis",
            None,
            unknown_gender,
            "bia@x.com",
            None,
            None,
            unknown_age_band,
            at("2022-01-01"),
        ),
        (
            NAMELESS,
            None,
            None,
            None,
            unknown_gender,
            "z@hotmail.com",
            None,
            None,
            unknown_age_band,
            at("2021-06-01"),
        ),
        (
            MARIA,
            "333",
            "Maria Junior",
            date(2007, 1, 6),
            "MASCULINO",
            None,
            None,
            None,
            "18 a 29",
            at("2018-01-01"),
        ),
    ]
    assert_same_rows(published.table("d_clientes").read(), expected)


def test_activity_tables(published):
    fact_df = (
        published.table("f_transacoes")
        .read()
        .select("transacaoid", "userid", "valor", "ordem_faixa_valor", "rede")
    )
    assert_same_rows(
        fact_df,
        [
            ("T1", ANA, 100.0, 2, "Alfa"),
            ("T4", JOAO, 1000.0, 5, None),
            ("T5", BIA, None, 0, "Gama"),
        ],
    )
    assert_same_rows(published.table("d_interesses").read(), [(ANA, "Zola!", None)] * 2)
    assert_same_rows(published.table("f_cadastros").read(), [(None, None, ANA)] * 2)
    for name in ("f_historico_acessos_individuais_wifi", "d_comportamento_wifi"):
        assert_same_rows(
            published.table(name).read().select("userid"), [(ANA,), (BIA,)]
        )


def test_user_ids_are_stable_when_record_gains_tax_id(spark, tmp_path):
    jobs.assign_user_ids(spark, make_example_staging(spark), tmp_path)
    new_record = (
        "APP-9",
        "444",
        "Bia Reis",
        None,
        None,
        "bia@x.com",
        None,
        None,
        at("2024-01-01"),
    )
    updated_source = make_example_staging(spark, [*RECORDS, new_record])
    expected = [(*entry, False) for entry in REGISTRY.items()] + [
        ("APP-9", LATER_BIA, True)
    ]
    assert_same_rows(jobs.assign_user_ids(spark, updated_source, tmp_path), expected)
    users_with_tax_id = (
        jobs.mart_customers(spark, updated_source, tmp_path)
        .where("cpf = '444'")
        .select("userid")
    )
    assert_same_rows(users_with_tax_id, [(BIA,), (LATER_BIA,)])


def test_signups_pass_through_extra_columns(spark):
    source = make_example_staging(spark)
    signups = source[schemas.SIGNUPS].select(
        F.lit("x").alias("coupon"), "id", F.lit(2).alias("step")
    )
    fact_df = jobs.mart_signups(spark, source.replacing({schemas.SIGNUPS: signups}))
    assert fact_df.columns == ["coupon", "step", "userid"]
    assert_same_rows(fact_df, [("x", 2, ANA)] * 2)


def test_refresh_fails_on_missing_input_before_writing(spark, tmp_path):
    source = make_example_staging(spark)
    with pytest.raises(
        MissingInputError, match="d_contratos lacks the required column ramo"
    ):
        jobs.mart_refresh(
            spark,
            source.replacing({schemas.LEASES: source[schemas.LEASES].drop("ramo")}),
            tmp_path,
        )
    with pytest.raises(MissingInputError, match="stg_cadastros is missing"):
        jobs.mart_refresh(spark, source.replacing({schemas.SIGNUPS: None}), tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_refresh_fails_on_corrupt_registry(spark, tmp_path):
    jobs.assign_user_ids(spark, make_example_staging(spark), tmp_path)
    next(tmp_path.glob("userid_registry/*/*.parquet")).write_bytes(b"made-up damage")
    with pytest.raises(CorruptTableError):
        jobs.mart_refresh(spark, make_example_staging(spark), tmp_path)
    assert not Mart(spark, tmp_path).table("d_clientes").exists()


@pytest.mark.parametrize("run_id", [None, "nightly"])
def test_retried_refresh_matches_uninterrupted_refresh(
    spark, tmp_path, published, run_id
):
    source = make_example_staging(spark)
    mart = Mart(spark, tmp_path)
    failing_df = (
        source[schemas.INTERESTS]
        .repartition(2)
        .withColumn("marca", F.raise_error("power cut").cast("string"))
    )
    with pytest.raises(Exception, match="power cut"):
        jobs.mart_refresh(
            spark,
            source.replacing({schemas.INTERESTS: failing_df}),
            tmp_path,
            run_id=run_id,
        )
    assert (
        mart.table(schemas.REGISTRY).exists()
        and not mart.table("d_interesses").exists()
    )
    folders_before_retry = mart.table("d_clientes").folders()

    jobs.mart_refresh(spark, source, tmp_path, run_id=run_id)
    retried_tables = collect_mart_tables(mart)
    for name, rows in collect_mart_tables(published).items():
        assert_same_rows(retried_tables[name], rows)
    assert (mart.table("d_clientes").folders() == folders_before_retry) == (
        run_id is not None
    )


def test_trial_run_is_deterministic_and_leaves_production_unchanged(
    spark, tiny, tmp_path
):
    production = Mart(spark, tmp_path)
    trial = Mart(spark, tmp_path / "trial")
    production.adopt(open_staging(spark, tiny))
    production_paths = set(tmp_path.rglob("*"))
    report = {
        name: counts
        for name, *counts in collect_rows(
            jobs.mart_trial_run(spark, tiny, tmp_path, size=200)
        )
    }
    tables = collect_mart_tables(trial)
    assert {
        path for path in tmp_path.rglob("*") if not path.is_relative_to(trial.path)
    } == production_paths
    assert all(
        len(tables[name]) == published_count <= read_count
        for name, (read_count, published_count) in report.items()
    )
    assert [
        report[name][0]
        for name in ("d_clientes", "f_transacoes", "d_interesses", "f_cadastros")
    ] == [200] * 4
    (session_count,) = run_duckdb_query(
        tiny, "SELECT count(*) FROM historico_acessos_individuais_wifi"
    ).fetchone()
    assert report["f_historico_acessos_individuais_wifi"][0] == session_count

    jobs.mart_trial_run(spark, tiny, tmp_path, size=200)
    for name, rows in collect_mart_tables(trial).items():
        assert_same_rows(rows, tables[name])


@pytest.mark.parametrize(
    "job",
    [
        jobs.mart_customers,
        jobs.mart_transactions,
        jobs.mart_interests,
        jobs.mart_signups,
    ],
)
def test_single_table_trial_on_full_input_is_exact_and_writes_only_trial_output(
    spark, tmp_path, job
):
    registry = table(
        spark,
        schemas.REGISTRY,
        [{"id": id_, "userid": userid} for id_, userid in REGISTRY.items()],
    )
    source = make_example_staging(spark).replacing({schemas.REGISTRY: registry})
    assert_same_rows(
        job(spark, source, tmp_path, trial=True), collect_rows(job(spark, source))
    )
    assert [path.name for path in tmp_path.iterdir()] == ["trial"] and len(
        list(tmp_path.glob("trial/*"))
    ) == 1


def test_single_table_trial_samples_its_own_input_deterministically(spark, tiny):
    source = open_staging(spark, tiny).replacing(
        {schemas.CUSTOMERS: None, schemas.INTERESTS: None}
    )
    first_sample = collect_rows(jobs.trial_one_table(spark, source, size=300))
    assert 200 < len(first_sample) <= 300
    assert_same_rows(jobs.trial_one_table(spark, source, size=300), first_sample)
    with pytest.raises(ValueError, match="d_userid cannot be tried"):
        jobs.trial_one_table(spark, source, table="d_userid")


def test_export_parses_leniently_and_sorts_newest_first(spark):
    raw_values = [
        ("+44 20 7946 0958", "March 4, 1990"),
        ("190", "19900304"),
        ("(11) 98765-4321", "03/04/2010"),
    ]
    raw_values += [("none", "31/31/1990")]
    records = [
        (
            f"APP-{n}",
            f"{n}",
            None,
            birth_date,
            None,
            None,
            phone,
            None,
            at(f"202{n}-01-01"),
        )
        for n, (phone, birth_date) in enumerate(raw_values)
    ]
    export_df = jobs.export_customer_dimension(
        spark, make_example_staging(spark, records)
    )
    expected = [
        (1, None, None, "desconhecido"),
        (2, "5511987654321", date(2010, 4, 3), "< 18"),
        (3, None, date(1990, 3, 4), "30 a 39"),
        (4, "442079460958", date(1990, 3, 4), "30 a 39"),
    ]
    assert_same_rows(
        export_df.select("row_no", "telefone", "nascimento", "faixa_etaria"), expected
    )


def test_export_only_fills_missing_dimension_values_and_writes_sorted_files(
    spark, messy, tmp_path
):
    jobs.export_customer_dimension(spark, messy, tmp_path)
    files = map(pq.ParquetFile, sorted(tmp_path.glob("*export/*/*.parquet")))
    export_rows = [row for file in files for row in file.read().to_pylist()]
    dimension_rows = run_duckdb_query(
        messy, f"{mart_sql.CUSTOMER_DIMENSION} ORDER BY atualizado DESC, userid"
    ).fetchall()
    assert [row.pop("row_no") for row in export_rows] == list(
        range(1, len(dimension_rows) + 1)
    )
    for export_row, dimension_row in zip(export_rows, dimension_rows):
        assert all(
            old in (new, None, "desconhecido")
            for new, old in zip(export_row.values(), dimension_row, strict=True)
        )
