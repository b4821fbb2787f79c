"""Targeted tests for the identity resolution jobs. All personal data is synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F

from kinmart.plans import audits, identity, identity_sql, mart
from kinmart.sources.schemas import SIGNUPS
from kinmart.sources.staging import MissingInputError
from tests.support import assert_matches_sql, assert_same_rows, at, make_staging


def key(text):
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def test_record_precedence_when_assigning_new_user_ids(spark):
    records = [
        {"id": "A", "cpf": "1", "atualizado": at("2024-01-01")},
        {"id": "A", "email": "a@", "nome": "N", "atualizado": at("2015-01-01")},
        {"id": "B", "cpf": "2", "atualizado": at("2024-01-01")},
        {"id": "B", "cpf": "3"},
        {"id": "C", "cpf": "4", "atualizado": at("2020-01-01")},
        {"id": "C", "cpf": "", "atualizado": at("2021-01-01")},
        {"id": "D", "cpf": "5"},
        {"id": "D", "cpf": "6"},
        {"id": None, "cpf": "7"},
    ]
    expected = [
        ("A", key("a@N")),
        ("B", key("3")),
        ("C", key("")),
        ("D", min(key("5"), key("6"))),
    ]
    assert_same_rows(
        mart.assign_user_ids(spark, make_staging(spark, stg_clientes=records)).drop(
            "is_new"
        ),
        expected,
    )


def test_clusters_match_email_and_name_as_separate_fields(spark):
    records = [
        {"id": "A", "email": "ab", "nome": "c"},
        {"id": "B", "email": "a", "nome": "bc"},
        {"id": "C", "email": " AB", "nome": "C ", "cpf": "123.456.789-00"},
        {"id": "D", "cpf": "12345678900"},
        {"id": "E", "cpf": "00000000000"},
        {"id": "F", "cpf": "00000000000"},
    ]
    expected = [
        ("A", "A", 3),
        ("B", "B", 1),
        ("C", "A", 3),
        ("D", "A", 3),
        ("E", "E", 1),
        ("F", "F", 1),
    ]
    assert_same_rows(
        identity.identity_clusters(spark, make_staging(spark, stg_clientes=records)),
        expected,
    )


def test_replay_resumes_from_last_saved_run(spark, tiny, tmp_path, monkeypatch):
    runs = []
    original_new_entries = identity.new_entries

    def fail_on_third_run(records, registry):
        runs.append(len(runs) + 1)
        if len(runs) == 3:
            raise InterruptedError
        return original_new_entries(records, registry)

    monkeypatch.setattr(identity, "new_entries", fail_on_third_run)
    with pytest.raises(InterruptedError):
        identity.replay_id_assignment(spark, tiny, tmp_path)
    assert_matches_sql(
        identity.replay_id_assignment(spark, tiny, tmp_path),
        tiny,
        identity_sql.REPLAYED_REGISTRY,
    )
    assert len(runs) == 6


def test_validation_reports_missing_column_and_profiles_extra_columns(spark):
    source = make_staging(
        spark, stg_cadastros=[{"id": " \t"}, {"id": None}, {"id": "A"}]
    )
    with pytest.raises(
        MissingInputError, match="stg_cadastros lacks the required column origem"
    ):
        audits.validate_staging(
            spark, source.replacing({SIGNUPS: source[SIGNUPS].drop("origem")})
        )
    zero_or_nan = (
        F.when(F.col("id") == "A", 0.0)
        .when(F.col("id").isNotNull(), -0.0)
        .otherwise(float("nan"))
    )
    extended_df = source[SIGNUPS].withColumns(
        {"tags": F.array("id"), "net.score": zero_or_nan}
    )
    profile_df = audits.validate_staging(
        spark, source.replacing({SIGNUPS: extended_df})
    ).where("distinct_count > 0")
    expected = [
        (SIGNUPS, "id", 3, 1, 1, 2),
        (SIGNUPS, "tags", 3, 0, 0, 3),
        (SIGNUPS, "net.score", 3, 1, 0, 1),
    ]
    assert_same_rows(profile_df, expected)


def test_tax_id_quality_classification(spark):
    # The standard example of a tax ID with valid check digits, plus synthetic variants.
    statuses = {
        "12345678909": "sound",
        "123.456.789-09": "punctuated",
        "12345678919": "wrong_check_digits",
        "12345678908": "wrong_check_digits",
        "11111111111": "placeholder",
        "1234567890": "wrong_length",
        " ": "missing",
    }
    source = make_staging(
        spark,
        stg_clientes=[{"id": f"{n}-1", "cpf": cpf} for n, cpf in enumerate(statuses)],
    )
    expected = [(str(n), status, 1) for n, status in enumerate(statuses.values())]
    assert_same_rows(audits.tax_id_quality(spark, source), expected)


def test_households_allow_unlimited_contacts_per_user_and_ignore_placeholders(spark):
    records = [
        {"id": "collector", "email": f"{n}@x", "telefone": "11 3456-7890"}
        for n in range(20)
    ]
    records += [{"id": "partner", "telefone": "(11) 34567890"}]
    records += [{"id": f"family{n}", "email": "home@x"} for n in range(9)]
    records += [{"id": f"stranger{n}", "email": "none@x"} for n in range(30)]
    records += [{"id": f"stranger{n}", "telefone": "11 99999-9999"} for n in range(2)]
    user_ids = {record["id"]: record["id"] for record in records} | {
        "zeros": key("0" * 11),
        "dummy": key("none@xN"),
    }
    records += [
        {"id": "zeros", "cpf": "0" * 11, "email": email} for email in ("0@x", "home@x")
    ]
    records += [
        {"id": "dummy", "email": "none@x", "nome": "N", "telefone": "11 3456-7890"}
    ]
    registry = [
        {"id": source_id, "userid": userid} for source_id, userid in user_ids.items()
    ]
    households_df = identity.households(
        spark, make_staging(spark, stg_clientes=records, userid_registry=registry)
    )
    assert_same_rows(
        households_df.where("household_size > 1").drop("userid").distinct(),
        [("collector", 2), ("family0", 9)],
    )
