"""Tests for the command-line interface."""

import json

import pytest

from kinmart import cli
from kinmart.sources.mart import Mart
from tests.support import collect_rows


def test_import_then_refresh_then_report(spark, tiny, tmp_path, capsys):
    # A synthetic legacy registry containing only the walk-in account.
    (tmp_path / "ids.json").write_text(json.dumps({"PDV-1": "walk-in"}))
    mart_dir = str(tmp_path / "mart")
    output_dir = str(tmp_path / "scores")
    cli.main(
        [
            "import-registry",
            "--files",
            str(tmp_path / "ids.json"),
            "--destination",
            mart_dir,
        ]
    )
    cli.main(
        [
            "refresh",
            "--source",
            tiny,
            "--destination",
            mart_dir,
            "--as-of",
            "2125-01-01",
        ]
    )
    assert "f_transacoes" in capsys.readouterr().out
    age_bands_df = (
        Mart(spark, mart_dir)
        .table("d_clientes")
        .read()
        .select("faixa_etaria")
        .distinct()
    )
    assert set(collect_rows(age_bands_df)) == {("70+",), ("desconhecido",)}

    cli.main(
        [
            "run",
            "rfm_scores",
            "--source",
            tiny,
            "--mart",
            mart_dir,
            "--output",
            output_dir,
        ]
    )
    assert collect_rows(
        spark.read.parquet(output_dir).where("userid = 'walk-in'").select("f_score")
    ) == [(5,)]

    cli.main(
        [
            "purchases",
            "--mart",
            mart_dir,
            "--since",
            "2024-01-01",
            "--output",
            f"{tmp_path}/recent",
        ]
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/recent").selectExpr("year(data)").distinct()
    ) == [(2024,)]


def test_trial_and_publish_options_are_mutually_exclusive(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "refresh",
                "--source",
                "a",
                "--destination",
                "b",
                "--trial",
                "--publish-to",
                "jdbc:x",
            ]
        )
    assert "not allowed" in capsys.readouterr().err


def test_all_jobs_have_docstrings():
    assert len(cli.discover_jobs()) > 90 and all(
        job.__doc__ for job in cli.discover_jobs().values()
    )
