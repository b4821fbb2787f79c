"""Tests for customer attribute cleansing. All names, addresses and numbers are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from kinmart.operators import cleansing
from kinmart.operators.rows import literal_table
from kinmart.plans import cleansing as jobs
from kinmart.plans import cleansing_sql
from kinmart.sources import default_rules
from kinmart.sources.schemas import SIGNUPS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    make_staging,
)


def run_cleansing_job(spark, job, column, values, *extra_columns, **options):
    """Run ``job`` with the built-in rules and map each raw ``column`` value to its cleansed value and any extra columns."""
    result_df = job(
        spark,
        make_staging(spark, stg_clientes=[{column: value} for value in values]),
        **options,
    )
    rows = collect_rows(result_df.select(f"{column}_raw", column, *extra_columns))
    return {
        raw: tuple(outputs) if extra_columns else outputs[0] for raw, *outputs in rows
    }


def test_built_in_rule_tables(spark):
    assert default_rules.email_rules(spark).count() == 25
    names_df = default_rules.first_names(spark)
    assert dict(collect_rows(names_df.groupBy("forced").count())) == {
        "MASCULINO": 40,
        "FEMININO": 57,
        None: 80,
    }
    assert names_df.select("first_name").distinct().count() == names_df.count()
    assert default_rules.numbering_plan(spark).count() == 67 * 5


def test_email_repairs_apply_once_in_order(spark):
    cases = {
        "a@x.com.com.com": "a@x.com.com",
        "a@x.com.com\n": "a@x.com.com\n",
        "a@gmai.com.br": "a@gmail.com.br",
        "a@gmailcom": "a@gmail.com",
        "a@gmai.coml": "a@gmail.com",
        "a@gmqil.coml": "a@gmail.coml",
        "a@yhaoo.com.br": "a@yahoo.com",
        "a@hotmial.com; b@hotmial.com": "a@hotmail.com; b@hotmail.com",
        "a@GMAI.COM": "a@GMAI.COM",
        None: None,
    }
    assert run_cleansing_job(spark, jobs.repair_emails, "email", cases) == cases


def test_exact_email_repairs_require_full_domain_match(spark):
    cases = {
        "a@gmai.com": "a@gmail.com",
        "a@gmai.com.br": "a@gmai.com.br",
        "a@gmailcom": "a@gmailcom",
    }
    assert (
        run_cleansing_job(spark, jobs.repair_emails, "email", cases, exact=True)
        == cases
    )


def test_normalize_phones(spark):
    equivalent_formats = [
        "(11) 98765-4321",
        "+55 11 98765-4321",
        "011987654321",
        "0 21 11 98765 4321",
        "0021 55 11987654321",
    ]
    invalid_phones = [None, "", " ", "123", "abc", "00", "11987654321 ramal 2"]
    invalid_phones += ["(20) 98765-4321", "11 8765-4321", "1+1987654321"]
    cases = dict.fromkeys(equivalent_formats, "5511987654321") | dict.fromkeys(
        invalid_phones
    )
    cases |= {"55991234567": "5555991234567", "551134567890": "551134567890"}
    assert run_cleansing_job(spark, jobs.normalize_phones, "telefone", cases) == cases


def test_normalize_phones_worldwide(spark):
    cases = {
        "tel: (11) 98765-4321 ramal 12": ("5511987654321", "55", "12", "listed"),
        "11 3456-7890 (casa)": ("551134567890", "55", None, "listed"),
        "+1 202 555 0142 x7": ("12025550142", "1", "7", "plausible"),
        "+1-800-EXAMPLE": ("18003926753", "1", None, "plausible"),
        "+44 (0)20 7946 0958, ext. 3": ("442079460958", "44", "3", "plausible"),
        "0021 351 912 345 678": ("351912345678", "351", None, "plausible"),
        "+258 84 123 4567": ("258841234567", "258", None, "plausible"),
        "0800 123 4567": ("558001234567", "55", None, "service"),
        "4004-0001": ("5540040001", "55", None, "service"),
        "190": ("190", None, None, "short_code"),
        "+1 202 555": (None, None, None, "invalid"),
        "+999 123456789": (None, None, None, "invalid"),
        "123": (None, None, None, "invalid"),
        "sem telefone": (None, None, None, "missing"),
        None: (None, None, None, "missing"),
        "+49 030 123456": ("4930123456", "49", None, "plausible"),
        "+44 020 7946 0958": ("442079460958", "44", None, "plausible"),
        "+39 06 1234 5678": ("390612345678", "39", None, "plausible"),
        "+55 011 98765-4321": ("5511987654321", "55", None, "listed"),
    }
    invalid_phones = [
        "+49 nao tenho",
        "+49 000000",
        "+351 000000000",
        "+7 0000000000",
        "(23) 99999-9999",
        "(26) 3333-4444",
    ]
    cases |= dict.fromkeys(
        [*invalid_phones, "+49 1111111"], (None, None, None, "invalid")
    )
    actual = run_cleansing_job(
        spark,
        jobs.normalize_phones_worldwide,
        "telefone",
        cases,
        "country_code",
        "extension",
        "status",
    )
    assert actual == cases


def test_worldwide_normalization_accepts_all_numbering_plan_phones(spark, messy):
    strict_df = jobs.normalize_phones(spark, messy).dropna(subset="telefone")
    assert strict_df.exceptAll(
        jobs.normalize_phones_worldwide(spark, messy).select(strict_df.columns)
    ).isEmpty()


@pytest.mark.parametrize("keep_declared", [False, True])
def test_gender_precedence(spark, keep_declared):
    name_rules = [
        {"first_name": "Ana", "label": "female"},
        {"first_name": "Ariel", "label": "mostly_male"},
        {"first_name": "Junior", "forced": "MASCULINO"},
        {"first_name": "Kauã", "forced": "MASCULINO"},
        {"first_name": "Aparecida", "forced": "FEMININO"},
    ]
    cases = [
        ("KAUÃ Lima", None, "MASCULINO", "forced"),
        ("Junior Aparecida", "M", "FEMININO", "forced"),
        (
            "Ana Junior",
            "FEMININO",
            *(("FEMININO", "stored") if keep_declared else ("MASCULINO", "forced")),
        ),
        ("Ana Lima", "F", "NÃO INFORMADO", "stored"),
        ("ANA Lima", None, "FEMININO", "first_name"),
        (" Ana", None, "NÃO INFORMADO", "none"),
        ("Ariel", None, "NÃO INFORMADO", "none"),
        (None, "MASCULINO", "MASCULINO", "stored"),
    ]
    source = make_staging(
        spark,
        stg_clientes=[{"nome": name, "genero": gender} for name, gender, _, _ in cases],
        first_names=name_rules,
    )
    assert_same_rows(
        jobs.resolve_gender(spark, source, keep_declared).drop("id"), cases
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.repair_emails, cleansing_sql.REPAIRED_EMAILS),
        (jobs.normalize_phones, cleansing_sql.STANDARD_PHONES),
        (jobs.resolve_gender, cleansing_sql.RESOLVED_GENDERS),
    ],
    ids=["emails", "phones", "genders"],
)
def test_rules_applied_in_multiple_passes_match_sql(
    spark, tiny, monkeypatch, job, statement
):
    monkeypatch.setattr(cleansing, "REPAIRS_PER_PASS", 10)
    monkeypatch.setattr(cleansing, "CHOICES_PER_PASS", 40)
    assert_matches_sql(job(spark, tiny), tiny, statement)


def test_parses_birth_dates_in_any_format(spark):
    date_strings = [
        "1990-05-21",
        "21/05/1990",
        "5/21/1990",
        "21.5.90",
        "19900521",
        "21051990",
        "21 de maio de 1990",
    ]
    date_strings += [
        "May 21st, 1990",
        "21-MAY-90",
        "1990-05-21T03:00:00.5-03:00",
        "Mon May 21 10:00:00 1990",
    ]
    date_strings += ["19900521103000", "19900521T103000Z", "21/05/1990 10h30"]
    cases = dict.fromkeys(date_strings, (date(1990, 5, 21), 1990, False))
    cases |= {
        "March 4, 1990": (date(1990, 3, 4), 1990, False),
        "1971": (None, 1971, False),
    }
    cases |= dict.fromkeys(
        ["1990-02-30", "0001-01-01", "não lembro", "", None], (None, None, False)
    )
    assert (
        run_cleansing_job(
            spark,
            jobs.parse_birth_dates_any_format,
            "nascimento",
            cases,
            "year",
            "ambiguous",
        )
        == cases
    )


def test_ambiguous_date_order_is_inferred_per_source(spark):
    raw_dates = {
        "SITE-1": "12/25/1980",
        "SITE-2": "03/04/1990",
        "APP-1": "25/12/1980",
        "APP-2": "03/04/1990",
    }
    raw_dates["NEW-1"] = "3/4/1990"
    source = make_staging(
        spark,
        stg_clientes=[
            {"id": source_id, "nascimento": text}
            for source_id, text in raw_dates.items()
        ],
    )
    ambiguous_df = jobs.parse_birth_dates_any_format(spark, source).where("ambiguous")
    month_first = (date(1990, 3, 4), "mdy")
    day_first = (date(1990, 4, 3), "dmy")
    expected = [("SITE-2", *month_first), ("APP-2", *day_first), ("NEW-1", *day_first)]
    assert_same_rows(ambiguous_df.select("id", "nascimento", "field_order"), expected)


def test_any_format_date_parser_accepts_all_fixed_formats(spark, messy):
    fixed_format_df = (
        jobs.age_bands(spark, messy)
        .select("id", "nascimento_raw", "nascimento")
        .dropna(subset="nascimento")
    )
    assert fixed_format_df.exceptAll(
        jobs.parse_birth_dates_any_format(spark, messy).select(fixed_format_df.columns)
    ).isEmpty()


def test_first_signup_parses_timestamp_strings_strictly(spark):
    source = make_staging(
        spark, userid_registry=[{"id": "A", "userid": "u"}, {"id": "B", "userid": "u"}]
    )
    rows = [
        ("A", "2021-03-01", "x"),
        ("B", "2019-01-01 10:00:00.9", "x"),
        ("A", None, "x"),
        ("C", "2000-01-01", "x"),
    ]
    signups_df = literal_table(spark, "id string, cadastro string, origem string", rows)
    result_df = jobs.first_signup(
        spark, source.replacing({SIGNUPS: signups_df})
    ).select("userid", "cadastro")
    assert_same_rows(result_df, [("u", "2019-01-01 10:00:00")] * 3 + [(None, None)])
    malformed_df = signups_df.withColumn(
        "cadastro", F.when(F.col("id") == "C", "soon").otherwise(F.col("cadastro"))
    )
    with pytest.raises(Exception, match="not a time: soon"):
        jobs.first_signup(spark, source.replacing({SIGNUPS: malformed_df}))
