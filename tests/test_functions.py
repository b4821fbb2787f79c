"""Edge case tests for column functions. All names, addresses and numbers are synthetic."""

import hashlib
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from kinmart.functions import bands, contacts, ids, text, times
from tests import brute_force
from tests.support import at, evaluate_column_function, session_settings


def check(spark, function, cases, input_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, input_type)))
        == cases
    )


def test_surrogate_key_is_utf8_sha256_prefix(spark):
    cases = {
        value: hashlib.sha256(value.encode()).hexdigest()[:20]
        for value in ("111", "", "José 🌸")
    }
    check(spark, ids.surrogate_key, cases | {None: None})


def test_tax_digits(spark):
    cases = {
        "123.456.789-00": "12345678900",
        " 12345678900\n": "12345678900",
        "000.000.000-00": None,
        "123": None,
    }
    check(spark, ids.tax_digits, cases | {"123456789001": None, "": None, None: None})


def test_source_ids(spark):
    check(
        spark,
        ids.source_system,
        {"APP-1-2": "APP", "plain": "plain", "-1": "", None: None},
    )
    check(
        spark,
        ids.wifi_source_id,
        {17: "WIFI-17", 7_000_000_000_001: "WIFI-7000000000001", None: None},
        "long",
    )


def test_amount_bands_and_ranks(spark):
    amounts = [
        -5,
        99.99,
        100,
        300,
        300.01,
        500,
        750,
        1000,
        1000.01,
        float("inf"),
        float("nan"),
        None,
    ]
    ranks = evaluate_column_function(
        spark,
        lambda amount: bands.amount_band_rank(bands.amount_band(amount)),
        amounts,
        "double",
    )
    assert ranks == [1, 1, 2, 2, 3, 3, 4, 5, 6, 6, 0, 0]
    check(
        spark,
        bands.amount_band,
        {100.0: "R$101 a R$300", None: "desconhecido"},
        "double",
    )
    check(spark, bands.amount_band_rank, {"other": 0, None: 0})


def test_age_uses_365_day_years(spark):
    def get_age_band(birth_date):
        return bands.age_band(
            times.age_in_years(times.birth_date(birth_date), date(2025, 1, 1))
        )

    cases = {
        "2007-01-06": "18 a 29",
        "2007-01-07": "< 18",
        "2030-01-01": "< 18",
        "1950-01-01": "70+",
    }
    check(spark, get_age_band, cases | {None: "desconhecido"})
    check(
        spark,
        lambda birth_date: times.age_in_years(birth_date, date(2025, 1, 1)),
        {date(2025, 1, 2): -1},
        "date",
    )


def test_birth_date_parsing(spark):
    valid = dict.fromkeys(
        [" 1990-05-01 ", "01/05/1990", "1990-05-01T23:59:59", "1990-05-01 00:00:00"],
        date(1990, 5, 1),
    )
    boundaries = {"1677-09-22": date(1677, 9, 22), "2262-04-11": date(2262, 4, 11)}
    invalid = ["1677-09-21", "2262-04-12", "1990-02-30", "1990-05-01 24:00:00"]
    invalid += ["1990-5-1", "1990-05-01\n", "1990", "", None]
    check(spark, times.birth_date, valid | boundaries | dict.fromkeys(invalid))


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = at("2018-11-04 00:30:59.999999")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        check(
            spark,
            times.time_text,
            {dst_gap_time: "2018-11-04 00:30:59"},
            "timestamp_ntz",
        )
        check(
            spark,
            times.hour_start,
            {dst_gap_time: at("2018-11-04 00:00")},
            "timestamp_ntz",
        )


@pytest.mark.parametrize("ansi", [True, False])
def test_strict_time_raises_on_invalid_timestamp(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        check(
            spark,
            times.strict_time,
            {"2020-01-02 03:04:05": at("2020-01-02 03:04:05"), None: None},
        )
        with pytest.raises(SparkRuntimeException, match="not a time: soon"):
            evaluate_column_function(spark, times.strict_time, ["soon"])


def test_clean_name(spark):
    cases = {
        "Café & Cia 24h": "Cafe Cia h",
        "C&A": "CA",
        "Bob/&#39;s": "Bobs",
        "123": "",
        "Жар\x0bØl\xa0 ß": "Ol ss",
    }
    check(spark, text.clean_name, cases | {None: None})


def test_clean_name_matches_reference_across_code_points(spark):
    code_points = [
        code_point
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(map(chr, code_points[start : start + 512]))
        for start in range(0, len(code_points), 512)
    ]
    assert evaluate_column_function(spark, text.clean_name, texts) == [
        brute_force.clean_text(value) for value in texts
    ]


def test_first_name(spark):
    check(
        spark,
        text.first_name,
        {"JOÃO-PEDRO silva": "João-pedro", "éva": "Éva", " Ana": "", None: None},
    )


def test_contains_any_word_matches_whole_words(spark):
    matching = ["KAUÃ Lima", "de-kauã.", "x Ana Luz", "Kauã🌸", "a.b"]
    non_matching = [
        "Kaua",
        "Kauãn",
        "éKauã",
        "Kauã_",
        "2Kauã",
        "𝐀Kauã",
        "axb",
        "",
        None,
    ]
    cases = dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False)
    check(
        spark,
        lambda name: text.contains_any_word(name, ["Kauã", "Ana Luz", "a.b"]),
        cases,
    )


def test_trigrams_use_code_points(spark):
    check(
        spark, text.trigrams, {"🌸a\nb": ["🌸a\n", "a\nb"], "aaaa": ["aaa"], "ab": []}
    )


def test_typo_rules_match_literally_except_dot_wildcards(spark):
    rules = [("@a+b.c", "@$1\\"), ("(x)", "y")]
    cases = {
        "m@a+b-c": "m@$1\\",
        "m@a+b\rc": "m@$1\\",
        "m@a+b\nc": "m@a+b\nc",
        "m@aab.c": "m@aab.c",
        "(x)(x)x": "yyx",
    }
    check(spark, lambda email: contacts.replace_typos(email, rules), cases)


def test_mail_host(spark):
    check(
        spark,
        contacts.mail_host,
        {"a@b@ Mail.Example ": "mail.example", "a@ ": None, "none": None, None: None},
    )
