"""Parse international phone numbers as entered in Brazil, including extensions, vanity numbers and service numbers."""

from collections.abc import Iterable
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.contacts import (
    DEFAULT_COUNTRY_CODE,
    to_international_number,
    strip_phone_punctuation,
)
from kinmart.operators.cleansing import with_numbering_plan_check
from kinmart.sources import default_rules

# Calling codes assigned by ITU-T E.164, one pattern per world zone. No code is a prefix of another.
CALLING_CODES = (
    "1",
    r"2(?:[07]|1[12368]|[2-46]\d|5[0-8]|9[01789])",
    r"3(?:[0-469]|[57]\d|8[0-35-79])",
    "4(?:[013-9]|2[013])",
    r"5(?:[1-8]|[09]\d)",
    "6(?:[0-6]|7[02-9]|8[0-35-9]|9[0-2])",
    "7",
    "8(?:[1246]|0[08]|5[02356]|7[08]|8[0-368])",
    "9(?:[0-58]|6[0-8]|7[0-79]|9[2-68])",
)
# National number formats for Brazil and the countries that most visitors come from.
NATIONAL_NUMBER_PATTERNS = {
    "1": r"[2-9]\d\d[2-9]\d{6}",
    "7": r"\d{10}",
    "33": r"[1-9]\d{8}",
    "34": r"[5-9]\d{8}",
    "44": r"[1-9]\d{8,9}",
    "52": r"\d{10}",
    "54": r"9?\d{10}",
    "55": r"[1-9]{2}(?:9\d|[2-5])\d{7}",
    "56": r"\d{9}",
    "57": r"\d{10}",
    "81": r"\d{9,10}",
    "86": r"\d{9,11}",
    "91": r"\d{10}",
    "351": r"\d{9}",
    "595": r"\d{8,9}",
    "598": r"\d{8}",
}
# Brazil's toll-free, shared-cost and premium numbers, and its public short codes.
SERVICE_NUMBERS = r"[3589]00\d{6,7}|[34]00\d{5}"
SHORT_CODES = r"1(?:00|02|28|36|56|8[018]|9\d)"
# Countries whose national numbers can start with 0. Elsewhere a 0 after the calling code is the trunk prefix.
CODES_KEEPING_LEADING_ZERO = ("39", "225", "229", "241", "242", "378", "379")
KEYPAD_DIGITS = "22233344455566677778889999"

_EXTENSION = (
    r"(?<=[\d)\s,;])(?:RAMAL|RAM|R|EXTENSION|EXTN?|X|#)[\s.:=]*(\d{1,7})#?\s*\z"
)
# Only toll-free and service numbers are advertised as vanity numbers.
_VANITY_NUMBER = r"\A(?:\+18(\d)\1|(?:\+\d{1,3}|0)[3589]00)"


def _plan_calling_codes(plan: DataFrame) -> dict[str, bool]:
    """Map each calling code in the plan (at most 1,110) to whether its national numbers can start with 0."""
    by_code = plan.where(F.col("country_code").rlike(r"\A\d{1,3}\z")).groupBy(
        "country_code"
    )
    return dict(
        sorted(
            by_code.agg(F.bool_or(F.col("national_prefix").startswith("0"))).collect()
        )
    )


def _prefix_pattern(codes: Iterable[str]) -> str:
    return rf"\A(?:{'|'.join(codes) or '(?!)'})"


def _is_plausible(number: Column) -> Column:
    """Check for an assigned calling code and a matching length or format, rejecting repeated-digit placeholders."""
    known_formats = "|".join(
        f"{code}(?:{pattern})" for code, pattern in NATIONAL_NUMBER_PATTERNS.items()
    )
    fallback_format = rf"(?!{'|'.join(NATIONAL_NUMBER_PATTERNS)})(?=\d{{8,15}}\z)(?:{'|'.join(CALLING_CODES)})\d+"
    is_placeholder = number.rlike(
        rf"{_prefix_pattern(CALLING_CODES)}(\d)\1*\z|(\d)\2{{7}}\z"
    )
    return number.rlike(rf"\A(?:{known_formats}|{fallback_format})\z") & ~is_placeholder


def _normalize_dialled_number(dialled: Column) -> Column:
    is_service = dialled.rlike(rf"\A(?=0|\d{{8}}\z)0?(?:{SERVICE_NUMBERS})\z")
    service_number = F.concat(F.lit(DEFAULT_COUNTRY_CODE), F.ltrim(dialled, F.lit("0")))
    return F.when(is_service, service_number).otherwise(
        to_international_number(dialled)
    )


def with_international_phone(df: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Standardise ``telefone``, and add ``country_code``, ``extension`` and ``status``.

    The status is ``listed`` for numbers in the numbering plan, ``service`` or ``short_code`` for Brazilian service
    numbers and short codes, and ``plausible`` for well-formed numbers from countries the plan doesn't cover.
    Otherwise it is ``invalid``, or ``missing`` if there are no digits, and the other columns are null. Short codes
    have no country code. Letters are converted to keypad digits in service numbers, and dropped as a free-text
    note when they follow a complete number.
    """
    if plan is None:
        plan = default_rules.numbering_plan(df.sparkSession)
    plan_codes = _plan_calling_codes(plan)
    leading_zero_codes = [
        code
        for code, keeps_zero in (
            dict.fromkeys(CODES_KEEPING_LEADING_ZERO, True) | plan_codes
        ).items()
        if keeps_zero
    ]
    trunk_prefix_pattern = f"(?!{_prefix_pattern(leading_zero_codes)})((?>{_prefix_pattern([*reversed(plan_codes), *CALLING_CODES])}))0"
    raw_phone = F.col("_typed")
    dialled = F.col("_dialled")
    number = F.col("_number")
    base_number = F.regexp_replace(
        F.regexp_replace(raw_phone, _EXTENSION, ""),
        r"\A[^\d+]+|(?<=\d)\s*\(0\)|[,;]",
        "",
    )
    # Trailing notes follow at least ten digits; vanity numbers always have fewer digits before their letters.
    without_notes = F.regexp_replace(
        strip_phone_punctuation(base_number), r"(?<=\d{10})\p{L}+\z", ""
    )
    keypad_number = F.translate(dialled, ascii_uppercase, KEYPAD_DIGITS)
    parsed = (
        df.withColumn("_typed", F.upper(F.col("telefone").cast("string")))
        .withColumn("_dialled", without_notes)
        .withColumn(
            "_dialled",
            F.when(dialled.rlike(_VANITY_NUMBER), keypad_number).otherwise(dialled),
        )
        .withColumn(
            "_number",
            F.regexp_replace(
                _normalize_dialled_number(dialled), trunk_prefix_pattern, "$1"
            ),
        )
    )
    status = (
        F.when(F.col("_listed"), "listed")
        .when(
            number.rlike(rf"\A{DEFAULT_COUNTRY_CODE}(?:{SERVICE_NUMBERS})\z"), "service"
        )
        .when(dialled.rlike(rf"\A(?:{SHORT_CODES})\z"), "short_code")
        .when(
            ~number.rlike(_prefix_pattern(plan_codes)) & _is_plausible(number),
            "plausible",
        )
        .when(raw_phone.rlike(r"\d"), "invalid")
        .otherwise("missing")
    )
    classified = with_numbering_plan_check(
        parsed, "_number", plan, "_listed"
    ).withColumn("status", status)
    listed_code = F.regexp_substr(number, F.lit(_prefix_pattern(plan_codes)))
    assigned_code = F.regexp_substr(number, F.lit(_prefix_pattern(CALLING_CODES)))
    is_full_number = F.col("status").isin("listed", "service", "plausible")
    normalized_phone = F.when(is_full_number, number).when(
        F.col("status") == "short_code", dialled
    )
    return classified.withColumn("telefone", normalized_phone).select(
        *df.columns,
        F.when(F.col("_listed"), listed_code)
        .when(is_full_number, assigned_code)
        .alias("country_code"),
        F.when(
            is_full_number,
            F.nullif(F.regexp_extract(raw_phone, _EXTENSION, 1), F.lit("")),
        ).alias("extension"),
        "status",
    )
