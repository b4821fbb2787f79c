"""Rule-driven cleaning of customer attributes. Rules come as tables and run as native expressions."""

from collections.abc import Callable
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from kinmart.functions import contacts
from kinmart.functions.bands import age_band
from kinmart.functions.text import first_name, contains_any_word
from kinmart.functions.times import age_in_years, birth_date
from kinmart.operators.skew import lookup
from kinmart.sources import default_rules
from kinmart.sources.scratch import materialize

MALE = "MASCULINO"
FEMALE = "FEMININO"
UNKNOWN_GENDER = "NÃO INFORMADO"

# How many rules go into one expression. Repairs nest inside each other; the others are alternatives.
REPAIRS_PER_PASS = 50
CHOICES_PER_PASS = 2_000


def _apply_rules(
    rows: DataFrame,
    rules: DataFrame,
    per_pass: int,
    apply: Callable[[DataFrame, list[Row]], DataFrame],
) -> DataFrame:
    """Compile ``rules`` into the plan of ``rows``. A table of more than ``per_pass`` takes several passes."""
    page = rules.take(per_pass + 1)
    if len(page) <= per_pass:
        return apply(rows, page)
    remaining = rules.toLocalIterator()
    while page := list(islice(remaining, per_pass)):
        rows = materialize(apply(rows, page))
    return rows


def with_repaired_email(
    records: DataFrame, rules: DataFrame | None = None, exact: bool = False
) -> DataFrame:
    """Repair a doubled ``.com`` and then host typos in ``email``, in order of ``rule_no``.

    Without ``rules`` the built-in ones apply. See :func:`contacts.replace_typos` for ``exact``.
    """
    if rules is None:
        rules = default_rules.email_rules(records.sparkSession)
    return _apply_rules(
        records.withColumn("email", contacts.fix_duplicate_dot_com(F.col("email"))),
        rules.orderBy("rule_no").select("typo", "correction"),
        REPAIRS_PER_PASS,
        lambda rows, page: rows.withColumn(
            "email", contacts.replace_typos(F.col("email"), page, exact)
        ),
    )


def with_numbering_plan_check(
    rows: DataFrame, number: str, plan: DataFrame, result: str
) -> DataFrame:
    """Add ``result``: whether the international number in column ``number`` fits the numbering plan."""
    return _apply_rules(
        rows.withColumn(result, F.lit(False)),
        plan.select("country_code", "national_prefix", "national_length"),
        CHOICES_PER_PASS,
        lambda rows, page: rows.withColumn(
            result, F.col(result) | contacts.in_number_ranges(F.col(number), page)
        ),
    )


def with_standard_phone(records: DataFrame, plan: DataFrame | None = None) -> DataFrame:
    """Rewrite ``telefone`` as country code and national number, or as null if the plan has no such number.

    Without a ``plan``, Brazil's fixed and mobile ranges apply.
    """
    if plan is None:
        plan = default_rules.numbering_plan(records.sparkSession)
    phone = F.col("telefone")
    dialled = records.withColumn("telefone", contacts.strip_phone_punctuation(phone))
    numbers = dialled.withColumn("telefone", contacts.to_international_number(phone))
    checked = with_numbering_plan_check(numbers, "telefone", plan, "_valid")
    return checked.withColumn("telefone", F.when(F.col("_valid"), phone)).drop("_valid")


def with_inferred_gender(
    records: DataFrame, first_names: DataFrame, result: str
) -> DataFrame:
    """Add ``result``: the gender of the first name in ``nome``, if it is labelled plainly male or female."""
    label = F.col("label")
    genders = first_names.where(label.isin("male", "female")).select(
        F.col("first_name").alias("_first_name"),
        F.when(label == "male", MALE).otherwise(FEMALE).alias(result),
    )
    named = records.withColumn("_first_name", first_name(F.col("nome")))
    return lookup(named, genders, ["_first_name"], "left").drop("_first_name")


def with_gender_override(
    records: DataFrame, first_names: DataFrame, result: str
) -> DataFrame:
    """Add ``result``: the gender forced by a listed name anywhere in ``nome``. A female name prevails."""

    def force(rows: DataFrame, page: list[Row]) -> DataFrame:
        def found(gender: str) -> Column:
            names = [name for name, forced in page if forced == gender]
            return (F.col(result) == gender) | contains_any_word(F.col("nome"), names)

        return rows.withColumn(
            result, F.when(found(FEMALE), FEMALE).when(found(MALE), MALE)
        )

    forcing = first_names.where(F.col("forced").isin(MALE, FEMALE)).select(
        "first_name", "forced"
    )
    return _apply_rules(
        records.withColumn(result, F.lit(None).cast("string")),
        forcing,
        CHOICES_PER_PASS,
        force,
    )


def normalize_gender(gender: Column) -> Column:
    """``gender`` if it is one of the two stated values, and otherwise, null included, the third."""
    return F.when(gender.isin(MALE, FEMALE), gender).otherwise(UNKNOWN_GENDER)


def with_resolved_gender(
    records: DataFrame,
    first_names: DataFrame | None = None,
    keep_declared: bool = False,
) -> DataFrame:
    """Settle ``genero``, and add ``decided_by`` to say how.

    A forcing name comes first, then the stored value, then the guess from the first name. With
    ``keep_declared``, no name overrules a customer's own valid answer.
    """
    if first_names is None:
        first_names = default_rules.first_names(records.sparkSession)
    stored = F.col("genero")
    rows = with_gender_override(
        with_inferred_gender(records, first_names, "_guessed"), first_names, "_forced"
    )
    forced = (
        F.when(normalize_gender(stored) == UNKNOWN_GENDER, F.col("_forced"))
        if keep_declared
        else F.col("_forced")
    )
    evidence = {"forced": forced, "stored": stored, "first_name": F.col("_guessed")}
    rule = F.coalesce(
        *(F.when(gender.isNotNull(), name) for name, gender in evidence.items()),
        F.lit("none"),
    )
    decided = rows.withColumns(
        {"decided_by": rule, "genero": normalize_gender(F.coalesce(*evidence.values()))}
    )
    return decided.drop("_forced", "_guessed")


def with_age_band(
    records: DataFrame, as_of: date, column: str = "nascimento"
) -> DataFrame:
    """Turn the birth date text in ``column`` into a date, and add ``idade`` and ``faixa_etaria``."""
    return (
        records.withColumn(column, birth_date(F.col(column)))
        .withColumn("idade", age_in_years(F.col(column), as_of))
        .withColumn("faixa_etaria", age_band(F.col("idade")))
    )
