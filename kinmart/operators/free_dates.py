"""Parse free-form dates by inferring the field order instead of using a list of formats.

Each date string is tokenized into numbers and a month name, then parsed in every supported field order. When
several orders give a valid date, as for ``03/04/1990``, the parser picks the order that is most common among
unambiguous dates with the same source and shape.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.times import MIN_BIRTH_DATE, MAX_BIRTH_DATE, date_literal
from kinmart.operators.skew import lookup, materialize_if_large
from kinmart.sources.scratch import materialize

# Listed by priority, which breaks ties when the data favours no order.
FIELD_ORDERS = ("dmy", "ymd", "mdy")
# Month name prefixes in Portuguese, English and Spanish.
MONTH_STEMS = (
    *("jan|ene", "fev|feb", "mar(?!tes)", "abr|apr", "mai|may", "jun"),
    *("jul", "ago|aug", "set|sep", "out|oct", "nov", "dez|dec|dic"),
)
# Match times such as 10:30:00.5 and 10h30, and compact times directly after an eight-digit date.
_TIME_PATTERNS = (
    r"\d{1,2}:\d\d(:\d\d([.,]\d+)?)?",
    r"(?<!\d)\d{1,2}h(\d\d(m(in)?(\d\ds?)?)?)?",
    r"(?<=\A\s{0,9}\d{8})[t ]?([01]\d|2[0-3])([0-5]\d){1,2}([.,]\d+)?(?!\d)",
)
_TIME_OF_DAY = rf"({'|'.join(_TIME_PATTERNS)})\s*(z|utc|gmt)?([+-]\d\d(:?\d\d)?)?"


def _extract_date_fields(text: Column, order: str) -> Column:
    """Extract the numeric fields from ``text``. Compact six- or eight-digit dates are split according to ``order``."""
    pattern = (
        r"^\s*(\d{4}|\d\d)(\d\d)(\d\d)t?\s*$"
        if order == "ymd"
        else r"^\s*(\d\d)(\d\d)(\d{4}|\d\d)t?\s*$"
    )
    return F.regexp_extract_all(
        F.regexp_replace(text, pattern, "$1 $2 $3"), F.lit(r"#?\d+"), 0
    )


def _parse_date_fields(fields: Column, order: str, as_of: date) -> Column:
    """Parse three fields in ``order`` as a date, returning null if it is invalid or out of range.

    A two-digit year resolves to the latest matching year up to ``as_of``.
    """
    year, month, day_of_month = (F.get(fields, order.index(part)) for part in "ymd")
    expanded_year = (as_of.year - F.pmod(as_of.year - year.try_cast("int"), 100)).cast(
        "string"
    )
    full_year = F.when(F.length(year) == 2, expanded_year).when(
        F.length(year) == 4, year
    )
    dash = F.lit("-")
    parsed = F.concat(
        full_year, dash, F.ltrim(month, F.lit("#")), dash, day_of_month
    ).try_cast("date")
    return F.when(
        (F.array_size(fields) == 3)
        & parsed.between(date_literal(MIN_BIRTH_DATE), date_literal(MAX_BIRTH_DATE)),
        parsed,
    )


def _encode_month_names(text: Column) -> Column:
    """Replace month names in lower-case ``text`` with ``#<number>``, which can only be parsed as the month field."""
    encoded = text
    for month, stems in enumerate(MONTH_STEMS, start=1):
        encoded = F.regexp_replace(
            encoded, rf"(?<!\p{{L}})(?:{stems})\p{{L}}*", f" #{month} "
        )
    return F.when(text.rlike("[a-z]{3}"), encoded).otherwise(text)


def _with_candidate_dates(df: DataFrame, column: str, as_of: date) -> DataFrame:
    """Add a candidate date per field order, the format pattern as ``shape``, and ``year`` for year-only values."""
    text = F.col("text")
    return (
        df.withColumn(
            "text",
            F.regexp_replace(F.lower(F.col(column).cast("string")), _TIME_OF_DAY, " "),
        )
        .withColumn("text", F.trim(_encode_month_names(text)))
        .withColumns(
            {order: _extract_date_fields(text, order) for order in FIELD_ORDERS}
        )
        .withColumns(
            {
                order: _parse_date_fields(F.col(order), order, as_of)
                for order in FIELD_ORDERS
            }
        )
        .withColumn("shape", F.regexp_replace(text, r"\d\d?", "9"))
        .withColumn(
            "year", F.regexp_substr(text, F.lit(r"\A(19|20)\d\d\z")).cast("int")
        )
        .drop("text")
    )


def with_inferred_date(
    df: DataFrame, column: str, source: Column, as_of: date
) -> DataFrame:
    """Parse the text in ``column`` as a date, and add ``year``, ``field_order`` and ``ambiguous``.

    ``source`` groups rows that share a date convention. ``year`` is also populated for year-only values.
    ``ambiguous`` flags values with several valid dates, which are resolved by the source's convention. Each
    distinct value is parsed once per source, regardless of how many rows contain it.
    """
    keyed_df = df.withColumn("_source", F.xxhash64(source))
    value_counts = (
        keyed_df.where(F.col(column).isNotNull()).groupBy("_source", column).count()
    )
    candidates = materialize(_with_candidate_dates(value_counts, column, as_of))
    is_ambiguous = F.least(*FIELD_ORDERS) != F.greatest(*FIELD_ORDERS)
    votes = (
        candidates.where(~is_ambiguous)
        .groupBy("_source", "shape")
        .agg(
            *(
                F.sum(F.when(F.isnotnull(order), F.col("count"))).alias(
                    f"{order}_votes"
                )
                for order in FIELD_ORDERS
            )
        )
    )

    def score_candidate(rank: int, order: str) -> Column:
        scores = F.col(f"{order}_votes").alias("votes"), F.lit(-rank).alias(
            "preference"
        )
        return F.when(
            F.isnotnull(order),
            F.struct(*scores, F.lit(order).alias("order"), F.col(order).alias("date")),
        )

    best = F.greatest(
        *(score_candidate(rank, order) for rank, order in enumerate(FIELD_ORDERS))
    )
    resolved_dates = lookup(candidates, votes, ["_source", "shape"], "left").select(
        "_source",
        column,
        F.struct(best.alias("best"), "year", is_ambiguous.alias("ambiguous")).alias(
            "_verdict"
        ),
    )
    joined_df = lookup(
        keyed_df, materialize_if_large(resolved_dates), ["_source", column], "left"
    )
    return joined_df.withColumn(column, F.col("_verdict.best.date")).select(
        *df.columns,
        F.coalesce(F.year(column), "_verdict.year").alias("year"),
        F.col("_verdict.best.order").alias("field_order"),
        F.coalesce("_verdict.ambiguous", F.lit(False)).alias("ambiguous"),
    )
