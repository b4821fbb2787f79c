"""Transliterate names from any script to ASCII by joining to a lookup table of spellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.functions.text import clean_name, is_ascii, normalize_whitespace
from kinmart.operators.skew import lookup
from kinmart.sources import default_spellings


def _transliterate_longest_match(units: Column) -> Column:
    """Build a string's ``sound`` and ``wording`` by greedily taking the longest unit at each unconsumed position."""

    def append_unit(acc: Column, unit: Column) -> Column:
        concatenated = (
            F.concat(acc[field], unit[field]).alias(field)
            for field in ("sound", "wording")
        )
        next_acc = F.struct(
            (unit["position"] + unit["size"]).alias("next"), *concatenated
        )
        return F.when(unit["position"] == acc["next"], next_acc).otherwise(acc)

    initial = F.struct(
        F.lit(0).alias("next"), F.lit("").alias("sound"), F.lit("").alias("wording")
    )
    return F.aggregate(units, initial, append_unit)


def with_ascii_spelling(
    df: DataFrame, column: str, spellings: DataFrame | None = None
) -> DataFrame:
    """Add ``ascii_name`` and the cleaned ``name``. Values in ``column`` must be distinct and non-null.

    ``spellings`` has one row per ``unit``, with its ``sound`` and ``wording``; see :mod:`default_spellings`.
    ``ascii_name`` is the full transliteration: symbols become their names and unmapped characters their code points.
    ``name`` is used for matching, so it omits symbols unless that would leave it empty. It keeps the code point of
    every unmapped letter, encoding the digits 0-9 as G-P so that such names cannot collide after cleaning.
    """
    if spellings is None:
        spellings = default_spellings.build_spellings(df.sparkSession)
    text = F.col(column)
    unit = F.col("unit")
    size = F.col("size")
    max_unit_length = spellings.agg(F.max(F.length("unit"))).first()[0] or 1
    lookaheads = F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{1,{max_unit_length}}}))."), 1
    )
    candidate_units = (
        df.where(~is_ascii(text))
        .select(
            F.struct("*").alias("row"),
            F.posexplode(lookaheads).alias("position", "ahead"),
        )
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.length("ahead"))))
        .withColumn("unit", F.left("ahead", size))
        .where((size == 1) | ~is_ascii(unit))
    )
    resolved_units = lookup(candidate_units, spellings, ["unit"], "left").where(
        (size == 1) | F.isnotnull("sound")
    )
    ascii_unit = F.when(is_ascii(unit), unit)
    code_point = F.format_string(" U%04X ", F.ascii(unit))
    alpha_code_point = F.when(
        unit.rlike(r"\pL"), F.translate(code_point, "0123456789", "GHIJKLMNOP")
    )
    sound = F.coalesce("sound", ascii_unit, alpha_code_point, F.lit("")).alias("sound")
    wording = F.coalesce("wording", "sound", ascii_unit, code_point).alias("wording")
    sorted_units = F.sort_array(
        F.collect_list(
            F.struct("position", (-size).alias("shortness"), "size", sound, wording)
        )
    )
    transliterated = resolved_units.groupBy("row").agg(
        _transliterate_longest_match(sorted_units).alias("spelt")
    )
    transliterated = transliterated.select(
        "row.*",
        F.col("spelt.sound").alias("_sound"),
        F.col("spelt.wording").alias("_wording"),
    )
    combined = transliterated.unionByName(
        df.where(is_ascii(text)).withColumns({"_sound": text, "_wording": text})
    )
    ascii_name = normalize_whitespace(F.col("_wording"))
    name = clean_name(F.col("_sound"))
    needs_fallback = (name == "") & (F.col("_sound") != F.col("_wording"))
    return combined.select(
        *df.columns,
        ascii_name.alias("ascii_name"),
        F.when(needs_fallback, ascii_name).otherwise(name).alias("name"),
    )
