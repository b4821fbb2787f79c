"""Prefix filtering for similarity joins (Chaudhuri, Ganti and Kaushik, 2006).

If a match can lack at most k of a record's tokens, it must contain at least one of any k + 1 of them. Only that many
tokens are needed as join keys, and choosing the rarest keeps common words from generating candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinmart.operators.skew import lookup


def with_frequency(tokens: DataFrame, token_col: str, corpus: DataFrame) -> DataFrame:
    """Add the ``frequency`` in ``corpus`` of each row's ``token_col`` value, or 0 if it occurs fewer than two times.

    Most tokens occur once, so excluding them keeps the frequency table small. Both inputs are read twice.
    """
    frequencies = (
        corpus.groupBy(token_col)
        .agg(F.count("*").alias("frequency"))
        .where(F.col("frequency") > 1)
    )
    return lookup(tokens, frequencies, [token_col], "left").fillna(0, "frequency")


def select_rarest_tokens(
    tokens: DataFrame, id_col: str, prefix_len: Column, *tie_breakers: str
) -> DataFrame:
    """Keep the first ``prefix_len`` tokens per ``id_col``, ordered by ``frequency`` and then ``tie_breakers``.

    Adds the 1-based rank as ``place``. When both sides of a join keep only a prefix, all records must break ties
    the same way: by the token itself.
    """
    rank = F.row_number().over(
        Window.partitionBy(id_col).orderBy("frequency", *tie_breakers)
    )
    return tokens.withColumn("place", rank).where(F.col("place") <= prefix_len)
