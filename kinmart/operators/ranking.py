"""Exact quantile scores over a whole table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.operators.ordered import OrderedGroups, exclusive_running_sum
from kinmart.operators.skew import materialize_if_large


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], grades: int
) -> DataFrame:
    """Add a quantile score from 1 to ``grades`` for each numeric, non-null metric. Ties get the same score.

    The score is ``1 + floor(grades * p)``, where p is the fraction of rows with a lower value. The input is
    never sorted or joined: a cumulative count over the distinct values finds each grade's lower bound, and
    those few thresholds are inlined in the query plan. ``df`` is read three times.
    """
    row_count = df.count()
    structs = [
        F.struct(F.lit(name).alias("score"), metric.cast("double").alias("merit"))
        for name, metric in metrics.items()
    ]
    histogram = materialize_if_large(
        df.select(F.inline(F.array(*structs))).groupBy("score", "merit").count()
    )
    ranked = (
        OrderedGroups.of(histogram, ["score"], [F.asc("merit")])
        .scan(worse=exclusive_running_sum("count"))
        .rows()
    )
    by_grade = ranked.groupBy(
        "score",
        F.expr(f"1 + (worse * {grades}) div {max(row_count, 1)}").alias("grade"),
    )
    scores = {name: F.lit(1) for name in metrics}
    for name, grade, threshold in sorted(by_grade.agg(F.min("merit")).collect()):
        scores[name] = F.when(metrics[name] >= threshold, grade).otherwise(scores[name])
    return df.withColumns(scores)
