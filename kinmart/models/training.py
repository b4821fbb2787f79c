"""Shared model utilities: a deterministic holdout split and classifier training."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_holdout(key: Column) -> Column:
    """Return whether ``key`` is in the holdout set (3/16 of keys). The hash-based split is stable across runs."""
    return F.substring(F.sha2(key, 256), 1, 1).isin("0", "1", "2")


def feature_vector(*cols: Column) -> Column:
    """Assemble numeric and boolean columns into a ``features`` vector, replacing nulls with 0."""
    numeric_cols = [F.coalesce(col.cast("double"), F.lit(0.0)) for col in cols]
    return array_to_vector(F.array(*numeric_cols)).alias("features")


def with_predicted_probability(
    examples: DataFrame, label: Column, output_col: str, penalty: float = 0.001
) -> DataFrame:
    """Replace ``features`` with ``output_col``, the predicted probability that ``label`` is true.

    Fits a logistic regression on the rows that have a non-null label and are not ``held_out``.
    If there are none, every probability is 0.5. ``examples`` is scanned several times.
    """
    train_df = examples.where(~F.col("held_out") & label.isNotNull())
    if train_df.isEmpty():
        return examples.drop("features").withColumn(output_col, F.lit(0.5))
    estimator = LogisticRegression(
        labelCol="_outcome", family="binomial", regParam=penalty, maxIter=50, tol=1e-3
    )
    model = estimator.fit(
        train_df.select("features", label.cast("double").alias("_outcome"))
    )
    passthrough_cols = examples.drop("features").columns
    return model.transform(examples).select(
        *passthrough_cols, vector_to_array("probability")[1].alias(output_col)
    )
