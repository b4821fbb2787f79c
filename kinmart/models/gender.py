"""Gender classification from first-name suffixes."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.models.training import is_holdout, with_predicted_probability
from kinmart.operators.cleansing import FEMALE, MALE
from kinmart.sources.schemas import CUSTOMERS
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_table

SUFFIX_LENGTHS = (1, 2, 3, 4)
NUM_FEATURES = 2**14


def learn_gender_from_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct first name with its majority declared gender and the gender predicted from its suffixes.

    Unlabeled names are scored too. Names marked ``held_out`` are excluded from training and can be used
    for evaluation.
    """
    name = F.col("first_name")
    gender = F.col("genero")
    first_word = F.lower(F.regexp_extract(F.trim("nome"), r"\A[^ -]*", 0))
    customers = (
        read_table(spark, source, CUSTOMERS)
        .select(first_word.alias("first_name"), gender)
        .where(name != "")
    )
    female_margin = F.count_if(gender == FEMALE) - F.count_if(gender == MALE)
    name_labels = customers.groupBy(name).agg(
        F.when(female_margin > 0, FEMALE).when(female_margin < 0, MALE).alias("label")
    )
    suffixes = F.array(*(F.right(name, F.lit(length)) for length in SUFFIX_LENGTHS))
    suffixes_df = materialize(name_labels).withColumns(
        {"held_out": is_holdout(name), "endings": suffixes}
    )
    examples = HashingTF(
        inputCol="endings", outputCol="features", numFeatures=NUM_FEATURES
    ).transform(suffixes_df)
    scored_df = with_predicted_probability(
        examples.drop("endings"), F.col("label") == FEMALE, "p_female", penalty=0.3
    )
    return scored_df.withColumn(
        "predicted", F.when(F.col("p_female") >= 0.5, FEMALE).otherwise(MALE)
    )
