"""Jobs that export or sample staging data for downstream users and systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinmart.operators.identity import latest_record_order
from kinmart.operators.ordered import number_rows
from kinmart.operators.rows import ascending
from kinmart.operators.sampling import uniform_sample
from kinmart.plans.builders import is_recent, receipts_since
from kinmart.plans.defaults import CUSTOMERS_AFTER, SAMPLE_SIZE, SEED
from kinmart.sources import schemas, scratch
from kinmart.sources.mart import Destination
from kinmart.sources.schemas import CUSTOMERS, RECEIPTS
from kinmart.sources.staging import Source, read_table


def export_recent_records(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    after: date = CUSTOMERS_AFTER,
) -> DataFrame:
    """Write recent customer records to a new folder, deduplicated and numbered from newest to oldest.

    Reading the Parquet files in filename order yields rows in ``row_no`` order. Returns the export as read back.
    """
    records = read_table(spark, source, CUSTOMERS)
    extra_columns = records.drop(*schemas.columns(CUSTOMERS)).columns
    sort_order = [*latest_record_order(), *ascending(*extra_columns)]
    numbered = number_rows(
        records.where(is_recent(after)).distinct(), sort_order, "row_no"
    )
    output_path = (
        scratch.new_path(spark, "export") if destination is None else str(destination)
    )
    numbered.write.parquet(output_path)
    return spark.read.schema(numbered.schema).parquet(output_path)


def sample_transactions(
    spark: SparkSession, source: Source, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of receipts since the cutoff date, deterministic for a given seed and input."""
    return uniform_sample(
        receipts_since(read_table(spark, source, RECEIPTS)), size, seed
    )
