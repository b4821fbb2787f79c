"""Default dates and sizes for job parameters."""

from datetime import date

# Reference date for age and recency calculations. Fixed so that reruns are reproducible.
AS_OF = date(2025, 1, 1)
# The dimension includes customers whose latest record is strictly after the start of this day.
CUSTOMERS_AFTER = date(2016, 1, 1)
# Receipts are included from the start of this day.
RECEIPTS_SINCE = date(2017, 1, 1)

SAMPLE_SIZE = 2_000
SEED = 42
