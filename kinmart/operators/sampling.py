"""Deterministic, exact-size sampling using the accept/reject/waitlist algorithm (ScaSRS; Meng, 2013).

Each row gets a pseudo-random draw between 0 and 1, and the sample consists of the rows with the smallest draws. The row
count gives a tight estimate of the cutoff, so rows well below it are accepted and rows well above it are rejected
map-side. Only the waitlist in between is sorted: about 9 * sqrt(sample size) rows, regardless of partitioning.
"""

from collections.abc import Callable
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinmart.operators.skew import lookup, needs_shuffle
from kinmart.sources.scratch import materialize

# Negative log of the probability that a threshold falls on the wrong side of the cutoff, which forces another pass.
_CAUTION = 10.0
# Expected and minimum sample counts for detecting a heavily duplicated row. The probability of a miss is 1e-30.
_SIGHTINGS, _LEAST_SIGHTINGS = 100, 10
# Detection costs an extra scan, so it is only worthwhile if at most this fraction of rows remains to be counted.
_MAX_COUNTED_SHARE = 0.1


def thresholds(
    total: int, size: int, neg_log_delta: float = _CAUTION
) -> tuple[float, float]:
    """Return the (accept, reject) thresholds: accept draws below the first, reject draws at or above the second."""
    fraction = size / total
    gamma_upper = neg_log_delta / total
    gamma_lower = 2 * neg_log_delta / (3 * total)
    accept_threshold = (
        fraction + gamma_lower - sqrt(gamma_lower**2 + 3 * gamma_lower * fraction)
    )
    return max(accept_threshold, 0.0), fraction + gamma_upper + sqrt(
        gamma_upper**2 + 2 * gamma_upper * fraction
    )


def _take_smallest_draws(
    get_draws_below: Callable[[float], DataFrame], total: int, size: int
) -> DataFrame:
    """Return the ``size`` of ``total`` rows with the smallest ``_draw``, widening the thresholds on each retry."""
    draw, neg_log_delta = F.col("_draw"), _CAUTION
    while True:
        accept_threshold, reject_threshold = thresholds(total, size, neg_log_delta)
        candidates = materialize(get_draws_below(reject_threshold))
        num_accepted, num_candidates = candidates.agg(
            F.count_if(draw < accept_threshold), F.count("*")
        ).first()
        if num_accepted <= size <= num_candidates:
            waitlist = candidates.where(draw >= accept_threshold)
            return candidates.where(draw < accept_threshold).union(
                waitlist.orderBy(draw).limit(size - num_accepted)
            )
        neg_log_delta *= 4


def sample_by_hash(df: DataFrame, draw: Column, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest ``draw``, which must be a uniform hash of a unique key."""
    if (total := df.count()) <= size:
        return df
    return _take_smallest_draws(
        lambda threshold: df.withColumn("_draw", draw).where(
            F.col("_draw") < threshold
        ),
        total,
        size,
    ).drop("_draw")


def _exponential_gap(copy: Column, copies: Column) -> Column:
    """Return the exponential inter-arrival time of a row's ``copy``-th duplicate; the rate is the copies remaining."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("_fingerprint", copy.cast("long")), 11) + 0.5
    ) / float(2**53)
    return -F.log(uniform) / (copies - copy + 1)


def _first_draw(copies: Column) -> Column:
    return -F.expm1(-_exponential_gap(F.lit(1), copies))


def _prefilter_candidates(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Keep all duplicates of rows that may have a draw below ``threshold``, and drop most other rows map-side.

    A row's first draw decreases as its duplicate count grows. A row that misses the threshold at an assumed high count
    can therefore be dropped, unless its actual count is even higher. Such rows are frequent enough to be reliably
    detected in a random sample, and are retained by fingerprint.
    """
    fraction = sqrt(_SIGHTINGS * threshold)
    if fraction > _MAX_COUNTED_SHARE:
        return fingerprints
    sample_counts = (
        fingerprints.sample(fraction, seed=1).groupBy("_fingerprint").count()
    )
    frequent = materialize(sample_counts.where(F.col("count") >= _LEAST_SIGHTINGS))
    if needs_shuffle(fingerprints, frequent):
        return fingerprints
    is_candidate = F.isnotnull("count") | (
        _first_draw(F.lit(ceil(_SIGHTINGS / fraction))) < threshold
    )
    return (
        fingerprints.join(F.broadcast(frequent), "_fingerprint", "left")
        .where(is_candidate)
        .drop("count")
    )


def uniform_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    The sample depends only on the seed and the row values, not on row order, file layout or cluster size. Duplicate
    rows are sampled independently. As they are indistinguishable, their draws are generated as ascending order
    statistics (Renyi, 1953), which requires only their count. Only a hash and a count are shuffled, for a subset of
    the distinct rows: about 20 * sqrt(row count * ``size``) of them in a large table.
    """
    if (total := df.count()) <= size:
        return df
    columns = [F.col(f"`{name}`") for name in df.columns]
    fingerprinted = df.withColumn(
        "_fingerprint", F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))
    )

    def get_draws_below(threshold: float) -> DataFrame:
        candidates = _prefilter_candidates(
            fingerprinted.select("_fingerprint"), threshold
        )
        count = F.col("count")
        candidate_counts = (
            candidates.groupBy("_fingerprint")
            .count()
            .where(_first_draw(count) < threshold)
        )
        # The probability that more copies than this fall below the threshold is less than 1e-30.
        max_copies = F.least(count, F.ceil(2 * threshold * count) + 100)
        copies = candidate_counts.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), max_copies))
        )
        arrival_time = F.sum(_exponential_gap(F.col("copy"), count)).over(
            Window.partitionBy("_fingerprint").orderBy("copy")
        )
        return copies.select(
            "_fingerprint", (-F.expm1(-arrival_time)).alias("_draw")
        ).where(F.col("_draw") < threshold)

    sample_counts = (
        _take_smallest_draws(get_draws_below, total, size)
        .groupBy("_fingerprint")
        .agg(F.count("*").alias("_copies"))
    )
    sampled = lookup(fingerprinted, sample_counts, ["_fingerprint"]).distinct()
    return sampled.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    ).select(columns)
