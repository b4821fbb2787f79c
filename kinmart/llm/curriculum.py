"""Mix data sources according to target weights that change over the course of training.

1. Integrate each source's weight schedule to get its share of the budget, its *target*.
2. Sample each source's documents, in a new pseudo-random order per epoch, until their word count reaches the target.
3. Schedule each sample (*draw*) at the time the source's cumulative demand reaches the sample's midpoint. Demand is
   quadratic in time between two knots of the schedule, and inverting it gives the sample's *position*.
4. Range-sort by position to interleave the sources.

Ordering needs only word counts, so texts are shuffled only when they are requested in training order. Sources are
held in a regular DataFrame, so there can be millions of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinmart.llm.frames import row_key, saved, uniform, word_count
from kinmart.operators.ordered import number_rows
from kinmart.operators.rows import ascending, join_on
from kinmart.operators.skew import lookup
from kinmart.session import get_shuffle_partitions

MAX_EPOCHS = 3
# Running totals per source and epoch are computed in hash ranges. These set the target range size and maximum count.
_DOCUMENTS_PER_RANGE = 256
_MAX_RANGES = 1 << 16
_FIRST_WORDS_PATTERN = r"\A(?:\s*+\S++){%d}+"


@dataclass(frozen=True)
class Schedule:
    """A weight schedule: rows of ``source`` and ``weights``, an array with one weight for each of the ``knots``.

    Knots run from 0 (the start of training) to 1. Weights are normalised to shares at each knot, and shares are
    linearly interpolated between knots; a repeated knot creates a step change. Rows for the same source are summed.
    """

    weights: DataFrame
    knots: Sequence[float] = (0.0, 1.0)

    def __post_init__(self):
        if (
            len(self.knots) < 2
            or (self.knots[0], self.knots[-1]) != (0, 1)
            or list(self.knots) != sorted(self.knots)
        ):
            raise ValueError("the knots must ascend from 0 to 1")

    @classmethod
    def sharpening(cls, weights: DataFrame, tilt: float = 0.5) -> "Schedule":
        """Build a schedule that starts more uniform, ends more skewed, and averages to each ``source``'s ``weight``.

        A ``tilt`` of 0 keeps the weights constant. A ``tilt`` of 1 starts as close to uniform as possible without any
        final weight going negative.
        """
        mean, minimum = (
            float(value or 0)
            for value in weights.agg(F.avg("weight"), F.min("weight")).first()
        )
        max_scale = min(1.0, minimum / (mean - minimum)) if mean > minimum else 0.0
        weight = F.col("weight").cast("double")
        shift = tilt * max_scale * (mean - weight)
        endpoint_weights = F.array(
            weight + shift, F.greatest(weight - shift, F.lit(0.0))
        )
        return cls(weights.select("source", endpoint_weights.alias("weights")))


class TrainingMix(NamedTuple):
    """A training order and its document metadata. ``row`` identifies an input row and is the tables' join key.

    ``documents`` has ``row``, ``key``, ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``draws`` has one row per sample: ``step`` (1-based), ``position`` (0 to 1), ``row``, ``doc_id``, ``source``,
    ``epoch`` (0-based) and the number of ``words`` to read. Its partitions are ordered by step, as are files written
    directly from it.
    """

    documents: DataFrame
    draws: DataFrame

    def per_document(self) -> DataFrame:
        """Return ``documents`` with ``taken`` (words sampled, including repeats), ``n_draws`` and ``first_step``.

        ``first_step`` is null for documents that are never sampled.
        """
        usage_stats = self.draws.groupBy("row").agg(
            F.sum("words").alias("taken"),
            F.count("*").alias("n_draws"),
            F.min("step").alias("first_step"),
        )
        return (
            self.documents.join(usage_stats, "row", "left")
            .fillna(0, ["taken", "n_draws"])
            .drop("row", "key")
        )

    def texts(self, docs: DataFrame, shards: int | None = None) -> DataFrame:
        """Return each sample's ``step``, ``doc_id``, ``source`` and ``epoch``, with its ``text`` from ``docs``.

        A partial sample is truncated after its last sampled word; other texts are unchanged. Rows are ordered by step
        across ``shards`` equal-sized partitions, which defaults to the session's shuffle partition count.
        """
        shards = shards or get_shuffle_partitions(docs.sparkSession)
        words = F.col("words")
        texts_by_key = docs.select(row_key().alias("key"), "text").dropDuplicates(
            ["key"]
        )
        joined = lookup(
            saved(self.draws.join(self.documents.select("row", "key", "size"), "row")),
            texts_by_key,
            ["key"],
        )
        text = F.when(
            words < F.col("size"),
            F.regexp_substr("text", F.format_string(_FIRST_WORDS_PATTERN, words)),
        )
        samples = joined.select(
            "step",
            "doc_id",
            "source",
            "epoch",
            text.otherwise(F.col("text")).alias("text"),
        )
        # Steps are contiguous, so partition bounds are known without sampling, which would fetch the texts twice.
        shard_id = F.floor(
            (F.col("step") - 1) * shards / max(self.draws.count(), 1)
        ).cast("int")
        return samples.repartitionById(shards, shard_id).sortWithinPartitions("step")


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights`` round-robin, in code point order with null last."""
    sources = number_rows(
        saved(docs.select("source").distinct()), ascending("source"), "number"
    )
    weight_idx = ((F.col("number") - 1) % len(weights)).cast("int")
    return sources.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
    )


def _with_cumulative_demand(sources: DataFrame, schedule: Schedule) -> DataFrame:
    """Add each source's ``shares`` and cumulative ``demand`` at every knot, and its total demand as ``weight``."""
    weights = F.col("weights").cast("array<double>")
    knots = range(len(schedule.knots))
    is_valid = (F.size(weights) == len(knots)) & F.forall(
        weights, lambda w: (w >= 0) & (w < float("inf"))
    )
    if not schedule.weights.where(~is_valid.eqNullSafe(True)).isEmpty():
        raise ValueError("a source needs one finite, non-negative weight for each knot")
    summed = schedule.weights.groupBy("source").agg(
        F.array(*(F.sum(weights[knot]) for knot in knots)).alias("weights")
    )
    weighted = saved(join_on(sources, summed, ["source"], "left", null_safe=True))
    totals = [
        total or 1.0
        for total in weighted.agg(*(F.sum(weights[knot]) for knot in knots)).first()
    ]
    shares = F.transform(
        F.lit(totals), lambda total, knot: F.coalesce(weights[knot] / total, F.lit(0.0))
    )
    durations = F.lit([float(end - start) for start, end in pairwise(schedule.knots)])
    share = F.col("shares")
    areas = F.transform(
        durations, lambda duration, knot: duration * (share[knot] + share[knot + 1]) / 2
    )
    initial = F.lit([0.0]).cast("array<double>")
    demand = F.aggregate(
        areas,
        initial,
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )
    integrated = weighted.withColumn("shares", shares).withColumn("demand", demand)
    return integrated.withColumn("weight", F.element_at("demand", -1)).drop("weights")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by allocating the budget by weight and redistributing any excess over capacity.

    Each pass halves either the uncapped weight or the excess, so few passes are needed for any number of sources.
    """
    weight = F.col("weight")
    capacity = F.col("source_size").cast("double") * max_epochs
    rate, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * rate >= capacity
        n_capped, capped_words, uncapped_weight, total_words = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
            F.sum("source_size"),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * rate, capacity))
        rate = max(rate, (budget * total_words - capped_words) / uncapped_weight)
        prev_n_capped = n_capped


def _build_ordered_samples(documents: DataFrame, seed: int) -> DataFrame:
    """Return the samples, each with its word count (``words``) and its source's preceding word total (``before``).

    Documents in an epoch are ordered by a uniform hash, so equal-width hash ranges stay balanced even for a source
    that holds a third of the corpus. A window computes the running total within each range, and one row per range
    supplies the offset from the preceding ranges.
    """
    quota = F.round("target").cast("long")
    size = F.col("size")
    last_epoch = F.ceil(quota / F.col("source_size")).cast("int") - 1
    n_ranges = F.least(
        F.ceil(F.col("n_documents") / _DOCUMENTS_PER_RANGE), F.lit(_MAX_RANGES)
    )
    candidates = (
        documents.where((size > 0) & (quota > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("lot", uniform(F.lit(seed), "epoch", "doc_id", "size"))
        .withColumns({"range": F.floor(F.col("lot") * n_ranges), "quota": quota})
        .select(
            "row",
            "doc_id",
            "size",
            "source_no",
            "source_size",
            "quota",
            "epoch",
            "lot",
            "range",
        )
    )

    def sum_preceding_words(*keys: str, order: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(size).over(window) - size

    range_keys = ["source_no", "epoch", "range"]
    ranges = candidates.groupBy(range_keys).agg(F.sum(size).alias("size"))
    offsets = ranges.select(
        *range_keys,
        sum_preceding_words("source_no", "epoch", order=["range"]).alias("carried")
    )
    offset_in_range = sum_preceding_words(
        *range_keys, order=["lot", "doc_id", "size", "row"]
    )
    word_offset = (
        F.col("epoch") * F.col("source_size") + F.col("carried") + offset_in_range
    )
    samples = candidates.join(offsets, range_keys).withColumn("before", word_offset)
    return samples.withColumn(
        "words", F.least(size, F.col("quota") - F.col("before"))
    ).where(F.col("words") > 0)


def _with_position(samples: DataFrame, knots: Sequence[float]) -> DataFrame:
    """Add ``position``, the time at which the source's cumulative demand reaches the sample's midpoint."""
    times = F.lit([float(time) for time in knots])
    shares = F.col("shares")
    knot = F.col("knot")
    df = samples.withColumn(
        "due", (F.col("before") + F.col("words") / 2) / F.col("quota") * F.col("weight")
    )
    df = df.withColumn(
        "knot", F.size(F.filter("demand", lambda demand: demand < F.col("due"))) - 1
    )
    remaining_demand = F.col("due") - F.col("demand")[knot]
    slope = (shares[knot + 1] - shares[knot]) / (times[knot + 1] - times[knot])
    # This form of the quadratic formula is also valid when the slope is zero.
    share_at_position = F.sqrt(
        F.greatest(
            shares[knot] * shares[knot] + 2 * slope * remaining_demand, F.lit(0.0)
        )
    )
    return df.withColumn(
        "position",
        times[knot] + 2 * remaining_demand / (shares[knot] + share_at_position),
    )


def mix_sources(
    docs: DataFrame,
    schedule: Schedule,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keyed: bool = True,
) -> TrainingMix:
    """Order rows of ``doc_id``, ``source`` and ``text`` for a training run of ``budget`` times their total word count.

    A source's target is capped at ``max_epochs`` times its size. The excess is redistributed by weight to the other
    sources, preserving the shape of each one's schedule. Only a source's last sample can be a partial document, so
    that it meets its target exactly. The order is deterministic for a given input and ``seed``, regardless of
    partitioning. Texts are hashed into a ``key`` only if ``keyed`` is true; :meth:`TrainingMix.texts` requires that
    join key.

    Words are split on ASCII whitespace, and texts are counted in full regardless of length. Texts that are null or
    have no words are never sampled. Null is treated as a regular source, and sources missing from the schedule have
    zero weight. Every row is a separate document, even with a null or duplicate id. Other columns are ignored, and
    empty input produces an empty mix. Ties in position are broken by source, epoch and id.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and there is at least one epoch"
        )
    size = word_count(F.col("text")).alias("size")
    row_id = F.monotonically_increasing_id()
    keys = [row_key().alias("key")] if keyed else []
    doc_sizes = saved(docs.select(row_id.alias("row"), *keys, "doc_id", "source", size))
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = saved(
        _with_targets(
            _with_cumulative_demand(sources, schedule), budget, max_epochs
        ).withColumn("source_no", row_id)
    )
    documents = lookup(
        doc_sizes,
        sources.drop("shares", "demand", "weight"),
        ["source"],
        null_safe=True,
    )
    samples = saved(
        _build_ordered_samples(documents, seed).select(
            "row", "doc_id", "source_no", "epoch", "words", "before", "quota"
        )
    )
    scheduled = lookup(
        samples,
        sources.select("source_no", "source", "shares", "demand", "weight"),
        ["source_no"],
    )
    positioned = _with_position(scheduled, schedule.knots).select(
        "position", "row", "doc_id", "source", "epoch", "words"
    )
    ordered = number_rows(
        positioned, ascending("position", "source", "epoch", "doc_id", "words"), "step"
    )
    return TrainingMix(
        documents.select(*doc_sizes.columns, "source_size", "target"), ordered
    )
