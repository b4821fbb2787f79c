"""Incremental maintenance of the brand alias table.

Finding and scoring similar names is the expensive step, and a pair's score never changes, so the mart stores each
name's best match and score, plus an index of all names' join keys. A run scores only the pairs that include a new name
and replaces a stored best match if it finds a better one. Aliases are then reassigned, which requires no scoring.
"""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.functions.times import timestamp_ntz_literal
from kinmart.operators.rows import literal_table
from kinmart.operators.similarity import (
    SIMILARITY_CUTOFF,
    find_new_similar_pairs,
    build_index_keys,
    choose_mask_count,
)
from kinmart.operators.spellings import (
    select_best_matches,
    assign_aliases,
    distinct_names,
    distinct_spellings,
)
from kinmart.sources import scratch
from kinmart.sources.mart import Destination, Mart
from kinmart.sources.schemas import INTERESTS
from kinmart.sources.scratch import materialize
from kinmart.sources.staging import Source, read_table

ALIASES = "brand_aliases"
ALIAS_LOG = "brand_alias_log"
KEY_INDEX = "brand_name_keys"
RUN_CUTOFFS = (date(2024, 1, 1), date(2024, 12, 1))
_ALIAS_SCHEMA = "name string, first_seen timestamp_ntz, best_match string, alias string, score double"
_LOGGED_COLUMNS = ("first_seen", "best_match", "alias")


def _extend_index(
    mart: Mart, names: DataFrame, run_no: int, cutoff: float
) -> tuple[DataFrame, DataFrame]:
    """Index the new ``names`` and return this run's keys and earlier runs' keys. The first run fixes the settings."""
    index = mart.table(KEY_INDEX)
    settings = (
        json.loads(index.label())
        if index.exists()
        else {"cutoff": cutoff, "masks": choose_mask_count(names, cutoff)}
    )
    if settings["cutoff"] != cutoff:
        raise ValueError(
            f"the stored aliases are for a cut-off of {settings['cutoff']}"
        )
    keys = build_index_keys(names, settings["masks"], cutoff).withColumn(
        "run_no", F.lit(run_no)
    )
    index.append(keys, json.dumps(settings | {"run_no": run_no}))
    keys, run_col = index.read(), F.col("run_no")
    return keys.where(run_col == run_no).drop(run_col), keys.where(
        run_col < run_no
    ).drop(run_col)


def _diff_aliases(before: DataFrame, after: DataFrame, run_no: int) -> DataFrame:
    old = F.col("old")
    joined = after.join(
        before.select("name", F.struct(*_LOGGED_COLUMNS).alias("old")), "name", "left"
    )
    return joined.where(~old.eqNullSafe(F.struct(*_LOGGED_COLUMNS))).select(
        F.lit(run_no).alias("run_no"),
        "name",
        F.when(old.isNull(), "added").otherwise("changed").alias("change"),
        *_LOGGED_COLUMNS,
        old["alias"].alias("previous_alias"),
    )


def update_aliases(
    mart: Mart, interests: DataFrame, run_no: int, cutoff: float = SIMILARITY_CUTOFF
) -> None:
    """Update the mart's aliases from a new batch of ``interests`` and log the changes.

    Run numbers must increase. Reruns are idempotent: a finished run is skipped and an interrupted run is completed.
    """
    table = mart.table(ALIASES)
    if table.exists() and int(table.label()) >= run_no:
        return
    with scratch.short_lived(mart.spark):
        stored = table.read(default=literal_table(mart.spark, _ALIAS_SCHEMA, []))
        incoming = distinct_names(distinct_spellings(interests, "marca", "criado"))
        names = distinct_names(stored.select(incoming.columns).unionByName(incoming))
        keys = _extend_index(
            mart,
            materialize(incoming.join(stored, "name", "left_anti")),
            run_no,
            cutoff,
        )
        stored_matches = stored.select(
            "name", F.col("best_match").alias("candidate"), "score"
        ).dropna()
        best_matches = materialize(
            select_best_matches(
                stored_matches.unionByName(find_new_similar_pairs(names, *keys, cutoff))
            )
        )
        updated = materialize(
            assign_aliases(names, best_matches).join(
                best_matches.drop("candidate"), "name", "left"
            )
        )
        mart.table(ALIAS_LOG).append(
            _diff_aliases(stored, updated, run_no), str(run_no)
        )
        # Write the alias table last so that a retry after a failure sees the same set of new names.
        table.replace(updated, str(run_no))


def maintain_brand_aliases(
    spark: SparkSession,
    source: Source,
    destination: Destination = None,
    cuts: Sequence[date] = RUN_CUTOFFS,
    cutoff: float = SIMILARITY_CUTOFF,
) -> DataFrame:
    """Apply the declared interests to the stored aliases in incremental runs and return the change log.

    The first run covers undated rows and rows before the earliest date in ``cuts``; each date starts another run.
    """
    interests = read_table(spark, source, INTERESTS)
    mart = Mart(spark, destination)
    start_conditions = [
        F.lit(True),
        *(
            F.isnotnull("criado") & (F.col("criado") >= timestamp_ntz_literal(cut))
            for cut in sorted(cuts)
        ),
    ]
    for run_no, (has_started, has_ended) in enumerate(
        zip(start_conditions, [*start_conditions[1:], F.lit(False)]), 1
    ):
        update_aliases(mart, interests.where(has_started & ~has_ended), run_no, cutoff)
    return mart.table(ALIAS_LOG).read()
