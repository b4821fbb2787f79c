"""Approximate nearest neighbour search by inner product, using one random-projection forest over all vectors.

The top levels of each tree are built from a bounded sample, and their leaves define the index *partitions* (the
``part`` column) that vectors are assigned to. Each query selects partitions from a priority queue shared by all trees
and is routed only to those. A task reranks a partition exactly for its queries, and Spark keeps the top k per query.
If the table is too large for the sample to partition finely enough, the task builds local trees within the partition.
Oversized partitions are split across tasks.

The number of partitions a query must visit depends on the data: few if the vectors are clustered, most if they are
not. It is therefore tuned against the exact neighbours of a few probe queries. The probes also determine the number of
trees and the partition size, since every visit shuffles the query and its results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinmart.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    runs,
    stable_argsort,
)
from kinmart.llm.batches import list_column
from kinmart.llm.frames import saved, uniform
from kinmart.llm.projection_forest import Forest
from kinmart.operators.blocking import Members
from kinmart.operators.rows import union_all
from kinmart.operators.sampling import sample_by_hash
from kinmart.operators.skew import lookup
from kinmart.session import get_shuffle_partitions

_MIN_PARTITIONS = 16
# Minimum number of sampled vectors used to define a partition.
_MIN_SAMPLES_PER_PARTITION = 4
# Approximate cost, in inner products, of shuffling a vector to a partition, and of shuffling a query and its results.
_VECTOR_COST, _VISIT_COST = 1_000, 4_000
# Smaller partitions give more parallelism, so double their size only if that cuts the cost to below this fraction.
_COARSENING_RATIO = 0.8
_QUERIES_PER_BATCH = 1 << 10
_SCORES_PER_BATCH = 1 << 22
_NEIGHBOURS_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index build and search parameters. Lower the row counts for very high-dimensional vectors.

    ``recall`` is the target recall, measured on ``probes`` sampled queries. Up to ``trees`` trees are built from at
    most ``sample_rows`` vectors, targeting partitions of ``part_rows`` vectors. Within a partition over four times
    that size, tasks build ``local_trees`` trees with leaves of ``leaf_size``. A task holds at most about
    ``shard_rows`` vectors and ``block_rows`` queries.
    """

    recall: float = 0.97
    probes: int = 128
    trees: int = 4
    sample_rows: int = 65_536
    part_rows: int = 1_024
    local_trees: int = 16
    leaf_size: int = 128
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 0


class _VectorShard:
    """A searchable in-memory shard of vectors, sorted by ascending id."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, settings: IndexSettings
    ):
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self.settings = settings
        self.extent = np.abs(vectors).max(axis=0)

    @cached_property
    def forest(self) -> Forest:
        """The local random-projection forest over this shard's vectors."""
        rng = np.random.default_rng(self.settings.seed)
        return Forest(
            self.vectors, self.settings.local_trees, self.settings.leaf_size, rng
        )

    def reranked(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> Iterator[pa.Table]:
        """Yield each query's exact top k by brute-force search of the shard."""
        batch_size = max(_SCORES_PER_BATCH // len(self.ids), 1)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            candidates = self._leading(
                queries[batch], queries[batch] @ self.vectors.T, self.k + 1
            )
            query_idx, row_idx, scores = self._best(
                query_ids[batch], queries[batch], *candidates
            )
            yield pa.table(
                [query_ids[batch][query_idx], self.ids[row_idx], scores],
                schema=_NEIGHBOURS_ARROW_SCHEMA,
            )

    def leaves_needed(
        self, query_ids: np.ndarray, queries: np.ndarray, recall: float
    ) -> int:
        """Return the number of leaves these queries must visit to reach the target ``recall``."""
        query_idx, row_idx, _ = self._best(
            query_ids,
            queries,
            *self._leading(queries, queries @ self.vectors.T, self.k + 1),
        )
        missing = np.zeros((len(queries), len(self.ids)), bool)
        missing[query_idx, row_idx] = True
        for n_visits, leaves in enumerate(self.forest.search(queries), 1):
            np.put_along_axis(missing, self.forest.leaves[leaves], False, axis=1)
            if missing[query_idx, row_idx].sum() <= (1 - recall) * len(query_idx):
                break
        return n_visits

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, n_visits: int
    ) -> Iterator[pa.Table]:
        """Yield each query's top k from its first ``n_visits`` leaves, retrying with more if too few are found."""
        batch_size = max(
            _SCORES_PER_BATCH // (n_visits * self.forest.leaves.shape[1]), 1
        )
        expected_counts = np.minimum(
            self.k, len(self.ids) - np.isin(query_ids, self.ids)
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            query_idx, row_idx, scores = self._best(
                query_ids[batch],
                queries[batch],
                *self._shortlist(queries[batch], n_visits),
            )
            if len(query_idx) < expected_counts[batch].sum() and n_visits < len(
                self.forest.leaves
            ):
                yield from self.nearest(
                    query_ids[batch],
                    queries[batch],
                    min(2 * n_visits, len(self.forest.leaves)),
                )
            else:
                yield pa.table(
                    [query_ids[batch][query_idx], self.ids[row_idx], scores],
                    schema=_NEIGHBOURS_ARROW_SCHEMA,
                )

    def _shortlist(
        self, queries: np.ndarray, n_visits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (query, row) index pairs for the top-k candidates in each query's visited leaves.

        Only the visited leaves are scored, so neither time nor memory depends on the rest of the shard.
        """
        leaves = self.forest.leaves
        visited = np.stack(
            list(islice(self.forest.search(queries), n_visits)), axis=1
        ).ravel()
        leaf_order = stable_argsort(visited)
        scores = np.empty((len(visited), leaves.shape[1]))
        for start, end in zip(*runs(run_start_mask(visited[leaf_order]))):
            visit_idx = leaf_order[start:end]
            scores[visit_idx] = (
                queries[visit_idx // n_visits]
                @ self.vectors[leaves[visited[visit_idx[0]]]].T
            )
        # Over-fetch: a row may appear twice per tree, and one of the top rows may be a self-match.
        scores = scores.reshape(len(queries), -1)
        n_candidates = 2 * min(n_visits, self.forest.trees) * (self.k + 1)
        query_idx, score_idx = self._leading(queries, scores, n_candidates)
        visit_idx, leaf_offset = np.divmod(score_idx, leaves.shape[1])
        row_idx = leaves[visited[query_idx * n_visits + visit_idx], leaf_offset]
        order = stable_argsort(query_idx * len(self.ids) + row_idx)
        unique_idx = order[run_start_mask(query_idx[order], row_idx[order])]
        counts = np.bincount(query_idx[unique_idx], minlength=len(queries))
        deduped_scores = np.full((len(queries), counts.max(initial=1)), -np.inf)
        deduped_scores[query_idx[unique_idx], concat_ranges(0, counts)] = scores[
            query_idx[unique_idx], score_idx[unique_idx]
        ]
        query_idx, score_idx = self._leading(queries, deduped_scores, self.k + 1)
        return (
            query_idx,
            row_idx[unique_idx[lengths_to_offsets(counts)[query_idx] + score_idx]],
        )

    def _leading(
        self, queries: np.ndarray, scores: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each query's top ``count`` scores, plus any within rounding error of the cutoff."""
        count = min(count, scores.shape[1])
        tolerance = 1e-12 * np.abs(queries) @ self.extent
        cutoff = np.partition(scores, -count, axis=1)[:, -count] - tolerance
        return np.nonzero(scores >= np.maximum(cutoff, np.finfo(float).min)[:, None])

    def _best(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        row_idx: np.ndarray,
    ) -> tuple:
        """Return the query index, row index and exact score of each query's top k, excluding self-matches.

        Pairs must be sorted by ``query_idx``. Matrix multiplication can round identical vectors differently, so the
        scores are recomputed in dimension order to make identical vectors tie exactly.
        """
        is_not_self = query_ids[query_idx] != self.ids[row_idx]
        query_idx = query_idx[is_not_self]
        row_idx = row_idx[is_not_self]
        scores = np.zeros(is_not_self.sum())
        for query_values, vector_values in zip(queries.T, self.vectors.T):
            scores += query_values[query_idx] * vector_values[row_idx]
        starts, ends = runs(run_start_mask(query_idx))
        top_k = np.lexsort((row_idx, -scores, query_idx))[
            concat_ranges(starts, np.minimum(ends - starts, self.k))
        ]
        return query_idx[top_k], row_idx[top_k], scores[top_k]


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    return table["id"].to_numpy(), table[
        "vector"
    ].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _search(table: pa.Table, k: int, settings: IndexSettings) -> pa.Table:
    is_query = table["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return _NEIGHBOURS_ARROW_SCHEMA.empty_table()
    shard = _VectorShard(*_to_ids_and_matrix(table.filter(~is_query)), k, settings)
    ids, queries = _to_ids_and_matrix(table.filter(is_query))
    if len(shard.ids) <= 4 * settings.part_rows or len(ids) <= settings.probes:
        return pa.concat_tables(shard.reranked(ids, queries))
    probe_idx = np.random.default_rng(settings.seed).permutation(len(ids))[
        : settings.probes
    ]
    n_visits = shard.leaves_needed(ids[probe_idx], queries[probe_idx], settings.recall)
    return pa.concat_tables(shard.nearest(ids, queries, n_visits))


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>"),
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_vectors = vectors.where(
        F.isnotnull("id") & is_finite & F.exists("embedding", lambda value: value != 0)
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.min("embedding").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Rank each query's candidates and keep the top ``k``, deduplicating vectors returned by multiple trees."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _sample_vectors(
    df: DataFrame, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    return _to_ids_and_matrix(
        sample_by_hash(df, uniform(F.lit(seed), "id"), size).toArrow()
    )


def _tune_search(
    forest: Forest, vectors: Members, queries: Members, k: int, settings: IndexSettings
) -> tuple[Forest, int]:
    """Return the pruned ``forest`` and visit count that reach the target recall on probe queries at the lowest cost."""
    probe_ids, probes = _sample_vectors(
        queries.rows, settings.probes, settings.seed + 1
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for results in _VectorShard(
                *_to_ids_and_matrix(pa.table(batch)), k, settings
            ).reranked(probe_ids, probes):
                yield from results.to_batches()

    ground_truth = saved(
        _rank_top_k(vectors.rows.mapInArrow(search_brute_force, _NEIGHBOURS_SCHEMA), k)
    )
    # Safe to broadcast and collect: at most ``k`` rows per probe.
    ground_truth = vectors.rows.join(
        F.broadcast(ground_truth), F.col("id") == F.col("vec_id")
    ).withColumn("id", F.col("query_id"))
    query_ids, neighbours = _to_ids_and_matrix(ground_truth.toArrow())
    probe_idx = np.searchsorted(probe_ids, query_ids)
    best = None
    min_cost = np.inf
    min_partitions = min(
        max(_MIN_PARTITIONS, vectors.size / settings.shard_rows), forest.width
    )
    widths = [
        1 << level
        for level in range(forest.width.bit_length())
        if 1 << level >= min_partitions
    ]
    for width, n_trees in product(widths, range(1, forest.trees + 1)):
        pruned_forest = forest.top(n_trees, width)
        neighbour_partitions = pruned_forest.place(neighbours)
        is_found = np.zeros(len(probe_idx), bool)
        for n_visits, partitions in enumerate(pruned_forest.search(probes), 1):
            cost = n_trees * vectors.size * _VECTOR_COST + n_visits * queries.size * (
                _VISIT_COST + vectors.size / width
            )
            cost *= _COARSENING_RATIO ** width.bit_length()
            is_found |= (neighbour_partitions == partitions[probe_idx, None]).any(
                axis=1
            )
            if cost < min_cost and is_found.mean() >= settings.recall:
                best, min_cost = (pruned_forest, n_visits), cost
            if cost >= min_cost:
                break
    return best


def _select_query_partitions(
    forest: Forest, queries: np.ndarray, n_visits: int, sizes: np.ndarray, k: int
) -> pa.Array:
    """Select each query's first ``n_visits`` partitions, adding more until one tree supplies over ``k`` vectors."""
    candidate_counts = np.zeros((len(queries), forest.trees), np.int64)
    selected = []
    for partitions in forest.search(queries):
        needs_more = (candidate_counts.max(axis=1) <= k) | (len(selected) < n_visits)
        if not needs_more.any():
            break
        candidate_counts[np.arange(len(queries)), partitions // forest.width] += sizes[
            partitions
        ]
        selected.append(np.where(needs_more & (sizes[partitions] > 0), partitions, -1))
    selected = np.stack(selected, axis=1, dtype=np.int64)
    return list_column(selected[selected >= 0], (selected >= 0).sum(axis=1))


def _assign_partitions(
    vectors: Members, queries: Members, k: int, settings: IndexSettings
) -> tuple[DataFrame, DataFrame]:
    """Assign vectors and route queries of one dimensionality to partitions, listed in a new ``parts`` column."""
    _, sample = _sample_vectors(vectors.rows, settings.sample_rows, settings.seed)
    partition_fraction = min(settings.part_rows / vectors.size, 1 / _MIN_PARTITIONS)
    samples_per_partition = max(
        int(np.ceil(partition_fraction * len(sample))), _MIN_SAMPLES_PER_PARTITION
    )
    full_forest = Forest(
        sample,
        settings.trees,
        samples_per_partition,
        np.random.default_rng(settings.seed),
    )
    forest, n_visits = _tune_search(full_forest, vectors, queries, k, settings)

    def to_matrix(embeddings: pa.Array) -> np.ndarray:
        return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)

    @F.arrow_udf("array<long>")
    def assign_vectors(embeddings: pa.Array) -> pa.Array:
        return list_column(
            forest.place(to_matrix(embeddings)).ravel(),
            np.full(len(embeddings), forest.trees),
        )

    assigned_vectors = saved(vectors.rows.withColumn("parts", assign_vectors("vector")))
    # Safe to collect: at most one row per partition.
    counts = (
        assigned_vectors.select(F.explode("parts").alias("part"))
        .groupBy("part")
        .count()
        .toArrow()
    )
    sizes = np.bincount(counts["part"], counts["count"], len(forest.leaves)).astype(
        np.int64
    )

    @F.arrow_udf("array<long>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        batches = np.array_split(
            to_matrix(embeddings), len(embeddings) // _QUERIES_PER_BATCH + 1
        )
        return pa.concat_arrays(
            [
                _select_query_partitions(forest, batch, n_visits, sizes, k)
                for batch in batches
            ]
        )

    return assigned_vectors, saved(
        queries.rows.withColumn("parts", route_queries("vector"))
    )


def _in_parts(
    vectors: DataFrame, queries: DataFrame, k: int, settings: IndexSettings
) -> DataFrame:
    """Union vectors and queries, flagged by ``is_query``, and explode them to one row per partition (``part``).

    Each dimensionality has its own forest.
    """
    sides = [
        df.withColumn("is_query", F.lit(df is queries)) for df in (vectors, queries)
    ]
    combined = union_all(sides)
    dimensions = F.col("dimensions")
    counts = F.count_if(~F.col("is_query")).alias("n_vectors"), F.count_if(
        "is_query"
    ).alias("n_queries")
    # Safe to collect: at most one row per dimensionality. Those with at most k + 1 vectors need no index.
    dim_counts = (
        combined.groupBy(dimensions)
        .agg(*counts)
        .where(f"n_vectors > {k + 1} AND n_queries > 0")
        .collect()
    )
    partitioned = [
        combined.where(~dimensions.isin([row[0] for row in dim_counts])).withColumn(
            "parts", F.lit([0])
        )
    ]
    for dim, *sizes in dim_counts:
        partitioned += _assign_partitions(
            *map(Members, (df.where(dimensions == dim) for df in sides), sizes),
            k,
            settings,
        )
    return union_all(partitioned).withColumn("part", F.explode("parts")).drop("parts")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest ``vectors``, or all of them if there are fewer.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has ``query_id``, ``rank``,
    ``vec_id`` and ``score``, and is empty if either input is. The score is the double-precision inner product. Ties
    are broken by the smaller id, and a query never matches its own id.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    element. Duplicate ids keep only their lexicographically smallest vector. Vectors are compared only with those of
    the same dimensionality.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Among identical vectors, only the k + 1 with the smallest ids can appear in a result.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = (
        _get_valid_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )
    combined = _in_parts(
        saved(candidates), saved(_get_valid_vectors(queries)), k, settings
    )
    is_query = F.col("is_query")
    split_counts = combined.groupBy("dimensions", "part").agg(
        F.ceil(F.count_if(~is_query) / settings.shard_rows).alias("shards"),
        F.ceil(F.count_if(is_query) / settings.block_rows).alias("blocks"),
    )

    def salt_or_replicate(count_col: str, is_salted: Column) -> Column:
        hashed_salt = F.array(F.pmod(F.xxhash64("id"), count_col))
        all_salts = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(F.when(is_salted, hashed_salt).otherwise(all_salts))

    with_counts = lookup(
        combined,
        saved(split_counts.where("shards > 0 AND blocks > 0")),
        ["dimensions", "part"],
    )
    salted = with_counts.withColumn(
        "shard", salt_or_replicate("shards", ~is_query)
    ).withColumn("block", salt_or_replicate("blocks", is_query))
    keys = ["dimensions", "part", "shard", "block"]
    repartitioned = salted.drop("shards", "blocks").repartition(
        get_shuffle_partitions(combined.sparkSession), *keys
    )
    return _rank_top_k(
        repartitioned.groupBy(*keys).applyInArrow(
            lambda table: _search(table, k, settings), _NEIGHBOURS_SCHEMA
        ),
        k,
    )
