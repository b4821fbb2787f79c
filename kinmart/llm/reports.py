"""Jobs that run each corpus operator on the tables in a source directory, returning a compact row per input row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.llm.curriculum import Schedule, mix_sources, assign_weights_round_robin
from kinmart.llm.decontamination import with_contamination, with_matched_item_ids
from kinmart.llm.importance import fit_importance_model, resample
from kinmart.llm.language import train_language_model, with_language
from kinmart.llm.line_dedup import deduplicate_lines
from kinmart.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from kinmart.llm.neighbours import nearest_neighbours
from kinmart.llm.pieces import PieceModel, with_pieces
from kinmart.llm.prefix_trie import build_prefix_trie
from kinmart.llm.substring_dedup import remove_repeated_substrings
from kinmart.llm.toxicity import train_toxicity_model
from kinmart.llm.warc import build_page_index, read_warc, write_warc
from kinmart.sources.scratch import new_path
from kinmart.sources.staging import get_table_path


def corpus_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table: ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(get_table_path(source, table))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def archived_pages(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC archives with deduplicated payloads, then read the archives back and index them."""
    output_dir = destination or new_path(spark, "archives")
    write_warc(corpus_table(spark, source, "pages"), output_dir)
    return build_page_index(read_warc(spark, output_dir)).drop("path", "offset")


def embedding_neighbours(
    spark: SparkSession, source: str, query_stride: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours in ``embeddings`` for each vector whose id is divisible by ``query_stride``."""
    vectors = corpus_table(spark, source, "embeddings")
    return nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_stride == 0), k
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Score all ``documents`` for toxicity, holding out the ``labels`` of a quarter of them for evaluation."""
    docs = corpus_table(spark, source, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        docs, corpus_table(spark, source, "labels").where(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def texts_without_copied_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier ``documents``, and report what was removed from each text."""
    return deduplicate_lines(
        corpus_table(spark, source, "documents").select("doc_id", "text")
    )


def piece_digests(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode all ``documents``, returning digests for comparing runs or tokenizers."""
    encoded = with_pieces(
        corpus_table(spark, source, "documents"),
        PieceModel(spark, model_path),
        decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(
    spark: SparkSession, source: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each row of ``documents`` to its near-duplicate group."""
    return near_duplicate_groups(
        corpus_table(spark, source, "documents"), SimilarityConfig(threshold)
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words in each document overlap the ``benchmark``, with a count and digest of matched items."""
    benchmark = corpus_table(spark, source, "benchmark")
    contamination = with_contamination(
        corpus_table(spark, source, "documents"), benchmark
    )
    attributed = with_matched_item_ids(
        contamination.select("doc_id", "n_words", "n_hit", "contaminated", "windows"),
        benchmark,
        n_items=F.size("item_ids").cast("long"),
        items_sha256=F.sha2(F.array_join("item_ids", ","), 256),
    )
    return attributed.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is removed as repeated substrings, with a digest of the remaining text."""
    return remove_repeated_substrings(corpus_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of all ``documents``, holding a third of them out of training for evaluation."""
    docs = corpus_table(spark, source, "documents")
    held_out = _in_fold(1, 3)
    predictions = with_language(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def mixed_sources(
    spark: SparkSession, source: str, weights: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Report how much of each document a curriculum samples, assigning average ``weights`` to sources round-robin."""
    docs = corpus_table(spark, source, "documents")
    mix = mix_sources(
        docs,
        Schedule.sharpening(assign_weights_round_robin(docs, weights)),
        keyed=False,
    )
    return mix.per_document().select(
        "doc_id", "size", "source_size", "target", "taken", "n_draws", "first_step"
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each node of the conversation trie, with a digest of the conversation ids that end there."""
    return (
        build_prefix_trie(turns, conversations)
        .with_end_digests()
        .drop("words", "ending")
    )


def resampled_documents(spark: SparkSession, source: str) -> DataFrame:
    """Weight ``documents`` by similarity to the ``benchmark``, and sample a quarter of those with at least 20 words."""
    docs = corpus_table(spark, source, "documents")
    return resample(
        docs, fit_importance_model(docs, corpus_table(spark, source, "benchmark"))
    ).drop("n_words")
