"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage reads the previous stage's output and writes its own result as Parquet.

Null and empty texts are dropped in the first stage, and a null ``lang`` only excludes a row from training. Texts are
never truncated. A row with a null id is retained unless it is a near duplicate of another. For identical rows, and
for near duplicates that tie for the lowest id, one row is retained. Extra columns of any name are passed through to
the last stage unchanged, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinmart.llm.decontamination import drop_contaminated
from kinmart.llm.language import filter_by_language, train_language_model
from kinmart.llm.line_dedup import drop_duplicate_lines
from kinmart.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from kinmart.llm.pieces import PieceModel, with_pieces
from kinmart.llm.reports import corpus_table
from kinmart.sources import files, scratch


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not classified as one of the corpus's labelled languages."""
    return filter_by_language(docs, train_language_model(docs))


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and drop documents that are mostly duplicated.

    A document is dropped if it loses over 80% of its bytes, or is a near duplicate of a source of its removed lines.
    """
    deduped_df = drop_duplicate_lines(docs, copies=SimilarityConfig())
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item of the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids`` with byte spans and a lossless round-trip flag. Null text counts as empty."""
    return with_pieces(docs, PieceModel(spark), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        "starts",
        "ends",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_copied_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, deleting each stage's scratch tables after writing its output."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch.new_path(spark, name)
        with scratch.short_lived(spark):
            result_df = stage(spark, docs, sf_dir)
            files.write_parquet(result_df, output_path)
        docs = spark.read.schema(result_df.schema).parquet(output_path)
    return docs
