"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and tokenize.

Each stage processes the full output of the previous one and is materialized to shared storage before the next
starts. All but the last preserve the input columns. Empty input produces empty output, texts are never
truncated, and nulls in other columns pass through.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from snaptide.llm.contamination import drop_contaminated
from snaptide.llm.datasets import load, load_documents, resolve_tokenizer_path
from snaptide.llm.documents import text_or_empty
from snaptide.llm.lines import drop_repeated_lines
from snaptide.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from snaptide.llm.pieces import encode
from snaptide.llm.quality import drop_low_quality, train_quality_model
from snaptide.workspace import CheckpointScope, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on ``docs``, then drop low-quality documents and those with no words."""
    return drop_low_quality(docs, train_quality_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier three-line spans, drop documents left blank, and recompute ``n_chars``."""
    deduplicated_df = drop_repeated_lines(docs, window=3)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and drop duplicate rows."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text, with null as empty)."""
    encoded_df = encode(docs, resolve_tokenizer_path(), with_decoded=True)
    return encoded_df.withColumn(
        "round_trips", col("decoded_text") == text_or_empty()
    ).drop("decoded_text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``. Each checkpoint is deleted once the next is written."""
    docs = load_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with CheckpointScope() as checkpoints:
        for _, stage in cleaning_stages:
            docs = checkpoints.write(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline in the session configured by ``spark-submit``, or in a local session."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
