"""Queries that run each corpus operator on the full tables in a data directory, replacing long values with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
)

from snaptide.llm import spans
from snaptide.llm.contamination import find_contamination
from snaptide.llm.datasets import load, load_documents, resolve_tokenizer_path
from snaptide.llm.documents import text_or_empty
from snaptide.llm.licenses import scan_licenses
from snaptide.llm.lines import remove_repeated_lines
from snaptide.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from snaptide.llm.pieces import encode
from snaptide.llm.quality import score_quality, train_quality_model
from snaptide.llm.repeats import remove_repeats
from snaptide.llm.search import quantize, find_top_inner_products
from snaptide.llm.shards import read_shards, write_shards
from snaptide.llm.token_counts import count_tokens
from snaptide.operators.common.groups import join_summary
from snaptide.workspace import materialize, new_scratch_path


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of each duplicated 200-byte substring, and summarize the result per document."""
    cleaned = remove_repeats(
        _load_texts(spark, data_dir), min_length=200, keep_first=False
    )
    n_removed = spans.total_span_length(col("removed_spans"))
    return cleaned.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    return encode(
        _load_texts(spark, data_dir),
        resolve_tokenizer_path(),
        packed=True,
        with_decoded=True,
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 32 MiB, read them back, and list each with its shard's totals."""
    docs = load_documents(spark, data_dir)
    output_dir = new_scratch_path(spark, "shards")
    write_shards(docs, output_dir)
    stored_docs, _ = read_shards(spark, output_dir, docs.schema)
    doc_sizes = materialize(
        stored_docs.select(
            "doc_id",
            "shard",
            octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        )
    )
    shard_totals = doc_sizes.groupBy("shard").agg(
        count("*").alias("shard_docs"), F.sum("n_bytes").alias("shard_bytes")
    )
    return join_summary(doc_sizes, shard_totals, ["shard"]).select(
        *doc_sizes.columns, "shard_docs", "shard_bytes"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by integer inner product for each vector whose id is divisible by 100."""
    vectors = load(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 1024)
    )
    return find_top_inner_products(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    contamination = find_contamination(
        _load_texts(spark, data_dir), load(spark, data_dir, "benchmark"), window=10
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        spans.total_span_length(col("hit_spans")).alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licenses declared in each document and report their most restrictive terms."""
    return scan_licenses(_load_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    docs = _load_texts(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).drop("text")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 4,096-token context window."""
    return count_tokens(
        _load_texts(spark, data_dir), resolve_tokenizer_path(), limit=4096
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents that share at least 80% of their four-word shingles."""
    return group_near_duplicates(
        _load_texts(spark, data_dir), SimilarityConfig(words=4, percent=80)
    ).drop("text")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line sequences that occur earlier, and return each document's text with its removal counts."""
    return remove_repeated_lines(_load_texts(spark, data_dir), window=3).select(
        "doc_id",
        spans.total_span_length(col("removed_lines")).alias("n_removed_lines"),
        size("removed_lines").cast("long").alias("n_spans"),
        "text",
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir).select("doc_id", "text")
