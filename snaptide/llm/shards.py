"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

Each document's address is a hash, and a bucket holds all addresses with a given bit prefix. Only oversized
buckets are split, on the next bit, so growing the corpus splits some shards without affecting the others.

Addresses and buckets are encoded as integers with a leading sentinel 1 bit. The root bucket is 1, and the
children of bucket b are 2b and 2b + 1.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    rand,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from snaptide.filesystem import get_write_options
from snaptide.llm.documents import MAX_BROADCAST_ROWS, broadcast_if_small, text_or_empty
from snaptide.operators.common.groups import join_summary, with_row_numbers
from snaptide.workspace import CheckpointScope, materialize

MAX_SHARD_BYTES = 32 << 20

_HASH_BITS = 60
_BITS_PER_PASS = 12


def build_shard_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Return the non-empty buckets: ``bucket``, ``depth``, ``shard``, ``n_docs``, ``n_bytes``, ``page_rows``.

    ``shard`` is the bucket name: "s" followed by its bit prefix. Sizes are text lengths in UTF-8 bytes. Rows are
    hashed by id, or by text if the id is null. Rows with the same hash cannot be split, so if they exceed
    ``max_bytes``, their bucket overflows into pages of ``page_rows`` rows (null for other buckets). A shard can
    therefore exceed the limit only if it holds a single oversized document.
    """
    with CheckpointScope() as checkpoints:
        pending = checkpoints.write(
            docs.select(
                _shard_hash().alias("address"),
                octet_length(text_or_empty()).alias("n_bytes"),
            )
        )
        leaves_per_pass = []
        for max_depth in range(_BITS_PER_PASS, _HASH_BITS + 1, _BITS_PER_PASS):
            min_depth = max_depth - _BITS_PER_PASS + 1 if leaves_per_pass else 0
            buckets = checkpoints.write(
                _compute_bucket_stats(pending, min_depth, max_depth, max_bytes)
            )
            leaves_per_pass.append(buckets.filter(~col("splits")))
            buckets_to_split = buckets.filter(
                col("splits") & (col("depth") == max_depth)
            ).select("bucket")
            if buckets_to_split.isEmpty():
                break
            bucketed = pending.withColumn(
                "bucket", _bucket_at_depth(col("address"), lit(max_depth))
            )
            pending = checkpoints.write(
                join_summary(bucketed, buckets_to_split, ["bucket"], "left_semi"),
                replacing=pending,
            )
        shard_name = concat(lit("s"), substring(F.bin("bucket"), 2, _HASH_BITS))
        has_overflow = (col("n_bytes") > max_bytes) & (col("n_docs") > 1)
        page_rows = when(
            has_overflow, greatest(floor(max_bytes / col("longest")), lit(1))
        )
        leaves = reduce(DataFrame.unionByName, leaves_per_pass)
        return materialize(
            leaves.select(
                "bucket",
                "depth",
                shard_name.alias("shard"),
                "n_docs",
                "n_bytes",
                page_rows.alias("page_rows"),
            )
        )


def assign_shards(
    docs: DataFrame, directory: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a ``shard`` column by looking up each document's hash prefix at every depth in ``directory``.

    Shard names of overflowing buckets are suffixed with a hyphen and the page number.
    """
    depths, overflow_count = directory.agg(
        collect_set("depth"), count("page_rows")
    ).first()
    prefixes = transform(
        lit(depths).cast("array<int>"),
        lambda depth: _bucket_at_depth(_shard_hash(), depth),
    )
    candidates = docs.select(
        struct("*").alias("row"), explode(prefixes).alias("bucket")
    )
    shard_lookup = broadcast_if_small(
        directory.select("bucket", "shard", "page_rows"), max_broadcast_rows
    )
    matched = candidates.join(shard_lookup, "bucket")
    page_rows = col("page_rows")
    if overflow_count:
        overflow_rows = matched.filter(page_rows.isNotNull()).withColumn("lot", rand())
        page = floor((col("row_no") - 1) / page_rows)
        numbered = with_row_numbers(overflow_rows, ["bucket"], ["lot"], "row_no")
        paged = numbered.withColumn("shard", concat_ws("-", "shard", page)).select(
            matched.columns
        )
        matched = matched.filter(page_rows.isNull()).unionByName(paged)
    return matched.select(
        col("row").withField("shard", col("shard")).alias("row")
    ).select("row.*")


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> None:
    """Write one Parquet file per shard to ``documents/`` in a new ``output_dir``, then write ``directory/``.

    All rows are written, including nulls, empty texts and duplicates, sorted by id within each shard. An existing
    ``shard`` column is replaced. The shard directory is written last and serves as the completion marker.
    Existing output is never overwritten.
    """
    directory = build_shard_directory(docs, max_bytes)
    sharded = (
        assign_shards(docs, directory)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id")
    )
    sharded.write.options(**get_write_options()).partitionBy("shard").parquet(
        f"{output_dir}/documents"
    )
    directory.write.options(**get_write_options()).parquet(f"{output_dir}/directory")


def read_shards(
    spark: SparkSession, input_dir: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Read the output of ``write_shards``: the documents (``schema`` plus ``shard``) and the shard directory."""
    read_schema = StructType(
        [field for field in schema if field.name.lower() != "shard"]
    ).add("shard", "string")
    return spark.read.schema(read_schema).parquet(
        f"{input_dir}/documents"
    ), spark.read.parquet(f"{input_dir}/directory")


def _shard_hash() -> Column:
    doc_id = col("doc_id").cast("long")
    hashed = when(doc_id.isNotNull(), xxhash64(doc_id)).otherwise(xxhash64("text"))
    return shiftrightunsigned(hashed, 64 - _HASH_BITS) + (1 << _HASH_BITS)


def _bucket_at_depth(address: Column, depth: Column) -> Column:
    return call_function("shiftright", address, _HASH_BITS - depth)


def _compute_bucket_stats(
    doc_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate the buckets in this depth range (the root, or those whose parent splits) and flag further ``splits``."""
    max_depth_stats = doc_sizes.groupBy(
        _bucket_at_depth(col("address"), lit(max_depth))
    ).agg(
        count("*").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("n_bytes").alias("longest"),
        F.min("address").alias("lowest"),
        F.max("address").alias("highest"),
    )
    at_all_depths = max_depth_stats.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    aggs = {
        "n_bytes": F.sum("n_bytes"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    buckets = at_all_depths.groupBy(
        "depth", _bucket_at_depth(col("lowest"), col("depth")).alias("bucket")
    ).agg(
        F.sum("n_docs").alias("n_docs"),
        F.max("longest").alias("longest"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )

    def should_split(
        n_bytes: Column, min_address: Column, max_address: Column
    ) -> Column:
        return (n_bytes > max_bytes) & (min_address < max_address)

    parent_window = Window.partitionBy(shiftright("bucket", 1))
    exists = (col("depth") == 0) | should_split(
        *(agg.over(parent_window) for agg in aggs.values())
    )
    return buckets.withColumns(
        {"splits": should_split(*map(col, aggs)), "exists": exists}
    ).filter("exists")
