import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from snaptide.llm.shards import (
    assign_shards,
    read_shards,
    build_shard_directory,
    write_shards,
)
from tests.llm.corpus import documents
from tests.support import assert_same_rows, to_tuples


def split_shards_in_python(hashed_sizes, max_bytes, prefix=""):
    total_bytes = sum(size for _, size in hashed_sizes)
    if (
        total_bytes > max_bytes
        and len({hash_bits for hash_bits, _ in hashed_sizes}) > 1
    ):
        for child_prefix in (prefix + "0", prefix + "1"):
            yield from split_shards_in_python(
                [row for row in hashed_sizes if row[0].startswith(child_prefix)],
                max_bytes,
                child_prefix,
            )
    elif hashed_sizes:
        yield f"s{prefix}", len(prefix), len(hashed_sizes), total_bytes, None


@pytest.mark.parametrize("limit", [100, 5000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    rng = random.Random(1)
    docs = documents(
        spark, [(doc_id, "é" * rng.randint(0, 45)) for doc_id in range(600)]
    )
    hashed_sizes = to_tuples(docs.select(xxhash64("doc_id"), octet_length("text")))
    expected = list(
        split_shards_in_python(
            [(f"{id_hash % 2**64:064b}", size) for id_hash, size in hashed_sizes], limit
        )
    )

    directory = build_shard_directory(docs, limit)
    assert_same_rows(
        directory.select("shard", "depth", "n_docs", "n_bytes", "page_rows"), expected
    )
    assert all(total_bytes <= limit for *_, total_bytes, _ in expected)
    for max_broadcast_rows in (0, 1000):
        shard_sizes_df = (
            assign_shards(docs, directory, max_broadcast_rows)
            .groupBy("shard")
            .agg(F.sum(octet_length("text")))
        )
        assert_same_rows(
            shard_sizes_df,
            [(shard, total_bytes) for shard, _, _, total_bytes, _ in expected],
        )


def test_writes_all_edge_case_rows_and_only_single_document_shards_exceed_limit(
    spark, tmp_path
):
    rows = [
        (1, "x" * 1_000_000),
        (2, None),
        (3, ""),
        (None, None),
        *[(4, "y" * 30)] * 10,
        (4, "other"),
    ]
    rows += [(None, f"{i:040}") for i in range(12)]
    docs = documents(spark, rows)
    output_dir = tmp_path / "shards"
    write_shards(docs, str(output_dir), max_bytes=100)

    stored_docs, directory = read_shards(spark, str(output_dir), docs.schema)
    assert_same_rows(stored_docs.drop("shard"), rows)
    shard_sizes = to_tuples(
        stored_docs.groupBy("shard").agg(F.count("*"), F.sum(octet_length("text")))
    )
    assert [(count, size) for _, count, size in shard_sizes if (size or 0) > 100] == [
        (1, 1_000_000)
    ]
    assert_same_rows(directory.dropna().select("n_docs", "page_rows"), [(11, 3)])
    assert len(list(output_dir.glob("documents/*/*.parquet"))) == len(shard_sizes)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(output_dir))
