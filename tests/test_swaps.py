"""Tests for recovery from a write killed between deleting a partition and renaming its replacement."""

from datetime import date

from pyspark.sql import functions as F

from snaptide.sinks.files import BucketSpec, ParquetTable
from snaptide.sinks.partials import PartialAggregateTable
from tests.support import assert_same_rows, create_df

SCHEMA = "day date, key string, n long"
DAY = date(2025, 1, 6)


def simulate_interrupted_swap(table_dir, partition, complete=True):
    """Move a partition into Spark's staging directory to simulate a write killed mid-swap."""
    staging_dir = table_dir / ".spark-staging-killed"
    (staging_dir / partition).parent.mkdir(parents=True)
    (table_dir / partition).rename(staging_dir / partition)
    if complete:
        (staging_dir / "_SUCCESS").touch()
    return staging_dir / partition


def upsert_row(table, key, n):
    df = create_df(table.spark, SCHEMA, [(DAY, key, n)])
    table.replace_slices(df, df.select("day", "key"))


def test_rerun_recovers_other_keys_in_same_bucket(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path), SCHEMA, ["day"], buckets=BucketSpec("key", 1)
    )
    table.append(create_df(spark, SCHEMA, [(DAY, "own", 1), (DAY, "other", 2)]))
    simulate_interrupted_swap(tmp_path, f"day={DAY}/bucket=0")
    upsert_row(table, "own", 3)
    assert_same_rows(table.read(), [(DAY, "own", 3), (DAY, "other", 2)])


def test_recovery_skips_incomplete_and_superseded_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, ["day"])
    upsert_row(table, "left over", 1)
    stale_partition = simulate_interrupted_swap(tmp_path, f"day={DAY}", complete=False)
    upsert_row(table, "own", 2)
    (stale_partition.parent / "_SUCCESS").touch()
    table.finish_swaps()
    assert_same_rows(table.read(), [(DAY, "own", 2)])


def test_batch_retry_is_idempotent_after_interrupted_compaction(spark, tmp_path):
    def sum_counts(df):
        return df.groupBy("day", "key").agg(F.sum("n").alias("n"))

    table = PartialAggregateTable(spark, str(tmp_path), SCHEMA, "day", sum_counts)
    batch_df = create_df(spark, SCHEMA, [(DAY, "a", 1)])
    table.add(batch_df, "first")
    table.add(batch_df, "second")
    simulate_interrupted_swap(tmp_path, f"day={DAY}")
    table.add(batch_df, "second")
    assert_same_rows(table.read(), [(DAY, "a", 2)])
