"""Replay historical data through a streaming job to backfill its tables or test a change."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import StreamingQuery

from snaptide import filesystem
from snaptide.streaming.runner import Progress, read_landing_stream
from snaptide.workspace import scratch_folder


def replay(
    datasets: Mapping[str, DataFrame],
    start_job: Callable[..., StreamingQuery],
    deliveries: int = 3,
    turn: Column | None = None,
) -> None:
    """Split ``datasets`` into ``deliveries`` batches, land them one at a time and run the job after each.

    ``start_job`` receives one stream per dataset plus ``progress``, and resumes from that checkpoint on every
    run. Rows are assigned to batches round-robin, so most arrive out of order. If the integer column
    ``turn`` is given, rows with the same value arrive in the same batch.
    """
    spark = next(iter(datasets.values())).sparkSession
    batch_index_col = pmod(
        monotonically_increasing_id() if turn is None else turn, lit(deliveries)
    )
    with scratch_folder(spark, "replay") as scratch_dir:
        for name, df in datasets.items():
            writer = df.withColumn("delivery", batch_index_col).write.partitionBy(
                "delivery"
            )
            writer.options(**filesystem.get_write_options()).parquet(
                f"{scratch_dir}/waiting/{name}"
            )
            filesystem.make_directory(spark, f"{scratch_dir}/landed/{name}")

        streams = [
            read_landing_stream(spark, f"{scratch_dir}/landed/{name}", name)
            for name in datasets
        ]
        for batch_index in range(deliveries):
            for name in datasets:
                pending_path = f"{scratch_dir}/waiting/{name}/delivery={batch_index}"
                if filesystem.exists(spark, pending_path):
                    filesystem.rename_path(
                        spark,
                        pending_path,
                        f"{scratch_dir}/landed/{name}/{batch_index}",
                    )
            start_job(
                *streams, progress=Progress(f"{scratch_dir}/progress")
            ).awaitTermination()
