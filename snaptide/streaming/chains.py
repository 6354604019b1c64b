"""Streaming jobs that ingest option chains."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snaptide.plans.stores import OptionStore
from snaptide.sources.chains import filter_chain_files, unpivot_sides, parse_strike_rows
from snaptide.streaming.runner import Progress, start


def start_latest_quotes(
    files: DataFrame, store: OptionStore, progress: Progress
) -> StreamingQuery:
    """Upsert each option's latest quote by download time. Late-arriving older files never overwrite newer quotes."""
    return start(
        unpivot_sides(parse_strike_rows(filter_chain_files(files))),
        store.latest_quotes.add,
        progress,
    )
