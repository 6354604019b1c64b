"""Store downloaded option chains as raw lines and as typed quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from snaptide.operators.options.expiries import download_coverage, scheduled_chains
from snaptide.plans.stores import OptionStore
from snaptide.settings import Market
from snaptide.sources.chains import (
    filter_chain_files,
    explode_chain_lines,
    validate_chain_lines,
    unpivot_sides,
)
from snaptide.workspace import materialized

_LINE_KEYS = ["file_path", "line_no"]


def archive_chains(
    files: DataFrame, store: OptionStore, market: Market = Market()
) -> None:
    """Archive the scheduled chains as raw lines, regardless of their schema.

    Expected expiries that have no chain are reported under ``missing_expiries``.
    """
    store.archive.append_new(
        explode_chain_lines(scheduled_chains(files, market)), _LINE_KEYS
    )
    missing_expiries = download_coverage(files, market).filter(~col("found"))
    store.reports.add(
        "missing_expiries", missing_expiries.select("symbol", "as_of_date", "expiry")
    )


def load_quotes(files: DataFrame, store: OptionStore) -> None:
    """Load all chains into the typed quotes table, quarantining lines without a valid, unique strike."""
    is_invalid = col("fault").isNotNull()
    validated = validate_chain_lines(filter_chain_files(files)).withColumn(
        "line", when(is_invalid, col("line"))
    )
    with materialized(validated) as lines:
        store.quarantine.append_new(lines.filter(is_invalid), _LINE_KEYS)
        store.quotes.append_new(
            unpivot_sides(lines.filter(~is_invalid)), ["file_path", "strike", "side"]
        )
