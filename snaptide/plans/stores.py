"""Output table definitions and their locations under a root directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from snaptide import schemas
from snaptide.operators.catalog.videos import combine_halves, combine_sightings
from snaptide.operators.market.outages import unite_within_days
from snaptide.operators.market.series import combine_minute_bars
from snaptide.operators.options.positions import newest_quotes
from snaptide.sinks.base import Table
from snaptide.sinks.cumulative import CumulativeTable
from snaptide.sinks.database import Database, DatabaseTable
from snaptide.sinks.files import BucketSpec, CsvTable, ParquetTable
from snaptide.sinks.partials import PartialAggregateTable
from snaptide.sinks.reports import Reports
from snaptide.sinks.small_files import KeyedCsvTable, SnapshotTable
from snaptide.sources.snapshots import CSV_HEADERS

# Suits a small deployment. Use more when creating a larger store, so that each daily bucket stays quick to rewrite.
DEFAULT_NUM_SHARDS = 8

_STAGING_SCHEMA = (
    "channel_id string, extraction_date date, title string, publish_date string, "
    "duration_in_seconds double, view_count bigint, like_count bigint, source_file string"
)
_ITEM_POSITION_FIELDS = "fetched_at: timestamp, response_id: bigint, item_no: int"
_VIDEOS_SCHEMA = (
    f"video_id string, earliest struct<{_ITEM_POSITION_FIELDS}, title: string>, "
    f"latest struct<{_ITEM_POSITION_FIELDS}, playlist_id: string, title: string, "
    "duration_in_seconds: double, view_count: bigint, like_count: bigint>, shard int"
)
_INVALID_ITEMS_SCHEMA = (
    "response_id bigint, item_no int, video_id string, title string, publish_date string, "
    "duration_text string, category string, view_count bigint, like_count bigint, capture_date date"
)
_MATCHES_SCHEMA = (
    "playlist_id string, fetched_at timestamp, video_id string, listed boolean, "
    "detail struct<response_id: bigint, item_no: int, title: string, view_count: bigint, like_count: bigint>, "
    "capture_date date"
)
_SKETCHES_SCHEMA = (
    "category string, row_count bigint, sketch binary, extraction_date date"
)

_POLLS_SCHEMA = (
    "poll_id bigint, symbol string, fetched_at timestamp, poll_date date, outcome string, "
    "datetime timestamp_ntz, value double"
)
# Every tick has a file_name, but only live ticks have a poll_id.
_TICK_TABLE_SCHEMA = "poll_id bigint, file_name string, symbol string, trade_date date, datetime timestamp_ntz, value double"
_WAREHOUSE_SCHEMA = "poll_id bigint, symbol string, trade_date date, datetime timestamp_ntz, index_value double"
_FAILED_LOADS_SCHEMA = "poll_id bigint, symbol string, poll_date date, failure string"
_TIMED_PRICE_TYPE = "struct<datetime: timestamp_ntz, value: double>"
_MINUTE_BARS_SCHEMA = (
    f"symbol string, minute_start timestamp_ntz, first {_TIMED_PRICE_TYPE}, high double, low double, "
    f"last {_TIMED_PRICE_TYPE}, ticks bigint, trade_date date"
)
_OUTAGES_SCHEMA = (
    "symbol string, started_at timestamp, ended_at timestamp, failed_polls bigint, timeouts bigint, "
    "throttled bigint, quiet_until timestamp, utc_date date"
)
DATED_TICKS_SCHEMA = f"{schemas.TICKS}, trade_date date"
_COUNTED_TICKS_SCHEMA = f"{DATED_TICKS_SCHEMA}, copies bigint"

_CHAIN_LINES_SCHEMA = "file_path string, line_no int, symbol string, expiry date, download_date date, header string, line string"
_QUOTES_SCHEMA = (
    "file_path string, strike double, side string, symbol string, expiry date, modified_at timestamp, "
    "last_price double, open_interest bigint, volume bigint"
)
_BAD_CHAIN_LINES_SCHEMA = (
    "file_path string, line_no int, expiry date, line string, fault string"
)


class Store:
    """A collection of tables and reports under a root directory.

    Tables keyed by channel or video are hash-partitioned on that key into ``shards`` buckets. The shard
    count must not change after the store is created.
    """

    def __init__(
        self, spark: SparkSession, root: str, shards: int = DEFAULT_NUM_SHARDS
    ):
        self.spark = spark
        self.root = root
        self.shards = shards
        self.reports = Reports(spark, f"{root}/reports")

    def _table(
        self, name: str, schema: str, partition_col: str, sort_by: Sequence[str] = ()
    ) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/{name}", schema, [partition_col], sort_by
        )


class CatalogStore(Store):
    """Video catalog tables. Snapshots are published to the ``published`` path, such as an object storage bucket."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        published: str | None = None,
        shards: int = DEFAULT_NUM_SHARDS,
    ):
        super().__init__(spark, root, shards)
        self.snapshots = self._snapshot_files(f"{root}/snapshots")
        self.published = self._snapshot_files(published or f"{root}/published")
        channel_buckets = BucketSpec("channel_id", shards)
        self.staging = ParquetTable(
            spark,
            f"{root}/staging",
            _STAGING_SCHEMA,
            ["extraction_date"],
            buckets=channel_buckets,
        )
        self.cumulative = CumulativeTable(spark, f"{root}/cumulative", channel_buckets)
        self.set_aside = self._table(
            "cumulative_set_aside", schemas.CUMULATIVE, "run_date"
        )
        self.videos = PartialAggregateTable(
            spark, f"{root}/videos", _VIDEOS_SCHEMA, "shard", combine_sightings
        )
        self.invalid_items = self._table(
            "invalid_items", _INVALID_ITEMS_SCHEMA, "capture_date"
        )
        self.capture_videos = PartialAggregateTable(
            spark,
            f"{root}/capture_videos",
            _MATCHES_SCHEMA,
            "capture_date",
            combine_halves,
        )
        self.title_sketches = self._table(
            "title_sketches", _SKETCHES_SCHEMA, "extraction_date"
        )

    def _snapshot_files(self, path: str) -> SnapshotTable:
        schema = f"channel_id string, extraction_date date, {schemas.SNAPSHOT_RECORD}"
        partition_cols = ["extraction_date", "channel_id"]
        return SnapshotTable(
            self.spark,
            path,
            schema,
            partition_cols,
            headings=CSV_HEADERS,
            multiline=True,
        )


class MarketStore(Store):
    """Tick tables. Daily files are written to ``daily_files`` and copied to ``archive``, such as an object storage bucket.

    The tick table is stored in ``database`` and the warehouse table in ``warehouse``. Each defaults to Parquet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        archive: str | None = None,
        database: Database | None = None,
        warehouse: Database | None = None,
        daily_files: str | None = None,
    ):
        super().__init__(spark, root)
        self.polls = self._table("polls", _POLLS_SCHEMA, "poll_date")
        self.daily_files = self._tick_files(daily_files or f"{root}/daily_files")
        self.archive = self._tick_files(archive or f"{root}/archive")
        self.ticks = self._table_in(database, "ticks", _TICK_TABLE_SCHEMA)
        self.warehouse = self._table_in(warehouse, "warehouse_ticks", _WAREHOUSE_SCHEMA)
        self.failed_loads = self._table(
            "failed_loads", _FAILED_LOADS_SCHEMA, "poll_date"
        )
        self.rejected_lines = self._table(
            "rejected_lines", schemas.TICK_LINES, "file_name"
        )
        self.keyed_ticks = self._table(
            "keyed_ticks", f"{DATED_TICKS_SCHEMA}, action string", "trade_date"
        )
        self.clean_ticks = self._table(
            "clean_ticks", _COUNTED_TICKS_SCHEMA, "trade_date", ["symbol", "datetime"]
        )
        self.quarantine = self._table(
            "tick_quarantine", f"{_COUNTED_TICKS_SCHEMA}, verdict string", "trade_date"
        )
        self.distinct_ticks = self._table(
            "distinct_ticks", f"{DATED_TICKS_SCHEMA}, minute_no bigint", "trade_date"
        )
        self.minute_bars = PartialAggregateTable(
            spark,
            f"{root}/minute_bars",
            _MINUTE_BARS_SCHEMA,
            "trade_date",
            combine_minute_bars,
        )
        self.outages = PartialAggregateTable(
            spark, f"{root}/outages", _OUTAGES_SCHEMA, "utc_date", unite_within_days
        )

    def _tick_files(self, path: str) -> CsvTable:
        return KeyedCsvTable(
            self.spark,
            path,
            schemas.TICK_FILE_ROWS,
            ["file_name", "symbol"],
            ["datetime"],
        )

    def _table_in(self, database: Database | None, name: str, schema: str) -> Table:
        if database is None:
            return self._table(name, schema, "trade_date")
        return DatabaseTable(self.spark, database, name, schema, "trade_date")


class OptionStore(Store):
    """Option chain tables, all partitioned by expiry."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.archive = self._table("chain_archive", _CHAIN_LINES_SCHEMA, "expiry")
        self.quotes = self._table("option_quotes", _QUOTES_SCHEMA, "expiry")
        self.quarantine = self._table(
            "chain_quarantine", _BAD_CHAIN_LINES_SCHEMA, "expiry"
        )
        self.latest_quotes = PartialAggregateTable(
            spark, f"{root}/latest_quotes", _QUOTES_SCHEMA, "expiry", newest_quotes
        )
