"""Relational database tables accessed over JDBC."""

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id
from pyspark.sql.types import StringType

from snaptide.sinks.base import Table
from snaptide.workspace import create_local_temp_dir

DATABASE_URL_KEY = "spark.snaptide.database.url"

_MAX_LOAD_ATTEMPTS = 3
_NUM_SLICES = 1024


@dataclass(frozen=True)
class Database:
    """JDBC configuration: the URL, connection properties such as the user, and the connection limit per job."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    text_type: str = "VARCHAR(4000)"
    has_indexes: bool = True

    @classmethod
    def of_session(
        cls,
        spark: SparkSession,
        conf_key: str = DATABASE_URL_KEY,
        has_indexes: bool = True,
    ) -> Self | None:
        """Return the database for the JDBC URL in the session config ``conf_key``, or None if it is not set."""
        url = spark.conf.get(conf_key, None)
        return cls(url, has_indexes=has_indexes) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Create an embedded Derby database in the driver JVM. It opens no port, so other processes cannot connect."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Executors cannot reach an embedded database. Set {DATABASE_URL_KEY}."
            )
        temp_dir = create_local_temp_dir()
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{temp_dir}/derby.log"
        )
        return cls(f"jdbc:derby:{temp_dir}/database;create=true", connections=4)


@dataclass
class DatabaseTable(Table):
    """A JDBC table that executors read and write in parallel, logically partitioned by the date column ``day``.

    Two metadata columns are stored in addition to the schema. ``load_id`` identifies the write that inserted
    a row, and ``slice_no`` is the JDBC partition column that spreads a day's rows evenly across read connections.
    """

    spark: SparkSession
    database: Database
    name: str
    columns: str
    day: str

    def exists(self) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            normalized_name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            normalized_name = (
                self.name.lower()
                if metadata.storesLowerCaseIdentifiers()
                else normalized_name
            )
            db_schema, _, table = normalized_name.rpartition(".")
            with closing(
                metadata.getTables(
                    None, db_schema or connection.getSchema(), table, None
                )
            ) as result_set:
                while result_set.next():
                    if result_set.getString("TABLE_NAME") == table:
                        return True
        return False

    def read(self) -> DataFrame:
        if not self.exists():
            return self.empty()
        return self.read_near(
            self._scan(
                f"(SELECT DISTINCT {self._quoted(self.day)} FROM {self.name}) stored"
            )
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        return self.read_days(
            [day for (day,) in df.select(self.day).distinct().collect()]
        )

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Read ``days`` in one parallel scan. The dates are bound as parameters and pushed down to the database."""
        if not days:
            return self.empty()
        day_params = {f"day_{i}": day for i, day in enumerate(days)}
        query = (
            "SELECT * FROM {stored} WHERE IDENTIFIER(:column) IN (:"
            + ", :".join(day_params)
            + ")"
        )
        return self.spark.sql(
            query, args={"column": self.day, **day_params}, stored=self._whole_table
        )

    def append(self, df: DataFrame) -> None:
        is_new_table = not self.exists()
        self._load_exactly_once(self.conform(df))
        if is_new_table and self.database.has_indexes:
            index = f"{self.name.rpartition('.')[2]}_by_day"
            self._execute(
                f"CREATE INDEX {index} ON {self.name} ({self._quoted(self.day)}, {self._quoted('slice_no')})"
            )

    def _load_exactly_once(self, df: DataFrame) -> None:
        """Insert ``df`` in parallel and verify the row count.

        Each task commits its own transaction, so if an executor is lost just after a commit, the
        retried task inserts duplicates. On a row count mismatch, the load's rows are therefore
        deleted and the load is retried.
        """
        expected_count, min_date, max_date = df.agg(
            count("*"), F.min(self.day), F.max(self.day)
        ).first()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            load_id = secrets.randbits(63)
            load_filter = f"{self._quoted('load_id')} = {load_id}"
            if expected_count:
                load_filter += f" AND {self._quoted(self.day)} BETWEEN {{d '{min_date}'}} AND {{d '{max_date}'}}"
            verified = False
            try:
                self._insert(df.withColumn("load_id", lit(load_id).cast("bigint")))
                verified = self._count_where(load_filter) == expected_count
            finally:
                if not verified and self.exists():
                    self._execute(f"DELETE FROM {self.name} WHERE {load_filter}")
            if verified:
                return
        raise RuntimeError(
            f"{self.name} did not receive exactly {expected_count} rows."
        )

    def _insert(self, df: DataFrame) -> None:
        string_cols = [
            column.name
            for column in self.schema
            if isinstance(column.dataType, StringType)
        ]
        options = {"batchsize": str(self.database.batch_size)}
        if string_cols:
            options["createTableColumnTypes"] = ", ".join(
                f"{name} {self.database.text_type}" for name in string_cols
            )
        repartitioned_df = df.repartition(
            self.database.connections
        ).sortWithinPartitions(self.day)
        slice_no = (monotonically_increasing_id() % _NUM_SLICES).cast("int")
        writer = repartitioned_df.withColumn("slice_no", slice_no).write.options(
            **options
        )
        writer.jdbc(
            self.database.url, self.name, "append", dict(self.database.properties)
        )

    def _count_where(self, condition: str) -> int:
        count_df = self._scan(
            f"(SELECT COUNT(*) AS found_rows FROM {self.name} WHERE {condition}) counted"
        )
        return int(count_df.first()[0])

    def _execute(self, sql: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    def _scan(self, relation: str, **options: object) -> DataFrame:
        reader = self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=self.database.batch_size, **options
        )
        return reader.jdbc(
            self.database.url, relation, properties=dict(self.database.properties)
        )

    @cached_property
    def _whole_table(self) -> DataFrame:
        partition_options = {
            "partitionColumn": "slice_no",
            "lowerBound": 0,
            "upperBound": _NUM_SLICES,
        }
        return self.conform(
            self._scan(
                self.name, numPartitions=self.database.connections, **partition_options
            )
        )

    def _quoted(self, column: str) -> str:
        return f"{self._quote}{column}{self._quote}"

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.database.url, properties)
        ) as connection:
            yield connection
