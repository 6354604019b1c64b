"""Base class for file-backed and database-backed tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from snaptide.operators.common.bags import multiset_difference


class Table(ABC):
    """A table with ``columns`` declared as DDL. Writes match columns by name and assume a single writer."""

    spark: SparkSession
    columns: str

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the ``columns`` DDL string."""
        return StructType.fromDDL(self.columns)

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been written to."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows. Return an empty DataFrame if the table does not exist; any other read error is raised."""

    @abstractmethod
    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` would be written to."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append all rows of ``df`` without deduplicating against existing rows."""

    def append_new(
        self, df: DataFrame, keys: Sequence[str], key_filter: Column | None = None
    ) -> None:
        """Append rows whose non-null ``keys`` are not in the table yet. A key must always map to the same partition.

        ``key_filter`` is an optional predicate that all incoming keys satisfy, used to prune the scan of existing rows.
        """
        if self.exists():
            existing_df = (
                self.read_near(df)
                if key_filter is None
                else self.read_near(df).filter(key_filter)
            )
            df = df.join(existing_df.select(*keys), list(keys), "left_anti")
        self.append(df)

    def append_missing(self, df: DataFrame, near: DataFrame | None = None) -> None:
        """Append the multiset difference, so each row occurs in the table at least as many times as in ``df``.

        ``near`` is an optional, cheaper DataFrame covering all partitions of ``df``, used for partition pruning.
        """
        if self.exists():
            df = multiset_difference(
                self.conform(df), self.read_near(df if near is None else near)
            )
        self.append(df)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the table's column order and types."""
        return df.selectExpr(
            *(f"CAST({name} AS {data_type})" for name, data_type in self._types)
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        columns = (
            f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in self._types
        )
        return self.spark.range(0).selectExpr(*columns).filter("false")

    @property
    def _types(self) -> list[tuple[str, str]]:
        return [
            (f"`{field.name}`", field.dataType.simpleString()) for field in self.schema
        ]
