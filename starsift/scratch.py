"""Materialize a job's intermediate tables in shared storage, track their size and clean them up.

Materializing a table truncates its lineage and protects it from executor loss. Its size is
measured on write, so later steps can choose a broadcast or a single task without planner estimates.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from starsift.session import temporary_settings
from starsift.sources.files import TempFolderManager
from starsift.workspace import new_folder

# Both thresholds apply to uncompressed size. They affect only the query plan, not the results.
BROADCAST_BYTES = 32 << 20
ONE_TASK_BYTES = 4 << 20

# Upstream shuffle files are no longer needed once a table is written.
DROP_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class SavedTable:
    """A materialized table with its size statistics and any requested aggregates in ``totals``."""

    rows: DataFrame
    folder: str
    n_rows: int
    n_bytes: int
    totals: Mapping[str, float]

    def only(self, *columns: str) -> Self:
        """Return a copy of this table that selects only ``columns``."""
        return replace(self, rows=self.rows.select(*columns))

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame to use in a join, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.n_bytes <= BROADCAST_BYTES else self.rows

    @property
    def light_lookup(self) -> DataFrame:
        """Like :attr:`lookup`, but for joins with narrow rows, which are cheap to shuffle.

        The driver JVM holds several copies of a broadcast, so the threshold is much lower here.
        """
        return (
            F.broadcast(self.rows) if 8 * self.n_bytes <= BROADCAST_BYTES else self.rows
        )

    @property
    def compact(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if it is too small to justify a shuffle."""
        return self.rows.coalesce(1) if self.n_bytes <= ONE_TASK_BYTES else self.rows


class ScratchSpace:
    """Context manager that saves temporary tables and deletes them on exit unless retained."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folders = TempFolderManager(spark, new_folder(spark, label))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folders.delete_all()

    def folder(self) -> str:
        """Reserve a temporary folder for arbitrary files, cleaned up along with the tables."""
        return self._folders.reserve()

    def save(self, df: DataFrame, **totals: Column) -> SavedTable:
        """Materialize ``df`` as Parquet, computing the ``totals`` aggregates in the same pass."""
        folder, observation = self.folder(), Observation()
        row_bytes = sum(
            _estimate_bytes(_quoted_col(field.name), field.dataType)
            for field in df.schema
        )
        totals |= {"n_rows": F.count("*"), "n_bytes": F.sum(row_bytes)}
        observed_df = df.observe(
            observation, *(total.alias(name) for name, total in totals.items())
        )
        with temporary_settings(self._spark, DROP_SHUFFLE_FILES):
            observed_df.write.parquet(folder)
        metrics = {name: observation.get.get(name) or 0 for name in totals}
        saved_df = self._spark.read.schema(df.schema).parquet(folder)
        return SavedTable(
            saved_df, folder, metrics.pop("n_rows"), metrics.pop("n_bytes"), metrics
        )

    def keep(self, table: SavedTable) -> SavedTable:
        """Exclude a table from cleanup so that a lazily evaluated result can still read it."""
        self._folders.give_away(table.folder)
        return table

    def drop(self, *tables: SavedTable) -> None:
        """Delete tables that are no longer needed to free up storage."""
        for table in tables:
            self._folders.delete(table.folder)


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's uncompressed size: 8 bytes per field plus string and binary lengths."""
    field_bytes = F.lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return field_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            field_bytes,
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return field_bytes * (1 + F.zeroifnull(F.array_size(value)))
    if isinstance(kind, ArrayType):
        total = F.aggregate(
            value,
            field_bytes,
            lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
        )
        return F.zeroifnull(total)
    return field_bytes
