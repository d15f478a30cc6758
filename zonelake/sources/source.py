"""The ingestion source protocol and its implementation for Parquet exports."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions import known_on
from zonelake.operators.selection import OrderStatistic
from zonelake.tables import ID, Table


class Source(Protocol):
    """A database or export directory whose tables are ingested into the raw zone."""

    def verify(self, table: Table) -> None:
        """Raise an error if the source table is missing any declared column."""

    def read(self, table: Table, above: int | None = None) -> DataFrame:
        """Read the declared columns, filtering to ids greater than ``above`` if given."""

    def read_first(self, table: Table, limit: int) -> DataFrame:
        """Read the ``limit`` rows with the smallest ids, preserving read parallelism."""


@dataclass(frozen=True)
class ParquetSource:
    """Source tables exported as ``<folder>/<table name>.parquet`` files or directories."""

    spark: SparkSession
    folder: str
    last_day: date | None = None

    def as_of(self, day: date) -> "ParquetSource":
        """Return a view of the source as of the end of ``day``, for rerunning a past date."""
        return replace(self, last_day=day)

    def verify(self, table: Table) -> None:
        """Validate the inferred schema, as the declared one would read missing columns as null."""
        table.check(self.spark.read.parquet(self._path(table)).schema, allow_extra=True)

    def read(self, table: Table, above: int | None = None) -> DataFrame:
        df = self.spark.read.schema(table.schema).parquet(self._path(table))
        if self.last_day is not None:
            df = df.where(known_on(self.last_day))
        return df if above is None else df.where(F.col(ID) > above)

    def read_first(self, table: Table, limit: int) -> DataFrame:
        """Read the first ``limit`` rows by filtering on a cutoff id to avoid a single-task sort."""
        df = self.read(table)
        if df.count() <= limit:
            return df
        # With only one group, narrow buckets are cheap enough to use from the first pass.
        cutoff_stat = OrderStatistic(
            [], ID, lambda _: F.lit(limit), first_band_growth=1.001
        )
        return df.where(F.col(ID) <= cutoff_stat.of(df.select(ID)).first().cutoff)

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"


def read_tables(
    spark: SparkSession, source_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read each table's Parquet export with its declared schema."""
    return [ParquetSource(spark, source_dir).read(table) for table in tables]
