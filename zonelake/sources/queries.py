"""Queries that load source exports into a new date-partitioned lake and use its partitions."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.concurrency import run_concurrently
from zonelake.functions import row_count, totals
from zonelake.sources.lake import Lake
from zonelake.sources.source import ParquetSource
from zonelake.sources.upkeep import build_inventory, store_by_insertion_day
from zonelake.tables import (
    DATE_COLUMNS,
    RAW_CLAIMS,
    RAW_DRUG,
    RAW_PRESCRIBER,
    RAW_TOWNS,
    Table,
)


def lake_backfill_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill claims partitioned by insertion date and return the full table."""
    return _build_daily_lake(spark, source_dir, RAW_CLAIMS).read(RAW_CLAIMS)


def lake_scan_day(
    spark: SparkSession,
    source_dir: str,
    days: Sequence[date] = (date(2024, 2, 18), date(2024, 2, 29)),
) -> DataFrame:
    """Read and union the claims partitions for ``days``. Missing partitions add no rows."""
    lake = _build_daily_lake(spark, source_dir, RAW_CLAIMS)
    return reduce(DataFrame.union, (lake.read_day(RAW_CLAIMS, day) for day in days))


def lake_day_overwrite(
    spark: SparkSession, source_dir: str, day: date = date(2024, 2, 20)
) -> DataFrame:
    """Overwrite one partition, dropping rows with a null specialty, and return all daily totals."""
    lake = _build_daily_lake(spark, source_dir, RAW_CLAIMS)
    valid_df = lake.read_day(RAW_CLAIMS, day).where(F.col("prscrbr_type").isNotNull())
    lake.replace_day(RAW_CLAIMS, valid_df, day)
    by_day = lake.read(RAW_CLAIMS).groupBy(*DATE_COLUMNS)
    return by_day.agg(row_count().alias("n_rows"), *totals("tot_clms", "tot_drug_cst"))


def zone_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return partition and file statistics for three raw tables and the unloaded towns table."""
    partitioned_tables = (RAW_DRUG, RAW_PRESCRIBER, RAW_CLAIMS)
    lake = _build_daily_lake(spark, source_dir, *partitioned_tables)
    return build_inventory(lake, [*partitioned_tables, RAW_TOWNS]).drop(
        "zone", "n_bytes"
    )


def _build_daily_lake(spark: SparkSession, source_dir: str, *tables: Table) -> Lake:
    source = ParquetSource(spark, source_dir)
    lake = Lake.scratch(spark)
    jobs = (
        partial(store_by_insertion_day, lake, table, source.read(table))
        for table in tables
    )
    run_concurrently(spark, *jobs)
    return lake
