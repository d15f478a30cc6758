"""Reconcile a raw table with its source and backfill missing rows.

Once partitions have expired, only ids above the highest expired id are compared. For the rest, a
row that was never loaded is indistinguishable from one removed by the retention policy.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.operators.id_ranges import IdRanges
from zonelake.operators.lookup import Lookup
from zonelake.sources.lake import Lake
from zonelake.sources.source import Source
from zonelake.tables import ID, Table

log = logging.getLogger(__name__)

# Ids are compared in ranges of size 2 ** bits: narrow ranges for reporting, wide ones for repair.
REPORT_RANGE_BITS = 12
REPAIR_RANGE_BITS = 20


def compare_with_source(
    source: Source, lake: Lake, table: Table, range_bits: int = REPORT_RANGE_BITS
) -> DataFrame:
    """Return source and lake row counts and a ``status`` per range of ``2 ** range_bits`` ids.

    The status describes the lake: 'equal', 'rows_missing', 'rows_surplus' or 'content_differs'.
    Each side is scanned once for a count and checksum per range; only aggregates are shuffled.
    """
    return _compare_id_ranges(*_read_unexpired_rows(source, lake, table), range_bits)


def repair_late_rows(source: Source, lake: Lake, table: Table, run_date: date) -> int:
    """Append source rows whose id is in no lake partition, and return the number appended.

    Id checksums first identify the mismatched ranges. The anti join is limited to those ranges, and
    full rows are read only for ranges with missing ids.
    """
    source.verify(table)
    source_df, lake_df = _read_unexpired_rows(source, lake, table)
    source_ids, lake_ids = get_ids_in_mismatched_ranges(source_df, lake_df)
    missing = Lookup(source_ids.join(lake_ids, ID, "anti"), [ID])
    if missing.is_empty:
        return 0
    late_rows = missing.join_few(
        source_df.where(IdRanges(missing.table, ID).cover(ID)), "semi"
    )
    n_rows = lake.append(table, late_rows.hint("rebalance"), run_date)
    log.info("%s: added %d late rows", table, n_rows)
    return n_rows


def get_ids_in_mismatched_ranges(
    source_df: DataFrame, lake_df: DataFrame
) -> list[DataFrame]:
    """Return the source and lake ids in mismatched ranges that contain source rows."""
    id_dfs = source_df.select(ID), lake_df.select(ID)
    ranges = _compare_id_ranges(*id_dfs, REPAIR_RANGE_BITS).where(
        "status <> 'equal' AND source_rows > 0"
    )
    mismatched = Lookup(ranges.select("first_id", "last_id"), ["first_id"])
    range_filter = IdRanges(mismatched.table, "first_id", until="last_id").cover(ID)
    keyed_dfs = (
        df.where(range_filter).select(ID, _range_start_id(REPAIR_RANGE_BITS))
        for df in id_dfs
    )
    return [mismatched.join(df, "semi", [ID]).select(ID) for df in keyed_dfs]


def _read_unexpired_rows(
    source: Source, lake: Lake, table: Table
) -> tuple[DataFrame, DataFrame]:
    watermark = lake.largest_expired_id(table)
    lake_df = lake.read(table).select(table.columns)
    return source.read(table, watermark), (
        lake_df if watermark is None else lake_df.where(F.col(ID) > watermark)
    )


def _range_start_id(range_bits: int) -> Column:
    return F.shiftleft(F.shiftright(ID, range_bits), range_bits).alias("first_id")


def _compare_id_ranges(
    source_df: DataFrame, lake_df: DataFrame, range_bits: int
) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*source_df.columns, *map(F.isnull, source_df.columns))

    def summarize_ranges(df: DataFrame, prefix: str) -> DataFrame:
        stats = df.groupBy(_range_start_id(range_bits)).agg(
            row_count(), F.bit_xor(row_hash)
        )
        return stats.toDF("first_id", f"{prefix}_rows", f"{prefix}_checksum")

    status = (
        F.when(F.col("lake_rows") < F.col("source_rows"), "rows_missing")
        .when(F.col("lake_rows") > F.col("source_rows"), "rows_surplus")
        .when(F.col("lake_checksum") != F.col("source_checksum"), "content_differs")
        .otherwise("equal")
    )
    return (
        summarize_ranges(source_df, "source")
        .join(summarize_ranges(lake_df, "lake"), "first_id", "full")
        .fillna(0, ["source_rows", "lake_rows"])
        .withColumns(
            {"last_id": F.col("first_id") + (2**range_bits - 1), "status": status}
        )
        .select("first_id", "last_id", "source_rows", "lake_rows", "status")
    )
