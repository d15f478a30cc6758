"""Lake maintenance: date partitioning, file compaction and splitting, and inventory."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count, stamp
from zonelake.sources.lake import ROW_GROUP_ROWS, Lake
from zonelake.sources.layout import (
    is_scattered_by_day,
    get_num_partitions,
    repartition_for_sort,
)
from zonelake.tables import DATE_COLUMNS, Table


def store_by_insertion_day(lake: Lake, table: Table, df: DataFrame) -> int:
    """Write rows partitioned by ``inserted_at`` date, overwriting only the affected partitions.

    Each write task sorts its rows by date, so large input partitions are range-partitioned first.
    """
    dated_df = stamp(df, "inserted_at")
    ranged_df = repartition_for_sort(
        dated_df, [*DATE_COLUMNS, *(table.key or ["inserted_at"])]
    )
    if ranged_df is not None:
        return lake.replace_days(table, ranged_df, regroup=False)
    return lake.replace_days(table, dated_df, regroup=is_scattered_by_day(dated_df))


def repartition_day(
    lake: Lake, table: Table, day: date, files: int, n_rows: int | None = None
) -> bool:
    """Compact or split a date partition into ``files`` files, unless it has that many or none.

    Old files stay in place until the new ones are complete. Returns whether a rewrite happened.

    Small date partitions are range-partitioned by key. Above one row group per file, each task
    copies its rows directly from the old files, which are much smaller than the equivalent shuffle
    data. In that case a shuffle is used only if there are too few non-empty input partitions to
    fill every file.

    The row count is used only to choose between these strategies. A caller that has just written
    the partition can pass the ``n_rows`` returned by that write to skip the count. Both strategies
    preserve all rows.
    """
    if lake.data_files(table, day).count() in (0, files):
        return False
    df = lake.read_day(table, day)
    if get_num_partitions(df) < files:
        should_shuffle = True
    else:
        should_shuffle = (
            df.count() if n_rows is None else n_rows
        ) <= files * ROW_GROUP_ROWS
    lake.replace_day(table, df, day, files=files, regroup=should_shuffle)
    return True


def build_inventory(lake: Lake, tables: Sequence[Table]) -> DataFrame:
    """Return each table's partition count, date range, file count and size in bytes.

    Uses file listings only. A table that was never written has zero counts and null dates.
    """
    summaries = (
        lake.data_files(table).agg(
            F.lit(table.zone).alias("zone"),
            F.lit(table.name).alias("table_name"),
            F.count_distinct("load_date").alias("n_days"),
            F.min("load_date").alias("first_day"),
            F.max("load_date").alias("last_day"),
            row_count().alias("n_files"),
            F.zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
        )
        for table in tables
    )
    return reduce(DataFrame.union, summaries)
