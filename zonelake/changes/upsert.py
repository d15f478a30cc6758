"""Upsert rows into a stored table by key."""

from pyspark.sql import DataFrame

from zonelake.operators.latest import get_latest_rows
from zonelake.sources.lake import Lake
from zonelake.tables import Table


def upsert(lake: Lake, table: Table, updates: DataFrame, version: str) -> int:
    """Upsert rows, keeping the highest ``version`` per key, and return the table's row count.

    Precedence depends on version rather than arrival order, so updates can be replayed or
    reordered. The previous table stays readable until the merged one is fully written.
    """
    if table.dated or not table.key:
        raise ValueError(f"{table} is not an undated table with a key")
    candidates = lake.read(table).unionByName(updates)
    return lake.replace(table, get_latest_rows(candidates, table.key, [version]))
