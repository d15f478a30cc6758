"""Helpers for building small tables and comparing results. All names in the test data are fictional."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from zonelake import tables

SOURCE_TABLES = (
    tables.RAW_CLAIMS,
    tables.RAW_DRUG,
    tables.RAW_PRESCRIBER,
    tables.RAW_DETAIL,
    tables.RAW_CHANGES,
    tables.RAW_TOWNS,
)

NOON = datetime(2024, 3, 7, 12)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Disable broadcast joins for the edge-case ("awkward") export to exercise large-table join plans.
EXPORT_SETTINGS = {"sample": {}, "awkward": NO_BROADCAST, "empty": {}}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def claim(id, **values):
    defaults = {
        "prscrbr_npi": 1,
        "prscrbr_type": "Dentistry",
        "prscrbr_state_abrvtn": "AA",
        "brnd_name": "Brand",
        "gnrc_name": "generic",
        "tot_clms": 10,
        "tot_day_suply": 300,
        "tot_drug_cst": Decimal("1.25"),
        "inserted_at": NOON,
    }
    return {"id": id} | defaults | values


def drug(id, **values):
    defaults = {"brnd_name": "Brand", "gnrc_name": "generic", "antbtc_drug_flag": "N"}
    return {"id": id, "inserted_at": NOON} | defaults | values


def prescriber(id, **values):
    defaults = {"prscrbr_npi": 1, "prscrbr_ent_cd": "I", "prscrbr_state_abrvtn": "AA"}
    return {"id": id, "inserted_at": NOON, "prscrbr_city": "Town"} | defaults | values


def make_change(change_id, row_id, op="U", **values):
    return {
        "change_id": change_id,
        "row_id": row_id,
        "op": op,
        "changed_at": NOON,
    } | values


def create_arrow_table(table, rows):
    """Build an Arrow table from row dictionaries, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_export(export_dir, **rows_by_table):
    """Write one Parquet file per source table. Omitted tables are written with no rows."""
    Path(export_dir).mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        arrow_table = create_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, f"{export_dir}/{table.name}.parquet")
    return str(export_dir)


def bag(result):
    """Return the rows of a DataFrame or list as a multiset for order-independent comparison."""
    return Counter(
        map(tuple, result.collect() if hasattr(result, "collect") else result)
    )


def collect_sorted_column(df, column):
    return sorted(row[column] for row in df.select(column).collect())


def run_sql(export_dir, sql):
    """Run a DuckDB query on the exports and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{export_dir}/{table.name}.parquet'"
            )
        connection.execute(f"DESCRIBE {sql}")
        dtypes = [(name, dtype.lower()) for name, dtype, *_ in connection.fetchall()]
        connection.execute(sql)
        return [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in dtypes
        ], connection.fetchall()


def assert_matches_sql(df, export_dir, sql):
    """Assert that the schema and rows match a DuckDB query, allowing rounding error in doubles."""
    expected_dtypes, expected = run_sql(export_dir, sql)
    assert df.dtypes == expected_dtypes
    double_indices = [
        index for index, (_, dtype) in enumerate(expected_dtypes) if dtype == "double"
    ]

    def get_row_key(row):
        return tuple(
            value for index, value in enumerate(row) if index not in double_indices
        )

    actual = df.collect()
    actual_keys = Counter(map(get_row_key, actual))
    expected_keys = Counter(map(get_row_key, expected))
    assert (
        list(actual_keys - expected_keys)[:5],
        list(expected_keys - actual_keys)[:5],
    ) == ([], [])
    expected_by_key = {get_row_key(row): row for row in expected}
    for row in actual if double_indices else ():
        for index in double_indices:
            value, expected_value = row[index], expected_by_key[get_row_key(row)][index]
            assert value == expected_value or math.isclose(
                value, expected_value, rel_tol=1e-9
            ), row


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator counting rows read across all jobs."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row():
        read_counter.add(1)
        return True

    return (
        df.where(F.udf(count_row, "boolean", useArrow=False).asNondeterministic()()),
        read_counter,
    )


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def edit_distance(a, b):
    distances = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        diagonal, distances[0] = distances[0], i
        for j, y in enumerate(b, start=1):
            min_cost = min(distances[j] + 1, distances[j - 1] + 1, diagonal + (x != y))
            diagonal, distances[j] = distances[j], min_cost
    return distances[-1]
