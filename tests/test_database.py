from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    bag,
    collect_sorted_column,
    create_df,
    get_physical_plan,
    prescriber,
    settings,
)
from zonelake import Database, SchemaMismatch
from zonelake.sources.database import (
    DRIVER_SETTING,
    OPTION_SETTING_PREFIX,
    PASSWORD_SETTING,
    URL_SETTING,
    USER_SETTING,
)
from zonelake.sources.frames import create_small_df
from zonelake.tables import DRUG_REPORT, RAW_DETAIL, RAW_PRESCRIBER

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
TEXTS = [None, "", " ", "a", "a ", "A", "Ünï😀", "it's", "x" * 40_000]


def report(spark, rows):
    cost = Decimal("1234567890123456.78")
    report_rows = [(brand, "generic", n, cost, "Antibiotic") for brand, n in rows]
    return create_small_df(spark, report_rows, DRUG_REPORT.schema)


def list_tables(database):
    return collect_sorted_column(
        database.scan("SYS.SYSTABLES").where("TABLETYPE = 'T'"), "TABLENAME"
    )


def list_indexed_tables(database):
    catalog_join = "SYS.SYSCONGLOMERATES JOIN SYS.SYSTABLES USING (TABLEID)"
    subquery = (
        f"(SELECT TABLENAME FROM {catalog_join} WHERE ISINDEX AND TABLETYPE = 'T') own"
    )
    return collect_sorted_column(database.scan(subquery), "TABLENAME")


@pytest.fixture
def listings(spark, database):
    ids = [-(2**63), -7, 0, 1, 2, 50, 51, 10**12, 2**63 - 1]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [
        prescriber(n, prscrbr_city=text, inserted_at=timestamp)
        for n, text in zip(ids, TEXTS)
    ]
    listings_df = create_df(spark, RAW_PRESCRIBER, rows)
    database.write(listings_df, "prescriber", "error")
    return listings_df


@pytest.mark.parametrize("connections", [1, 3, 20])
def test_read_returns_same_rows_for_any_partition_count(
    database, listings, connections
):
    result_df = replace(database, connections=connections).read(RAW_PRESCRIBER)
    assert result_df.schema == RAW_PRESCRIBER.schema
    assert bag(result_df) == bag(listings)
    assert min(connections, 2) <= result_df.rdd.getNumPartitions() <= connections


def test_high_water_mark_filter_is_pushed_down(database, listings):
    incremental_df = database.read(RAW_PRESCRIBER, above=50)
    assert collect_sorted_column(incremental_df, "id") == [51, 10**12, 2**63 - 1]
    assert 'WHERE "id" > 50' in get_physical_plan(incremental_df)
    assert database.read(RAW_PRESCRIBER, above=2**63 - 1).isEmpty()


def test_limited_read_is_balanced_across_connections(spark, database):
    database.write(create_df(spark, RAW_PRESCRIBER, []), "prescriber", "error")
    assert database.read_first(RAW_PRESCRIBER, 40).isEmpty()
    listings_df = create_df(spark, RAW_PRESCRIBER, map(prescriber, range(999)))
    database.write(listings_df, "prescriber", "append")
    limited_df = replace(database, connections=4).read_first(RAW_PRESCRIBER, 40)
    assert collect_sorted_column(limited_df, "id") == list(range(40))
    partition_sizes = collect_sorted_column(
        limited_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 4 and max(partition_sizes) <= 12


def test_table_without_id_column_is_read_in_parallel(spark, database):
    detail_df = create_df(spark, RAW_DETAIL, [{"npi": i // 2} for i in range(100)])
    database.write(detail_df, RAW_DETAIL.name, "error")
    result_df = replace(database, connections=4).read(RAW_DETAIL)
    assert result_df.rdd.getNumPartitions() == 4
    assert bag(result_df) == bag(detail_df)


def test_subquery_can_be_partitioned_on_nullable_column(database, listings):
    subquery = '(SELECT NULLIF("id", 0) AS "n" FROM prescriber WHERE "id" BETWEEN 0 AND 51) small'
    assert bag(database.scan(subquery, split_on="n")) == bag(
        [[None], [1], [2], [50], [51]]
    )


def test_missing_source_column_raises_schema_mismatch(database, listings):
    database.verify(RAW_PRESCRIBER)
    database.write(listings.drop("prscrbr_city"), "prescriber", "overwrite")
    with pytest.raises(SchemaMismatch, match="prscrbr_city"):
        database.verify(RAW_PRESCRIBER)


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError):
        database.read(replace(RAW_PRESCRIBER, name="a; DROP TABLE b"))


def test_database_uses_session_config_and_omits_password_from_repr(spark):
    # The URL and credentials are fake.
    conf = {
        URL_SETTING: "jdbc:mysql://db.invalid/x",
        USER_SETTING: "u",
        PASSWORD_SETTING: "hush",
    }
    with settings(
        spark,
        conf | {DRIVER_SETTING: "a.Driver", f"{OPTION_SETTING_PREFIX}useSSL": "true"},
    ):
        database = Database.of_session(spark)
    assert (database.driver, database.options) == ("a.Driver", {"useSSL": "true"})
    assert (database.url, database.user, database.password) == tuple(conf.values())
    assert "hush" not in repr(database)
    assert database.quote("drug") == "`drug`"
