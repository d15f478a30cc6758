"""Tests for source partitions that exceed the per-task sort limit."""

from datetime import date, datetime, timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    bag,
    make_change,
    claim,
    collect_sorted_column,
    write_export,
    create_df,
    settings,
)
from zonelake.changes import corrections
from zonelake.sources import layout, queries, sql
from zonelake.sources.upkeep import store_by_insertion_day
from zonelake.streaming import jobs
from zonelake.streaming.feed import Feed
from zonelake.tables import RAW, RAW_CHANGES, RAW_CLAIMS, Table

MAX_ROWS = 40
SKEWED_DAY = datetime(2024, 2, 20, 12)
# Two thirds of the rows share one timestamp; the rest span ten days and arrive out of id order.
CLAIMS = [
    claim(
        id,
        inserted_at=SKEWED_DAY + timedelta(days=0 if id % 3 else id % 10),
        prscrbr_type="Dentistry" if id % 7 else None,
    )
    for id in range(300)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(layout, "MAX_SORTED_ROWS", MAX_ROWS, raising=False)


@pytest.fixture
def one_piece(tmp_path):
    return write_export(tmp_path / "export", prescriber_drug=CLAIMS)


def get_max_file_rows(df):
    return max(
        pq.read_metadata(urlparse(file).path).num_rows for file in df.inputFiles()
    )


def test_large_partition_is_written_by_multiple_tasks(spark, one_piece):
    stored_df = queries.lake_backfill_days(spark, one_piece)
    assert get_max_file_rows(stored_df) <= MAX_ROWS
    assert_matches_sql(stored_df, one_piece, sql.CLAIMS_BY_INSERTION_DAY)


def test_day_overwrite_preserves_all_files_of_skewed_day(spark, one_piece):
    totals_df = queries.lake_day_overwrite(spark, one_piece, date(2024, 2, 21))
    assert get_max_file_rows(totals_df) <= MAX_ROWS
    counts = {row.day: row.n_rows for row in totals_df.collect()}
    assert counts == dict.fromkeys(range(22, 30), 10) | {20: 210, 21: 8}


def test_keyless_rows_with_same_timestamp_are_split_across_files(spark, lake):
    df = create_df(spark, RAW_CLAIMS, CLAIMS).drop("tot_benes").coalesce(1)
    store_by_insertion_day(lake, Table(RAW, RAW_CLAIMS.name, df.schema), df)
    assert get_max_file_rows(lake.read(RAW_CLAIMS)) <= MAX_ROWS
    assert bag(lake.read(RAW_CLAIMS).select(df.columns)) == bag(df)


def test_scan_returns_all_rows_of_day_written_by_multiple_tasks(spark, one_piece):
    stored_df = queries.lake_scan_day(spark, one_piece, [SKEWED_DAY.date()])
    assert get_max_file_rows(stored_df) <= MAX_ROWS
    assert collect_sorted_column(stored_df, "id") == [
        row["id"] for row in CLAIMS if row["inserted_at"] == SKEWED_DAY
    ]


def test_inventory_counts_multi_file_day_once(spark, one_piece):
    inventory = (
        queries.zone_inventory(spark, one_piece)
        .where("table_name = 'prescriber_drug'")
        .first()
    )
    assert inventory.n_days == 10
    assert inventory.n_files >= 9 + 210 / MAX_ROWS


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST])
def test_large_load_is_corrected_and_written_by_multiple_tasks(spark, lake, joins):
    with settings(spark, joins):
        corrections.merge_changes(
            lake, create_df(spark, RAW_CHANGES, [make_change(1, 0, "D")])
        )
        claims_df = create_df(spark, RAW_CLAIMS, CLAIMS).coalesce(1)
        corrections.store_claims(lake, claims_df, SKEWED_DAY.date())
    assert get_max_file_rows(corrections.read_merged_claims(lake)) <= MAX_ROWS
    assert collect_sorted_column(corrections.read_merged_claims(lake), "id") == list(
        range(1, 300)
    )


def test_multi_file_merge_rewrites_about_one_file_per_task(spark, lake, tmp_path):
    n_rows = 3 * spark.sparkContext.defaultParallelism * MAX_ROWS
    claims_df = create_df(spark, RAW_CLAIMS, map(claim, range(n_rows)))
    corrections.store_claims(lake, claims_df, SKEWED_DAY.date(), rows_per_file=MAX_ROWS)
    deletes_df = create_df(
        spark, RAW_CHANGES, [make_change(id, id, "D") for id in range(0, n_rows, 10)]
    )
    feed = Feed(spark, str(tmp_path / "landing"), str(tmp_path / "progress"))
    deletes_df.write.parquet(feed.landing)
    jobs.apply_changes(feed, lake).awaitTermination()
    assert get_max_file_rows(corrections.read_merged_claims(lake)) <= MAX_ROWS
    assert collect_sorted_column(corrections.read_merged_claims(lake), "id") == [
        id for id in range(n_rows) if id % 10
    ]
