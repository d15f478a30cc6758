import re
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime
from itertools import count
from pathlib import Path
from threading import Barrier

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    bag,
    claim,
    collect_sorted_column,
    create_df,
    get_physical_plan,
    run_sql,
)
from zonelake import Lake, SchemaMismatch, Table
from zonelake.functions import on_days, stamp
from zonelake.sources.filesystem import FileSystem
from zonelake.sources.layout import is_scattered_by_day
from zonelake.sources.queries import zone_inventory
from zonelake.sources.upkeep import (
    build_inventory,
    repartition_day,
    store_by_insertion_day,
)
from zonelake.tables import BIGINT, RAW, RAW_CLAIMS, RAW_PRESCRIBER, TEXT, build_schema

NUMBERS = Table(RAW, "numbers", build_schema(id=BIGINT))
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def with_injected_failure(df):
    return df.selectExpr("if(id < 50, id, raise_error('lost')) AS id")


def test_partitions_are_plain_parquet_in_unpadded_directories(spark, lake):
    assert lake.append(NUMBERS, spark.range(2), MONDAY) == 2
    assert get_file_mtimes(f"{lake.root}/raw/numbers/year=2024/month=3/day=4")
    expected = bag([(0, 2024, 3, 4), (1, 2024, 3, 4)])
    assert (
        bag(lake.read(NUMBERS))
        == bag(spark.read.parquet(lake.path(NUMBERS)))
        == expected
    )


def test_missing_or_empty_tables_and_partitions_have_declared_schema(spark, lake):
    for _ in ("never written", "written without rows"):
        assert lake.read(NUMBERS).schema == NUMBERS.stored_schema
        assert lake.read_day(NUMBERS, MONDAY).schema == NUMBERS.schema
        assert lake.read(NUMBERS).isEmpty() and lake.read_day(NUMBERS, MONDAY).isEmpty()
        assert lake.days(NUMBERS) == []
        lake.replace_day(NUMBERS, spark.range(0), MONDAY)


def test_append_preserves_existing_rows_in_partition(spark, lake):
    lake.append(NUMBERS, spark.range(2), MONDAY)
    lake.append(NUMBERS, spark.range(1, 3), MONDAY)
    assert collect_sorted_column(lake.read_day(NUMBERS, MONDAY), "id") == [0, 1, 1, 2]


@pytest.mark.parametrize("kept", [3, 0])
def test_overwriting_partition_from_itself_leaves_other_partitions_unchanged(
    spark, lake, kept
):
    for day in (MONDAY, TUESDAY):
        lake.append(NUMBERS, spark.range(5), day)
    monday_mtimes = get_file_mtimes(lake.path(NUMBERS, MONDAY))
    for _ in range(2):
        lake.replace_day(
            NUMBERS, lake.read_day(NUMBERS, TUESDAY).where(f"id < {kept}"), TUESDAY
        )
        assert collect_sorted_column(lake.read_day(NUMBERS, TUESDAY), "id") == list(
            range(kept)
        )
    assert get_file_mtimes(lake.path(NUMBERS, MONDAY)) == monday_mtimes
    assert lake.days(NUMBERS) == ([MONDAY, TUESDAY] if kept else [MONDAY])


def test_replaced_files_are_retained_outside_table_directory(spark, lake):
    lake.append(NUMBERS, spark.range(5), MONDAY)
    files_before = {path.name for path in get_file_mtimes(lake.root)}
    lake.replace_day(NUMBERS, spark.range(1), MONDAY)
    assert files_before < {path.name for path in get_file_mtimes(lake.root)}
    assert spark.read.parquet(lake.path(NUMBERS)).count() == 1


def test_replace_days_truncates_listed_partitions_without_new_rows(spark, lake):
    for day in (MONDAY, TUESDAY, WEDNESDAY):
        lake.append(NUMBERS, spark.range(1), day)
    lake.replace_days(NUMBERS, stamp(spark.range(7, 8), TUESDAY), [WEDNESDAY])
    assert bag(lake.read(NUMBERS).select("day", "id")) == bag([(4, 0), (5, 7)])
    lake.replace(NUMBERS, stamp(spark.range(1), WEDNESDAY))
    assert lake.days(NUMBERS) == [WEDNESDAY]


def test_partition_pruning_skips_other_days(spark, lake):
    for day in (MONDAY, TUESDAY):
        lake.append(NUMBERS, spark.range(3), day)
    for path in get_file_mtimes(lake.path(NUMBERS, TUESDAY)):
        path.write_text("corrupted on purpose for this test")
    assert lake.read_day(NUMBERS, MONDAY).count() == 3
    pruned_df = lake.read(NUMBERS).where(on_days([MONDAY]))
    assert re.search(
        r"PartitionFilters: \[[^]]*make_date", get_physical_plan(pruned_df)
    )
    assert pruned_df.count() == 3
    assert build_inventory(lake, [NUMBERS]).first().n_days == 2


def test_column_missing_from_older_files_reads_as_null(spark, lake):
    evolved_table = Table(RAW, "numbers", build_schema(NUMBERS.schema, note=TEXT))
    lake.append(NUMBERS, spark.range(1), MONDAY)
    lake.append(evolved_table, spark.range(1).withColumn("note", F.lit("new")), TUESDAY)
    assert bag(lake.read(evolved_table).select("day", "note")) == bag(
        [(4, None), (5, "new")]
    )


def test_reader_options_are_passed_to_spark(spark, lake):
    lake.append(NUMBERS, spark.range(3), MONDAY)
    assert lake.read(NUMBERS, modifiedAfter="2200-01-01T00:00:00").isEmpty()


def test_zones_support_custom_root_paths(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path / "lake"), {RAW: (tmp_path / "raw bucket").as_posix()}
    )
    lake.append(NUMBERS, spark.range(3), MONDAY)
    assert get_file_mtimes(tmp_path / "raw bucket" / "numbers")
    assert lake.read(NUMBERS).count() == 3


@pytest.mark.parametrize(
    "columns, problem",
    [
        (["id AS other"], "id is missing"),
        (["id", "1 AS extra"], "extra is not declared"),
        (["CAST(id AS INT)"], "id is int, not bigint"),
    ],
)
def test_writes_enforce_declared_schema(spark, lake, columns, problem):
    with pytest.raises(SchemaMismatch, match=problem):
        lake.append(NUMBERS, spark.range(1).selectExpr(*columns), MONDAY)


def test_append_with_write_id_is_idempotent(spark, lake):
    assert not lake.has_write(NUMBERS, "batch-1")
    for n_rows in (2, 0):
        assert (
            lake.append(NUMBERS, spark.range(2), MONDAY, write_id="batch-1") == n_rows
        )
    assert lake.has_write(NUMBERS, "batch-1") and lake.read(NUMBERS).count() == 2
    with pytest.raises(ValueError):
        lake.append(NUMBERS, spark.range(2), MONDAY, write_id="../elsewhere")


def test_stale_attempt_is_noop_after_retry_commits(spark, lake):
    stale_write = lake.stage(NUMBERS, spark.range(2), MONDAY, write_id="batch-1")
    lake.append(NUMBERS, spark.range(2), MONDAY, write_id="batch-1")
    assert stale_write.commit() == 0
    assert collect_sorted_column(lake.read(NUMBERS), "id") == [0, 1]


def test_failed_job_leaves_table_unchanged(spark, lake):
    lake.append(NUMBERS, spark.range(3), MONDAY)
    for write in (lake.append, lake.replace_day):
        with pytest.raises(Exception, match="lost"):
            write(
                NUMBERS,
                with_injected_failure(spark.range(100, numPartitions=4)),
                MONDAY,
            )
    lake.append(NUMBERS, spark.range(3, 4), MONDAY)
    assert collect_sorted_column(lake.read(NUMBERS), "id") == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "replacing", [[], [MONDAY, TUESDAY]], ids=["append", "replace"]
)
def test_commit_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch, replacing
):
    def create_two_day_df(start_id):
        return stamp(spark.range(start_id, start_id + 2), MONDAY).withColumn(
            "day", (F.col("id") % 2 + 4).cast("int")
        )

    old_ids = [0, 1]
    new_ids = [10, 11] if replacing else [0, 1, 10, 11]
    original_rename, outcomes = FileSystem.rename, []
    for fail_at in count():
        lake = Lake(spark, str(tmp_path / str(fail_at)))
        lake.append(NUMBERS, create_two_day_df(0))
        staged_write, rename_counter = (
            lake.stage(NUMBERS, create_two_day_df(10), write_id="swap"),
            count(),
        )

        def failing_rename(
            self, source, target, rename_counter=rename_counter, fail_at=fail_at
        ):
            if next(rename_counter) == fail_at:
                raise SystemExit
            original_rename(self, source, target)

        with monkeypatch.context() as patch, suppress(SystemExit):
            patch.setattr(FileSystem, "rename", failing_rename)
            staged_write.commit(replacing)
            break
        visible_ids = collect_sorted_column(lake.read(NUMBERS), "id")
        assert visible_ids == (new_ids if lake.has_write(NUMBERS, "swap") else old_ids)
        assert (
            collect_sorted_column(lake.read_day(NUMBERS, MONDAY), "id")
            == visible_ids[::2]
        )
        assert lake.largest_id(NUMBERS) == visible_ids[-1]
        lake.append(NUMBERS, spark.range(99, 100), WEDNESDAY)
        assert collect_sorted_column(spark.read.parquet(lake.path(NUMBERS)), "id") == [
            *visible_ids,
            99,
        ]
        outcomes.append(visible_ids)
    assert old_ids in outcomes and new_ids in outcomes


@pytest.mark.parametrize("files_before", [1, 5, 12])
def test_repartition_day_preserves_rows(spark, lake, files_before):
    lake.append(NUMBERS, spark.range(2000), MONDAY, files=files_before)
    assert len(get_file_mtimes(lake.path(NUMBERS))) == files_before
    assert repartition_day(lake, NUMBERS, MONDAY, 5) == (files_before != 5)
    assert (
        len(get_file_mtimes(lake.path(NUMBERS)))
        == lake.data_files(NUMBERS).count()
        == 5
    )
    assert collect_sorted_column(lake.read(NUMBERS), "id") == list(range(2000))


@pytest.mark.parametrize("regroup", [True, False])
@pytest.mark.parametrize(
    "n_rows, pieces, files", [(1000, 1, 7), (1000, 30, 7), (3, 2, 7), (2000, 8, 20)]
)
def test_write_meets_target_file_count_with_disjoint_key_ranges(
    spark, lake, n_rows, pieces, files, regroup
):
    df = spark.range(n_rows, numPartitions=pieces)
    keyed_table = replace(NUMBERS, key=("id",))
    assert lake.append(keyed_table, df, MONDAY, files=files, regroup=regroup) == n_rows
    ids_per_file = [
        sorted(pq.read_table(path)["id"].to_pylist())
        for path in get_file_mtimes(lake.root)
    ]
    assert len(ids_per_file) == min(files, n_rows)
    assert sum(sorted(ids_per_file), []) == list(range(n_rows))


def test_empty_first_input_partition_writes_no_empty_file(spark, lake):
    df = spark.range(4000, numPartitions=2).where("id >= 2000")
    lake.append(NUMBERS, df, MONDAY, files=20)
    row_counts = [
        pq.ParquetFile(path).metadata.num_rows for path in get_file_mtimes(lake.root)
    ]
    assert len(row_counts) == 20 and min(row_counts) > 0


def test_target_file_count_is_met_with_duplicates_and_mostly_empty_partitions(
    spark, lake
):
    duplicates_df = (
        spark.range(4000, numPartitions=40).where("id < 200").selectExpr("id * 0 AS id")
    )
    assert lake.append(NUMBERS, duplicates_df, MONDAY, files=20, regroup=False) == 200
    assert len(get_file_mtimes(lake.path(NUMBERS))) == 20
    with pytest.raises(ValueError, match="file target"):
        lake.append(NUMBERS, duplicates_df, MONDAY, files=20, rows_per_file=5)


def test_files_are_moved_into_partition_concurrently(spark, lake, monkeypatch):
    lake.append(NUMBERS, spark.range(1), MONDAY)
    original_rename = FileSystem.rename
    barrier = Barrier(12, timeout=30)

    def blocking_rename(self, source, target):
        if source.endswith(".parquet"):
            barrier.wait()
        original_rename(self, source, target)

    monkeypatch.setattr(FileSystem, "rename", blocking_rename)
    assert lake.append(NUMBERS, spark.range(120), MONDAY, files=12) == 120


def test_has_day_distinguishes_empty_from_uncommitted_partitions(spark, lake):
    lake.replace_day(NUMBERS, spark.range(0), MONDAY)
    lake.replace_days(NUMBERS, stamp(spark.range(0), MONDAY), [TUESDAY])
    lake.stage(NUMBERS, spark.range(3), WEDNESDAY)
    committed_days = [
        day for day in (MONDAY, TUESDAY, WEDNESDAY) if lake.has_day(NUMBERS, day)
    ]
    assert committed_days == [MONDAY, TUESDAY]


def test_largest_id_is_updated_by_appends_and_overwrites(spark, lake):
    lake.append(NUMBERS, spark.range(-9, -4), MONDAY)
    assert lake.largest_id(NUMBERS) == -5
    lake.append(NUMBERS, stamp(spark.range(20), MONDAY))
    lake.append(NUMBERS, spark.range(10), TUESDAY)
    assert lake.largest_id(NUMBERS) == 19
    lake.replace_day(NUMBERS, spark.range(0), MONDAY)
    assert lake.largest_id(NUMBERS) == 9
    lake.replace(NUMBERS, stamp(spark.range(0), MONDAY))
    assert lake.largest_id(NUMBERS) is None


def test_largest_id_includes_files_without_write_metadata(spark, lake):
    spark.range(50).write.parquet(lake.path(NUMBERS, MONDAY))
    for n_rows in (0, 3):
        lake.append(NUMBERS, spark.range(n_rows), MONDAY)
        assert lake.largest_id(NUMBERS) == 49


def test_retention_is_opt_in_and_deletes_only_own_replaced_files(spark, lake):
    unpartitioned_table = replace(NUMBERS, dated=False)
    lake.replace(unpartitioned_table, spark.range(1), files=1)
    lake_with_retention = Lake(spark, lake.root, keep_replaced=1)
    for n_rows in range(2, 7):
        lake_with_retention.replace(unpartitioned_table, spark.range(n_rows), files=1)
    row_counts = [
        pq.ParquetFile(path).metadata.num_rows for path in get_file_mtimes(lake.root)
    ]
    assert sorted(row_counts) == [1, 5, 6]


def test_detects_days_scattered_across_input_partitions(spark):
    def create_dated_df(day_offset_expr):
        arrival_expr = f"DATE '2024-01-01' + int({day_offset_expr}) AS arrival"
        return stamp(
            spark.range(2000, numPartitions=40).selectExpr(arrival_expr), "arrival"
        )

    assert not is_scattered_by_day(create_dated_df("id DIV 70"))
    assert is_scattered_by_day(create_dated_df("id % 30"))


def test_large_file_has_multiple_row_groups(spark, lake):
    lake.append(NUMBERS, spark.range(2_500_000), MONDAY, files=1)
    (path,) = get_file_mtimes(lake.path(NUMBERS))
    assert pq.ParquetFile(path).num_row_groups == 3


def test_inventory_distinguishes_tables_with_shared_name_prefix(spark, lake):
    rows = [
        claim(1, inserted_at=datetime(2024, 2, 9)),
        claim(2, inserted_at=datetime(2024, 2, 10)),
    ]
    for _ in range(2):
        store_by_insertion_day(lake, RAW_CLAIMS, create_df(spark, RAW_CLAIMS, rows))
    assert bag(
        build_inventory(lake, [RAW_PRESCRIBER, RAW_CLAIMS]).drop("n_bytes")
    ) == bag(
        [
            ("raw", "prescriber", 0, None, None, 0),
            ("raw", "prescriber_drug", 2, date(2024, 2, 9), date(2024, 2, 10), 2),
        ]
    )


def test_zone_inventory_counts_distinct_insertion_days(spark, source_dir):
    inventory = {
        row.table_name: row for row in zone_inventory(spark, source_dir).collect()
    }
    assert tuple(inventory.pop("state_city"))[1:] == (0, None, None, 0)
    assert sorted(inventory) == ["drug", "prescriber", "prescriber_drug"]
    for table_name, row in inventory.items():
        distinct_days_sql = f"SELECT DISTINCT inserted_at::DATE AS d FROM {table_name}"
        day_stats_sql = f"SELECT count(d), min(d), max(d) FROM ({distinct_days_sql})"
        assert [tuple(row)[1:4]] == run_sql(source_dir, day_stats_sql)[1]
        assert row.n_files >= row.n_days
