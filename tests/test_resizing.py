"""Tests for resizing day partitions that are too large to shuffle into a few output files."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import bag, with_read_counter, create_df, settings
from zonelake.sources.upkeep import repartition_day
from zonelake.tables import BIGINT, RAW, Table, build_schema

DAY = date(2024, 3, 7)
NUMBERS = Table(RAW, "numbers", build_schema(id=BIGINT), key=("id",))
GROUP_ROWS = 100
FILES = 4


@pytest.fixture(autouse=True)
def small_row_groups(spark, monkeypatch):
    monkeypatch.setattr("zonelake.sources.lake.ROW_GROUP_ROWS", GROUP_ROWS)
    monkeypatch.setattr(
        "zonelake.sources.upkeep.ROW_GROUP_ROWS", GROUP_ROWS, raising=False
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        yield


def write_shuffled_ids(spark, lake, n_rows, files):
    ids_df = spark.range(n_rows, numPartitions=files).selectExpr(
        f"id * 997 % {n_rows} AS id"
    )
    lake.append(NUMBERS, ids_df, DAY)


def read_ids_by_file(lake):
    paths = sorted(Path(lake.path(NUMBERS, DAY)).glob("*.parquet"))
    return [pq.ParquetFile(path).read()["id"].to_pylist() for path in paths]


def test_large_file_is_split_without_shuffle(spark, lake, monkeypatch):
    # As in a real large file, the data must be much larger than the footer's row group metadata.
    monkeypatch.setattr("zonelake.sources.lake.ROW_GROUP_ROWS", 10 * GROUP_ROWS)
    write_shuffled_ids(spark, lake, 24_000, files=1)
    (before,) = read_ids_by_file(lake)
    assert repartition_day(lake, NUMBERS, DAY, FILES)
    after = read_ids_by_file(lake)
    assert len(after) == FILES
    assert sum(after, []) == before


def test_large_day_is_compacted_without_shuffle(spark, lake):
    write_shuffled_ids(spark, lake, 1200, files=12)
    before = read_ids_by_file(lake)
    assert repartition_day(lake, NUMBERS, DAY, FILES)
    after = read_ids_by_file(lake)
    assert [len(ids) for ids in after] == FILES * [300]
    assert all(any(set(old) <= set(new) for new in after) for old in before)


@pytest.mark.parametrize(
    "piece", ["128m", "2k"], ids=["one piece", "pieces of footer alone"]
)
def test_large_day_with_too_few_nonempty_splits_reaches_target_file_count(
    spark, lake, piece
):
    write_shuffled_ids(spark, lake, 2400, files=1)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": piece}):
        assert repartition_day(lake, NUMBERS, DAY, FILES)
    after = read_ids_by_file(lake)
    assert len(after) == FILES
    assert sorted(sum(after, [])) == list(range(2400))


def test_small_day_is_range_partitioned_by_key(spark, lake):
    write_shuffled_ids(spark, lake, 360, files=12)
    assert repartition_day(lake, NUMBERS, DAY, FILES)
    assert sum(map(sorted, read_ids_by_file(lake)), []) == list(range(360))


def count_rows_read_by_resize(lake, monkeypatch, **options):
    df, read_counter = with_read_counter(lake.read_day(NUMBERS, DAY))
    monkeypatch.setattr(lake, "read_day", lambda *_: df)
    assert repartition_day(lake, NUMBERS, DAY, FILES, **options)
    assert len(read_ids_by_file(lake)) == FILES
    return read_counter.value


def test_day_with_too_few_splits_is_read_only_for_range_sampling_and_write(
    spark, lake, monkeypatch
):
    write_shuffled_ids(spark, lake, 80, files=1)
    assert count_rows_read_by_resize(lake, monkeypatch) == 2 * 80
    assert sum(map(sorted, read_ids_by_file(lake)), []) == list(range(80))


def test_large_day_with_known_row_count_is_read_once(spark, lake, monkeypatch):
    write_shuffled_ids(spark, lake, 1200, files=12)
    assert count_rows_read_by_resize(lake, monkeypatch, n_rows=1200) == 1200


@pytest.mark.parametrize("files_before", [1, 12])
def test_repartition_preserves_null_and_duplicate_keys_and_skips_empty_day(
    spark, lake, files_before
):
    df = create_df(spark, NUMBERS, [{"id": id} for id in 20 * [None, 1, 1]])
    lake.replace_day(NUMBERS, df.limit(0), DAY)
    assert not repartition_day(lake, NUMBERS, DAY, FILES)
    lake.replace_day(NUMBERS, df.repartition(files_before), DAY)
    assert repartition_day(lake, NUMBERS, DAY, FILES)
    assert len(read_ids_by_file(lake)) == FILES
    assert bag(lake.read_day(NUMBERS, DAY)) == bag(df)
