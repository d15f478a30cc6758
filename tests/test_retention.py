from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import claim, collect_sorted_column, write_export, create_df
from zonelake import Lake, ParquetSource
from zonelake.plans.repair import compare_with_source, repair_late_rows
from zonelake.sources.filesystem import FileSystem
from zonelake.tables import DRUG_REPORT, RAW_CLAIMS

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = (
    date(2024, 3, day) for day in range(4, 9)
)
TWO_DAY_RETENTION = {RAW_CLAIMS: 2, DRUG_REPORT: 2}


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), retention=TWO_DAY_RETENTION)


def reopen_lake(lake):
    return Lake(lake.spark, lake.root, retention=TWO_DAY_RETENTION)


def store(lake, day, *ids):
    lake.replace_day(
        RAW_CLAIMS, create_df(lake.spark, RAW_CLAIMS, map(claim, ids)), day, files=1
    )


def files(lake, pattern="*.parquet"):
    return {path: path.stat().st_mtime_ns for path in Path(lake.root).rglob(pattern)}


def test_expire_removes_only_expired_days_and_their_old_versions(lake):
    for day, id in [(MONDAY, 1), (MONDAY, 2), (TUESDAY, 3), (TUESDAY, 4)]:
        store(lake, day, id)
    retained_files = files(lake, "day=5/*.parquet")
    assert lake.expire(RAW_CLAIMS, WEDNESDAY) == []
    assert files(lake) == retained_files and len(retained_files) == 2
    assert collect_sorted_column(lake.read(RAW_CLAIMS), "id") == [4]


def test_repair_backfills_late_rows_but_not_expired_rows(spark, lake, tmp_path):
    source = ParquetSource(
        spark, write_export(tmp_path / "in", prescriber_drug=map(claim, range(1, 6)))
    )
    store(lake, MONDAY, 1, 3)
    store(lake, TUESDAY, 2, 5)
    lake.expire(RAW_CLAIMS, WEDNESDAY)
    assert repair_late_rows(source, lake, RAW_CLAIMS, WEDNESDAY) == 1
    assert collect_sorted_column(lake.read(RAW_CLAIMS), "id") == [2, 4, 5]
    assert collect_sorted_column(
        compare_with_source(source, lake, RAW_CLAIMS), "status"
    ) == ["equal"]


def test_expire_reports_and_preserves_files_from_previous_run(spark, lake):
    store(lake, MONDAY, 1)
    store(lake, TUESDAY, 2)
    reopened_lake = reopen_lake(lake)
    reopened_lake.append(
        RAW_CLAIMS, create_df(spark, RAW_CLAIMS, [claim(7)]), MONDAY, files=1
    )
    store(reopened_lake, TUESDAY, 3)
    protected_files = files(lake, "day=4/*.parquet") | files(
        lake, "*.old/*/*/day=5/*.parquet"
    )
    assert reopened_lake.expire(RAW_CLAIMS, FRIDAY) == [MONDAY]
    assert files(lake) == protected_files and len(protected_files) == 3
    assert reopened_lake.largest_expired_id(RAW_CLAIMS) == 7


def test_expired_report_day_is_treated_as_missing(spark, lake):
    lake.replace_day(
        DRUG_REPORT, create_df(spark, DRUG_REPORT, [{"drug": "generic"}]), MONDAY
    )
    for day in (TUESDAY, WEDNESDAY):
        lake.replace_day(DRUG_REPORT, create_df(spark, DRUG_REPORT, []), day)
    lake.expire(DRUG_REPORT, THURSDAY)
    existing_days = [
        day for day in (MONDAY, TUESDAY, WEDNESDAY) if lake.has_day(DRUG_REPORT, day)
    ]
    assert existing_days == [WEDNESDAY]


@pytest.mark.parametrize("n_moves", range(5))
def test_interrupted_cleanup_preserves_high_water_mark(lake, monkeypatch, n_moves):
    store(lake, MONDAY, 9)
    store(lake, TUESDAY, 4)
    rename = FileSystem.rename
    allowed_renames = iter(range(n_moves))

    def rename_or_fail(self, source, target):
        if next(allowed_renames, None) is None:
            raise ConnectionError("storage lost")
        rename(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystem, "rename", rename_or_fail)
        lake.expire(RAW_CLAIMS, WEDNESDAY)
    assert reopen_lake(lake).largest_id(RAW_CLAIMS) == 9

    lake.expire(RAW_CLAIMS, WEDNESDAY)
    assert lake.days(RAW_CLAIMS) == [TUESDAY] and len(files(lake)) == 1
    assert lake.largest_id(RAW_CLAIMS) == 9


def test_expire_is_noop_without_retention_policy(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    store(lake, MONDAY, 1)
    assert lake.expire(RAW_CLAIMS, date.max) == [] and lake.days(RAW_CLAIMS) == [MONDAY]


@pytest.mark.parametrize(
    "retention", [{RAW_CLAIMS: 0}, {replace(RAW_CLAIMS, dated=False): 3}]
)
def test_retention_requires_positive_days_and_date_partitioned_table(
    spark, tmp_path, retention
):
    with pytest.raises(ValueError):
        Lake(spark, str(tmp_path), retention=retention)
