from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    bag,
    claim,
    collect_sorted_column,
    write_export,
    create_df,
    get_physical_plan,
)
from zonelake import ParquetSource
from zonelake.plans.repair import compare_with_source, get_ids_in_mismatched_ranges
from zonelake.tables import RAW_CLAIMS, RAW_DETAIL, RAW_DRUG

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


@pytest.fixture
def source_with(spark, tmp_path_factory):
    def create_source(ids):
        export_dir = tmp_path_factory.mktemp("source")
        return ParquetSource(
            spark, write_export(export_dir, prescriber_drug=map(claim, ids))
        )

    return create_source


def test_reconciliation_detects_missing_extra_and_modified_rows(spark, lake, tmp_path):
    lake_rows = [claim(-1), claim(0), claim(4), claim(8, prscrbr_first_name="Bo")]
    source_rows = [claim(-1), claim(0), claim(3), claim(8, prscrbr_last_org_name="Bo")]
    lake.append(RAW_CLAIMS, create_df(spark, RAW_CLAIMS, lake_rows), MONDAY)
    source = ParquetSource(
        spark, write_export(tmp_path / "source", prescriber_drug=source_rows)
    )
    assert bag(compare_with_source(source, lake, RAW_CLAIMS, range_bits=2)) == bag(
        [
            (-4, -1, 1, 1, "equal"),
            (0, 3, 2, 1, "rows_missing"),
            (4, 7, 0, 1, "rows_surplus"),
            (8, 11, 1, 1, "content_differs"),
        ]
    )


def test_reconciliation_with_missing_table_avoids_join(lake, source_with):
    ranges_df = compare_with_source(source_with([1, 2]), lake, RAW_CLAIMS)
    assert "Join" not in get_physical_plan(ranges_df)
    assert bag(ranges_df) == bag([(0, 4095, 2, 0, "rows_missing")])


def test_old_source_delete_does_not_flag_later_ranges_as_mismatched(spark):
    matching_ids = [i << 20 for i in range(1, 300)]
    source_df = create_df(spark, RAW_CLAIMS, map(claim, [1, *matching_ids, 300 << 20]))
    lake_df = create_df(spark, RAW_CLAIMS, map(claim, [-5, 1, 2, *matching_ids]))
    flagged_ids = [
        collect_sorted_column(df, "id")
        for df in get_ids_in_mismatched_ranges(source_df, lake_df)
    ]
    assert flagged_ids == [[1, 300 << 20], [1, 2]]
