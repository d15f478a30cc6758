"""Tests for merging correction batches that are too large to broadcast."""

from datetime import timedelta

import pytest

from tests.support import (
    NO_BROADCAST,
    NOON,
    bag,
    make_change,
    claim,
    create_df,
    get_physical_plan,
    settings,
)
from zonelake import Lake
from zonelake.changes.corrections import (
    CORRECTED_CLAIMS,
    log_changes,
    merge_changes,
    store_claims,
)
from zonelake.tables import RAW_CHANGES, RAW_CLAIMS


@pytest.fixture(autouse=True)
def large_batches(spark):
    with settings(spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def store(lake, claims, **write_options):
    store_claims(
        lake,
        create_df(lake.spark, RAW_CLAIMS, claims).coalesce(1),
        NOON.date(),
        **write_options,
    )


def merge(lake, changes):
    return merge_changes(lake, create_df(lake.spark, RAW_CHANGES, changes))


def read_corrected_claims(lake, *columns):
    return bag(lake.read(CORRECTED_CLAIMS).select("id", *columns))


def test_rewrite_scans_target_file_once(lake, monkeypatch):
    plans, replace_files = [], Lake.replace_files

    def spy_replace_files(self, table, df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return replace_files(self, table, df, *args, **kwargs)

    monkeypatch.setattr(Lake, "replace_files", spy_replace_files)
    store(lake, map(claim, range(3)))
    assert merge(lake, [make_change(1, 1, tot_clms=7)]) == 1
    assert read_corrected_claims(lake, "tot_clms") == bag([(0, 10), (1, 7), (2, 10)])
    assert [plan.count(lake.path(CORRECTED_CLAIMS)) for plan in plans] == [1]


def test_key_filter_false_positives_do_not_drop_or_duplicate_rows(lake, monkeypatch):
    # A single-word filter is saturated, so it matches every id.
    monkeypatch.setattr("zonelake.operators.key_filter.KEYS_PER_WORD", 10_000)
    ids = [None, *range(0, 798, 2)]
    changed_ids = [*range(100, 190, 2), *range(420, 500, 2)]
    unknown_ids = range(101, 500, 2)
    store(lake, map(claim, ids), rows_per_file=100)
    assert (
        merge(
            lake,
            [make_change(id, id, tot_clms=7) for id in (*changed_ids, *unknown_ids)],
        )
        == 2
    )
    assert read_corrected_claims(lake, "tot_clms") == bag(
        [(id, 7 if id in changed_ids else 10) for id in ids]
    )


def test_retry_merges_logged_but_unmerged_batch(spark, lake):
    store(lake, map(claim, range(2)))
    log_changes(lake, create_df(spark, RAW_CHANGES, [make_change(1, 1, "D")]))
    assert merge(lake, [make_change(1, 1, "D")]) == 1
    assert read_corrected_claims(lake, "is_deleted") == bag([(0, False), (1, True)])


def test_merge_handles_nulls_duplicate_ids_and_empty_batch(lake):
    store(
        lake,
        [claim(None), claim(1, brnd_name=None), claim(2), claim(2), claim(3), claim(3)],
    )
    assert merge(lake, []) == 0
    changes = [
        make_change(1, 1),
        make_change(2, 2, tot_clms=5),
        make_change(3, 3, None),
        make_change(4, None, "D"),
    ]
    assert merge(lake, 2 * changes) == 1
    # An id stored twice fans out: each copy joins to the change matched for both copies.
    assert read_corrected_claims(lake, "brnd_name", "tot_clms") == bag(
        [
            (None, "Brand", 10),
            (1, None, None),
            *4 * [(2, "Brand", 5)],
            *2 * [(3, "Brand", 10)],
        ]
    )
