from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    NOON,
    bag,
    make_change,
    claim,
    collect_sorted_column,
    drug,
    create_df,
    prescriber,
    settings,
)
from zonelake import Lake
from zonelake.changes import corrections, report
from zonelake.changes.prescribers import (
    CURRENT_PRESCRIBERS,
    listing_history,
    merge_listings,
)
from zonelake.plans.cleanse import clean_drugs
from zonelake.tables import RAW_CHANGES, RAW_CLAIMS, RAW_DRUG, RAW_PRESCRIBER

HOUR = timedelta(hours=1)


def test_late_arriving_listing_does_not_overwrite_newer_listing(spark, lake):
    newer_batch = [prescriber(5, prscrbr_city=None)]
    late_batch = [prescriber(2, prscrbr_city="Old"), prescriber(3, prscrbr_npi=2)]
    for batch in (newer_batch, late_batch, newer_batch, []):
        merge_listings(lake, create_df(spark, RAW_PRESCRIBER, batch))
    stored_df = lake.read(CURRENT_PRESCRIBERS).select(
        "presc_id", "listing_id", "presc_city"
    )
    assert bag(stored_df) == bag([(1, 5, None), (2, 3, "Town")])


def test_failed_merge_leaves_table_unchanged(spark, lake):
    batch_df = create_df(spark, RAW_PRESCRIBER, [prescriber(1)])
    merge_listings(lake, batch_df)
    failing_df = batch_df.repartition(1).withColumn(
        "id", F.raise_error("lost").cast("long")
    )
    with pytest.raises(Exception, match="lost"):
        merge_listings(lake, failing_df)
    assert collect_sorted_column(lake.read(CURRENT_PRESCRIBERS), "listing_id") == [1]


def test_reverting_to_earlier_values_creates_new_version(spark):
    cities = enumerate([None, None, "Port", None])
    rows = [
        prescriber(n, prscrbr_city=city, inserted_at=NOON + n * HOUR)
        for n, city in cities
    ]
    superseded_row = prescriber(-1, prscrbr_city="Never", inserted_at=NOON + HOUR)
    history_df = listing_history(
        create_df(spark, RAW_PRESCRIBER, [*rows, superseded_row])
    )
    assert bag(
        history_df.select("version", "presc_city", "valid_from", "valid_to")
    ) == bag(
        [
            (1, None, NOON, NOON + 2 * HOUR),
            (2, "Port", NOON + 2 * HOUR, NOON + 3 * HOUR),
            (3, None, NOON + 3 * HOUR, None),
        ]
    )


def list_data_files(lake):
    return {
        path
        for path in Path(lake.root).rglob("*.parquet")
        if "_writes" not in path.parts
    }


@pytest.mark.parametrize(
    "order", list(permutations(["claims", "earlier", "later"])), ids=str
)
def test_merged_claims_are_independent_of_arrival_order(spark, lake, order):
    batches = {
        "earlier": [
            make_change(1, 1, "D"),
            make_change(2, 2, tot_clms=5),
            make_change(3, 99, tot_clms=1),
        ],
        "later": [
            make_change(4, 1, tot_clms=None),
            make_change(0, 2, "D", changed_at=NOON + HOUR),
        ],
    }
    for batch_name in order:
        if batch_name == "claims":
            claims_df = create_df(spark, RAW_CLAIMS, map(claim, [1, 2, 3]))
            corrections.store_claims(lake, claims_df, NOON.date())
        else:
            corrections.merge_changes(
                lake, create_df(spark, RAW_CHANGES, batches[batch_name] * 2)
            )
    merged_df = corrections.read_merged_claims(lake).select(
        "id", "tot_clms", "change_id"
    )
    assert bag(merged_df) == bag([(1, None, 4), (3, 10, None)])


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST])
def test_single_change_rewrites_one_file_and_replay_is_noop(spark, lake, joins):
    claims_df = create_df(spark, RAW_CLAIMS, map(claim, range(100))).coalesce(1)
    corrections.store_claims(lake, claims_df, NOON.date(), rows_per_file=10)
    files_before = list_data_files(lake)
    changes_df = create_df(spark, RAW_CHANGES, [make_change(1, 42, tot_clms=7)] * 2)
    with settings(spark, joins):
        assert corrections.merge_changes(lake, changes_df) == 1
        files_after = list_data_files(lake)
        assert corrections.merge_changes(lake, changes_df) == 0
    assert (len(files_before), len(files_before & files_after)) == (
        10,
        9,
    ) and list_data_files(lake) == files_after
    assert lake.read(RAW_CHANGES).count() == 1
    assert collect_sorted_column(corrections.read_merged_claims(lake), "tot_clms") == [
        7
    ] + 99 * [10]


def test_merge_rewrites_only_affected_partitions(spark, lake):
    for claim_id, day in ((1, NOON.date()), (2, date(2024, 1, 1))):
        corrections.store_claims(
            lake, create_df(spark, RAW_CLAIMS, [claim(claim_id)]), day
        )
    unaffected_files = bag(
        lake.data_files(corrections.CORRECTED_CLAIMS, date(2024, 1, 1))
    )
    changes_df = create_df(
        spark, RAW_CHANGES, [make_change(1, 1, "D"), make_change(2, 2, "X")]
    )
    assert [corrections.merge_changes(lake, changes_df) for _ in range(2)] == [1, 0]
    assert (
        bag(lake.data_files(corrections.CORRECTED_CLAIMS, date(2024, 1, 1)))
        == unaffected_files
    )
    assert collect_sorted_column(corrections.read_merged_claims(lake), "id") == [2]


def test_reloading_partition_does_not_restore_deleted_rows(spark, lake):
    claims_df = create_df(spark, RAW_CLAIMS, [claim(1), claim(2)])
    corrections.store_claims(lake, claims_df, NOON.date())
    corrections.merge_changes(
        lake, create_df(spark, RAW_CHANGES, [make_change(1, 2, "D")])
    )
    corrections.store_claims(lake, claims_df, NOON.date())
    assert collect_sorted_column(corrections.read_merged_claims(lake), "id") == [1]


def test_report_merges_are_incremental_and_idempotent(spark, lake):
    names = ["emptied", "deleted", "revived"]
    claims_df = create_df(
        spark, RAW_CLAIMS, [claim(n, gnrc_name=name) for n, name in enumerate(names)]
    )
    raw_drugs_df = create_df(
        spark, RAW_DRUG, [drug(n, gnrc_name=name) for n, name in enumerate(names)]
    )
    first_batch = [
        make_change(1, 0, tot_clms=4),
        make_change(2, 1, "D"),
        make_change(3, 2, "D"),
    ]
    second_batch = [make_change(4, 2, tot_drug_cst=Decimal("0.10"))]
    assert report.initialize_report(lake, claims_df, clean_drugs(raw_drugs_df)) == 3
    for batch, n_changed in (
        (first_batch, 3),
        (second_batch, 1),
        (first_batch, 0),
        (second_batch, 0),
    ):
        files_before = list_data_files(lake)
        changes_df = create_df(spark, RAW_CHANGES, batch)
        assert (
            report.merge_into_report(
                lake, changes_df, claims_df, clean_drugs(raw_drugs_df)
            )
            == n_changed
        )
        assert (list_data_files(lake) == files_before) == (n_changed == 0)
    report_df = lake.read(report.CORRECTED_REPORT).select(
        "drug", "total_claims", "total_cost"
    )
    assert bag(report_df) == bag(
        [("emptied", 4, None), ("revived", None, Decimal("0.10"))]
    )


@pytest.mark.parametrize(
    "fatal", [report.CORRECTED_REPORT, report.CORRECTED_TOTALS], ids=str
)
def test_retrying_failed_report_merge_applies_changes_exactly_once(
    spark, lake, monkeypatch, fatal
):
    claims_df = create_df(spark, RAW_CLAIMS, [claim(1), claim(2)])
    drugs_df = clean_drugs(create_df(spark, RAW_DRUG, [drug(1)]))
    changes_df = create_df(spark, RAW_CHANGES, [make_change(1, 1, tot_clms=3)])
    original_replace = Lake.replace

    def failing_replace(self, table, df):
        if table is fatal:
            raise ConnectionError
        return original_replace(self, table, df)

    report.initialize_report(lake, claims_df, drugs_df)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Lake, "replace", failing_replace)
        report.merge_into_report(lake, changes_df, claims_df, drugs_df)
    report.merge_into_report(lake, changes_df, claims_df, drugs_df)
    for table in (report.CORRECTED_REPORT, report.CORRECTED_TOTALS):
        assert collect_sorted_column(lake.read(table), "total_claims") == [13]
