"""Streaming tests that fail the query right after a batch is written, forcing Spark to replay it."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    create_arrow_table,
    bag,
    make_change,
    claim,
    collect_sorted_column,
    drug,
    create_df,
    settings,
)
from zonelake.changes import corrections
from zonelake.plans.cleanse import clean_drugs
from zonelake.sources.lake import StagedWrite
from zonelake.streaming import jobs
from zonelake.streaming.feed import Feed
from zonelake.tables import RAW_CHANGES, RAW_CLAIMS, RAW_DRUG

LONG_AGO = datetime(2001, 1, 1, 0, 59, 59)


@pytest.fixture
def deliver(spark, lake, tmp_path, monkeypatch):
    """Return a helper that lands a file, fails a job after commit, then reruns it to completion."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    commit = StagedWrite.commit
    landing_dir.mkdir()
    feed = Feed(spark, str(landing_dir), str(tmp_path / "progress"), files_per_batch=1)

    def commit_then_fail(self, *args):
        commit(self, *args)
        raise ConnectionError("killed")

    def run_with_replay(job, table, rows):
        pq.write_table(
            create_arrow_table(table, rows), landing_dir / f"{next(file_ids)}.parquet"
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(StagedWrite, "commit", commit_then_fail)
            job(feed, lake).awaitTermination()
        job(feed, lake).awaitTermination()

    return run_with_replay


def test_claims_are_cleansed_exactly_once(lake, deliver):
    deliver(
        jobs.cleanse_claims,
        RAW_CLAIMS,
        [claim(5), claim(6), claim(7, prscrbr_type=None)],
    )
    deliver(jobs.cleanse_claims, RAW_CLAIMS, [claim(1, inserted_at=LONG_AGO), claim(8)])
    stored_df = lake.read(jobs.LIVE_CLAIMS).select("id", "year", "day")
    assert bag(stored_df) == bag(
        [(1, 2001, 1), (5, 2024, 7), (6, 2024, 7), (8, 2024, 7)]
    )


def test_second_stream_to_same_table_is_not_treated_as_replay(spark, lake, tmp_path):
    for stream_id in (1, 2):
        feed = Feed(
            spark,
            str(tmp_path / f"landing{stream_id}"),
            str(tmp_path / f"progress{stream_id}"),
        )
        create_df(spark, RAW_CLAIMS, [claim(stream_id)]).write.parquet(feed.landing)
        jobs.cleanse_claims(feed, lake).awaitTermination()
    assert collect_sorted_column(lake.read(jobs.LIVE_CLAIMS), "id") == [1, 2]


def test_running_stream_processes_raw_zone_appends(spark, lake, tmp_path):
    lake.append(RAW_CLAIMS, create_df(spark, RAW_CLAIMS, [claim(1)]), NOON.date())
    feed = Feed(
        spark, lake.path(RAW_CLAIMS), str(tmp_path / "progress"), interval="0 seconds"
    )
    query = jobs.cleanse_claims(feed, lake)
    try:
        query.processAllAvailable()
        lake.append(
            RAW_CLAIMS, create_df(spark, RAW_CLAIMS, [claim(2)]), LONG_AGO.date()
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_column(lake.read(jobs.LIVE_CLAIMS), "id") == [1, 2]


def test_report_is_updated_after_every_batch(spark, lake, deliver):
    drugs_df = clean_drugs(
        create_df(spark, RAW_DRUG, [drug(1), drug(2, gnrc_name="other")])
    )
    job = partial(jobs.maintain_drug_report, drugs=drugs_df)
    deliver(job, RAW_CLAIMS, [claim(1), claim(2, gnrc_name="other", tot_drug_cst=None)])
    assert collect_sorted_column(lake.read(jobs.LIVE_REPORT), "total_claims") == [
        10,
        10,
    ]
    deliver(job, RAW_CLAIMS, [claim(3, tot_clms=-4), claim(4, gnrc_name="unlisted")])
    report_df = lake.read(jobs.LIVE_REPORT).select("drug", "total_claims", "total_cost")
    assert bag(report_df) == bag([("generic", 6, Decimal("2.50")), ("other", 10, None)])


def test_restart_with_new_listings_relabels_aggregated_claims(spark, lake, deliver):
    listings = [drug(1), drug(2, antbtc_drug_flag="Y"), drug(3, gnrc_name="new")]
    batches = {
        1: [claim(1), claim(2, gnrc_name="new")],
        3: [claim(3, gnrc_name="unlisted")],
    }
    for n_listings, claims in batches.items():
        drugs_df = clean_drugs(create_df(spark, RAW_DRUG, listings[:n_listings]))
        deliver(partial(jobs.maintain_drug_report, drugs=drugs_df), RAW_CLAIMS, claims)
    report_df = lake.read(jobs.LIVE_REPORT).select("drug", "total_claims", "drug_type")
    assert bag(report_df) == bag(
        [("generic", 10, "Antibiotic"), ("new", 10, "Non-antibiotic")]
    )


def test_report_is_empty_without_drug_listings(spark, lake, deliver):
    job = partial(
        jobs.maintain_drug_report, drugs=clean_drugs(create_df(spark, RAW_DRUG, []))
    )
    for claim_id in (1, 2):
        deliver(job, RAW_CLAIMS, [claim(claim_id)])
    assert lake.read(jobs.LIVE_REPORT).isEmpty()


def test_late_arriving_lower_id_does_not_overwrite_label(lake, deliver):
    job = jobs.maintain_drug_catalog
    deliver(job, RAW_DRUG, [drug(5, antbtc_drug_flag="Y"), drug(6, brnd_name=None)])
    deliver(job, RAW_DRUG, [drug(2), drug(7, brnd_name=None, antbtc_drug_flag="Y")])
    assert bag(lake.read(jobs.LIVE_DRUGS)) == bag(
        [("Brand", "generic", 5, "Antibiotic"), (None, "generic", 7, "Antibiotic")]
    )


def test_hourly_totals_use_event_time_regardless_of_lateness_or_time_zone(
    spark, lake, deliver
):
    dst_gap_hour = datetime(2024, 3, 10, 2)
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        first_batch = [
            claim(1, inserted_at=LONG_AGO),
            claim(9, inserted_at=dst_gap_hour),
        ]
        deliver(jobs.monitor_load, RAW_CLAIMS, first_batch)
        late_claim = claim(2, inserted_at=LONG_AGO, prscrbr_type=None, gnrc_name=None)
        deliver(jobs.monitor_load, RAW_CLAIMS, [late_claim])
    assert bag(lake.read(jobs.HOURLY_LOAD).drop("total_cost")) == bag(
        [(datetime(2001, 1, 1), 2, 1, 1, 2, 20), (dst_gap_hour, 1, 0, 0, 9, 10)]
    )


def test_stateful_query_uses_isolated_session_and_shuffle_partitions(
    spark, lake, tmp_path
):
    feed = Feed(
        spark, str(tmp_path / "landing"), str(tmp_path / "progress"), state_partitions=3
    )
    create_df(spark, RAW_CLAIMS, [claim(1)]).write.parquet(feed.landing)
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        query = jobs.monitor_load(feed, lake)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
        assert not spark.streams.active
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3


def test_stale_update_does_not_restore_deleted_row(spark, lake, deliver):
    corrections.store_claims(
        lake, create_df(spark, RAW_CLAIMS, [claim(1), claim(2)]), NOON.date()
    )
    deletion = make_change(1, 1, "D")
    deliver(jobs.apply_changes, RAW_CHANGES, [deletion])
    assert collect_sorted_column(corrections.read_merged_claims(lake), "id") == [2]
    stale_update = make_change(2, 1, tot_clms=3, changed_at=NOON - timedelta(days=8))
    deliver(
        jobs.apply_changes,
        RAW_CHANGES,
        [stale_update, deletion, make_change(3, 99), make_change(4, 2, "X")],
    )
    assert collect_sorted_column(corrections.read_merged_claims(lake), "id") == [2]
    assert bag(corrections.read_corrected_rows(lake)) == bag(
        [(1, 1, NOON, True, None, None, 2)]
    )


def test_each_batch_rewrites_data_files_and_replay_is_noop(
    spark, lake, deliver, tmp_path
):
    corrections.store_claims(
        lake, create_df(spark, RAW_CLAIMS, [claim(1), claim(2)]), NOON.date()
    )

    def read_stored_rows():
        df = spark.read.parquet(lake.path(corrections.CORRECTED_CLAIMS))
        return bag(df.select("id", "tot_clms", "is_deleted"))

    deliver(jobs.apply_changes, RAW_CHANGES, [make_change(1, 1, tot_clms=3)])
    assert read_stored_rows() == bag([(1, 3, False), (2, 10, False)])
    deliver(jobs.apply_changes, RAW_CHANGES, [make_change(2, 2, "D")])
    assert read_stored_rows() == bag([(1, 3, False), (2, None, True)])

    tables = corrections.CORRECTED_CLAIMS, RAW_CHANGES
    files_before = [bag(lake.data_files(table)) for table in tables]
    replay_feed = Feed(
        spark, str(tmp_path / "landing"), str(tmp_path / "lost progress")
    )
    jobs.apply_changes(replay_feed, lake).awaitTermination()
    assert [bag(lake.data_files(table)) for table in tables] == files_before
