"""Entry points that run the merge and history queries on a directory of source exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonelake.changes import corrections, prescribers, report
from zonelake.functions import known_on
from zonelake.plans.cleanse import clean_drugs
from zonelake.plans.replay import RUN_DATE, replay_runs
from zonelake.sources.lake import Lake
from zonelake.sources.source import ParquetSource, read_tables
from zonelake.tables import RAW_CHANGES, RAW_CLAIMS, RAW_DRUG, RAW_PRESCRIBER


def prescriber_upsert(
    spark: SparkSession, source_dir: str, last_run: date = RUN_DATE, n_runs: int = 3
) -> DataFrame:
    """Upsert each week's new listings into the current prescribers and return the stored table."""
    lake, prev_date = Lake.scratch(spark), None
    for run_date, source in replay_runs(
        ParquetSource(spark, source_dir), last_run, n_runs
    ):
        batch = source.read(RAW_PRESCRIBER)
        prescribers.merge_listings(
            lake, batch.where(~known_on(prev_date)) if prev_date else batch
        )
        prev_date = run_date
    return lake.read(prescribers.CURRENT_PRESCRIBERS)


def prescriber_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each prescriber's type and location."""
    return prescribers.listing_history(*read_tables(spark, source_dir, RAW_PRESCRIBER))


def claims_as_of_prescriber(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each claim with its prescriber's type and location as of insertion time."""
    tables = read_tables(spark, source_dir, RAW_CLAIMS, RAW_PRESCRIBER)
    return prescribers.claims_with_listing(*tables)


def claims_apply_changes(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store the claims, apply all updates and deletes, and return the merged claims."""
    raw_claims, changes = read_tables(spark, source_dir, RAW_CLAIMS, RAW_CHANGES)
    lake = Lake.scratch(spark)
    corrections.store_claims(lake, raw_claims, run_date)
    corrections.merge_changes(lake, changes)
    return corrections.read_merged_claims(lake)


def drug_report_merge_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initialize the drug report, merge all changes into it, and return the stored report."""
    tables = (RAW_CLAIMS, RAW_DRUG, RAW_CHANGES)
    raw_claims, raw_drug, changes = read_tables(spark, source_dir, *tables)
    lake = Lake.scratch(spark)
    drugs = clean_drugs(raw_drug)
    report.initialize_report(lake, raw_claims, drugs)
    report.merge_into_report(lake, changes, raw_claims, drugs)
    return lake.read(report.CORRECTED_REPORT)
