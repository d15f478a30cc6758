"""Entry points that run the data quality checks on a directory of source exports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from zonelake.concurrency import run_concurrently
from zonelake.plans.replay import RUN_DATE
from zonelake.plans.reports import build_drug_report_from_raw
from zonelake.quality import claims, detail, prescribers, products, sampling
from zonelake.sources.lake import Lake
from zonelake.sources.source import ParquetSource, read_tables
from zonelake.tables import (
    PRODUCT_KEY,
    RAW,
    RAW_CLAIMS,
    RAW_DETAIL,
    RAW_DRUG,
    RAW_PRESCRIBER,
)


def claims_quarantine(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write accepted and quarantined claims, and return the quarantined ids with their reasons."""
    lake = Lake.scratch(spark)
    claims.quarantine_claims(
        lake, *read_tables(spark, source_dir, RAW_CLAIMS, RAW_PRESCRIBER), run_date
    )
    return lake.read_day(claims.QUARANTINED_CLAIMS, run_date).select(
        "id", "prscrbr_npi", "reasons"
    )


def claims_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each claims column: null, blank and distinct counts, and maximum string length."""
    return claims.column_profile(*read_tables(spark, source_dir, RAW_CLAIMS))


def claims_deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove claim rows that duplicate another row under a new id."""
    return claims.deduplicate(*read_tables(spark, source_dir, RAW_CLAIMS))


def load_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare daily claim loads with the prior week to detect outages, backlogs and late rows."""
    return claims.load_drift(*read_tables(spark, source_dir, RAW_CLAIMS))


def audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of claim rows, stratified by state."""
    return sampling.audit_sample(*read_tables(spark, source_dir, RAW_CLAIMS))


def drug_report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile source claims and costs with the drug report, showing what each step drops."""
    return products.reconcile_report(
        *read_tables(spark, source_dir, RAW_CLAIMS, RAW_DRUG)
    )


def drug_report_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products that appear only in the claims or only in the drug listings."""
    return products.unmatched_products(
        *read_tables(spark, source_dir, RAW_CLAIMS, RAW_DRUG)
    )


def drug_name_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fuzzy-match names that differ in spelling, case or padding to listed products."""
    return products.match_product_names(
        *read_tables(spark, source_dir, RAW_CLAIMS, RAW_DRUG)
    )


def drug_report_respelt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the drug report with misspelt product names mapped to their matched products."""
    return products.respelt_report(
        *read_tables(spark, source_dir, RAW_CLAIMS, RAW_DRUG)
    )


def drug_flag_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products whose listings have conflicting antibiotic flags."""
    return products.flag_conflicts(*read_tables(spark, source_dir, RAW_DRUG))


def detail_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count detail rows per state that disclose a small count or are internally inconsistent."""
    return detail.rule_violations(*read_tables(spark, source_dir, RAW_DETAIL))


def prescriber_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each prescriber's claim rows against their latest listing."""
    tables = read_tables(spark, source_dir, RAW_CLAIMS, RAW_PRESCRIBER)
    return prescribers.listing_consistency(*tables)


def prescriber_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of prescriber NPIs that may belong to the same person."""
    return prescribers.duplicate_candidates(
        *read_tables(spark, source_dir, RAW_PRESCRIBER)
    )
