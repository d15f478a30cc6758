"""DataFrame transformations that build curated reports from cleansed data."""

from pyspark.sql import DataFrame

from zonelake.functions import totals
from zonelake.plans.cleanse import clean_claims, clean_drugs
from zonelake.tables import (
    BIGINT,
    CURATED,
    DRUG_REPORT,
    MONEY_TOTAL,
    PRESCRIBER_REPORT,
    PRODUCT_KEY,
    TEXT,
    Table,
    build_schema,
)

PRODUCT_TOTALS = Table(
    CURATED,
    "product_totals",
    build_schema(
        drug_brand_name=TEXT, drug=TEXT, total_claims=BIGINT, total_cost=MONEY_TOTAL
    ),
    key=PRODUCT_KEY,
)
REPORT_TO_DATE = Table(
    CURATED, "drug_report_to_date", DRUG_REPORT.schema, key=PRODUCT_KEY
)


def aggregate_product_totals(claims: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum cleansed claim counts and cost per product, including unlisted and null-named ones."""
    return claims.groupBy(*PRODUCT_KEY, *extra_keys).agg(
        *totals("total_claims", "total_drug_cost")
    )


def label_products(product_totals: DataFrame, drugs: DataFrame) -> DataFrame:
    """Join drug labels onto per-product totals, dropping unlisted products and null names."""
    return product_totals.join(drugs, list(PRODUCT_KEY)).select(DRUG_REPORT.columns)


def drug_report(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Return the claim count, cost and antibiotic label of each listed product that has claims.

    Aggregating first leaves one row per product on each side, so popular products cannot skew the
    join. The join also reuses the aggregation's shuffle.
    """
    return label_products(aggregate_product_totals(claims), drugs)


def build_drug_report_from_raw(raw_claims: DataFrame, raw_drug: DataFrame) -> DataFrame:
    """Cleanse the raw inputs and apply :func:`drug_report`."""
    return drug_report(clean_claims(raw_claims), clean_drugs(raw_drug))


def build_report_to_date(daily_totals: DataFrame, raw_drug: DataFrame) -> DataFrame:
    """Build the cumulative drug report from stored daily totals, without rescanning claims."""
    cumulative = daily_totals.groupBy(*PRODUCT_KEY).agg(
        *totals("total_claims", "total_cost")
    )
    return label_products(cumulative, clean_drugs(raw_drug))


def prescriber_report(raw_detail: DataFrame) -> DataFrame:
    """Select the 20 detail release columns unchanged, raising an error if any is missing."""
    PRESCRIBER_REPORT.check(raw_detail.schema, allow_extra=True)
    return raw_detail.select(PRESCRIBER_REPORT.columns)
