"""Streaming jobs that reuse the batch transformations. Each starts and returns a query.

All sinks are idempotent: appends use the micro-batch's write id, merges compare versions, and
aggregates are overwritten rather than incremented. No job sets a watermark, because late data must
not be dropped. State holds one small row per product or per hour, not per claim.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonelake.changes.corrections import merge_changes
from zonelake.changes.upsert import upsert
from zonelake.functions import row_count, stamp, totals
from zonelake.plans.cleanse import clean_claims, clean_drugs
from zonelake.plans.reports import drug_report
from zonelake.sources.lake import Lake
from zonelake.streaming.feed import Feed
from zonelake.tables import (
    BIGINT,
    CLEANSED,
    CLEANSED_CLAIMS,
    CURATED,
    DRUG_REPORT,
    MONEY_TOTAL,
    PRODUCT_KEY,
    RAW_CHANGES,
    RAW_CLAIMS,
    RAW_DRUG,
    TEXT,
    TIMESTAMP,
    Table,
    build_schema,
)
from zonelake.workspace import save

LIVE_CLAIMS = Table(
    CLEANSED,
    "prescriber_drug_live",
    build_schema(build_schema(id=BIGINT), CLEANSED_CLAIMS.schema),
    key=("id",),
)
LIVE_DRUGS = Table(
    CLEANSED,
    "drug_live",
    build_schema(drug_brand_name=TEXT, drug=TEXT, listing_id=BIGINT, drug_type=TEXT),
    key=PRODUCT_KEY,
    dated=False,
)
LIVE_REPORT = Table(
    CURATED, "drug_report_live", DRUG_REPORT.schema, key=PRODUCT_KEY, dated=False
)
HOURLY_LOAD = Table(
    CURATED,
    "hourly_load",
    build_schema(
        window_start=TIMESTAMP,
        n_rows=BIGINT,
        n_no_specialty=BIGINT,
        n_no_product=BIGINT,
        max_id=BIGINT,
        total_claims=BIGINT,
        total_cost=MONEY_TOTAL,
    ),
    key=("window_start",),
    dated=False,
)


def cleanse_claims(feed: Feed, lake: Lake) -> StreamingQuery:
    """Cleanse incoming claims and append them exactly once, partitioned by insertion date."""
    cleansed_df = clean_claims(feed.read(RAW_CLAIMS), "id", "inserted_at")
    return feed.start(
        stamp(cleansed_df, "inserted_at").drop("inserted_at"),
        lambda batch_df, write_id: lake.append(
            LIVE_CLAIMS, batch_df, write_id=write_id
        ),
    )


def maintain_drug_catalog(feed: Feed, lake: Lake) -> StreamingQuery:
    """Upsert one row per product with its drug type, using the listing with the highest id.

    The target table stores each product's highest id, so the stream is stateless.
    """

    def upsert_batch(batch_df: DataFrame, _write_id: str) -> None:
        upsert(
            lake, LIVE_DRUGS, clean_drugs(batch_df, "listing_id"), version="listing_id"
        )

    return feed.start(feed.read(RAW_DRUG), upsert_batch)


def maintain_drug_report(feed: Feed, lake: Lake, drugs: DataFrame) -> StreamingQuery:
    """Maintain the cumulative drug report, enriched with a startup snapshot of ``drugs``."""
    drugs = save(drugs)
    return feed.start_totals(
        RAW_CLAIMS,
        lambda raw_claims: drug_report(clean_claims(raw_claims), drugs),
        partial(lake.replace, LIVE_REPORT),
    )


def monitor_load(feed: Feed, lake: Lake) -> StreamingQuery:
    """Track row counts, invalid row counts, max id and totals per hourly ``inserted_at`` window."""
    return feed.start_totals(
        RAW_CLAIMS, _aggregate_hourly_metrics, partial(lake.replace, HOURLY_LOAD)
    )


def apply_changes(feed: Feed, lake: Lake) -> StreamingQuery:
    """Merge each micro-batch of corrections into the affected claims files."""
    return feed.start(
        feed.read(RAW_CHANGES), lambda df, _write_id: merge_changes(lake, df)
    )


def _aggregate_hourly_metrics(raw_claims: DataFrame) -> DataFrame:
    return raw_claims.groupBy(
        F.window("inserted_at", "1 hour")["start"].alias("window_start")
    ).agg(
        row_count().alias("n_rows"),
        F.count_if(F.isnull("prscrbr_type")).alias("n_no_specialty"),
        F.count_if(F.isnull("brnd_name") | F.isnull("gnrc_name")).alias("n_no_product"),
        F.max("id").alias("max_id"),
        *totals("tot_clms", "tot_drug_cst"),
    )
