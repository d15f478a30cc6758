"""Approximate distinct prescriber counts per drug for any period, without rescanning claims.

Daily distinct counts are not additive, but daily HyperLogLog sketches can be merged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions import folder_date, row_count, stamp
from zonelake.plans.cleanse import clean_claims
from zonelake.sources.lake import Lake
from zonelake.tables import (
    BIGINT,
    BINARY,
    CURATED,
    DATE_COLUMNS,
    TEXT,
    Table,
    build_schema,
)

# 2^14 registers: at most 16 KB per sketch, for a standard error below 1%.
SKETCH_BITS = 14

DAILY_REACH = Table(
    CURATED,
    "drug_reach",
    build_schema(drug=TEXT, n_rows=BIGINT, sketch=BINARY),
    key=("drug",),
)


def store_daily_reach(lake: Lake, raw_claims: DataFrame) -> int:
    """Write a row count and a prescriber sketch per drug and day.

    ``raw_claims`` must contain complete days, because each day's partition is overwritten.
    """
    daily_sketches = (
        stamp(clean_claims(raw_claims, "inserted_at"), "inserted_at")
        .where(F.col("drug").isNotNull())
        .groupBy("drug", *DATE_COLUMNS)
        .agg(
            row_count().alias("n_rows"),
            F.hll_sketch_agg("presc_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return lake.replace_days(DAILY_REACH, daily_sketches)


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct prescribers per drug and period.

    ``period`` is either a month or 'all' for the overall total.
    """
    periods = F.array(F.date_format(folder_date(), "yyyy-MM"), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("drug", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_prescribers"),
        )
    )
