"""Data quality checks for prescriber listings: consistency with claims and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import folded_or_null, row_count
from zonelake.operators.fuzzy import fuzzy_self_join
from zonelake.plans.cleanse import (
    ADDRESS_COLUMNS,
    select_claim_columns,
    get_current_prescribers,
)
from zonelake.workspace import checkpoint

MAX_NAME_DISTANCE = 2


def listing_consistency(raw_claims: DataFrame, raw_prescriber: DataFrame) -> DataFrame:
    """Count each prescriber's claim rows whose state or specialty differs from the latest listing.

    ``status`` is 'unlisted', 'differs' or 'ok'. A null on either side is not counted as a mismatch.
    """

    def count_mismatches(claim_col: str, listing_col: str) -> Column:
        return F.sum(
            F.when(F.col(claim_col) != F.col(listing_col), F.col("n")).otherwise(0)
        )

    claim_row_counts = (
        select_claim_columns(raw_claims)
        .groupBy("presc_id", "presc_state_code", "presc_specialty")
        .agg(row_count().alias("n"))
    )
    status = (
        F.when(F.isnull("listing_id"), "unlisted")
        .when(F.col("n_other_state") + F.col("n_other_specialty") > 0, "differs")
        .otherwise("ok")
    )
    return (
        claim_row_counts.join(
            get_current_prescribers(raw_prescriber, "prscrbr_type"), "presc_id", "left"
        )
        .groupBy("presc_id", "listing_id")
        .agg(
            F.sum("n").alias("n_rows"),
            count_mismatches("presc_state_code", "prscrbr_state_code").alias(
                "n_other_state"
            ),
            count_mismatches("presc_specialty", "prscrbr_type").alias(
                "n_other_specialty"
            ),
        )
        .withColumn("status", status)
    )


def duplicate_candidates(
    raw_prescriber: DataFrame, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """Return pairs of NPIs with the same address and names within ``max_distance`` edits.

    Matching uses each NPI's latest listing and ignores case and leading or trailing spaces. NPIs
    whose latest listing has an incomplete name or address are excluded.
    """
    first_col = "prscrbr_first_name"
    last_col = "prscrbr_last_org_name"
    name = F.concat(folded_or_null(first_col), F.lit(" "), folded_or_null(last_col))
    prescribers = checkpoint(
        get_current_prescribers(raw_prescriber, first_col, last_col, *ADDRESS_COLUMNS)
        .select(
            "presc_id",
            name.alias("name"),
            *(folded_or_null(c).alias(c) for c in ADDRESS_COLUMNS)
        )
        .dropna()
    )
    npi_cols = "left.presc_id", "right.presc_id"
    return fuzzy_self_join(
        prescribers, "presc_id", "name", max_distance, block=ADDRESS_COLUMNS
    ).select(
        F.least(*npi_cols).alias("presc_id_a"),
        F.greatest(*npi_cols).alias("presc_id_b"),
        "distance",
    )
