"""Current prescriber records, SCD Type 2 history, and point-in-time lookups for claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.changes.upsert import upsert
from zonelake.operators.latest import get_latest_rows
from zonelake.operators.ordered import (
    OrderedGroups,
    as_of_join,
    next_value,
    previous_value,
    sum_before,
)
from zonelake.plans.cleanse import get_prescriber_listings
from zonelake.sources.lake import Lake
from zonelake.tables import BIGINT, CLEANSED, TEXT, Table, build_schema
from zonelake.workspace import checkpoint

TRACKED_COLUMNS = ("presc_type", "presc_city", "prscrbr_state_code")

CURRENT_PRESCRIBERS = Table(
    CLEANSED,
    "prescriber_current",
    build_schema(
        presc_id=BIGINT, listing_id=BIGINT, **dict.fromkeys(TRACKED_COLUMNS, TEXT)
    ),
    key=("presc_id",),
    dated=False,
)


def merge_listings(lake: Lake, raw_prescriber: DataFrame) -> int:
    """Upsert listings into the current prescribers, keeping the highest listing id for each."""
    return upsert(
        lake, CURRENT_PRESCRIBERS, get_prescriber_listings(raw_prescriber), "listing_id"
    )


def listing_history(raw_prescriber: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each prescriber's type and location.

    Consecutive unchanged listings share a version. The current version has a null ``valid_to``.
    """
    listings = _build_listing_timeline(raw_prescriber)
    timelines = OrderedGroups(listings, ["presc_id"], ["inserted_at"])
    tracked = F.struct(*TRACKED_COLUMNS)
    with_previous = timelines.scan(listings, before=previous_value(tracked))
    version_starts = with_previous.where(~tracked.eqNullSafe(F.col("before")))
    versions = timelines.scan(
        version_starts,
        n_earlier=sum_before(F.lit(1)),
        valid_to=next_value(F.col("inserted_at")),
    )
    return versions.select(
        "presc_id",
        (F.col("n_earlier") + 1).cast("int").alias("version"),
        *TRACKED_COLUMNS,
        F.col("inserted_at").alias("valid_from"),
        "valid_to",
    )


def claims_with_listing(raw_claims: DataFrame, raw_prescriber: DataFrame) -> DataFrame:
    """Return each claim id with its prescriber's listing as of insertion time, or nulls if none."""
    claims = raw_claims.select(
        "id", F.col("prscrbr_npi").alias("presc_id"), "inserted_at"
    )
    joined = as_of_join(
        claims,
        _build_listing_timeline(raw_prescriber),
        ["presc_id"],
        "inserted_at",
        "id",
    )
    return joined.select("id", "presc_id", "listing_id", *TRACKED_COLUMNS)


def _build_listing_timeline(raw_prescriber: DataFrame) -> DataFrame:
    """Deduplicate cleansed listings by prescriber and timestamp, keeping the highest listing id."""
    listings = get_prescriber_listings(raw_prescriber, "inserted_at")
    return checkpoint(
        get_latest_rows(listings, ["presc_id", "inserted_at"], ["listing_id"])
    )
