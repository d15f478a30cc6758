"""Raw rows to cleansed rows. Text is never trimmed or re-cased, so reports match the source.

These are functions of DataFrames, batch or streaming, and touch neither storage nor the clock.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions import drug_type, full_name, is_flagged, prescriber_type
from zonelake.operators.latest import get_latest_rows
from zonelake.tables import (
    CLEANSED,
    CLEANSED_CLAIMS,
    PRODUCT_KEY,
    TEXT,
    Table,
    build_schema,
)

ALL_CLAIMS = Table(
    CLEANSED,
    "claims_all_layouts",
    build_schema(build_schema(layout=TEXT), CLEANSED_CLAIMS.schema),
)

# Where each release of the claims keeps the parts of a cleansed claim row.
CURRENT_LAYOUT = {
    "presc_id": "prscrbr_npi",
    "presc_state_code": "prscrbr_state_abrvtn",
    "presc_specialty": "prscrbr_type",
    "drug_brand_name": "brnd_name",
    "drug": "gnrc_name",
    "total_claims": "tot_clms",
    "total_drug_cost": "tot_drug_cst",
}
CURRENT_NAME_COLUMNS = ("prscrbr_first_name", "prscrbr_last_org_name")
LEGACY_LAYOUT = {
    "presc_id": "npi",
    "presc_state_code": "nppes_provider_state",
    "presc_specialty": "specialty_description",
    "drug_brand_name": "drug_name",
    "drug": "generic_name",
    "total_claims": "total_claim_count",
    "total_drug_cost": "total_drug_cost",
}
LEGACY_NAME_COLUMNS = ("nppes_provider_first_name", "nppes_provider_last_org_name")

# The street, city and state of a prescriber listing.
ADDRESS_COLUMNS = ("prscrbr_st1", "prscrbr_city", "prscrbr_state_abrvtn")

# The drug classes that a listing can be flagged for, and their flag columns.
DRUG_CLASSES = {
    "antibiotic": "antbtc_drug_flag",
    "opioid": "opioid_drug_flag",
    "antipsychotic": "antpsyct_drug_flag",
}


def select_claim_columns(raw_claims: DataFrame, *keep: str) -> DataFrame:
    """Every claim row in the cleansed columns, after the raw columns named in ``keep``."""
    return _normalize_layout(raw_claims, CURRENT_LAYOUT, CURRENT_NAME_COLUMNS, keep)


def clean_claims(raw_claims: DataFrame, *keep: str) -> DataFrame:
    """:func:`claim_columns` of the rows that have a specialty. An empty one counts."""
    return _drop_null_specialty(select_claim_columns(raw_claims, *keep))


def get_priced_claims(raw_claims: DataFrame, *keep: str) -> DataFrame:
    """The cleansed rows that yield a price: a fully named product, claims and cost above zero."""
    has_amounts = (F.col("total_claims") > 0) & (F.col("total_drug_cost") > 0)
    return filter_named_products(clean_claims(raw_claims, *keep)).where(has_amounts)


def filter_named_products(frame: DataFrame) -> DataFrame:
    """The rows that have both a brand name and a generic name."""
    return frame.where(F.col("drug_brand_name").isNotNull() & F.col("drug").isNotNull())


def clean_all_layouts(raw_claims: DataFrame, raw_detail: DataFrame) -> DataFrame:
    """The current claims and the earlier release, cleansed alike and told apart by ``layout``."""
    current = clean_claims(raw_claims).select(F.lit("current").alias("layout"), "*")
    earlier = _drop_null_specialty(
        _normalize_layout(raw_detail, LEGACY_LAYOUT, LEGACY_NAME_COLUMNS, keep=())
    )
    return current.unionByName(earlier.withColumn("layout", F.lit("earlier")))


def get_drug_listings(raw_drug: DataFrame, *keep: str) -> DataFrame:
    """Every listing as its product, its ``listing_id`` and one ``is_<class>`` flag per class."""
    return raw_drug.select(
        *keep,
        *(F.col(CURRENT_LAYOUT[name]).alias(name) for name in PRODUCT_KEY),
        F.col("id").alias("listing_id"),
        *(is_flagged(flag).alias(f"is_{name}") for name, flag in DRUG_CLASSES.items()),
    )


def build_drug_catalog(raw_drug: DataFrame) -> DataFrame:
    """One of :func:`drug_listings` per product. Where they disagree, the highest id decides."""
    return get_latest_rows(get_drug_listings(raw_drug), PRODUCT_KEY, ["listing_id"])


def clean_drugs(raw_drug: DataFrame, *keep: str) -> DataFrame:
    """One row per product with its antibiotic label, and the catalog columns named in ``keep``.

    The label is made after the aggregation, which can then hash a boolean instead of sorting text.
    """
    label = drug_type(F.col("is_antibiotic")).alias("drug_type")
    return build_drug_catalog(raw_drug).select(*PRODUCT_KEY, *keep, label)


def clean_prescribers(raw_prescriber: DataFrame, *keep: str) -> DataFrame:
    """Every listing's number, entity type and place, after the raw columns named in ``keep``."""
    cleansed = {
        "presc_id": F.col("prscrbr_npi"),
        "presc_type": prescriber_type("prscrbr_ent_cd"),
        "presc_city": F.col("prscrbr_city"),
        "prscrbr_state_code": F.col("prscrbr_state_abrvtn"),
    }
    return raw_prescriber.select(
        *keep, *(value.alias(name) for name, value in cleansed.items())
    )


def get_prescriber_listings(raw_prescriber: DataFrame, *keep: str) -> DataFrame:
    """:func:`clean_prescribers` with each row's ``listing_id``."""
    return clean_prescribers(raw_prescriber, "id", *keep).withColumnRenamed(
        "id", "listing_id"
    )


def get_current_prescribers(raw_prescriber: DataFrame, *keep: str) -> DataFrame:
    """One of :func:`prescriber_listings` per prescriber: that with the highest id."""
    return get_latest_rows(
        get_prescriber_listings(raw_prescriber, *keep), ["presc_id"], ["listing_id"]
    )


def _normalize_layout(
    raw: DataFrame,
    layout: dict[str, str],
    names: tuple[str, str],
    keep: tuple[str, ...],
) -> DataFrame:
    selected = raw.select(*keep, *layout.values(), full_name(*names))
    return selected.toDF(*keep, *layout, "presc_fullname")


def _drop_null_specialty(claims: DataFrame) -> DataFrame:
    return claims.where(F.col("presc_specialty").isNotNull())
