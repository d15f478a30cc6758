"""Star schema for the dashboards: a claims fact table with product and prescriber dimensions.

Surrogate keys never change, so extracts and filters stay valid across loads. Dimensions are loaded
before facts to preserve referential integrity.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.concurrency import run_concurrently
from zonelake.operators.hot_keys import KeyCounts
from zonelake.operators.id_ranges import IdRanges
from zonelake.operators.lookup import Lookup, join_null_safe
from zonelake.operators.ordered import add_row_index
from zonelake.plans.cleanse import clean_claims, clean_drugs, get_current_prescribers
from zonelake.sources.lake import Lake
from zonelake.tables import (
    BIGINT,
    CURATED,
    INT,
    MONEY,
    PRODUCT_KEY,
    TEXT,
    Table,
    build_schema,
)
from zonelake.workspace import save

PRODUCTS = Table(
    CURATED,
    "dim_product",
    build_schema(product_key=BIGINT, drug_brand_name=TEXT, drug=TEXT, drug_type=TEXT),
    key=("product_key",),
    dated=False,
)
PRESCRIBERS = Table(
    CURATED,
    "dim_prescriber",
    build_schema(
        prescriber_key=BIGINT, presc_id=BIGINT, presc_city=TEXT, prscrbr_state_code=TEXT
    ),
    key=("prescriber_key",),
    dated=False,
)
CLAIM_FACTS = Table(
    CURATED,
    "fact_claim",
    build_schema(
        id=BIGINT,
        product_key=BIGINT,
        prescriber_key=BIGINT,
        total_claims=INT,
        total_drug_cost=MONEY,
    ),
    key=("id",),
    dated=False,
)


def load_star_increment(
    lake: Lake, raw_claims: DataFrame, raw_drug: DataFrame, raw_prescriber: DataFrame
) -> int:
    """Append a claim batch's new dimension members and facts, and return the number of new facts.

    New members take their attributes from their latest listing, or nulls if they have none. A
    single scan of the batch finds both dimensions' members, their hot keys, and the claim id range.
    """
    claims = clean_claims(raw_claims, "id")
    listings = get_current_prescribers(raw_prescriber)
    bound_aggs = F.min("id").alias("first_id"), F.max("id").alias("last_id")
    counts = KeyCounts(claims, [PRODUCT_KEY, ["presc_id"]], *bound_aggs)
    products, prescribers = run_concurrently(
        lake.spark,
        partial(
            _keys,
            lake,
            PRODUCTS,
            PRODUCT_KEY,
            counts.by(PRODUCT_KEY),
            clean_drugs(raw_drug),
        ),
        partial(
            _keys, lake, PRESCRIBERS, ["presc_id"], counts.by(["presc_id"]), listings
        ),
    )
    facts = claims
    existing_ids = lake.read(CLAIM_FACTS).select("id")
    if not existing_ids.isEmpty():
        bounds = counts.by(PRODUCT_KEY).agg(F.min("first_id"), F.max("last_id")).first()
        range_filter = IdRanges(claims, "id", span=bounds).cover("id")
        facts = Lookup(existing_ids.where(range_filter), ["id"]).join_few(
            claims, "anti"
        )
    for dimension in (products, prescribers):
        facts = dimension.join(facts, "inner", identity=["id"], counts=counts)
    return lake.append(CLAIM_FACTS, facts.select(CLAIM_FACTS.columns))


def read_denormalized_facts(lake: Lake) -> DataFrame:
    """Return all stored facts joined to their product and prescriber attributes."""
    facts = lake.read(CLAIM_FACTS)
    attribute_columns = []
    counts = KeyCounts(facts, [PRODUCTS.key, PRESCRIBERS.key])
    for dimension in (PRODUCTS, PRESCRIBERS):
        lookup = Lookup(lake.read(dimension), dimension.key)
        facts = lookup.join(facts, "inner", identity=["id"], counts=counts)
        attribute_columns += dimension.columns[1:]
    return facts.select(
        *CLAIM_FACTS.columns[:3], *attribute_columns, *CLAIM_FACTS.columns[3:]
    )


def _keys(
    lake: Lake,
    dimension: Table,
    member: Sequence[str],
    batch_keys: DataFrame,
    listings: DataFrame,
) -> Lookup:
    """Append new dimension members and return a surrogate key lookup for the whole dimension.

    New surrogate keys continue from the stored maximum. ``member`` lists the natural key columns,
    and ``batch_keys`` has one row per natural key in the batch.
    """
    (key,), existing = dimension.key, lake.read(dimension)
    max_key = existing.agg(F.zeroifnull(F.max(key))).first()[0]
    new_members = save(
        join_null_safe(batch_keys.select(*member), existing, member, "anti")
    )
    keyed = add_row_index(new_members, member, key).withColumn(
        key, F.col(key) + max_key + 1
    )
    lake.append(
        dimension, keyed.join(listings, list(member), "left").select(dimension.columns)
    )
    return Lookup(lake.read(dimension).select(key, *member), member, null_safe=True)
