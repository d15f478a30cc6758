"""Reconcile the drug report with its source: dropped rows, unmatched names and flag conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import drug_type, folded, money_total, row_count, totals
from zonelake.functions.text import FLAG_CLEAR, FLAG_SET
from zonelake.operators.fuzzy import fuzzy_join
from zonelake.plans.cleanse import (
    select_claim_columns,
    clean_claims,
    clean_drugs,
    get_drug_listings,
    filter_named_products,
)
from zonelake.plans.reports import aggregate_product_totals
from zonelake.tables import PRODUCT_KEY
from zonelake.workspace import checkpoint

MAX_NAME_DISTANCE = 2


def reconcile_report(raw_claims: DataFrame, raw_drug: DataFrame) -> DataFrame:
    """Sum rows, claims and cost by ``outcome``: 'reported' or the first reason for exclusion."""
    claim_totals = (
        select_claim_columns(raw_claims)
        .groupBy(*PRODUCT_KEY, F.isnull("presc_specialty").alias("lacks_specialty"))
        .agg(row_count().alias("n_rows"), *totals("total_claims", "total_drug_cost"))
    )
    outcome = (
        F.when(F.col("lacks_specialty"), "no_specialty")
        .when(F.isnull("drug_brand_name") | F.isnull("drug"), "null_name")
        .when(F.isnull("n_listings"), "not_listed")
        .otherwise("reported")
    )
    return (
        claim_totals.join(_count_listings(raw_drug), list(PRODUCT_KEY), "left")
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("n_rows").alias("n_rows"), *totals("total_claims", "total_cost"))
    )


def unmatched_products(raw_claims: DataFrame, raw_drug: DataFrame) -> DataFrame:
    """Return products found on only one ``side``, claims or listings. Null names never match."""
    claim_totals = (
        clean_claims(raw_claims)
        .groupBy(*PRODUCT_KEY)
        .agg(row_count().alias("n_claimed"), *totals("total_claims", "total_drug_cost"))
    )
    return (
        claim_totals.join(_count_listings(raw_drug), list(PRODUCT_KEY), "full")
        .where(F.isnull("n_claimed") | F.isnull("n_listings"))
        .select(
            F.when(F.isnull("n_listings"), "claims_only")
            .otherwise("listed_only")
            .alias("side"),
            *PRODUCT_KEY,
            F.coalesce("n_claimed", "n_listings").alias("n_rows"),
            "total_claims",
            "total_cost",
        )
    )


def flag_conflicts(raw_drug: DataFrame) -> DataFrame:
    """Find products with conflicting antibiotic flags, noting if the latest is in the minority."""
    flag = F.col("antbtc_drug_flag")
    n_rows = F.col("n_rows")
    n_antibiotic = F.col("n_antibiotic")
    n_conflicting = F.when(F.col("is_antibiotic"), n_rows - n_antibiotic).otherwise(
        n_antibiotic
    )
    return (
        get_drug_listings(raw_drug, "antbtc_drug_flag")
        .groupBy(*PRODUCT_KEY)
        .agg(
            row_count().alias("n_rows"),
            F.count_if("is_antibiotic").alias("n_antibiotic"),
            F.count_if(flag.isNull() | ~flag.isin(FLAG_SET, FLAG_CLEAR)).alias(
                "n_odd_flags"
            ),
            F.max_by("is_antibiotic", "listing_id").alias("is_antibiotic"),
        )
        .where(n_antibiotic.between(1, n_rows - 1))
        .withColumn("drug_type", drug_type(F.col("is_antibiotic")))
        .withColumn("against_majority", 2 * n_conflicting > n_rows)
        .drop("is_antibiotic")
    )


def match_product_names(
    raw_claims: DataFrame, raw_drug: DataFrame, max_distance: int = MAX_NAME_DISTANCE
) -> DataFrame:
    """Fuzzy-match each unlisted claim product to the closest listed one within ``max_distance``.

    Levenshtein distance is summed over both names, ignoring case and leading or trailing spaces.
    Ties are broken by listing count (descending), then by name.
    """
    # The edit distance between concatenated names never exceeds the sum of the per-name distances,
    # so joining on the concatenation misses no matches.
    match_key = F.concat_ws("|", *map(folded, PRODUCT_KEY)).alias("spelling")
    claim_products = select_claim_columns(raw_claims).select(*PRODUCT_KEY)
    combined = claim_products.unionByName(
        get_drug_listings(raw_drug), allowMissingColumns=True
    )
    products = checkpoint(
        filter_named_products(combined)
        .groupBy(*PRODUCT_KEY)
        .agg(F.count("listing_id").alias("n_listings"), match_key)
    )
    unlisted = products.where("n_listings = 0")
    listed = products.where("n_listings > 0")

    def edit_distance(column: str) -> Column:
        return F.levenshtein(folded(f"left.{column}"), folded(f"right.{column}"))

    candidate = F.struct(
        sum(map(edit_distance, PRODUCT_KEY)).alias("distance"),
        -F.col("right.n_listings"),
        F.col("right.drug_brand_name").alias("matched_brand_name"),
        F.col("right.drug").alias("matched_drug"),
    )
    best_matches = (
        fuzzy_join(unlisted, listed, "spelling", max_distance)
        .groupBy(*(F.col(f"left.{name}").alias(name) for name in PRODUCT_KEY))
        .agg(F.min(candidate).alias("best"))
        .where(F.col("best.distance") <= max_distance)
    )
    return unlisted.join(best_matches, list(PRODUCT_KEY), "left").select(
        *PRODUCT_KEY, "best.matched_brand_name", "best.matched_drug", "best.distance"
    )


def respelt_report(raw_claims: DataFrame, raw_drug: DataFrame) -> DataFrame:
    """Build the drug report, attributing claims for unlisted names to their closest fuzzy match.

    ``n_respelt`` counts the name variants merged into a product; ``respelt_cost`` is their cost.
    """
    is_fuzzy_match = F.col("distance").isNotNull()
    return (
        aggregate_product_totals(clean_claims(raw_claims))
        .join(match_product_names(raw_claims, raw_drug), list(PRODUCT_KEY), "left")
        .groupBy(
            F.coalesce("matched_brand_name", "drug_brand_name").alias(
                "drug_brand_name"
            ),
            F.coalesce("matched_drug", "drug").alias("drug"),
        )
        .agg(
            *totals("total_claims", "total_cost"),
            F.count_if(is_fuzzy_match).alias("n_respelt"),
            money_total(F.when(is_fuzzy_match, F.col("total_cost"))).alias(
                "respelt_cost"
            ),
        )
        .join(clean_drugs(raw_drug), list(PRODUCT_KEY))
    )


def _count_listings(raw_drug: DataFrame) -> DataFrame:
    return (
        get_drug_listings(raw_drug)
        .groupBy(*PRODUCT_KEY)
        .agg(row_count().alias("n_listings"))
    )
