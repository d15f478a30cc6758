"""Prescriber summaries, peer comparisons and practice networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions import folded_or_null, row_count, totals
from zonelake.operators.components import COMPONENT, connected_components
from zonelake.operators.lookup import Lookup
from zonelake.operators.neighbours import find_nearest_sets
from zonelake.operators.selection import OrderStatistic, quantile_rank
from zonelake.plans.cleanse import (
    ADDRESS_COLUMNS,
    clean_claims,
    get_current_prescribers,
    build_drug_catalog,
)
from zonelake.tables import PRODUCT_KEY
from zonelake.workspace import checkpoint


def summary(raw_claims: DataFrame, raw_prescriber: DataFrame) -> DataFrame:
    """Summarize each prescriber in either input: latest type and location, totals and top drug."""
    is_rankable = F.col("drug").isNotNull() & F.col("total_claims").isNotNull()
    top_drug = F.min(F.when(is_rankable, F.struct(-F.col("total_claims"), "drug")))[
        "drug"
    ]
    prescriber_totals = (
        clean_claims(raw_claims)
        .groupBy("presc_id", "drug")
        .agg(row_count().alias("n_rows"), *totals("total_claims", "total_drug_cost"))
        .groupBy("presc_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("drug").alias("n_drugs"),
            *totals("total_claims", "total_cost"),
            top_drug.alias("top_drug"),
        )
    )
    current_prescribers = get_current_prescribers(raw_prescriber).drop("listing_id")
    return current_prescribers.join(prescriber_totals, "presc_id", "full").fillna(
        0, ["n_rows", "n_drugs"]
    )


def high_prescribers(
    raw_claims: DataFrame, raw_drug: DataFrame, drug_class: str = "antibiotic"
) -> DataFrame:
    """Return the top decile of a drug class's prescribers in each specialty, including ties.

    ``n_peers`` is the number of prescribers of that class in the specialty, and ``threshold`` is
    the exact 90th percentile of their claim counts for the class.
    """
    class_flag_col = f"is_{drug_class}"
    class_claims_col = f"{drug_class}_claims"
    products = (
        build_drug_catalog(raw_drug)
        .where(class_flag_col)
        .select(*PRODUCT_KEY, class_flag_col)
    )
    prescriber_totals = checkpoint(
        Lookup(products, PRODUCT_KEY)
        .join(
            clean_claims(raw_claims, "id").where(F.col("total_claims") > 0),
            identity=["id"],
        )
        .groupBy("presc_specialty", "presc_id")
        .agg(
            F.sum(F.when(F.col(class_flag_col), F.col("total_claims"))).alias(
                class_claims_col
            ),
            F.sum("total_claims").alias("total_claims"),
        )
        .where(F.col(class_claims_col).isNotNull())
    )
    threshold = OrderStatistic(
        ["presc_specialty"], class_claims_col, quantile_rank(9, 10), ["presc_id"]
    )
    top_decile = threshold.filter(
        prescriber_totals, lambda claims, cutoff: claims >= cutoff
    )
    return top_decile.withColumnsRenamed({"n_rows": "n_peers", "cutoff": "threshold"})


def practice_networks(raw_prescriber: DataFrame) -> DataFrame:
    """Assign prescribers to networks: connected components of shared current or past addresses.

    Addresses are matched ignoring case and surrounding spaces, and incomplete addresses never
    match. ``network_id`` is the lowest prescriber id in the network.
    """
    addresses = raw_prescriber.select(
        F.col("prscrbr_npi").alias("presc_id"),
        *(folded_or_null(c).alias(c) for c in ADDRESS_COLUMNS),
    )
    members = checkpoint(connected_components(addresses, "presc_id", ADDRESS_COLUMNS))
    networks = members.groupBy(COMPONENT).agg(
        F.min("presc_id").alias("network_id"), row_count().alias("network_size")
    )
    return Lookup(networks, [COMPONENT]).join(members).drop(COMPONENT)


def similar_prescribers(raw_claims: DataFrame, n_peers: int = 5) -> DataFrame:
    """Find each prescriber's approximate nearest neighbours by set of prescribed generic names."""
    claims = clean_claims(raw_claims).where(F.col("drug").isNotNull())
    neighbours = find_nearest_sets(claims, "presc_id", "drug", n_peers)
    return neighbours.withColumnRenamed("peer", "peer_id")
