"""Spending and utilization reports by product and generic name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import drug_type, folded, money_total, row_count, totals
from zonelake.operators.components import COMPONENT, connected_components
from zonelake.operators.cooccurrence import find_frequent_pairs
from zonelake.operators.lookup import Lookup, cross_join_single_row
from zonelake.operators.ordered import OrderedGroups, sum_before
from zonelake.plans.cleanse import (
    clean_all_layouts,
    clean_claims,
    build_drug_catalog,
    filter_named_products,
)
from zonelake.plans.reports import build_drug_report_from_raw, aggregate_product_totals
from zonelake.tables import DRUG_REPORT, PRODUCT_KEY
from zonelake.workspace import checkpoint, save

LAYOUTS = ("earlier", "current")
MIN_SHARED_PRESCRIBERS = 20

# The earlier release suppresses counts of 1 to 10 and flags which age group fell in that range.
SUPPRESSED_RANGE = (1, 10)
SENIORS_SUPPRESSED = "*"
OTHERS_SUPPRESSED = "#"


def dashboard_cube(raw_claims: DataFrame, raw_drug: DataFrame) -> DataFrame:
    """Build a cube of distinct prescribers, claims and cost over the drug report's claim rows.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for the antibiotic label, 2 for
    state and 1 for specialty. Rows are pre-aggregated and repartitioned by prescriber before being
    exploded to each level, so the exploded rows are aggregated within their partition. Spark's
    built-in ``cube`` would shuffle them all.
    """
    dimensions = ("drug_type", "presc_state_code", "presc_specialty")
    catalog = Lookup(
        build_drug_catalog(raw_drug).select(*PRODUCT_KEY, "is_antibiotic"), PRODUCT_KEY
    )
    rollup_cols = {
        name: F.expr(f"if(getbit(rollup_level, {bit}) = 0, {name}, NULL)")
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        catalog.join(clean_claims(raw_claims, "id"), "inner", ["id"])
        .withColumn("drug_type", drug_type(F.col("is_antibiotic")))
        .groupBy(*dimensions, "presc_id")
        .agg(*totals("total_claims", "total_drug_cost"))
        .repartition("presc_id")
        .withColumn("rollup_level", F.explode(F.lit(list(range(2 ** len(dimensions))))))
        .withColumns(rollup_cols)
        .groupBy("rollup_level", *dimensions)
        .agg(
            F.count_distinct("presc_id").alias("n_prescribers"),
            *totals("total_claims", "total_cost"),
        )
    )


def cost_pareto(raw_claims: DataFrame, raw_drug: DataFrame) -> DataFrame:
    """Rank positive-cost drug report products by descending cost, with running cost and share."""
    report = build_drug_report_from_raw(raw_claims, raw_drug)
    cost = F.col("total_cost")
    products = checkpoint(report.where(cost > 0).withColumn("descending_cost", -cost))
    ranked = OrderedGroups(products, [], ["descending_cost", *PRODUCT_KEY]).scan(
        products, n_before=sum_before(F.lit(1)), cost_before=sum_before(cost)
    )
    running_cost = F.col("cost_before") + cost
    return cross_join_single_row(
        ranked, products.agg(money_total(cost).alias("all_cost"))
    ).select(
        (F.col("n_before") + 1).alias("position"),
        *DRUG_REPORT.columns,
        running_cost.alias("running_cost"),
        (running_cost.cast("double") / F.col("all_cost").cast("double")).alias(
            "running_share"
        ),
    )


def generic_savings(raw_claims: DataFrame) -> DataFrame:
    """Compute the cost of each generic name's branded days of supply at the unbranded price.

    A row is unbranded if its brand and generic names match, ignoring case and surrounding spaces.
    Only generic names with both branded and unbranded rows are included.
    """
    days = F.col("tot_day_suply")
    cost = F.col("total_drug_cost")
    valid_claims = filter_named_products(
        clean_claims(raw_claims, "tot_day_suply")
    ).where((days > 0) & (cost > 0))
    conditions = {"unbranded": F.col("is_unbranded"), "branded": ~F.col("is_unbranded")}
    agg_exprs = [
        total
        for category, condition in conditions.items()
        for total in (
            F.sum(F.when(condition, days)).alias(f"{category}_days"),
            money_total(F.when(condition, cost)).alias(f"{category}_cost"),
        )
    ]
    cost_numerator = F.col("branded_days") * F.col("unbranded_cost").cast("double")
    return (
        valid_claims.withColumn("drug", folded("drug"))
        .withColumn("is_unbranded", folded("drug_brand_name") == F.col("drug"))
        .groupBy("drug")
        .agg(*agg_exprs)
        .dropna(subset=["unbranded_days", "branded_days"])
        .withColumn("cost_if_unbranded", cost_numerator / F.col("unbranded_days"))
        .withColumn("price_ratio", F.col("branded_cost") / F.col("cost_if_unbranded"))
    )


def senior_share(raw_detail: DataFrame) -> DataFrame:
    """Compute bounds on claims for patients aged 65+ per generic name in the earlier release.

    A suppressed count is bounded by the range its flag implies. Without a flag, it can range from
    zero to the row's total claim count.
    """
    total_claims = F.col("total_claim_count")
    senior_claims = F.col("total_claim_count_ge65")
    min_suppressed, max_suppressed = SUPPRESSED_RANGE

    def sum_bound(
        if_seniors_suppressed: int, if_others_suppressed: Column, default: Column | int
    ) -> Column:
        flag = F.col("ge65_suppress_flag")
        count = (
            F.when(senior_claims.isNotNull(), senior_claims)
            .when(flag == SENIORS_SUPPRESSED, if_seniors_suppressed)
            .when(flag == OTHERS_SUPPRESSED, if_others_suppressed)
            .otherwise(default)
        )
        return F.sum(F.greatest(F.lit(0), F.least(count, total_claims)))

    return (
        raw_detail.where(F.col("generic_name").isNotNull() & (total_claims > 0))
        .groupBy("generic_name")
        .agg(
            F.sum(total_claims).alias("total_claims"),
            F.count_if(senior_claims.isNull()).alias("n_hidden"),
            sum_bound(min_suppressed, total_claims - max_suppressed, 0).alias(
                "senior_low"
            ),
            sum_bound(
                max_suppressed, total_claims - min_suppressed, total_claims
            ).alias("senior_high"),
        )
        .withColumn("share_low", F.col("senior_low") / F.col("total_claims"))
        .withColumn("share_high", F.col("senior_high") / F.col("total_claims"))
    )


def release_comparison(raw_claims: DataFrame, raw_detail: DataFrame) -> DataFrame:
    """Compare releases per generic name: claims, cost, and prescribers retained, lost and gained.

    Casing differs between releases, so names are matched ignoring case and surrounding spaces.
    """
    agg_exprs = _build_release_aggregates()
    presence_flags = (
        F.bool_or(F.col("layout") == layout).alias(layout) for layout in LAYOUTS
    )
    in_earlier, in_current = map(F.col, LAYOUTS)
    return (
        clean_all_layouts(raw_claims, raw_detail)
        .where(F.col("drug").isNotNull())
        .groupBy(folded("drug").alias("drug"), "presc_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()), *presence_flags)
        .groupBy("drug")
        .agg(
            *(F.sum(name).alias(name) for name in agg_exprs),
            F.count_if(in_earlier & in_current).alias("n_kept"),
            F.count_if(~in_current).alias("n_lost"),
            F.count_if(~in_earlier).alias("n_gained"),
        )
    )


def cost_change(raw_claims: DataFrame, raw_detail: DataFrame) -> DataFrame:
    """Decompose the cost change into volume and price effects per generic name in both releases.

    ``volume_effect`` is the change in claims times the earlier cost per claim, and ``price_effect``
    is the remainder. Only rows with positive claims and cost are included. Names are matched
    ignoring case and surrounding spaces.
    """
    earlier_price = F.col("earlier_cost").cast("double") / F.col("earlier_claims")
    claims_delta = F.col("current_claims") - F.col("earlier_claims")
    return (
        clean_all_layouts(raw_claims, raw_detail)
        .where("drug IS NOT NULL AND total_claims > 0 AND total_drug_cost > 0")
        .groupBy(folded("drug").alias("drug"))
        .agg(*(expr.alias(name) for name, expr in _build_release_aggregates().items()))
        .dropna()
        .withColumn("cost_change", F.col("current_cost") - F.col("earlier_cost"))
        .withColumn("volume_effect", claims_delta * earlier_price)
        .withColumn("price_effect", F.col("cost_change") - F.col("volume_effect"))
    )


def co_prescribed(
    raw_claims: DataFrame, min_prescribers: int = MIN_SHARED_PRESCRIBERS
) -> DataFrame:
    """Find pairs of generic names that share at least ``min_prescribers`` prescribers.

    A ``lift`` of 1 means the pair co-occurs as often as expected by chance.
    """
    prescriber_drugs = save(
        clean_claims(raw_claims).select("presc_id", "drug").dropna().distinct()
    )
    pairs = find_frequent_pairs(prescriber_drugs, "presc_id", "drug", min_prescribers)
    prescriber_count_df = prescriber_drugs.agg(
        F.count_distinct("presc_id").cast("double").alias("n_all")
    )
    lift = (
        F.col("n_both") * F.col("n_all") / (F.col("n_a").cast("double") * F.col("n_b"))
    )
    return (
        cross_join_single_row(pairs, prescriber_count_df)
        .withColumnsRenamed({"item_a": "drug_a", "item_b": "drug_b"})
        .withColumn("lift", lift)
        .drop("n_all")
    )


def families(raw_claims: DataFrame, raw_drug: DataFrame) -> DataFrame:
    """Assign catalog products to families: connected components of shared brand or generic names.

    Each row includes the family's name (its minimum generic name), size and total cost.
    """
    catalog = build_drug_catalog(raw_drug).where("drug_brand_name <> '' AND drug <> ''")
    products = catalog.select(*PRODUCT_KEY, "listing_id")
    names = products.unpivot("listing_id", list(PRODUCT_KEY), "kind", "name")
    components = connected_components(names, "listing_id", ["kind", "name"])
    product_totals = aggregate_product_totals(clean_claims(raw_claims))
    members = checkpoint(
        products.join(components, "listing_id").join(
            product_totals, list(PRODUCT_KEY), "left"
        )
    )
    family_stats = members.groupBy(COMPONENT).agg(
        F.min("drug").alias("family"),
        row_count().alias("family_size"),
        money_total("total_cost").alias("family_cost"),
    )
    with_family = Lookup(family_stats, [COMPONENT]).join(members)
    return with_family.select(*PRODUCT_KEY, "family", "family_size", "family_cost")


def _build_release_aggregates() -> dict[str, Column]:
    """Build the ``<layout>_claims`` and ``<layout>_cost`` conditional sums for each release."""
    agg_exprs = {}
    for layout in LAYOUTS:
        in_layout = F.col("layout") == layout
        agg_exprs[f"{layout}_claims"] = F.sum(F.when(in_layout, F.col("total_claims")))
        agg_exprs[f"{layout}_cost"] = money_total(
            F.when(in_layout, F.col("total_drug_cost"))
        )
    return agg_exprs
