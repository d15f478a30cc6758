"""Prescribing reports by state and city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions import folded_or_null, row_count, totals
from zonelake.operators.lookup import Lookup
from zonelake.plans.cleanse import (
    DRUG_CLASSES,
    clean_claims,
    get_current_prescribers,
    build_drug_catalog,
    filter_named_products,
)
from zonelake.tables import PRODUCT_KEY

STATE = "presc_state_code"


def top_products(raw_claims: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by cost in each state, breaking ties by name.

    Products missing from the drug catalog are included. Spark limits each partition to ``n`` rows
    per state before shuffling by state.
    """
    cost_window = Window.partitionBy(STATE).orderBy(F.desc("total_cost"), *PRODUCT_KEY)
    return (
        filter_named_products(_claims_with_state(raw_claims))
        .groupBy(STATE, *PRODUCT_KEY)
        .agg(*totals("total_claims", "total_drug_cost"))
        .where(F.col("total_cost").isNotNull())
        .withColumn("position", F.row_number().over(cost_window))
        .where(F.col("position") <= n)
        .select(STATE, "position", *PRODUCT_KEY, "total_claims", "total_cost")
    )


def top_prescribers(raw_claims: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` prescribers by claim count in each state, including ties.

    Names come from each prescriber's highest-id row in the state. They are joined after ranking,
    because aggregating strings would force a sort-based aggregation over all claims.
    """
    claims = _claims_with_state(raw_claims, "id")
    claims_window = Window.partitionBy(STATE).orderBy(F.desc("total_claims"))
    top_ranked = (
        claims.groupBy(STATE, "presc_id")
        .agg(*totals("total_claims", "total_drug_cost"), F.max("id").alias("id"))
        .where(F.col("total_claims").isNotNull())
        .withColumn("claims_rank", F.rank().over(claims_window))
        .where(F.col("claims_rank") <= n)
    )
    return (
        Lookup(top_ranked, ["id"])
        .join(claims.select("id", "presc_fullname"), "inner", ["id"])
        .select(
            STATE,
            "presc_id",
            "presc_fullname",
            "claims_rank",
            "total_claims",
            "total_cost",
        )
    )


def drug_class_rates(
    raw_claims: DataFrame, raw_drug: DataFrame, towns: DataFrame
) -> DataFrame:
    """Compute each state's total and per-class claims and antibiotic claims per 1,000 residents."""

    def sum_claims_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("n_claims"))))

    state_claims = (
        _claims_with_state(raw_claims)
        .groupBy(STATE, *PRODUCT_KEY)
        .agg(F.sum("total_claims").alias("n_claims"))
        .join(build_drug_catalog(raw_drug), list(PRODUCT_KEY), "left")
        .groupBy(STATE)
        .agg(
            sum_claims_if(F.lit(True)).alias("total_claims"),
            *(
                sum_claims_if(F.col(f"is_{name}")).alias(f"{name}_claims")
                for name in DRUG_CLASSES
            ),
        )
    )
    state_population = towns.groupBy(F.col("state_code").alias(STATE)).agg(
        F.sum("population").alias("population")
    )
    rate = 1000.0 * F.col("antibiotic_claims") / F.col("population")
    return state_claims.join(state_population, STATE, "left").withColumn(
        "antibiotic_per_1000", F.when(F.col("population") > 0, rate)
    )


def city_report(
    raw_claims: DataFrame, raw_prescriber: DataFrame, towns: DataFrame
) -> DataFrame:
    """Aggregate prescriber count, claims, cost, population and ZIP code count by city.

    Prescribers are assigned to the city in their latest listing. Join keys ignore case and
    surrounding spaces, and towns with the same name and state are merged.
    """
    city_key = ["state_code", "city"]
    prescriber_totals = (
        clean_claims(raw_claims)
        .groupBy("presc_id")
        .agg(*totals("total_claims", "total_drug_cost"))
    )
    city_totals = (
        get_current_prescribers(raw_prescriber)
        .select(*map(folded_or_null, ("prscrbr_state_code", "presc_city")), "presc_id")
        .toDF(*city_key, "presc_id")
        .dropna(subset=city_key)
        .join(prescriber_totals, "presc_id", "left")
        .groupBy(*city_key)
        .agg(row_count().alias("n_prescribers"), *totals("total_claims", "total_cost"))
    )
    # Towns explode to one row per ZIP code; sum population at position 0 to avoid double counting.
    exploded_zips = F.posexplode(F.split(F.coalesce("zips", F.lit("")), " ")).alias(
        "position", "zip"
    )
    census = (
        towns.select(
            *(folded_or_null(name).alias(name) for name in city_key),
            "population",
            "zips",
        )
        .select(*city_key, "population", exploded_zips)
        .groupBy(*city_key)
        .agg(
            F.sum(F.when(F.col("position") == 0, F.col("population"))).alias(
                "population"
            ),
            F.count_distinct(F.nullif("zip", F.lit(""))).alias("n_zips"),
        )
    )
    return city_totals.join(census, city_key, "left").withColumn(
        "n_zips", F.zeroifnull("n_zips")
    )


def _claims_with_state(raw_claims: DataFrame, *extra_cols: str) -> DataFrame:
    return clean_claims(raw_claims, *extra_cols).where(F.col(STATE).isNotNull())
