"""Entry points that run the analytics reports on a directory of source exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonelake.analytics import costs, drugs, places, prescribers, reach, star
from zonelake.functions import known_on
from zonelake.plans.replay import RUN_DATE, WEEKLY
from zonelake.sources.lake import Lake
from zonelake.sources.source import read_tables
from zonelake.tables import RAW_CLAIMS, RAW_DETAIL, RAW_DRUG, RAW_PRESCRIBER, RAW_TOWNS


def claims_star_schema(
    spark: SparkSession, source_dir: str, initial_load_date: date = RUN_DATE - WEEKLY
) -> DataFrame:
    """Load the star schema from two batches of claims and return the denormalized facts."""
    claims, *dimension_sources = read_tables(
        spark, source_dir, RAW_CLAIMS, RAW_DRUG, RAW_PRESCRIBER
    )
    lake = Lake.scratch(spark)
    for batch_filter in (known_on(initial_load_date), ~known_on(initial_load_date)):
        star.load_star_increment(lake, claims.where(batch_filter), *dimension_sources)
    return star.read_denormalized_facts(lake)


def drug_dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dashboard's cube of totals by antibiotic label, state and specialty."""
    return drugs.dashboard_cube(*read_tables(spark, source_dir, RAW_CLAIMS, RAW_DRUG))


def drug_cost_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the drug report by cost and add the running share of total spending."""
    return drugs.cost_pareto(*read_tables(spark, source_dir, RAW_CLAIMS, RAW_DRUG))


def generic_savings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the cost of each drug's branded prescriptions at the unbranded price."""
    return drugs.generic_savings(*read_tables(spark, source_dir, RAW_CLAIMS))


def senior_share_by_drug(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute bounds on each drug's share of claims for patients aged 65+."""
    return drugs.senior_share(*read_tables(spark, source_dir, RAW_DETAIL))


def drug_release_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each drug's claims, cost and prescribers between the earlier and current releases."""
    return drugs.release_comparison(
        *read_tables(spark, source_dir, RAW_CLAIMS, RAW_DETAIL)
    )


def drug_cost_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each drug's cost change between releases into volume and price effects."""
    return drugs.cost_change(*read_tables(spark, source_dir, RAW_CLAIMS, RAW_DETAIL))


def co_prescribed_drugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find drug pairs that share at least twenty prescribers and compute their lift."""
    return drugs.co_prescribed(*read_tables(spark, source_dir, RAW_CLAIMS))


def drug_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group products into families by shared brand or generic names, with each family's cost."""
    return drugs.families(*read_tables(spark, source_dir, RAW_CLAIMS, RAW_DRUG))


def claim_cost_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows whose cost per claim exceeds ten times their product's median."""
    return costs.cost_outliers(*read_tables(spark, source_dir, RAW_CLAIMS))


def approx_cost_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of cost per claim for each product."""
    return costs.cost_quantiles(*read_tables(spark, source_dir, RAW_CLAIMS))


def prescriber_expected_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each prescriber's actual cost with the expected cost at mean product prices."""
    return costs.expected_costs(*read_tables(spark, source_dir, RAW_CLAIMS))


def top_drugs_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by cost in each state."""
    return places.top_products(*read_tables(spark, source_dir, RAW_CLAIMS))


def top_prescribers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five prescribers by claim count in each state, including ties."""
    return places.top_prescribers(*read_tables(spark, source_dir, RAW_CLAIMS))


def state_drug_class_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each state's antibiotic, opioid and antipsychotic claims, and its antibiotic rate."""
    return places.drug_class_rates(
        *read_tables(spark, source_dir, RAW_CLAIMS, RAW_DRUG, RAW_TOWNS)
    )


def city_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate prescriber count, claims, cost, population and ZIP code count by city."""
    tables = read_tables(spark, source_dir, RAW_CLAIMS, RAW_PRESCRIBER, RAW_TOWNS)
    return places.city_report(*tables)


def prescriber_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per prescriber with location, totals and top drug by claim count."""
    return prescribers.summary(
        *read_tables(spark, source_dir, RAW_CLAIMS, RAW_PRESCRIBER)
    )


def antibiotic_high_prescribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top decile of antibiotic prescribers in each specialty."""
    tables = read_tables(spark, source_dir, RAW_CLAIMS, RAW_DRUG)
    return prescribers.high_prescribers(*tables, "antibiotic")


def practice_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group prescribers that are transitively connected by shared practice addresses."""
    return prescribers.practice_networks(
        *read_tables(spark, source_dir, RAW_PRESCRIBER)
    )


def similar_prescribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each prescriber's five approximate nearest neighbours by set of prescribed drugs."""
    return prescribers.similar_prescribers(*read_tables(spark, source_dir, RAW_CLAIMS))


def approx_prescribers_per_drug(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and merge daily sketches to estimate monthly and overall prescribers per drug."""
    lake = Lake.scratch(spark)
    reach.store_daily_reach(lake, *read_tables(spark, source_dir, RAW_CLAIMS))
    return reach.estimate_reach_by_period(lake.read(reach.DAILY_REACH))
