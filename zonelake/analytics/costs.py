"""Cost-per-claim analytics: product quantiles, outliers and expected cost per prescriber."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions import cost_per_claim, row_count, totals
from zonelake.operators.lookup import Lookup
from zonelake.operators.selection import OrderStatistic, quantile_rank
from zonelake.plans.cleanse import get_priced_claims
from zonelake.tables import PRODUCT_KEY

OUTLIER_FACTOR = 10
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The sketch's relative rank error is 1 / QUANTILE_ACCURACY within each product.
QUANTILE_ACCURACY = 1000


def cost_outliers(raw_claims: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return rows whose cost per claim exceeds ``factor`` times their product's exact median.

    For an even number of rows, the median is the lower of the two middle values.
    """
    priced_claims = get_priced_claims(raw_claims, "id").select(
        "id", "presc_id", *PRODUCT_KEY, cost_per_claim().alias("cost_per_claim")
    )
    median = OrderStatistic(
        PRODUCT_KEY, "cost_per_claim", quantile_rank(1, 2), identity=["id"]
    )
    outliers = median.filter(priced_claims, lambda cost, cutoff: cost > factor * cutoff)
    return outliers.select(
        *priced_claims.columns, F.col("cutoff").alias("median_cost_per_claim")
    )


def cost_quantiles(raw_claims: DataFrame) -> DataFrame:
    """Estimate cost-per-claim quantiles for each product using mergeable sketches."""
    estimates = F.percentile_approx(
        cost_per_claim(), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        get_priced_claims(raw_claims)
        .groupBy(*PRODUCT_KEY)
        .agg(row_count().alias("n_rows"), *quantile_cols)
    )


def compute_mean_prices(priced_claims: DataFrame) -> DataFrame:
    """Compute each product's mean ``price`` as total cost divided by total claims."""
    price = F.sum("total_drug_cost").cast("double") / F.sum("total_claims")
    return priced_claims.groupBy(*PRODUCT_KEY).agg(price.alias("price"))


def expected_costs(raw_claims: DataFrame) -> DataFrame:
    """Compare each prescriber's actual cost with the expected cost at mean product prices."""
    priced_claims = get_priced_claims(raw_claims, "id")
    return (
        Lookup(compute_mean_prices(priced_claims), PRODUCT_KEY)
        .join(priced_claims, "inner", ["id"])
        .groupBy("presc_id")
        .agg(
            *totals("total_claims", "total_drug_cost"),
            F.sum(F.col("total_claims") * F.col("price")).alias("expected_cost"),
        )
        .withColumn(
            "cost_ratio", F.col("total_cost").cast("double") / F.col("expected_cost")
        )
    )
