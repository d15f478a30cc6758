"""Count and sum expressions. Monetary totals use decimals to be exact regardless of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonelake.tables import MONEY_TOTAL


def row_count() -> Column:
    """Count the rows in a group."""
    return F.count(F.lit(1))


def money_total(amount: Column | str) -> Column:
    """Return the exact sum of a monetary column, or null if all values are null."""
    return F.sum(amount).cast(MONEY_TOTAL)


def totals(claims_col: str, cost_col: str) -> tuple[Column, Column]:
    """Sum the given columns as ``total_claims`` and ``total_cost``."""
    return F.sum(claims_col).alias("total_claims"), money_total(cost_col).alias(
        "total_cost"
    )


def cost_per_claim() -> Column:
    """Return the average cost per claim of a cleansed claim row, as a double."""
    return F.col("total_drug_cost").cast("double") / F.col("total_claims").cast(
        "double"
    )
