"""Data quality checks for the 20-column detail release, which the prescriber report uses as is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count

# The release must suppress counts from 1 to 10 and flag every suppressed count for ages 65+.
RULES = {
    "small_count_shown": """
        bene_count BETWEEN 1 AND 10 OR bene_count_ge65 BETWEEN 1 AND 10
        OR total_claim_count_ge65 BETWEEN 1 AND 10""",
    "small_count_derivable": """
        bigint(bene_count) - bene_count_ge65 BETWEEN 1 AND 10
        OR bigint(total_claim_count) - total_claim_count_ge65 BETWEEN 1 AND 10""",
    "hidden_without_flag": """
        bene_count_ge65 IS NULL AND bene_count_ge65_suppress_flag IS NULL
        OR total_claim_count_ge65 IS NULL AND ge65_suppress_flag IS NULL""",
    "seniors_above_total": """
        bene_count_ge65 > bene_count OR total_claim_count_ge65 > total_claim_count
        OR total_day_supply_ge65 > total_day_supply OR total_drug_cost_ge65 > total_drug_cost""",
    "more_patients_than_claims": "bene_count > total_claim_count",
}


def rule_violations(raw_detail: DataFrame) -> DataFrame:
    """Count rows and violations of each rule (``n_<rule>``) per state, including null states."""
    counts = (
        F.count_if(F.expr(condition)).alias(f"n_{name}")
        for name, condition in RULES.items()
    )
    return raw_detail.groupBy("nppes_provider_state").agg(
        row_count().alias("n_rows"), *counts
    )
