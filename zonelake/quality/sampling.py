"""Sampling of claim rows for manual audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.operators.selection import OrderStatistic, quantile_rank

STRATUM = "presc_state_code"


def audit_sample(raw_claims: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Return a weighted sample of exactly 1/``one_in`` of each state's rows, rounded up.

    Null states form their own stratum. The rows with the lowest id hashes in each stratum are
    selected. Distinct 64-bit ids have distinct hashes, so there are no ties and the sample is
    deterministic.
    """
    sample_size = quantile_rank(1, one_in)
    columns = ["id", STRATUM, "tot_clms", "tot_drug_cst"]
    hashed_df = raw_claims.withColumnRenamed("prscrbr_state_abrvtn", STRATUM).select(
        *columns, F.xxhash64(F.lit(seed), "id").alias("lot")
    )
    hash_cutoff = OrderStatistic([STRATUM], "lot", sample_size, identity=["id"])
    sampled_df = hash_cutoff.filter(
        hashed_df, lambda id_hash, cutoff: id_hash <= cutoff
    )
    n_rows = F.col("n_rows")
    return sampled_df.select(
        *columns,
        n_rows.alias("stratum_rows"),
        (n_rows / sample_size(n_rows)).alias("weight")
    )
