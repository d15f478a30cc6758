"""Segment prescribers by drug mix using k-means clustering on sparse profile vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.models.features import Vocabulary
from zonelake.plans.cleanse import clean_claims
from zonelake.workspace import save

NUM_SEGMENTS = 8
MAX_ITERATIONS = 30
TOLERANCE = 0.002


def segment_prescribers(
    raw_claims: DataFrame, n_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each prescriber's total claims and ``segment``, clustered on per-drug claim shares."""
    valid_df = clean_claims(raw_claims).where("drug IS NOT NULL AND total_claims > 0")
    usage_df = save(
        valid_df.groupBy("presc_id", "drug").agg(
            F.sum("total_claims").alias("n_claims")
        )
    )
    vocabulary = Vocabulary(usage_df, "drug")
    profiles_df = vocabulary.save_vectors(
        _build_profiles(vocabulary.lookup.join(usage_df, "inner"))
    )
    if vocabulary.size == 0:
        return profiles_df.drop("features").withColumn("segment", F.lit(0))
    # Spark's block solver fails if there are fewer distinct profiles than segments.
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    return (
        kmeans.setPredictionCol("segment")
        .fit(profiles_df)
        .transform(profiles_df)
        .drop("features")
    )


def _build_profiles(usage_df: DataFrame) -> DataFrame:
    shares = F.transform(
        "entries.n_claims", lambda n_claims: n_claims / F.col("total_claims")
    )
    return (
        usage_df.repartition("presc_id")
        .groupBy("presc_id")
        .agg(
            F.sum("n_claims").alias("total_claims"),
            F.sort_array(F.collect_list(F.struct("dimension", "n_claims"))).alias(
                "entries"
            ),
        )
        .withColumns({"indices": F.col("entries.dimension"), "values": shares})
        .drop("entries")
        .sortWithinPartitions("presc_id")
    )
