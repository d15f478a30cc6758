"""Entry points that run the models on a directory of source exports."""

from pyspark.sql import DataFrame, SparkSession

from zonelake.models.anomalies import anomaly_scores
from zonelake.models.cost import estimate_costs
from zonelake.models.segments import segment_prescribers
from zonelake.models.specialty import impute_specialties
from zonelake.sources.source import read_tables
from zonelake.tables import RAW_CLAIMS, RAW_DRUG, RAW_PRESCRIBER


def specialty_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each prescriber's known specialty and the specialty predicted from their drugs."""
    return impute_specialties(*read_tables(spark, source_dir, RAW_CLAIMS))


def claim_cost_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each claim row's actual cost and the cost predicted from its product and volume."""
    return estimate_costs(*read_tables(spark, source_dir, RAW_CLAIMS))


def prescriber_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster prescribers into eight segments by drug mix."""
    return segment_prescribers(*read_tables(spark, source_dir, RAW_CLAIMS))


def prescriber_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each prescriber's drug mix, volume, prices and opioid share against their peers."""
    return anomaly_scores(
        *read_tables(spark, source_dir, RAW_CLAIMS, RAW_PRESCRIBER, RAW_DRUG)
    )
