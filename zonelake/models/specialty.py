"""Predict a prescriber's specialty from the drugs they prescribe using multinomial naive Bayes.

The model is a table of counts per label and drug, and scoring is a join and a sum, so it scales to
any number of labels and drugs. Features are binary: whether a prescriber uses a drug, not how
often. Scores are fixed-point integers (millionths), so summation order cannot affect a prediction.

Scoring produces one row per prescriber, drug and label seen with that drug, far too many to
shuffle. The data is therefore partitioned by prescriber first, so those rows are exploded and
aggregated within a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.models.features import Vocabulary
from zonelake.models.split import TRAIN, split
from zonelake.operators.hot_keys import get_shuffle_parallelism
from zonelake.operators.lookup import Lookup
from zonelake.plans.cleanse import select_claim_columns
from zonelake.workspace import materialize_with_metric, save

# Smoothing pseudocount per label, distributed across drugs in proportion to their overall usage.
PRIOR_USES = 10.0
# Broadcast size limit for the model, filled with the most used drugs. The rest is shuffle joined.
BROADCAST_BYTES = 16 << 20
PRESCRIBERS_PER_TASK = 10_000

_GAIN_BITS = 32
_BYTES_PER_LABEL, _BYTES_PER_DRUG = 8, 64


def get_known_specialties(raw_claims: DataFrame) -> DataFrame:
    """Return each prescriber's most frequent non-empty specialty or null, breaking ties by name."""
    specialty = F.col("presc_specialty")
    most_frequent = F.min(
        F.when(specialty != "", F.struct(-F.col("n_rows"), specialty))
    )
    return (
        select_claim_columns(raw_claims)
        .groupBy("presc_id", specialty)
        .agg(row_count().alias("n_rows"))
        .groupBy("presc_id")
        .agg(most_frequent["presc_specialty"].alias("known_specialty"))
    )


def impute_specialties(raw_claims: DataFrame) -> DataFrame:
    """Return the known specialty, ``split`` and ``predicted_specialty`` per prescriber with claims.

    The model is fitted on the training split only. The prediction is the most likely label among
    those seen with any of the prescriber's drugs, or the most frequent label if there are none.
    """
    labelled_df = get_known_specialties(raw_claims).withColumn(
        "split", split(F.isnotnull("known_specialty"), "presc_id")
    )
    drug_sets_df = (
        select_claim_columns(raw_claims)
        .groupBy("presc_id")
        .agg(F.collect_set("drug").alias("drugs"))
    )
    is_training = F.col("split") == TRAIN
    n_drugs = F.size("drugs")
    prescribers_df, n_uses = materialize_with_metric(
        save,
        labelled_df.join(drug_sets_df, "presc_id"),
        F.sum(F.when(is_training, n_drugs)),
    )
    train_df = _index_labels(prescribers_df.where(is_training))
    label_aggs = row_count().alias("n_members"), F.sum(n_drugs).alias("n_uses")
    label_lookup = Lookup(
        train_df.groupBy("label_number", "label").agg(*label_aggs), ["label_number"]
    )

    predictions_df = _predict_labels(
        prescribers_df, _compute_drug_evidence(train_df, n_uses or 0), label_lookup
    )
    majority_label = label_lookup.table.agg(_argmax_label(F.col("n_members"))).scalar()
    prediction = F.coalesce("likeliest", majority_label).alias("predicted_specialty")
    return prescribers_df.join(predictions_df, "presc_id", "left").select(
        *labelled_df.columns, prediction
    )


def _index_labels(prescribers_df: DataFrame) -> DataFrame:
    labelled_df = prescribers_df.selectExpr(
        "presc_id", "known_specialty AS label", "drugs"
    )
    indexed_df = Vocabulary(labelled_df, "label").lookup.join(
        labelled_df, "inner", identity=["presc_id"]
    )
    return indexed_df.withColumnRenamed("dimension", "label_number")


def _compute_drug_evidence(train_df: DataFrame, n_uses: int) -> DataFrame:
    """Compute each observed drug-label pair's log-likelihood gain relative to a zero count.

    Each element of ``evidence`` packs the gain into its low bits and the label index above them.
    """
    usage_df = train_df.select("label_number", F.explode("drugs").alias("drug"))
    counts_df = usage_df.groupBy("drug", "label_number").agg(row_count().alias("n"))
    drugs_df = counts_df.groupBy("drug").agg(
        F.collect_list(F.struct("label_number", "n")).alias("seen"),
        F.sum("n").alias("n_users"),
    )

    def pack_evidence(label_count: Column) -> Column:
        gain = F.log1p(label_count.n / F.col("n_users") * n_uses / PRIOR_USES)
        return F.shiftleft(
            label_count.label_number.cast("long"), _GAIN_BITS
        ) + _to_fixed_point(gain)

    return save(
        drugs_df.select(
            "drug", "n_users", F.transform("seen", pack_evidence).alias("evidence")
        )
    )


def _split_common_and_rare(evidence_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the evidence into the most used drugs that fit in ``BROADCAST_BYTES`` and the rest.

    The unpartitioned window processes only one row per distinct ``n_users`` value.
    """
    n_bytes = (
        F.octet_length("drug") + _BYTES_PER_DRUG + _BYTES_PER_LABEL * F.size("evidence")
    )
    cumulative_bytes = F.sum(F.sum(n_bytes)).over(Window.orderBy(F.desc("n_users")))
    sizes_df = evidence_df.groupBy("n_users").agg(cumulative_bytes.alias("n_bytes"))
    (rare_threshold,) = (
        sizes_df.where(F.col("n_bytes") > BROADCAST_BYTES).agg(F.max("n_users")).first()
    )
    is_rare = F.col("n_users") <= (rare_threshold or 0)
    return evidence_df.where(~is_rare).drop("n_users"), evidence_df.where(is_rare).drop(
        "n_users"
    )


def _join_drug_evidence(prescribers_df: DataFrame, evidence_df: DataFrame) -> DataFrame:
    """Join each prescriber's drugs to their evidence, partitioning the result by prescriber.

    Evidence is shuffled only for rare drugs, which have few labels. The rest is broadcast.
    """
    common_df, rare_df = _split_common_and_rare(evidence_df)
    usage_df = prescribers_df.selectExpr(
        "presc_id", "size(drugs) AS n_drugs", "explode(drugs) AS drug"
    )
    common_keys_df = F.broadcast(common_df.select("drug"))
    rare_lookup = Lookup(rare_df.withColumnRenamed("evidence", "carried"), ["drug"])
    rare_usage_df = rare_lookup.join(
        usage_df.join(common_keys_df, "drug", "anti"), "inner"
    )
    n_partitions = max(
        get_shuffle_parallelism(usage_df.sparkSession),
        prescribers_df.count() // PRESCRIBERS_PER_TASK + 1,
    )
    return (
        usage_df.join(common_keys_df, "drug", "semi")
        .unionByName(rare_usage_df, allowMissingColumns=True)
        .repartition(n_partitions, "presc_id")
        .join(F.broadcast(common_df), "drug", "left")
        .select(
            "presc_id", "n_drugs", F.coalesce("evidence", "carried").alias("evidence")
        )
    )


def _predict_labels(
    prescribers_df: DataFrame, evidence_df: DataFrame, label_lookup: Lookup
) -> DataFrame:
    label_number = F.shiftright("item", _GAIN_BITS).cast("int").alias("label_number")
    gains_df = (
        _join_drug_evidence(prescribers_df, evidence_df)
        .select("presc_id", "n_drugs", F.explode("evidence").alias("item"))
        .groupBy("presc_id", "n_drugs", label_number)
        .agg(F.sum(F.col("item").bitwiseAND(2**_GAIN_BITS - 1)).alias("gain"))
    )
    unseen_score = _to_fixed_point(F.log(PRIOR_USES / (F.col("n_uses") + PRIOR_USES)))
    score = (
        _to_fixed_point(F.log("n_members"))
        + F.col("n_drugs") * unseen_score
        + F.col("gain")
    )
    by_prescriber = label_lookup.join(gains_df, "inner").groupBy("presc_id")
    return by_prescriber.agg(_argmax_label(score).alias("likeliest"))


def _argmax_label(value: Column) -> Column:
    return F.min(F.struct(-value, "label"))["label"]


def _to_fixed_point(value: Column) -> Column:
    return F.floor(value * 1e6)
