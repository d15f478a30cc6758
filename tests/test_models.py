import math
import random
import re
import statistics
from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    bag,
    claim,
    collect_sorted_column,
    drug,
    create_df,
    get_physical_plan,
    run_sql,
    settings,
)
from zonelake.models import queries, specialty
from zonelake.models.anomalies import anomaly_scores
from zonelake.models.cost import estimate_costs
from zonelake.models.features import Vocabulary
from zonelake.models.segments import segment_prescribers
from zonelake.models.specialty import impute_specialties
from zonelake.sources.source import read_tables
from zonelake.tables import MONEY, RAW_CLAIMS, RAW_DRUG, RAW_PRESCRIBER

DRUG_USAGE = """
SELECT prscrbr_npi, gnrc_name, sum(tot_clms)::BIGINT FROM prescriber_drug
WHERE prscrbr_type IS NOT NULL AND gnrc_name IS NOT NULL AND tot_clms > 0 GROUP BY 1, 2
"""


@pytest.fixture
def raw_claims(spark, exports):
    return read_tables(spark, exports["sample"], RAW_CLAIMS)[0]


def overwrite_held_out_values(raw_claims, column, value):
    is_held_out = F.col("prscrbr_npi") % 5 == 0
    return raw_claims.withColumn(
        column, F.when(is_held_out, value).otherwise(F.col(column))
    )


def test_every_prescriber_gets_a_specialty_seen_in_training(spark, source_dir):
    sql = """
    SELECT npi, first(kind ORDER BY n DESC, kind) FILTER (kind <> '') AS known,
           CASE WHEN known IS NULL THEN 'unlabelled' WHEN npi % 5 = 0 THEN 'test' ELSE 'train' END
    FROM (SELECT prscrbr_npi npi, prscrbr_type kind, count(*) n FROM prescriber_drug GROUP BY 1, 2)
    GROUP BY 1
    """
    rows = queries.specialty_imputation(spark, source_dir).collect()
    assert bag([row[:3] for row in rows]) == bag(run_sql(source_dir, sql)[1])
    train_labels = {row.known_specialty for row in rows if row.split == "train"}
    assert {row.predicted_specialty for row in rows} <= train_labels


def test_specialty_model_beats_majority_baseline_without_leakage(raw_claims):
    rows = impute_specialties(raw_claims).collect()
    majority_label = statistics.mode(
        row.known_specialty for row in rows if row.split == "train"
    )
    held_out = [row for row in rows if row.split == "test"]
    accuracy = statistics.mean(
        row.predicted_specialty == row.known_specialty for row in held_out
    )
    assert (
        accuracy
        >= statistics.mean(row.known_specialty == majority_label for row in held_out)
        + 0.1
    )

    relabelled_df = impute_specialties(
        overwrite_held_out_values(raw_claims, "prscrbr_type", "Astrology")
    )
    predictions = [(row.presc_id, row.predicted_specialty) for row in rows]
    assert bag(relabelled_df.select("presc_id", "predicted_specialty")) == bag(
        predictions
    )


def test_scores_per_prescriber_and_label_are_never_shuffled(spark):
    rows = [claim(n, prscrbr_npi=n, prscrbr_type=f"kind {n % 3}") for n in range(12)]
    plan = get_physical_plan(impute_specialties(create_df(spark, RAW_CLAIMS, rows)))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert shuffles and not [
        keys for keys in shuffles if "presc_id" in keys and "label" in keys
    ]


@pytest.mark.parametrize("n_bytes, joins", [(0, {}), (1500, NO_BROADCAST), (10**6, {})])
def test_predictions_use_all_drugs_regardless_of_broadcast_limit(
    spark, monkeypatch, n_bytes, joins
):
    monkeypatch.setattr(specialty, "BROADCAST_BYTES", n_bytes)
    rng = random.Random(7)
    prior = specialty.PRIOR_USES
    labels = {npi: f"kind {rng.randrange(6)}" for npi in range(80)}
    drugs_by_npi = {
        npi: {f"drug {rng.randrange(40)}" for _ in range(6)} for npi in labels
    }
    usage = [(npi, name) for npi in labels for name in sorted(drugs_by_npi[npi])]
    train_pairs = [(labels[npi], name) for npi, name in usage if npi % 5]
    pair_counts, (label_counts, drug_counts) = Counter(train_pairs), map(
        Counter, zip(*train_pairs)
    )
    class_sizes = Counter(label for npi, label in labels.items() if npi % 5)

    def predict_specialty(names):
        def score(label):
            gains = [
                math.log1p(
                    pair_counts[label, n] / drug_counts[n] * len(train_pairs) / prior
                )
                for n in names
            ]
            smoothing_terms = len(names) * [
                math.log(prior / (label_counts[label] + prior))
            ]
            return sum(
                math.floor(x * 1e6)
                for x in (math.log(class_sizes[label]), *smoothing_terms, *gains)
            )

        return max(
            sorted({label for label, name in pair_counts if name in names}), key=score
        )

    rows = [
        claim(id, prscrbr_npi=npi, prscrbr_type=labels[npi], gnrc_name=name)
        for id, (npi, name) in enumerate(usage)
    ]
    with settings(spark, joins):
        result_df = impute_specialties(create_df(spark, RAW_CLAIMS, rows))
        actual = bag(result_df.select("presc_id", "predicted_specialty"))
    assert actual == bag(
        [(npi, predict_specialty(names)) for npi, names in drugs_by_npi.items()]
    )


def test_every_row_gets_a_finite_positive_cost(spark, source_dir):
    sql = """
    SELECT id, tot_drug_cst,
           if(tot_drug_cst > 0, if(prscrbr_npi % 5 = 0, 'test', 'train'), 'unlabelled')
    FROM prescriber_drug
    """
    rows = queries.claim_cost_model(spark, source_dir).collect()
    assert bag([row[:3] for row in rows]) == bag(run_sql(source_dir, sql)[1])
    assert all(0 < row.predicted_cost < math.inf for row in rows)


def test_cost_model_halves_median_baseline_error_without_leakage(raw_claims):
    rows = estimate_costs(raw_claims).orderBy("id").collect()
    median = statistics.median(
        float(row.tot_drug_cst) for row in rows if row.split == "train"
    )
    held_out = [
        (float(cost), predicted)
        for _, cost, split, predicted in rows
        if split == "test"
    ]
    error = statistics.mean(
        abs(math.log(predicted / cost)) for cost, predicted in held_out
    )
    assert (
        error
        <= statistics.mean(abs(math.log(median / cost)) for cost, _ in held_out) / 2
    )

    repriced_df = estimate_costs(
        overwrite_held_out_values(raw_claims, "tot_drug_cst", F.lit(7).cast(MONEY))
    )
    predictions = [row.predicted_cost for row in repriced_df.orderBy("id").collect()]
    assert np.allclose(predictions, [row.predicted_cost for row in rows], rtol=1e-9)


def test_unseen_product_falls_back_to_generic_then_global_estimate(spark):
    def make_claim(npi, brand, generic, cost):
        names = {"brnd_name": brand, "gnrc_name": generic}
        return claim(npi, prscrbr_npi=npi, tot_drug_cst=Decimal(cost), **names)

    rows = [
        make_claim(1, "A", "a", 1),
        make_claim(2, "B", "b", 100),
        make_claim(5, "New", "b", 7),
        make_claim(10, "C", "c", 7),
    ]
    estimates = (
        estimate_costs(create_df(spark, RAW_CLAIMS, rows)).orderBy("id").collect()
    )
    assert [row.predicted_cost for row in estimates] == pytest.approx([1, 100, 100, 10])


def test_rare_specialty_is_predicted_from_its_drugs(spark):
    def make_claim(npi):
        label, name = (
            ("rare", "orphan") if npi in (1, 2, 5) else (f"{npi % 3}", npi % 30)
        )
        return claim(npi, prscrbr_npi=npi, prscrbr_type=label, gnrc_name=f"drug {name}")

    common_drug_rows = [
        claim(-n, prscrbr_npi=n, prscrbr_type=None) for n in range(1, 6000)
    ]
    result_df = impute_specialties(
        create_df(spark, RAW_CLAIMS, [*map(make_claim, range(6000)), *common_drug_rows])
    )
    assert collect_sorted_column(
        result_df.where("predicted_specialty = 'rare'"), "presc_id"
    ) == [1, 2, 5]


def test_high_cardinality_labels_and_drugs_are_not_truncated(spark):
    rows = [
        claim(n, prscrbr_npi=n, prscrbr_type=f"{n}", gnrc_name=f"{n}")
        for n in range(12_000)
    ]
    claims_df = create_df(spark, RAW_CLAIMS, rows)
    train_df = impute_specialties(claims_df).where("split = 'train'")
    assert train_df.where("predicted_specialty = known_specialty").count() == 9600
    assert collect_sorted_column(
        Vocabulary(claims_df, "gnrc_name").lookup.table, "dimension"
    ) == [*range(12_000)]


def test_predictions_are_null_without_training_data(spark):
    held_out_df = create_df(spark, RAW_CLAIMS, [claim(1, prscrbr_npi=5)])
    assert impute_specialties(held_out_df).first().predicted_specialty is None
    assert estimate_costs(held_out_df).first().predicted_cost is None


def test_models_train_on_single_row_with_null_features(spark):
    null_features = {
        "brnd_name": None,
        "gnrc_name": None,
        "tot_clms": None,
        "tot_day_suply": None,
    }
    claims_df = create_df(
        spark,
        RAW_CLAIMS,
        [claim(1, **null_features), claim(2, prscrbr_npi=5, prscrbr_type="x")],
    )
    assert {
        row.predicted_specialty for row in impute_specialties(claims_df).collect()
    } == {"Dentistry"}
    assert collect_sorted_column(
        estimate_costs(claims_df), "predicted_cost"
    ) == pytest.approx([1.25] * 2)


def test_every_prescriber_gets_one_of_eight_segments(spark, source_dir):
    totals = Counter()
    for npi, _, n_claims in run_sql(source_dir, DRUG_USAGE)[1]:
        totals[npi] += n_claims
    rows = queries.prescriber_segments(spark, source_dir).collect()
    assert bag([row[:2] for row in rows]) == bag(totals.items())
    assert {row.segment for row in rows} <= set(range(8))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_reduce_variance_and_mostly_match_nearest_centroid(
    spark, data_dir, scale
):
    usage = pd.DataFrame(run_sql(data_dir / scale, DRUG_USAGE)[1])
    claim_counts = usage.pivot(index=0, columns=1, values=2).fillna(0)
    profiles = claim_counts.div(claim_counts.sum(axis=1), axis=0)
    rows = queries.prescriber_segments(spark, str(data_dir / scale)).collect()
    segments = pd.Series({row.presc_id: row.segment for row in rows})[profiles.index]
    centroids = profiles.groupby(segments).mean()
    distances = pd.DataFrame(
        {n: ((profiles - c) ** 2).sum(axis=1) for n, c in centroids.iterrows()}
    )
    assigned_distances = ((profiles - centroids.loc[segments].to_numpy()) ** 2).sum(
        axis=1
    )
    assert (
        assigned_distances.sum()
        <= 0.95 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.9


def test_equal_profiles_share_a_segment(spark):
    rows = [
        claim(n, prscrbr_npi=n, gnrc_name="ab"[n % 2], tot_clms=n + 1)
        for n in range(10)
    ]
    segments = segment_prescribers(create_df(spark, RAW_CLAIMS, rows)).collect()
    assert len({(row.presc_id % 2, row.segment) for row in segments}) == 2
    assert len({row.segment for row in segments}) == 2


def test_every_prescriber_with_claims_gets_a_finite_score(spark, source_dir):
    sql = """
    SELECT DISTINCT prscrbr_npi FROM prescriber_drug WHERE gnrc_name NOT NULL AND tot_clms > 0
    """
    rows = queries.prescriber_anomaly_scores(spark, source_dir).collect()
    assert bag([row[:1] for row in rows]) == bag(run_sql(source_dir, sql)[1])
    assert all(0 <= row.anomaly_score < math.inf for row in rows)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng, rows = random.Random(0), []

    def add_claims(npi, weights, volume=1, price=2):
        for name, weight in weights.items():
            n_claims = weight * volume * rng.randrange(10, 14)
            amounts = {"tot_clms": n_claims, "tot_drug_cst": Decimal(n_claims * price)}
            rows.append(claim(len(rows), prscrbr_npi=npi, gnrc_name=name, **amounts))

    baseline_mix = {"a": 10, "b": 10, "opioid": 1}
    for npi in range(40):
        add_claims(npi, baseline_mix)
    add_claims(101, baseline_mix, volume=50)
    add_claims(102, baseline_mix, price=20)
    add_claims(103, {"a": 2, "exotic": 19})
    add_claims(104, {"a": 2, "opioid": 19})
    scores_df = anomaly_scores(
        create_df(spark, RAW_CLAIMS, rows),
        create_df(spark, RAW_PRESCRIBER, []),
        create_df(spark, RAW_DRUG, [drug(1, gnrc_name="opioid", opioid_drug_flag="Y")]),
    )
    top_anomalies = (
        scores_df.orderBy(F.desc("anomaly_score"))
        .select("presc_id", "main_reason")
        .take(4)
    )
    assert dict(top_anomalies) == {
        101: "volume",
        102: "cost",
        103: "mix",
        104: "opioids",
    }
