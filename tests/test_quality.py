import math
import statistics
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    bag,
    claim,
    collect_sorted_column,
    drug,
    edit_distance,
    create_df,
    get_physical_plan,
    prescriber,
    run_sql,
)
from zonelake.plans.sql import (
    CLEANSED_DRUGS,
    LATEST_PRESCRIBER_LISTINGS,
    PRODUCT_TOTALS,
)
from zonelake.quality import claims, queries
from zonelake.quality.products import match_product_names
from zonelake.quality.sampling import audit_sample
from zonelake.sources.source import read_tables
from zonelake.tables import (
    DRUG_REPORT,
    RAW_CLAIMS,
    RAW_DRUG,
    RAW_PRESCRIBER,
)

MONDAY = date(2024, 3, 4)


def fold(text):
    return (text or "").strip(" ").lower()


def bounded_edit_distance(a, b):
    """Return the edit distance, short-circuiting to 3 if character counts show it exceeds 2."""
    lower_bound = max(
        (Counter(a) - Counter(b)).total(), (Counter(b) - Counter(a)).total()
    )
    return 3 if lower_bound > 2 else edit_distance(a, b)


def test_every_row_is_accepted_or_quarantined_once(spark, lake):
    rows = [
        claim(1, prscrbr_type="", brnd_name="", tot_clms=0),
        claim(
            2,
            prscrbr_npi=9,
            prscrbr_type=None,
            gnrc_name=None,
            tot_clms=-1,
            tot_drug_cst=None,
        ),
    ]
    raw_df = create_df(spark, RAW_CLAIMS, rows)
    prescribers_df = create_df(spark, RAW_PRESCRIBER, [prescriber(1), prescriber(2)])
    assert claims.quarantine_claims(lake, raw_df, prescribers_df, MONDAY) == (1, 1)
    rejected_df = lake.read_day(claims.QUARANTINED_CLAIMS, MONDAY)
    assert collect_sorted_column(rejected_df, "reasons") == [
        "no_specialty,no_product,no_amount,negative_amount,unknown_prescriber"
    ]
    accepted_df = lake.read_day(claims.ACCEPTED_CLAIMS, MONDAY)
    assert bag(accepted_df.union(rejected_df.drop("reasons"))) == bag(raw_df)


@cache
def nearest_products(source_dir):
    """Return each unlisted product with its closest listed match and distance, by brute force."""
    products_sql = (
        "SELECT brnd_name, gnrc_name FROM {} WHERE brnd_name || gnrc_name IS NOT NULL"
    )
    listing_counts = Counter(run_sql(source_dir, products_sql.format("drug"))[1])
    claimed_products = set(
        run_sql(source_dir, products_sql.format("prescriber_drug"))[1]
    )
    expected = []
    for brand, generic in claimed_products - set(listing_counts):
        candidates = (
            (
                brand_distance
                + bounded_edit_distance(fold(generic), fold(candidate[1])),
                -n,
                *candidate,
            )
            for candidate, n in listing_counts.items()
            if (
                brand_distance := bounded_edit_distance(fold(brand), fold(candidate[0]))
            )
            <= 2
        )
        distance, _, *match = min(candidates, default=(3, 0))
        expected.append(
            (brand, generic, *([*match, distance] if distance <= 2 else [None] * 3))
        )
    return expected


def test_name_matching_agrees_with_brute_force(spark, source_dir):
    assert bag(queries.drug_name_matching(spark, source_dir)) == bag(
        nearest_products(source_dir)
    )


def test_report_aggregates_spelling_variants_under_matched_product(spark, source_dir):
    def sum_non_null(amounts):
        non_null = [amount for amount in amounts if amount is not None]
        return sum(non_null) if non_null else None

    matches = {row[:2]: row[2:4] for row in nearest_products(source_dir)}
    labels = {row[:2]: row[2] for row in run_sql(source_dir, CLEANSED_DRUGS)[1]}
    rows_by_product = defaultdict(list)
    for brand, generic, n_claims, cost in run_sql(source_dir, PRODUCT_TOTALS)[1]:
        product = matches.get((brand, generic), (brand, generic))
        if None not in product:
            is_fuzzy_match = product != (brand, generic)
            rows_by_product[product].append(
                (n_claims, cost, is_fuzzy_match, cost if is_fuzzy_match else None)
            )
    expected = [
        (*product, *map(sum_non_null, zip(*rows, strict=True)), labels[product])
        for product, rows in rows_by_product.items()
    ]
    assert bag(queries.drug_report_respelt(spark, source_dir)) == bag(expected)


def test_brand_and_generic_names_are_compared_separately(spark):
    claims_df = create_df(
        spark, RAW_CLAIMS, [claim(1, brnd_name="a|bcd", gnrc_name="e")]
    )
    drugs_df = create_df(spark, RAW_DRUG, [drug(1, brnd_name="a", gnrc_name="bcd|e")])
    assert bag(match_product_names(claims_df, drugs_df)) == bag(
        [("a|bcd", "e", None, None, None)]
    )


def test_duplicate_candidates_agree_with_brute_force_per_address(spark, source_dir):
    listings_sql = f"""
    SELECT prscrbr_npi, prscrbr_first_name, prscrbr_last_org_name, prscrbr_st1, prscrbr_city,
           prscrbr_state_abrvtn
    FROM ({LATEST_PRESCRIBER_LISTINGS}) ORDER BY 1
    """
    prescribers_by_address = defaultdict(list)
    for npi, *fields in run_sql(source_dir, listings_sql)[1]:
        first_name, last_name, *address = map(fold, fields)
        if all([first_name, last_name, *address]):
            prescribers_by_address[tuple(address)].append(
                (npi, f"{first_name} {last_name}")
            )
    pairs = [
        (npi_a, npi_b, bounded_edit_distance(name_a, name_b))
        for prescribers in prescribers_by_address.values()
        for (npi_a, name_a), (npi_b, name_b) in combinations(prescribers, 2)
    ]
    candidates_df = queries.prescriber_duplicate_candidates(spark, source_dir)
    assert bag(candidates_df) == bag([pair for pair in pairs if pair[2] <= 2])


def test_stratified_sample_has_exact_size_per_state(spark, source_dir):
    sql = "SELECT id, prscrbr_state_abrvtn, tot_clms, tot_drug_cst FROM prescriber_drug"
    rows = set(run_sql(source_dir, sql)[1])
    strata = Counter(row[1] for row in rows)
    sample = queries.audit_sample(spark, source_dir).collect()
    assert len({row[:4] for row in sample} & rows) == len(sample)
    assert Counter((row.presc_state_code, row.stratum_rows) for row in sample) == {
        stratum: math.ceil(stratum[1] / 100) for stratum in strata.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(len(rows))


def test_sample_is_unbiased_and_independent_of_row_order(spark, exports):
    (raw_df,) = read_tables(spark, exports["sample"], RAW_CLAIMS)
    sampled_ids = collect_sorted_column(audit_sample(raw_df), "id")
    assert (
        collect_sorted_column(audit_sample(raw_df.repartition(5)), "id") == sampled_ids
    )
    assert collect_sorted_column(audit_sample(raw_df, seed=1), "id") != sampled_ids
    median = statistics.median(collect_sorted_column(raw_df, "id"))
    assert abs(
        statistics.mean(n <= median for n in sampled_ids) - 0.5
    ) <= 3 / math.sqrt(len(sampled_ids))


@pytest.mark.parametrize("n_blank", [0, 150_000])
def test_deduplicate_repartitions_high_cardinality_input_before_grouping(
    spark, n_blank
):
    n_paired = 300_000
    name = F.when(
        F.col("id") < n_paired, (F.col("id") % (n_paired // 2)).cast("string")
    )
    df = spark.range(n_paired + n_blank, numPartitions=1).select(
        "id", name.alias("name"), (-F.col("id")).alias("inserted_at")
    )
    result_df = claims.deduplicate(df)
    assert "REPARTITION_BY_NUM" in get_physical_plan(result_df)
    assert ("LeftAnti" in get_physical_plan(result_df)) == bool(n_blank)
    pairs = [(id, str(id), -id, 2) for id in range(n_paired // 2)]
    null_rows = [(n_paired, None, -n_paired, n_blank)] if n_blank else []
    assert bag(result_df) == bag(pairs + null_rows)
