"""Test reports and quality checks on small synthetic datasets against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import bag, claim, drug, write_export, prescriber
from zonelake.analytics import queries as analytics
from zonelake.quality import queries as quality

ANTIBIOTIC, OTHER = "Antibiotic", "Non-antibiotic"

_CLAIM_COLUMNS = {
    "npi": "prscrbr_npi",
    "state": "prscrbr_state_abrvtn",
    "kind": "prscrbr_type",
    "brand": "brnd_name",
    "generic": "gnrc_name",
    "n": "tot_clms",
    "days": "tot_day_suply",
    "cost": "tot_drug_cst",
}


def make_rows(row_factory, columns, *rows):
    """Build rows with sequential ids from 1, overriding the defaults for the given columns."""
    names = [_CLAIM_COLUMNS.get(name, name) for name in columns.split()]
    return [
        row_factory(id, **dict(zip(names, row, strict=True)))
        for id, row in enumerate(rows, start=1)
    ]


def detail(_id, **values):
    return {
        "npi": 1,
        "specialty_description": "Dentistry",
        "generic_name": "X",
    } | values


def town(id, **values):
    return {"id": id} | values


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *columns, **tables):
        return bag(
            query(spark, write_export(tmp_path, **tables)).select(*columns or "*")
        )

    return run_query


def test_cube_distinguishes_null_state_from_state_rollup(run):
    claims = [("AA", "Brand", 3, 5), (None, "Brand", 4, None), ("AA", "unlisted", 9, 9)]
    assert run(
        analytics.drug_dashboard_cube,
        drug=[drug(1)],
        prescriber_drug=make_rows(claim, "state brand n cost", *claims),
    ) == bag(
        [
            (0, OTHER, "AA", "Dentistry", 1, 3, 5),
            (0, OTHER, None, "Dentistry", 1, 4, None),
            (1, OTHER, "AA", None, 1, 3, 5),
            (1, OTHER, None, None, 1, 4, None),
            (2, OTHER, None, "Dentistry", 1, 7, 5),
            (3, OTHER, None, None, 1, 7, 5),
            (4, None, "AA", "Dentistry", 1, 3, 5),
            (4, None, None, "Dentistry", 1, 4, None),
            (5, None, "AA", None, 1, 3, 5),
            (5, None, None, None, 1, 4, None),
            (6, None, None, "Dentistry", 1, 7, 5),
            (7, None, None, None, 1, 7, 5),
        ]
    )


def test_pareto_breaks_ties_by_code_point_and_keeps_only_positive_totals(run):
    costs = [
        ("a", 25),
        ("Z", 25),
        ("m", 60),
        ("m", -10),
        ("zero", 0),
        ("unknown", None),
    ]
    assert run(
        analytics.drug_cost_pareto,
        *("position", "drug_brand_name", "running_cost", "running_share"),
        drug=make_rows(drug, "brand", *([brand] for brand, _ in costs)),
        prescriber_drug=make_rows(claim, "brand cost", *costs),
    ) == bag([(1, "m", 50, 0.5), (2, "Z", 75, 0.75), (3, "a", 100, 1.0)])


def test_generic_savings_ignores_case_and_requires_branded_and_unbranded_rows(run):
    claims = [
        (" X", "x ", 10, 5),
        ("B", "X", 40, 60),
        ("B", "x", 0, 7),
        ("C", "y", 1, 1),
    ]
    assert run(
        analytics.generic_savings,
        prescriber_drug=make_rows(claim, "brand generic days cost", *claims),
    ) == bag([("x", 10, 5, 40, 60, 20.0, 3.0)])


def test_senior_share_bounds_depend_on_suppression_flag(run):
    columns = "total_claim_count total_claim_count_ge65 ge65_suppress_flag"
    # Bounds per row: [20, 20], [1, 8], [0, 5], [20, 29], [0, 36]. The zero-claim row is excluded.
    rows = [
        (20, 25, None),
        (8, None, "*"),
        (6, None, "#"),
        (30, None, "#"),
        (36, None, None),
    ]
    assert run(
        analytics.senior_share_by_drug,
        prescriber_detail=make_rows(detail, columns, *rows, (0, None, "*")),
    ) == bag([("X", 100, 4, 41, 98, 0.41, 0.98)])


@pytest.fixture
def two_releases():
    earlier = [(1, "X ", 4, 10), (2, "X", 6, 10), (2, "GONE", None, 3)]
    current = [(1, "x", 5, 20), (1, "x", 5, 10), (3, "x", 5, 15)]
    columns = "npi generic_name total_claim_count total_drug_cost".split()
    return {
        "prescriber_detail": [detail(0, **dict(zip(columns, row))) for row in earlier],
        "prescriber_drug": make_rows(claim, "npi generic n cost", *current),
    }


def test_release_comparison_counts_retained_lost_and_gained_prescribers(
    run, two_releases
):
    assert run(analytics.drug_release_comparison, **two_releases) == bag(
        [("x", 10, 20, 15, 45, 1, 1, 1), ("gone", None, 3, None, None, 0, 1, 0)]
    )


def test_cost_change_decomposes_into_volume_and_price_effects(run, two_releases):
    columns = "drug", "cost_change", "volume_effect", "price_effect"
    assert run(analytics.drug_cost_change, *columns, **two_releases) == bag(
        [("x", 25, 10.0, 15.0)]
    )


def test_co_prescribed_pairs_require_twenty_shared_prescribers(run):
    npis_by_drug = {"a": range(25), "B": range(5, 45), "c": [*range(26, 50)] * 2}
    claims = [(npi, generic) for generic, npis in npis_by_drug.items() for npi in npis]
    assert run(
        analytics.co_prescribed_drugs,
        prescriber_drug=make_rows(claim, "npi generic", *claims),
    ) == bag([("B", "a", 20, 40, 25, 1.0)])


def test_families_are_transitive_and_do_not_match_brand_to_generic_names(run):
    products = [("A", "y"), ("A", "x"), ("B", "y"), ("B", "y"), ("x", "z"), ("", "z")]
    assert run(
        analytics.drug_families,
        drug=make_rows(drug, "brand generic", *products),
        prescriber_drug=make_rows(
            claim, "brand generic cost", ("A", "x", 2), ("B", "y", 3)
        ),
    ) == bag(
        [
            ("A", "y", "x", 3, 5),
            ("A", "x", "x", 3, 5),
            ("B", "y", "x", 3, 5),
            ("x", "z", "z", 1, None),
        ]
    )


def test_outliers_are_strictly_above_ten_times_lower_median(run):
    claims = [(1, 1), (1, 2), (2, 6), (1, 9), (1, 30), (2, 61), (0, 999)]
    assert run(
        analytics.claim_cost_outliers,
        prescriber_drug=make_rows(claim, "n cost", *claims),
    ) == bag([(6, 1, "Brand", "generic", 30.5, 3.0)])


def test_expected_costs_sum_to_actual_cost(run):
    claims = [(1, "a", 1, 6), (2, "a", 3, 2), (1, "b", 2, 6), (2, "b", 5, None)]
    assert run(
        analytics.prescriber_expected_cost,
        prescriber_drug=make_rows(claim, "npi generic n cost", *claims),
    ) == bag([(1, 3, 12, 8.0, 1.5), (2, 3, 2, 6.0, 1 / 3)])


def test_top_prescribers_ranks_ties_equally_and_can_exceed_five_rows(run):
    claims = make_rows(claim, "npi n", *enumerate([5, 9, 7, 6, 5, 5, 4, None], start=1))
    claims += [claim(20, tot_clms=4, prscrbr_first_name="Bo ")]
    claims += [claim(21, prscrbr_state_abrvtn="BB")]
    assert run(
        analytics.top_prescribers_by_state,
        *("presc_state_code", "presc_id", "presc_fullname", "claims_rank"),
        prescriber_drug=claims,
    ) == bag(
        [
            ("AA", 1, "Bo ", 1),
            ("AA", 2, "", 1),
            ("AA", 3, "", 3),
            ("AA", 4, "", 4),
            ("AA", 5, "", 5),
            ("AA", 6, "", 5),
            ("BB", 1, "", 1),
        ]
    )


def test_product_can_belong_to_multiple_drug_classes(run):
    flags = "antbtc_drug_flag opioid_drug_flag antpsyct_drug_flag"
    claims = [("AA", "Brand", 6), ("AA", "unlisted", 4), ("BB", "Brand", None)]
    assert run(
        analytics.state_drug_class_rates,
        drug=make_rows(drug, flags, ("N", "N", "Y"), ("Y", "Y", "y")),
        state_city=make_rows(
            town, "state_code population", ("AA", 500), ("AA", 1500), ("BB", None)
        ),
        prescriber_drug=make_rows(claim, "state brand n", *claims),
    ) == bag([("AA", 10, 6, 6, 0, 2000, 3.0), ("BB", 0, 0, 0, 0, None, None)])


def test_duplicate_towns_and_listings_do_not_fan_out_city_claims(run):
    listings = [(1, "Old"), (1, " PORT"), (2, "port"), (3, "Hill"), (4, " ")]
    towns = [
        ("aa", "Port", 10, "1 2"),
        ("AA", "port ", 5, " 2  3"),
        ("BB", "Port", 99, "9"),
    ]
    assert run(
        analytics.city_report,
        prescriber=make_rows(prescriber, "npi prscrbr_city", *listings),
        state_city=make_rows(town, "state_code city population zips", *towns),
        prescriber_drug=make_rows(
            claim, "npi n cost", (1, 3, 7), (2, 4, None), (4, 9, 9)
        ),
    ) == bag([("aa", "port", 2, 7, 7, 15, 3), ("aa", "hill", 1, None, None, None, 0)])


def test_summary_includes_prescribers_without_listings_or_without_claims(run):
    claims = [(1, "b", 2), (1, "b", 3), (1, "a", 5), (1, None, 9), (3, "a", None)]
    assert run(
        analytics.prescriber_summary,
        prescriber=make_rows(
            prescriber, "npi prscrbr_ent_cd", (1, "O"), (1, "I"), (2, "i")
        ),
        prescriber_drug=make_rows(claim, "npi generic n", *claims),
    ) == bag(
        [
            (1, "Individual", "Town", "AA", 4, 2, 19, 5, "a"),
            (2, "Organization", "Town", "AA", 0, 0, None, None, None),
            (3, None, None, None, 1, 1, None, Decimal("1.25"), None),
        ]
    )


def test_top_decile_includes_all_ties_at_threshold(run):
    claims = [
        (npi, "Brand", n) for npi, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, 9, 12])
    ]
    assert run(
        analytics.antibiotic_high_prescribers,
        *("presc_id", "antibiotic_claims", "total_claims", "n_peers", "threshold"),
        drug=[drug(1, antbtc_drug_flag="Y")],
        prescriber_drug=make_rows(
            claim, "npi brand n", *claims, (8, "other", 5), (50, "other", 99)
        ),
    ) == bag([(8, 9, 14, 11, 9), (9, 9, 9, 11, 9), (10, 12, 12, 11, 9)])


def test_networks_link_historical_addresses_and_ignore_blanks(run):
    listings = [
        (5, "1 Elm"),
        (3, "1 ELM "),
        (3, "2 Oak"),
        (9, "2 Oak"),
        (1, " "),
        (2, " "),
    ]
    assert run(
        analytics.practice_networks,
        prescriber=make_rows(prescriber, "npi prscrbr_st1", *listings),
    ) == bag([(5, 3, 3), (3, 3, 3), (9, 3, 3), (1, 1, 1), (2, 2, 1)])


def test_load_drift_detects_outage_backlog_and_late_arriving_rows(run):
    day_by_id = {10 * day: day for day in range(1, 8)} | {65: 9, 80: 9, 90: 10}
    claims = [
        claim(id, inserted_at=datetime(2024, 2, day, 23))
        for id, day in day_by_id.items()
    ]
    assert run(quality.load_drift, prescriber_drug=claims) == bag(
        [
            *((date(2024, 2, day), 1, 0, 0, None, None) for day in range(1, 8)),
            (date(2024, 2, 8), 0, 0, 0, 7, "low"),
            (date(2024, 2, 9), 2, 0, 1, 6, "high"),
            (date(2024, 2, 10), 1, 0, 0, 7, "normal"),
        ]
    )


def test_profile_treats_only_spaces_as_blank_and_measures_length_in_code_points(run):
    claims = make_rows(
        claim, "prscrbr_city", [None], [""], ["  "], ["\t"], ["😀😀😀"], ["😀😀😀"]
    )
    profile = run(quality.claims_column_profile, prescriber_drug=claims)
    assert len(profile) == 14
    assert profile >= bag(
        [
            ("prscrbr_city", 6, 1, 4, 2, 3),
            ("prscrbr_first_name", 6, 6, 0, 0, None),
            ("tot_clms", 6, 0, 1, None, None),
        ]
    )


def test_deduplication_treats_nulls_as_equal_and_keeps_lowest_id(run):
    early = datetime(2024, 2, 1)
    late = datetime(2024, 2, 2)
    claims = [
        ("a", None, late),
        ("a", None, early),
        ("a ", None, early),
        ("a", 1, early),
    ]
    assert run(
        quality.claims_deduplicate,
        *("id", "inserted_at", "n_copies"),
        prescriber_drug=make_rows(claim, "generic n inserted_at", *claims),
    ) == bag([(1, late, 2), (3, early, 1), (4, early, 1)])


@pytest.fixture
def partly_listed():
    claims = [(None, None, 1), ("x", None, 2), ("x", "brand", None), ("", "Brand", 4)]
    return {
        "drug": make_rows(drug, "brand", ["Brand"], ["Brand"], [None], [None]),
        "prescriber_drug": make_rows(
            claim, "kind brand cost", *claims, ("x", "Brand", 5)
        ),
    }


def test_reconciliation_assigns_first_matching_outcome(run, partly_listed):
    assert run(quality.drug_report_reconciliation, **partly_listed) == bag(
        [
            ("no_specialty", 1, 10, 1),
            ("null_name", 1, 10, 2),
            ("not_listed", 1, 10, None),
            ("reported", 2, 20, 9),
        ]
    )


def test_null_join_key_is_unmatched_on_both_sides(run, partly_listed):
    assert run(quality.drug_report_unmatched, **partly_listed) == bag(
        [
            ("claims_only", None, "generic", 1, 10, 2),
            ("claims_only", "brand", "generic", 1, 10, None),
            ("listed_only", None, "generic", 2, None, None),
        ]
    )


def test_flag_conflicts_compare_label_against_strict_majority(run):
    listings = [("A", "Y"), ("A", "N"), ("B", "N"), ("B", None)]
    listings += [(None, "y"), (None, None), (None, "Y")]
    assert run(
        quality.drug_flag_conflicts,
        drug=make_rows(drug, "brand antbtc_drug_flag", *listings),
    ) == bag(
        [
            ("A", "generic", 2, 1, 0, OTHER, False),
            (None, "generic", 3, 1, 2, ANTIBIOTIC, True),
        ]
    )


def test_consistency_check_ignores_nulls_when_comparing_to_latest_listing(run):
    listings = [(1, "BB", "x"), (1, "AA", "x"), (2, None, "x")]
    claims = [
        (1, "aa", "x"),
        (1, "BB", "y"),
        (1, "AA", None),
        (2, "CC", None),
        (3, "AA", "x"),
    ]
    assert run(
        quality.prescriber_consistency,
        prescriber=make_rows(prescriber, "npi state kind", *listings),
        prescriber_drug=make_rows(claim, "npi state kind", *claims),
    ) == bag(
        [
            (1, 2, 3, 2, 1, "differs"),
            (2, 3, 1, 0, 0, "ok"),
            (3, None, 1, 0, 0, "unlisted"),
        ]
    )


def test_detail_violations_are_counted_per_rule(run):
    columns = "bene_count bene_count_ge65 total_claim_count total_claim_count_ge65"
    valid = (22, 11, 40, 29)
    unsuppressed = (30, 10, 40, 20)
    derivable = (30, 11, 40, 30)
    unflagged = (30, None, 40, 20)
    exceeds_total = (30, 11, 40, 41)
    excess_benes = (41, 11, 40, 20)
    rows = make_rows(
        detail,
        columns,
        valid,
        unsuppressed,
        derivable,
        derivable,
        unflagged,
        exceeds_total,
        excess_benes,
    )
    suppression_flags = {
        "bene_count_ge65_suppress_flag": "*",
        "ge65_suppress_flag": "#",
    }
    assert run(
        quality.detail_rule_violations,
        prescriber_detail=[
            *rows,
            detail(0, nppes_provider_state="AA", **suppression_flags),
        ],
    ) == bag([(None, 7, 1, 2, 1, 1, 1), ("AA", 1, 0, 0, 0, 0, 0)])
