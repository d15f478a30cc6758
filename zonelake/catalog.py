"""Registry of the reports, checks and models that can be built by name from a lake's raw zone."""

from datetime import date

from zonelake.analytics import costs, drugs, places, prescribers
from zonelake.changes.prescribers import claims_with_listing, listing_history
from zonelake.models.anomalies import anomaly_scores
from zonelake.models.cost import estimate_costs
from zonelake.models.segments import segment_prescribers
from zonelake.models.specialty import impute_specialties
from zonelake.plans.ingest import loaded_rows
from zonelake.plans.reports import prescriber_report
from zonelake.quality import claims, products
from zonelake.quality.audit import Audit, write_audited
from zonelake.quality.detail import rule_violations
from zonelake.quality.prescribers import duplicate_candidates, listing_consistency
from zonelake.quality.sampling import audit_sample
from zonelake.sources.lake import Lake
from zonelake.tables import (
    CURATED,
    RAW_CLAIMS,
    RAW_DETAIL,
    RAW_DRUG,
    RAW_PRESCRIBER,
    RAW_TOWNS,
    Table,
)

# Maps each report name to its builder function, followed by its raw input tables.
REPORTS = {
    "antibiotic_high_prescribers": (prescribers.high_prescribers, RAW_CLAIMS, RAW_DRUG),
    "approx_cost_quantiles": (costs.cost_quantiles, RAW_CLAIMS),
    "audit_sample": (audit_sample, RAW_CLAIMS),
    "city_report": (places.city_report, RAW_CLAIMS, RAW_PRESCRIBER, RAW_TOWNS),
    "claim_cost_model": (estimate_costs, RAW_CLAIMS),
    "claim_cost_outliers": (costs.cost_outliers, RAW_CLAIMS),
    "claims_as_of_prescriber": (claims_with_listing, RAW_CLAIMS, RAW_PRESCRIBER),
    "claims_column_profile": (claims.column_profile, RAW_CLAIMS),
    "claims_deduplicate": (claims.deduplicate, RAW_CLAIMS),
    "co_prescribed_drugs": (drugs.co_prescribed, RAW_CLAIMS),
    "detail_rule_violations": (rule_violations, RAW_DETAIL),
    "drug_cost_change": (drugs.cost_change, RAW_CLAIMS, RAW_DETAIL),
    "drug_cost_pareto": (drugs.cost_pareto, RAW_CLAIMS, RAW_DRUG),
    "drug_dashboard_cube": (drugs.dashboard_cube, RAW_CLAIMS, RAW_DRUG),
    "drug_families": (drugs.families, RAW_CLAIMS, RAW_DRUG),
    "drug_flag_conflicts": (products.flag_conflicts, RAW_DRUG),
    "drug_name_matching": (products.match_product_names, RAW_CLAIMS, RAW_DRUG),
    "drug_release_comparison": (drugs.release_comparison, RAW_CLAIMS, RAW_DETAIL),
    "drug_report_reconciliation": (products.reconcile_report, RAW_CLAIMS, RAW_DRUG),
    "drug_report_respelt": (products.respelt_report, RAW_CLAIMS, RAW_DRUG),
    "drug_report_unmatched": (products.unmatched_products, RAW_CLAIMS, RAW_DRUG),
    "generic_savings": (drugs.generic_savings, RAW_CLAIMS),
    "load_drift": (claims.load_drift, RAW_CLAIMS),
    "practice_networks": (prescribers.practice_networks, RAW_PRESCRIBER),
    "prescriber_anomaly_scores": (anomaly_scores, RAW_CLAIMS, RAW_PRESCRIBER, RAW_DRUG),
    "prescriber_consistency": (listing_consistency, RAW_CLAIMS, RAW_PRESCRIBER),
    "prescriber_duplicate_candidates": (duplicate_candidates, RAW_PRESCRIBER),
    "prescriber_expected_cost": (costs.expected_costs, RAW_CLAIMS),
    "prescriber_history": (listing_history, RAW_PRESCRIBER),
    "prescriber_report": (prescriber_report, RAW_DETAIL),
    "prescriber_segments": (segment_prescribers, RAW_CLAIMS),
    "prescriber_summary": (prescribers.summary, RAW_CLAIMS, RAW_PRESCRIBER),
    "senior_share_by_drug": (drugs.senior_share, RAW_DETAIL),
    "similar_prescribers": (prescribers.similar_prescribers, RAW_CLAIMS),
    "specialty_imputation": (impute_specialties, RAW_CLAIMS),
    "state_drug_class_rates": (
        places.drug_class_rates,
        RAW_CLAIMS,
        RAW_DRUG,
        RAW_TOWNS,
    ),
    "top_drugs_by_state": (places.top_products, RAW_CLAIMS),
    "top_prescribers_by_state": (places.top_prescribers, RAW_CLAIMS),
}


def build_report(lake: Lake, name: str, run_date: date) -> Audit:
    """Build a report from all rows loaded by ``run_date`` and write that curated partition."""
    builder, *input_tables = REPORTS[name]
    result = builder(*(loaded_rows(lake, table, run_date) for table in input_tables))
    return write_audited(lake, Table(CURATED, name, result.schema), result, run_date)
