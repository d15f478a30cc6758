"""Independent DuckDB reference queries that define the expected output of the exact reports."""

from zonelake.plans.sql import (
    DRUG_REPORT,
    LATEST_DRUG_LISTINGS,
    LATEST_PRESCRIBER_LISTINGS,
    PRODUCT,
    TOTALS,
    TYPE_AND_PLACE,
)

CLAIMS = "(FROM prescriber_drug WHERE prscrbr_type IS NOT NULL)"
NAMED_CLAIMS = f"(FROM {CLAIMS} WHERE brnd_name IS NOT NULL AND gnrc_name IS NOT NULL)"
PRICED_CLAIMS = f"(FROM {NAMED_CLAIMS} WHERE tot_clms > 0 AND tot_drug_cst > 0)"


def folded(column: str) -> str:
    """Return a SQL expression that trims spaces from a column and lowercases it."""
    return f"lower(trim({column}, ' '))"


DASHBOARD_CUBE = f"""
SELECT grouping(drug_type, prscrbr_state_abrvtn, prscrbr_type)::INT AS rollup_level, drug_type,
       prscrbr_state_abrvtn AS presc_state_code, prscrbr_type AS presc_specialty,
       count(DISTINCT prscrbr_npi) AS n_prescribers, {TOTALS}
FROM {CLAIMS} c JOIN ({LATEST_DRUG_LISTINGS}) d USING (brnd_name, gnrc_name)
GROUP BY CUBE (drug_type, prscrbr_state_abrvtn, prscrbr_type) HAVING count(*) > 0
"""

COST_PARETO = f"""
SELECT row_number() OVER w AS position, *, sum(total_cost) OVER w AS running_cost,
       sum(total_cost) OVER w / sum(total_cost) OVER () AS running_share
FROM ({DRUG_REPORT}) WHERE total_cost > 0
WINDOW w AS (ORDER BY total_cost DESC, drug_brand_name, drug)
"""

GENERIC_SAVINGS = f"""
WITH kinds AS (
    SELECT {folded("gnrc_name")} AS drug, {folded("gnrc_name")} = {folded("brnd_name")} AS plain,
           sum(tot_day_suply)::BIGINT AS n_days, sum(tot_drug_cst) AS spent
    FROM {NAMED_CLAIMS} WHERE tot_day_suply > 0 AND tot_drug_cst > 0 GROUP BY 1, 2
)
SELECT drug, u.n_days AS unbranded_days, u.spent AS unbranded_cost, b.n_days AS branded_days,
       b.spent AS branded_cost, b.n_days * u.spent::DOUBLE / u.n_days AS cost_if_unbranded,
       b.spent::DOUBLE / cost_if_unbranded AS price_ratio
FROM kinds u JOIN kinds b USING (drug) WHERE u.plain AND NOT b.plain
"""

SENIOR_SHARE = """
WITH ranges AS (
    SELECT generic_name, total_claim_count AS t, total_claim_count_ge65 AS known,
           CASE WHEN known IS NOT NULL THEN [known, known]
                WHEN ge65_suppress_flag = '*' THEN [1, 10]
                WHEN ge65_suppress_flag = '#' THEN [t - 10, t - 1] ELSE [0, t] END AS ends
    FROM prescriber_detail WHERE generic_name IS NOT NULL AND total_claim_count > 0
)
SELECT generic_name, sum(t)::BIGINT AS total_claims, count(*) - count(known) AS n_hidden,
       sum(least(greatest(ends[1], 0), t))::BIGINT AS senior_low,
       sum(least(greatest(ends[2], 0), t))::BIGINT AS senior_high,
       senior_low / total_claims AS share_low, senior_high / total_claims AS share_high
FROM ranges GROUP BY generic_name
"""

RELEASE_COMPARISON = f"""
WITH e AS (
    SELECT {folded("generic_name")} AS drug, npi, sum(total_claim_count) AS total_claims,
           sum(total_drug_cost) AS total_cost
    FROM prescriber_detail WHERE specialty_description IS NOT NULL AND generic_name IS NOT NULL
    GROUP BY 1, 2
),
c AS (
    SELECT {folded("gnrc_name")} AS drug, prscrbr_npi AS npi, {TOTALS}
    FROM {CLAIMS} WHERE gnrc_name IS NOT NULL GROUP BY 1, 2
)
SELECT drug, sum(e.total_claims)::BIGINT AS earlier_claims, sum(e.total_cost) AS earlier_cost,
       sum(c.total_claims)::BIGINT AS current_claims, sum(c.total_cost) AS current_cost,
       count(*) FILTER (e.npi = c.npi) AS n_kept, count(*) FILTER (c.npi IS NULL) AS n_lost,
       count(*) FILTER (e.npi IS NULL) AS n_gained
FROM e FULL JOIN c USING (drug, npi) GROUP BY 1
"""

COST_CHANGE = f"""
WITH e AS (
    SELECT {folded("generic_name")} AS drug, sum(total_claim_count)::BIGINT AS earlier_claims,
           sum(total_drug_cost) AS earlier_cost
    FROM prescriber_detail
    WHERE specialty_description IS NOT NULL AND total_claim_count > 0 AND total_drug_cost > 0
    GROUP BY 1
),
c AS (
    SELECT {folded("gnrc_name")} AS drug, sum(tot_clms)::BIGINT AS current_claims,
           sum(tot_drug_cst) AS current_cost
    FROM {CLAIMS} WHERE tot_clms > 0 AND tot_drug_cst > 0 GROUP BY 1
)
SELECT *, current_cost - earlier_cost AS cost_change,
       (current_claims - earlier_claims) * (earlier_cost::DOUBLE / earlier_claims) AS volume_effect,
       cost_change::DOUBLE - volume_effect AS price_effect
FROM e JOIN c USING (drug)
"""

CO_PRESCRIBED = f"""
WITH has AS (SELECT DISTINCT prscrbr_npi, gnrc_name FROM {CLAIMS} WHERE gnrc_name IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY gnrc_name) AS n FROM has)
SELECT a.gnrc_name AS drug_a, b.gnrc_name AS drug_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT prscrbr_npi) FROM has) / (a.n * b.n) AS lift
FROM counted a JOIN counted b USING (prscrbr_npi) WHERE a.gnrc_name < b.gnrc_name
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 20
"""

DRUG_FAMILIES = f"""
WITH RECURSIVE products AS (
    SELECT DISTINCT brnd_name, gnrc_name FROM drug WHERE brnd_name <> '' AND gnrc_name <> ''
),
reach(gnrc_name, other) AS (
    SELECT gnrc_name, gnrc_name FROM products
    UNION
    SELECT r.gnrc_name, b.gnrc_name
    FROM reach r JOIN products a ON a.gnrc_name = r.other JOIN products b USING (brnd_name)
),
named AS (SELECT gnrc_name, min(other) AS family FROM reach GROUP BY 1),
spent AS (SELECT brnd_name, gnrc_name, {TOTALS} FROM {CLAIMS} GROUP BY 1, 2)
SELECT {PRODUCT}, family, count(*) OVER w AS family_size, sum(total_cost) OVER w AS family_cost
FROM products JOIN named USING (gnrc_name) LEFT JOIN spent USING (brnd_name, gnrc_name)
WINDOW w AS (PARTITION BY family)
"""

COSTS_PER_CLAIM = f"""
SELECT id, prscrbr_npi AS presc_id, {PRODUCT}, tot_drug_cst::DOUBLE / tot_clms AS cost_per_claim
FROM {PRICED_CLAIMS}
"""

COST_OUTLIERS = f"""
WITH medians AS (
    SELECT drug_brand_name, drug,
           list_sort(list(cost_per_claim))[(count(*) + 1) // 2] AS median_cost_per_claim
    FROM ({COSTS_PER_CLAIM}) GROUP BY 1, 2
)
SELECT * FROM ({COSTS_PER_CLAIM}) JOIN medians USING (drug_brand_name, drug)
WHERE cost_per_claim > 10 * median_cost_per_claim
"""

EXPECTED_COSTS = f"""
SELECT prscrbr_npi AS presc_id, {TOTALS}, sum(tot_clms * price) AS expected_cost,
       total_cost::DOUBLE / expected_cost AS cost_ratio
FROM (
    SELECT *, (sum(tot_drug_cst) OVER w)::DOUBLE / sum(tot_clms) OVER w AS price
    FROM {PRICED_CLAIMS} WINDOW w AS (PARTITION BY brnd_name, gnrc_name)
)
GROUP BY 1
"""

TOP_PRODUCTS = f"""
SELECT presc_state_code, (row_number() OVER w)::INT AS position, * EXCLUDE (presc_state_code)
FROM (
    SELECT prscrbr_state_abrvtn AS presc_state_code, {PRODUCT}, {TOTALS}
    FROM {NAMED_CLAIMS} WHERE prscrbr_state_abrvtn IS NOT NULL GROUP BY 1, 2, 3
)
WHERE total_cost IS NOT NULL
WINDOW w AS (PARTITION BY presc_state_code ORDER BY total_cost DESC, drug_brand_name, drug)
QUALIFY position <= 10
"""

TOP_PRESCRIBERS = f"""
SELECT presc_state_code, presc_id, presc_fullname, (rank() OVER w)::INT AS claims_rank,
       total_claims, total_cost
FROM (
    SELECT prscrbr_state_abrvtn AS presc_state_code, prscrbr_npi AS presc_id, {TOTALS},
           arg_max(concat_ws(' ', prscrbr_first_name, prscrbr_last_org_name), id) AS presc_fullname
    FROM {CLAIMS} WHERE prscrbr_state_abrvtn IS NOT NULL GROUP BY 1, 2
)
WHERE total_claims IS NOT NULL
WINDOW w AS (PARTITION BY presc_state_code ORDER BY total_claims DESC) QUALIFY claims_rank <= 5
"""

DRUG_CLASS_RATES = f"""
WITH states AS (
    SELECT prscrbr_state_abrvtn AS presc_state_code,
           coalesce(sum(tot_clms), 0)::BIGINT AS total_claims,
           coalesce(sum(tot_clms) FILTER (antbtc_drug_flag = 'Y'), 0)::BIGINT AS antibiotic_claims,
           coalesce(sum(tot_clms) FILTER (opioid_drug_flag = 'Y'), 0)::BIGINT AS opioid_claims,
           coalesce(sum(tot_clms) FILTER (antpsyct_drug_flag = 'Y'), 0)::BIGINT
               AS antipsychotic_claims
    FROM {CLAIMS} c LEFT JOIN ({LATEST_DRUG_LISTINGS}) d USING (brnd_name, gnrc_name)
    WHERE prscrbr_state_abrvtn IS NOT NULL GROUP BY 1
),
residents AS (SELECT state_code, sum(population)::BIGINT AS population FROM state_city GROUP BY 1)
SELECT states.*, population,
       if(population > 0, 1000 * antibiotic_claims / population, NULL) AS antibiotic_per_1000
FROM states LEFT JOIN residents ON state_code = presc_state_code
"""

CITY_REPORT = f"""
WITH homes AS (
    SELECT prscrbr_npi, {folded("prscrbr_state_abrvtn")} AS state_code,
           {folded("prscrbr_city")} AS city
    FROM ({LATEST_PRESCRIBER_LISTINGS})
),
cities AS (
    SELECT state_code, city, count(DISTINCT prscrbr_npi) AS n_prescribers, {TOTALS}
    FROM homes LEFT JOIN {CLAIMS} USING (prscrbr_npi)
    WHERE state_code <> '' AND city <> '' GROUP BY 1, 2
),
towns AS (
    SELECT {folded("state_code")} AS state_code, {folded("city")} AS city,
           sum(population)::BIGINT AS population,
           list_unique(regexp_extract_all(string_agg(zips, ' '), '[^ ]+'))::BIGINT AS n_zips
    FROM state_city GROUP BY 1, 2
)
SELECT cities.*, population, coalesce(n_zips, 0) AS n_zips
FROM cities LEFT JOIN towns USING (state_code, city)
"""

PRESCRIBER_SUMMARY = f"""
WITH listed AS (SELECT prscrbr_npi, {TYPE_AND_PLACE} FROM ({LATEST_PRESCRIBER_LISTINGS})),
claimed AS (
    SELECT prscrbr_npi, count(*) AS n_rows, count(DISTINCT gnrc_name) AS n_drugs, {TOTALS}
    FROM {CLAIMS} GROUP BY 1
),
tops AS (
    SELECT prscrbr_npi, gnrc_name AS top_drug FROM {CLAIMS}
    WHERE gnrc_name IS NOT NULL AND tot_clms IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY prscrbr_npi ORDER BY sum(tot_clms) DESC, gnrc_name) = 1
)
SELECT prscrbr_npi AS presc_id, presc_type, presc_city, prscrbr_state_code,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_drugs, 0) AS n_drugs, total_claims, total_cost,
       top_drug
FROM listed FULL JOIN claimed USING (prscrbr_npi) LEFT JOIN tops USING (prscrbr_npi)
"""

HIGH_ANTIBIOTIC_PRESCRIBERS = f"""
WITH peers AS (
    SELECT prscrbr_type AS presc_specialty, prscrbr_npi AS presc_id,
           (sum(tot_clms) FILTER (antbtc_drug_flag = 'Y'))::BIGINT AS antibiotic_claims,
           sum(tot_clms)::BIGINT AS total_claims
    FROM {CLAIMS} c LEFT JOIN ({LATEST_DRUG_LISTINGS}) d USING (brnd_name, gnrc_name)
    WHERE tot_clms > 0 GROUP BY 1, 2 HAVING antibiotic_claims > 0
),
thresholds AS (
    SELECT presc_specialty, count(*) AS n_peers,
           list_sort(list(antibiotic_claims))[ceil(9 * count(*) / 10)::BIGINT] AS threshold
    FROM peers GROUP BY 1
)
SELECT * FROM peers JOIN thresholds USING (presc_specialty) WHERE antibiotic_claims >= threshold
"""

PRACTICE_NETWORKS = f"""
WITH RECURSIVE addresses AS (
    SELECT prscrbr_npi, {folded("prscrbr_st1")} AS street, {folded("prscrbr_city")} AS city,
           {folded("prscrbr_state_abrvtn")} AS state
    FROM prescriber WHERE street <> '' AND city <> '' AND state <> ''
),
links AS (
    SELECT DISTINCT a.prscrbr_npi AS one, b.prscrbr_npi AS another
    FROM addresses a JOIN addresses b USING (street, city, state)
),
reach(presc_id, other) AS (
    SELECT prscrbr_npi, prscrbr_npi FROM prescriber
    UNION
    SELECT presc_id, another FROM reach JOIN links ON one = other
)
SELECT presc_id, min(other) AS network_id, count(*) AS network_size FROM reach GROUP BY 1
"""

DENORMALIZED_CLAIMS = f"""
SELECT c.id, {PRODUCT}, drug_type, prscrbr_npi AS presc_id, p.prscrbr_city AS presc_city,
       p.prscrbr_state_abrvtn AS prscrbr_state_code, tot_clms AS total_claims,
       tot_drug_cst AS total_drug_cost
FROM {CLAIMS} c
LEFT JOIN ({LATEST_DRUG_LISTINGS}) d USING (brnd_name, gnrc_name)
LEFT JOIN ({LATEST_PRESCRIBER_LISTINGS}) p USING (prscrbr_npi)
"""
