"""Independent DuckDB reference queries used to test the data quality checks.

The two name matchers are omitted because DuckDB measures edit distance in bytes, not characters.
"""

from zonelake.plans.sql import (
    CLEANSED_DRUGS,
    DRUG_REPORT,
    LATEST_DRUG_LISTINGS,
    LATEST_PRESCRIBER_LISTINGS,
    PRODUCT,
    TOTALS,
)
from zonelake.tables import RAW_CLAIMS, TEXT

STAGE_ROW_COUNTS = f"""
SELECT 'drug' AS dataset, count(*) AS rows_in, (SELECT count(*) FROM ({CLEANSED_DRUGS})) AS rows_out
FROM drug
UNION ALL SELECT 'prescriber', count(*), count(*) FROM prescriber
UNION ALL SELECT 'prescriber_drug', count(*), count(prscrbr_type) FROM prescriber_drug
UNION ALL SELECT 'drug_report', count(prscrbr_type), (SELECT count(*) FROM ({DRUG_REPORT}))
FROM prescriber_drug
UNION ALL SELECT 'prescriber_report', count(*), count(*) FROM prescriber_detail
"""

REPORT_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY drug_brand_name, drug))::INT AS position, *
FROM ({DRUG_REPORT}) ORDER BY position LIMIT 10
"""

QUARANTINED_CLAIMS = """
SELECT * FROM (
    SELECT id, prscrbr_npi, concat_ws(',',
        if(prscrbr_type IS NULL, 'no_specialty', NULL),
        if(brnd_name IS NULL OR gnrc_name IS NULL, 'no_product', NULL),
        if(tot_clms IS NULL OR tot_drug_cst IS NULL, 'no_amount', NULL),
        if(tot_clms < 0 OR tot_drug_cst < 0, 'negative_amount', NULL),
        if(prscrbr_npi IN (SELECT prscrbr_npi FROM prescriber), NULL, 'unknown_prescriber')
    ) AS reasons
    FROM prescriber_drug
)
WHERE reasons <> ''
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct,
           if({is_text}, count(*) FILTER (trim({name}::TEXT, ' ') = ''), NULL) AS n_blank,
           if({is_text}, max(length({name}::TEXT))::INT, NULL) AS max_length
    FROM prescriber_drug
    """
    for name, is_text in (
        (column.name, column.dataType == TEXT) for column in RAW_CLAIMS.schema
    )
)

DEDUPLICATED_CLAIMS = f"""
SELECT *, count(*) OVER copies AS n_copies FROM prescriber_drug
WINDOW copies AS (PARTITION BY {", ".join(RAW_CLAIMS.columns[1:-1])})
QUALIFY id = min(id) OVER copies
"""

LOAD_DRIFT = """
WITH calendar AS (
    SELECT unnest(generate_series(min(arrival), max(arrival), INTERVAL 1 DAY))::DATE AS load_date
    FROM (SELECT inserted_at::DATE AS arrival FROM prescriber_drug)
),
marks AS (
    SELECT load_date, (SELECT max(id) FROM prescriber_drug WHERE inserted_at < load_date) AS mark
    FROM calendar
),
daily AS (
    SELECT load_date, count(id) AS n_rows, count(id) - count(prscrbr_type) AS n_no_specialty,
           count(*) FILTER (id < mark) AS n_late
    FROM marks LEFT JOIN prescriber_drug ON inserted_at::DATE = load_date GROUP BY load_date
),
weeks AS (
    SELECT *, (SELECT if(count(*) = 7, sum(n_rows)::BIGINT, NULL) FROM daily e
               WHERE d.load_date - e.load_date BETWEEN 1 AND 7) AS week_rows
    FROM daily d
)
SELECT *, CASE WHEN week_rows IS NULL THEN NULL WHEN 14 * n_rows < week_rows THEN 'low'
               WHEN 7 * n_rows > 2 * week_rows THEN 'high' ELSE 'normal' END AS status
FROM weeks
"""

REPORT_RECONCILIATION = f"""
SELECT CASE WHEN prscrbr_type IS NULL THEN 'no_specialty'
            WHEN brnd_name IS NULL OR gnrc_name IS NULL THEN 'null_name'
            WHEN drug_type IS NULL THEN 'not_listed' ELSE 'reported' END AS outcome,
       count(*) AS n_rows, {TOTALS}
FROM prescriber_drug LEFT JOIN ({LATEST_DRUG_LISTINGS}) d USING (brnd_name, gnrc_name) GROUP BY 1
"""

UNMATCHED_PRODUCTS = f"""
WITH claims AS (FROM prescriber_drug WHERE prscrbr_type IS NOT NULL)
SELECT 'claims_only' AS side, {PRODUCT}, count(*) AS n_rows, {TOTALS}
FROM claims ANTI JOIN drug USING (brnd_name, gnrc_name) GROUP BY 2, 3
UNION ALL
SELECT 'listed_only', brnd_name, gnrc_name, count(*), NULL, NULL
FROM drug ANTI JOIN claims USING (brnd_name, gnrc_name) GROUP BY 2, 3
"""

FLAG_CONFLICTS = f"""
SELECT *, 2 * if(drug_type = 'Antibiotic', n_antibiotic, n_rows - n_antibiotic) < n_rows
    AS against_majority
FROM (
    SELECT {PRODUCT}, count(*) AS n_rows, count(*) FILTER (antbtc_drug_flag = 'Y') AS n_antibiotic,
           count(*) - count(*) FILTER (antbtc_drug_flag IN ('Y', 'N')) AS n_odd_flags,
           if(max(id) = max(id) FILTER (antbtc_drug_flag = 'Y'), 'Antibiotic', 'Non-antibiotic')
               AS drug_type
    FROM drug GROUP BY 1, 2
)
WHERE 0 < n_antibiotic AND n_antibiotic < n_rows
"""

DETAIL_VIOLATIONS = """
WITH d AS (
    SELECT *, bene_count::BIGINT AS b, bene_count_ge65 AS b65,
           total_claim_count::BIGINT AS c, total_claim_count_ge65 AS c65
    FROM prescriber_detail
)
SELECT nppes_provider_state, count(*) AS n_rows,
       count(*) FILTER (list_has_any([b, b65, c65], range(1, 11))) AS n_small_count_shown,
       count(*) FILTER (list_has_any([b - b65, c - c65], range(1, 11))) AS n_small_count_derivable,
       count(*) FILTER (coalesce(b65::TEXT, bene_count_ge65_suppress_flag) IS NULL
                        OR coalesce(c65::TEXT, ge65_suppress_flag) IS NULL)
           AS n_hidden_without_flag,
       count(*) FILTER (b < b65 OR c < c65 OR total_day_supply < total_day_supply_ge65
                        OR total_drug_cost < total_drug_cost_ge65) AS n_seniors_above_total,
       count(*) FILTER (c < b) AS n_more_patients_than_claims
FROM d GROUP BY 1
"""

LISTING_CONSISTENCY = f"""
SELECT *, CASE WHEN listing_id IS NULL THEN 'unlisted'
               WHEN n_other_state > 0 OR n_other_specialty > 0 THEN 'differs'
               ELSE 'ok' END AS status
FROM (
    SELECT prscrbr_npi AS presc_id, l.id AS listing_id, count(*) AS n_rows,
           count(*) FILTER (c.prscrbr_state_abrvtn <> l.prscrbr_state_abrvtn) AS n_other_state,
           count(*) FILTER (c.prscrbr_type <> l.prscrbr_type) AS n_other_specialty
    FROM prescriber_drug c LEFT JOIN ({LATEST_PRESCRIBER_LISTINGS}) l USING (prscrbr_npi)
    GROUP BY 1, 2
)
"""
