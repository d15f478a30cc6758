"""Independent DuckDB reference queries that define the expected merge and history output."""

from zonelake.plans.sql import LATEST_PRESCRIBER_LISTINGS, TYPE_AND_PLACE, drug_report

CURRENT_PRESCRIBERS = f"""
SELECT prscrbr_npi AS presc_id, id AS listing_id, {TYPE_AND_PLACE}
FROM ({LATEST_PRESCRIBER_LISTINGS})
"""

LISTING_TIMELINE = f"""
SELECT prscrbr_npi AS presc_id, id AS listing_id, inserted_at, {TYPE_AND_PLACE}
FROM prescriber QUALIFY id = max(id) OVER (PARTITION BY prscrbr_npi, inserted_at)
"""

PRESCRIBER_VERSIONS = f"""
WITH starts AS (
    FROM ({LISTING_TIMELINE}) WINDOW w AS (PARTITION BY presc_id ORDER BY inserted_at)
    QUALIFY presc_type IS DISTINCT FROM lag(presc_type) OVER w
         OR presc_city IS DISTINCT FROM lag(presc_city) OVER w
         OR prscrbr_state_code IS DISTINCT FROM lag(prscrbr_state_code) OVER w
)
SELECT presc_id, (row_number() OVER v)::INT AS version, presc_type, presc_city, prscrbr_state_code,
       inserted_at AS valid_from, lead(inserted_at) OVER v AS valid_to
FROM starts WINDOW v AS (PARTITION BY presc_id ORDER BY inserted_at)
"""

CLAIMS_WITH_LISTING = f"""
SELECT id, prscrbr_npi AS presc_id, listing_id, presc_type, presc_city, prscrbr_state_code
FROM prescriber_drug c ASOF LEFT JOIN ({LISTING_TIMELINE}) l
    ON c.prscrbr_npi = l.presc_id AND c.inserted_at >= l.inserted_at
"""

LATEST_CHANGES = """
FROM prescriber_drug_change WHERE op IN ('U', 'D')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

CORRECTED_CLAIMS = f"""
SELECT c.* REPLACE (if(op = 'U', w.tot_clms, c.tot_clms) AS tot_clms,
                    if(op = 'U', w.tot_drug_cst, c.tot_drug_cst) AS tot_drug_cst),
       change_id
FROM prescriber_drug c LEFT JOIN ({LATEST_CHANGES}) w ON row_id = id
WHERE op IS DISTINCT FROM 'D'
"""

CORRECTED_REPORT = drug_report(f"({CORRECTED_CLAIMS})", "drug")
