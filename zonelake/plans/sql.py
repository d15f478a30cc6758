"""Independent DuckDB reference queries that define the batch jobs' expected results for tests.

Each source table is exposed as a view of the same name. Dates match the queries' defaults.
"""

PRODUCT = "brnd_name AS drug_brand_name, gnrc_name AS drug"
TOTALS = "sum(tot_clms)::BIGINT AS total_claims, sum(tot_drug_cst) AS total_cost"
RUN_DAY = '2024 AS "year", 3 AS "month", 7 AS "day"'

CLAIM_COLUMNS = f"""
prscrbr_npi AS presc_id, prscrbr_state_abrvtn AS presc_state_code, prscrbr_type AS presc_specialty,
{PRODUCT}, tot_clms AS total_claims, tot_drug_cst AS total_drug_cost,
concat_ws(' ', prscrbr_first_name, prscrbr_last_org_name) AS presc_fullname
"""

TYPE_AND_PLACE = """
CASE WHEN prscrbr_ent_cd = 'I' THEN 'Individual' ELSE 'Organization' END AS presc_type,
prscrbr_city AS presc_city, prscrbr_state_abrvtn AS prscrbr_state_code
"""


def date_parts(date_expr: str) -> str:
    """Return SQL that extracts year, month and day columns from a date expression."""
    return ", ".join(
        f'{part}({date_expr})::INT AS "{part}"' for part in ("year", "month", "day")
    )


def latest_listings(listings: str) -> str:
    """Return SQL that selects each product's highest-id listing and its antibiotic label."""
    return f"""
    SELECT *, if(antbtc_drug_flag = 'Y', 'Antibiotic', 'Non-antibiotic') AS drug_type
    FROM {listings} QUALIFY id = max(id) OVER (PARTITION BY brnd_name, gnrc_name)
    """


def drug_report(claims: str, listings: str) -> str:
    """Return SQL for the drug report over the given claims and listings relations."""
    return f"""
    SELECT {PRODUCT}, {TOTALS}, drug_type
    FROM {claims} c JOIN ({latest_listings(listings)}) d USING (brnd_name, gnrc_name)
    WHERE prscrbr_type IS NOT NULL GROUP BY brnd_name, gnrc_name, drug_type
    """


def report_as_of(as_of_date: str) -> str:
    """Return SQL for the drug report over rows inserted on or before ``as_of_date``."""
    where_clause = f"WHERE inserted_at::DATE <= {as_of_date}"
    return drug_report(
        f"(FROM prescriber_drug {where_clause})", f"(FROM drug {where_clause})"
    )


def with_weekly_load_date(table: str) -> str:
    """Return SQL adding each row's ``load_date`` over three weekly runs (null if never loaded)."""

    def above_watermark(run_date: str) -> str:
        watermark = (
            f"SELECT max(id) FROM {table} WHERE inserted_at::DATE <= '{run_date}'"
        )
        return f"coalesce(id > ({watermark}), true)"

    return f"""
    SELECT *, CASE
        WHEN inserted_at::DATE <= '2024-02-22' THEN DATE '2024-02-22'
        WHEN inserted_at::DATE <= '2024-02-29' AND {above_watermark("2024-02-22")}
            THEN DATE '2024-02-29'
        WHEN {above_watermark("2024-02-29")} THEN DATE '2024-03-07'
    END AS load_date
    FROM {table}
    """


def report_for_run(run_date: str) -> str:
    """Return SQL for the dated drug report over the rows loaded by one weekly run."""
    tables = ("prescriber_drug", "drug")
    subqueries = (
        f"(FROM ({with_weekly_load_date(table)}) WHERE load_date = {run_date})"
        for table in tables
    )
    return f"SELECT *, {date_parts(run_date)} FROM ({drug_report(*subqueries)})"


LATEST_DRUG_LISTINGS = latest_listings("drug")
LATEST_PRESCRIBER_LISTINGS = (
    "FROM prescriber QUALIFY id = max(id) OVER (PARTITION BY prscrbr_npi)"
)

FULL_LOAD = f"SELECT *, {RUN_DAY} FROM prescriber_drug"

LIMITED_LOAD = f"{FULL_LOAD} ORDER BY id LIMIT 1000000"

INCREMENTAL_LOADS = f"""
SELECT * EXCLUDE (load_date), {date_parts("load_date")}
FROM ({with_weekly_load_date("prescriber_drug")}) WHERE load_date IS NOT NULL
"""

LATE_ROWS = f"""
SELECT * EXCLUDE (load_date), {date_parts("DATE '2024-03-08'")}
FROM ({with_weekly_load_date("prescriber_drug")}) WHERE load_date IS NULL
"""

DETAIL_SNAPSHOT = f"SELECT *, {RUN_DAY} FROM prescriber_detail"

ID_RANGES = f"""
SELECT id & ~4095 AS first_id, first_id + 4095 AS last_id, count(*) AS source_rows,
       count(load_date) AS lake_rows, if(lake_rows < source_rows, 'rows_missing', 'equal') AS status
FROM ({with_weekly_load_date("prescriber_drug")}) GROUP BY first_id
"""

LOAD_IN_HALVES = """
SELECT id, 2024 AS "year", 3 AS "month",
       if(row_number() OVER (ORDER BY id) <= greatest(count(*) OVER () // 2, 1), 6, 7) AS "day"
FROM prescriber_drug
"""

LOAD_LOG = """
WITH ids AS (
    SELECT 'drug' AS table_name, id, inserted_at < '2024-03-01' AS is_old FROM drug
    UNION ALL SELECT 'prescriber', id, inserted_at < '2024-03-01' FROM prescriber
    UNION ALL SELECT 'prescriber_drug', id, false FROM prescriber_drug
    UNION ALL SELECT unnest(['drug', 'prescriber', 'prescriber_drug']), NULL, false
),
marked AS (SELECT *, max(id) FILTER (is_old) OVER (PARTITION BY table_name) AS mark FROM ids),
loads AS (
    SELECT table_name, mark, count(id) FILTER (coalesce(id > mark, true)) AS n_new,
           count(id) FILTER (is_old) AS n_old, max(id) AS max_id
    FROM marked GROUP BY table_name, mark
),
runs AS (
    SELECT 1 AS run_number, mark AS previous_max_id, n_new AS rows_loaded, * FROM loads
    UNION ALL SELECT 2, max_id, 0, * FROM loads
)
SELECT run_number, table_name, if(previous_max_id IS NULL, 'full', 'incremental') AS load_mode,
       previous_max_id, rows_loaded, n_old + n_new AS raw_rows, max_id
FROM runs
"""

CLEANSED_DRUGS = f"SELECT {PRODUCT}, drug_type, {RUN_DAY} FROM ({LATEST_DRUG_LISTINGS})"

CLEANSED_PRESCRIBERS = f"""
SELECT prscrbr_npi AS presc_id, {TYPE_AND_PLACE}, {RUN_DAY} FROM prescriber
"""

CLEANSED_CLAIMS = f"""
SELECT {CLAIM_COLUMNS}, {RUN_DAY} FROM prescriber_drug WHERE prscrbr_type IS NOT NULL
"""

CLAIMS_ALL_LAYOUTS = f"""
SELECT 'current' AS layout, {CLAIM_COLUMNS} FROM prescriber_drug WHERE prscrbr_type IS NOT NULL
UNION ALL
SELECT 'earlier', npi, nppes_provider_state, specialty_description, drug_name, generic_name,
       total_claim_count, total_drug_cost,
       concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name)
FROM prescriber_detail WHERE specialty_description IS NOT NULL
"""

PRODUCT_TOTALS = f"""
SELECT {PRODUCT}, {TOTALS} FROM prescriber_drug WHERE prscrbr_type IS NOT NULL GROUP BY 1, 2
"""

DRUG_REPORT = drug_report("prescriber_drug", "drug")

DATED_DRUG_REPORT = f"SELECT *, {RUN_DAY} FROM ({DRUG_REPORT})"

PRESCRIBER_REPORT = f"SELECT *, {RUN_DAY} FROM prescriber_detail"

WEEKLY_RUN_REPORTS = " UNION ALL ".join(
    report_for_run(f"DATE '{day}'")
    for day in ("2024-02-22", "2024-02-29", "2024-03-07")
)

REPORT_TO_DATE = drug_report(
    f"(FROM ({with_weekly_load_date('prescriber_drug')}) WHERE load_date IS NOT NULL)",
    f"(FROM ({with_weekly_load_date('drug')}) WHERE load_date IS NOT NULL)",
)

DAILY_REPORTS = f"""
SELECT report.*, {date_parts("report_date")}
FROM (SELECT DISTINCT inserted_at::DATE AS report_date FROM prescriber_drug),
     LATERAL ({report_as_of("report_date")}) report
"""

REPORT_HISTORY = f"""
SELECT DATE '2024-02-29' AS run_date, * FROM ({report_as_of("'2024-02-29'")})
UNION ALL SELECT DATE '2024-03-07', * FROM ({DRUG_REPORT})
"""

REPORT_DIFFERENCES = f"""
WITH earlier AS ({report_as_of("'2024-03-06'")}), later AS ({DRUG_REPORT})
SELECT n.*, if(o.drug_type IS NULL, 'insert', 'update') AS action,
       o.total_claims AS old_total_claims, o.total_cost AS old_total_cost,
       o.drug_type AS old_drug_type
FROM (FROM later EXCEPT FROM earlier) n LEFT JOIN earlier o USING (drug_brand_name, drug)
"""

PUBLISHED_PRESCRIBER_REPORT = "FROM prescriber_detail"

RUN_ROW_AND_FILE_COUNTS = f"""
SELECT *, least(n_rows, 20)::INT AS n_files FROM (VALUES
    ('raw', 'drug', (SELECT count(*) FROM drug)),
    ('raw', 'prescriber', (SELECT count(*) FROM prescriber)),
    ('raw', 'prescriber_drug', (SELECT count(*) FROM prescriber_drug)),
    ('cleansed', 'drug', (SELECT count(*) FROM ({CLEANSED_DRUGS}))),
    ('cleansed', 'prescriber', (SELECT count(*) FROM prescriber)),
    ('cleansed', 'prescriber_drug', (SELECT count(prscrbr_type) FROM prescriber_drug)),
    ('curated', 'drug_report', (SELECT count(*) FROM ({DRUG_REPORT}))),
    ('curated', 'prescriber_report', (SELECT count(*) FROM prescriber_detail))
) AS sizes("zone", table_name, n_rows)
"""


def _days_after_expiry(table: str, retention_start: str) -> str:
    initial_load = f"FROM {table} WHERE inserted_at < '2024-03-01'"
    return f"""
    SELECT '{table}' AS table_name, {date_parts("stored_on")},
           count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
    FROM (SELECT id, inserted_at::DATE AS stored_on {initial_load} AND inserted_at >= '{retention_start}'
          UNION ALL
          SELECT id, DATE '2024-03-07' FROM {table}
          WHERE coalesce(id > (SELECT max(id) {initial_load}), true))
    GROUP BY stored_on
    """


DAYS_AFTER_EXPIRY = f"""
{_days_after_expiry("drug", "-infinity")}
UNION ALL {_days_after_expiry("prescriber", "2024-03-01")}
UNION ALL {_days_after_expiry("prescriber_drug", "2024-02-23")}
"""
