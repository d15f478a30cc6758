"""Independent DuckDB reference queries for testing the date-partitioned layout."""

from zonelake.plans.sql import TOTALS, date_parts

CLAIMS_BY_INSERTION_DAY = f"SELECT *, {date_parts('inserted_at')} FROM prescriber_drug"

CLAIMS_FOR_TWO_DAYS = """
SELECT * FROM prescriber_drug WHERE inserted_at::DATE IN ('2024-02-18', '2024-02-29')
"""

DAY_TOTALS_AFTER_OVERWRITE = f"""
SELECT {date_parts("inserted_at")}, count(*) AS n_rows, {TOTALS}
FROM prescriber_drug WHERE inserted_at::DATE <> '2024-02-20' OR prscrbr_type IS NOT NULL
GROUP BY 1, 2, 3
"""
