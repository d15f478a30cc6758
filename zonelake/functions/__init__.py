"""Column expressions shared by the jobs, implemented with built-in Spark functions only."""

from zonelake.functions.amounts import cost_per_claim, money_total, row_count, totals
from zonelake.functions.dates import folder_date, known_on, on_days, stamp
from zonelake.functions.text import (
    drug_type,
    folded,
    folded_or_null,
    full_name,
    is_flagged,
    prescriber_type,
)

__all__ = [
    "cost_per_claim",
    "drug_type",
    "folded",
    "folded_or_null",
    "folder_date",
    "full_name",
    "is_flagged",
    "known_on",
    "money_total",
    "on_days",
    "prescriber_type",
    "row_count",
    "stamp",
    "totals",
]
