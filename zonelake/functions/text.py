"""Name, flag and code expressions. Flags and codes match exactly: 'y' and 'Y ' are not 'Y'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source system codes and their dashboard labels.
FLAG_SET = "Y"
FLAG_CLEAR = "N"
INDIVIDUAL_CODE = "I"
ANTIBIOTIC = "Antibiotic"
NON_ANTIBIOTIC = "Non-antibiotic"
INDIVIDUAL = "Individual"
ORGANIZATION = "Organization"


def is_flagged(flag_col: str) -> Column:
    """Return whether the flag column is set, treating null as unset."""
    return F.col(flag_col).eqNullSafe(FLAG_SET)


def drug_type(is_antibiotic: Column) -> Column:
    """Label a drug as antibiotic or non-antibiotic."""
    return F.when(is_antibiotic, ANTIBIOTIC).otherwise(NON_ANTIBIOTIC)


def prescriber_type(code_col: str) -> Column:
    """Map an entity code to its label. Anything but ``INDIVIDUAL_CODE`` is an organization."""
    return F.when(F.col(code_col) == INDIVIDUAL_CODE, INDIVIDUAL).otherwise(
        ORGANIZATION
    )


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the names with a space. Nulls are skipped; empty strings keep the separator."""
    return F.concat_ws(" ", first_name, last_name)


def folded(text: Column | str) -> Column:
    """Trim and lowercase text to normalize manually entered names for comparison."""
    return F.lower(F.trim(text))


def folded_or_null(text: Column | str) -> Column:
    """Normalize text with :func:`folded`, returning null if the result is empty."""
    return F.nullif(folded(text), F.lit(""))
