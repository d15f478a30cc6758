"""Data quality checks for raw claims: validation, deduplication, profiling and volume drift."""

from collections import defaultdict
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.concurrency import run_concurrently
from zonelake.functions import row_count, totals
from zonelake.operators.grouping import aggregate_many_groups
from zonelake.operators.lookup import Lookup
from zonelake.sources.frames import create_small_df
from zonelake.sources.lake import Lake
from zonelake.tables import (
    BOOLEAN,
    CLEANSED,
    DATE_COLUMNS,
    RAW_CLAIMS,
    TEXT,
    Table,
    build_schema,
)

ACCEPTED_CLAIMS = Table(
    CLEANSED, "prescriber_drug_accepted", RAW_CLAIMS.schema, key=("id",)
)
QUARANTINED_CLAIMS = Table(
    CLEANSED,
    "prescriber_drug_quarantine",
    build_schema(RAW_CLAIMS.schema, reasons=TEXT),
    key=("id",),
)

BASELINE_DAYS = 7
DRIFT_FACTOR = 2


def add_quarantine_reasons(
    raw_claims: DataFrame, raw_prescriber: DataFrame
) -> DataFrame:
    """Add a ``reasons`` column with each claim's violated rules, comma-separated ('' if valid).

    Claims are joined to the small set of unlisted NPIs rather than the full prescriber list, which
    usually avoids shuffling the claims.
    """
    npi = "prscrbr_npi"
    claim_npis, listed_npis = (
        df.select(npi).distinct() for df in (raw_claims, raw_prescriber)
    )
    unlisted_npis = claim_npis.join(listed_npis, npi, "anti")
    unlisted_lookup = Lookup(
        unlisted_npis.withColumn("is_unlisted", F.lit(True)), [npi]
    )
    claim_count = F.col("tot_clms")
    cost = F.col("tot_drug_cst")
    rules = {
        "no_specialty": F.isnull("prscrbr_type"),
        "no_product": F.isnull("brnd_name") | F.isnull("gnrc_name"),
        "no_amount": claim_count.isNull() | cost.isNull(),
        "negative_amount": (claim_count < 0) | (cost < 0),
        "unknown_prescriber": F.col("is_unlisted"),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in rules.items())
    )
    return unlisted_lookup.join(raw_claims, identity=["id"]).select(
        *raw_claims.columns, reasons.alias("reasons")
    )


def quarantine_claims(
    lake: Lake, raw_claims: DataFrame, raw_prescriber: DataFrame, run_date: date
) -> tuple[int, int]:
    """Write each claim to the accepted or quarantine table, and return both row counts."""
    validated = add_quarantine_reasons(raw_claims, raw_prescriber)
    accepted = validated.where(F.col("reasons") == "").drop("reasons")
    rejected = validated.where(F.col("reasons") != "")
    n_accepted, n_rejected = run_concurrently(
        lake.spark,
        lambda: lake.replace_day(ACCEPTED_CLAIMS, accepted, run_date),
        lambda: lake.replace_day(QUARANTINED_CLAIMS, rejected, run_date),
    )
    return n_accepted, n_rejected


def deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate, ignoring ``id`` and ``inserted_at``. Keep the lowest id and add ``n_copies``."""
    dedup_keys = [name for name in df.columns if name not in ("id", "inserted_at")]
    deduplicated = aggregate_many_groups(
        df,
        dedup_keys,
        ["id"],
        F.min("id").alias("id"),
        F.min_by("inserted_at", "id").alias("inserted_at"),
        row_count().alias("n_copies"),
    )
    return deduplicated.select(*df.columns, "n_copies")


def column_profile(df: DataFrame) -> DataFrame:
    """Profile columns: row, null and exact distinct counts, plus blanks and max length for strings.

    Columns of the same type are profiled together, so each is read once with no cast to string.
    """
    names_by_type = defaultdict(list)
    for field in df.schema:
        names_by_type[field.dataType].append(field.name)
    stats = reduce(
        DataFrame.union,
        (
            _profile_columns(df, names, dtype == TEXT)
            for dtype, names in names_by_type.items()
        ),
    )
    columns_df = create_small_df(
        df.sparkSession,
        [(field.name, field.dataType == TEXT) for field in df.schema],
        build_schema(column_name=TEXT, is_text=BOOLEAN),
    )
    return columns_df.join(stats, "column_name", "left").select(
        "column_name",
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_rows", "n_null", "n_distinct")
        ),
        F.when(F.col("is_text"), F.zeroifnull("n_blank")).alias("n_blank"),
        "max_length",
    )


def _profile_columns(df: DataFrame, columns: list[str], is_text: bool) -> DataFrame:
    """Compute statistics for columns of the same type by aggregating their value counts."""
    value, frequency = F.col("value"), F.col("count")
    text = value if is_text else F.lit(None).cast(TEXT)
    return (
        df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .groupBy(F.get(F.lit(columns), "position").alias("column_name"))
        .agg(
            F.sum(frequency).alias("n_rows"),
            F.sum(F.when(value.isNull(), frequency)).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.sum(F.when(F.trim(text) == "", frequency)).alias("n_blank"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def compute_control_totals(stored_claims: DataFrame) -> DataFrame:
    """Return row and distinct id counts, id range and totals per partition, to validate loads."""
    return stored_claims.groupBy(*DATE_COLUMNS).agg(
        row_count().alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        *totals("tot_clms", "tot_drug_cst"),
    )


def load_drift(raw_claims: DataFrame) -> DataFrame:
    """Compare each calendar day's row count, including empty days, with the preceding week.

    ``status`` is 'low' below half that week's daily average and 'high' above twice the average. A
    row is late if a higher id arrived on an earlier day. The windows process only one row per day.
    """
    date_window = Window.orderBy("load_date")
    claims = raw_claims.select(
        "id", "prscrbr_type", F.to_date("inserted_at").alias("load_date")
    )
    watermarks = claims.groupBy("load_date").agg(
        F.max(F.max("id"))
        .over(date_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("mark")
    )
    daily_counts = (
        Lookup(watermarks, ["load_date"])
        .join(claims, identity=["id"])
        .groupBy("load_date")
        .agg(
            row_count().alias("n_rows"),
            F.count_if(F.isnull("prscrbr_type")).alias("n_no_specialty"),
            F.count_if(F.col("id") < F.col("mark")).alias("n_late"),
        )
    )
    baseline_rows = F.sum("n_rows").over(date_window.rowsBetween(-BASELINE_DAYS, -1))
    return (
        _fill_missing_days(daily_counts)
        .withColumn(
            "week_rows",
            F.when(F.row_number().over(date_window) > BASELINE_DAYS, baseline_rows),
        )
        .withColumn(
            "status", _drift_status(F.col("n_rows") * BASELINE_DAYS, F.col("week_rows"))
        )
    )


def _fill_missing_days(daily_counts: DataFrame) -> DataFrame:
    """Fill date gaps in ``daily_counts`` with zero-count rows."""
    gap = F.datediff(F.lead("load_date").over(Window.orderBy("load_date")), "load_date")
    padded = daily_counts.withColumn("n_idle", F.zeroifnull(gap - 1))
    padded = padded.withColumn("offset", F.explode(F.sequence(F.lit(0), "n_idle")))
    has_data = F.col("offset") == 0
    return padded.select(
        F.date_add("load_date", "offset").alias("load_date"),
        *(
            F.when(has_data, F.col(name)).otherwise(0).alias(name)
            for name in daily_counts.columns[1:]
        ),
    )


def _drift_status(volume: Column, baseline: Column) -> Column:
    return (
        F.when(volume * DRIFT_FACTOR < baseline, "low")
        .when(volume > baseline * DRIFT_FACTOR, "high")
        .when(baseline.isNotNull(), "normal")
    )
