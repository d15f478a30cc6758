"""Incrementally apply corrections to the stored drug report without re-aggregating all claims.

A merge emits deltas only for changes newer than a row's last applied change: it retracts the old
amounts and, unless the row is deleted, adds the new ones. Deltas are persisted before being added
to the totals, which record the last merge they include, so the next merge completes an interrupted
one. Counts of rows and non-null amounts are also maintained, so a product is dropped when it has
no rows left and a total becomes null when it has no non-null amounts left.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.changes.corrections import (
    CHANGE_ORDER,
    is_newer_change,
    get_latest_changes,
)
from zonelake.functions import money_total
from zonelake.operators.id_ranges import IdRanges
from zonelake.operators.latest import get_latest_rows
from zonelake.operators.lookup import Lookup
from zonelake.plans.cleanse import clean_claims
from zonelake.plans.reports import PRODUCT_TOTALS, label_products
from zonelake.sources.lake import Lake
from zonelake.tables import (
    BIGINT,
    CURATED,
    DRUG_REPORT,
    INT,
    MONEY,
    PRODUCT_KEY,
    TEXT,
    TIMESTAMP,
    Table,
    build_schema,
)
from zonelake.workspace import save

_DELTA_SCHEMA = build_schema(sign=INT, total_claims=INT, total_drug_cost=MONEY)
_COUNTS_SCHEMA = build_schema(n_rows=BIGINT, n_with_claims=BIGINT, n_with_cost=BIGINT)

REPORT_DELTAS = Table(
    CURATED,
    "drug_report_postings",
    build_schema(
        merge_number=INT,
        id=BIGINT,
        drug_brand_name=TEXT,
        drug=TEXT,
        changed_at=TIMESTAMP,
        change_id=BIGINT,
        taken_out=_DELTA_SCHEMA,
        put_in=_DELTA_SCHEMA,
    ),
    dated=False,
)
CORRECTED_TOTALS = Table(
    CURATED,
    "product_totals_corrected",
    build_schema(PRODUCT_TOTALS.schema, _COUNTS_SCHEMA, merge_number=INT),
    key=PRODUCT_KEY,
    dated=False,
)
CORRECTED_REPORT = Table(
    CURATED, "drug_report_corrected", DRUG_REPORT.schema, key=PRODUCT_KEY, dated=False
)


def initialize_report(lake: Lake, raw_claims: DataFrame, drugs: DataFrame) -> int:
    """Write the report and its totals from the uncorrected claims, discarding earlier merges."""
    if REPORT_DELTAS.name in lake.table_names(REPORT_DELTAS.zone):
        lake.replace(REPORT_DELTAS, lake.read(REPORT_DELTAS).limit(0))
    totals = _aggregate_deltas(clean_claims(raw_claims).withColumn("sign", F.lit(1)))
    return _write_report_and_totals(lake, totals, drugs, merge_number=0)


def merge_into_report(
    lake: Lake, changes: DataFrame, raw_claims: DataFrame, drugs: DataFrame
) -> int:
    """Apply changes to the stored report and return the number of claim rows that changed.

    ``raw_claims`` must be the uncorrected rows used to initialize the report; only the ranges
    containing changed ids are read. Rerunning a merge leaves all stored files unchanged.
    """
    totals = lake.read(CORRECTED_TOTALS)
    merge_number = totals.agg(F.zeroifnull(F.max("merge_number"))).first()[0] + 1
    deltas = _compute_deltas(lake, changes, raw_claims).withColumn(
        "merge_number", F.lit(merge_number)
    )
    n_changed = lake.append(REPORT_DELTAS, deltas)

    pending = lake.read(REPORT_DELTAS).where(F.col("merge_number") == merge_number)
    if n_changed or not pending.isEmpty():
        net_deltas = _aggregate_deltas(
            pending.select(*PRODUCT_KEY, F.inline(F.array("taken_out", "put_in")))
        )
        sums = [
            F.sum(name).alias(name)
            for name in net_deltas.columns
            if name not in PRODUCT_KEY
        ]
        merged = (
            totals.select(net_deltas.columns)
            .union(net_deltas)
            .groupBy(*PRODUCT_KEY)
            .agg(*sums)
        )
        _write_report_and_totals(lake, merged, drugs, merge_number)
    return n_changed


def _compute_deltas(lake: Lake, changes: DataFrame, raw_claims: DataFrame) -> DataFrame:
    """Return the deltas that retract each changed row's old amounts and add its new ones."""
    latest = Lookup(get_latest_changes(changes), ["id"])
    range_filter = IdRanges(latest.table, "id").cover("id")
    original = _build_delta_struct(F.lit(1), "total_claims", "total_drug_cost").alias(
        "put_in"
    )
    versions = (
        lake.read(REPORT_DELTAS)
        .select("id", *PRODUCT_KEY, *CHANGE_ORDER, "put_in")
        .unionByName(
            clean_claims(raw_claims, "id").select("id", *PRODUCT_KEY, original), True
        )
    )
    current = get_latest_rows(
        latest.join_few(versions.where(range_filter), "inner"), ["id"], CHANGE_ORDER
    )
    retraction = _build_delta_struct(
        -F.col("put_in.sign"), "put_in.total_claims", "put_in.total_drug_cost"
    )
    new_sign = (~F.col("change.is_deleted")).cast("int")
    return current.where(is_newer_change()).select(
        "id",
        *PRODUCT_KEY,
        *(f"change.{name}" for name in CHANGE_ORDER),
        retraction.alias("taken_out"),
        _build_delta_struct(new_sign, "change.tot_clms", "change.tot_drug_cst").alias(
            "put_in"
        ),
    )


def _build_delta_struct(sign: Column, claims_column: str, cost_column: str) -> Column:
    return F.struct(sign, claims_column, cost_column).cast(_DELTA_SCHEMA)


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the signed amounts, row counts and non-null counts for each product."""
    sign = F.col("sign")
    claims = F.col("total_claims")
    cost = F.col("total_drug_cost")
    return deltas.groupBy(*PRODUCT_KEY).agg(
        F.sum(sign * claims.cast(BIGINT)).alias("total_claims"),
        money_total(sign * cost).alias("total_cost"),
        F.sum(sign).alias("n_rows"),
        F.sum(F.when(claims.isNotNull(), sign)).alias("n_with_claims"),
        F.sum(F.when(cost.isNotNull(), sign)).alias("n_with_cost"),
    )


def _write_report_and_totals(
    lake: Lake, totals: DataFrame, drugs: DataFrame, merge_number: int
) -> int:
    """Write the report, then the totals. The totals must be last because they commit the merge."""
    totals = save(totals)
    active_products = totals.where(F.col("n_rows") > 0).withColumns(
        {
            "total_claims": F.when(F.col("n_with_claims") > 0, F.col("total_claims")),
            "total_cost": F.when(F.col("n_with_cost") > 0, F.col("total_cost")),
        }
    )
    n_products = lake.replace(CORRECTED_REPORT, label_products(active_products, drugs))
    lake.replace(
        CORRECTED_TOTALS, totals.withColumn("merge_number", F.lit(merge_number))
    )
    return n_products
