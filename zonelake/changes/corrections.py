"""Change data capture (CDC) for claim updates and deletes, which id watermark loads miss.

The latest change to each row applies, with ties broken by the highest change id. Corrected claims
are stored in size-limited files sorted by id, and a merge rewrites only the files that contain a
changed row. Rows are soft-deleted and record their last applied change, so duplicate and
out-of-order deliveries are safe. Each change is also logged once so that it can be applied to
late-arriving rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.operators.id_ranges import IdRanges, IdBounds, id_bounds
from zonelake.operators.key_filter import Shortlist
from zonelake.operators.lookup import Lookup
from zonelake.sources.lake import FILE, Lake
from zonelake.sources.layout import repartition_for_sort
from zonelake.tables import (
    BIGINT,
    BOOLEAN,
    CLEANSED,
    RAW_CHANGES,
    RAW_CLAIMS,
    TIMESTAMP,
    Table,
    build_schema,
)
from zonelake.workspace import checkpoint, materialize_with_metric

UPDATE = "U"
DELETE = "D"
AMOUNTS = ("tot_clms", "tot_drug_cst")
CHANGE_ORDER = ("changed_at", "change_id")

# Caps the number of rows rewritten for a single change.
ROWS_PER_FILE = 1_000_000

CORRECTED_CLAIMS = Table(
    CLEANSED,
    "prescriber_drug_corrected",
    build_schema(
        RAW_CLAIMS.schema, change_id=BIGINT, changed_at=TIMESTAMP, is_deleted=BOOLEAN
    ),
    key=("id",),
)


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the updates and deletes, ignoring any other operation."""
    return changes.where(_is_valid())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each claim ``id`` as a ``change`` struct."""
    is_deleted = F.col("op") == DELETE
    change = F.struct(
        *CHANGE_ORDER,
        is_deleted.alias("is_deleted"),
        *(F.when(~is_deleted, F.col(name)).alias(name) for name in AMOUNTS),
    )
    by_claim = filter_valid_changes(changes).groupBy(F.col("row_id").alias("id"))
    return by_claim.agg(F.max(change).alias("change"))


def is_newer_change() -> Column:
    """Check whether the joined ``change`` is newer than the row's last applied change."""
    incoming_version = F.struct(
        *(F.col("change")[name].alias(name) for name in CHANGE_ORDER)
    )
    # Nulls sort first within a struct, so any change counts as newer for an uncorrected row.
    return incoming_version > F.struct(*CHANGE_ORDER)


def store_claims(
    lake: Lake,
    raw_claims: DataFrame,
    load_date: date,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Apply all logged changes to one day's claims and overwrite the ``load_date`` partition.

    Both happen in a single write, so reloading a day never restores a deleted row.
    """
    change_defaults = {
        "change_id": F.lit(None).cast(BIGINT),
        "changed_at": F.lit(None).cast(TIMESTAMP),
        "is_deleted": F.lit(False),
    }
    repartitioned = repartition_for_sort(raw_claims, ["id"])
    claims = (raw_claims if repartitioned is None else repartitioned).withColumns(
        change_defaults
    )
    if RAW_CHANGES.name in lake.table_names(RAW_CHANGES.zone):
        logged_changes = lake.read(RAW_CHANGES).where(
            IdRanges(raw_claims, "id").cover("row_id")
        )
        claims = _apply_changes(
            claims, Lookup(get_latest_changes(logged_changes), ["id"])
        )
    claims = claims.sortWithinPartitions("id")
    return lake.replace_day(
        CORRECTED_CLAIMS, claims, load_date, rows_per_file=rows_per_file
    )


def merge_changes(
    lake: Lake, changes: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Log the changes, rewrite the affected files, and return the number of files replaced.

    The merge is atomic for readers and idempotent, including when retried after a failure.

    One scan of the claims finds the affected files, which are then read once to rewrite them. If
    the changes are too large to broadcast, the first scan also materializes the candidate rows.
    """
    bounds = F.struct(
        id_bounds("change_id"), id_bounds(F.when(_is_valid(), F.col("row_id")))
    )
    changes, (change_bounds, row_bounds) = materialize_with_metric(
        checkpoint, changes, bounds
    )
    is_replay = log_changes(lake, changes, change_bounds) == 0
    latest = Lookup(get_latest_changes(changes), ["id"])
    range_filter = IdRanges(latest.table, "id", span=row_bounds).cover("id")
    target = lake.locate(CORRECTED_CLAIMS)
    candidates = None
    # A replay only changes rows after a failed merge, so its scan reads just ids and versions.
    if not latest.is_small and not is_replay:
        candidates = Shortlist.of(
            target, latest.table.select("id"), within=range_filter
        )
    stale = latest.join_few(target.where(range_filter), "inner", candidates).where(
        is_newer_change()
    )
    pending = Lookup(stale.select("id", "change", FILE), ["id"])
    # Collects only one row per affected file, regardless of the number of changes.
    files = [file for (file,) in pending.table.select(FILE).distinct().collect()]
    if files:
        file_candidates = (
            candidates.where(F.col(FILE).isin(files)) if candidates else None
        )
        claims = _apply_changes(
            lake.read_files(CORRECTED_CLAIMS, files), pending, file_candidates
        )
        lake.replace_files(CORRECTED_CLAIMS, claims, files, rows_per_file=rows_per_file)
    return len(files)


def log_changes(lake: Lake, changes: DataFrame, bounds: IdBounds | None = None) -> int:
    """Append changes that are not yet logged, reading only the log's matching change id ranges.

    Passing the change id ``bounds`` saves a scan of the changes.
    """
    range_filter = IdRanges(changes, "change_id", span=bounds).cover("change_id")
    logged_changes = lake.read(RAW_CHANGES).where(range_filter)
    new_changes = changes.dropDuplicates(["change_id"]).join(
        logged_changes, "change_id", "anti"
    )
    return lake.append(RAW_CHANGES, new_changes)


def read_merged_claims(lake: Lake) -> DataFrame:
    """Return non-deleted claims with their last applied ``change_id``, using only a table scan."""
    active_claims = lake.read(CORRECTED_CLAIMS).where("NOT is_deleted")
    return active_claims.select(*RAW_CLAIMS.columns, "change_id")


def read_corrected_rows(lake: Lake) -> DataFrame:
    """Return the current state of each corrected row and its number of logged changes."""
    by_claim = filter_valid_changes(lake.read(RAW_CHANGES)).groupBy(
        F.col("row_id").alias("id")
    )
    return (
        lake.read(CORRECTED_CLAIMS)
        .where(F.isnotnull("change_id"))
        .select("id", "change_id", "changed_at", "is_deleted", *AMOUNTS)
        .join(by_claim.agg(row_count().alias("n_changes")), "id")
    )


def _is_valid() -> Column:
    return F.col("op").isin(UPDATE, DELETE)


def _apply_changes(
    claims: DataFrame, changes: Lookup, candidates: Shortlist | None = None
) -> DataFrame:
    updates = {
        name: F.when(is_newer_change(), F.col("change")[name]).otherwise(F.col(name))
        for name in (*CHANGE_ORDER, "is_deleted", *AMOUNTS)
    }
    return (
        changes.join_few(claims, "left", candidates)
        .withColumns(updates)
        .select(claims.columns)
    )
