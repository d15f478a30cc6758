"""Preconfigured entry points for the batch jobs.

Each takes a directory of source exports, runs its job in a new lake under the shared directory, and
returns the stored output. Jobs that publish use the session's read store.
"""

from collections.abc import Mapping
from contextlib import suppress
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.concurrency import run_concurrently
from zonelake.functions import known_on, row_count, stamp
from zonelake.plans import cleanse, reports
from zonelake.plans.repair import compare_with_source, repair_late_rows
from zonelake.plans.replay import DAILY, RUN_DATE, WEEKLY, replay_runs
from zonelake.sources.frames import create_small_df
from zonelake.sources.lake import Lake
from zonelake.sources.layout import TARGET_FILES
from zonelake.sources.source import ParquetSource, read_tables
from zonelake.sources.upkeep import store_by_insertion_day
from zonelake.tables import (
    BIGINT,
    DATE_COLUMNS,
    DRUG_REPORT,
    INT,
    PRESCRIBER_REPORT,
    RAW_CLAIMS,
    RAW_DETAIL,
    RAW_DRUG,
    RAW_PRESCRIBER,
    TEXT,
    Table,
    build_schema,
)

FIRST_LOAD_LIMIT = 1_000_000
RETENTION_DAYS = {RAW_CLAIMS: 14, RAW_PRESCRIBER: 7}

_LOAD_LOG_SCHEMA = build_schema(
    run_number=INT,
    table_name=TEXT,
    load_mode=TEXT,
    previous_max_id=BIGINT,
    rows_loaded=BIGINT,
    raw_rows=BIGINT,
    max_id=BIGINT,
)


def drug_claims_by_drug(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return claim and cost totals per product, including unlisted ones the report excludes."""
    (raw_claims,) = read_tables(spark, source_dir, RAW_CLAIMS)
    return reports.aggregate_product_totals(cleanse.clean_claims(raw_claims))
