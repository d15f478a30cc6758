"""Command-line interface for running data lake jobs from a shell or a scheduler.

Spark is configured through spark-submit or spark-defaults.conf. Database credentials come from
the environment: ZONELAKE_SOURCE_USER and ZONELAKE_SOURCE_PASSWORD for --source, and
ZONELAKE_STORE_USER and ZONELAKE_STORE_PASSWORD for --store.
"""

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from zonelake.analytics.star import load_star_increment
from zonelake.catalog import REPORTS, build_report
from zonelake.changes.corrections import store_claims
from zonelake.changes.prescribers import merge_listings
from zonelake.plans import stages
from zonelake.plans.backfill import backfill_drug_report
from zonelake.plans.cleanse import clean_drugs
from zonelake.plans.daily import run_daily
from zonelake.plans.ingest import ingest, loaded_rows
from zonelake.plans.publish import publish_day, publish_history, stored_report
from zonelake.plans.repair import compare_with_source, repair_late_rows
from zonelake.quality.claims import quarantine_claims
from zonelake.sources.database import MAX_CONNECTIONS, Database
from zonelake.sources.lake import Lake
from zonelake.sources.layout import TARGET_FILES
from zonelake.sources.read_store import ReadStore
from zonelake.sources.source import ParquetSource, Source
from zonelake.sources.upkeep import build_inventory, repartition_day
from zonelake.streaming import jobs
from zonelake.streaming.feed import Feed
from zonelake.tables import (
    RAW_CLAIMS,
    RAW_DETAIL,
    RAW_DRUG,
    RAW_PRESCRIBER,
    RAW_TOWNS,
    ZONES,
    Table,
    build_schema,
)

MAX_DISPLAYED_RANGES = 20

SOURCE_TABLES = {
    table.name: table
    for table in (RAW_DRUG, RAW_PRESCRIBER, RAW_CLAIMS, RAW_TOWNS, RAW_DETAIL)
}
LAKE_TABLES = {
    str(table): table
    for table in (*SOURCE_TABLES.values(), *(s.output for s in stages.ALL))
}
STREAMS = {
    "claims": jobs.cleanse_claims,
    "drugs": jobs.maintain_drug_catalog,
    "report": lambda feed, lake: jobs.maintain_drug_report(
        feed, lake, clean_drugs(lake.read(RAW_DRUG))
    ),
    "monitor": jobs.monitor_load,
    "changes": jobs.apply_changes,
}


def _daily(lake: Lake, args: Namespace) -> None:
    """Run or resume the daily pipeline: ingest, cleanse, report and, with --store, publish."""
    run_daily(
        _create_source(lake, args),
        lake,
        _create_read_store(lake, args),
        args.date,
        first_load_limit=args.limit,
        files=args.files,
        rows_per_file=args.rows_per_file,
        to_date=args.to_date,
        prescriber_report=args.prescriber_report,
    )


def _ingest(lake: Lake, args: Namespace) -> None:
    """Incrementally load one source table into the raw zone."""
    table = SOURCE_TABLES[args.table]
    n_files = args.files if args.rows_per_file else _get_target_files(args)
    options = {
        "limit": args.limit,
        "files": n_files,
        "rows_per_file": args.rows_per_file,
    }
    ingest(_create_source(lake, args), lake, table, _get_run_date(args), **options)


def _verify(lake: Lake, args: Namespace) -> None:
    """Compare a raw table with its source and fail with the first mismatched ID ranges, if any."""
    ranges_df = compare_with_source(
        _create_source(lake, args), lake, SOURCE_TABLES[args.id_table]
    )
    if (
        mismatches := ranges_df.where("status <> 'equal'")
        .orderBy("first_id")
        .take(MAX_DISPLAYED_RANGES)
    ):
        lines = (
            f"ids {row.first_id} to {row.last_id}: {row.status}" for row in mismatches
        )
        raise SystemExit("\n".join(lines))


def _repair(lake: Lake, args: Namespace) -> None:
    """Load late-arriving rows that were skipped by the ID high-water mark."""
    repair_late_rows(
        _create_source(lake, args),
        lake,
        SOURCE_TABLES[args.id_table],
        _get_run_date(args),
    )


def _quarantine(lake: Lake, args: Namespace) -> None:
    """Split one day's raw claims into accepted and quarantined records."""
    run_date = _get_run_date(args)
    quarantine_claims(
        lake,
        lake.read_day(RAW_CLAIMS, run_date),
        loaded_rows(lake, RAW_PRESCRIBER, run_date),
        run_date,
    )


def _load_star(lake: Lake, args: Namespace) -> None:
    """Merge one day's load and its logged corrections into the current prescribers and claims."""
    run_date = _get_run_date(args)
    merge_listings(lake, lake.read_day(RAW_PRESCRIBER, run_date))
    store_claims(lake, lake.read_day(RAW_CLAIMS, run_date), run_date)


def _star(lake: Lake, args: Namespace) -> None:
    """Load one day's claims into the dashboards' fact and dimension tables."""
    run_date = _get_run_date(args)
    dimension_dfs = (
        loaded_rows(lake, table, run_date) for table in (RAW_DRUG, RAW_PRESCRIBER)
    )
    load_star_increment(lake, lake.read_day(RAW_CLAIMS, run_date), *dimension_dfs)


def _build_report(lake: Lake, args: Namespace) -> None:
    """Build a named report from the raw zone into the curated zone; with --store, publish it."""
    report = build_report(lake, args.report, _get_run_date(args))
    if store := _create_read_store(lake, args):
        publish_day(lake, store, report.table, report.day)


def _backfill(lake: Lake, args: Namespace) -> None:
    """Backfill the drug report for --date, or every past day, from all rows as of that day."""
    days = [args.date] if args.date else None
    backfill_drug_report(lake, lake.read(RAW_CLAIMS), lake.read(RAW_DRUG), days)


def _publish(lake: Lake, args: Namespace) -> None:
    """Publish an existing date partition of any curated report without rebuilding it."""
    run_date = _get_run_date(args)
    publish = publish_history if args.history else publish_day
    try:
        publish(
            lake,
            _create_read_store(lake, args),
            stored_report(lake, args.name, run_date),
            run_date,
        )
    except LookupError as exc:
        raise SystemExit(str(exc)) from exc


def _resize(lake: Lake, args: Namespace) -> None:
    """Compact or split the files in one date partition of a table."""
    repartition_day(
        lake, LAKE_TABLES[args.lake_table], _get_run_date(args), _get_target_files(args)
    )


def _show_inventory(lake: Lake, _args: Namespace) -> None:
    """Show the date partitions, file count and size in bytes of each stored table."""
    # The inventory does not open any files, so an empty schema is enough.
    tables = [
        Table(zone, name, build_schema())
        for zone in ZONES
        for name in lake.table_names(zone)
    ]
    if not tables:
        raise SystemExit(f"there are no tables in {lake.root}")
    build_inventory(lake, tables).show(len(tables), truncate=False)


def _stream(lake: Lake, args: Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    feed_options = (
        args.files_per_batch,
        args.interval,
        args.state_partitions,
        args.max_file_age,
    )
    feed = Feed(lake.spark, args.landing, args.progress, *feed_options)
    STREAMS[args.stream](feed, lake).awaitTermination()


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise ArgumentTypeError("expected a name, '=' and a value")
    return name, value


def _zone_root(text: str) -> tuple[str, str]:
    zone, _, root = text.partition("=")
    if zone not in ZONES or not root:
        raise ArgumentTypeError(
            f"expected one of {', '.join(ZONES)}, then '=' and a path"
        )
    return zone, root


_JDBC_OPTION = {"type": _option, "action": "append", "metavar": "NAME=VALUE"}

ARGUMENTS = {
    "table": {"choices": SOURCE_TABLES},
    "id_table": {
        "choices": [name for name, table in SOURCE_TABLES.items() if table.has_ids]
    },
    "lake_table": {
        "choices": LAKE_TABLES,
        "metavar": "table",
        "help": "one of %(choices)s",
    },
    "report": {"choices": REPORTS, "metavar": "name", "help": "one of %(choices)s"},
    "name": {
        "nargs": "?",
        "default": "drug_report",
        "help": "a curated table (%(default)s)",
    },
    "stream": {"choices": STREAMS},
    "--lake": {"help": "path or URI of the lake"},
    "--zone": {
        "type": _zone_root,
        "action": "append",
        "metavar": "ZONE=URI",
        "help": "a zone that has a place of its own, such as raw=s3a://landing",
    },
    "--source": {
        "help": "JDBC URL of the source database, or a folder of Parquet exports"
    },
    "--source-driver": {"metavar": "CLASS", "help": "JDBC driver class of the source"},
    "--source-option": _JDBC_OPTION
    | {"help": "a JDBC option of the source; may be repeated"},
    "--store": {"help": "JDBC URL of the read store"},
    "--store-driver": {
        "metavar": "CLASS",
        "help": "JDBC driver class of the read store",
    },
    "--store-option": _JDBC_OPTION
    | {"help": "a JDBC option of the read store; may be repeated"},
    "--connections": {
        "type": int,
        "default": MAX_CONNECTIONS,
        "help": "most connections per database",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "the day to work on, such as 2024-03-07",
    },
    "--limit": {"type": int, "help": "most rows of the very first load"},
    "--files": {
        "type": int,
        "help": f"files per table ({TARGET_FILES}; for daily, one per task)",
    },
    "--rows-per-file": {
        "type": int,
        "help": "instead of --files: most rows in one file",
    },
    "--prescriber-report": {
        "action": "store_true",
        "help": "also build the prescriber report",
    },
    "--to-date": {"action": "store_true", "help": "also report on all runs so far"},
    "--history": {
        "action": "store_true",
        "help": "add to the dated history instead of replacing",
    },
    "--landing": {"help": "folder in which Parquet files arrive"},
    "--progress": {"help": "shared folder in which the stream saves its progress"},
    "--files-per-batch": {"type": int, "help": "most files in one batch"},
    "--interval": {
        "help": "keep running, with batches this far apart, such as '1 minute'"
    },
    "--state-partitions": {
        "type": int,
        "help": "stores of running totals; one per core if unset",
    },
    "--max-file-age": {
        "help": "skip and forget files this much older than the newest, such as 7d"
    },
    "--keep-replaced": {
        "type": int,
        "help": "replaced copies of its own files to keep (all)",
    },
}

_SOURCE_FLAGS = "--source-driver --source-option"
_STORE_FLAGS = "--store-driver --store-option"
_LOAD_FLAGS = f"--date --limit --files --rows-per-file --connections {_SOURCE_FLAGS}"

# Command name -> (handler, required arguments, optional arguments).
COMMANDS = {
    "daily": (
        _daily,
        "--source",
        f"{_LOAD_FLAGS} --to-date --prescriber-report --store {_STORE_FLAGS}",
    ),
    "ingest": (_ingest, "table --source", _LOAD_FLAGS),
    "verify": (_verify, "id_table --source", f"--connections {_SOURCE_FLAGS}"),
    "repair": (_repair, "id_table --source", f"--date --connections {_SOURCE_FLAGS}"),
    "quarantine": (_quarantine, "", "--date"),
    "merge": (_load_star, "", "--date"),
    "star": (_star, "", "--date"),
    "report": (_build_report, "report", f"--date --store --connections {_STORE_FLAGS}"),
    "backfill": (_backfill, "", "--date"),
    "publish": (
        _publish,
        "--store",
        f"name --date --history --connections {_STORE_FLAGS}",
    ),
    "resize": (_resize, "lake_table", "--date --files"),
    "inventory": (_show_inventory, "", ""),
    "stream": (
        _stream,
        "stream --landing --progress",
        "--files-per-batch --interval --state-partitions --max-file-age --keep-replaced",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("zonelake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"zonelake {args.command}").getOrCreate()
    args.run(
        Lake(spark, args.lake, dict(args.zone or ()), keep_replaced=args.keep_replaced),
        args,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("zonelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, required_args, optional_args) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, keep_replaced=None)
        for argument in ("--lake", *required_args.split()):
            required_kwargs = {"required": True} if argument.startswith("--") else {}
            subparser.add_argument(argument, **ARGUMENTS[argument], **required_kwargs)
        for argument in (*optional_args.split(), "--zone"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _get_run_date(args: Namespace) -> date:
    return args.date or date.today()


def _get_target_files(args: Namespace) -> int:
    return TARGET_FILES if args.files is None else args.files


def _create_source(lake: Lake, args: Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        return _create_database(lake, args, "source")
    return ParquetSource(lake.spark, args.source)


def _create_read_store(lake: Lake, args: Namespace) -> ReadStore | None:
    return (
        None if args.store is None else ReadStore(_create_database(lake, args, "store"))
    )


def _create_database(lake: Lake, args: Namespace, role: str) -> Database:
    return Database(
        lake.spark,
        getattr(args, role),
        os.environ.get(f"ZONELAKE_{role.upper()}_USER"),
        os.environ.get(f"ZONELAKE_{role.upper()}_PASSWORD"),
        args.connections,
        options=dict(getattr(args, f"{role}_option") or ()),
        driver=getattr(args, f"{role}_driver"),
    )
