"""Data lake of Parquet tables in raw, cleansed and curated zones, partitioned by year/month/day."""

import math
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonelake.functions import on_days, row_count
from zonelake.sources.filesystem import FileSystem
from zonelake.sources.frames import create_empty_df
from zonelake.sources.layout import repartition_to_file_count, repartition_evenly
from zonelake.sources.staging import StagedFolder
from zonelake.tables import BIGINT, DATE, DATE_COLUMNS, ID, TEXT, Table, build_schema
from zonelake.workspace import make_unique_path

ALL_DAYS = None
FILE = "_file"

# Spark reads a row group in one task, so capping its size lets a large file be read in parallel.
ROW_GROUP_ROWS = 1_000_000
# Cap the number of scans for an explicit file list to keep the query plan small.
MAX_SCANS = 64

_DAY_PARTITION_PATTERN = r"/year=(\d+)/month=(\d+)/day=(\d+)/[^/]+$"
_RELATIVE_PATH_PATTERN = r"(/year=\d+/month=\d+/day=\d+)?/[^/]+$"
_FILE_LISTING_SCHEMA = build_schema(path=TEXT, n_bytes=BIGINT, load_date=DATE)

# Partition markers (notes) are named "<day>_<max id>", or use one of these in place of the id.
_NO_ID, _UNMEASURED = "none", "unmeasured"
# Sentinel date for the marker that covers all expired partitions.
_EXPIRED = date.min


class Lake:
    """Reads and writes the tables under ``root``, a path or URI on any Hadoop file system.

    Zones are subdirectories of ``root`` unless ``zone_roots`` maps them to other locations, such as
    separate buckets. Every write validates the declared schema, is atomic, may read from its target
    table, and returns the number of rows written. Writes with a ``write_id`` are idempotent: a
    retry, such as after a job restart, changes nothing and returns 0.

    Replaced files are archived. A long-running job can set ``keep_replaced`` to delete archived
    files written by this instance after that many further replacements.
    ``retention`` maps tables to the number of calendar days that :meth:`expire` retains.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone_roots: Mapping[str, str] | None = None,
        *,
        keep_replaced: int | None = None,
        retention: Mapping[Table, int] | None = None,
    ):
        if keep_replaced is not None and keep_replaced < 0:
            raise ValueError(f"cannot keep {keep_replaced} replaced copies")
        for table, n_days in (retention or {}).items():
            _require_dated(table)
            if n_days < 1:
                raise ValueError(f"cannot keep {n_days} days of {table}")
        self._keep_replaced = keep_replaced
        self._retention = {
            str(table): n_days for table, n_days in (retention or {}).items()
        }
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._zone_roots = {
            zone: path.rstrip("/") for zone, path in (zone_roots or {}).items()
        }
        self._folders: dict[str, StagedFolder] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> "Lake":
        """Create an empty lake in the cluster's shared directory."""
        return cls(spark, make_unique_path(spark, "lake"), **options)

    def path(self, table: Table, day: date | None = None) -> str:
        """Return the path of a table or of one of its day partitions."""
        return self._folder(table).path + _partition_path(day)

    def table_names(self, zone: str) -> list[str]:
        """Return the sorted names of the tables written to a zone."""
        root = self._zone_root(zone)
        return FileSystem(self.spark, root).names(root)

    def days(self, table: Table) -> list[date]:
        """Return non-empty partition dates in ascending order, using only directory names."""
        folder = self._folder(table)
        return sorted(
            {
                day
                for root in folder.roots()
                for day in _list_partition_dates(folder.files, root)
            }
        )

    def has_day(self, table: Table, day: date) -> bool:
        """Return whether the day partition has been written, even with no rows."""
        marker_dates = map(_parse_marker_date, self._folder(table).notes())
        return day in marker_dates or bool(
            _get_existing_paths(self._folder(table), day)
        )

    def largest_id(self, table: Table, before: date = date.max) -> int | None:
        """Return the max id in partitions ``before`` a date, including expired ones, or None.

        Single-partition writes record their max id in a marker, so only partitions written in
        other ways are scanned.
        """
        markers = [
            (_parse_marker_date(marker), marker.split("_")[1])
            for marker in self._folder(table).notes()
        ]
        markers = [(day, value) for day, value in markers if day < before]
        ids = [int(value) for _, value in markers if value not in (_NO_ID, _UNMEASURED)]
        unmeasured_days = {day for day, value in markers if value == _UNMEASURED}
        stored_days = {day for day in self.days(table) if day < before}
        if days_to_scan := stored_days - (
            {day for day, _ in markers} - unmeasured_days
        ):
            ids += self.read(table).where(on_days(days_to_scan)).agg(F.max(ID)).first()
        return max((id for id in ids if id is not None), default=None)

    def largest_expired_id(self, table: Table) -> int | None:
        """Return the max id in partitions that :meth:`expire` found past retention, if any."""
        return self.largest_id(table, before=_EXPIRED + timedelta(days=1))

    def has_write(self, table: Table, write_id: str) -> bool:
        """Return whether the write with this id has been committed."""
        return self._folder(table).has_write(write_id)

    def read(self, table: Table, **options) -> DataFrame:
        """Read the whole table with its date columns, passing ``options`` to the Parquet reader."""
        return self._read(table, ALL_DAYS, table.stored_schema, options)

    def read_day(self, table: Table, day: date, **options) -> DataFrame:
        """Read one day partition, omitting date columns, without listing other partitions.

        A missing partition yields an empty DataFrame.
        """
        return self._read(table, day, table.schema, options)

    def locate(self, table: Table) -> DataFrame:
        """Return all rows with their source file in ``FILE``. For use by the table's writer."""
        self._folder(table).settle()
        if not _get_existing_paths(self._folder(table), ALL_DAYS):
            return create_empty_df(
                self.spark, build_schema(table.stored_schema, **{FILE: TEXT})
            )
        relative_path = F.regexp_extract(
            "_metadata.file_path", _RELATIVE_PATH_PATTERN, 0
        )
        return self.read(table).withColumn(FILE, relative_path)

    def read_files(self, table: Table, files: Sequence[str]) -> DataFrame:
        """Read files identified by :meth:`locate`, including their date columns.

        Spark packs several files into a task when a scan has more files than cores. Each scan
        therefore reads one file per core, so a task that rewrites them sorts about one file.
        """
        root = self.path(table)
        reader = self.spark.read.schema(table.stored_schema).option("basePath", root)
        paths = [root + file for file in files]
        batch_size = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(len(paths) / MAX_SCANS),
        )
        scans = (
            reader.parquet(*paths[i : i + batch_size])
            for i in range(0, len(paths) or 1, batch_size)
        )
        return reduce(DataFrame.union, scans)

    def describe(self, zone: str, name: str, day: date) -> Table:
        """Infer an undeclared table's schema from ``day`` or, if empty, the latest partition."""
        table = Table(zone, name, build_schema())
        days = self.days(table)
        if not days:
            raise LookupError(f"{table} holds no rows that would show its columns")
        paths = _get_existing_paths(
            self._folder(table), day if day in days else days[-1]
        )
        return Table(
            zone, name, self.spark.read.parquet(*paths, recursiveFileLookup=True).schema
        )

    def data_files(self, table: Table, day: date | None = None) -> DataFrame:
        """List the path, size and date of a table's or partition's files without opening them."""
        paths = _get_existing_paths(self._folder(table), day)
        if not paths:
            return create_empty_df(self.spark, _FILE_LISTING_SCHEMA)
        files_df = self.spark.read.format("binaryFile").load(
            paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        date_parts = (
            F.regexp_extract("path", _DAY_PARTITION_PATTERN, n).try_cast("int")
            for n in (1, 2, 3)
        )
        return files_df.select("path", "length", F.make_date(*date_parts)).toDF(
            *_FILE_LISTING_SCHEMA.names
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        day: date | None = None,
        *,
        write_id: str | None = None,
        **layout,
    ) -> int:
        """Append rows to the ``day`` partition, or else partition them by their date columns."""
        if write_id and self.has_write(table, write_id):
            return 0
        return self.stage(table, df, day, write_id=write_id, **layout).commit()

    def replace_day(
        self,
        table: Table,
        df: DataFrame,
        day: date,
        *,
        write_id: str | None = None,
        **layout,
    ) -> int:
        """Overwrite one day partition with ``df``, leaving the others unchanged."""
        if write_id and self.has_write(table, write_id):
            return 0
        return self.stage(table, df, day, write_id=write_id, **layout).commit([day])

    def replace_days(
        self,
        table: Table,
        df: DataFrame,
        days: Iterable[date] = (),
        *,
        write_id: str | None = None,
        **layout,
    ) -> int:
        """Overwrite the partitions present in ``df``, plus ``days`` even if they get no rows."""
        _require_dated(table)
        if write_id and self.has_write(table, write_id):
            return 0
        staged = self.stage(table, df, write_id=write_id, **layout)
        return staged.commit(sorted({*days, *staged.days()}))

    def replace_files(
        self,
        table: Table,
        df: DataFrame,
        files: Sequence[str],
        rows_per_file: int | None = None,
    ) -> int:
        """Replace files read by :meth:`read_files` with their updated rows, sorted by key."""
        sorted_df = df.sortWithinPartitions(
            *(DATE_COLUMNS if table.dated else ()), *table.key
        )
        staged = self.stage(
            table, sorted_df, rows_per_file=rows_per_file, regroup=False
        )
        return staged.commit((), files)

    def replace(self, table: Table, df: DataFrame, **layout) -> int:
        """Overwrite the whole table with ``df``."""
        return self.stage(table, df, **layout).commit([ALL_DAYS])

    def expire(self, table: Table, today: date) -> list[date]:
        """Delete partitions past the table's retention period, along with their archived copies.

        Retention counts back from ``today`` inclusive; a table without it keeps everything. The max
        expired id is kept as a high-water mark so later loads do not fetch those rows again. An
        expired partition is treated as never built.

        Only files written by this instance are deleted. Expired partitions with any other file are
        left in place and their dates returned; their owner can then delete them without triggering
        a reload.
        """
        if str(table) not in self._retention:
            return []
        cutoff = today - timedelta(days=self._retention[str(table)] - 1)
        folder = self._folder(table)
        folder.settle()
        expired_days = [day for day in self.days(table) if day < cutoff]
        owned_days = [day for day in expired_days if folder.wrote(_partition_path(day))]
        markers = {
            name: path
            for name, path in folder.notes().items()
            if _parse_marker_date(name) < cutoff
        }
        high_water_mark = self.largest_id(table, cutoff) if table.has_ids else None
        summary_markers = (
            [] if high_water_mark is None else [f"{_EXPIRED}_{high_water_mark}"]
        )
        if owned_days or list(markers) != summary_markers:
            attempt = folder.new_attempt(uuid.uuid4().hex)
            for marker in summary_markers:
                folder.add_note(attempt, marker)
            folder.commit(
                attempt, [*map(_partition_path, owned_days), *markers.values()]
            )
        folder.delete_replaced(lambda path: _parse_partition_date(path) < cutoff)
        return [day for day in expired_days if day not in owned_days]

    def stage(
        self,
        table: Table,
        df: DataFrame,
        day: date | None = None,
        *,
        write_id: str | None = None,
        files: int | None = None,
        rows_per_file: int | None = None,
        regroup: bool = True,
    ) -> "StagedWrite":
        """Write rows to a staging directory hidden from readers, the first phase of every write.

        The last three options are the ``layout`` that all writes accept. By default each task
        writes one file. Set either ``files``, the file count for a single partition (met whenever
        there are at least that many rows), or ``rows_per_file``, the maximum rows per file. Rows
        are first shuffled by output file or date. Disable ``regroup`` for rows that come directly
        from a scan in date order; they are then shuffled only if there are fewer Spark partitions
        than ``files``.
        """
        if day is not None:
            _require_dated(table)
        partition_by = DATE_COLUMNS if table.dated and day is None else ()
        table.check(
            StructType([field for field in df.schema if field.name not in partition_by])
        )
        if files is not None and (files < 1 or rows_per_file or partition_by):
            raise ValueError(
                "a file target is positive, for one day, and excludes rows_per_file"
            )

        df = df.select(*table.columns, *partition_by)
        if files is not None:
            df = repartition_to_file_count(files, df, table.key, regroup)
        elif partition_by and regroup:
            # Rebalancing yields few files per day while still splitting large days across tasks.
            df = df.hint("rebalance", *map(F.col, partition_by))

        folder, write_id = self._folder(table), write_id or uuid.uuid4().hex
        options = {"parquet.block.row.count.limit": ROW_GROUP_ROWS}
        if rows_per_file:
            options["maxRecordsPerFile"] = rows_per_file
        max_id_expr = F.max(ID).try_cast(BIGINT) if table.has_ids else F.lit(None)

        def write_attempt(output_df: DataFrame) -> StagedWrite:
            attempt = folder.new_attempt(write_id)
            metrics = Observation()
            output_df = output_df.observe(
                metrics, row_count().alias("n_rows"), max_id_expr.alias("largest_id")
            )
            writer = output_df.write.options(**options).partitionBy(*partition_by)
            writer.parquet(folder.output_root(attempt) + _partition_path(day))
            n_rows, largest_id = metrics.get.values()
            # Spark writes a file even for zero rows. Use a new attempt to keep the partition empty.
            attempt = attempt if n_rows else folder.new_attempt(write_id)
            return StagedWrite(table, folder, attempt, day, n_rows, largest_id)

        staged = write_attempt(df)
        output_path = folder.output_root(staged.attempt) + _partition_path(day)
        if files is not None and len(folder.files.names(output_path)) != min(
            files, staged.n_rows
        ):
            skewed_df = self.spark.read.schema(table.schema).parquet(output_path)
            return write_attempt(
                repartition_evenly(min(files, staged.n_rows), skewed_df, table.key)
            )
        return staged

    def _zone_root(self, zone: str) -> str:
        return self._zone_roots.get(zone, f"{self.root}/{zone}")

    def _folder(self, table: Table) -> StagedFolder:
        if str(table) not in self._folders:
            zone_root = self._zone_root(table.zone)
            fs = FileSystem(self.spark, zone_root)
            has_retention = str(table) in self._retention
            folder = StagedFolder(
                fs, zone_root, table.name, self._keep_replaced, has_retention
            )
            self._folders[str(table)] = folder
        return self._folders[str(table)]

    def _read(
        self, table: Table, day: date | None, schema: StructType, options: dict
    ) -> DataFrame:
        dfs = [
            self.spark.read.options(**options).schema(schema).parquet(path)
            for path in _get_existing_paths(self._folder(table), day)
        ]
        return (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(self.spark, schema)
        )


@dataclass(frozen=True)
class StagedWrite:
    """Fully written output that has not yet been committed to its table."""

    table: Table
    folder: StagedFolder
    attempt: str
    day: date | None
    n_rows: int
    largest_id: int | None

    def days(self) -> list[date]:
        """Return the partition dates that have staged rows."""
        return _list_partition_dates(
            self.folder.files, self.folder.output_root(self.attempt)
        )

    def commit(
        self, overwrite_days: Iterable[date | None] = (), files: Sequence[str] = ()
    ) -> int:
        """Commit the write, replacing the given partitions and files; return the rows added."""
        days = set(overwrite_days)
        marker_dates = {
            path: _parse_marker_date(marker)
            for marker, path in self.folder.notes().items()
        }
        for day, value in self._figures(days, noted=set(marker_dates.values())).items():
            self.folder.add_note(self.attempt, f"{day}_{value}")
        stale_markers = [path for path, day in marker_dates.items() if day in days]
        is_committed = self.folder.commit(
            self.attempt, [*map(_partition_path, days), *stale_markers, *files]
        )
        return self.n_rows if is_committed else 0

    def _figures(
        self, overwrite_days: set[date | None], noted: set[date]
    ) -> dict[date, int | str]:
        """Return the marker value for each partition this write adds ids to or leaves empty."""
        if self.day is ALL_DAYS:
            id_markers = dict.fromkeys(self.days(), _UNMEASURED)
        elif self.day not in overwrite_days | noted and _get_existing_paths(
            self.folder, self.day
        ):
            # The existing files have no marker, so recording this write's max id would mask theirs.
            id_markers = {self.day: _UNMEASURED}
        else:
            value = _NO_ID if self.largest_id is None else self.largest_id
            id_markers = {self.day: value} if self.n_rows else {}
        empty_markers = dict.fromkeys(
            {*overwrite_days, self.day} - {ALL_DAYS, *id_markers}, _NO_ID
        )
        return empty_markers | id_markers if self.table.has_ids else empty_markers


def _get_existing_paths(folder: StagedFolder, day: date | None) -> list[str]:
    paths = (root + _partition_path(day) for root in folder.roots())
    return [path for path in paths if folder.files.exists(path)]


def _parse_marker_date(note: str) -> date:
    return date.fromisoformat(note.split("_")[0])


def _parse_partition_date(path: str) -> date:
    return date(*map(int, re.search(_DAY_PARTITION_PATTERN, path).groups()))


def _require_dated(table: Table) -> None:
    if not table.dated:
        raise ValueError(f"{table} is not stored by day")


def _partition_path(day: date | None) -> str:
    return (
        "" if day is ALL_DAYS else f"/year={day.year}/month={day.month}/day={day.day}"
    )


def _list_partition_dates(files: FileSystem, root: str) -> list[date]:
    return [
        date(*(int(name.partition("=")[2]) for name in (year, month, day)))
        for year in files.names(root)
        if year.startswith("year=")
        for month in files.names(f"{root}/{year}")
        for day in files.names(f"{root}/{year}/{month}")
    ]
