"""Parallel reads from, and bulk inserts into, a relational database over JDBC."""

import re
import uuid
from collections.abc import Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from zonelake.tables import BIGINT, ID, SchemaMismatch, Table

URL_SETTING = "spark.zonelake.database.url"
USER_SETTING = "spark.zonelake.database.user"
PASSWORD_SETTING = "spark.zonelake.database.password"
DRIVER_SETTING = "spark.zonelake.database.driver"
OPTION_SETTING_PREFIX = "spark.zonelake.database.option."

MAX_CONNECTIONS = 20
JDBC_BATCH_SIZE = 10_000


class _Dialect(NamedTuple):
    """Database-specific differences from standard SQL and Spark's types."""

    quote: str = '"'
    limit: str = "FETCH FIRST {} ROWS ONLY"
    decimal_digits: int = 38
    rename: str = "ALTER TABLE {} RENAME TO {}"
    # If renames are not transactional, combine them in one statement to make them atomic.
    renames_at_once: bool = False


_MYSQL = _Dialect(quote="`", limit="LIMIT {}", renames_at_once=True)
_DB2 = _Dialect(decimal_digits=31, rename="RENAME TABLE {} TO {}")
_DIALECTS = {"mysql": _MYSQL, "mariadb": _MYSQL, "derby": _DB2, "db2": _DB2}


@dataclass(frozen=True)
class Database:
    """A client for the database at a JDBC ``url``, using at most ``connections`` at a time.

    ``options`` holds additional Spark JDBC data source options or connection properties.
    ``driver`` is the JDBC driver class name, usually required for a jar added with ``--jars``.
    """

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = MAX_CONNECTIONS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    driver: str | None = None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-memory Derby database. It is process-local, so it requires local mode."""
        sc = spark.sparkContext
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"executors cannot reach an embedded database: set {URL_SETTING}"
            )
        sc.setSystemProperty("derby.stream.error.method", "java.io.Writer.nullWriter")
        return cls(spark, f"jdbc:derby:memory:zonelake_{uuid.uuid4().hex};create=true")

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.zonelake.database.*``, or an embedded one."""
        config_keys = URL_SETTING, USER_SETTING, PASSWORD_SETTING, DRIVER_SETTING
        url, user, password, driver = (spark.conf.get(key, None) for key in config_keys)
        if not url:
            return cls.embedded(spark)
        options = {
            key.removeprefix(OPTION_SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(OPTION_SETTING_PREFIX)
        }
        return cls(spark, url, user, password, options=options, driver=driver)

    def quote(self, column: str) -> str:
        """Quote and escape a column name for this database's SQL dialect."""
        quote_char = self._dialect.quote
        return quote_char + column.replace(quote_char, 2 * quote_char) + quote_char

    def scan(self, relation: str, split_on: str | None = None) -> DataFrame:
        """Read a table or an aliased subquery, such as ``(SELECT ...) recent``.

        If ``split_on`` names an integer partition column, each connection reads one range of it.
        The outer ranges are unbounded and nulls go to the first, so partitioning never changes
        the result.
        """
        if split_on is None:
            return self._load(relation)
        column = self.quote(split_on)
        low, high = self.ask(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {relation}"
        )
        if low is None:
            return self._load(relation)
        return self._load(
            relation,
            partitionColumn=split_on,
            lowerBound=low,
            upperBound=high,
            numPartitions=max(1, min(self.connections, high - low)),
        )

    def ask(self, query: str) -> Row:
        """Push a single-row query down to the database and return the row."""
        return self._load(f"({query}) answer").first()

    def has_table(self, name: str) -> bool:
        """Return whether the table can be queried, as missing-table errors vary by database."""
        with closing(self._connect()) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {name} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def verify(self, table: Table) -> None:
        """Validate that all declared columns exist. Types may differ, as :meth:`read` casts."""
        db_columns = {
            name.lower() for name in self.scan(get_safe_table_name(table)).columns
        }
        missing = [name for name in table.columns if name.lower() not in db_columns]
        if missing:
            raise SchemaMismatch(f"{table}: the database lacks {', '.join(missing)}")

    def read(self, table: Table, above: int | None = None) -> DataFrame:
        """Read a table in its declared types, partitioned by id or else its first bigint column.

        If ``above`` is set, the filter ``id > above`` is pushed down to the database.
        """
        return self._read_ids(table, None if above is None else f"> {int(above)}")

    def read_first(self, table: Table, limit: int) -> DataFrame:
        """Read the ``limit`` rows with the lowest ids, using the database index for the cutoff."""
        key = self.quote(ID)
        limit_clause = self._dialect.limit.format(int(limit))
        ids_query = f"SELECT {key} FROM {get_safe_table_name(table)} ORDER BY {key} {limit_clause}"
        (max_id,) = self.ask(f"SELECT MAX({key}) AS high FROM ({ids_query}) smallest")
        return self._read_ids(
            table, "IS NULL" if max_id is None else f"<= {int(max_id)}"
        )

    def write(self, df: DataFrame, name: str, mode: str, **options: str) -> None:
        """Write a DataFrame with the given Spark save mode. Each task commits independently."""
        # Cap the precision first, or Spark would fit a wider decimal by dropping its scale.
        max_precision = self._dialect.decimal_digits
        decimal_casts = {
            column.name: F.col(column.name).cast(
                DecimalType(max_precision, column.dataType.scale)
            )
            for column in df.schema
            if isinstance(column.dataType, DecimalType)
            and column.dataType.precision > max_precision
        }
        defaults = {"numPartitions": self.connections, "batchsize": JDBC_BATCH_SIZE}
        writer = df.withColumns(decimal_casts).write.format("jdbc").mode(mode)
        writer.options(**defaults | self._properties | options).save(
            url=self.url, dbtable=name
        )

    def exchange(self, name: str, other_name: str) -> None:
        """Atomically swap the names of two tables in the same schema."""
        temp_name = make_temp_table_name(name)
        renames = [(name, temp_name), (other_name, name), (temp_name, other_name)]
        if self._dialect.renames_at_once:
            self.transaction(["RENAME TABLE " + ", ".join(map(" TO ".join, renames))])
        else:
            rename_sql = self._dialect.rename.format
            self.transaction(
                rename_sql(old, new.rpartition(".")[2]) for old, new in renames
            )

    def transaction(self, statements: Iterable[str]) -> None:
        """Execute SQL statements in a single transaction, rolling back on failure."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self):
        jvm = self.spark.sparkContext._jvm
        if driver := self._properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, str(value))
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    @property
    def _dialect(self) -> _Dialect:
        return _DIALECTS.get(self.url.split(":")[1].lower(), _Dialect())

    @property
    def _properties(self) -> dict[str, str]:
        settings = {"user": self.user, "password": self.password, "driver": self.driver}
        properties = {
            name: value for name, value in settings.items() if value is not None
        }
        return {**properties, **self.options}

    def _read_ids(self, table: Table, condition: str | None) -> DataFrame:
        """Read with the id filter in a subquery, so partition bounds cover only matching ids."""
        relation = get_safe_table_name(table)
        if condition:
            relation = (
                f"(SELECT * FROM {relation} WHERE {self.quote(ID)} {condition}) wanted"
            )
        bigint_columns = (
            column.name for column in table.schema if column.dataType == BIGINT
        )
        df = self.scan(
            relation, split_on=ID if table.has_ids else next(bigint_columns, None)
        )
        return df.select(
            [F.col(column.name).cast(column.dataType) for column in table.schema]
        )

    def _load(self, relation: str, **partition_options) -> DataFrame:
        options = {
            "fetchsize": JDBC_BATCH_SIZE,
            "preferTimestampNTZ": True,
        } | self._properties
        reader = self.spark.read.format("jdbc").options(**options | partition_options)
        return reader.load(url=self.url, dbtable=relation)


def get_safe_table_name(table: Table) -> str:
    """Return the table name after validating that it is safe to interpolate into SQL."""
    if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", table.name, re.ASCII):
        raise ValueError(f"{table.name!r} is not a plain table name")
    return table.name


def make_temp_table_name(name: str) -> str:
    """Generate a unique staging table name in the same schema as the table ``name``."""
    schema, dot, _ = name.rpartition(".")
    return f"{schema}{dot}zonelake_staging_{uuid.uuid4().hex}"
