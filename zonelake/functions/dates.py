"""Conversions between dates and the year, month and day partition columns."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.tables import TIMESTAMP


def stamp(df: DataFrame, day: date | str) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` from a date literal or a named date/timestamp column."""
    date_col = F.lit(day) if isinstance(day, date) else F.to_date(day)
    return df.withColumns(
        {"year": F.year(date_col), "month": F.month(date_col), "day": F.day(date_col)}
    )


def folder_date() -> Column:
    """Return a row's partition date."""
    return F.make_date("year", "month", "day")


def on_days(days: Iterable[date]) -> Column:
    """Return a predicate for the given partition dates that allows partition pruning."""
    return folder_date().isin(list(days))


def known_on(as_of_date: date) -> Column:
    """Return a predicate for source rows inserted on or before ``as_of_date``."""
    cutoff = F.lit((as_of_date + timedelta(days=1)).isoformat()).cast(TIMESTAMP)
    return F.col("inserted_at") < cutoff
