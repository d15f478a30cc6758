"""A zoned data lake for prescription claims: ingest, cleanse, report and publish with PySpark."""

from zonelake.sources.database import Database
from zonelake.sources.lake import Lake
from zonelake.sources.source import ParquetSource
from zonelake.tables import SchemaMismatch, Table

__all__ = ["Database", "Lake", "ParquetSource", "SchemaMismatch", "Table"]
