"""Analytics, data quality and change replication for retail loyalty programmes, on PySpark.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is a
directory of named Parquet tables, or any :class:`Tables` instance.
"""

from punchcard.session import build_session
from punchcard.sources.tables import (
    CatalogTables,
    FolderTables,
    FrameTables,
    JdbcTables,
    Tables,
)

__all__ = [
    "CatalogTables",
    "FolderTables",
    "FrameTables",
    "JdbcTables",
    "Tables",
    "build_session",
]
