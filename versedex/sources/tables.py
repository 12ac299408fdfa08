"""Reading the lyric library's tables.

Each table is one Parquet dataset under a root folder, named after the table.
Reads are lazy and columnar: projections and filters downstream reach the
scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LYRIC_TABLES = (
    "collections",
    "lyric_files",
    "file_changes",
    "token_lists",
    "search_log",
    "relevance_grades",
    "genre_tags",
)


def table_path(root: str, name: str) -> str:
    """Path of one table's Parquet dataset under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the library under ``root``."""
    return spark.read.parquet(table_path(root, name))
