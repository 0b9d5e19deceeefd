"""Factories for JDBC sinks, with file-based fallbacks when no database is configured."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tideline.functions.columns import Keys
from tideline.sinks.base import FanOut
from tideline.sinks.files import FileSnapshot
from tideline.sinks.jdbc import Database, JdbcSnapshot, JdbcUpsert
from tideline.sinks.keyed_table import KeyedTable


def json_and_table_sink(
    df: DataFrame, output: str, database: Database | None, table: str
) -> FanOut:
    """Create a sink that overwrites a JSON directory and then a table with each non-empty batch."""
    json_sink = FileSnapshot.of(df, f"{output}/json", "json")
    if database:
        return FanOut(json_sink, JdbcSnapshot(df.sparkSession, database, table))
    return FanOut(json_sink, FileSnapshot.of(df, f"{output}/{table}"))


def upsert_sink(
    df: DataFrame, output: str, database: Database | None, table: str, keys: Keys
) -> JdbcUpsert | KeyedTable:
    """Create a sink that upserts each batch into a table by ``keys``."""
    if database:
        return JdbcUpsert(df.sparkSession, database, table, keys)
    return KeyedTable.of(df, f"{output}/{table}", keys)
