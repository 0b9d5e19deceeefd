"""Static table sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

Schema = StructType | str


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def to_struct_type(schema: Schema) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def static_table(
    spark: SparkSession,
    rows_or_path: str | Iterable,
    schema: Schema,
    format: str = "parquet",
) -> DataFrame:
    """Read the declared columns of a Parquet or ORC table, or create a small DataFrame from rows.

    Spark fills missing columns with nulls, which would make a lookup silently match nothing.
    The stored schema is therefore validated first, raising ``SchemaMismatch`` on failure.
    """
    expected_schema = to_struct_type(schema)
    if not isinstance(rows_or_path, str):
        return spark.createDataFrame(list(rows_or_path), expected_schema)
    actual_types = dict(spark.read.format(format).load(rows_or_path).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{rows_or_path}: {'; '.join(mismatches)}")
    return spark.read.format(format).schema(expected_schema).load(rows_or_path)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)
