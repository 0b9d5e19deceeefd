"""Parsing of delimited lines into typed records."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    format_string,
    get,
    inline,
    raise_error,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tideline.functions.columns import column
from tideline.functions.text import leading_fields, parse_integer
from tideline.functions.times import parse_time, to_utc_ntz
from tideline.sources.tables import Schema, to_struct_type

FAULT_COL = "fault"
SKIPPED_METRIC = "skipped"
MALFORMED_ERROR = "Malformed line"


def check_lines(
    lines: DataFrame, schema: Schema, sep: str = ",", col: str = "value"
) -> DataFrame:
    """Add the parsed ``schema`` fields and a ``fault`` column, which is null for valid lines.

    ``fault`` is the first applicable error: ``null_line``, ``missing_field``, then, in field
    order, ``bad_time`` for a timestamp or ``bad_<field>`` for any other type. Extra fields beyond
    the schema are ignored.
    """
    fields = to_struct_type(schema).fields
    raw_values = F.col("_texts")
    values = [
        _cast_field(get(raw_values, i), field).alias(field.name)
        for i, field in enumerate(fields)
    ]
    line_error = when(raw_values.isNull(), "null_line").when(
        size(raw_values) < len(fields), "missing_field"
    )
    field_errors = [
        when(column(field.name).isNull(), _invalid_value_reason(field))
        for field in fields
        if not isinstance(field.dataType, StringType)
    ]
    # The generator blocks predicate pushdown. Without it, every downstream filter on a field would
    # split and parse the line again.
    parsed = inline(array(struct(*values, line_error.alias(FAULT_COL))))
    return (
        lines.withColumn("_texts", leading_fields(col, len(fields), sep))
        .select(*map(column, lines.columns), parsed)
        .withColumn(FAULT_COL, coalesce(FAULT_COL, *field_errors))
    )


def parse_records(
    lines: DataFrame,
    schema: Schema,
    sep: str = ",",
    on_error: str = "fail",
    col: str = "value",
    report_as: str | None = None,
) -> DataFrame:
    """Replace ``col`` with the parsed ``schema`` fields, keeping all other columns.

    With ``on_error="fail"``, a malformed line raises an error with the line and the reason. With
    ``"drop"``, it is skipped. ``report_as`` names an observed metric that counts dropped lines.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    # Rename the input column so that it cannot collide with a schema field of the same name.
    parsed = check_lines(lines.withColumnRenamed(col, "_line"), schema, sep, "_line")
    is_valid = F.col(FAULT_COL).isNull()
    if on_error == "drop":
        return filter_and_observe(parsed, is_valid, report_as).drop("_line", FAULT_COL)
    input_row = struct(*map(column, lines.drop(col).columns), F.col("_line").alias(col))
    input_json = to_json(input_row, {"ignoreNullFields": "false"})
    error = raise_error(
        format_string(f"{MALFORMED_ERROR} (%s): %s", FAULT_COL, input_json)
    )
    return parsed.where(when(is_valid, True).otherwise(error)).drop("_line", FAULT_COL)


def extract_malformed_line_error(error: Exception) -> str | None:
    """Return the malformed-line message from ``error``, or None if it has another cause."""
    match = re.search(rf"{MALFORMED_ERROR} \(\w+\): {{.*}}", str(error))
    return match and match.group()


def filter_and_observe(
    df: DataFrame, condition: Column, report_as: str | None
) -> DataFrame:
    """Filter by ``condition``, counting the dropped rows in the observed metric ``report_as``."""
    if report_as:
        df = df.observe(
            report_as, count_if(~condition.eqNullSafe(True)).alias(SKIPPED_METRIC)
        )
    return df.where(condition)


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return parse_time(raw_value)
    if isinstance(field.dataType, TimestampNTZType):
        return to_utc_ntz(parse_time(raw_value))
    if isinstance(field.dataType, IntegralType):
        return parse_integer(raw_value, field.dataType)
    return raw_value.try_cast(field.dataType)


def _invalid_value_reason(field: StructField) -> str:
    is_timestamp = isinstance(field.dataType, (TimestampType, TimestampNTZType))
    return "bad_time" if is_timestamp else f"bad_{field.name}"
