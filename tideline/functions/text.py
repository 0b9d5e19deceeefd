"""Column expressions for field splitting, tokenization and integer parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    lit,
    regexp_extract_all,
    reverse,
    rtrim,
    size,
    split,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from tideline.functions.columns import column

# Patterns that match token delimiters.
SPACE = " "
NON_WORD = r"\W+"

# Patterns that match words.
ASCII_WORD = r"\w+"
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"

INTEGER_FORMAT = r"^[+-]?[0-9]+\z"


def split_on(text: Column | str, pattern: str) -> Column:
    """Split ``text`` on ``pattern`` and drop trailing empty tokens.

    Leading and interior empty tokens are kept. An empty string yields one empty token, and a
    string containing only delimiters yields an empty array.
    """
    text = column(text)
    tokens = split(text, pattern)
    # Trimming the array takes linear time, whereas an end-anchored regex would backtrack.
    last_non_empty = try_element_at(array_remove(tokens, ""), lit(-1))
    num_trailing_empty = array_position(reverse(tokens), last_non_empty).cast("int") - 1
    return F.slice(
        tokens, 1, coalesce(size(tokens) - num_trailing_empty, (text == "").cast("int"))
    )


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order."""
    return regexp_extract_all(column(text), lit(pattern), 0)


def leading_fields(line: Column | str, num_fields: int, sep: str = ",") -> Column:
    """Split ``line`` into up to ``num_fields`` fields, followed by any unsplit remainder.

    Quotes and whitespace are preserved. Trailing empty fields are treated as missing.
    """
    if len(sep) != 1:
        raise ValueError(f"the separator must be one character, not {sep!r}")
    return split(rtrim(column(line), lit(sep)), re.escape(sep), num_fields + 1)


def parse_integer(text: Column | str, data_type: DataType | str = "int") -> Column:
    """Parse ASCII digits with an optional sign, returning null on invalid input or overflow."""
    text = column(text)
    return when(text.rlike(INTEGER_FORMAT), text.try_cast(data_type))
