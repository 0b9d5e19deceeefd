"""Helpers for referencing columns by name."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col

Keys = str | Sequence[str]


def normalize_keys(keys: Keys) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def column(name: Column | str) -> Column:
    """Return the column ``name``, treating dots literally. A Column is returned unchanged."""
    return name if isinstance(name, Column) else col(quoted(name))


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND. At least one condition is required."""
    return reduce(operator.and_, conditions)
