"""Settings chosen on a stream's first start that must stay fixed across restarts."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

from tideline.storage import Location

Choice = TypeVar("Choice")


def load_or_create_choice(
    spark: SparkSession,
    checkpoint: str,
    name: str,
    default_factory: Callable[[], Choice],
) -> Choice:
    """Load ``<checkpoint>/choices/<name>.json``, creating it from ``default_factory`` if missing.

    To override the choice, write that file before the first start.
    """
    choice_file = Location(spark, f"{checkpoint}/choices/{name}.json")
    if not choice_file.exists():
        staging_file = Location(spark, f"{choice_file.path}.draft")
        staging_file.write_json(default_factory())
        staging_file.move_to(choice_file)
    return choice_file.read_json()
