"""An incrementally maintained table. Each batch recomputes a subset and writes only the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tideline.functions.columns import column
from tideline.sinks.keyed_table import KeyedTable
from tideline.sources.tables import Schema, to_struct_type

_COPIES_COL = "copies"


class DerivedTable:
    """A table of inserts and retractions. All columns are keys, so any filter is pushed down."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.columns = to_struct_type(schema).names
        counts_schema = StructType(
            [*to_struct_type(schema), StructField(_COPIES_COL, LongType())]
        )
        self.counts = KeyedTable(
            spark, path, counts_schema, self.columns, F.sum, col(_COPIES_COL) > 0
        )

    def replace(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Retract the stored rows in ``old_df`` and insert ``new_df``, skipping rows in both."""
        signed_df = new_df.withColumn(_COPIES_COL, lit(1)).unionByName(
            old_df.withColumn(_COPIES_COL, lit(-1))
        )
        changes_df = signed_df.groupBy(*map(column, self.columns)).agg(
            F.sum(_COPIES_COL).alias(_COPIES_COL)
        )
        self.counts.write(changes_df.where(col(_COPIES_COL) != 0), batch_id)

    def read(
        self, before_batch: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table. See ``KeyedTable.read`` for the parameters."""
        return self.counts.read(before_batch, only).drop(_COPIES_COL)
