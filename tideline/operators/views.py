"""SQL over streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_sql(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register ``views`` as temp views and run ``sql``. Streaming inputs give a streaming result."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
