"""Date spine for reports that must include days with no activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from tallyward.functions.dates import Period


def calendar_days(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per ``day`` in the period."""
    offsets = spark.range((period.end - period.start).days, numPartitions=1)
    return offsets.select(
        date_add(lit(period.start), col("id").cast("int")).alias("day")
    )
