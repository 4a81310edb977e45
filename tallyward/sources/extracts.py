"""Readers for the raw extracts at ``<data_dir>/<table>.parquet``, each a single file or a directory of files.

Crawls append additional response log files to the ``alert_response.crawled.parquet`` directory.
Both batch and streaming reads treat the two locations as one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from tallyward.model import RESPONSE_LOG, TABLES, TableSpec
from tallyward.session import configure
from tallyward.sources.folders import Folder

CRAWLED_RESPONSES = f"{RESPONSE_LOG.name}.crawled.parquet"


def _extract_paths(table: str) -> list[str]:
    return [
        f"{table}.parquet",
        *([CRAWLED_RESPONSES] if table == RESPONSE_LOG.name else []),
    ]


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract that already matches the declared schema. No file is opened until an action runs."""
    paths = [f"{data_dir}/{table}.parquet"]
    if table == RESPONSE_LOG.name:
        folder = Folder(spark, data_dir)
        paths = [
            folder.path(rel_path)
            for rel_path in _extract_paths(table)
            if folder.exists(rel_path)
        ] or paths
    return spark.read.schema(TABLES[table].schema).parquet(*paths)


def read_and_cast_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract with its source schema and cast it to the declared schema."""
    df = spark.read.option("mergeSchema", True).parquet(f"{data_dir}/{table}.parquet")
    return conform_to_schema(df, TABLES[table])


def stream_extract(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an extract as a file stream that picks up both existing and new files."""
    reader = configure(spark).readStream.schema(TABLES[table].schema)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{','.join(_extract_paths(table))}}}")


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table schema exactly.

    A lossy cast, such as rounding away a fraction of a cent, fails the job that reads the value.
    Defaults apply only to missing columns; existing nulls are preserved.
    """
    source_types = dict(df.dtypes)
    missing_columns = [name for name in spec.required if name not in source_types]
    if missing_columns:
        raise ValueError(
            f"the {spec.name} extract lacks required columns: {', '.join(missing_columns)}"
        )

    def cast_column(name: str, target_type: str) -> Column:
        if name not in source_types:
            return lit(spec.defaults.get(name)).cast(target_type)
        value = col(name)
        if source_types[name] == target_type:
            return value
        cast_col = value.try_cast(target_type)
        error = concat(
            lit(f"lossy cast of {spec.name}.{name} to {target_type}: "),
            value.cast("string"),
        )
        return when(
            cast_col.try_cast(source_types[name]).eqNullSafe(value), cast_col
        ).otherwise(raise_error(error))

    return df.select(
        *(
            cast_column(name, target_type).alias(name)
            for name, target_type in spec.columns.items()
        )
    )
