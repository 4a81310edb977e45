"""File discovery for incremental ingestion. Late-arriving rows land in new files, regardless of their date."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyward.model import TABLES
from tallyward.operators.relational import union_all
from tallyward.scratch import materialize
from tallyward.sources.ledger import Ledger
from tallyward.sources.store import Store, empty_dataframe

_FILE_METADATA_SCHEMA = (
    "table_name string, path string, length bigint, modificationTime timestamp"
)


def list_extract_files(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> DataFrame:
    """Snapshot the table_name, path, length and modificationTime of the tables' files without opening them."""
    warehouse = Store(spark, data_dir)
    listings = [empty_dataframe(spark, _FILE_METADATA_SCHEMA)]
    for table in tables:
        if paths := (
            warehouse.paths(table)
            if table in warehouse
            else [f"{data_dir}/{table}.parquet"]
        ):
            files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
            listings.append(
                files_df.drop("content").withColumn("table_name", lit(table))
            )
    return materialize(union_all(listings))


def read_files(files_df: DataFrame, tables: Collection[str]) -> Ledger:
    """Build a ledger from a subset of ``list_extract_files``. As in any scan, the driver collects only file names."""
    spark = files_df.sparkSession
    files = files_df.select("table_name", "path").collect()

    def read_table_files(table: str) -> DataFrame:
        paths = [file.path for file in files if file.table_name == table]
        schema = TABLES[table].schema
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )

    return Ledger.of(**{table: read_table_files(table) for table in tables})
