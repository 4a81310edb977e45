"""CSV, JSON and Parquet exports for downstream consumers. Each is a directory of part files with a fixed name."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyward.functions.text import ISO_TIMESTAMP_FORMAT, JSON_OPTIONS
from tallyward.scratch import new_scratch_path
from tallyward.session import configure
from tallyward.sources.folders import Folder
from tallyward.sources.store import UNPARTITIONED, TableLayout

# Escape quotes by doubling them, preserve whitespace and write nulls as empty fields. Any other line separator
# would make Spark rewrite the line breaks inside quoted values.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# JSON repeats every field name in every row, so even the fastest gzip level gives a high compression ratio.
_JSON_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Gzip and multiline CSV files are not splittable, so cap the number of records per file.
_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": 500_000}

_CSV_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,\n]*+)[,\n]'


class ExportDirectory:
    """A directory of exports. Each is written to a staging path and renamed to its final path once complete.

    The previous version of an export is archived under ``_superseded/``.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, output_dir or new_scratch_path(spark, "exports"))

    def write_csv(self, name: str, df: DataFrame) -> None:
        writer = df.write.format("csv").options(
            header=True, timestampFormat=ISO_TIMESTAMP_FORMAT
        )
        self._publish(name, writer.options(**_CSV_OPTIONS, **_FILE_SIZE_OPTIONS))

    def read_csv(self, name: str, schema: str) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**_CSV_OPTIONS)
        return reader.csv(
            self.folder.path(name), header=True, multiLine=True, mode="FAILFAST"
        )

    def write_csv_row(self, name: str, df: DataFrame) -> None:
        """Write a header and one data row from (position, column_name, text) records. Column names are arbitrary.

        Each line is built as a single string, so the query plan does not grow with the number of output columns.
        """
        sorted_df = df.agg(
            sort_array(collect_list(struct("position", "column_name", "text"))).alias(
                "cells"
            )
        )
        lines = (
            array_join(transform(f"cells.{col}", _escape_csv_field), ",")
            for col in ("column_name", "text")
        )
        self._publish(
            name,
            sorted_df.select(concat_ws("\n", *lines)).write.format("text"),
            suffix=".csv",
        )

    def read_csv_row(self, name: str) -> DataFrame:
        """Read a file written by ``write_csv_row`` as (column_name, value) pairs. All values must be numeric."""
        raw_df = self.spark.read.text(self.folder.path(name), wholetext=True)
        fields_df = raw_df.select(
            regexp_extract_all("value", lit(_CSV_FIELD_PATTERN), 1).alias("fields")
        )
        num_columns = (size("fields") / 2).cast("int")
        header = F.slice("fields", 1, num_columns)
        values = F.slice("fields", num_columns + 1, num_columns)
        cells_df = fields_df.select(
            inline(arrays_zip(header.alias("name"), values.alias("text")))
        )
        unquoted_name = replace(
            regexp_replace("name", r'\A"|"\z', ""), lit('""'), lit('"')
        )
        return cells_df.select(
            unquoted_name.alias("column_name"),
            F.col("text").cast("double").alias("value"),
        )

    def write_parquet(
        self, name: str, df: DataFrame, layout: TableLayout = UNPARTITIONED
    ) -> None:
        self._publish(name, layout.writer(df))

    def write_json(self, name: str, df: DataFrame) -> None:
        self._publish(
            name,
            df.write.format("json").options(
                **JSON_OPTIONS, **_JSON_COMPRESSION, **_FILE_SIZE_OPTIONS
            ),
        )

    def read_json(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).json(
            self.folder.path(name), mode="FAILFAST"
        )

    def _publish(
        self, name: str, writer: DataFrameWriter, suffix: str | None = None
    ) -> None:
        """Stage an export, then move it into place. ``suffix`` overrides the writer's default file extension."""
        attempt_id = f"{name}-{uuid.uuid4().hex}"
        staging_dir = f"_unfinished/{attempt_id}"
        writer.save(self.folder.path(staging_dir))
        for file in self.folder.children(staging_dir) if suffix else []:
            if file.startswith("part-"):
                self.folder.rename(
                    f"{staging_dir}/{file}",
                    f"{staging_dir}/{file.rpartition('.')[0]}{suffix}",
                )
        if self.folder.exists(name):
            self.folder.rename(name, f"_superseded/{attempt_id}")
        self.folder.rename(staging_dir, name)


def _escape_csv_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
