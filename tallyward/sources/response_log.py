"""Append crawled responses to the response log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.model import RESPONSE_LOG
from tallyward.session import configure
from tallyward.sources.extracts import CRAWLED_RESPONSES, read_extract
from tallyward.sources.folders import Folder, TemporaryFolder


class ResponseLog:
    """The response log in ``data_dir``. Assumes a single writer and scans for the maximum ID only once, on open."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = configure(spark)
        self._folder = Folder(spark, data_dir)
        self._folder.make(CRAWLED_RESPONSES)
        self.next_id = _max_response_id(self.read()) + 1

    def read(self) -> DataFrame:
        return read_extract(self._spark, self._folder.location, RESPONSE_LOG.name)

    def append(self, responses_df: DataFrame) -> None:
        """Atomically append a batch of responses as a single file."""
        batch_id = uuid.uuid4().hex
        staging_dir = TemporaryFolder(self._spark, self._folder.path(f"_{batch_id}"))
        try:
            responses_df.select(*RESPONSE_LOG.columns).repartition(1).write.parquet(
                staging_dir.path("rows")
            )
            staged_df = self._spark.read.schema(RESPONSE_LOG.schema).parquet(
                staging_dir.path("rows")
            )
            self.next_id = max(
                self.next_id, _max_response_id(staged_df.coalesce(1)) + 1
            )
            for file in staging_dir.children("rows"):
                if file.endswith(".parquet"):
                    self._folder.rename(
                        f"_{batch_id}/rows/{file}", f"{CRAWLED_RESPONSES}/{file}"
                    )
        finally:
            staging_dir.remove()


def _max_response_id(responses_df: DataFrame) -> int:
    return responses_df.agg(F.max("response_id")).first()[0] or 0
