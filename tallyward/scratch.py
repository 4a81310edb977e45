"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.folders import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor reaches and none owns."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyward-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and return a DataFrame backed by those files.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics.
    The files are deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    """
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, new_scratch_path(spark, "scratch"))
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    rows.write.parquet(temp_dir.path("rows"), partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(temp_dir.path("rows"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the files materialized inside the block on exit, so that they do not accumulate in long-running jobs.

    DataFrames backed by those files must not be used afterwards.
    """
    with ExitStack() as scope, _use_scope(scope):
        yield


@contextmanager
def _use_scope(scope: ExitStack) -> Iterator[None]:
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest result to limit storage use."""

    def __init__(self) -> None:
        self._latest = ExitStack()
        if scope := _scope.get():
            scope.callback(self._latest.close)

    def advance(self, step_fn: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize ``step_fn(*args)``, then delete its intermediate files and the previous checkpoint."""
        with scratch_scope():
            df = step_fn(*args)
            previous_scope = self._latest.pop_all()
            with previous_scope, _use_scope(self._latest):
                return materialize(df)
